"""Detect passwords, keys and tokens in text using only DataFrame operations.

Each rule's regex is converted to a trigram index query and evaluated only on the candidate
documents that the query returns. A regex with no required trigrams is evaluated on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.llm.expressions import prefix_sums
from tailback.llm.frames import with_lookup_fields
from tailback.llm.trigrams import (
    MATCH_ALL,
    build_index,
    document_key,
    search_index,
    trigram_query,
)
from tailback.workspace import materialize


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. ``pattern`` is a Java regex that must not produce empty matches.

    Non-overlapping matches are extracted from left to right. Those whose capture ``group`` has
    fewer than ``min_length`` characters are then dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Values assigned to credential-like names, cloud access key ids and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Credentials identified by their documented formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github_token", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"\bAIza[\w-]{35}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"\b[a-z]{2,16}://[^\s:/@]+:[^\s/@]+@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def _apply_rule(rule: Rule) -> Column:
    """Extract a rule's matches, capture groups and surrounding gaps, or null if nothing matches."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    pieces = F.struct(
        F.lit(rule.kind).alias("kind"),
        F.lit(rule.min_length).alias("min_length"),
        F.regexp_extract_all(text, pattern, 0).alias("matches"),
        F.regexp_extract_all(text, pattern, rule.group).alias("groups"),
        F.split(text, pattern).alias("gaps"),
    )
    return F.when(text.rlike(rule.pattern), pieces)


def _match_spans(pieces: Column, rule_number: Column) -> Column:
    """Compute spans from match and gap lengths. A span is null if its capture group is too short."""

    def length_with_gap(match: Column, i: Column) -> Column:
        return F.length(F.get(pieces["gaps"], i)) + F.length(match)

    def build_span(end: Column, i: Column) -> Column:
        start = (end - F.length(F.get(pieces["matches"], i))).alias("start")
        secret = F.struct(pieces["kind"].alias("kind"), start, end.alias("end"))
        sortable = F.struct(start, rule_number.alias("rule"), secret.alias("secret"))
        return F.when(
            F.length(F.get(pieces["groups"], i)) >= pieces["min_length"], sortable
        )

    return F.transform(
        prefix_sums(F.transform(pieces["matches"], length_with_gap)), build_span
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` with end-exclusive code point offsets.

    Spans are ordered by start and then by rule, and spans from different rules may overlap. A null
    text has no secrets. Each row is matched against its own text, even if its id is null or
    duplicated.

    ``index`` may be a precomputed ``build_index`` result for the same documents. If omitted, only
    the postings required by ``rules`` are built.
    """
    queries = {rule.pattern: trigram_query(rule.pattern) for rule in rules}
    queries = {
        pattern: query for pattern, query in queries.items() if query != MATCH_ALL
    }
    if index is None:
        index = build_index(
            docs, set().union(*(query.trigrams() for query in queries.values()))
        )
    candidates = materialize(search_index(index, queries))

    def verify_candidate(candidate: Column) -> Column:
        rule_results = [
            (
                F.when(
                    F.array_contains(candidate["names"], rule.pattern),
                    _apply_rule(rule),
                )
                if rule.pattern in queries
                else _apply_rule(rule)
            )
            for rule in rules
        ]
        spans = F.flatten(
            F.transform(F.array_compact(F.array(*rule_results)), _match_spans)
        )
        return F.struct(F.sort_array(F.array_compact(spans))["secret"].alias("secrets"))

    return with_lookup_fields(docs, document_key(), candidates, verify_candidate)
