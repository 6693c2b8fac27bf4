"""Build an inverted trigram index and convert regular expressions to index queries.

Any text that matches ``colou?r`` contains either col, olo and lor, or col, olo, lou and our. Such a
query is evaluated on the postings alone, and the regex runs only on the resulting candidates. See
Cox, "Regular Expression Matching with a Trigram Index" (2012). Texts and queries are lowercased,
so one index supports both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.operators.evaluation import with_column_evaluated_once

# Track a subexpression's exact match set only while it has at most this many strings.
MAX_EXACT_STRINGS = 12
MAX_CLASS_MEMBERS = 8
# Texts are indexed in overlapping windows of this many characters to bound per-row array sizes.
WINDOW_CHARS = 2**16

# Syntax that Java and Python parse differently: nested classes, some escapes and some flags.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-z]*[ux]")


@dataclass(frozen=True)
class Query:
    """A boolean query over trigrams and subqueries: AND if ``needs_all``, otherwise OR."""

    needs_all: bool
    terms: frozenset[str | Query]

    def trigrams(self) -> set[str]:
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )

    def as_sql(self, array_col: str) -> str:
        """Render the query as a SQL predicate on the trigram array column ``array_col``."""
        predicates = sorted(
            (
                f"array_contains({array_col}, string(X'{term.encode().hex()}'))"
                if isinstance(term, str)
                else term.as_sql(array_col)
            )
            for term in self.terms
        )
        return f"({(' AND ' if self.needs_all else ' OR ').join(predicates) or self.needs_all})"


MATCH_ALL = Query(True, frozenset())

# Either the set of strings a subexpression can match, or a query that all its matches satisfy.
MatchInfo = set[str] | Query


def _all_of(queries: Iterable[str | Query]) -> Query:
    return Query(True, frozenset(queries) - {MATCH_ALL})


def _any_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _as_query(known: MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in known
    )


def _analyze_char_class(members: list) -> MatchInfo:
    code_points = []
    for kind, value in members:
        if kind not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        code_points += (
            [value] if kind == syntax.LITERAL else range(value[0], value[1] + 1)
        )
    chars = {chr(code_point).lower() for code_point in code_points}
    return (
        chars
        if max(code_points) < 128 and len(chars) <= MAX_CLASS_MEMBERS
        else MATCH_ALL
    )


def _analyze_element(kind: int, value: object) -> MatchInfo:
    match kind:
        case syntax.LITERAL:
            return _analyze_char_class([(kind, value)])
        case syntax.IN:
            return _analyze_char_class(value)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.BRANCH:
            branches = [_analyze_sequence(branch) for branch in value[1]]
            if all(isinstance(branch, set) for branch in branches):
                return set().union(*branches)
            return _any_of(map(_as_query, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if min_repeats:
                return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
            info = _analyze_sequence(body)
            return (
                info | {""} if max_repeats == 1 and isinstance(info, set) else MATCH_ALL
            )
    return MATCH_ALL


def _analyze_sequence(elements: Iterable[tuple]) -> MatchInfo:
    conjuncts, exact_strings = [], {""}
    for kind, value in elements:
        info = _analyze_element(kind, value)
        if isinstance(info, Query):
            conjuncts, exact_strings = [*conjuncts, exact_strings, info], {""}
        elif len(exact_strings) * len(info) > MAX_EXACT_STRINGS:
            conjuncts, exact_strings = [*conjuncts, exact_strings], info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in info
            }
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def trigram_query(pattern: str) -> Query:
    """Build a query that every text matching a Java regex satisfies, falling back to ``MATCH_ALL``."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def document_key() -> Column:
    """Return a document's index key. Hash collisions only produce extra candidates."""
    return F.xxhash64("doc_id", "text")


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build ``(trigram, key)`` postings for ``trigrams``, or for all ASCII trigrams by default."""
    text, trigram = F.col("text"), F.col("trigram")
    window_pattern = F.lit(f"(?s)(?=(.{{3,{WINDOW_CHARS + 2}}})).{{1,{WINDOW_CHARS}}}")
    windows = F.when(F.octet_length(text) <= WINDOW_CHARS, F.array(text)).otherwise(
        F.regexp_extract_all(text, window_pattern, 1)
    )
    # Cast to binary for constant-time indexing; Spark scans strings from the start.
    binary_windows = F.transform(windows, lambda window: F.lower(window).cast("binary"))
    positions = F.sequence(F.lit(1), F.greatest(F.length("data") - 2, F.lit(1)))
    return (
        docs.select(document_key().alias("key"), "text")
        .select("key", F.explode_outer(binary_windows).alias("data"))
        .select("key", "data", F.explode_outer(positions).alias("at"))
        .select(
            F.substring("data", F.col("at"), 3).cast("string").alias("trigram"), "key"
        )
        .filter(
            trigram.rlike(r"\A\p{ASCII}{3}\z")
            if trigrams is None
            else trigram.isin(sorted(trigrams))
        )
        .distinct()
    )


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return the ``key`` of each matching document and the ``names`` of the queries it satisfies.

    Postings are intersected by grouping on the document key, so common trigrams do not cause skew.
    """
    trigrams = sorted(_all_of(queries.values()).trigrams())
    names = [
        F.when(F.expr(query.as_sql("found")), name) for name, query in queries.items()
    ]
    postings = index.filter(F.col("trigram").isin(trigrams))
    documents = postings.groupBy("key").agg(F.collect_set("trigram").alias("found"))
    matched_names = F.array_compact(F.array(*names).cast("array<string>"))
    return (
        with_column_evaluated_once(documents, "names", matched_names)
        .filter("size(names) > 0")
        .drop("found")
    )
