"""Detect licences by sentence matching.

Sentences that contain legal keywords are normalised and mapped to the identifiers of known licence
sentences. Ordered rules then match sequences of those identifiers to licences. See German, Manabe
and Inoue, "A Sentence-Matching Method for Automatic License Identification of Source Code Files"
(2010). The scan is a single pass of column expressions and needs no shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.functions.binding import let
from tailback.llm.frames import with_struct_fields
from tailback.llm.license_rules import (
    CATEGORIES,
    HEADING,
    RULES,
    SENTENCE_PATTERNS,
    NORMALIZATION_RULES,
    STRONG_KEYWORDS,
    WEAK_KEYWORDS,
    LicenseRule,
)
from tailback.llm.texts import text_or_empty

UNKNOWN = "unknown"
NONE = "none"

# Split on terminal punctuation or an empty line. A single line break may just be line wrapping.
_SENTENCE_END = r"[.!?]\s(?<!\bv..)(?<!\bver..)|\n[^\p{L}\p{N}\n]{0,8}\n"


def _contains_any(text: Column, keywords: Sequence[str]) -> Column:
    return F.exists(F.lit(list(keywords)), lambda keyword: text.contains(keyword))


def _replace_all(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, replacement: F.regexp_replace(acc, *replacement), replacements, text
    )


def _extract_legal_sentences(text: Column) -> Column:
    """Return the normalised sentences that contain a legal keyword. Expects lowercase text."""
    keywords = STRONG_KEYWORDS + WEAK_KEYWORDS
    sentences = F.filter(
        F.split(text, _SENTENCE_END), lambda sentence: _contains_any(sentence, keywords)
    )
    normalised = F.transform(
        sentences, lambda sentence: _replace_all(sentence, NORMALIZATION_RULES)
    )
    return F.when(_contains_any(text, keywords), normalised).otherwise(F.array())


def _classify_sentence(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the identifiers of the patterns that match a sentence.

    If none match, return ``[unknown]`` for a sentence with a strong keyword, else an empty array.
    """

    def default_to_unknown(identifiers: Column) -> Column:
        is_unknown = (F.size(identifiers) == 0) & _contains_any(
            sentence, STRONG_KEYWORDS
        )
        return F.when(is_unknown, F.lit([UNKNOWN])).otherwise(identifiers)

    matches = [
        F.when(sentence.rlike(pattern), name) for name, pattern in patterns.items()
    ]
    return let(F.array_compact(F.array(*matches)), default_to_unknown)


def _sequence_pattern(sequence: str) -> str:
    """Build a regex that matches a sequence of identifiers, each serialised as ``<name>``."""
    return "".join(
        rf"(?:<\Q{name.rstrip('?')}\E>){'?' * name.endswith('?')}"
        for name in sequence.split()
    )


def _matching_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the indices of the matching rules, in order of appearance in the text."""
    heading = f"(?:{_sequence_pattern(HEADING)})?"
    serialised = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    replacements = [
        (heading + _sequence_pattern(rule.sequence), f"[{i}]")
        for i, rule in enumerate(rules)
    ]
    indices = F.regexp_extract_all(
        _replace_all(serialised, replacements), F.lit(r"\[(\d+)\]"), 1
    )
    return F.when(F.size(identifiers) > 0, indices.cast("array<int>")).otherwise(
        F.array()
    )


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Add the detected ``license_sentences``, the distinct ``licenses`` and a ``license_category``.

    Both arrays are in order of appearance. Names are SPDX identifiers where the text gives a
    version. The category is that of the most restrictive licence, ``unknown`` for legal language
    that no rule matches, and otherwise ``none``, including for null or empty text. Each row is
    processed independently.
    """

    def detect_licenses(identifiers: Column) -> Column:
        def build_result(rule_indices: Column) -> Column:
            def lookup_by_rule(values: list) -> Column:
                return F.transform(
                    rule_indices, lambda index: F.get(F.lit(values), index)
                )

            strictest = F.array_max(
                lookup_by_rule([CATEGORIES.index(rule.category) for rule in rules])
            )
            fallback = F.when(F.size(identifiers) > 0, UNKNOWN).otherwise(NONE)
            category = F.coalesce(F.get(F.lit(list(CATEGORIES)), strictest), fallback)
            return F.struct(
                identifiers.alias("license_sentences"),
                F.array_distinct(
                    lookup_by_rule([rule.license for rule in rules])
                ).alias("licenses"),
                category.alias("license_category"),
            )

        return let(_matching_rules(identifiers, rules), build_result)

    legal_sentences = let(F.lower(text_or_empty()), _extract_legal_sentences)
    identifiers = F.flatten(
        F.transform(
            legal_sentences, lambda sentence: _classify_sentence(sentence, sentences)
        )
    )
    return with_struct_fields(docs, let(identifiers, detect_licenses))
