"""Test line deduplication against a brute-force comparison with all earlier lines."""

import random
from fractions import Fraction

import pytest

from tailback.llm import frames
from tailback.llm.lines import remove_repeated_lines
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    random_words,
    split_words,
)
from tests.support import assert_same_rows, make_df


def brute_force(texts, threshold):
    seen_word_sets, cleaned_texts = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            words = set(split_words(line))
            if not words or all(
                len(words & seen) < threshold * len(words | seen)
                for seen in seen_word_sets
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        cleaned_texts.append("\n".join(retained_lines))
    return cleaned_texts


@pytest.mark.parametrize(
    ("threshold", "bucket_lines"), [("0.8", 2048), ("0.8", 4), ("0.5", 16)]
)
def test_line_deduplication_matches_brute_force(
    spark, monkeypatch, threshold, bucket_lines
):
    monkeypatch.setattr(frames, "GATHERED_ROWS", 500)
    rng = random.Random(1)
    base_lines = [
        random_words(rng, rng.choice([1, 3, 5, 9, 20, 60, 700])) for _ in range(40)
    ]
    # Skew the data so that a third of all lines derive from one base line.
    sampled_lines = rng.choices(
        [*base_lines, random_words(rng, 24)], [1] * 40 + [20], k=600
    )
    lines = [
        " ".join(apply_random_edits(rng, line, rng.randint(0, 1 + len(line) // 3)))
        for line in sampled_lines
    ]
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]

    cleaned_df = remove_repeated_lines(
        documents(spark, texts), float(threshold), bucket_lines
    )
    expected = brute_force(texts, Fraction(threshold))
    assert collect_by_doc_id(cleaned_df, "text") == expected != texts


def test_handles_threshold_boundaries_and_edge_case_rows(spark):
    cases = [
        (1, "a b c d\n\nx\n \t\nx", "a b c d\n\nx\n \t", 1),
        (2, "a b c d e", "", 1),
        (3, "f e d c b a a\nA B C D", "A B C D", 1),
        (4, "a b c", "a b c", 0),
        (5, None, None, 0),
        (6, "", "", 0),
        (7, "twin\nx", "twin", 1),
        (7, "twin\nx", "twin", 1),
        (7, "namesake\ntwin", "namesake", 1),
        (None, "a  b\tc\nnameless", "nameless", 1),
    ]
    docs = make_df(spark, "doc_id bigint, text string", [case[:2] for case in cases])
    assert_same_rows(
        remove_repeated_lines(docs), [(case[0], *case[2:]) for case in cases]
    )


def test_rejects_invalid_similarity_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        remove_repeated_lines(documents(spark, ["a"]), 0)
