"""Test ProbMinHash and near-duplicate grouping against exact probability Jaccard similarity."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tailback.llm.arrays import GOLDEN_RATIO_64, mix64
from tailback.llm.minhash import (
    ShingleComparator,
    minhash_signatures,
    weighted_shingles,
)
from tailback.llm.near_duplicates import (
    SimilarityOptions,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    random_words,
    split_words,
)
from tests.support import assert_same_rows, make_df


def shingle_weights(text, width=5):
    words = split_words(text.lower())
    shingles = (
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )
    return {
        shingle: 1 + math.log(count) for shingle, count in Counter(shingles).items()
    }


def probability_jaccard(x, y):
    pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        count_i
        / sum(
            count_j * max(xj / xi, yj / yi) for (xj, yj), count_j in pair_counts.items()
        )
        for (xi, yi), count_i in pair_counts.items()
        if xi and yi
    )


@pytest.fixture(scope="module")
def repetitive():
    rng = random.Random(1)
    return [
        " ".join(random_words(rng, count, vocabulary=12))
        for count in (0, 1, 2, 9, 60, 80, 2000)
    ]


def test_similarity_matches_reference_and_respects_upper_bound(repetitive):
    comparator = ShingleComparator(weighted_shingles(pa.array(repetitive), 2))
    for left, right in combinations(range(len(repetitive)), 2):
        expected = probability_jaccard(
            *(shingle_weights(repetitive[i], 2) for i in (left, right))
        )
        assert comparator.similarity(left, right) == pytest.approx(expected)
        assert comparator.upper_bounds(left, np.array([right]))[0] >= expected - 1e-12


def test_signatures_estimate_similarity(repetitive):
    signatures = minhash_signatures(weighted_shingles(pa.array(repetitive), 1), 8192)
    for left, right in combinations(range(len(repetitive)), 2):
        expected = probability_jaccard(
            *(shingle_weights(repetitive[i], 1) for i in (left, right))
        )
        assert (signatures[left] == signatures[right]).mean() == pytest.approx(
            expected, abs=0.02
        )


def test_early_stopping_does_not_change_signatures(repetitive):
    signatures = minhash_signatures(weighted_shingles(pa.array(repetitive), 2), 8)
    for text, signature in zip(repetitive, signatures):
        (seeds, _), weights = weighted_shingles(pa.array([text]), 2)
        draws = mix64(
            seeds + np.arange(1, 500, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
        )
        arrival_times = -np.log(((draws >> 32) + 0.5) / 2**32).cumsum(axis=0) / weights
        register_ids = (draws & 0xFFFFFFFF) >> 29
        min_indices = [
            np.where(register_ids == i, arrival_times, np.inf).min(axis=0).argmin()
            for i in range(8)
        ]
        assert list(signature) == list(seeds[min_indices])


@pytest.mark.parametrize("cell_bytes", [4 * 2**20, 16 * 2**10])
def test_groups_match_connected_components_of_similar_pairs(spark, cell_bytes):
    rng = random.Random(2)
    base_words = random_words(rng, 90)
    shared_prefix = random_words(rng, 60)
    edit_chain = [random_words(rng, 90)]
    for _ in range(20):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    edited_copies = [
        apply_random_edits(rng, base_words, rng.randint(0, 5)) for _ in range(70)
    ]
    prefixed_docs = [
        shared_prefix + random_words(rng, rng.randint(3, 25)) for _ in range(40)
    ]
    texts = [" ".join(words) for words in edit_chain + edited_copies + prefixed_docs]
    texts += [" ".join(random_words(rng, 40)) for _ in range(40)]
    rng.shuffle(texts)

    weights, expected_groups = [shingle_weights(text) for text in texts], list(
        range(len(texts))
    )
    for left, right in combinations(range(len(texts)), 2):
        if probability_jaccard(weights[left], weights[right]) >= 0.8 - 1e-9:
            min_group, max_group = sorted(
                (expected_groups[left], expected_groups[right])
            )
            expected_groups = [
                min_group if group == max_group else group for group in expected_groups
            ]
    grouped_df = group_near_duplicates(
        documents(spark, texts), SimilarityOptions(cell_bytes=cell_bytes)
    )
    assert collect_by_doc_id(grouped_df, "group_id") == expected_groups
    assert 60 < len(set(expected_groups)) < 130


def test_handles_threshold_boundaries_and_edge_case_rows(spark):
    cases = [
        (1, "a b c d e f g h", 1, 4),
        (2, "A b  c d\ne f g h i", 1, 4),
        (2, "A b  c d\ne f g h i", 1, 4),
        (None, "a b c d e f g h", 1, 4),
        (3, "a b c d e f g", 3, 2),
        (3, "a b c d e f g", 3, 2),
        (4, None, 4, 3),
        (5, "", 4, 3),
        (6, " \n", 4, 3),
        (6, "a b", 6, 1),
        (None, "b a", None, 1),
    ]
    docs = make_df(spark, "doc_id bigint, text string", [case[:2] for case in cases])
    assert_same_rows(group_near_duplicates(docs), cases)
    assert_same_rows(
        drop_near_duplicates(docs), [cases[i][:2] for i in (0, 4, 6, 9, 10)]
    )
