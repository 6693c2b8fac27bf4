"""Test multi-index hashing against exhaustive search."""

import math

import numpy as np
import pytest

from tailback.llm import neighbours
from tailback.llm.neighbours import (
    IndexOptions,
    MultiIndex,
    fit_hyperplanes,
    nearest_neighbours,
)
from tests.support import assert_same_rows, make_df

SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(result_df, vectors, query_ids, k):
    """Validate scores and ranks, then return recall@k against exhaustive search."""
    ranked = result_df.toPandas().sort_values("rank")
    hits = 0
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        matches = ranked[ranked.query_id == query_id]
        scores[query_id] = -np.inf
        assert (
            list(matches["rank"]) == list(range(1, k + 1))
            and matches.score.is_monotonic_decreasing
        )
        assert list(matches.score) == pytest.approx(scores[matches.vec_id], rel=1e-12)
        hits += len(set(matches.vec_id) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / (k * len(query_ids))


def test_probe_finds_all_codes_within_hamming_radius():
    rng = np.random.default_rng(1)
    bits = rng.random((3000, 128)) < rng.random((3000, 1))
    index = MultiIndex(np.packbits(bits, axis=1).view(np.uint64))
    query = np.zeros(2, np.uint64)
    candidates, probed_radius = set(), -1
    for radius in (0, 3, 8, 9, 30, 77, 128):
        candidates = candidates | set(index.probe(query, probed_radius, radius))
        probed_radius = radius
        assert set(np.flatnonzero(bits.sum(axis=1) <= radius)) <= candidates
        assert radius > 9 or len(candidates) < 1000


def test_learned_rotation_reduces_quantization_error(monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(500, 64)) * np.linspace(0.2, 3, 64)
    learned_planes = fit_hyperplanes(vectors, 64, seed=0)
    monkeypatch.setattr(neighbours, "ROTATION_STEPS", 0)
    random_planes = fit_hyperplanes(vectors, 64, seed=0)
    assert (
        np.abs(vectors @ learned_planes).sum()
        > 1.05 * np.abs(vectors @ random_planes).sum()
    )
    assert learned_planes.T @ learned_planes == pytest.approx(np.eye(64))


@pytest.mark.parametrize("shape", ["uniform", "uneven_lengths", "clustered", "wide"])
def test_meets_recall_target(spark, shape):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 200 if shape == "wide" else 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven_lengths":
        vectors *= rng.lognormal(size=(3000, 1))
    if shape == "clustered":
        vectors = vectors / 3 + vectors[rng.integers(8, size=3000)] + 0.1
    vectors_df = make_df(spark, SCHEMA, list(enumerate(vectors)))
    options = IndexOptions(shard_rows=2000, max_sample=1000)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 50 = 0"), 10, options
    )
    assert compute_recall(result_df, vectors, range(0, 3000, 50), 10) >= 0.93


def test_handles_ties_few_candidates_and_invalid_vectors(spark):
    valid_rows = [(0, [1, 0]), (3, [2, 5]), (2, [2, -1]), (2, [2, -1]), (1, [-0.5, 0])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 1, 1],
    ]
    vectors_df = make_df(
        spark, SCHEMA, [*valid_rows, *enumerate(invalid_vectors, 4), (None, [9, 9])]
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id > 3"), 20
    )
    assert_same_rows(result_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -0.5)])
    empty_result_df = nearest_neighbours(vectors_df.limit(0), vectors_df, 20)
    assert empty_result_df.isEmpty() and empty_result_df.dtypes == result_df.dtypes


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = make_df(
        spark, f"{SCHEMA}, score string", [(n, [0.1, 0.7, 0.3], "") for n in range(300)]
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1"), 3, IndexOptions(shard_rows=100)
    )
    assert_same_rows(result_df.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])
