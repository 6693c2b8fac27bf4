"""Approximate maximum inner product search using multi-index hashing.

Each vector is encoded as its sign bits after rotations learned by iterative quantisation (Gong and
Lazebnik, 2011). The binary codes are split into substrings, each with its own hash table. Two codes
with a small Hamming distance must nearly match in at least one substring, so probing the buckets
near a query's substrings finds every code within a Hamming radius (Norouzi, Punjani and Fleet,
2012). The candidates are then re-ranked by exact inner product.

Each query expands its search radius until any higher-scoring vector would fall within it with the
target recall. Queries with close neighbours therefore need few probes, while harder queries remain
accurate. Every row is indexed in one shard, and query blocks are replicated to all shards.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.llm.arrays import sizes_to_offsets, concat_ranges
from tailback.llm.texts import as_matrix
from tailback.operators.evaluation import repartition_across_all_tasks
from tailback.operators.ranking import top_per_group
from tailback.workspace import materialize

ROTATION_STEPS = 20
SUBSTRING_BITS = 16


@dataclass(frozen=True)
class IndexOptions:
    """Configuration for the nearest neighbour index.

    ``code_bits`` must be a multiple of 64. The rotations are learned from at most ``max_sample``
    vectors. ``recall`` is the probability of finding a query's k-th neighbour; closer neighbours
    have higher recall. Each task holds about ``shard_rows`` vectors and at most as many queries.
    """

    code_bits: int = 128
    max_sample: int = 4096
    recall: float = 0.95
    shard_rows: int = 2**16
    seed: int = 0


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_hyperplanes(sample: np.ndarray, num_bits: int, seed: int) -> np.ndarray:
    """Return one column per bit: the principal axes, rotated to minimise quantisation error.

    Vectors are not centred because inner products are relative to the origin. If there are more
    bits than dimensions, additional rotations are learned from different random initialisations.
    """
    rng = np.random.default_rng(seed)
    points = _normalize_vectors(sample)
    dims = min(num_bits, points.shape[1])
    axes = np.linalg.eigh(points.T @ points).eigenvectors[:, -dims:]
    points, planes = points @ axes, []
    for _ in range(math.ceil(num_bits / dims)):
        rotation = np.linalg.qr(rng.normal(size=(dims, dims))).Q
        for _ in range(ROTATION_STEPS):
            u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
            rotation = u @ vt
        planes.append(axes @ rotation)
    return np.hstack(planes)[:, :num_bits]


def binary_codes(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Encode each vector as one sign bit per hyperplane, packed into 64-bit words."""
    return np.packbits(_normalize_vectors(vectors) @ planes > 0, axis=1).view(np.uint64)


class MultiIndex:
    """An index of binary codes with one hash table per 16-bit substring."""

    def __init__(self, codes: np.ndarray):
        self._words = codes.T.copy()
        substrings = codes.view(np.uint16).T
        self._rows = np.argsort(substrings, axis=1, kind="stable")
        self._sizes = [
            np.bincount(keys, minlength=2**SUBSTRING_BITS) for keys in substrings
        ]
        self._starts = [sizes_to_offsets(sizes) for sizes in self._sizes]
        self._filled = [sizes > 0 for sizes in self._sizes]
        popcounts = np.bitwise_count(np.arange(2**SUBSTRING_BITS))
        self._flips = np.argsort(popcounts, kind="stable")
        self._flips_below = sizes_to_offsets(np.bincount(popcounts))

    def probe(self, code: np.ndarray, prev_radius: int, radius: int) -> np.ndarray:
        """Return the candidate rows found by expanding from ``prev_radius`` to ``radius``.

        Combined with the earlier probes, these include every row within ``radius``. With m tables,
        table t is probed up to (radius - t) // m flipped bits, so any code missed by all probes
        differs in more than ``radius`` bits.
        """
        is_candidate = np.zeros(self._rows.shape[1], bool)
        num_tables = len(self._rows)
        for table, substring in enumerate(code.view(np.uint16)):
            lo, hi = (
                self._flips_below[(r - table) // num_tables + 1]
                for r in (prev_radius, radius)
            )
            keys = self._flips[lo:hi] ^ substring
            keys = keys[np.flatnonzero(self._filled[table][keys])]
            entries = concat_ranges(self._starts[table][keys], self._sizes[table][keys])
            is_candidate[self._rows[table][entries]] = True
        return np.flatnonzero(is_candidate)

    def distances(self, code: np.ndarray, rows: np.ndarray) -> np.ndarray:
        bit_diffs = (
            np.bitwise_count(words[rows] ^ word)
            for words, word in zip(self._words, code)
        )
        return sum(bit_diffs, np.int16(0))


class Shard:
    """A partition of the vectors and its multi-index."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, planes: np.ndarray, recall: float
    ):
        self._ids, self._vectors = ids, vectors
        self._index = MultiIndex(binary_codes(vectors, planes))
        self._bits = planes.shape[1]
        self._longest = np.linalg.norm(vectors, axis=1).max()
        self._deviations = NormalDist().inv_cdf(recall)

    def _radius_to_beat(self, score: float, query: np.ndarray) -> int:
        """Estimate the Hamming radius that covers vectors reaching ``score`` at the target recall."""
        with np.errstate(all="ignore"):
            cosine = score / (np.linalg.norm(query) * self._longest)
        flip_prob = (
            math.acos(min(max(cosine, -1), 1)) / math.pi if math.isfinite(cosine) else 1
        )
        # A vector with a small norm can beat a non-positive score from any direction.
        flip_prob = flip_prob if score > 0 else 1
        stddev = math.sqrt(self._bits * flip_prob * (1 - flip_prob))
        return min(
            math.ceil(self._bits * flip_prob + self._deviations * stddev), self._bits
        )

    def search(
        self, query_id: int, query: np.ndarray, code: np.ndarray, count: int
    ) -> tuple:
        """Return the ids and scores of the top ``count`` matches, excluding the query's own id."""
        distances = np.full(len(self._ids), self._bits + 1, np.int16)
        ids, scores = self._ids[:0], np.zeros(0)
        prev_radius, max_radius = -1, self._bits
        while prev_radius < max_radius:
            radius = min(
                prev_radius + max((max_radius - prev_radius) // 5, self._bits // 8),
                max_radius,
            )
            candidates = self._index.probe(code, prev_radius, radius)
            distances[candidates] = self._index.distances(code, candidates)
            new_rows = np.flatnonzero((prev_radius < distances) & (distances <= radius))
            new_rows = new_rows[self._ids[new_rows] != query_id]
            prev_radius = radius

            ids = np.concatenate([ids, self._ids[new_rows]])
            scores = np.concatenate(
                [scores, np.einsum("ij,j->i", self._vectors[new_rows], query)]
            )
            if len(ids) >= count:
                kth_score = np.partition(scores, -count)[-count]
                shortlist = np.flatnonzero(~(scores < kth_score))
                top_k = shortlist[
                    np.lexsort((ids[shortlist], -scores[shortlist]))[:count]
                ]
                ids = ids[top_k]
                scores = scores[top_k]
                max_radius = self._radius_to_beat(kth_score, query)
        return ids, scores


def _search_cell(
    group: pa.Table, planes: np.ndarray, count: int, recall: float
) -> pa.Table:
    """Index one shard and run one block of queries against it."""

    def extract_vectors(is_query: bool) -> tuple[np.ndarray, np.ndarray]:
        rows = group.filter(group["is_query"].to_numpy() == is_query)
        return rows["vec_id"].to_numpy(), as_matrix(
            rows["embedding"], len(planes)
        ).astype(float)

    (query_ids, queries), (ids, vectors) = extract_vectors(True), extract_vectors(False)
    results = []
    if len(ids) and len(query_ids):
        shard = Shard(ids, vectors, planes, recall)
        codes = binary_codes(queries, planes)
        results = [
            shard.search(*query, count) for query in zip(query_ids, queries, codes)
        ]
    return pa.table(
        {
            "query_id": query_ids[: len(results)],
            "vec_id": pa.array([ids for ids, _ in results], pa.list_(pa.int64())),
            "score": pa.array(
                [scores for _, scores in results], pa.list_(pa.float64())
            ),
        }
    )


def _valid_vectors(vectors: DataFrame) -> DataFrame:
    """Filter to finite, non-zero vectors with a non-null id and deduplicate by id."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return (
        vectors.filter(is_finite & F.exists("embedding", lambda x: x != 0))
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .filter(F.col("vec_id").isNotNull())
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    options: IndexOptions = IndexOptions(),
) -> DataFrame:
    """Return each query's top ``count`` neighbours as ``(query_id, rank, vec_id, score)`` rows.

    Both inputs need ``vec_id`` and ``embedding`` columns; others are ignored. The score is the
    inner product in double precision, and ties are broken by ascending id. A query never matches
    its own id, and returns all candidates if there are fewer than ``count``.

    Rows are dropped if their id is null, or if their vector is null, is all zeros, contains a null
    or non-finite value, or does not have the most common dimension. Rows are deduplicated by id,
    keeping the vector that sorts last.
    """
    vectors, queries = materialize(_valid_vectors(vectors)), materialize(
        _valid_vectors(queries)
    )
    dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dim, num_rows = dim_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
    if not num_rows:
        schema = "query_id bigint, rank int, vec_id bigint, score double"
        return vectors.sparkSession.createDataFrame([], schema)
    vectors, queries = (
        df.filter(F.size("embedding") == dim) for df in (vectors, queries)
    )

    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(options.max_sample).toArrow()
    sample = as_matrix(sample["embedding"], dim).astype(float)
    planes = fit_hyperplanes(sample, options.code_bits, options.seed)

    num_shards = math.ceil(num_rows / options.shard_rows)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(
        max(queries.count() / options.shard_rows, 2 * parallelism / num_shards)
    )

    def bucket_and_replicate(
        df: DataFrame, bucket_col: str, buckets: int, replica_col: str, replicas: int
    ) -> DataFrame:
        bucketed = df.withColumn(bucket_col, F.pmod(F.hash("vec_id"), buckets))
        return bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))
        )

    index_rows = bucket_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).withColumn("is_query", F.lit(False))
    query_rows = bucket_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).withColumn("is_query", F.lit(True))
    candidates = (
        repartition_across_all_tasks(
            index_rows.unionByName(query_rows), "shard", "block"
        )
        .groupBy("shard", "block")
        .applyInArrow(
            lambda group: _search_cell(group, planes, count, options.recall),
            "query_id bigint, vec_id array<bigint>, score array<double>",
        )
        .select("query_id", F.inline(F.arrays_zip("vec_id", "score")))
    )
    ranked = top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
