"""Rank documents by quality with a Bradley-Terry model and filter out the lowest quantile.

Each text has a strength that is linear in its features, and one text is preferred to another with
probability sigmoid(difference of strengths). The weights are learned from preference pairs by
minimising the logistic loss on their feature differences. The features describe text structure
rather than vocabulary, so one model works for all languages with space-separated words.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.llm.arrays import GOLDEN_RATIO_64, RaggedArray
from tailback.llm.logistic import fit_logistic, sigmoid
from tailback.llm.texts import (
    as_lists,
    as_matrix,
    pad_texts,
    hash_spans,
    map_texts,
    spans_between,
    word_spans,
)

MAX_LABELS = 10_000
PAIRS_PER_LABEL = 4
MAX_PAIRS = MAX_LABELS * PAIRS_PER_LABEL
L2_PENALTY = 1e-4
SCALE_PENALTY = 1e-6
# At this word count, a text's features are shrunk halfway towards the median features.
PRIOR_WORDS = 15
# Strengths are quantised and clipped so that a bounded-size histogram gives exact quantiles.
STRENGTH_STEP, MAX_STRENGTH = 2.0**-10, 32.0

# Control characters form one additional class, and all non-ASCII bytes count as letters.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,:;",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_LONG_WORD_LENGTH = 16
NUM_FEATURES = _NUM_BYTE_CLASSES**2 + _LONG_WORD_LENGTH + 5


def _histograms(rows: RaggedArray, bins: int) -> np.ndarray:
    """Return the square root of each row's normalised histogram."""
    sizes = rows.sizes()
    bin_indices = np.repeat(np.arange(len(sizes)) * bins, sizes)
    bin_indices += rows.values
    counts = np.bincount(bin_indices, minlength=len(sizes) * bins).reshape(-1, bins)
    return np.sqrt(counts / np.maximum(sizes, 1)[:, None])


def _lag_values(rows: RaggedArray) -> np.ndarray:
    """Lag the values by one within each row, filling the first position with 0."""
    lagged = np.roll(rows.values, 1)
    lagged[rows.offsets[:-1][rows.sizes() > 0]] = 0
    return lagged


def _duplicate_ratio(rows: RaggedArray) -> np.ndarray:
    return (rows.sizes() - rows.tally()[0].sizes()) / np.maximum(rows.sizes(), 1)


def text_features(texts: pa.Array) -> np.ndarray:
    """Extract byte-class bigram, word length and repetition features for each text.

    The last feature grows from 0 to 1 with the word count.
    """
    data = pad_texts(texts)
    classes = RaggedArray(
        np.frombuffer(data.values.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8),
        data.offsets,
    )
    starts, ends = word_spans(data)
    words = hash_spans(data, starts, ends)
    prev_words = _lag_values(words)
    return np.column_stack(
        [
            _histograms(
                RaggedArray(
                    _lag_values(classes) * _NUM_BYTE_CLASSES + classes.values,
                    data.offsets,
                ),
                _NUM_BYTE_CLASSES**2,
            ),
            _histograms(
                RaggedArray(
                    np.minimum(ends - starts, _LONG_WORD_LENGTH) - 1, words.offsets
                ),
                _LONG_WORD_LENGTH,
            ),
            _histograms(RaggedArray(words.values == prev_words, words.offsets), 2)[:, 1]
            ** 2,
            _duplicate_ratio(words),
            _duplicate_ratio(
                RaggedArray(prev_words * GOLDEN_RATIO_64 + words.values, words.offsets)
            ),
            _duplicate_ratio(
                hash_spans(data, *spans_between(data.values == ord("\n")))
            ),
            words.sizes() / (words.sizes() + PRIOR_WORDS),
        ]
    )


def _shrunk_deviations(
    features: np.ndarray, baseline: np.ndarray | float
) -> np.ndarray:
    """Return deviations from the baseline, shrunk for short texts whose features are noisy."""
    return (features - baseline) * features[:, -1:]


@dataclass(frozen=True)
class Ranker:
    """A fitted quality model. ``sigmoid(strength)`` is the probability of the preferred class."""

    weights: np.ndarray
    offset: float
    typical: np.ndarray | float = 0.0

    def strength(self) -> Column:
        """Compute ``strength`` from the ``text`` column alone. Texts without words get the baseline."""
        return map_texts(self._strengths, "double").alias("strength")

    def _strengths(self, texts: pa.Array) -> pa.Array:
        deviations = _shrunk_deviations(text_features(texts), self.typical)
        logits = (deviations * self.weights).sum(axis=1) + self.offset
        steps = np.round(logits.clip(-MAX_STRENGTH, MAX_STRENGTH) / STRENGTH_STEP)
        return pa.array(steps * STRENGTH_STEP)


def _sample(df: DataFrame, limit: int) -> list[np.ndarray]:
    """Collect a pseudo-random sample as one array per column, with deterministic rows and order."""
    sample = df.orderBy(F.xxhash64(*df.columns), *df.columns).limit(limit)
    return [column.to_numpy() for column in sample.toArrow().columns]


def preference_pairs(
    labels: DataFrame, max_labels: int = MAX_LABELS, seed: int = 0
) -> DataFrame:
    """Build ``(better, worse)`` id pairs from ``(doc_id, quality)`` rows labelled 0 or 1.

    Up to ``max_labels`` labelled documents are sampled, and each is paired with a few from the
    opposite class. Nulls and documents with conflicting labels are ignored. The result is empty if
    only one class is present.
    """
    consistent_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
    )
    doc_ids, quality = _sample(consistent_labels, max_labels)
    positives = doc_ids[quality == 1]
    negatives = doc_ids[quality == 0]
    num_pairs = (
        PAIRS_PER_LABEL * len(doc_ids) if len(positives) and len(negatives) else 0
    )
    worse = np.random.default_rng(seed).permutation(np.resize(negatives, num_pairs))
    pairs = pa.table({"better": np.resize(positives, num_pairs), "worse": worse})
    return labels.sparkSession.createDataFrame(pairs)


def _collect_features(
    docs: DataFrame, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ``ids`` present in ``docs`` in ascending order, with one feature vector each."""
    requested_ids = docs.sparkSession.createDataFrame(pa.table({"doc_id": ids}))
    features = map_texts(lambda texts: as_lists(text_features(texts)), "array<double>")
    doc_features = (
        docs.join(F.broadcast(requested_ids), "doc_id", "left_semi")
        .select("doc_id", features.alias("features"))
        .groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return doc_features["doc_id"].to_numpy(), as_matrix(
        doc_features["features"], NUM_FEATURES
    )


def fit_ranker(docs: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS) -> Ranker:
    """Fit a ranker on a sample of up to ``max_pairs`` ``(better, worse)`` id pairs.

    Pairs that reference a missing document are ignored. If no pairs remain, all texts get the
    maximum strength.
    """
    pair_ids = np.array(
        _sample(pairs.select("better", "worse").dropna(), max_pairs), np.int64
    )
    ids, features = _collect_features(docs, np.unique(pair_ids))
    better, worse = np.searchsorted(
        ids, pair_ids[:, np.isin(pair_ids, ids).all(axis=0)]
    )
    if not len(better):
        return Ranker(np.zeros(NUM_FEATURES), MAX_STRENGTH)
    baseline = np.median(features, axis=0)
    features = _shrunk_deviations(features, baseline)
    weights = fit_logistic(
        features[better] - features[worse], np.ones(len(better)), L2_PENALTY
    )

    # Pairs only determine differences, so calibrate the scale and offset on document win rates.
    wins, losses = (
        np.bincount(indices, minlength=len(ids)) for indices in (better, worse)
    )
    is_paired = wins + losses > 0
    strengths = features[is_paired] @ weights
    win_rates = wins[is_paired] / (wins + losses)[is_paired]
    design_matrix = np.column_stack(
        [strengths - strengths.mean(), np.ones(len(strengths))]
    )
    scale, offset = fit_logistic(design_matrix, win_rates, SCALE_PENALTY)
    scale = scale if scale > 0 else 1.0
    return Ranker(scale * weights, offset - scale * strengths.mean(), baseline)


def quantile_threshold(
    strengths: DataFrame, reject_share: float | None = None
) -> float:
    """Return the exact quantile of the ``strength`` column below which rows are rejected.

    ``reject_share`` defaults to the model's expected fraction of low-quality rows, so a clean
    corpus does not lose a fixed percentage. Rows that tie at the quantile are all kept. The
    threshold is the midpoint between the lowest kept strength and the highest rejected one.
    """
    histogram = strengths.groupBy("strength").count().toArrow().sort_by("strength")
    values, counts = (column.to_numpy() for column in histogram.columns)
    num_rejects = (
        counts @ sigmoid(-values)
        if reject_share is None
        else reject_share * counts.sum()
    )
    cutoff_idx = np.searchsorted(np.cumsum(counts), round(num_rejects), "right")
    bounds = np.concatenate(
        [[values.min(initial=0) - 1], values, [values.max(initial=0) + 1]]
    )
    return float(bounds[cutoff_idx : cutoff_idx + 2].mean())


def score(strength: Column, threshold: float, threshold_score: float = 0.5) -> Column:
    """Convert a strength to a score from 0 to 1, mapping ``threshold`` to ``threshold_score``."""
    return threshold_score / (
        threshold_score + (1 - threshold_score) * F.exp(threshold - strength)
    )


def drop_low_quality_documents(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return the rows above ``quantile_threshold``. Duplicate rows each count towards the quantile.

    Texts are scored twice, which is cheaper than shuffling or copying them.
    """
    threshold = quantile_threshold(docs.select(ranker.strength()), reject_share)
    return docs.filter(ranker.strength() > threshold)
