"""Identify languages with error-correcting output codes.

Each language has a codeword, and each codeword bit has a logistic classifier over hashed byte
n-grams. Loss-weighted decoding selects the language whose codeword has the lowest loss, weighting
each bit by how reliably it is predicted for that language. See Escalera, Pujol and Radeva,
"On the Decoding Process in Ternary Error-Correcting Output Codes" (2010).
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.llm.frames import with_struct_fields
from tailback.llm.logistic import fit_logistic
from tailback.llm.texts import as_lists, as_matrix, pad_texts, map_texts
from tailback.operators.ranking import top_per_group

UNDETERMINED = "und"
MAX_EXAMPLES = 1600
SLOT_BITS = 12
L2_PENALTY = 1e-5
# Augment each training example with an excerpt of this length to improve accuracy on short texts.
EXCERPT_CHARS = 40
# A prediction is ambiguous if the top two scores differ by less than this margin.
AMBIGUITY_MARGIN = 0.5

_LETTER = r"\pL"
_TEXT_BATCH_SIZE = 64
# Odd multipliers for hashing n-grams of 1, 2 and 3 bytes.
_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def ngram_features(texts: pa.Array, slot_bits: int) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed n-gram relative frequencies."""
    data = pad_texts(pc.utf8_lower(texts), before="  ", after=" ")
    letters = (data.values.tobytes() + b"   ").translate(_LETTERS_ONLY_TABLE)
    window = np.ndarray(len(data.values), "<u4", letters, strides=(1,)).copy()
    row_offsets = np.repeat(np.arange(len(texts)) << slot_bits, data.sizes())
    counts = np.zeros(len(texts) << slot_bits, np.int64)
    for length, multiplier in enumerate(_HASH_MULTIPLIERS, 1):
        slots = window & np.uint32(256**length - 1)
        slots *= np.uint32(multiplier)
        slots >>= 32 - slot_bits
        np.add.at(counts, row_offsets + slots, 1)
    totals = len(_HASH_MULTIPLIERS) * data.sizes()
    return np.sqrt(counts.reshape(len(texts), -1) / totals[:, None])


def hadamard_codewords(count: int) -> np.ndarray:
    """Build +1/-1 codewords with pairwise Hamming distance at least four and half their length."""
    size = max(8, 2 ** (count - 1).bit_length())
    # Prefer row indices with few set bits, so small language sets still get varied binary splits.
    rows = np.argsort(np.bitwise_count(np.arange(size)), kind="stable")[:count]
    signs = np.where(np.bitwise_count(rows[:, None] & np.arange(size)) % 2, -1, 1)
    return signs[:, signs.min(axis=0, initial=1) < 0]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` is indexed by (hash slot, bit); the other arrays are indexed by (language, bit).
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray
    slot_bits: int

    def scores(self, margins: np.ndarray) -> np.ndarray:
        """Decode classifier margins into per-language scores that sum to 1 for each text."""
        losses = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        # Codewords differ in half their bits, so twice the loss difference approximates one margin.
        likelihoods = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = (UNDETERMINED, *self.languages)
        scores = np.zeros((len(texts), len(labels)))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            margins = ngram_features(texts, self.slot_bits) @ self.weights
            scores[has_letters, 1:] = self.scores(margins)[has_letters]
        score_gap = np.diff(np.sort(scores, axis=1), axis=1, prepend=0)[:, -1]
        predictions = pa.array(labels).take(scores.argmax(axis=1))
        columns = [
            predictions,
            scores.max(axis=1).round(9),
            score_gap < AMBIGUITY_MARGIN,
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])


def _sample_training_examples(docs: DataFrame, max_examples: int) -> DataFrame:
    """Deterministically sample up to ``max_examples`` texts, with an equal quota per language.

    The texts with the lowest hashes are selected. A per-language hash threshold prefilters the
    scan to slightly more rows than the quota.
    """
    sample_key = F.shiftrightunsigned(F.xxhash64("lang", "text"), 1).alias("ticket")
    labelled = (
        docs.select("lang", "text", sample_key)
        .dropna()
        .filter(F.col("text").rlike(_LETTER))
    )
    counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("ticket"))
        .take(max_examples + 1)
    )
    if len(counts) > max_examples:
        raise ValueError(f"{max_examples} examples are too few for so many languages")
    quota = max_examples // max(len(counts), 1)
    thresholds = {
        lang: 2.0**63 * (1.25 * quota + 20) / max(count, 1) for lang, count in counts
    }
    threshold = F.from_json(F.lit(json.dumps(thresholds)), "map<string,double>")[
        F.col("lang")
    ]
    candidates = labelled.filter(F.col("ticket") <= threshold).distinct()
    return top_per_group(candidates, ["lang"], ["ticket"], quota, "rank")


def fit_language_model(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES, slot_bits: int = SLOT_BITS
) -> LanguageModel:
    """Fit a classifier for all ``lang`` values on a sample of up to ``max_examples`` full texts.

    Rows with no language or no letters are ignored, and texts are deduplicated. The sample uses
    ``max_examples * 2**slot_bits * 8`` bytes; increase both for more than a dozen languages.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        return as_lists(ngram_features(texts, slot_bits).astype(np.float32))

    excerpt = F.expr(f"substring(text, length(text) >> 1, {EXCERPT_CHARS})")
    sample = (
        _sample_training_examples(docs, max_examples)
        .select(
            "ticket",
            "lang",
            F.posexplode(F.array("text", excerpt)).alias("view", "text"),
        )
        .withColumn(
            "text", map_texts(featurize, "array<float>", max_texts=_TEXT_BATCH_SIZE)
        )
        .withColumnRenamed("text", "features")
        .toArrow()
        .sort_by([("ticket", "ascending"), ("view", "ascending")])
    )
    languages, label_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    codewords = hadamard_codewords(len(languages))
    weights = np.zeros((2**slot_bits, 0))
    reliability = np.ones(codewords.shape)
    if len(languages) > 1:
        features = as_matrix(sample["features"], 2**slot_bits)
        targets = codewords[label_ids]
        weights = fit_logistic(features, targets > 0, L2_PENALTY)
        np.add.at(
            reliability,
            label_ids,
            (features @ weights.astype(np.float32)) * targets > 0,
        )
        reliability /= reliability.sum(axis=1, keepdims=True)
    return LanguageModel(tuple(languages), codewords, reliability, weights, slot_bits)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

    Only ``text`` is used. If it is null or has no letters, or the model has no languages, the
    result is an ambiguous ``und`` with score 0. Ties go to the language that sorts first.
    """
    schema = "lang_pred string, score double, ambiguous boolean"
    return with_struct_fields(
        docs, map_texts(model.predict, schema, max_texts=_TEXT_BATCH_SIZE)
    )
