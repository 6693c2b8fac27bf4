"""Test the quality ranker and language identifier on held-out texts."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tailback.llm import language, quality
from tailback.llm.logistic import fit_logistic, sigmoid
from tests.llm.support import collect_by_doc_id, documents, random_words
from tests.support import make_df

# Synthetic languages, each with its own syllables.
SYLLABLES = {
    "aa": "ta ke mi no su",
    "bb": "sch ung ein ich te",
    "cc": "eau é oi que le",
    "dd": "да ко ни ст ов",
    "ee": "水 火 の 山 です",
}


def random_sentence(rng, lang, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(num_words)
    )


def test_logistic_regression_recovers_known_weights():
    features = np.random.default_rng(1).normal(size=(500, 3))
    weights = np.array([2, -1, 0.5])
    fitted_weights = fit_logistic(features, sigmoid(features @ weights), penalty=1e-9)
    assert fitted_weights == pytest.approx(weights, abs=0.05)


def test_features_are_independent_of_batching():
    texts = pa.array(["a a", "a\na É!", "", " ", "a"])
    for extract_features in (
        quality.text_features,
        lambda batch: language.ngram_features(batch, 8),
    ):
        unbatched = np.vstack(
            [extract_features(texts[i : i + 1]) for i in range(len(texts))]
        )
        assert np.array_equal(extract_features(texts), unbatched)


def test_ranker_learns_graded_scores_from_pairwise_preferences(spark):
    rng = random.Random(1)
    noise_rates = [rng.random() for _ in range(300)]
    # Deliberately corrupt each text at its own noise rate.
    texts = [
        " ".join(w + "#" * (rng.random() < rate) for w in random_words(rng, 200))
        for rate in noise_rates
    ]
    pairs = [
        sorted(rng.sample(range(200), 2), key=noise_rates.__getitem__)
        for _ in range(600)
    ]
    docs = documents(spark, texts)
    pairs = [*pairs, (None, 1), (1, 999)]
    ranker = quality.fit_ranker(
        docs, make_df(spark, "better bigint, worse bigint", pairs)
    )
    strengths = collect_by_doc_id(docs.select("doc_id", ranker.strength()), "strength")
    assert np.corrcoef(strengths[200:], noise_rates[200:])[0, 1] < -0.95
    assert (
        quality.drop_low_quality_documents(docs, ranker, reject_share=0.25).count()
        == 225
    )


def test_training_rejection_rate_is_not_applied_to_clean_corpus(spark):
    rng = random.Random(2)
    clean_texts = [
        " ".join(random_words(rng, rng.randint(20, 200))) for _ in range(200)
    ]
    low_quality_texts = [
        " ".join(random_words(rng, 1) * rng.randint(20, 200)) for _ in range(60)
    ]
    labels = [(n, int(n < 200)) for n in range(0, 260, 2)] + [
        (0, 0),
        (3, None),
        (None, 1),
    ]
    pairs_df = quality.preference_pairs(
        make_df(spark, "doc_id bigint, quality int", labels)
    )
    docs = documents(spark, clean_texts + low_quality_texts)
    ranker = quality.fit_ranker(docs, pairs_df)
    for corpus_df in (docs, documents(spark, clean_texts)):
        assert (
            collect_by_doc_id(
                quality.drop_low_quality_documents(corpus_df, ranker), "text"
            )
            == clean_texts
        )


def test_keeps_all_documents_without_preference_pairs(spark):
    docs = documents(spark, ["a", None, "### ###"])
    pairs_df = quality.preference_pairs(
        make_df(spark, "doc_id bigint, quality int", [(0, 1)])
    )
    assert (
        quality.drop_low_quality_documents(
            docs, quality.fit_ranker(docs, pairs_df)
        ).count()
        == 3
    )


@pytest.mark.parametrize(
    ("share", "kept"), [(0, 5), (0.2, 4), (0.6, 4), (0.8, 1), (1, 0)]
)
def test_quantile_threshold_keeps_ties(spark, share, kept):
    strengths = [1.0, 2.0, 2.0, 2.0, 3.0]
    threshold = quality.quantile_threshold(
        make_df(spark, "strength double", [(s,) for s in strengths]), share
    )
    assert sum(strength > threshold for strength in strengths) == kept


@pytest.mark.parametrize("count", [2, 3, 4, 9, 40])
def test_decoding_corrects_single_bit_errors(count):
    codewords = language.hadamard_codewords(count)
    assert min((left != right).sum() for left, right in combinations(codewords, 2)) >= 4
    uniform_weights = np.full(codewords.shape, 1 / codewords.shape[1])
    model = language.LanguageModel((), codewords, uniform_weights, np.zeros(0), 0)
    for flip_mask in np.eye(codewords.shape[1]):
        assert list(model.scores(codewords * (3 - 6 * flip_mask)).argmax(axis=1)) == [
            *range(count)
        ]


def test_identifies_language_of_unseen_texts(spark):
    rng = random.Random(3)
    labels = ["aa"] * 200 + [*SYLLABLES] * 20
    rows = [(lang, random_sentence(rng, lang, 30)) for lang in labels] + [
        (None, "x"),
        ("zz", "123"),
    ]
    model = language.fit_language_model(
        make_df(spark, "lang string, text string", rows), max_examples=120
    )
    assert model.languages == tuple(SYLLABLES)

    mixed_text = f"{random_sentence(rng, 'aa', 300)} {random_sentence(rng, 'cc', 5000)}"
    texts = [random_sentence(rng, lang, 5) for lang in SYLLABLES] + [
        mixed_text,
        "ωψ",
        None,
        "",
        "1 € ?",
    ]
    predictions = (
        language.identify_languages(documents(spark, texts), model)
        .sort("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.ambiguous) for row in predictions[:6]] == [
        (lang, False) for lang in [*SYLLABLES, "cc"]
    ]
    assert predictions[6].ambiguous and predictions[6].lang_pred in SYLLABLES
    assert {(row.lang_pred, row.score, row.ambiguous) for row in predictions[7:]} == {
        ("und", 0, True)
    }


@pytest.mark.parametrize(
    ("rows", "predicted"), [([], "und"), ([("aa", "ta ke")], "aa")]
)
def test_handles_zero_or_one_training_language(spark, rows, predicted):
    model = language.fit_language_model(
        make_df(spark, "lang string, text string", rows)
    )
    predictions_df = language.identify_languages(documents(spark, ["word", "7"]), model)
    assert collect_by_doc_id(predictions_df, "lang_pred") == [predicted, "und"]
