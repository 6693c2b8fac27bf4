"""Jobs that run the corpus operators on a data directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.llm import quality
from tailback.llm.bpe import Vocabulary, encode_texts
from tailback.llm.language import fit_language_model, identify_languages
from tailback.llm.license_scan import scan_licenses
from tailback.llm.lines import remove_repeated_lines
from tailback.llm.mixing import cycling_weights, plan_mix
from tailback.llm.near_duplicates import group_near_duplicates
from tailback.llm.neighbours import nearest_neighbours
from tailback.llm.secret_scan import GENERIC_RULES, find_secrets
from tailback.operators.evaluation import spread
from tailback.sources.tables import Table
from tailback.workspace import materialize

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality bigint")

QUERY_EVERY, NEIGHBOURS = 20, 20
WEIGHT_CYCLE = [5.0, 2.0, 1.0]
MIX_OPTIONS = {"volume": 1.5, "max_epochs": 2.0}
FOLDS = 5
QUALITY_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_50k.json"


def held_out() -> Column:
    """Flag documents in the 20% holdout set excluded from training; null if ``doc_id`` is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0).alias("held_out")


def quality_ranker(spark: SparkSession, data_dir: str) -> quality.Ranker:
    """Fit a quality ranker on the labelled documents outside the holdout set."""
    docs = DOCUMENTS.read(spark, data_dir)
    labels = (
        LABELS.read(spark, data_dir)
        .filter(~held_out())
        .join(docs, "doc_id", "left_semi")
    )
    return quality.fit_ranker(docs, quality.preference_pairs(labels))


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(vectors, queries, NEIGHBOURS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan per-document word counts for a data mix of 150% of the corpus, capped at two epochs."""
    docs = DOCUMENTS.read(spark, data_dir)
    plan = plan_mix(docs, cycling_weights(docs, WEIGHT_CYCLE), **MIX_OPTIONS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document from 0 to 1, scaled so that the rejected quantile lies below 0.3."""
    docs = spread(DOCUMENTS.read(spark, data_dir))
    ranked = materialize(
        docs.select("doc_id", quality_ranker(spark, data_dir).strength())
    )
    score = quality.score(
        F.col("strength"), quality.quantile_threshold(ranked), QUALITY_THRESHOLD
    )
    predicted = (score >= QUALITY_THRESHOLD).cast("int")
    return ranked.select(
        "doc_id",
        held_out(),
        score.alias("score"),
        predicted.alias("predicted"),
        "strength",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the documents outside the holdout set and predict every document's language."""
    docs = DOCUMENTS.read(spark, data_dir)
    predictions = identify_languages(
        spread(docs), fit_language_model(docs.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "ambiguous")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their most restrictive category and matching sentences."""
    return scan_licenses(spread(DOCUMENTS.read(spark, data_dir))).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "license_category",
        F.array_join("license_sentences", ",").alias("license_sentences"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are near-duplicates of an earlier line in the corpus."""
    cleaned = remove_repeated_lines(DOCUMENTS.read(spark, data_dir))
    return cleaned.select("doc_id", "text", "lines_removed")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document; return its token count and digests of both results."""
    docs = spread(DOCUMENTS.read(spark, data_dir).select("doc_id", "text"))
    ids = F.col("token_ids")
    return encode_texts(docs, load_vocabulary(tokenizer_dir), round_trip=True).select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, using the minimum ``doc_id`` as the group id."""
    grouped = group_near_duplicates(spread(DOCUMENTS.read(spark, data_dir)))
    is_duplicate = ~F.col("doc_id").eqNullSafe(F.col("group_id"))
    return grouped.select("doc_id", "group_id", is_duplicate.alias("is_copy"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a span digest for the generic kinds."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_secrets(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
