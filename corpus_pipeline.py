"""Turn raw documents into a tokenised training mix.

The pipeline filters out low-quality documents, deduplicates lines and drops near-duplicate
documents, then resamples the rest to the target source weights and tokenises them. Each stage takes
``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and all but the last preserve the
input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.llm import jobs
from tailback.llm.bpe import encode_texts
from tailback.llm.lines import remove_repeated_lines
from tailback.llm.mixing import cycling_weights, mix_sources
from tailback.llm.near_duplicates import drop_near_duplicates
from tailback.llm.quality import drop_low_quality_documents
from tailback.operators.evaluation import spread
from tailback.workspace import materialize, release


def _restore_document_schema(docs: DataFrame, transformed_df: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, as the text may have changed, and select the original columns."""
    columns = [f"`{name.replace('`', '``')}`" for name in docs.columns]
    return transformed_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *columns
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a ranker trained on the labelled data in ``sf_dir``."""
    return drop_low_quality_documents(docs, jobs.quality_ranker(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines. Documents are kept even if they become empty."""
    return _restore_document_schema(docs, remove_repeated_lines(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target word count."""
    weights = cycling_weights(docs, jobs.WEIGHT_CYCLE)
    return _restore_document_schema(
        docs, mix_sources(docs, weights, **jobs.MIX_OPTIONS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row of the mix as ``token_ids``."""
    texts = spread(docs.select("doc_id", "source", "text"))
    encoded = encode_texts(texts, jobs.load_vocabulary())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = jobs.DOCUMENTS.read(spark, sf_dir)
    *preprocessing_stages, (_, last_stage) = STAGES
    for _, stage in preprocessing_stages:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return last_stage(spark, docs, sf_dir)
