"""Streaming sources for Parquet directories and Kafka topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Approximate per-core input limits for each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 128 * 2**20
BATCH_MESSAGES_PER_CORE = 1_000_000
# By default Spark ignores files over a week older than the newest one, such as restored files.
_MAX_FILE_AGE = "36500d"


def file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    paced: bool = True,
    file_names: str = "*",
) -> DataFrame:
    """Stream each matching Parquet file under ``path`` once, including files that arrive later.

    If ``paced`` is false, rate limiting is off and each micro-batch reads all available files.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if paced:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * cores)
    return reader.parquet(path, recursiveFileLookup=True, pathGlobFilter=file_names)


def kafka_options(servers: str, topics: Sequence[str], cores: int) -> dict[str, str]:
    """Build options that start at the earliest offset, tolerate data loss and use every core.

    ``minPartitions`` splits offset ranges across tasks, so a single-partition topic is still
    parsed in parallel.
    """
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": str(cores),
        "maxOffsetsPerTrigger": str(BATCH_MESSAGES_PER_CORE * cores),
    }


def as_message_log(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message log schema."""
    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        "topic",
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("timestamp").alias("produced_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def kafka_stream(spark: SparkSession, servers: str, topics: Sequence[str]) -> DataFrame:
    """Read Kafka topics as a stream. Requires Spark's Kafka connector on the classpath."""
    options = kafka_options(servers, topics, spark.sparkContext.defaultParallelism)
    return as_message_log(spark.readStream.format("kafka").options(**options).load())
