"""File output helpers: atomic folder writes, versioned folders and partition overwrites."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tailback.folders import Folder


def write_folder_atomically(writer: DataFrameWriter, parent: Folder, name: str) -> None:
    """Write rows to a new subfolder atomically, so readers never see partial output.

    Files are written to a hidden staging folder, which is then renamed. Like Spark's streaming
    checkpoints, this requires a file system with atomic renames.
    """
    staging = parent / f"_pending-{uuid.uuid4().hex}"
    try:
        writer.parquet(staging.path)
        staging.move_to(parent / name)
    except Exception:
        staging.remove()
        raise


def create_version_folder(spark: SparkSession, path: str) -> str:
    """Create the next version subfolder and return its path. Earlier versions are unchanged."""
    folder = Folder(spark, path).create()
    latest_version = max(
        (int(name) for name in folder.names() if name.isdecimal()), default=0
    )
    return (folder / f"{latest_version + 1:06d}").create().path


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df``.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def overwrite_partitions_and_read(
    df: DataFrame, path: str, *partition_by: str
) -> DataFrame:
    """Call ``overwrite_partitions``, then read back the full table."""
    overwrite_partitions(df, path, *partition_by)
    spark = df.sparkSession
    table_folder = Folder(spark, path).create()
    return spark.read.schema(df.schema).parquet(table_folder.path).select(*df.columns)
