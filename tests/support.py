"""Helpers for building test data and comparing results."""

import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailback.jobs import Job, equivalent_sql
from tailback.sources.tables import HISTORY, MESSAGES, REGIONS, SNAPSHOTS, STORED, Table

TABLES = (REGIONS, SNAPSHOTS, MESSAGES, *HISTORY.values(), *STORED.values())
# Without its native library, Hadoop spawns a process per local file, so minimize file writes.
LOCAL_SESSION = {
    "spark.master": "local[4]",
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "3g",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}
MONDAY = datetime(2024, 3, 4, tzinfo=UTC)


def at(minutes: float) -> datetime:
    return MONDAY + timedelta(minutes=minutes)


def arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_rows(path: Path, schema: str, rows: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)


def write_tables(data_dir: Path, **rows_by_table: list) -> str:
    """Write all tables as Parquet and return the directory. Unspecified tables are empty."""
    for table in TABLES:
        rows = rows_by_table.get(table.name, [])
        write_rows(data_dir / f"{table.name}.parquet", table.schema, rows)
    return str(data_dir)


def make_stream(
    spark: SparkSession, input_dir: Path, table: Table, batches: list[list]
) -> DataFrame:
    """Create a streaming DataFrame that reads the given batches in order, one per micro-batch."""
    for batch_id, rows in enumerate(batches):
        write_rows(input_dir / f"{batch_id}.parquet", table.schema, rows)
        os.utime(input_dir / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))
    reader = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1)
    return reader.parquet(str(input_dir))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def expected_result(job: Job, data_dir: str) -> pa.Table:
    return run_sql(data_dir, equivalent_sql(job))


def table_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _recent_stages(spark: SparkSession) -> list:
    jvm_context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    jvm_context.listenerBus().waitUntilEmpty()
    no_filter = gateway.jvm.java.util.ArrayList()
    no_quantiles = gateway.new_array(gateway.jvm.double, 0)
    stages = jvm_context.statusStore().stageList(
        no_filter, False, False, no_quantiles, no_filter
    )
    return list(map(stages.apply, range(stages.size())))


def rows_scanned(spark: SparkSession) -> dict[int, int]:
    """Map each recent stage ID to the number of rows it read from files and caches."""
    return {stage.stageId(): stage.inputRecords() for stage in _recent_stages(spark)}


def rows_shuffled(spark: SparkSession) -> dict[int, int]:
    """Map each recent stage ID to the number of shuffle records it wrote."""
    return {
        stage.stageId(): stage.shuffleWriteRecords() for stage in _recent_stages(spark)
    }


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [f"{value:.6e}" for value in row if isinstance(value, float)]


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps converted to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]
    return sorted(rows, key=_sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows match in any order, comparing floats with a small tolerance."""
    actual_rows = sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else sorted_rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"
