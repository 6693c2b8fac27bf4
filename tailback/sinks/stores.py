"""The stores for each record kind and their Spark catalog entries."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailback.folders import Folder
from tailback.records import RecordKind
from tailback.sinks.append_log import AppendLog
from tailback.sinks.fan_out import OutcomeLog
from tailback.sinks.keyed_table import KeyedTable
from tailback.sources.tables import HISTORY

# Sort columns for a topic's messages, most significant first. Broker messages are ordered by
# offset. Messages built directly from an archive are ordered by their record's position in it.
FEED_POSITION = "fetched_at timestamp, snapshot_id bigint, item_index int"
POSITION = f"msg_offset bigint, msg_partition bigint, {FEED_POSITION}"
# The obs_no encoding supports this many partitions per topic, or records per response.
MAX_PARTITIONS, MAX_ITEMS = 2**16, 2**20


@dataclass(frozen=True)
class FlowStores:
    """The destination stores for one topic. Every row includes its message's position."""

    history: AppendLog
    keyed: KeyedTable
    rejects: AppendLog
    outcomes: OutcomeLog


def open_stores(spark: SparkSession, root: str, kind: RecordKind) -> FlowStores:
    """Open the stores for one record kind under a root folder, creating any that are missing.

    The root is also a valid data directory for any job that reads only the history tables.
    """
    folder = f"{root}/{kind.topic}"
    history = HISTORY[kind]
    keyed_schema = f"{kind.stored_schema}, {POSITION}"
    order = StructType.fromDDL(POSITION).names
    reject_schema = "reason string, msg_key binary, msg_value binary"
    return FlowStores(
        history=AppendLog(
            spark, f"{root}/{history.name}.parquet", f"{POSITION}, {history.schema}"
        ),
        keyed=KeyedTable(spark, f"{folder}/keyed", keyed_schema, order=order),
        rejects=AppendLog(spark, f"{folder}/rejects", f"{POSITION}, {reject_schema}"),
        outcomes=OutcomeLog(spark, f"{folder}/outcomes"),
    )


def add_missing_columns(df: DataFrame, schema: str) -> DataFrame:
    """Add any ``schema`` columns missing from ``df`` as typed nulls."""
    missing = (
        field for field in StructType.fromDDL(schema) if field.name not in df.columns
    )
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing}
    )


def as_observations(records: DataFrame) -> DataFrame:
    """Add all ``POSITION`` columns, an ``obs_no`` derived from them, and ``observed_at``."""
    obs_no = F.expr(f"""coalesce(
        try_add(try_multiply(msg_offset, {MAX_PARTITIONS}), msg_partition),
        try_add(try_multiply(snapshot_id, {MAX_ITEMS}), item_index)
    )""")
    with_position = add_missing_columns(records, f"{POSITION}, produced_at timestamp")
    observed_at = F.coalesce("fetched_at", "produced_at")
    return with_position.withColumns({"obs_no": obs_no, "observed_at": observed_at})


def restore(table: KeyedTable, snapshot: DataFrame) -> None:
    """Initialize a keyed table from a snapshot, unless the table has ever been written to.

    Order columns missing from the snapshot are set to null, so any later write takes precedence.
    """
    if not table.was_written():
        table.replace(add_missing_columns(snapshot, table.schema))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_tables(
    spark: SparkSession,
    namespace: str,
    root: str,
    tables: Mapping[RecordKind, KeyedTable],
) -> None:
    """Create a namespace and a view in it for each keyed table, if they do not exist.

    The views read directly from the stores, so SQL sees every batch as soon as it is written.
    """
    # Dropping a namespace deletes its folder, so the stores must be located outside it.
    location = Folder(spark, f"{root}/catalog")
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION {_quote_sql_string(location.uri)}"
    )
    for kind, table in tables.items():
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS `{namespace}`.{kind.topic} "
            f"TBLPROPERTIES ('key' = {_quote_sql_string(','.join(table.key))}) "
            f"AS {table.as_sql(kind.columns)}"
        )
