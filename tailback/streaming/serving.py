"""Serve queries from the consumer's stored tables without rereading the source messages."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailback.functions.compare import all_not_null
from tailback.functions.numbers import null_if_negative
from tailback.operators.joins import union_by_name
from tailback.operators.latest import latest_by
from tailback.plans.dashboard import jam_stats, top_streets
from tailback.plans.keyed_tables import namespace_for, provision
from tailback.records import INCIDENT, JAM, KINDS, STREET_KEYS, RecordKind
from tailback.session import map_concurrently
from tailback.sinks.append_log import AppendLog
from tailback.sinks.fan_out import Sink
from tailback.sinks.files import create_version_folder
from tailback.sinks.stores import POSITION, FlowStores, open_stores
from tailback.sources.tables import MESSAGES
from tailback.streaming.consumer import consume
from tailback.workspace import unique_path

STREET_OVERVIEW = """
    CREATE VIEW IF NOT EXISTS `{namespace}`.street_overview AS
    SELECT city, street, count_if(is_incident) AS incidents, count_if(NOT is_incident) AS jams,
        max(severity) AS max_severity, max(pub_millis) AS newest_pub_millis
    FROM (
        SELECT city, street, false AS is_incident, severity, pub_millis FROM `{namespace}`.jams
        UNION ALL
        SELECT city, street, true, NULL, pub_millis FROM `{namespace}`.incidents
    )
    GROUP BY city, street
"""


def _current_records(stores: FlowStores, *columns: str) -> DataFrame:
    """Return the given columns of the latest message for each id in the stored history."""
    order_by = StructType.fromDDL(POSITION).names
    history_df = (
        stores.history.read()
        .filter(all_not_null("id"))
        .select("id", *order_by, *columns)
    )
    return latest_by(history_df, ["id"], order_by).select(*columns)


def city_overview(stores: Mapping[RecordKind, FlowStores]) -> DataFrame:
    """Return each city's current record counts, mean delay and street with the highest total delay.

    Ties are broken by street name, ascending. Records with a null city get no worst street, since
    their streets could belong to any city.
    """
    incidents_df = _current_records(stores[INCIDENT], *STREET_KEYS, "observed_at")
    jams_df = _current_records(stores[JAM], *STREET_KEYS, "observed_at", "delay_s")
    records_df = union_by_name(
        [
            incidents_df.withColumn("incident", F.lit(1)),
            jams_df.withColumn("jam", F.lit(1)),
        ]
    )
    street_stats_df = records_df.groupBy(*STREET_KEYS).agg(
        F.count("incident").alias("incidents"),
        F.count("jam").alias("jams"),
        F.max("observed_at").alias("last_seen"),
        F.sum(null_if_negative("delay_s")).alias("delay"),
        F.count(null_if_negative("delay_s")).alias("delays"),
    )
    delay = F.col("delay")
    worst_street = F.min(
        F.when(
            all_not_null(*STREET_KEYS) & (delay > 0),
            F.struct(-delay, "street", "delay"),
        )
    )
    return street_stats_df.groupBy("city").agg(
        F.sum("incidents").alias("incidents"),
        F.sum("jams").alias("jams"),
        F.max("last_seen").alias("last_seen"),
        F.try_divide(F.sum(delay.cast("double")), F.sum("delays")).alias(
            "mean_delay_s"
        ),
        worst_street["street"].alias("worst_street"),
        worst_street["delay"].alias("worst_delay_s"),
    )


def ingest_to_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consume the log, run the dashboard reports on the stored histories and summarize each city.

    Each run writes the top streets and jam statistics to a new version directory under ``reports``.
    """
    out_dir = out_dir or unique_path(spark, "ingest_to_dashboard")
    root = f"{out_dir}/stores"
    stores = {kind: open_stores(spark, root, kind) for kind in KINDS}
    consume(
        lambda _: MESSAGES.stream(spark, data_dir), stores, f"{out_dir}/checkpoints"
    )
    reports_dir = create_version_folder(spark, f"{out_dir}/reports")
    map_concurrently(
        spark,
        lambda report: report(spark, root).write.parquet(
            f"{reports_dir}/{report.__name__}"
        ),
        [top_streets, jam_stats],
    )
    return city_overview(stores)


class RowCountLoggingSink:
    """Wraps the sink backing a SQL table and logs the table's row count after each batch.

    The count scans the whole table but reads only the id column.
    """

    def __init__(self, spark: SparkSession, sink: Sink, table_name: str, log_path: str):
        self._spark = spark
        self._store = sink
        self._sql_name = table_name
        self.counts = AppendLog(spark, log_path, "batch_name string, table_rows bigint")

    def write(self, df: DataFrame, batch_name: str) -> None:
        self._store.write(df, batch_name)
        row_count_df = self._spark.table(self._sql_name).agg(
            F.count("*").alias("table_rows")
        )
        self.counts.write(
            row_count_df.withColumn("batch_name", F.lit(batch_name)), batch_name
        )


def open_live_tables(
    spark: SparkSession, namespace: str, root: str, seed_dir: str | None = None
) -> dict[RecordKind, FlowStores]:
    """Register the keyed tables and ``street_overview`` in SQL and return the consumer's stores.

    New tables are seeded with the stored rows in the data directory ``seed_dir``, if given.
    """
    provision(spark, namespace, root, seed_dir)
    spark.sql(STREET_OVERVIEW.format(namespace=namespace))

    def open_stores_with_row_counts(kind: RecordKind) -> FlowStores:
        stores = open_stores(spark, root, kind)
        table_name = f"`{namespace}`.{kind.topic}"
        log_path = f"{root}/{kind.topic}/row_counts"
        return replace(
            stores, keyed=RowCountLoggingSink(spark, stores.keyed, table_name, log_path)
        )

    return {kind: open_stores_with_row_counts(kind) for kind in KINDS}


def query_live_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consume messages into the keyed SQL tables and return their ``street_overview`` view."""
    out_dir = out_dir or unique_path(spark, "query_live_tables")
    namespace = namespace_for(f"{out_dir}/stores")
    stores = open_live_tables(spark, namespace, f"{out_dir}/stores", data_dir)
    consume(
        lambda _: MESSAGES.stream(spark, data_dir), stores, f"{out_dir}/checkpoints"
    )
    return spark.table(f"`{namespace}`.street_overview")
