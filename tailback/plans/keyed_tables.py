"""Keyed table maintenance: provisioning, rebuilds, upserts, reconciliation and archival."""

import hashlib
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.functions.compare import differing_fields
from tailback.functions.times import epoch_millis
from tailback.operators.joins import union_by_name
from tailback.operators.latest import current, aggregate_per_record
from tailback.records import (
    INCIDENT,
    JAM,
    KINDS,
    RecordKind,
    coords_to_map,
    flatten_coords,
)
from tailback.session import map_concurrently
from tailback.sinks.keyed_table import KeyedTable
from tailback.sinks.stores import ensure_tables, open_stores, restore
from tailback.sources.replay import split_into_batches
from tailback.sources.tables import HISTORY, INCIDENT_HISTORY, JAM_HISTORY, STORED
from tailback.workspace import cached, materialize, unique_path

EXPIRY_CUTOFF = datetime(2024, 3, 18, tzinfo=UTC)


def provision(
    spark: SparkSession, namespace: str, root: str, data_dir: str | None = None
) -> None:
    """Create the namespace and its stores if missing, restoring rows from ``data_dir`` if given."""
    tables = {kind: open_stores(spark, root, kind).keyed for kind in KINDS}
    if data_dir:
        for kind, table in tables.items():
            restore(table, STORED[kind].read(spark, data_dir))
    ensure_tables(spark, namespace, root, tables)


def namespace_for(root: str) -> str:
    """Derive a unique catalog namespace from the stores' root path."""
    return f"traffic_{hashlib.sha256(root.encode()).hexdigest()[:12]}"


def describe_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Return the type, key flag, and total and non-null row counts of each catalog table column."""
    table = spark.table(f"`{namespace}`.{name}")
    key_columns = (
        spark.sql(f"SHOW TBLPROPERTIES `{namespace}`.{name} ('key')")
        .first()["value"]
        .split(",")
    )
    column_stats = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(column.lower()).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.lit(column in key_columns).alias("is_key"),
            F.count("*").alias("table_rows"),
            F.count(column).alias("filled_rows"),
        )
        for column, data_type in table.dtypes
    ]
    return table.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def provision_keyed_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Set up a namespace with both keyed tables, restore their saved rows and describe them.

    Provisioning runs twice, so the result shows whether redeployment is idempotent. The namespace
    is derived from the output path; use ``provision`` to choose the name.
    """
    out_dir = out_dir or unique_path(spark, "provision_keyed_tables")
    namespace = namespace_for(out_dir)
    provision(spark, namespace, out_dir, data_dir)
    provision(spark, namespace, out_dir, data_dir)
    return union_by_name(describe_table(spark, namespace, kind.topic) for kind in KINDS)


def rebuild_keyed_table(history: DataFrame, kind: RecordKind, path: str) -> KeyedTable:
    """Overwrite a keyed table with each record's latest observation and observation count."""
    latest = F.max_by(F.struct(*kind.value_columns, "obs_no"), "obs_no").alias("last")
    records = aggregate_per_record(
        history, latest, F.count_distinct("obs_no").alias("observations")
    )
    schema = f"{kind.stored_schema}, obs_no bigint, observations bigint"
    table = KeyedTable(history.sparkSession, path, schema, order=["obs_no"])
    table.replace(coords_to_map(records.select("id", "last.*", "observations")))
    return table


def rebuild_current_incidents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the keyed incident table from the history after data loss or corruption."""
    out_dir = out_dir or unique_path(spark, "rebuild_current_incidents")
    history = INCIDENT_HISTORY.read(spark, data_dir)
    return flatten_coords(
        rebuild_keyed_table(history, INCIDENT, f"{out_dir}/incidents").read()
    )


def open_revision_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a keyed jam table that keeps the latest revision, breaking ties by latest arrival."""
    schema = f"{JAM.stored_schema}, obs_no bigint"
    return KeyedTable(spark, path, schema, order=["update_millis", "obs_no"])


def merge_jams_by_update_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the jam history into the keyed table so that no older revision replaces a newer one.

    ``outcome`` indicates whether each id was inserted, updated or left unchanged.
    """
    out_dir = out_dir or unique_path(spark, "merge_jams_by_update_time")
    stored = STORED[JAM].read(spark, data_dir)
    history = JAM_HISTORY.read(spark, data_dir)
    table = open_revision_table(spark, f"{out_dir}/jams")
    restore(table, stored)
    for batch in split_into_batches(history, "obs_no"):
        table.write(batch.filter(F.col("id").isNotNull()))

    record = F.struct(*JAM.columns)
    outcome = (
        F.when(F.col("original").isNull(), "inserted")
        .when(F.col("original") == record, "unchanged")
        .otherwise("updated")
    )
    merged = table.read().join(
        stored.select("id", record.alias("original")), "id", "left"
    )
    return merged.select(*JAM.columns, outcome.alias("outcome"))


def find_mismatched_ids(
    history: DataFrame, stored: DataFrame, kind: RecordKind
) -> DataFrame:
    """Return the ids whose latest observation does not match the keyed table."""
    record = F.struct(*kind.flat_columns)
    expected = flatten_coords(current(history, *kind.value_columns)).select(
        "id", record.alias("seen")
    )
    actual = flatten_coords(stored).select("id", record.alias("kept"))
    mismatched_fields = differing_fields("seen", "kept", kind.flat_columns)
    status = (
        F.when(F.col("kept").isNull(), "missing")
        .when(F.col("seen").isNull(), "orphan")
        .otherwise("different")
    )
    return (
        expected.join(actual, "id", "full")
        .filter(~F.col("seen").eqNullSafe(F.col("kept")))
        .select(
            F.lit(kind.name).alias("kind"),
            "id",
            status.alias("status"),
            F.when(status == "different", mismatched_fields).alias("differing_fields"),
        )
    )


def reconcile_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the keyed tables with the histories to detect lost writes on either side.

    An id is ``missing`` from the keyed table, an ``orphan`` without history, or ``different``.
    """
    return union_by_name(
        find_mismatched_ids(
            HISTORY[kind].read(spark, data_dir),
            STORED[kind].read(spark, data_dir),
            kind,
        )
        for kind in KINDS
    )


def with_last_activity(stored: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Add ``last_active_millis``, the latest of the publication, update and ``last_seen`` times."""
    time_columns = [
        name for name in ("pub_millis", "update_millis") if name in stored.columns
    ]
    last_active = F.greatest(*time_columns, F.unix_millis("last_seen")).alias(
        "last_active_millis"
    )
    return stored.join(last_seen, "id", "left").select(*stored.columns, last_active)


def archive_expired_rows(
    live: KeyedTable, archive: KeyedTable, last_seen: DataFrame, cutoff: datetime
) -> int:
    """Move rows last active before ``cutoff`` to the archive and return the number moved.

    The archive is written first. If the job fails between the two writes, a rerun completes the
    move without creating duplicates.
    """
    is_expired = F.coalesce(
        F.col("last_active_millis") < epoch_millis(cutoff), F.lit(False)
    )
    with cached(with_last_activity(live.read(), last_seen)) as df:
        expired_count = df.filter(is_expired).count()
        if expired_count:
            archive.write(df.filter(is_expired))
            live.replace(df.filter(~is_expired))
    return expired_count


def expire_keyed_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = EXPIRY_CUTOFF,
) -> DataFrame:
    """Archive keyed rows inactive since the cutoff and report which table holds each row.

    The feed never signals that a record has ended, so the keyed tables would grow without bound.
    """
    out_dir = out_dir or unique_path(spark, "expire_keyed_rows")

    def expire_kind(kind: RecordKind) -> DataFrame:
        tables = {
            tier: KeyedTable(
                spark, f"{out_dir}/{kind.topic}/{tier}", kind.stored_schema
            )
            for tier in ("live", "archive")
        }
        restore(tables["live"], STORED[kind].read(spark, data_dir))
        last_seen = aggregate_per_record(HISTORY[kind].read(spark, data_dir))
        last_seen = materialize(last_seen.select("id", "last_seen"))
        archive_expired_rows(tables["live"], tables["archive"], last_seen, cutoff)
        stored = union_by_name(
            table.read().withColumns({"kind": F.lit(kind.name), "held_in": F.lit(tier)})
            for tier, table in tables.items()
        )
        return with_last_activity(stored, last_seen)

    report = union_by_name(map_concurrently(spark, expire_kind, KINDS))
    return report.select("kind", "id", "last_active_millis", "held_in")
