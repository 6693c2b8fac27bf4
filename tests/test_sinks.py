"""Tests for the sinks. Hostnames are placeholders; no external services are contacted."""

from dataclasses import replace
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tailback.records import INCIDENT, JAM, coords_to_map
from tailback.session import settings
from tailback.sinks.append_log import AppendLog
from tailback.sinks.connectors import (
    cassandra_table,
    elasticsearch_history,
    kafka_topic,
)
from tailback.sinks.fan_out import (
    Delivery,
    DeliveryError,
    OutcomeLog,
    RetryPolicy,
    fan_out,
)
from tailback.sinks.keyed_table import KeyedTable
from tailback.sinks.stores import POSITION, restore
from tailback.sources.streams import as_message_log, kafka_options
from tailback.sources.tables import MESSAGES
from tailback.streaming.drills import FailingSink
from tailback.streaming.producer import TOPIC_SCHEMA
from tests.support import assert_same_rows, at, make_df

SCHEMA = "id string, value string, version bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, list(values))


def inject_write_failure(df):
    """Return a DataFrame that raises an error while being written."""
    return df.repartition(2).withColumn("value", F.raise_error("id").cast("string"))


def test_append_log_writes_are_idempotent_per_batch(spark, rows, tmp_path):
    log = AppendLog(spark, str(tmp_path), SCHEMA)
    assert log.read().count() == 0
    for batch_id in ("first", "second", "first"):
        log.write(rows(("a", "x", 1), ("a", "x", 1)), batch_id)
    assert log.read().count() == 4


def test_failed_append_leaves_no_partial_output(spark, rows, tmp_path):
    log = AppendLog(spark, str(tmp_path), SCHEMA)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        log.write(inject_write_failure(rows(("a", "x", 1))), "first")
    assert not list(tmp_path.iterdir())
    log.write(rows(("a", "x", 1)), "first")
    assert_same_rows(log.read(), [("a", "x", 1)])


def test_reads_ignore_uncommitted_files(spark, rows, tmp_path):
    rows(("a", "x", 1)).write.parquet(str(tmp_path / "_pending-0"))
    assert AppendLog(spark, str(tmp_path), SCHEMA).read().count() == 0
    assert KeyedTable(spark, str(tmp_path), SCHEMA).read().count() == 0


def test_upsert_keeps_entire_highest_version_row_in_any_batch_order(
    spark, rows, tmp_path
):
    batches = [
        [("a", "old", 1), ("b", "kept", 5)],
        [("a", None, 3), ("a", "y", 2), ("b", "z", None)],
    ]
    for i, ordered_batches in enumerate(permutations(batches)):
        table = KeyedTable(spark, str(tmp_path / str(i)), SCHEMA, order=["version"])
        for batch in (*ordered_batches, ordered_batches[0]):
            table.write(rows(*batch))
        assert_same_rows(table.read(), [("a", None, 3), ("b", "kept", 5)])


def test_failed_write_preserves_existing_rows(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA)
    table.write(rows(("a", "x", 1)))
    for write in (table.write, table.replace):
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            write(inject_write_failure(rows(("a", "y", 2))))
    assert_same_rows(table.read(), [("a", "x", 1)])


def test_compaction_merges_changes_and_deletes_only_own_directories(
    spark, rows, tmp_path
):
    KeyedTable(spark, str(tmp_path), SCHEMA).write(rows(("inherited", "x", 0)))
    existing_dirs = set(tmp_path.iterdir())
    table = KeyedTable(spark, str(tmp_path), SCHEMA, max_parts=3)
    for i in range(9):
        table.write(rows((str(i % 2), "x", i)), f"batch-{i}")
    assert_same_rows(
        table.read(), [("inherited", "x", 0), ("0", "x", 8), ("1", "x", 7)]
    )
    assert table.holds("batch-8")
    assert (
        existing_dirs < set(tmp_path.iterdir()) and len(list(tmp_path.iterdir())) <= 7
    )


def test_small_upserts_do_not_rewrite_a_large_table(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, max_parts=3)
    table.replace(rows(*((str(i), "old", i) for i in range(5000))))
    base_files = set(table.read().inputFiles())
    for i in range(6):
        table.write(rows((str(i), "new", 0)))
    assert base_files < set(table.read().inputFiles())
    assert_same_rows(table.read().groupBy("value").count(), [("new", 6), ("old", 4994)])


def test_restore_skips_non_empty_table(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, order=["version"])
    snapshot_df = rows(("a", "saved", 0), ("b", "saved", 0)).drop("version")
    restore(table, snapshot_df)
    table.write(rows(("a", "new", -5)))
    restore(table, snapshot_df)
    assert_same_rows(table.read(), [("a", "new", -5), ("b", "saved", None)])


@pytest.mark.parametrize(
    ("failures", "skip_failed", "stored"),
    [(1, False, 1), (2, True, 0), (2, False, None)],
)
def test_fan_out_isolates_sink_failures(
    spark, rows, tmp_path, failures, skip_failed, stored
):
    flaky_sink, healthy_sink = (
        AppendLog(spark, str(tmp_path / name), SCHEMA) for name in "ab"
    )
    outcomes = OutcomeLog(spark, str(tmp_path / "outcomes"))
    batch_df = rows(("a", "x", 1))
    deliveries = [
        Delivery("shaky", FailingSink(flaky_sink, failures), batch_df),
        Delivery("steady", healthy_sink, batch_df),
    ]
    policy = RetryPolicy(attempts=2, first_pause_s=0, skip_failed=skip_failed)
    if stored is None:
        with pytest.raises(DeliveryError, match="shaky"):
            fan_out(deliveries, "0", outcomes, policy)
    else:
        fan_out(deliveries, "0", outcomes, policy)
    assert (flaky_sink.read().count(), healthy_sink.read().count()) == (stored or 0, 1)
    assert_same_rows(
        outcomes.read().selectExpr(
            "store", "attempt", "delivered_rows", "error IS NULL"
        ),
        [
            ("shaky", 1, 0, False),
            ("steady", 1, 1, True),
            ("shaky", 2, stored or 0, bool(stored)),
        ],
    )


def capture_sink_output(spark, sink, df, output_dir):
    """Redirect the sink to Parquet and return the rows its connector would receive."""
    replace(sink, format="parquet", options={"path": str(output_dir)}).write(df, "0")
    return spark.read.parquet(str(output_dir))


def test_cassandra_sink_writes_lowercase_columns_and_location_map(spark, tmp_path):
    record = {
        "id": "a",
        "n_thumbs_up": 2,
        "coords": {"longitude": 1.0, "latitude": 2.0},
    }
    records_df = coords_to_map(
        make_df(spark, f"{POSITION}, {INCIDENT.schema}", [record])
    )
    row = capture_sink_output(
        spark, cassandra_table("traffic", INCIDENT), records_df, tmp_path
    ).first()
    assert (row.nthumbsup, row.location) == (2, {"longitude": 1.0, "latitude": 2.0})


def test_elasticsearch_sink_assigns_unique_document_id_per_message(spark, tmp_path):
    jams = [
        {"speed_kmh": 9, "msg_offset": n // 2, "msg_partition": n % 2} for n in range(4)
    ]
    records_df = make_df(spark, f"{POSITION}, {JAM.schema}", jams)
    sink = elasticsearch_history("search.example", "jams", JAM)
    documents_df = capture_sink_output(spark, sink, records_df, tmp_path)
    assert documents_df.select(sink.options["es.mapping.id"]).distinct().count() == 4
    assert documents_df.first().speedKMH == 9


def test_kafka_sink_orders_messages_by_fetch_time_per_key(spark, tmp_path):
    messages = [
        {"fetched_at": at(n), "msg_key": b"a", "msg_value": bytes([n])}
        for n in (2, 0, 1)
    ]
    sink = kafka_topic("broker.example:9092", JAM)
    output_df = capture_sink_output(
        spark, sink, make_df(spark, TOPIC_SCHEMA, messages), tmp_path
    )
    assert output_df.collect() == [(b"a", bytes([n])) for n in range(3)]


def test_kafka_sink_distributes_messages_without_id_across_spark_partitions(spark):
    messages = [{"item_index": i, "msg_key": b"None"} for i in range(99)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        output_df = kafka_topic("broker.example:9092", JAM).shape(
            make_df(spark, TOPIC_SCHEMA, messages)
        )
        assert output_df.select(F.spark_partition_id()).distinct().count() == 4


def test_kafka_source_rows_map_to_message_log_schema(spark):
    metadata_schema = "topic string, partition int, offset long, timestamp timestamp"
    kafka_df = make_df(spark, f"key binary, value binary, {metadata_schema}", [])
    assert as_message_log(kafka_df).dtypes == make_df(spark, MESSAGES.schema, []).dtypes
    options = kafka_options("broker.example:9092", ["jams"], cores=8)
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "earliest",
        "false",
    )
