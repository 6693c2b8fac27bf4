"""Tests for reports and SQL queries over the consumer's stores, using synthetic messages."""

import json
from dataclasses import replace

import pyarrow.parquet as pq

from tailback.records import JAM
from tailback.sources.tables import MESSAGES
from tailback.streaming.consumer import consume
from tailback.streaming.serving import ingest_to_dashboard, open_live_tables
from tests.support import assert_same_rows, at, sorted_rows, make_stream, write_tables


def message(offset, record_id, topic="jams", partition=0, **fields):
    value = json.dumps({"id": record_id, "city": "Alba", **fields}).encode()
    return offset, topic, partition, at(offset), record_id.encode(), value


def test_dashboard_aggregates_latest_message_per_record(spark, tmp_path):
    messages = [
        message(1, "a", street="Oak", delay=999),
        message(1, "a", partition=1, street="Oak", delay=30),
        message(2, "b", street="Elm", delay=30),
        message(3, "c", street="Elm", delay=-1),
        message(4, "d", delay=60),
        message(5, "e", city=None, street="Elm", delay=8),
        message(6, "f", city="Brisa", street="Elm", delay=0),
        message(7, "a", topic="incidents", city="Cala"),
        message(8, "g", topic="Jams"),
    ]
    data_dir = write_tables(tmp_path, topic_messages=messages)
    assert_same_rows(
        ingest_to_dashboard(spark, data_dir, str(tmp_path / "out")),
        [
            ("Alba", 0, 4, at(4), 40.0, "Elm", 30),
            (None, 0, 1, at(5), 8.0, None, None),
            ("Brisa", 0, 1, at(6), 0.0, None, None),
            ("Cala", 1, 0, at(7), None, None, None),
        ],
    )
    report_dir = tmp_path / "out/reports/000001"
    assert sum(pq.read_table(report_dir / "jam_stats")["jams"].to_pylist()) == 6
    assert ("jams", "Alba", 1, "Elm", 2) in sorted_rows(
        pq.read_table(report_dir / "top_streets")
    )


def test_sql_view_reflects_each_micro_batch_while_consumer_runs(spark, tmp_path):
    snapshot_dir = write_tables(
        tmp_path, stored_jams=[{"id": "a", "city": "Alba", "severity": 5}]
    )
    stores = open_live_tables(spark, "served", str(tmp_path / "stores"), snapshot_dir)[
        JAM
    ]
    restored_files = set((tmp_path / "stores/jams/keyed").rglob("*.parquet"))
    overview_rows = []

    class SpySink:
        def write(self, df, batch_id):
            overview_rows.extend(
                sorted_rows(spark.sql("SELECT * FROM served.street_overview"))
            )

    batches = [
        [message(5, "b", severity=2, timestamp=9)],
        [message(6, "a")],
        [message(1, "b", severity=4), message(7, "c", severity=1)],
    ]
    stream = make_stream(spark, tmp_path / "log", MESSAGES, batches)
    consume(
        lambda _: stream,
        {JAM: replace(stores, rejects=SpySink())},
        f"{tmp_path}/progress",
    )
    assert overview_rows == [
        ("Alba", None, 0, 2, 5, 9),
        ("Alba", None, 0, 2, 2, 9),
        ("Alba", None, 0, 3, 2, 9),
    ]
    assert [row_count for _, row_count in sorted_rows(stores.keyed.counts.read())] == [
        2,
        2,
        3,
    ]
    assert restored_files < set((tmp_path / "stores/jams/keyed").rglob("*.parquet"))
