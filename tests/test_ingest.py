"""Tests for the producer and consumer across micro-batches, restarts and failures."""

import json
import random
from dataclasses import replace

import pytest

from tailback.cli import main
from tailback.jobs import all_jobs
from tailback.operators.joins import union_by_name
from tailback.plans.archive import region_catalog
from tailback.plans.dashboard import jam_stats, top_streets
from tailback.records import INCIDENT, JAM, KINDS
from tailback.sinks.fan_out import RetryPolicy
from tailback.sinks.stores import open_stores, restore
from tailback.sources.replay import split_into_batches, replay
from tailback.sources.tables import JAM_HISTORY, MESSAGES, SNAPSHOTS
from tailback.streaming import runner
from tailback.streaming.consumer import (
    consume,
    count_by_city,
    feed_to_city_counts,
    ingest_jam_stream,
)
from tailback.streaming.drills import FailingSink
from tailback.streaming.producer import Producer, open_topics
from tests.support import (
    assert_same_rows,
    at,
    expected_result,
    make_df,
    make_stream,
    table_rows,
    write_rows,
)


def open_all_stores(spark, base_dir):
    return {kind: open_stores(spark, str(base_dir / "stores"), kind) for kind in KINDS}


def test_sink_failure_stops_both_queries_and_restart_is_idempotent(
    spark, awkward, tmp_path
):
    stores, checkpoints = open_all_stores(spark, tmp_path), str(
        tmp_path / "checkpoints"
    )
    log = MESSAGES.stream(spark, awkward)
    failing_stores = {
        **stores,
        JAM: replace(stores[JAM], keyed=FailingSink(stores[JAM].keyed)),
    }
    with pytest.raises(Exception, match="was not stored"):
        consume(
            lambda _: log,
            failing_stores,
            checkpoints,
            every="1 second",
            policy=RetryPolicy(attempts=1),
        )
    assert not spark.streams.active
    assert (stores[JAM].history.read().count(), stores[JAM].keyed.is_empty()) == (
        240,
        True,
    )

    stores = open_all_stores(spark, tmp_path)
    consume(lambda _: log, stores, checkpoints)
    assert [stores[kind].history.read().count() for kind in KINDS] == [240, 240]
    assert not stores[JAM].keyed.is_empty()

    files_before = set((tmp_path / "stores").rglob("*"))
    consume(lambda _: log, stores, checkpoints)
    assert set((tmp_path / "stores").rglob("*")) == files_before


def test_new_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    stores = {JAM: open_all_stores(spark, tmp_path)[JAM]}
    for offset in range(2):
        message = (offset, "jams", 0, at(0), None, b'{"id": %d}' % offset)
        log = make_stream(spark, tmp_path / f"log-{offset}", MESSAGES, [[message]])
        consume({JAM: log}.get, stores, str(tmp_path / f"checkpoints-{offset}"))
    assert_same_rows(stores[JAM].history.read().select("id"), [("0",), ("1",)])


def test_keyboard_interrupt_stops_all_queries(spark, awkward, tmp_path):
    def start_then_interrupt():
        log = MESSAGES.stream(spark, awkward)
        yield runner.start(log, lambda *_: None, str(tmp_path), every="1 second")
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        runner.await_queries(start_then_interrupt())
    assert not spark.streams.active


def test_producer_quarantines_malformed_responses(spark, tmp_path):
    # The HTML error page is synthetic.
    responses = [
        (1, "u", at(0), "<html>"),
        (2, "u", at(1), '{"alerts": [{}, {"id": 1}]}'),
    ]
    regions = make_df(
        spark, "entry_no bigint, region_name string, url string", [(1, "alba", "u")]
    )
    topics = open_topics(spark, str(tmp_path / "topics"))
    producer = Producer(spark, str(tmp_path), topics, regions)
    producer.follow(make_stream(spark, tmp_path / "saved", SNAPSHOTS, [responses]))

    receipts = producer.receipts.read().select(
        "snapshot_id", "region_name", "status", "body"
    )
    assert_same_rows(
        receipts, [(1, "alba", "malformed", "<html>"), (2, "alba", "ok", None)]
    )
    assert_same_rows(topics[INCIDENT].read().select("msg_key"), [(b"None",), (b"1",)])
    delivered = producer.outcomes.read().select("store", "delivered_rows")
    assert_same_rows(delivered, [("incidents", 2), ("jams", 0), ("receipts", 2)])


def test_replay_preserves_order_and_resumes_after_interruption(spark, tmp_path):
    numbers = [n * n for n in range(60)] + [0] * 5
    df = make_df(spark, "n bigint", [(n,) for n in reversed(numbers)])
    batches = []

    def drain(stream):
        def collect_batch(batch, _):
            batches.append(sorted(row.n for row in batch.collect()))

        runner.await_queries(
            [runner.start(stream, collect_batch, str(tmp_path / "checkpoint"))]
        )

    drain(next(replay(df, "n", str(tmp_path / "replay"))))
    for replay_stream in replay(df, "n", str(tmp_path / "replay")):
        drain(replay_stream)
    # On resume, the remaining rows are split into three new batches.
    assert len(batches) == 4 and [n for batch in batches for n in batch] == sorted(
        numbers
    )


def test_replay_rejects_new_rows_below_high_water_mark(spark, tmp_path):
    def run_replay(*numbers):
        return list(
            replay(
                make_df(spark, "n bigint", [(n,) for n in numbers]), "n", str(tmp_path)
            )
        )

    run_replay(-3, -1)
    run_replay(-3, -1, -1, 4)
    with pytest.raises(ValueError, match="before n 4"):
        run_replay(-3, -2, -1, 4)


@pytest.mark.parametrize("count", [3, 12])
def test_batches_cover_all_rows_in_order(spark, count):
    numbers = [-(2**63), *(n * n for n in range(60)), 2**63 - 1]
    batches = split_into_batches(
        make_df(spark, "n bigint", [(n,) for n in reversed(numbers)]), "n", count
    )
    assert len(batches) == count
    assert [n for batch in batches for (n,) in sorted(batch.collect())] == numbers


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="topic_messages"):
        MESSAGES.stream(spark, str(tmp_path))


def test_cli_ingests_snapshots_into_catalog_tables(spark, awkward, tmp_path):
    source, topics, stores = (
        str(tmp_path / name) for name in ("saved", "topics", "stores")
    )
    responses = table_rows(awkward, SNAPSHOTS)
    main(["provision", "--namespace", "commands", "--stores", stores])
    assert spark.table("commands.jams").count() == 0
    for batch in range(2):
        write_rows(
            tmp_path / "saved" / f"{batch}.parquet",
            SNAPSHOTS.schema,
            responses[batch::2],
        )
        main(
            [
                "produce",
                "--snapshots",
                source,
                "--topics",
                topics,
                "--state",
                f"{tmp_path}/state",
            ]
        )
        main(
            [
                "consume",
                "--topics",
                topics,
                "--stores",
                stores,
                "--checkpoints",
                f"{tmp_path}/c",
            ]
        )

    expected = expected_result(feed_to_city_counts, awkward)
    assert_same_rows(count_by_city(open_all_stores(spark, tmp_path)), expected)
    catalog_records = union_by_name(
        spark.table(f"commands.{kind.topic}") for kind in KINDS
    )
    assert catalog_records.count() == sum(expected["records"].to_pylist())


def test_analytics_jobs_run_on_consumer_output(spark, tmp_path):
    def jam_message(offset, partition, jam_id, street, delay):
        record = {
            "id": jam_id,
            "city": "Alba",
            "street": street,
            "delay": delay,
            "timestamp": delay,
        }
        return offset, "jams", partition, at(offset), None, json.dumps(record).encode()

    incident = (
        0,
        "incidents",
        0,
        at(0),
        None,
        b'{"id": 1, "city": "Alba", "street": "Low"}',
    )
    late_batch = [jam_message(1, 1, 1, "Low", 99), jam_message(2, 1, 2, "High", 50)]
    batches = [[jam_message(2, 0, 1, "High", 30), incident], late_batch]
    log = make_stream(spark, tmp_path / "log", MESSAGES, batches)
    stores = str(tmp_path / "stores")
    consume(
        lambda _: log, open_all_stores(spark, tmp_path), str(tmp_path / "checkpoints")
    )

    assert_same_rows(
        top_streets(spark, stores).drop("city", "street_rank"),
        [("incidents", "Low", 1), ("jams", "High", 2), ("delay", "High", 80)],
    )
    assert_same_rows(
        jam_stats(spark, stores).select("jams", "median_delay_s"), [(2, 40.0)]
    )
    observations = JAM_HISTORY.read(spark, stores).select("observed_at")
    assert_same_rows(observations, [(at(1),), (at(2),), (at(2),)])

    def run_cli(*args):
        main([*args, "--data", stores, "--result", str(tmp_path / args[0])])
        return spark.read.parquet(str(tmp_path / args[0]))

    hits = run_cli(
        "search", "jams", "--equal", "city", "Alba", "--street", "IG", "--limit", "1"
    )
    assert_same_rows(hits.select("id", "total_hits"), [("2", 2)])
    summary = run_cli("summarize", "jams", "--by", "street")
    assert_same_rows(summary.select("street", "jams"), [("High", 2)])


def test_jobs_can_be_listed_and_run_by_name(spark, awkward, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        all_jobs()
    )
    main(
        [
            "run",
            "region_catalog",
            "--data",
            awkward,
            "--result",
            str(tmp_path / "result"),
        ]
    )
    result = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(result, expected_result(region_catalog, awkward))


def test_cli_forwards_supported_job_options_and_rejects_others(
    spark, awkward, tmp_path
):
    options = [
        "--data",
        awkward,
        "--cutoff",
        "2024-03-11",
        "--result",
        str(tmp_path / "result"),
    ]
    with pytest.raises(SystemExit, match="cutoff"):
        main(["run", "jam_stats", *options])
    main(["run", "forecast_city_jams", *options])
    forecast = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(forecast.selectExpr("min(hour_start)"), [(at(7 * 24 * 60),)])
