"""Tests for rerunning jobs in the same output directory after the input grows or changes."""

import pytest

from tailback.plans import keyed_tables, message_log
from tailback.sources.tables import (
    INCIDENT_HISTORY,
    JAM_HISTORY,
    MESSAGES,
    REGIONS,
    SNAPSHOTS,
)
from tailback.streaming import drills, producer, tracking, windows
from tests.support import (
    assert_same_rows,
    at,
    expected_result,
    table_rows,
    write_rows,
    write_tables,
)

UNORDERED_STREAM_CASES = [
    (producer.poll_feed_stream, SNAPSHOTS),
    (drills.resume_traffic_ingest, MESSAGES),
]
ORDERED_STREAM_CASES = [
    (tracking.stream_incident_changes, INCIDENT_HISTORY),
    (tracking.stream_jam_escalations, JAM_HISTORY),
]


@pytest.mark.parametrize(
    ("job", "table"), UNORDERED_STREAM_CASES + ORDERED_STREAM_CASES
)
def test_restart_ingests_rewritten_table_and_removes_replay_files(
    spark, awkward, tmp_path, job, table
):
    rows = table_rows(awkward, table)
    if (job, table) in ORDERED_STREAM_CASES:
        initial_rows = sorted(rows, key=lambda row: row["obs_no"])[: len(rows) // 2]
    else:
        initial_rows = rows[::2]
    tables = {table.name: initial_rows, REGIONS.name: table_rows(awkward, REGIONS)}
    job(spark, write_tables(tmp_path / "data", **tables), str(tmp_path / "out"))
    assert_same_rows(
        job(spark, awkward, str(tmp_path / "out")), expected_result(job, awkward)
    )
    assert not list((tmp_path / "out" / "replay").rglob("*.parquet"))


@pytest.mark.parametrize(("job", "table"), UNORDERED_STREAM_CASES)
def test_multi_file_table_is_streamed_without_staging(
    spark, awkward, tmp_path, job, table
):
    rows = table_rows(awkward, table)
    data_dir = tmp_path / "data"
    write_rows(
        data_dir / "feed_regions.parquet", REGIONS.schema, table_rows(awkward, REGIONS)
    )
    for parts in ([0, 1], [2]):
        for part in parts:
            part_path = data_dir / f"{table.name}.parquet" / f"part {part}.parquet"
            write_rows(part_path, table.schema, rows[part::3])
        result = job(spark, str(data_dir), str(tmp_path / "out"))
    assert_same_rows(result, expected_result(job, awkward))
    assert not (tmp_path / "out" / "replay" / "inbox").exists()
    assert len(list(next((tmp_path / "out").rglob("commits")).glob("[0-9]"))) == 3


def test_pre_epoch_hourly_windows_close_across_restart(spark, tmp_path):
    start = -60 * 24 * 366 * 60
    observations = [
        {"obs_no": hour, "observed_at": at(start + 60 * hour + 40), "city": "Alba"}
        for hour in range(7)
    ]
    for count in (3, 7):
        data_dir = write_tables(tmp_path / "data", jam_history=observations[:count] * 2)
        result = windows.stream_closed_hours(spark, data_dir, str(tmp_path / "out"))
        assert_same_rows(
            result, [("Alba", at(start + 60 * hour), 1) for hour in range(count - 1)]
        )
    assert (
        windows.ClosedHours(spark, str(tmp_path / "out")).open_hours.read().count() == 1
    )


def test_republishing_overwrites_topics(spark, tmp_path):
    for ids in ("ac", "ab"):
        data_dir = write_tables(
            tmp_path / "data", stored_jams=[{"id": jam_id} for jam_id in ids]
        )
        messages = message_log.republish_keyed_tables(
            spark, data_dir, str(tmp_path / "out")
        )
        assert_same_rows(messages.select("msg_key"), [(jam_id,) for jam_id in ids])


def test_rerun_does_not_repopulate_fully_expired_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", stored_jams=[{"id": "old", "pub_millis": 0}]
    )
    keyed_tables.expire_keyed_rows(spark, data_dir, str(tmp_path / "out"))
    initial_files = set((tmp_path / "out").rglob("*"))
    rerun_result = keyed_tables.expire_keyed_rows(
        spark, data_dir, str(tmp_path / "out")
    )
    assert_same_rows(rerun_result, [("jam", "old", 0, "archive")])
    assert set((tmp_path / "out").rglob("*")) == initial_files
