"""Tests for table maintenance jobs: idempotency, incremental loads and quarantine."""

import pytest

from tailback.operators.latest import aggregate_per_record
from tailback.plans import archive, daily, history, keyed_tables, message_log
from tailback.records import JAM
from tailback.sinks.keyed_table import KeyedTable
from tailback.sources.tables import INCIDENT_HISTORY, JAM_HISTORY, MESSAGES, SNAPSHOTS
from tests.support import (
    assert_same_rows,
    at,
    expected_result,
    make_df,
    table_rows,
    write_tables,
)

DAY = 24 * 60


def make_observation(obs_no, minute, **fields):
    return {"obs_no": obs_no, "observed_at": at(minute), **fields}


@pytest.mark.parametrize(
    "job",
    [
        keyed_tables.rebuild_current_incidents,
        keyed_tables.merge_jams_by_update_time,
        daily.city_daily_report,
    ],
)
def test_job_is_idempotent(spark, awkward, tmp_path, job):
    job(spark, awkward, str(tmp_path))
    assert_same_rows(job(spark, awkward, str(tmp_path)), expected_result(job, awkward))


def test_incremental_run_appends_only_new_messages(spark, awkward, tmp_path):
    job = message_log.append_incident_history
    out_dir = str(tmp_path / "out")
    initial_dir = write_tables(
        tmp_path / "data", topic_messages=table_rows(awkward, MESSAGES)[:100]
    )
    job(spark, initial_dir, out_dir)
    assert_same_rows(job(spark, awkward, out_dir), expected_result(job, awkward))


def test_expired_rows_are_archived_unchanged_exactly_once(spark, tmp_path):
    live_table, archive_table = (
        KeyedTable(spark, str(tmp_path / name), JAM.stored_schema) for name in "ab"
    )
    expired_row = {"id": "stale", "city": "Alba", "pub_millis": 0}
    retained_rows = [{"id": "sighted", "pub_millis": 0}, {"id": "timeless"}]
    live_table.replace(make_df(spark, JAM.stored_schema, [expired_row, *retained_rows]))
    observations = aggregate_per_record(
        make_df(spark, JAM_HISTORY.schema, [make_observation(1, 0, id="sighted")])
    )

    assert [
        keyed_tables.archive_expired_rows(
            live_table, archive_table, observations, at(0)
        )
        for _ in range(2)
    ] == [1, 0]
    assert_same_rows(
        archive_table.read(), make_df(spark, JAM.stored_schema, [expired_row])
    )
    assert_same_rows(
        live_table.read(), make_df(spark, JAM.stored_schema, retained_rows)
    )


def test_compaction_overwrites_only_affected_partitions(spark, tmp_path):
    monday = make_observation(1, 0, id="a")
    tuesday = make_observation(2, DAY, id="b")
    history.compact(
        make_df(spark, JAM_HISTORY.schema, [monday, monday, tuesday]),
        JAM,
        str(tmp_path),
    )
    monday_files = set((tmp_path / "obs_date=2024-03-04").iterdir())

    corrected_row = make_observation(3, DAY, city="Alba")
    updates_df = make_df(
        spark, JAM_HISTORY.schema, [corrected_row, make_observation(4, DAY)]
    )
    history.compact(updates_df, JAM, str(tmp_path))
    assert set((tmp_path / "obs_date=2024-03-04").iterdir()) == monday_files
    stored_df = spark.read.parquet(str(tmp_path)).drop("obs_date")
    assert_same_rows(
        stored_df, make_df(spark, JAM_HISTORY.schema, [monday, corrected_row])
    )


def test_late_row_refreshes_only_its_date_partition(spark, tmp_path):
    report = daily.DailyReport(spark, str(tmp_path))
    empty_incidents = make_df(spark, INCIDENT_HISTORY.schema, [])
    initial_rows = [
        make_observation(1, 0, id="a", delay_s=10),
        make_observation(2, DAY, id="a", delay_s=20),
    ]
    report.add(
        daily.daily_observations(
            empty_incidents, make_df(spark, JAM_HISTORY.schema, initial_rows)
        )
    )
    tuesday_files = set((tmp_path / "report" / "obs_date=2024-03-05").iterdir())

    late_rows = [make_observation(3, 5, id="a", delay_s=70, severity=4)]
    report.add(
        daily.daily_observations(
            empty_incidents, make_df(spark, JAM_HISTORY.schema, late_rows)
        )
    )
    assert set((tmp_path / "report" / "obs_date=2024-03-05").iterdir()) == tuesday_files
    assert_same_rows(
        report.read(),
        [(None, at(0).date(), 0, 0, 1, 1, 70), (None, at(DAY).date(), 0, 0, 1, 0, 20)],
    )


def test_quarantined_responses_preserve_raw_body(spark, awkward, tmp_path):
    statuses_df = archive.parse_snapshots(spark, awkward, str(tmp_path))
    snapshots = SNAPSHOTS.read(spark, awkward)
    invalid_df = snapshots.join(
        statuses_df.filter("status != 'ok'"), "snapshot_id", "left_semi"
    )
    stored_df = spark.read.parquet(str(tmp_path / "quarantine" / "*"))
    assert_same_rows(stored_df.select(*snapshots.columns), invalid_df)


def test_quarantined_messages_preserve_raw_key_and_value(spark, awkward, tmp_path):
    invalid_df = message_log.quarantine_messages(spark, awkward, str(tmp_path))
    messages = MESSAGES.read(spark, awkward)
    stored_df = spark.read.parquet(str(tmp_path / "quarantine" / "*")).select(
        *messages.columns
    )
    assert stored_df.intersect(messages).count() == invalid_df.count() > 0
