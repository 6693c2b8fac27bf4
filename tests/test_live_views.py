"""Tests for streaming views across micro-batches, injected crashes and replays."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tailback.operators import joins
from tailback.sinks.append_log import AppendLog
from tailback.sinks.keyed_table import KeyedTable
from tailback.sources.replay import replay
from tailback.sources.tables import INCIDENT_HISTORY, JAM_HISTORY, MESSAGES
from tailback.streaming import accident_jams, boards, tracking, windows
from tests.support import (
    assert_same_rows,
    at,
    expected_result,
    sorted_rows,
    rows_scanned,
    make_stream,
    table_rows,
    write_tables,
)


def shuffled(rows):
    random.Random(1).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def by_arrival(rows):
    """Split rows into three batches in arrival order, overlapping to simulate redelivery."""
    rows.sort(key=lambda row: row["obs_no"])
    third = len(rows) // 3
    return [rows[:third], rows[third - 50 : 2 * third], rows[2 * third - 50 :]]


@pytest.fixture
def crashes(monkeypatch):
    """Inject one crash before and one after each table write in the second non-empty batch."""
    triggered, batch_indexes = set(), {}

    def crash_once(table, batch, phase):
        crash_point = (table.folder.path, phase)
        if (
            batch_indexes.setdefault(batch, len(batch_indexes)) == 1
            and crash_point not in triggered
        ):
            triggered.add(crash_point)
            raise ConnectionError("staged crash")

    def inject_crashes(write):
        def crashing_write(table, rows, batch):
            crash_once(table, batch, "before")
            write(table, rows, batch)
            crash_once(table, batch, "after")

        return crashing_write

    for sink_cls, method in (
        (KeyedTable, "write"),
        (KeyedTable, "replace"),
        (AppendLog, "write"),
    ):
        monkeypatch.setattr(sink_cls, method, inject_crashes(getattr(sink_cls, method)))
    yield
    assert triggered


def retry_on_injected_crash(operation):
    while True:
        try:
            return operation()
        except Exception as error:
            if "staged crash" not in str(error):
                raise


def run_view_to_completion(view_factory, stream):
    return retry_on_injected_crash(lambda: view_factory().follow(stream).read())


@pytest.mark.parametrize(
    ("view", "job", "table", "batches"),
    [
        (windows.MessageHistogram, windows.stream_time_histogram, MESSAGES, shuffled),
        (windows.CityCongestion, windows.stream_city_congestion, JAM_HISTORY, shuffled),
        (boards.CityBoard, boards.stream_city_board, JAM_HISTORY, shuffled),
        (
            tracking.ClearedIncidents,
            tracking.stream_cleared_incidents,
            INCIDENT_HISTORY,
            shuffled,
        ),
        (
            tracking.IncidentChanges,
            tracking.stream_incident_changes,
            INCIDENT_HISTORY,
            by_arrival,
        ),
        (
            tracking.JamEscalations,
            tracking.stream_jam_escalations,
            JAM_HISTORY,
            by_arrival,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "table"),
)
def test_batching_and_crashes_do_not_change_result(
    spark, awkward, tmp_path, crashes, view, job, table, batches
):
    stream = make_stream(
        spark, tmp_path / "input", table, batches(table_rows(awkward, table))
    )
    result = run_view_to_completion(lambda: view(spark, str(tmp_path / "view")), stream)
    assert_same_rows(result, expected_result(job, awkward))


def test_replay_preserves_state_across_steps_and_crashes(
    spark, awkward, tmp_path, crashes
):
    job = tracking.stream_jam_escalations
    result = retry_on_injected_crash(lambda: job(spark, awkward, str(tmp_path)))
    assert_same_rows(result, expected_result(job, awkward))


def test_replay_commits_one_micro_batch_per_step(spark, awkward, tmp_path):
    steps = replay(
        INCIDENT_HISTORY.read(spark, awkward), "obs_no", str(tmp_path / "replay"), 4
    )
    result = tracking.IncidentChanges(spark, str(tmp_path)).follow_replay(steps).read()
    assert_same_rows(result, expected_result(tracking.stream_incident_changes, awkward))
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]"))) == 4


def test_accident_jam_join_is_independent_of_arrival_order(
    spark, awkward, tmp_path, crashes
):
    incidents, jams = (
        make_stream(
            spark, tmp_path / table.name, table, shuffled(table_rows(awkward, table))
        )
        for table in (INCIDENT_HISTORY, JAM_HISTORY)
    )
    result = run_view_to_completion(
        lambda: accident_jams.AccidentJams(spark, str(tmp_path / "view")),
        accident_jams.union_accidents_and_jams(incidents, jams),
    )
    assert_same_rows(
        result, expected_result(accident_jams.stream_accident_jams, awkward)
    )


def test_accident_jam_join_handles_observation_gaps_on_skewed_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 8)
    rng = random.Random(1)

    def generate_observations(record_count):
        for record_id in range(record_count):
            minute = rng.randrange(-90, 90)
            for _ in range(rng.randint(1, 6)):
                street = rng.choice("aaaab")
                severity = rng.choice([None, *range(500)])
                fields = {"id": str(record_id), "city": "Alba", "street": street}
                yield {"observed_at": at(minute), "severity": severity, **fields}
                minute += rng.choice([0, 5, 5, 10, 10, 11, 25])

    accidents = [
        {"incident_type": "ACCIDENT", **row} for row in generate_observations(150)
    ]
    data_dir = write_tables(
        tmp_path, incident_history=accidents, jam_history=[*generate_observations(120)]
    )
    job = accident_jams.stream_accident_jams
    assert_same_rows(job(spark, data_dir), expected_result(job, data_dir))


@pytest.mark.parametrize(
    ("view", "table"),
    [
        (boards.CityBoard, JAM_HISTORY),
        (windows.CityCongestion, JAM_HISTORY),
        (tracking.JamEscalations, JAM_HISTORY),
        (tracking.IncidentChanges, INCIDENT_HISTORY),
        (tracking.ClearedIncidents, INCIDENT_HISTORY),
        (accident_jams.AccidentJams, INCIDENT_HISTORY),
    ],
    ids=lambda value: getattr(value, "__name__", "table"),
)
def test_small_batch_does_not_scan_full_state(spark, tmp_path, view, table):
    def make_observation(obs_no, record_id):
        fields = {
            "id": str(record_id),
            "city": "Alba",
            "street": "High",
            "incident_type": "ACCIDENT",
        }
        return {
            "obs_no": obs_no,
            "observed_at": at(record_id * 20),
            "severity": 4,
            **fields,
        }

    large_batch = [
        make_observation(2 * record_id, record_id) for record_id in range(10_000)
    ]
    small_batch = [make_observation(1, 0), make_observation(20_001, 5000)]
    for batches in ([large_batch], [large_batch, small_batch]):
        prior_stage = max(rows_scanned(spark), default=-1)
        stream = make_stream(spark, tmp_path / "input", table, batches)
        if view is accident_jams.AccidentJams:
            empty_jam_stream = make_stream(spark, tmp_path / "jams", JAM_HISTORY, [[]])
            stream = accident_jams.union_accidents_and_jams(stream, empty_jam_stream)
        view(spark, str(tmp_path / "view")).follow(stream)
    assert (
        0
        < sum(
            count for stage, count in rows_scanned(spark).items() if stage > prior_stage
        )
        < 1000
    )


def test_late_rows_do_not_update_closed_hour(spark, tmp_path):
    def make_observation(obs_no, minute):
        return {"obs_no": obs_no, "observed_at": at(minute), "city": "Alba"}

    batches = [
        [make_observation(1, 10), make_observation(1, 10), make_observation(2, 80)],
        [make_observation(1, 10), make_observation(3, 55), make_observation(4, 90)],
        [make_observation(5, 20), make_observation(6, 149)],
    ]
    view = windows.ClosedHours(spark, str(tmp_path / "view"))
    for delivered_batches in (batches[:2], batches):
        view.follow(
            make_stream(spark, tmp_path / "input", JAM_HISTORY, delivered_batches)
        )
        assert_same_rows(view.read(), [("Alba", at(0), 2)])


def test_closed_hours_count_all_rows_within_watermark(spark, samples, awkward):
    watermark_delay = timedelta(minutes=30)
    for data_dir in (str(samples / "sf0.001"), awkward):
        rows_by_obs_no = {
            row["obs_no"]: row for row in table_rows(data_dir, JAM_HISTORY)
        }
        on_time, max_event_time = defaultdict(list), None
        for _, row in sorted(rows_by_obs_no.items()):
            event_time = row["observed_at"]
            max_event_time = max(max_event_time or event_time, event_time)
            hour = event_time.replace(minute=0, second=0, microsecond=0)
            on_time[row["city"], hour].append(
                max_event_time - event_time < watermark_delay
            )
        closed = {
            key
            for key in on_time
            if key[1] + timedelta(hours=1) + watermark_delay <= max_event_time
        }

        rows = sorted_rows(windows.stream_closed_hours(spark, data_dir))
        emitted = {(city, hour): count for city, hour, count in rows}
        assert len(emitted) == len(rows) and set(emitted) <= closed
        assert all(
            sum(on_time[key]) <= emitted.get(key, 0) <= len(on_time[key])
            for key in closed
        )


def test_busiest_streets_retains_heavy_hitters_with_bounded_state(spark, tmp_path):
    rng = random.Random(1)
    streets = ["early"] * 300 + [str(int(rng.paretovariate(0.3))) for _ in range(2700)]
    rows = [{"city": "Alba", "street": street} for street in streets]
    batches = [rows[:1000], rows[1000:2000] + [{"city": "Alba"}] * 500, rows[2000:]]
    view = boards.BusiestStreets(spark, str(tmp_path / "view"), share=0.06, counters=50)
    view.follow(make_stream(spark, tmp_path / "input", JAM_HISTORY, batches))

    true_counts = Counter(streets)
    estimates = {row[1]: row[2] for row in view.read().collect()}
    assert {street for street, count in true_counts.items() if count >= 180} <= set(
        estimates
    )
    assert all(
        0 <= true_counts[street] - count <= 3000 / 51
        for street, count in estimates.items()
    )
    assert min(estimates.values()) >= 120
    for summary_path in (tmp_path / "view" / "summary").iterdir():
        assert spark.read.parquet(str(summary_path)).count() <= 51


def test_approx_busiest_streets_stays_within_error_bounds(spark, samples):
    data_dir = str(samples / "sf0.1")
    streets = (
        (row["city"], row["street"]) for row in table_rows(data_dir, JAM_HISTORY)
    )
    counts = Counter(street for street in streets if None not in street)
    estimates = {
        row[:2]: row[2]
        for row in boards.approx_busiest_streets(spark, data_dir).collect()
    }
    assert {
        street for street, n in counts.items() if n >= 0.005 * counts.total()
    } <= set(estimates)
    for street, estimate in estimates.items():
        assert counts[street] >= 0.004 * counts.total()
        assert abs(estimate - counts[street]) <= 0.001 * counts.total()
