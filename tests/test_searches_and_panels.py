"""Tests for config-driven searches and panels, using synthetic rows and hand-computed results."""

import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tailback.cli import main
from tailback.functions.times import epoch_millis
from tailback.operators.ranking import with_global_row_number
from tailback.plans.panels import run_dashboard_panels
from tailback.plans.searches import SAVED_SEARCHES, run_saved_searches
from tailback.plans.selection import Selection, SettingsError
from tailback.records import JAM
from tailback.session import settings
from tailback.sources.tables import JAM_HISTORY
from tests.support import assert_same_rows, at, executed_plan, make_df, write_tables

MINUTES_PER_DAY = 24 * 60


def history(*rows):
    """Build history rows in arrival order, duplicated to simulate a replay after a restart."""
    return [
        {"obs_no": n, "observed_at": at(0), **row} for n, row in enumerate(rows)
    ] * 2


def test_saved_searches_handle_boundary_values(spark, tmp_path):
    slow_jam = {"severity": 4, "speed_kmh": 14}
    jams = history(
        {"id": "recovered", **slow_jam, "delay_s": 99},
        {"id": "recovered", **slow_jam, "speed_kmh": 15},
        {"id": "no delay", **slow_jam},
        {"id": "side road", **slow_jam, "road_type": "1"},
        {"id": "first tie", **slow_jam, "delay_s": 5},
        {"id": "second tie", **slow_jam, "delay_s": 5, "road_type": "2"},
        {
            "id": "last minute",
            "delay_s": -1,
            "observed_at": at(21 * MINUTES_PER_DAY - 1),
        },
        {"id": "too late", "delay_s": -1, "observed_at": at(21 * MINUTES_PER_DAY)},
        {"id": None, "delay_s": -1, "observed_at": at(7 * MINUTES_PER_DAY)},
    )
    incidents = history(
        {
            "id": "corner",
            "street": "",
            "coords": (-32, -27),
            "additional_info": "TOW Truck",
        },
        {
            "id": "blank",
            "street": " ",
            "coords": (-32, -27),
            "additional_info": "tow  truck",
        },
    )
    data_dir = write_tables(tmp_path, jam_history=jams, incident_history=incidents)
    hits_df = run_saved_searches(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        hits_df.select("search_name", "hit_no", "id"),
        [
            ("crawling", 1, "first tie"),
            ("crawling", 2, "second tie"),
            ("crawling", 3, "no delay"),
            ("blocked", 1, None),
            ("blocked", 2, "last minute"),
            ("notes", 1, "corner"),
            ("unnamed", 1, "corner"),
        ],
    )
    exported = pq.read_table(tmp_path / "out/hits/000001/crawling")
    assert exported.column_names == ["hit_no", "obs_no", "observed_at", *JAM.columns]
    assert exported["hit_no"].to_pylist() == [1, 2, 3]


def test_cli_search_preserves_previous_exports(spark, tmp_path):
    jams = history(*({"id": city, "city": city} for city in ("Alba", "Brisa", "Cala")))
    command = [
        "run",
        "run_saved_searches",
        "--data",
        write_tables(tmp_path, jam_history=jams),
    ]
    for cities in (["Alba", "Cala"], ["Nowhere"]):
        where = {"city": {"one_of": cities}}
        order = {"city": "descending"}
        search = {"name": "mine", "kind": "jams", "where": where, "order": order}
        main(
            [*command, "--out", str(tmp_path / "out"), "--settings", json.dumps(search)]
        )
    exports = sorted((tmp_path / "out/hits").glob("*/mine"))
    assert [pq.read_table(path)["id"].to_pylist() for path in exports] == [
        ["Cala", "Alba"],
        [],
    ]


def test_search_pushes_down_filters_and_shuffles_once_per_join_side(spark, awkward):
    selection = Selection.from_settings(SAVED_SEARCHES[0])
    full_plan_conf = {"spark.sql.maxMetadataStringLength": "999"}
    with settings(
        spark, {**full_plan_conf, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        plan = executed_plan(selection.rows(JAM_HISTORY.read(spark, awkward), {}))
    assert "GreaterThanOrEqual(severity,4)" in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_global_row_numbers_are_consecutive_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aaab"), value) for value in rng.sample(range(500), 500)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_row_number(
            make_df(spark, "a string, b int", rows), ["a", F.desc("b")], "n"
        )
    ordered_rows = sorted(rows, key=lambda row: (row[0], -row[1]))
    assert_same_rows(
        numbered_df, [(n, *row) for n, row in enumerate(ordered_rows, start=1)]
    )


def test_default_panels_group_non_top_values_and_floor_speeds(spark, tmp_path):
    jams = history(
        *(
            {"city": city, "delay_s": 10 * n}
            for n, city in enumerate([*"ZZABCDE", None, None])
        ),
        {"id": "a", "city": "E", "delay_s": -1, "speed_kmh": 99, "length_m": 1},
        {"id": "a", "speed_kmh": 27, "length_m": 5},
        {"id": "b", "speed_kmh": 20, "length_m": 6},
        {"id": "c", "speed_kmh": -1, "road_type": "2"},
    )
    incidents = history(
        *({"id": str(n), "report_by": user} for n, user in enumerate([*"xxy", None]))
    )
    data_dir = write_tables(tmp_path, jam_history=jams, incident_history=incidents)
    assert_same_rows(
        run_dashboard_panels(spark, data_dir),
        [
            ("delays", "2024-03-04", "Z", False, 2, 5.0),
            ("delays", "2024-03-04", "A", False, 1, 20.0),
            ("delays", "2024-03-04", "B", False, 1, 30.0),
            ("delays", "2024-03-04", "C", False, 1, 40.0),
            ("delays", "2024-03-04", "D", False, 1, 50.0),
            ("delays", "2024-03-04", None, True, 3, 70.0),
            ("speeds", "20", None, False, 2, 11.0),
            ("speeds", "-10", "2", False, 1, 0.0),
            ("reporters", None, None, False, 4, 2.0),
        ],
    )


def test_custom_panels_support_time_and_coordinate_buckets_and_max(spark, tmp_path):
    event_time = at(2 * MINUTES_PER_DAY + 23 * 60 + 59)
    time_fields = {"observed_at": event_time, "pub_millis": epoch_millis(event_time)}
    incidents = history(
        {"id": "a", "coords": (-0.3, 0.3), "reliability": 7, **time_fields}
    )
    buckets = {
        "hours": ("observed_at", "hour", "2024-03-06 23:00"),
        "weeks": ("pub_millis", "week", "2024-03-04"),
        "months": ("observed_at", "month", "2024-03-01"),
        "west": ("longitude", 0.25, "-0.50"),
        "north": ("latitude", 0.1, "0.3"),
    }
    panels = [
        {
            "name": name,
            "kind": "incidents",
            "groups": [{"field": field, "every": interval}],
        }
        for name, (field, interval, _) in buckets.items()
    ]
    panels.append(
        {"name": "best", "kind": "incidents", "measure": "max", "of": "reliability"}
    )
    result_df = run_dashboard_panels(
        spark, write_tables(tmp_path, incident_history=incidents), panels
    )
    expected = [(name, label, False, 1, 1.0) for name, (_, _, label) in buckets.items()]
    assert_same_rows(result_df, [*expected, ("best", None, False, 1, 7.0)])


@pytest.mark.parametrize(
    ("job", "fault", "message"),
    [
        (
            run_saved_searches,
            {"where": {"not": {"latitude": {"above": 1}}}},
            "field 'latitude'",
        ),
        (run_saved_searches, {"where": {"city": {"like": "A"}}}, "test 'like'"),
        (
            run_saved_searches,
            {"where": {"severity": {"equals": "4"}}},
            "severity is a bigint",
        ),
        (
            run_saved_searches,
            {"where": {"observed_at": {"below": "today"}}},
            "ISO 8601",
        ),
        (run_saved_searches, {"order": {"City": "ascending"}}, "field 'City'"),
        (run_saved_searches, {"name": "../elsewhere"}, "distinct name"),
        (run_saved_searches, {"filter": {}}, "setting 'filter'"),
        (run_dashboard_panels, {"groups": [{"field": "colour"}]}, "field 'colour'"),
        (
            run_dashboard_panels,
            {"groups": [{"field": "city", "every": 5}]},
            "city is a string",
        ),
        (run_dashboard_panels, {"groups": [{"field": "city", "top": 0}]}, "top takes"),
        (run_dashboard_panels, {"measure": "mode", "of": "delay_s"}, "measure 'mode'"),
        (run_dashboard_panels, {"measure": "sum", "of": "colour"}, "field 'colour'"),
    ],
)
def test_invalid_settings_are_rejected_before_reading_data(
    spark, tmp_path, job, fault, message
):
    with pytest.raises(SettingsError, match=message):
        job(
            spark,
            str(tmp_path / "absent"),
            settings=[{"name": "mine", "kind": "jams", **fault}],
        )
