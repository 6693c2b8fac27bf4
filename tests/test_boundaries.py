"""Boundary tests that run jobs on small synthetic inputs with hand-computed expected results."""

import json
from datetime import UTC, datetime

import pytest

from tailback.functions.times import epoch_millis
from tailback.jobs import all_jobs
from tests.support import assert_same_rows, at, write_tables

DAY = 24 * 60
HIGH = {"city": "Alba", "street": "High"}
URL = "https://feed.example/?top=2&bottom=-1&left=-1&right=10"
REGION = (1, "alba", URL)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: all_jobs()[job](
        spark, write_tables(tmp_path, **tables)
    )


def history(*rows):
    """Number rows in arrival order and duplicate them to simulate a replay after a restart."""
    return [{"obs_no": obs_no, **row} for obs_no, row in enumerate(rows)] * 2


def seen(name, minute=0, **fields):
    return {"id": name, "observed_at": at(minute), **HIGH, **fields}


def accident(name, minute=0, **fields):
    return seen(
        name, minute, **{"incident_type": "ACCIDENT", **published_at(minute), **fields}
    )


def published_at(minute, extra_millis=0):
    return {"pub_millis": epoch_millis(at(minute)) + extra_millis}


def log(*messages):
    return [
        (
            offset,
            topic,
            0,
            at(offset),
            str(record.get("id")).encode(),
            json.dumps(record).encode(),
        )
        for offset, (topic, record) in enumerate(messages)
    ]


def polls(*responses):
    return [
        (n, URL, at(seconds / 60), body) for n, (seconds, body) in enumerate(responses)
    ]


def test_repair_incident_positions(run):
    points = {
        "edge": (10, 2),
        "swapped": (1, 9),
        "half": (1, None),
        "far": (11, 5),
        "off": (0, 91),
    }
    incidents = history(*(seen(name, coords=point) for name, point in points.items()))
    assert_same_rows(
        run(
            "repair_incident_positions",
            incident_history=incidents,
            feed_regions=[REGION],
        ),
        [
            ("swapped", "swapped", 1.0, 9.0, 9.0, 1.0),
            ("half", "missing", 1.0, None, None, None),
            ("far", "outside_regions", 11.0, 5.0, None, None),
            ("off", "out_of_range", 0.0, 91.0, None, None),
        ],
    )


def test_repair_publication_times(run):
    now = epoch_millis(at(0))
    jams = history(
        seen("just ahead", **published_at(5)),
        seen("ahead", **published_at(5, 1)),
        seen("a year old", **published_at(-365 * DAY)),
        seen("older", **published_at(-365 * DAY, -1)),
        seen("seconds", pub_millis=now // 1000 - 1),
        seen("zero", pub_millis=0),
    )
    assert_same_rows(
        run("repair_publication_times", jam_history=jams).drop("kind", "pub_millis"),
        [
            ("ahead", "in_future", now),
            ("older", "too_old", now),
            ("seconds", "in_seconds", now - 1000),
            ("zero", "missing", now),
        ],
    )


def test_misrouted_messages(run):
    messages = log(
        ("incidents", {"id": 1, "delay": 0, "type": None}),
        ("incidents", {"id": 2, "delay": 0, "type": "JAM"}),
        ("jams", {"id": 3, "subtype": ""}),
        ("jams", {"id": 4}),
        ("Jams", {"id": 5, "subtype": ""}),
    )
    assert_same_rows(
        run("misrouted_messages", topic_messages=messages),
        [("incidents", 0, 0, "1", "jams"), ("jams", 0, 2, "3", "incidents")],
    )


def test_parser_losses(run):
    points = [
        {"longitude": "1.5", "latitude": 2},
        {"longitude": 1, "latitude": None},
        "here",
    ]
    messages = log(
        *(("incidents", {"location": point, "reliability": 5.0}) for point in points)
    )
    assert_same_rows(
        run("parser_losses", topic_messages=messages)
        .filter("sent_values > 0")
        .drop("topic"),
        [
            ("coords", 3, 1, "here"),
            ("longitude", 2, 1, "1.5"),
            ("latitude", 1, 0, None),
            ("reliability", 3, 3, "5.0"),
        ],
    )


def test_quarantine_messages(run):
    keys_and_ids = [
        (b"1.50",) * 2,
        (b"1e3",) * 2,
        (b"12345678.5",) * 2,
        (b"1.5", b"1.50"),
    ]
    messages = [
        (offset, "jams", 0, at(0), key, b'{"id":%b}' % raw_id)
        for offset, (key, raw_id) in enumerate(keys_and_ids)
    ]
    result = run("quarantine_messages", topic_messages=messages)
    assert_same_rows(result, [("jams", 0, 3, "key_mismatch", 11)])


def test_search_records(run):
    incidents = history(
        accident("b", 7 * DAY, street="GRAN VÍA"),
        accident("a", 7 * DAY, street="vía"),
        accident("no accent", 8 * DAY, street="via"),
        accident("at the end", 21 * DAY, street="vía"),
        accident("replaced", 8 * DAY, street="vía"),
        accident("replaced", 8 * DAY, street=None),
    )
    hits = run("search_records", incident_history=incidents).select(
        "hit_no", "id", "total_hits"
    )
    assert_same_rows(hits, [(1, "a", 2), (2, "b", 2)])


def test_incident_breakdown(run):
    incidents = history(
        seen("a", reliability=9, n_thumbs_up=5),
        seen("a", subtype="", reliability=4),
        seen("b", n_thumbs_up=2),
    )
    result = run("incident_breakdown", incident_history=incidents).filter(
        "depth IN (0, 4)"
    )
    assert_same_rows(
        result.drop("country", "city", "incident_type"),
        [
            (0, None, 2, 4.0, None, 2),
            (4, "", 1, 4.0, None, 0),
            (4, None, 1, None, None, 2),
        ],
    )


def test_jam_stats(run):
    jams = history(
        *(seen(str(delay), delay_s=delay) for delay in (-1, None, 0, 1, 2, 9))
    )
    expected = [("Alba", None, 6, 1, None, None, 3.0, 1.5, None)]
    assert_same_rows(run("jam_stats", jam_history=jams), expected)


def test_top_streets(run):
    streets = ["", *"ABCDEFGHIa"]
    jams = history(*(seen(name, street=name, delay_s=-1) for name in reversed(streets)))
    expected = [
        ("jams", "Alba", rank, name, 1) for rank, name in enumerate(streets[:10], 1)
    ]
    assert_same_rows(run("top_streets", jam_history=jams), expected)


def test_time_histogram(run):
    timestamps = (None, -1, 0, 3_599_999, 3_600_000, 2**62)
    jams = history(*(seen(str(millis), pub_millis=millis) for millis in timestamps))
    expected = [
        ("jam", None, datetime(1970, 1, 1, hour, tzinfo=UTC), 2 - hour)
        for hour in (0, 1)
    ]
    assert_same_rows(run("time_histogram", jam_history=jams), expected)


def test_incident_grid(run):
    incidents = history(
        accident("corner", coords=(10, 2)),
        seen("negative", coords=(-0.001, 0)),
        seen("outside", coords=(10.001, 2)),
    )
    result = run("incident_grid", incident_history=incidents, feed_regions=[REGION])
    assert_same_rows(result, [("alba", 1280, 256, 1, 1), ("alba", -1, 0, 1, 0)])


def test_region_catalog(run):
    invalid_url = "https://feed.example/?top=91&top=1&Bottom=0&left=NaN&env=#&right=1"
    assert_same_rows(
        run(
            "region_catalog",
            feed_regions=[REGION, (2, "twin", URL), (3, "odd", invalid_url)],
        ),
        [
            (1, "alba", 2.0, -1.0, -1.0, 10.0, None, None, True, False),
            (2, "twin", 2.0, -1.0, -1.0, 10.0, None, None, True, True),
            (3, "odd", 91.0, None, None, None, "", None, False, False),
        ],
    )


def test_merge_jams_by_update_time(run):
    stored = [
        {"id": name, "update_millis": 5, "severity": 1} for name in ("tied", "newer")
    ]
    jams = history(
        seen("tied", update_millis=5), seen("newer", update_millis=4), seen("new")
    )
    result = run("merge_jams_by_update_time", stored_jams=stored, jam_history=jams)
    assert_same_rows(
        result.select("id", "severity", "outcome"),
        [
            ("tied", None, "updated"),
            ("newer", 1, "unchanged"),
            ("new", None, "inserted"),
        ],
    )


def test_reconcile_sinks(run):
    stored = [{"id": "same", **HIGH, "coords": []}, {"id": "moved"}, {"id": "orphan"}]
    incidents = history(seen("same"), seen("moved", coords=(None, 1)), seen("missing"))
    assert_same_rows(
        run(
            "reconcile_sinks", stored_incidents=stored, incident_history=incidents
        ).drop("kind"),
        [
            ("moved", "different", "city,latitude,street"),
            ("orphan", "orphan", None),
            ("missing", "missing", None),
        ],
    )


def test_jam_versions(run):
    jams = history(
        seen("a", 0), seen("a", 9), seen("a", 5, severity=1), seen("a", 1, city=None)
    )
    assert_same_rows(
        run("jam_versions", jam_history=jams).drop(
            "id", "speed_kmh", "length_m", "delay_s"
        ),
        [
            (1, None, at(0), at(5), 2),
            (2, 1, at(5), at(9), 1),
            (3, None, at(9), None, 1),
        ],
    )


def test_offset_gaps(run):
    messages = [
        (n, "jams", partition, at(-n))
        for n, partition in [(3, 0), (4, 0), (7, 0), (5, 1)]
    ]
    expected = [("jams", 0, 5, 6, 2, at(-4), at(-7))]
    assert_same_rows(run("offset_gaps", topic_messages=messages), expected)


def test_topic_throughput(run):
    records = [(59, b"k", b"ab"), (60, b"k", b"ab"), (61, None, b"c"), (62, None, b"c")]
    messages = [
        (minute, "jams", 0, at(minute), key, value) for minute, key, value in records
    ]
    assert_same_rows(
        run("topic_throughput", topic_messages=messages),
        [("jams", at(0), 1, 2, 1, 0), ("jams", at(60), 3, 4, 1, 1)],
    )


def test_feed_gaps(run):
    responses = polls(
        (0, "{}"), (30, "{}"), (30, "["), (45, None), (60.5, "{}"), (999, "")
    )
    result = run("feed_gaps", feed_snapshots=responses, feed_regions=[REGION])
    assert_same_rows(result, [("alba", at(0.5), at(60.5 / 60), 30.5, 1)])


def test_feed_schema_drift(run):
    responses = polls(
        (0, '{"jams":[{"id":"1","ID":{"x":1}}]}'), (60, '{"jams":[{"id":""},7]}')
    )
    assert_same_rows(
        run("feed_schema_drift", feed_snapshots=responses).drop("kind"),
        [
            ("id", "string", 2, at(0), at(1), True),
            ("ID", "object", 1, at(0), at(0), False),
        ],
    )


def test_snapshot_changes(run):
    bodies = [
        '{"jams":[{"id":1},{"id":2}]}',
        '{"jams":[{"id":"1"}],"alerts":[{"id":2}]}',
        "{}",
    ]
    assert_same_rows(
        run("snapshot_changes", feed_snapshots=polls(*zip((0, 60, 121), bodies))),
        [
            (1, "jam", "2", "cleared", at(1), 0),
            (1, "incident", "2", "appeared", at(1), 0),
        ],
    )


def test_lateness_profile(run):
    jams = history(seen("a", 200), seen("a", 195), seen(None, 79), seen("a", 200))
    assert_same_rows(
        run("lateness_profile", jam_history=jams).select("wait_minutes", "late_share"),
        [(0, 0.5), (5, 0.25), (30, 0.25), (120, 0.25), (1440, 0.0)],
    )


def test_record_field_profile(run):
    incidents = history(
        seen("a", street="", coords=(0.0, 0)), seen(None, coords=(-0.0, 0))
    )
    result = run("record_field_profile", incident_history=incidents).drop(
        "kind", "obs_date"
    )
    assert_same_rows(
        result.filter("field_name IN ('id', 'street', 'longitude')"),
        [("id", 2, 1, 0, 1), ("street", 2, 0, 1, 2), ("longitude", 2, 0, 0, 1)],
    )


def test_map_tile_counts(run):
    points = [(-180, 85), (0, 0), (90, -10), (180, 0), (0, 85.01)]
    incidents = history(*(seen(str(point), coords=point) for point in points))
    assert_same_rows(
        run("map_tile_counts", incident_history=incidents).filter("zoom = 1"),
        [(1, 0, 0, 1, -180.0, 85.0), (1, 1, 1, 2, 45.0, -5.0)],
    )


def test_incidents_as_of(run):
    incidents = history(seen("faded", 45), seen("a", 60), seen("a", 46), seen("a", 61))
    result = run("incidents_as_of", incident_history=incidents)
    assert_same_rows(
        result.select("frame_at", "id", "observed_at"), [(at(60), "a", at(60))]
    )


def test_jam_week_heatmap(run):
    readings = [(10, 3), (50, 1), (99, 0), (None, 5)]
    jams = history(
        *(seen("a", -1, speed_kmh=kmh, length_m=metres) for kmh, metres in readings)
    )
    result = run("jam_week_heatmap", jam_history=jams)
    assert_same_rows(result.filter("observations > 0"), [("Alba", 7, 23, 4, 1, 20.0)])


def test_reporter_scorecard(run):
    reports = [
        ("x", "b", 0),
        ("x", "B", 1),
        ("y", None, None),
        ("y", None, 2),
        ("", "b", 0),
    ]
    incidents = history(
        *(
            seen(str(n), report_by=r[0], city=r[1], n_thumbs_up=r[2])
            for n, r in enumerate(reports)
        )
    )
    assert_same_rows(
        run("reporter_scorecard", incident_history=incidents),
        [
            ("x", 2, 1, None, "B", 1),
            ("y", 2, 1, None, None, 1),
            ("", 1, 0, None, "b", 3),
        ],
    )


def test_locate_jams(run):
    incidents = history(
        *(seen(str(point), coords=point) for point in [(1, 8), (2, 4), (0, 0)])
    )
    jams = history(seen("on it"), seen("nearby", street=None), seen("lost", city=None))
    assert_same_rows(
        run("locate_jams", incident_history=incidents, jam_history=jams),
        [
            ("on it", "street", 2, 1.5, 6.0),
            ("nearby", "city", 2, 1.5, 6.0),
            ("lost", "none", 0, None, None),
        ],
    )


def test_jam_lifecycles(run):
    readings = [(0, 10, 5), (3, 50, 3), (4, -1, 4), (9, 50, 5)]
    jams = history(
        *(seen("a", m, delay_s=delay, update_millis=u) for m, delay, u in readings)
    )
    expected = [("a", at(0), at(9), 4, 50, at(3), 20.0, 2)]
    assert_same_rows(run("jam_lifecycles", jam_history=jams), expected)


def test_incident_clearance_curve(run):
    spans = {"brief": (0, 0.9), "long": (0, 5), "live": (80, 85), "newest": (100, 100)}
    incidents = history(
        *(seen(name, minute) for name, span in spans.items() for minute in span)
    )
    assert_same_rows(
        run("incident_clearance_curve", incident_history=incidents),
        [(None, 0, 4, 1, 0.75), (None, 5, 2, 1, 0.375)],
    )


def test_peak_concurrent_jams(run):
    jams = history(
        seen("a", 0, length_m=7), seen("a", 5), seen("b", 5), seen("c", 6), seen("d", 6)
    )
    assert_same_rows(
        run("peak_concurrent_jams", jam_history=jams), [("Alba", 4, 2, at(5), 7)]
    )


def test_street_congestion_episodes(run):
    spans = {"a": (0, 30), "b": (1, 2), "c": (40, 40), "d": (50.5, 51)}
    jams = history(
        *(seen(name, minute) for name, span in spans.items() for minute in span)
    )
    assert_same_rows(
        run("street_congestion_episodes", jam_history=jams).drop(*HIGH),
        [(at(0), at(40), 3, None), (at(50.5), at(51), 1, None)],
    )


def test_jam_causes(run):
    incidents = history(
        accident("b"), accident("a"), accident("c", 1, incident_type="POLICE")
    )
    jams = history(
        seen("in time", **published_at(30)), seen("too late", **published_at(30, 1))
    )
    assert_same_rows(
        run("jam_causes", incident_history=incidents, jam_history=jams).drop(*HIGH),
        [("in time", "a", "ACCIDENT", 1_800_000), ("too late", None, None, None)],
    )


def test_accident_impact(run):
    readings = [(-61, 99), (-60, 10), (0, 20), (1, -1), (59, 0), (60, 99)]
    jams = history(*(seen(None, minute, delay_s=delay) for minute, delay in readings))
    result = run(
        "accident_impact", incident_history=history(accident("a")), jam_history=jams
    )
    assert_same_rows(result, [("a", 1, 2, 10.0, 10.0)])


def test_recurring_bottlenecks(run):
    minutes = [day * DAY + 59 for day in (0, 1, 2, 4, 5, 6)] + [
        60,
        DAY + 60,
        3 * DAY + 60,
    ]
    result = run(
        "recurring_bottlenecks", jam_history=history(*(seen("a", m) for m in minutes))
    )
    assert_same_rows(result, [("Alba", "High", 0, 6, 3, at(0).date())])


def test_city_jam_trend(run):
    days = {"a": 0, "b": 0, "c": 7, None: 8}
    jams = history(
        *(seen(name, day * DAY) for name, day in days.items()), seen("a", DAY)
    )
    assert_same_rows(
        run("city_jam_trend", jam_history=jams)
        .filter("mean_7d IS NOT NULL")
        .drop("city"),
        [
            (at(6 * DAY).date(), 0, 2 / 7, None),
            (at(7 * DAY).date(), 1, 1 / 7, -0.5),
            (at(8 * DAY).date(), 0, 1 / 7, None),
        ],
    )


def test_unusual_jams(run):
    delays = [8, 9, 9, 10, 11, 11, 15, 16, 10]
    jams = history(*(seen(str(n), delay_s=delay) for n, delay in enumerate(delays)))
    assert_same_rows(
        run("unusual_jams", jam_history=jams).drop(*HIGH), [("7", 16, 10.0, 1.0, 6.0)]
    )


def test_streets_jammed_together(run):
    minutes = {"a": (0, 15, 30), "B": (14, 29), "c": (0, 1, 45)}
    jams = history(
        *(seen("x", m, street=name) for name, times in minutes.items() for m in times)
    )
    expected = [("Alba", "B", "a", 2, 3, 2, 4 / 3)]
    assert_same_rows(run("streets_jammed_together", jam_history=jams), expected)


def test_unify_street_names(run):
    names = ["la vía", "la vía", " LA  VÍA", "la via"]
    result = run(
        "unify_street_names",
        jam_history=history(*(seen(None, street=s) for s in names)),
    )
    assert_same_rows(
        result.select("street", "observations", "usual_street"),
        [("la vía", 2, "la vía"), (names[2], 1, "la vía"), ("la via", 1, "la via")],
    )


def test_merge_duplicate_reports(run):
    incidents = history(
        accident("c", 0, coords=(1, 0)),
        accident("b", 20, coords=(1.00134, 0)),
        accident("a", 40, coords=(1.00268, 0)),
        accident("too far", 40, coords=(1.00404, 0)),
        accident("too late", 61, coords=(1.00268, 0)),
    )
    assert_same_rows(
        run("merge_duplicate_reports", incident_history=incidents).filter(
            "event_reports > 1"
        ),
        [(name, "a", 3) for name in "abc"],
    )


def test_accident_hotspot_zones(run):
    cells = [(1, 2), (2, 1), (4, 1)] * 3 + [(3, 1)] * 2 + [(9, 9), (8, 8), (7, 7)]
    points = [(x / 128, y / 128) for x, y in cells]
    incidents = history(
        *(accident(str(n), coords=point) for n, point in enumerate(points))
    )
    assert_same_rows(
        run("accident_hotspot_zones", incident_history=incidents),
        [(1, 2, 3, 1, 2, 2, 6), (2, 1, 3, 1, 2, 2, 6), (4, 1, 3, 4, 1, 1, 3)],
    )


def test_trace_congestion_spread(run):
    incidents = history(
        *(seen(s, street=s, coords=(n / 32, 1)) for n, s in enumerate("xyz"))
    )
    starts = {
        "a": ("x", 0),
        "b": ("z", 1),
        "c": ("y", 11),
        "d": ("x", 21),
        "e": ("x", 22),
    }
    jams = history(
        *(seen(name, street=s, **published_at(m)) for name, (s, m) in starts.items())
    )
    result = run(
        "trace_congestion_spread", incident_history=incidents, jam_history=jams
    )
    assert_same_rows(
        result.filter("hops > 0"), [("c", "b", "b", 1), ("d", "c", "b", 2)]
    )
