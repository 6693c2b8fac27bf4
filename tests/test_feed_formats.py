"""Tests for JSON parsing and serialization. The malformed documents are synthetic."""

import json
import math

import pytest
from pyspark.sql import functions as F

from tailback.feed.messages import parse_messages
from tailback.feed.snapshots import open_snapshots, extract_typed_records
from tailback.functions.json import is_object, member_types, parse_object
from tailback.functions.text import normalized_name_key
from tailback.plans.message_log import republish_keyed_tables
from tailback.records import AXES, DECIMAL_SPEED_JAM, INCIDENT, JAM, KINDS
from tailback.sources.tables import REGIONS, SNAPSHOTS, STORED
from tailback.streaming.producer import publish_feed_messages
from tests.support import at, make_df, table_rows, write_tables

DOCUMENT = '{"a": [1, {"b": "x}\\"y"}], "id": "é", "c": {}, "n": -1.5e3}'
NEARLY_OBJECTS = [
    *(DOCUMENT[:length] for length in range(len(DOCUMENT) + 1)),
    *(DOCUMENT[start:] for start in range(len(DOCUMENT))),
    *(DOCUMENT + suffix for suffix in ("}", " x", "{}", ',"k":{}', "\n", "\x0b", "\0")),
    *(
        "{}",
        " { } ",
        "{,}",
        "{}{}",
        '{"a":1,}',
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"a":01}',
    ),
    *(
        '{"a":"\t"}',
        '{"a":"\\q"}',
        '{"a":1,"a":2}',
        '{"a":1/**/}',
        "\ufeff{}",
        "[{}]",
        '"{}"',
    ),
    '{"id":7,"__end_of_document":true} junk',
]


def is_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_accepts_only_single_well_formed_object(spark):
    documents = make_df(spark, "text string", [(text,) for text in NEARLY_OBJECTS])
    text = F.col("text")
    result = documents.select(
        text, is_object(text), parse_object(text, "id string").isNotNull()
    )
    for document, is_valid, is_parsed in result.collect():
        assert is_valid == is_parsed == is_json_object(document), document


@pytest.mark.parametrize(
    ("value", "fields", "reason"),
    [
        (
            b'{"id": 101, "roadType": 2, "extra": 1}',
            {"id": "101", "road_type": "2"},
            None,
        ),
        (b'{"id": "", "speedKMH": 12.0, "length": 5}', {"id": "", "length_m": 5}, None),
        (b'{"severity": "3", "delay": {"id": 1}, "id": true}', {"id": "true"}, None),
        (b'{"id" : 1.50, "roadType":-0}', {"id": "1.50", "road_type": "-0"}, None),
        (
            b'{"id": 1e3, "city": "\\"id\\":1.5,"}',
            {"id": "1e3", "city": '"id":1.5,'},
            None,
        ),
        (b'{"id": 01.5}', {}, "malformed"),
        (b'{"ID": 1, "city": "Alba"}', {"city": "Alba"}, "no_id"),
        (b'{"id": 1, "city": "Al', {}, "malformed"),
        (b'{"id": 1, "city": "\xe9"}', {}, "malformed"),
        (b"", {}, "empty"),
        (None, {}, "empty"),
    ],
)
def test_invalid_field_does_not_affect_other_fields(spark, value, fields, reason):
    row = parse_messages(make_df(spark, "msg_value binary", [(value,)]), JAM).first()
    assert {name: row[name] for name in JAM.columns if row[name] is not None} == fields
    assert row.reason == reason


def test_invalid_record_does_not_affect_other_records(spark):
    body = {
        "alerts": [
            {"id": "a"},
            None,
            '{"id": "text"}',
            {"id": "b", "location": {"x": 1, "y": 2}},
        ],
        "jams": [{"id": 101, "speedKMH": 12.5}],
    }
    snapshots = make_df(spark, SNAPSHOTS.schema, [(1, "url", at(0), json.dumps(body))])
    incidents = extract_typed_records(snapshots, INCIDENT).select(
        "item_index", "id", "coords"
    )
    assert incidents.collect() == [(0, "a", None), (3, "b", (1.0, 2.0))]
    assert extract_typed_records(snapshots, DECIMAL_SPEED_JAM).first().speed_kmh == 12.5
    assert extract_typed_records(snapshots, JAM).first().speed_kmh is None


def test_parses_large_response_without_truncation(spark):
    alerts = [
        {"id": alert_id, "additionalInfo": '"\\\n' * 3000} for alert_id in range(300)
    ]
    snapshots = make_df(
        spark, SNAPSHOTS.schema, [(1, "url", at(0), json.dumps({"alerts": alerts}))]
    )
    last_alert = open_snapshots(snapshots).select(F.col("alerts")[299].alias("record"))
    text, types = last_alert.select("record", member_types(F.col("record"))).first()
    assert json.loads(text) == alerts[-1]
    assert types == [("id", "number"), ("additionalInfo", "string")]


def test_member_types_are_deduplicated(spark):
    record = make_df(
        spark, "record string", [('{"a":1,"a":2,"":"\\":\\"","b":"true","c":{"d":1}}',)]
    )
    assert record.select(member_types(F.col("record"))).first()[0] == [
        ("a", "number"),
        ("", "string"),
        ("b", "string"),
        ("c", "object"),
    ]


def test_name_keys_normalize_case_spacing_and_unicode(spark):
    names = make_df(
        spark, "name string", [("  GRAN   VI\u0301A ",), ("ΟΔΟΣ\t",), ("",), (None,)]
    )
    keys = [
        row[0] for row in names.select(normalized_name_key(F.col("name"))).collect()
    ]
    assert keys == ["gran vía", "οδος\t", "", None]


def expected_messages(data_dir):
    """Yield the expected messages for each snapshot, computed record by record in Python."""
    catalog = sorted(
        table_rows(data_dir, REGIONS), key=lambda entry: -entry["entry_no"]
    )
    region_by_url = {entry["url"]: entry["region_name"] for entry in catalog}
    for snapshot in table_rows(data_dir, SNAPSHOTS):
        body = (
            json.loads(snapshot["body"])
            if is_json_object(snapshot["body"] or "")
            else {}
        )
        for kind in KINDS:
            records = body.get(kind.feed_array)
            for index, record in enumerate(
                records if isinstance(records, list) else []
            ):
                if not isinstance(record, dict):
                    continue
                value = {
                    field.message_name: record.get(field.feed_name)
                    for field in kind.fields
                }
                if kind is INCIDENT:
                    point = (
                        value["location"] if isinstance(value["location"], dict) else {}
                    )
                    value["location"] = {
                        "longitude": point.get("x"),
                        "latitude": point.get("y"),
                    }
                key = "None" if value["id"] is None else value["id"]
                key = (
                    key
                    if isinstance(key, str)
                    else json.dumps(key, separators=(",", ":"))
                )
                region = region_by_url.get(snapshot["url"], "unknown_city")
                payload = json.dumps(value, sort_keys=True)
                yield snapshot["snapshot_id"], kind.topic, index, region, key, payload


def test_published_messages_preserve_feed_values_and_types(spark, samples, awkward):
    for data_dir in (str(samples / "sf0.01"), awkward):
        published = [
            (*row[:-1], json.dumps(json.loads(row.msg_value), sort_keys=True))
            for row in publish_feed_messages(spark, data_dir).collect()
        ]
        assert sorted(published) == sorted(expected_messages(data_dir))


def test_publishes_last_value_for_duplicate_json_keys(spark, tmp_path):
    body = '{"jams": [{"id": 1, "city": {"a": 1, "a": 2}, "delay": 3, "delay": 4}]}'
    data_dir = write_tables(tmp_path, feed_snapshots=[(1, "url", at(0), body)])
    value = json.loads(publish_feed_messages(spark, data_dir).first().msg_value)
    assert (value["id"], value["city"], value["delay"]) == (1, {"a": 2}, 4)


def test_republished_messages_match_stored_rows(spark, awkward):
    expected = {}
    for kind in KINDS:
        for row in table_rows(awkward, STORED[kind]):
            finite_coords = {
                axis: degrees
                for axis, degrees in row.get("coords") or []
                if degrees is not None and math.isfinite(degrees)
            }
            row["coords"] = {axis: finite_coords.get(axis) for axis in AXES}
            value = {field.message_name: row[field.column] for field in kind.fields}
            expected[kind.topic, row["id"]] = value
    messages = republish_keyed_tables(spark, awkward).collect()
    assert len(messages) == len(expected)
    assert {
        (topic, key): json.loads(value) for topic, key, value in messages
    } == expected
