"""Tests for map layer export using synthetic responses, some with deliberately invalid geometry."""

import json
import math

from tailback.plans.layers import export_map_layers
from tests.support import assert_same_rows, at, write_tables

DEGREE_M = 6_371_000 * math.pi / 180
START = {"x": 179.5, "y": 0}
END = {"x": -179.5, "y": 0}
INVALID_PATHS = {
    "short": [START],
    "object": START,
    "text": json.dumps([START, END]),
    "text element": [START, json.dumps(END)],
    "null element": [START, END, None],
    "number element": [START, END, 5],
    "nested": [START, END, [END]],
    "quoted": [START, END, {"x": "1", "y": 1}],
    "capitals": [START, END, {"X": 1, "Y": 1}],
    "no fix": [START, END, {"x": 0, "y": -0.0}],
    "off the globe": [START, END, {"x": 1, "y": 90.5}],
}


def read_features(layer_dir):
    lines = [
        line
        for file in layer_dir.glob("*.json")
        for line in file.read_text().splitlines()
    ]
    return {feature["id"]: feature for feature in map(json.loads, lines)}


def test_exports_latest_observation_with_or_without_geometry(spark, tmp_path):
    newer = {
        "alerts": [
            {"id": 101, "location": {"x": 0, "y": -90}},
            {"id": "lost"},
            {"location": END},
        ],
        "jams": [
            {"id": "101", "path": []},
            {"id": 101, "path": [START, START, END], "speedKMH": 12.5},
            *(
                {"path": path, "id": name, "city": "Alba"}
                for name, path in INVALID_PATHS.items()
            ),
        ],
    }
    older = {"alerts": [{"id": "lost", "location": START}]}
    snapshots = [
        (1, "url", at(1), json.dumps(newer)),
        (2, "url", at(0), json.dumps(older)),
    ]
    data_dir = write_tables(tmp_path, feed_snapshots=snapshots)
    assert_same_rows(
        export_map_layers(spark, data_dir, str(tmp_path / "out")),
        [
            ("incident", "101", at(1), "Point", 1, 0.0, -90.0, 0.0),
            ("incident", "lost", at(1), *[None] * 5),
            ("jam", "101", at(1), "LineString", 3, 179.5, 0.0, DEGREE_M),
            *(("jam", name, at(1), *[None] * 5) for name in INVALID_PATHS),
        ],
    )

    jams = read_features(tmp_path / "out/layers/000001/jams")
    line_feature = jams.pop("101")
    assert line_feature["type"] == "Feature"
    assert line_feature["geometry"]["coordinates"] == [
        [179.5, 0],
        [179.5, 0],
        [-179.5, 0],
    ]
    assert line_feature["properties"]["speed_kmh"] == 12.5
    assert line_feature["properties"]["fetched_at"] == "2024-03-04T00:01:00.000000Z"
    for jam in jams.values():
        assert (jam["geometry"], jam["properties"]["city"]) == (None, "Alba")
