"""Generate small edge-case tables with ties, boundary values, extreme values and skewed keys.

All data is synthetic, including the reporter usernames and the deliberately malformed responses
and messages.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from tailback.functions.times import epoch_millis
from tailback.records import INCIDENT, JAM, RecordKind
from tests.support import MONDAY, write_tables

NAN, INFINITY = float("nan"), float("inf")
BIGINT_MIN, BIGINT_MAX = -(2**63), 2**63 - 1

CITIES = ["Alba"] * 6 + ["Brisa", "Brisa", "alba", "", None]
STREETS = ["Gran Vía"] * 6 + [
    "GRAN VÍA",
    " Gran  Vi\u0301a ",
    "Oak",
    "Elm",
    "Ｚ",
    "😀",
    "",
    None,
]
TYPES = ["ACCIDENT"] * 4 + ["HAZARD", "ROAD_CLOSED", "POLICE", "accident", None]
# A typical location, both sides of the antimeridian, the North Pole and the origin.
PLACES = [(10.0, 45.0)] * 5 + [
    (179.999, -10.0),
    (-179.999, -10.0),
    (0.0, 89.9995),
    (0.0, 0.0),
]
EDGE_CASE_COORDS = [
    (None, 45.0),
    (NAN, NAN),
    (INFINITY, 1.0),
    (0.0, -0.0),
    (999.0, 45.0),
    (180.0, 85.0),
]
EDGE_CASE_MILLIS = [None, 0, -1, 1_709_510_400, BIGINT_MIN, BIGINT_MAX, BIGINT_MAX - 5]
URLS = [
    "https://feed.example/map?top=45.01&bottom=44.99&left=9.99&right=10.01&env=row&types=a,b",
    "https://feed.example/map?left=10&right=10.002&desktop=1&bottom=45&top=45.002&top=1&env=",
    "https://feed.example/map?top=100&bottom=-100&left=-1000&right=1e3#env=na",
    "https://feed.example/map?top=NaN&bottom=Infinity&left=1d&right=1e999&types=a%2Cb=c",
    "https://feed.example/map?top=44&bottom=46&left=+9.&right=11&TOP=50",
    "https://feed.example/map#?top=1",
]
NOT_OBJECTS = [None, "", " \t\r\n", "<html>", "[]", '[{"id":1}]', "42", "null"]
BROKEN_JSON = [*NOT_OBJECTS, '{"id":1', '{"id":1} x']


def _random_time_offset(rng: random.Random) -> timedelta:
    """Return an offset, usually on a small five-minute grid so that boundaries are hit exactly."""
    return timedelta(
        days=rng.choice([0, 7, 7, 7, 7, 8, 9, 14, 21, 22]),
        minutes=5 * rng.randrange(-6, 24),
        microseconds=rng.choice([0] * 6 + [1, -1, 999, 1000]),
    )


def _random_coords(rng: random.Random) -> dict | None:
    longitude, latitude = rng.choice(PLACES)
    if latitude > 89:
        longitude = rng.uniform(-180, 180)
    elif rng.random() < 0.8:
        longitude = longitude + rng.gauss(0, 0.006)
        latitude = latitude + rng.gauss(0, 0.004)
    if rng.random() < 0.1:
        longitude, latitude = rng.choice(EDGE_CASE_COORDS)
    return (
        None if rng.random() < 0.03 else {"longitude": longitude, "latitude": latitude}
    )


def _random_record(rng: random.Random, kind: RecordKind, ids: int) -> dict:
    pub_millis = epoch_millis(MONDAY + _random_time_offset(rng))
    values = {
        "id": rng.choice(["7"] * 8 + ["", None] + [str(rng.randrange(ids))] * 20),
        "country": rng.choice(["XA", "XA", "XB", "", None]),
        "city": rng.choice(CITIES),
        "street": rng.choice(STREETS),
        "pub_millis": (
            rng.choice(EDGE_CASE_MILLIS) if rng.random() < 0.1 else pub_millis
        ),
        "report_by": rng.choice(["ana", "ana", "bo", "cy", "di", "ed", "", None]),
        "n_thumbs_up": rng.choice([0, 1, 5, None]),
        "incident_type": rng.choice(TYPES),
        "subtype": rng.choice(["MINOR", "", None]),
        "report_rating": rng.choice([0, 3, 5, None]),
        "reliability": rng.choice([5, 7, 8, 10, None]),
        "coords": _random_coords(rng),
        "additional_info": rng.choice([None, None, "", 'a "{quote}":12.0,\n\\ 🚧']),
        "severity": rng.choice([1, 2, 3, 4, 4, 5, 5, 9, None]),
        "speed_kmh": rng.choice([0, 12, 30, None]),
        "length_m": rng.choice([-5, 0, 100, 850, None]),
        "road_type": rng.choice(["1", "2", "", None]),
        "delay_s": rng.choice([-1, 0, 10, 11, 12, 15, 20, 21, 900, None]),
        "update_millis": rng.choice([None, 1, 2, 3, pub_millis]),
    }
    return {column: values[column] for column in kind.columns}


def _history(rng: random.Random, kind: RecordKind) -> list[dict]:
    rows, latest_by_id = [], {}
    for obs_no in range(-100, 2600, 3):
        record = _random_record(rng, kind, ids=400)
        if record["id"] in latest_by_id and rng.random() < 0.5:
            column = rng.choice(kind.columns)
            record = {**latest_by_id[record["id"]], column: record[column]}
        latest_by_id[record["id"]] = record
        if rng.random() < 0.02:
            record = rng.choice([{}, {"coords": {}}])
        row = {
            "obs_no": obs_no,
            "observed_at": MONDAY + _random_time_offset(rng),
            **record,
        }
        rows += [row] * rng.choice([1] * 8 + [2, 3])
    rows += [rows[200]] * 300
    rng.shuffle(rows)
    return rows


def _random_stored_rows(
    rng: random.Random, kind: RecordKind, history: list[dict]
) -> list[dict]:
    records = [
        *rng.sample(history, 150),
        *(_random_record(rng, kind, ids=900) for _ in range(60)),
    ]
    incomplete_coords = [None, {}, {"latitude": 45.0}]
    records_by_id = {
        record["id"]: {
            **record,
            "coords": rng.choice(incomplete_coords + [record.get("coords")] * 9),
        }
        for record in records
        if record.get("id") is not None
    }
    return list(records_by_id.values())


def _random_json_record(rng: random.Random, kind: RecordKind, in_feed: bool) -> dict:
    record = _random_record(rng, kind, ids=25)
    x, y = ("x", "y") if in_feed else ("longitude", "latitude")
    locations = [{x: 10.5, y: 45}, {x: -0.25}, {x: "NaN", y: 1e-7}, {x: [1], y: 2}]
    record["coords"] = rng.choice(locations)
    if record["id"] and rng.random() < 0.5:
        record["id"] = int(record["id"])
    document = {}
    for field in kind.fields:
        name = field.feed_name if in_feed else field.message_name
        mistyped_value = rng.choice(
            [12.0, 12.5, "3", "", True, [1, 2], {"id": 5}, 2**63]
        )
        value = mistyped_value if rng.random() < 0.08 else record[field.column]
        document[name.upper() if rng.random() < 0.05 else name] = value
    return document


def _random_snapshots(rng: random.Random) -> list[tuple]:
    def random_feed_array(kind: RecordKind) -> object:
        invalid_elements = [None, 3, '{"id":1}', [{"id": 2}], {}]
        elements = [
            _random_json_record(rng, kind, in_feed=True) for _ in range(4)
        ] + rng.sample(invalid_elements, 1)
        return rng.choice(
            [rng.choices(elements, k=4)] * 8 + [None, [], "text", {"id": 1}]
        )

    rows = []
    for snapshot_id in rng.sample(range(1000), 160):
        payload = {kind.feed_array: random_feed_array(kind) for kind in (INCIDENT, JAM)}
        body = json.dumps(
            payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        body = rng.choice(
            [body] * 30 + [f" {body}\n", "{}", "{ }", body[:-1], *BROKEN_JSON]
        )
        url = rng.choice([URLS[0]] * 4 + [URLS[1], URLS[1], URLS[0].upper()])
        rows.append(
            (
                snapshot_id,
                url,
                MONDAY + timedelta(seconds=15 * rng.randrange(120)),
                body,
            )
        )
    return rows


def _messages(rng: random.Random) -> list[tuple]:
    rows = []
    for topic, kind, count in (
        ("incidents", INCIDENT, 80),
        ("jams", JAM, 80),
        ("Jams", JAM, 5),
    ):
        for partition in range(3):
            for offset in sorted(rng.sample(range(count * 5 // 4), count)):
                payload_kind = rng.choice([kind] * 20 + [INCIDENT, JAM])
                document = _random_json_record(rng, payload_kind, in_feed=False)
                text = rng.choice([json.dumps(document)] * 50 + BROKEN_JSON)
                encoded = None if text is None else text.encode()
                value = rng.choice([encoded] * 30 + [b'{"id":"\xff"}'])
                key = rng.choice(
                    [str(document.get("id")).encode()] * 9 + [None, b"\xff"]
                )
                if rows and rng.random() < 0.2:
                    key, value = rows[-1][-2:]
                rows.append(
                    (
                        offset,
                        topic,
                        partition,
                        MONDAY + _random_time_offset(rng),
                        key,
                        value,
                    )
                )
    return rows


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    incidents = _history(rng, INCIDENT)
    jams = _history(rng, JAM)
    return write_tables(
        data_dir,
        feed_regions=[
            (9 - n, f"region_{n}", url) for n, url in enumerate([*URLS, URLS[0]])
        ],
        feed_snapshots=_random_snapshots(rng),
        topic_messages=_messages(rng),
        incident_history=incidents,
        jam_history=jams,
        stored_incidents=_random_stored_rows(rng, INCIDENT, incidents),
        stored_jams=_random_stored_rows(rng, JAM, jams),
    )
