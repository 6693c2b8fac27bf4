"""Tests comparing the generic operators with native Spark or brute-force implementations."""

import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tailback.operators import cooccurrence, linking, nearest, ordered
from tailback.operators.chains import find_roots
from tailback.operators.components import connected_components
from tailback.operators.joins import as_of_join
from tailback.operators.medians import value_counts, weighted_median
from tailback.plans.reporters import reporter_trust_rank
from tests.support import assert_same_rows, make_df, run_sql

REPORT_SCHEMA = "id string, pub_millis bigint, longitude double, latitude double"
TEN_MINUTES_MS = 600_000


@pytest.fixture
def rng():
    return random.Random(1)


def compute_expected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def haversine_distance_metres(left, right):
    (x1, y1), (x2, y2) = (map(math.radians, report[2:]) for report in (left, right))
    haversine = math.sin((y2 - y1) / 2) ** 2
    haversine += math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


@pytest.mark.parametrize("descending", [False, True])
def test_sliced_window_matches_native_window(spark, rng, tiny_slices, descending):
    keys = ["heavy"] * 10 + [None] * 5 + [str(n) for n in range(15)]
    data = [
        (
            rng.choice(keys),
            rng.choice([None, 1, 1, 1, 2]),
            n,
            rng.choice([None] * 20 + [-3, 1, n]),
        )
        for n in range(300)
    ]
    df = make_df(spark, "key string, major int, minor int, value int", data)
    result = ordered.SlicedWindow(df, ["key"], ["major", "minor"], descending).apply(
        df,
        previous=ordered.lag_value("value"),
        following=ordered.lead_value("value"),
        last_present=ordered.last_non_null("value"),
        running_sum=ordered.running_sum("value"),
        row_number=ordered.row_number(),
        max_before=ordered.preceding_max("value"),
        overall_sum=ordered.partition_sum("value"),
        overall_max=ordered.partition_max("value"),
    )
    partition_window = Window.partitionBy("key")
    window = partition_window.orderBy(
        *map(F.desc if descending else F.asc, ["major", "minor"])
    )
    expected = df.select(
        "*",
        F.lag("value").over(window),
        F.lead("value").over(window),
        F.last("value", ignorenulls=True).over(window),
        F.sum("value").over(window),
        F.row_number().over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.sum("value").over(partition_window),
        F.max("value").over(partition_window),
    )
    assert_same_rows(result, expected)


def test_medians_are_exact(spark, rng, tiny_slices):
    groups = {
        size: [float(rng.randrange(90)) for _ in range(size)]
        for size in (1, 2, 5, 6, 400)
    }
    data = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(spark, "key int, value double", [*data, (0, None)])
    counts = value_counts(df, ["key"], "value")
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_same_rows(
        weighted_median(counts, ["key"], "value", "median"), [*expected, (0, None)]
    )


@pytest.mark.parametrize(("strictly_before", "at_five"), [(False, 5), (True, 2)])
def test_as_of_join_matches_latest_fact(spark, strictly_before, at_five):
    facts = make_df(spark, "key string, time int", [("a", 2), ("a", 5), ("b", 0)])
    probes = make_df(
        spark, "key string, time int, id int", [("a", t, 0) for t in (None, 1, 5, 9)]
    )
    result = as_of_join(probes, facts, ["key"], "time", "id", strictly_before).select(
        "time", "fact.time"
    )
    assert_same_rows(result, [(None, None), (1, None), (5, at_five), (9, 5)])


def test_connected_components_of_chain_star_and_random_graphs(spark, rng, tiny_slices):
    edges = [*pairwise(range(300)), *((1000, 1000 + n) for n in range(200))]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(100)
    ]
    expected = compute_expected_components(
        {node for edge in edges for node in edge}, edges
    )
    components = connected_components(make_df(spark, "a bigint, b bigint", edges))
    nodes_by_component = defaultdict(set)
    for node, component in components.collect():
        nodes_by_component[component].add(node)
    assert sum(map(len, nodes_by_component.values())) == len(expected)
    assert all(
        nodes == expected[component] for component, nodes in nodes_by_component.items()
    )


def test_find_roots_resolves_chains_without_locality(spark, rng, tiny_slices):
    parents = {0: None, **{n: n - 1 for n in range(1, 300)}}
    parents |= {n: rng.choice([None, rng.randrange(n)]) for n in range(300, 400)}
    roots = {}
    for node, parent in parents.items():
        roots[node] = (
            (node, 0) if parent is None else (roots[parent][0], roots[parent][1] + 1)
        )
    edges = [(node, parent, rng.random()) for node, parent in parents.items()]
    result = find_roots(
        make_df(spark, "id bigint, parent_id bigint, place double", edges), ["place"]
    )
    assert_same_rows(
        result, [(node, parent, *roots[node]) for node, parent in parents.items()]
    )


@pytest.fixture
def crowds(rng, monkeypatch):
    """Return dense report clusters about one linking distance apart, some across the antimeridian."""
    monkeypatch.setattr(linking, "BLOCK_SIZE", 4)
    monkeypatch.setattr(nearest, "TILE_SIZE", 4)
    points = []
    for base_longitude in (10.0, 179.995):
        for step in range(12):
            longitude = base_longitude + 0.00155 * step
            latitude = rng.uniform(0, 0.0003)
            for _ in range(rng.choice([1, 2, 25])):
                wrapped_longitude = (
                    longitude + rng.uniform(0, 0.0003) + 180
                ) % 360 - 180
                pub_millis = rng.randrange(-4, 4) * TEN_MINUTES_MS // 2
                points += [(pub_millis, wrapped_longitude, latitude)] * rng.choice(
                    [1, 2]
                )
    return [(f"r{rng.random()}", *point) for point in points]


def test_cluster_reports_matches_brute_force(spark, crowds):
    edges = [
        (left[0], right[0])
        for left, right in combinations(crowds, 2)
        if abs(left[1] - right[1]) <= TEN_MINUTES_MS
        and haversine_distance_metres(left, right) <= 150
    ]
    components = compute_expected_components([report[0] for report in crowds], edges)
    result = linking.cluster_reports(
        make_df(spark, REPORT_SCHEMA, crowds), [], 150, timedelta(minutes=10)
    )
    assert_same_rows(
        result,
        [(report_id, min(ids), len(ids)) for report_id, ids in components.items()],
    )


def test_find_nearest_earlier_matches_brute_force(spark, crowds):
    expected = []
    for report in crowds:
        candidates = [
            (distance, other[0], report[1] - other[1])
            for other in crowds
            if 0 < report[1] - other[1] <= TEN_MINUTES_MS
            and 150 < (distance := haversine_distance_metres(report, other)) <= 1000
        ]
        if candidates:
            distance, nearest_id, lag_ms = min(candidates)
            expected.append((report[0], nearest_id, distance, lag_ms, len(candidates)))
    reports = make_df(spark, REPORT_SCHEMA, crowds)
    result = nearest.find_nearest_earlier(
        reports, nearest.SearchBounds(150, 1000, timedelta(minutes=10))
    )
    assert_same_rows(result, expected)


def test_tiles_within_search_bounds_are_counted_without_loading_points(
    spark, rng, monkeypatch
):
    def make_cluster(id_prefix, minute, longitude):
        points = (
            (minute * 60_000, longitude + rng.random() / 1e5, 0.0) for _ in range(64)
        )
        return [(f"{id_prefix}{index}", *point) for index, point in enumerate(points)]

    def record_pair_count(pairs, tiles, original=nearest._with_spots):
        pair_counts.append(pairs.count())
        return original(pairs, tiles)

    pair_counts = []
    monkeypatch.setattr(nearest, "TILE_SIZE", 8)
    monkeypatch.setattr(nearest, "_with_spots", record_pair_count)
    reports = (
        make_cluster("late", 5, 10.0)
        + make_cluster("near", 1, 10.003)
        + make_cluster("far", 1, 10.007)
    )
    bounds = nearest.SearchBounds(150, 1000, timedelta(minutes=10))
    result = nearest.find_nearest_earlier(
        make_df(spark, REPORT_SCHEMA, reports), bounds
    )
    assert_same_rows(
        result.selectExpr("left(nearest_id, 4)", "candidates"), [("near", 128)] * 64
    )
    assert pair_counts[0] <= 8 * 8


@pytest.mark.parametrize("min_percent", [1, 30])
def test_frequent_pairs_matches_brute_force(spark, rng, monkeypatch, min_percent):
    monkeypatch.setattr(cooccurrence, "BLOCK_SIZE", 4)
    slots = {
        item: {7, *rng.sample(range(-150, 150), rng.choice([1, 3, 30, 160, 300]))}
        for item in range(40)
    }
    rows = [
        ("g", item, slot)
        for item, item_slots in slots.items()
        for slot in [*item_slots, 7]
    ]
    expected = [
        ("g", 300, a, b, len(slots[a]), len(slots[b]), support)
        for a, b in combinations(slots, 2)
        if (support := len(slots[a] & slots[b])) >= 3 * min_percent
    ]
    occurrences = make_df(spark, "group string, item int, slot bigint", rows)
    assert_same_rows(cooccurrence.frequent_pairs(occurrences, 2, min_percent), expected)


def test_frequent_pairs_excludes_null_items_and_groups(spark):
    rows = [
        (g, item, slot)
        for g in ("g", None)
        for item in ("é", "z", None)
        for slot in (1, 2)
    ]
    occurrences = make_df(
        spark, "group string, item string, slot bigint", [*rows, ("g", None, 3)]
    )
    assert_same_rows(
        cooccurrence.frequent_pairs(occurrences, 2, 1), [("g", 3, "z", "é", 2, 2, 2)]
    )
    assert_same_rows(cooccurrence.frequent_pairs(occurrences, 3, 1), [])


def test_trust_rank_matches_exact_pagerank_solution(spark, samples, awkward):
    endorsements_query = """
        WITH reports AS (
            FROM incident_history WHERE id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
        )
        SELECT report_by, CASE
            WHEN city || street || incident_type IS NOT NULL
                AND pub_millis::HUGEINT - lag(pub_millis) OVER subject <= 1800000
            THEN nullif(lag(report_by) OVER subject, report_by)
        END AS endorsed
        FROM reports WHERE report_by IS NOT NULL
        WINDOW subject AS (PARTITION BY city, street, incident_type ORDER BY pub_millis, id)
    """
    for data_dir in (str(samples / "sf0.01"), awkward):
        rows = run_sql(data_dir, endorsements_query).to_pylist()
        reporter_index = {
            name: n for n, name in enumerate({row["report_by"] for row in rows})
        }
        count = len(reporter_index)
        weights = np.zeros((count, count))
        for row in rows:
            if row["endorsed"] is not None:
                weights[
                    reporter_index[row["endorsed"]], reporter_index[row["report_by"]]
                ] += 1
        transitions = np.where(weights.any(axis=0), weights, 1)
        transitions /= transitions.sum(axis=0)
        trust = np.linalg.solve(
            np.eye(count) - 0.85 * transitions, np.full(count, 0.15 / count)
        )

        ranked = reporter_trust_rank(spark, data_dir).collect()
        assert len(ranked) == count
        for name, endorsements, rank in ranked:
            assert endorsements == weights[reporter_index[name]].sum()
            assert rank == pytest.approx(trust[reporter_index[name]], rel=1e-6)
