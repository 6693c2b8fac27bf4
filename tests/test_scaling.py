"""Tests for query plan properties that only matter on large or skewed data."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tailback.feed.messages import get_invalid_messages, parse_messages
from tailback.operators.cooccurrence import frequent_pairs
from tailback.operators.joins import as_of_join, lookup_join
from tailback.operators.ordered import SLICE_ROWS_SETTING, SlicedWindow, lag_value
from tailback.plans import archive, causes, dashboard, lifecycles, maps, message_log
from tailback.records import JAM
from tailback.session import settings
from tailback.sources.tables import MESSAGES
from tailback.workspace import materialize, release, shared_root
from tests.support import assert_same_rows, executed_plan, rows_shuffled


@pytest.fixture
def data_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows share the same key and time."""
    return spark.range(0, 90_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key",
        "IF(id % 3 = 0, 0, id) AS time",
        "xxhash64(id) AS id",
    )


def test_sliced_window_splits_skewed_key_across_partitions(spark, lopsided):
    conf = {
        SLICE_ROWS_SETTING: "500",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        window = SlicedWindow(lopsided, ["key"], ["time", "id"])
        lagged_df = window.apply(lopsided, before=lag_value("id"))
        partition_sizes = (
            lagged_df.groupBy(F.spark_partition_id()).agg(F.count("before")).collect()
        )
    assert sum(row[1] for row in partition_sizes) == 90_000 - 5001
    assert max(row[1] for row in partition_sizes) < 9000


@pytest.fixture
def small_tasks(spark):
    with settings(spark, {"spark.tailback.taskRows": "3000"}):
        yield


def count_rows_per_partition(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize("total", [30_000, 90_000])
@pytest.mark.parametrize("keys", [1, 1000])
def test_as_of_join_partition_size_stays_bounded_as_input_grows(
    spark, small_tasks, keys, total
):
    probes = spark.range(total).selectExpr(f"id % {keys} AS key", "id AS time", "id")
    facts = spark.range(keys).selectExpr("id AS key", "id AS time")
    with settings(spark, {SLICE_ROWS_SETTING: "200"}):
        joined_df = as_of_join(probes, facts, ["key"], "time", "id")
        partition_sizes = count_rows_per_partition(joined_df.filter("fact.time = key"))
    assert sum(partition_sizes) == total
    assert max(partition_sizes) < 6000


def test_deduplication_and_large_window_share_one_shuffle(spark, small_tasks):
    df = spark.range(90_000).selectExpr("id % 1000 AS key", "id % 45000 AS time")
    window = SlicedWindow(df, ["key"], ["time"])
    lagged_df = window.apply(window.distinct(df), before=lag_value("time"))
    partition_sizes = count_rows_per_partition(lagged_df.filter("before = time - 1000"))
    assert sum(partition_sizes) == 44_000
    assert max(partition_sizes) < 3000
    assert executed_plan(lagged_df).count("Exchange") == 1


def test_parent_jam_selection_is_distributed_across_partitions(spark, small_tasks):
    jams = spark.range(6000).selectExpr(
        "id", "0 AS city", "id % 2 AS street", "id AS pub_millis"
    )
    street_cells = spark.range(2).selectExpr(
        "0 AS city", "id AS street", "id AS cell_x", "id AS cell_y"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = causes.attach_parent_jams(jams, street_cells).select("id", "parent_id")
        assert (
            max(
                count_rows_per_partition(
                    result.filter("parent_id <=> nullif(id - 1, -1)")
                )
            )
            < 600
        )
        assert_same_rows(result, [(0, None), *((n, n - 1) for n in range(1, 6000))])


def test_infrequent_pairs_are_pruned_before_shuffle(spark):
    # Any two of these 37 * 37 lines over a prime field share at most one point; one is duplicated.
    lines = spark.range(37 * 37 + 1).selectExpr(
        "id AS item", "explode(sequence(0, 36)) AS x"
    )
    point_expr = "37 * x + (item div 37 * x + item) % 37"
    points = lines.selectExpr("0 AS group", "item", f"{point_expr} AS slot")
    prior_stages = rows_shuffled(spark)
    assert_same_rows(frequent_pairs(points, 2, 1), [(0, 1369, 0, 1369, 37, 37, 37)])
    shuffle_counts = [
        count
        for stage, count in rows_shuffled(spark).items()
        if stage not in prior_stages
    ]
    assert max(shuffle_counts) <= points.count()


def test_lookup_join_splits_skewed_partition(spark, lopsided):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(lopsided, lopsided.groupBy("key").count(), ["key"])
        assert "skew=true" in executed_plan(joined_df)


def test_unskewed_keys_need_one_shuffle_to_deduplicate_sort_and_aggregate(
    spark, data_dir
):
    assert (
        executed_plan(lifecycles.jam_lifecycles(spark, data_dir)).count("Exchange") == 1
    )


def test_top_streets_applies_group_limit_before_shuffle(spark, data_dir):
    plan = executed_plan(dashboard.top_streets(spark, data_dir))
    assert re.search("WindowGroupLimit.*Partial", plan) and "partial_max_by" in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    assert "EqualTo(topic,jams)" in executed_plan(
        message_log.parse_jams(spark, data_dir)
    )
    assert "msg_value" not in executed_plan(message_log.offset_gaps(spark, data_dir))
    assert "street" not in executed_plan(dashboard.time_histogram(spark, data_dir))


def test_messages_are_parsed_once_regardless_of_filters(spark, data_dir):
    messages = MESSAGES.read(spark, data_dir)
    filtered_df = parse_messages(messages, JAM).filter(
        "reason IS NULL AND severity > 2"
    )
    for df in (filtered_df, get_invalid_messages(messages)):
        assert executed_plan(df).count("from_json") == 1


def test_incident_normalization_uses_no_python_udfs(spark, data_dir):
    assert "Python" not in executed_plan(archive.normalize_incidents(spark, data_dir))


def test_bounding_box_lookup_uses_broadcast_hash_join(spark, data_dir):
    plan = executed_plan(maps.incident_grid(spark, data_dir))
    assert "BroadcastHashJoin" in plan and not re.search("NestedLoop|Cartesian", plan)


def test_materialize_writes_under_shared_root(spark):
    root = shared_root(spark).removeprefix("file:")
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(root in path for path in files)


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "own"))
    tables = [materialize(spark.range(10)), spark.read.parquet(str(tmp_path / "own"))]
    files = [Path(table.inputFiles()[0].removeprefix("file:")) for table in tables]
    release(*tables)
    assert [file.exists() for file in files] == [False, True]


def test_overlapping_settings_contexts_do_not_leak_config(spark):
    contexts = [settings(spark, {"spark.tailback.example": "on"}) for _ in range(2)]
    for context in contexts:
        context.__enter__()
    for context in contexts:
        context.__exit__(None, None, None)
    assert spark.conf.get("spark.tailback.example", None) is None
