"""Tests that evaluate models on held-out data against simple baselines."""

import math
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from tailback.models import clusters, predictions, seasonal
from tailback.models.supervised import score
from tailback.plans.archive import region_catalog
from tailback.sources.tables import INCIDENT_HISTORY, JAM_HISTORY
from tests.support import (
    assert_same_rows,
    expected_result,
    make_df,
    run_sql,
    table_rows,
    write_tables,
)

TRAINING_CUTOFF = predictions.TRAINING_END
PREDICTION_RANGES = {
    predictions.impute_jam_speed: (0, 1e6),
    predictions.classify_jam_severity: (1, 5),
    predictions.predict_jam_duration: (0, 1e6),
    predictions.predict_report_confirmation: (0, 1),
}


@pytest.fixture
def data_dir(samples):
    return str(samples / "sf0.01")


def read_latest_records(data_dir, table):
    is_latest = "row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1"
    return run_sql(
        data_dir, f"FROM {table.name} WHERE id IS NOT NULL QUALIFY {is_latest}"
    ).to_pandas()


def spans(data_dir, table):
    history = pd.DataFrame(table_rows(data_dir, table))
    return history.groupby("id").observed_at.agg(first_seen="min", last_seen="max")


def test_speed_imputation_halves_median_baseline_error(spark, data_dir, tmp_path):
    jams = read_latest_records(data_dir, JAM_HISTORY)
    train_mask = jams.speed_kmh.notna() & (jams.observed_at < TRAINING_CUTOFF)
    result = predictions.impute_jam_speed(spark, data_dir, str(tmp_path)).toPandas()
    assert sorted(result.id) == sorted(jams.id[~train_mask])
    baseline_mae = (result.speed_kmh - jams.speed_kmh[train_mask].median()).abs().mean()
    assert (result.speed_kmh - result.predicted_kmh).abs().mean() <= 0.5 * baseline_mae

    (model_path,) = (tmp_path / "models").iterdir()
    unseen_category_df = make_df(spark, JAM_HISTORY.schema, [{"road_type": "ferry"}])
    assert math.isfinite(score(unseen_category_df, str(model_path)).first().prediction)


def test_held_out_speeds_do_not_influence_predictions(spark, data_dir, tmp_path):
    altered_rows = [
        {**row, "speed_kmh": 999} if row["observed_at"] >= TRAINING_CUTOFF else row
        for row in reversed(table_rows(data_dir, JAM_HISTORY))
    ]
    results = (
        predictions.impute_jam_speed(spark, input_dir).drop("speed_kmh")
        for input_dir in (data_dir, write_tables(tmp_path, jam_history=altered_rows))
    )
    assert_same_rows(*results)


def test_severity_classifier_beats_majority_class_baseline(spark, data_dir):
    jams = read_latest_records(data_dir, JAM_HISTORY)
    train_mask = jams.severity.between(1, 5) & (jams.observed_at < TRAINING_CUTOFF)
    result = predictions.classify_jam_severity(spark, data_dir).toPandas()
    assert sorted(result.id) == sorted(jams.id[~train_mask])
    labeled = result[result.severity.between(1, 5)]
    baseline_accuracy = (labeled.severity == jams.severity[train_mask].mode()[0]).mean()
    assert (
        labeled.severity == labeled.predicted_severity
    ).mean() >= baseline_accuracy + 0.2


def test_duration_model_beats_median_baseline(spark, data_dir):
    jams = spans(data_dir, JAM_HISTORY)
    minutes = (jams.last_seen - jams.first_seen).dt.total_seconds() / 60
    result = (
        predictions.predict_jam_duration(spark, data_dir).toPandas().set_index("id")
    )
    assert dict(result.lasted_minutes) == pytest.approx(
        dict(minutes[jams.first_seen >= TRAINING_CUTOFF])
    )
    log_actual = np.log1p(result.lasted_minutes)
    median = minutes[jams.last_seen < TRAINING_CUTOFF].median()
    baseline_mae = (log_actual - np.log1p(median)).abs().mean()
    assert (
        log_actual - np.log1p(result.predicted_minutes)
    ).abs().mean() <= 0.85 * baseline_mae


def test_confirmation_model_meets_minimum_auc(spark, data_dir):
    reports = spans(data_dir, INCIDENT_HISTORY)
    result = predictions.predict_report_confirmation(spark, data_dir).toPandas()
    assert sorted(result.id) == sorted(
        reports.index[reports.first_seen >= TRAINING_CUTOFF]
    )
    probs = result.probability.to_numpy()
    concordance = np.sign(
        np.subtract.outer(probs[result.confirmed], probs[~result.confirmed])
    )
    assert (concordance.mean() + 1) / 2 >= 0.75


@pytest.mark.parametrize("job", PREDICTION_RANGES)
def test_predictions_stay_in_range_with_edge_case_or_empty_training_data(
    spark, awkward, tmp_path, job
):
    held_out_tables = {
        table.name: [
            row
            for row in table_rows(awkward, table)
            if row["observed_at"] >= TRAINING_CUTOFF
        ]
        for table in (INCIDENT_HISTORY, JAM_HISTORY)
    }
    low, high = PREDICTION_RANGES[job]
    for input_dir in (awkward, write_tables(tmp_path, **held_out_tables)):
        rows = job(spark, input_dir).collect()
        assert rows and all(low <= row[-1] <= high for row in rows)


@pytest.mark.parametrize("job", PREDICTION_RANGES)
def test_predictions_stay_in_range_with_single_training_row(spark, tmp_path, job):
    rows = [
        {
            "obs_no": n,
            "observed_at": timestamp,
            "id": str(n),
            "severity": 1,
            "speed_kmh": 0,
        }
        for n, timestamp in enumerate(
            [datetime(2024, 3, 4, tzinfo=UTC), TRAINING_CUTOFF]
        )
    ]
    (row,) = job(
        spark, write_tables(tmp_path, incident_history=rows, jam_history=rows)
    ).collect()
    low, high = PREDICTION_RANGES[job]
    assert low <= row[-1] <= high


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 0.95), ("sf0.1", 0.6)])
def test_forecast_beats_constant_rate_baseline(spark, samples, scale, allowed):
    first_seen_query = """
        SELECT city, date_trunc('hour', observed_at) AS hour FROM jam_history WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY observed_at, obs_no) = 1
    """
    jams = run_sql(str(samples / scale), first_seen_query).to_pandas()
    train_counts = jams[jams.hour < TRAINING_CUTOFF].city.value_counts()
    test_counts = jams[
        (jams.hour >= TRAINING_CUTOFF) & jams.city.isin(train_counts.index)
    ].value_counts()
    result = (
        seasonal.forecast_city_jams(spark, str(samples / scale)).toArrow().to_pandas()
    )

    assert len(result) == 168 * len(train_counts) and (result.forecast_jams >= 0).all()
    new_jams = result.set_index(["city", "hour_start"]).new_jams
    assert dict(new_jams[new_jams > 0]) == dict(test_counts)
    baseline_sse = ((result.new_jams - result.city.map(train_counts) / 504) ** 2).sum()
    assert (
        (result.new_jams - result.forecast_jams) ** 2
    ).sum() <= allowed * baseline_sse


def test_only_injected_anomalies_are_flagged(spark, tmp_path):
    rng = np.random.default_rng(1)
    hours = pd.date_range(datetime(2024, 3, 4, tzinfo=UTC), periods=4 * 168, freq="h")
    spike_hour = hours[170]
    empty_hour = hours[8 + 24 * 15]
    high_delay_hour = hours[300]
    jams = []
    for hour in hours:
        rate = 60 if hour.hour in (8, 17) and hour.weekday() < 5 else 8
        for _ in range(
            {spike_hour: 60, empty_hour: 0, high_delay_hour: 8}.get(
                hour, rng.poisson(rate)
            )
        ):
            delay = int(rng.lognormal(7 if hour == high_delay_hour else 4, 0.5))
            jam = {"id": str(len(jams)), "city": "Alba", "delay_s": delay}
            jams.append({"obs_no": len(jams), "observed_at": hour, **jam})

    result = seasonal.detect_city_anomalies(
        spark, write_tables(tmp_path, jam_history=jams)
    )
    assert result.count() == len(hours)
    assert_same_rows(
        result.where("is_anomaly").selectExpr("hour_start", "signal", "score > 0"),
        [
            (spike_hour.to_pydatetime(), "jams", True),
            (empty_hour.to_pydatetime(), "jams", False),
            (high_delay_hour.to_pydatetime(), "delay", True),
        ],
    )


def test_gap_after_outlier_timestamp_collapses_to_one_outage_row(spark, tmp_path):
    timestamps = [
        datetime(1969, 12, 31, 22, tzinfo=UTC),
        datetime(2024, 3, 4, 2, tzinfo=UTC),
    ]
    jams = [
        (n, timestamp, str(n), 3, "XA", "Alba")
        for n, timestamp in enumerate(timestamps)
    ]
    result = seasonal.detect_city_anomalies(
        spark, write_tables(tmp_path, jam_history=jams)
    )
    rows = result.orderBy("hour_start").collect()
    assert [row.jams for row in rows if row.signal != "outage"] == [1, 0, 0, 0, 1]
    assert len(rows) == 6 and rows[2].hours == 24 * (timestamps[1] - timestamps[0]).days


def test_day_without_observations_is_flagged_as_outage(spark, tmp_path):
    hours = pd.date_range(datetime(2024, 3, 4, tzinfo=UTC), periods=504, freq="h")
    observed_hours = [hour for hour in hours if hour.day != 13] * 20
    jams = [(n, hour, str(n), 3, "XA", "Alba") for n, hour in enumerate(observed_hours)]
    result = seasonal.detect_city_anomalies(
        spark, write_tables(tmp_path, jam_history=jams)
    )
    assert result.count() == 504
    assert_same_rows(
        result.where("is_anomaly").select("hour_start", "signal", "expected_jams"),
        [(hour.to_pydatetime(), "outage", 20.0) for hour in hours if hour.day == 13],
    )


def test_anomaly_scores_are_finite_for_edge_case_rows(spark, awkward):
    scores = (
        seasonal.detect_city_anomalies(spark, awkward).select("score").toPandas().score
    )
    assert len(scores) and np.isfinite(scores).all()


def test_street_clustering_beats_single_cluster_baseline(spark, data_dir):
    jams = read_latest_records(data_dir, JAM_HISTORY).query("pub_millis >= 0")
    counts = pd.crosstab([jams.city, jams.street], jams.pub_millis // 3_600_000 % 24)
    counts = counts[counts.sum(axis=1) >= 10]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = clusters.cluster_street_profiles(spark, data_dir).toPandas()
    result = result.set_index(["city", "street"])

    assert (
        dict(result.jams) == dict(counts.sum(axis=1))
        and result.cluster_no.between(1, 8).all()
    )
    sq_distances = (
        (profiles - profiles.groupby(result.cluster_no).transform("mean")) ** 2
    ).sum(axis=1)
    assert dict(result.centre_distance**2) == pytest.approx(dict(sq_distances))
    assert sq_distances.sum() <= 0.7 * ((profiles - profiles.mean()) ** 2).sum().sum()


@pytest.mark.parametrize("hours", [[8], [8] * 12, [8, 17, 17]])
def test_fewer_distinct_profiles_than_clusters(spark, tmp_path, hours):
    street_times = [
        (str(street), hour * 3_600_000) for street, hour in enumerate(hours)
    ] * 10
    jams = [
        {
            "obs_no": n,
            "id": str(n),
            "city": "Alba",
            "street": street,
            "pub_millis": pub_millis,
        }
        for n, (street, pub_millis) in enumerate(street_times)
    ]
    data_dir = write_tables(tmp_path, jam_history=jams)
    streets = clusters.cluster_street_profiles(spark, data_dir).collect()
    assert len({street.cluster_no for street in streets}) == len(set(hours))
    assert [street.centre_distance for street in streets] == [0] * len(hours)


def test_accidents_are_assigned_to_nearest_post_in_region(spark, data_dir, awkward):
    for input_dir in (data_dir, awkward):
        accidents = read_latest_records(input_dir, INCIDENT_HISTORY).query(
            "incident_type == 'ACCIDENT'"
        )
        points = pd.DataFrame(
            {"id": a.id, **a.coords} for a in accidents.itertuples() if a.coords
        )
        bbox_filter = "box_left <= {0}longitude <= box_right and box_bottom <= {0}latitude <= box_top"
        regions = expected_result(region_catalog, input_dir).to_pandas()
        expected = regions.merge(points, how="cross").query(bbox_filter.format(""))
        result = clusters.place_response_posts(spark, input_dir).toPandas()
        assignments = expected.merge(result).query(bbox_filter.format("post_"))
        assert (
            len(assignments) == len(expected) == len(result)
            and assignments.post_no.between(1, 4).all()
        )

        cost = single_post_cost = 0
        for _, region in assignments.groupby("region_name"):
            axis_scale = [
                np.cos(np.radians((region.box_top + region.box_bottom).iloc[0] / 2)),
                1,
            ]
            coords = region[["longitude", "latitude"]].to_numpy() * axis_scale
            post_coords = (
                region[["post_longitude", "post_latitude"]].to_numpy() * axis_scale
            )
            sq_distances = ((coords[:, None] - post_coords) ** 2).sum(axis=2)
            assert sq_distances.diagonal() == pytest.approx(sq_distances.min(axis=1))
            cost += sq_distances.trace()
            single_post_cost += ((coords - coords.mean(axis=0)) ** 2).sum()
        assert cost <= 0.4 * single_post_cost


def test_small_clusters_in_large_region_each_get_a_post(spark, tmp_path):
    centroids = [(1.01, 1.01), (1.01, 1.03), (1.03, 1.01), (1.03, 1.03)]
    points = [(lon + n / 1e5, lat) for lon, lat in centroids for n in range(-25, 26)]
    accidents = [
        {"obs_no": n, "id": str(n), "incident_type": "ACCIDENT", "coords": point}
        for n, point in enumerate(points)
    ]
    region = (1, "wide", "https://feed.example/?top=8&bottom=0&left=0&right=8")
    data_dir = write_tables(tmp_path, incident_history=accidents, feed_regions=[region])
    assignments = clusters.place_response_posts(spark, data_dir)
    post_counts = assignments.groupBy("post_longitude", "post_latitude").count()
    assert_same_rows(post_counts, [(*centroid, 51) for centroid in centroids])
