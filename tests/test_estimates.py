"""Validate approximate aggregations and sampling against exact SQL results."""

import math
from collections import Counter

import pytest

from tailback.plans import estimates
from tailback.plans.maps import sample_map_incidents
from tailback.sources.tables import INCIDENT_HISTORY
from tests.support import (
    assert_same_rows,
    sorted_rows,
    run_sql,
    table_rows,
    write_tables,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward):
    return awkward if request.param == "awkward" else str(samples / "sf0.1")


def assert_close_counts(estimated, exact):
    actual, expected = (
        {row[:2]: row[2:] for row in sorted_rows(df)} for df in (estimated, exact)
    )
    assert actual.keys() == expected.keys()
    for key, counts in expected.items():
        for estimate, count in zip(actual[key], counts, strict=True):
            assert abs(estimate - count) <= 0.05 * count


def test_distinct_counts_per_day_and_overall(spark, data_dir):
    exact_sql = """
        SELECT city, observed_at::DATE AS obs_date, count(DISTINCT id), count(DISTINCT report_by)
        FROM incident_history GROUP BY GROUPING SETS ((city, obs_date), (city))
    """
    estimated = estimates.approx_distinct_incidents(spark, data_dir)
    assert_close_counts(estimated, run_sql(data_dir, exact_sql))


def test_rolling_reporters(spark, data_dir):
    exact_sql = """
        WITH active AS (
            SELECT DISTINCT country, observed_at::DATE AS day, report_by FROM incident_history
            WHERE report_by IS NOT NULL
        )
        SELECT country, obs_date, count(*) FILTER (day = obs_date), count(DISTINCT report_by)
        FROM (SELECT DISTINCT country, day AS obs_date FROM active) JOIN active USING (country)
        WHERE obs_date - day BETWEEN 0 AND 6
        GROUP BY ALL
    """
    estimated = estimates.approx_rolling_reporters(spark, data_dir)
    assert_close_counts(estimated, run_sql(data_dir, exact_sql))


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = """
        SELECT city, road_type, list(delay_s)
        FROM (SELECT DISTINCT * FROM jam_history WHERE delay_s >= 0) GROUP BY ALL
    """
    delays_by_group = {
        row[:2]: row[2] for row in sorted_rows(run_sql(data_dir, exact_sql))
    }
    rows = estimates.approx_delay_percentiles(spark, data_dir).collect()
    assert len(rows) == len(delays_by_group)
    for row in rows:
        delays = delays_by_group[row[:2]]
        assert row.observations == len(delays)
        for name, q in estimates.QUANTILES.items():
            assert row[name] in delays
            assert (
                sum(delay <= row[name] for delay in delays)
                >= (q - 0.005) * len(delays) - 1
            )
            assert (
                sum(delay < row[name] for delay in delays)
                <= (q + 0.005) * len(delays) + 1
            )


def test_map_sample_is_uniform_and_weighted_per_city(spark, data_dir):
    ranks_sql = """
        SELECT id, city, count(*) OVER (PARTITION BY city) AS population,
            (row_number() OVER (PARTITION BY city ORDER BY id) - 0.5) / population,
            (row_number() OVER (PARTITION BY city ORDER BY obs_no) - 0.5) / population
        FROM (
            FROM incident_history WHERE id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY obs_no DESC) = 1
        )
    """
    incidents = {row[0]: row[1:] for row in sorted_rows(run_sql(data_dir, ranks_sql))}
    populations = dict(incident[:2] for incident in incidents.values())
    sample = sample_map_incidents(spark, data_dir).collect()

    sample_sizes = Counter(
        incidents[incident_id][0] for incident_id in {row.id for row in sample}
    )
    assert sample_sizes == {
        city: min(population, 50) for city, population in populations.items()
    }
    assert all(
        row.weight == populations[row.city] / sample_sizes[row.city] for row in sample
    )
    for rank_index in (2, 3):
        mean_rank = sum(incidents[row.id][rank_index] for row in sample) / len(sample)
        assert abs(mean_rank - 0.5) <= 1.5 / math.sqrt(len(sample))


def test_map_sample_is_independent_of_row_order(spark, awkward, tmp_path):
    reversed_dir = write_tables(
        tmp_path, incident_history=table_rows(awkward, INCIDENT_HISTORY)[::-1]
    )
    assert_same_rows(
        sample_map_incidents(spark, reversed_dir), sample_map_incidents(spark, awkward)
    )
