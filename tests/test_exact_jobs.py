"""Compare each job that has an exact result with its equivalent SQL query."""

import pytest

from tailback.jobs import all_jobs, equivalent_sql
from tests.support import assert_same_rows, expected_result

EXACT_JOBS = [
    pytest.param(job, id=name)
    for name, job in all_jobs().items()
    if equivalent_sql(job)
]


def check(spark, job, data_dir):
    result = job(spark, data_dir)
    expected = expected_result(job, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
    return expected


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_matches_sql_on_sample_data(spark, samples, job):
    check(spark, job, str(samples / "sf0.01"))


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_matches_sql_on_edge_cases_with_skewed_keys_split(
    spark, awkward, tiny_slices, job
):
    assert len(check(spark, job, awkward)) > 1
