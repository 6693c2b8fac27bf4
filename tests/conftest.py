import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tailback.operators.chunks import CHUNK_ROWS_SETTING
from tailback.operators.ordered import SLICE_ROWS_SETTING
from tailback.session import build_session, settings
from tests.awkward import write_edge_case_tables
from tests.support import LOCAL_SESSION


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with a fractional-hour UTC offset."""
    session = build_session(
        {**LOCAL_SESSION, "spark.sql.session.timeZone": "Asia/Kathmandu"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Shrink slices and chunks so small inputs exercise the skew and large-graph code paths."""
    with settings(spark, {SLICE_ROWS_SETTING: "8", CHUNK_ROWS_SETTING: "32"}):
        yield
