import os

import pytest

from forewarn.operators.joins import MAX_BROADCAST_OPTION
from forewarn.operators.segments import MIN_SEGMENT_ROWS_OPTION
from forewarn.session import session_options, start_session
from forewarn.sources.lake import Lake
from tests.awkward import write_edge_case_tables

# Exercise the large-input code path on small data: longer series are segmented, and tasks get many Arrow batches.
TINY_SEGMENT_OPTIONS = {
    MIN_SEGMENT_ROWS_OPTION: "12",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}

# Likewise for joins: never broadcast a table that grows with the input.
NO_BROADCAST_OPTIONS = {
    MAX_BROADCAST_OPTION: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def tiny_segments(spark):
    with session_options(spark, TINY_SEGMENT_OPTIONS):
        yield


@pytest.fixture
def no_broadcasts(spark):
    with session_options(spark, NO_BROADCAST_OPTIONS):
        yield


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
