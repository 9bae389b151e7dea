"""Shared Spark session and test data fixtures."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from hubwright.session import build_session, setting
from hubwright.sources.scratch import SHARED_FOLDER_SETTING, new_scratch_schema
from hubwright.sources.tables import create_local_dataframe
from tests.odd_tables import write_edge_case_tables

# Tuned for hundreds of tiny jobs that finish too quickly to benefit from the optimizing JIT.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("hubwright-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the directory of a dataset with enough individuals to evaluate a model."""
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory of the sample tables with nulls, duplicates, ties and edge-case text."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(Path(sample_dir), output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a small DataFrame from a DDL string and tuples."""
    return lambda ddl, *rows: create_local_dataframe(spark, rows, ddl)


@pytest.fixture
def schema(spark):
    return new_scratch_schema(spark, "test")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(setting(spark, name, value))


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing to simulate large-table plans."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
