"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from fundmill.session import build_session
from tests import made_up
from tests.answers import QueryResults


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.buffer.pageSize": "2m",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to catch dates mistakenly computed in the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(key: str, value) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Force large-table code paths on small inputs: many shuffle partitions and no broadcast joins."""
    settings("spark.sql.shuffle.partitions", 7)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.fundmill.broadcastLimitBytes", 0)


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(tmp_path_factory, sample_tables) -> dict[str, str]:
    """Return input directories by dataset name: the smallest sample dataset and synthetic edge-case datasets."""
    datasets = {
        "awkward": made_up.make_edge_case_tables(),
        "sparse": made_up.make_sparse_tables(),
        "extreme": made_up.make_extreme_value_tables(),
        "empty": {},
    }
    dataset_dirs = {
        name: made_up.write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, tables in datasets.items()
    }
    return {"sample": str(sample_tables / "sf0.001"), **dataset_dirs}


@pytest.fixture(scope="session")
def answers(spark, folders) -> QueryResults:
    return QueryResults(spark, folders)
