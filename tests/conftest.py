"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest
from pyspark.sql import SparkSession

from shoptally.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from shoptally.plans.catalog import discover_plans
from shoptally.session import using_settings
from tests.awkward import ALLOWED_VALUES, generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def shared_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(shared_dir):
    """Create a session in a time zone with DST; results must not depend on the time zone."""
    settings = {
        "spark.checkpoint.dir": str(shared_dir),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), allowed_values=ALLOWED_VALUES)


@pytest.fixture
def query(spark, tmp_path):
    """Run a query by name over the given rows, using the default allowed values."""

    def run_query(name, **tables):
        data_dir = write_tables(tmp_path, allowed_values=ALLOWED_VALUES, **tables)
        return discover_plans()[name](spark, data_dir)

    return run_query


@pytest.fixture
def crowded(spark):
    """Simulate large tables: lower the hot-key threshold and disable broadcasts and coalescing."""
    settings = {
        HOT_KEY_ROWS_SETTING: 12,
        BROADCAST_BYTES_SETTING: 0,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with using_settings(spark, settings):
        yield


@pytest.fixture(params=["roomy", "crowded"])
def layout(request):
    """Run a test once with the default thresholds and once with the ``crowded`` fixture."""
    if request.param == "crowded":
        request.getfixturevalue("crowded")
