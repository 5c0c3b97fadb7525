"""Shared fixtures: a local Spark session, writable stores, and datasets for end-to-end job tests."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from sqlferry import Database, Warehouse
from sqlferry.runtime import unique_name
from sqlferry.session import session_builder
from tests.awkward_tables import write_edge_case_tables, write_empty_tables

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a time zone with DST, to expose any dependence on the session time zone.

    Each task gets two attempts, so that tests can inject a failure and trigger a retry.
    """
    session = (
        session_builder()
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test both with and without automatic broadcast joins."""
    if request.param == "large":
        request.getfixturevalue("no_broadcast")


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE shuffle partition coalescing, so that a test can inspect the row distribution."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def database(spark) -> Database:
    """Create an empty Derby database embedded in Spark's JVM. It needs no server and opens no port."""
    return Database(spark, "derby", database=f"memory:{unique_name('test')}")


@pytest.fixture(params=["warehouse", "database"])
def store(request):
    """Parametrize a test over each type of writable store."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def usual_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory) -> str:
    return write_edge_case_tables(small_tables, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(small_tables, tmp_path_factory) -> str:
    return write_empty_tables(small_tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["usual", "awkward", "empty"])
def tables(request) -> str:
    """Parametrize a test over the folders of standard, edge-case and empty loyalty tables."""
    return request.getfixturevalue(f"{request.param}_tables")
