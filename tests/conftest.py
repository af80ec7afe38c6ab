"""Fixtures shared by all tests."""

import contextlib
import os

import pytest

from readerbase.session import session_builder
from readerbase.sources.store_schema import PRIOR_STORE
from readerbase.sources.warehouse import Warehouse
from tests.audience import make_clustered_readers
from tests.awkward import make_edge_case_tables
from tests.support import LARGE_TABLE_CONF, session_options, write_feeds

# The tests run thousands of tiny query plans, so compile time matters more than execution speed.
FAST_STARTUP_CONF = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        session_builder("readerbase-tests")
        .master("local[*]")
        .config(map=FAST_STARTUP_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
    )
    # Start outside the repo so Python workers cannot import the package, as on a fresh cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("elsewhere")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Directory of realistic sample feeds for about a thousand readers."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case feeds with ties, nulls, duplicates and boundary values."""
    return write_feeds(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory):
    """Directory of a feature store with nine well-separated clusters and two cold-start readers."""
    cold_start_readers = [
        {"user_id": "new"},
        {"user_id": "fan", "total_sessions": 4, "ratio_sports": 0.6},
    ]
    store = {PRIOR_STORE: make_clustered_readers() + cold_start_readers}
    return write_feeds(tmp_path_factory.mktemp("planted"), store)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every table exists but is empty."""
    return write_feeds(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), "gazette")


@pytest.fixture
def at_scale(spark):
    with session_options(spark, LARGE_TABLE_CONF):
        yield
