import os
import shutil
from pathlib import Path

import pytest

from quotemill import Feed, Warehouse, build_session
from quotemill.plans.load import load
from tests.feeds import make_edge_case_tables, moment, write_feed

# The suite runs thousands of tiny queries, all too short to benefit from the optimising JIT compiler.
JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.shuffle.partitions": "8",
            # On local disk, listing all date partitions on the driver is faster than launching a job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use UTC-03:30 to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_feed(spark) -> Feed:
    return Feed(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def awkward_feed(spark, tmp_path_factory) -> Feed:
    return write_feed(
        spark, tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_feed(spark, tmp_path_factory) -> Feed:
    return write_feed(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "tables"))


@pytest.fixture(scope="session")
def loaded_once(awkward_feed, tmp_path_factory) -> Warehouse:
    """Load the edge-case feed into a warehouse shared by read-only tests."""
    warehouse = Warehouse(awkward_feed.spark, str(tmp_path_factory.mktemp("loaded")))
    load(
        awkward_feed.raw_assets(),
        awkward_feed.raw_quotes(),
        warehouse,
        moment(200),
        buckets=2,
    )
    return warehouse


@pytest.fixture
def loaded(loaded_once, warehouse) -> Warehouse:
    shutil.copytree(loaded_once.folder, warehouse.folder)
    return warehouse


@pytest.fixture
def session_settings(spark):
    """Set Spark options for one test, then unset them. Use only for options the session does not already set."""
    changed_keys = []

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            changed_keys.append(key)
            spark.conf.set(key, value)

    yield apply_settings
    for key in changed_keys:
        spark.conf.unset(key)
