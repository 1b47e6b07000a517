"""Shared fixtures for the Spark session and small test datasets."""

import pytest

from starsift.session import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    build_session,
    using_settings,
)
from starsift.sources.store import Store
from tests import odd_data

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.driver.memory": "4g",
    # Small jobs do not benefit from the optimizing JIT compiler or from checksum files.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # Use a time zone with daylight saving time to catch implicit UTC assumptions.
    "spark.sql.session.timeZone": "America/Chicago",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("starsift tests", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_data.write_dataset(
        tmp_path_factory.mktemp("odd"), odd_data.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return odd_data.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_huge(spark):
    """Force the large-table code paths on small inputs: disable broadcasts and salt hot keys."""
    settings = {
        BROADCAST_BYTES: "-1",
        ROWS_PER_TASK: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with using_settings(spark, settings):
        yield
