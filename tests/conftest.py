"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from cupel.session import local_session
from tests import odd_rows
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler: its overhead does not pay off for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone that is far from UTC and observes DST to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = local_session(8, str(tmp_path_factory.mktemp("shared")), spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory: a few thousand rows per table, with typical quality issues."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of handwritten edge-case rows."""
    return write_inputs(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = spark.conf.getAll
    overridden_keys = set()

    def override_conf(overrides: dict[str, str]) -> None:
        overridden_keys.update(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield override_conf
    for key in overridden_keys:
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)
