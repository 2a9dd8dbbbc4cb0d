"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from scholarweave.operators.bibliography import Bibliography
from scholarweave.session import create_session
from tests import sites


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("executor")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedJobs": "10",
        "spark.ui.retainedStages": "10",
        "spark.buffer.pageSize": "1m",
        # After a test deletes its shuffle files, the local executor cannot re-register. Spark would
        # count its heartbeats as failed and kill the JVM ten minutes later, during another test.
        "spark.executor.heartbeat.maxFailures": "1000000",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return sites.write_site(tmp_path_factory.mktemp("small"), sites.SMALL_SITE)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return sites.write_site(
        tmp_path_factory.mktemp("awkward"), sites.make_edge_case_site()
    )


@pytest.fixture(scope="session")
def small(spark, small_dir):
    return Bibliography.read(spark, small_dir)


@pytest.fixture
def tight_limits():
    with sites.tight_limits():
        yield
