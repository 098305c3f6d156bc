"""Shared fixtures: a Spark session and test warehouses."""

import os
from pathlib import Path

import pytest

from rollbook import build_session
from tests.schools import messy_school, small_school
from tests.support import write_warehouse

# The tests write thousands of tiny local files, and Hadoop spawns a process for each.
JVM_OPTIONS = "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.buffer.pageSize": "1m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving to check that results do not depend on the zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the path to the sample warehouse of about 10,000 students."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def school(tmp_path_factory):
    """Return a factory that writes :mod:`tests.support` rows to a warehouse and gives its path."""
    return lambda *rows: write_warehouse(tmp_path_factory.mktemp("warehouse"), rows)


@pytest.fixture(scope="session")
def small(school):
    return school(*small_school())


@pytest.fixture(scope="session")
def messy(school):
    return school(*messy_school(seed=1))


@pytest.fixture(scope="session")
def empty(school):
    return school()
