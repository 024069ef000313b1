"""Shared Spark session and data directory fixtures."""

import os
import sys

import pytest

from kinemill.session import start_session
from tests import made_up

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
    }
    if sys.platform == "linux":
        # Without its native library, Hadoop spawns a process for every file that it creates.
        options["spark.driver.extraJavaOptions"] = (
            "-Djdk.lang.Process.launchMechanism=vfork"
        )
    session = start_session(options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark session options for the duration of one test."""
    changed_keys = []

    def set_option(key, value):
        changed_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_option
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def supplied():
    """Return the directory of the supplied dataset at scale factor 0.01."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write small tables of edge-case rows and return their directory."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def study(tmp_path_factory):
    """Write clean recordings: five subjects, eight trials of 600 rows each, no orientation data."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("study"), imu_samples=made_up.make_study()
    )


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes rows to a new data directory, leaving other tables empty."""
    return lambda **rows: made_up.write_tables(
        tmp_path_factory.mktemp("tables"), **rows
    )
