"""Shared fixtures for the Spark session and test datasets."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from aftercare.session import build_session, temporary_settings
from tests.builders import write_tables
from tests.messy import make_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value until the end of the test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            temporary_settings(spark, {name: value})
        )


@pytest.fixture
def without_broadcasts(configure):
    """Disable automatic broadcast joins so that queries are planned as they would be for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def data_folder(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path of a 1,000-member dataset with realistic histories."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    """Return the path of a 10,000-member dataset with enough readmissions to evaluate a model."""
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    """Write a small dataset with many ties, nulls, duplicates and conflicting records."""
    return write_tables(tmp_path_factory.mktemp("messy"), **make_messy_tables(seed=7))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Write a dataset in which every table except ``schema_fields`` is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
