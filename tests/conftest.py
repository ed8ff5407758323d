from __future__ import annotations

import os

import pytest

from sessionflow.session import create_session
from tests.support import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Use small batches to expose code that assumes one Arrow batch per partition.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    }
    session = create_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Realistic sample tables with 15,000 visits from 150 users."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Small tables with nulls, ties, duplicates and malformed text."""
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), **tables.make_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Empty tables, except for the domain map and the saved predictor."""
    return tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def evening_dir(spark, tmp_path_factory):
    """One user's activity over an evening and the next morning, small enough to verify by hand."""
    output_dir = tmp_path_factory.mktemp("evening")
    return tables.write_tables(
        output_dir, visits=tables.EVENING_VISITS, ram_log=tables.EVENING_RAM
    )
