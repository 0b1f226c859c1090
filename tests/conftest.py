"""Shared Spark session and source data fixtures."""

import os

import pytest

from shoptrail.operators.actions import parse_actions
from shoptrail.session import build_session
from shoptrail.sources import schemas
from tests import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        # This zone has a DST transition within the log's date range, which exposes time zone bugs.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={folder}",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cluster(spark):
    """Return a session without auto-broadcast or partition coalescing, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def sample_source(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small():
    return sample_source("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return sample_source("sf0.01")


@pytest.fixture(scope="session")
def large():
    return sample_source("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return shops.write_edge_case_source(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def idle(tmp_path_factory):
    """Return a source in which every table except ``analysis_task`` is empty."""
    return shops.write_source(
        tmp_path_factory.mktemp("idle"), analysis_task=shops.EDGE_CASE_TASKS
    )


@pytest.fixture
def actions_of(spark):
    """Return a factory that parses log row dictionaries into a multi-partition DataFrame."""

    def make_actions_df(rows):
        log_df = spark.createDataFrame(
            shops.make_arrow_table("user_visit_action", rows), schemas.LOG
        )
        return parse_actions(log_df.repartition(3))

    return make_actions_df
