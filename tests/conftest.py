"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from strayhit.operators import ordering
from strayhit.queries.detection import forest_fit
from strayhit.session import build_session
from strayhit.storage import SMALL_TABLE_BYTES_KEY
from tests.support import brute_force, made_up
from tests.support.compare import Row, collect_rows


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            # Four cores, with one retry per failed task.
            "spark.master": "local[4, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # A half-hour UTC offset with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def large_tables(configure, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force every operator to use its query plan for large data."""
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_RANGE", 1)
    configure(
        {
            SMALL_TABLE_BYTES_KEY: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def tiny_splits(configure) -> None:
    """Force many small input splits, with boundaries inside lines and records."""
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        }
    )


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the query plans for small and large data."""
    if request.param == "large":
        request.getfixturevalue("large_tables")


@pytest.fixture(scope="session")
def fleet_dir() -> str:
    """Data directory with realistic traffic from a fleet of servers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Data directory with small tables of edge cases."""
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("awkward"),
        access_lines=made_up.access_lines(),
        log_messages=made_up.log_messages(),
        csv_records=made_up.csv_records(),
        request_records=made_up.request_records(),
        web_servers=made_up.WEB_SERVERS,
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Data directory with empty tables."""
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def history(awkward_dir: str) -> list[Row]:
    """Entries parsed from the edge-case log lines without Spark."""
    return brute_force.read_entries(awkward_dir)


@pytest.fixture(scope="session")
def walker(spark: SparkSession, awkward_dir: str) -> brute_force.ReferenceScorer:
    """Reference scorer built from the exported nodes of the forest fitted on the edge cases."""
    return brute_force.ReferenceScorer(collect_rows(forest_fit(spark, awkward_dir)))


@pytest.fixture(scope="session")
def labelled(history: list[Row], walker: brute_force.ReferenceScorer) -> list[Row]:
    """The `history` entries with their scores and labels at the default contamination."""
    return walker.label(history, history)
