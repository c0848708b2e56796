"""Shared fixtures for the Spark session and test extracts."""

from collections.abc import Callable, Iterator, Mapping

import pytest
from pyspark.sql import SparkSession

from starmart.operators import skew
from starmart.session import start_session
from tests.marketplace import make_edge_case_extracts, get_dataset_dir, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={folder}/derby.log",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("starmart tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: Mapping[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure, monkeypatch) -> None:
    """Simulate large tables: split skewed groups, and disable coalescing and auto-broadcast."""
    monkeypatch.setattr(skew, "LARGE_GROUP_ROWS", 0)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def daylight_saving(configure) -> None:
    """Use a session time zone where some edge-case timestamps fall in a DST gap or overlap."""
    configure({"spark.sql.session.timeZone": "America/New_York"})


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("odd"), **make_edge_case_extracts())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))
