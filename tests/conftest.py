"""Fixtures shared by all tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shoplake.operators import skew
from shoplake.session import build_session
from shoplake.sources.lake import Lake
from tests.datasets import write_empty_copy, write_adversarial_copy
from tests.support import data_dir, setting


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone where DST starts within the data's date range. Results must not depend on it."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def large_scale(spark, monkeypatch) -> Iterator[None]:
    """Force large-table code paths on small data: disable automatic broadcast joins and split hot keys."""
    monkeypatch.setattr(skew, "PROFILE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return write_adversarial_copy(
        data_dir("sf0.001"), tmp_path_factory.mktemp("hostile")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_copy(data_dir("sf0.001"), tmp_path_factory.mktemp("empty"))
