"""Shared pytest fixtures for the Spark session and test archives."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tilth import JobSettings, Location, build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a Spark session in a time zone no test requests, as results must not depend on the session time zone."""
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tilth-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def settings(tmp_path: Path) -> JobSettings:
    return JobSettings(
        str(tmp_path / "uploads"), str(tmp_path / "store"), str(tmp_path / "report.csv")
    )


@pytest.fixture(scope="session")
def fleet_archive() -> str:
    """Return the path to the archive for a full sensor fleet."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small archive of edge-case rows and files and return its path."""
    return samples.write_archive(
        tmp_path_factory.mktemp("odd"),
        samples.make_edge_case_deliveries(),
        samples.make_edge_case_uploads(),
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_archive(tmp_path_factory.mktemp("empty"), [], {}, ledger=[])


@pytest.fixture(params=["odd", "fleet"])
def archive(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_archive")
