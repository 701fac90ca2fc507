"""Fixtures for the shared Spark session and the test datasets under ``TEST_DATA_DIR``."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pictolex.runtime import build_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "pictolex-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -Xmn1g",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run a test on the standard dataset and, if available, a copy with added nulls and duplicates."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if request.param == "odd" and not os.path.isdir(folder):
        pytest.skip("TEST_DATA_DIR has no dataset named odd")
    return folder


@pytest.fixture
def small_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def large_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(params=["broadcast", "shuffle"])
def either_strategy(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[str]:
    """Run a test with automatic broadcast joins enabled, then disabled to simulate large inputs."""
    threshold = "10MB" if request.param == "broadcast" else "-1"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        yield request.param
