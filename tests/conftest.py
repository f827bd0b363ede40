"""Shared SparkSession and banking workspace fixtures."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_bank import generate_edge_case_tables
from tests.support import write_tables
from traitmill.plans.common import new_workspace
from traitmill.session import build_session
from traitmill.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "3",
            # Use a zone with daylight saving time to verify that results are independent of the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case banking dataset and return its directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture
def odd_bank(spark: SparkSession, odd_dir: str) -> Workspace:
    """Return a workspace with the edge-case banking dataset and an empty warehouse."""
    return new_workspace(spark, odd_dir)


@pytest.fixture
def bank_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Workspace]:
    """Return a factory that builds a workspace with an empty warehouse from input rows keyed by table name."""
    return lambda **tables: new_workspace(
        spark, write_tables(tmp_path_factory.mktemp("bank"), tables)
    )
