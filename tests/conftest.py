"""Shared fixtures: one Spark session for the suite and a fresh namespace per test."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from gustlake.session import build_session
from gustlake.storage.namespace import Namespace
from tests.odd_tables import write_with_edge_cases

# Every example runs a Spark job, so generate only a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4, 2]",  # Four cores, and one retry per failed task.
        {
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.sql.shuffle.partitions": "4",
            # Days and hours must be UTC in any session time zone, so test with an unusual offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.driver.memory": "2g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def namespace(spark: SparkSession) -> Namespace:
    return Namespace.fresh(spark, "test")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a folder of the smallest source tables, with edge cases and many duplicates added."""
    folder = tmp_path_factory.mktemp("tables")
    write_with_edge_cases(data_dir / "sf0.001", folder, flooded=True)
    return str(folder)
