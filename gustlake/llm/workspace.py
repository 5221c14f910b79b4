"""Scratch storage for an operator's intermediate tables, deleted as soon as it finishes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from gustlake.session import settings
from gustlake.storage.intermediate import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    materialize,
    materialize_with_total,
    create_scratch_folder,
)
from gustlake.storage.locations import ScratchFolder

_STEP_SETTINGS = {
    # Every step materializes its output, so its shuffle files are not needed afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # The JVM does not JIT-compile larger methods; above this limit Spark generates smaller ones.
    "spark.sql.codegen.hugeMethodLimit": 8000,
    # Keep batches small: a Python worker holds several copies of each text batch and its results.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
}


@dataclass(frozen=True)
class Workspace:
    """Tables under `spark.checkpoint.dir`. They cut lineage and outlive any executor."""

    folder: ScratchFolder

    def keep(self, df: DataFrame) -> DataFrame:
        return materialize(df, self.folder)

    def keep_with_total(self, df: DataFrame, amount: Column) -> tuple[DataFrame, int]:
        return materialize_with_total(df, amount, self.folder)

    def lookup(self, df: DataFrame) -> DataFrame:
        """Prepare a join input: broadcast it if small, otherwise shuffle with skew splitting."""
        return broadcast_if_small(df, MAX_BROADCAST_BYTES, self.folder)


@contextmanager
def open_workspace(spark: SparkSession) -> Iterator[Workspace]:
    with settings(spark, _STEP_SETTINGS), create_scratch_folder(spark) as folder:
        yield Workspace(folder)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalesces small partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
