"""Prepare job inputs from source tables: a landing folder, a message log or a main table."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.sources.datasets import read_log, read_source
from gustlake.sources.landing import land_files
from gustlake.sources.stored_log import StoredLog
from gustlake.storage.namespace import Namespace
from gustlake.storage.tables import Table

# Time of a recurring job's first run. The final result does not depend on this value.
FIRST_RUN_AT = datetime(2026, 3, 8, 12, tzinfo=UTC)


def land_all(namespace: Namespace, sf_dir: str) -> None:
    """Write all uploads to the landing folder at once."""
    land_files(read_source(namespace.spark, sf_dir, "landing_files"), namespace.landing)


def land_incrementally(
    namespace: Namespace, sf_dir: str, in_subfolders: bool = False
) -> Iterator[int]:
    """Land one upload per iteration and yield its wave number, also the optional subfolder name."""
    files_df = read_source(namespace.spark, sf_dir, "landing_files")
    for (wave,) in sorted(files_df.select("wave").distinct().collect()):
        folder = namespace.landing / str(wave) if in_subfolders else namespace.landing
        land_files(files_df.filter(F.col("wave") == wave), folder)
        yield wave


def stream_log_in_stages(
    namespace: Namespace,
    sf_dir: str,
    pause_at: datetime = FIRST_RUN_AT,
    messages_per_batch: int | None = None,
) -> Iterator[DataFrame]:
    """Yield a log stream twice: first with the messages before `pause_at`, then with all messages.

    A job run at each stage must resume from its checkpoint and update its earlier output. It
    reads each message once, in arrival order, in micro-batches of bounded size.
    """
    log = StoredLog(namespace.folder / "log")
    messages_df = read_log(namespace.spark, sf_dir)
    is_before_pause = F.col("timestamp") < pause_at
    for stage_filter in (is_before_pause, ~is_before_pause):
        log.append(
            messages_df.filter(stage_filter), messages_per_file=messages_per_batch
        )
        yield log.stream(files_per_batch=1 if messages_per_batch else None)


def stream_log_in_batches(namespace: Namespace, sf_dir: str) -> DataFrame:
    """Stream the log in at least three micro-batches, provided it has at least three messages."""
    log = StoredLog(namespace.folder / "log")
    messages_df = read_log(namespace.spark, sf_dir)
    log.append(messages_df, messages_per_file=max(messages_df.count() // 3, 1))
    return log.stream(files_per_batch=max(log.file_count() // 3, 1))


def copy_source_table(
    namespace: Namespace, sf_dir: str, source_name: str, target_name: str
) -> Table:
    """Copy a source table into the namespace in a single load and return the target table."""
    table = namespace.table(target_name)
    table.append(read_source(namespace.spark, sf_dir, source_name))
    return table
