"""Manifest-based streaming source for the landing directory.

New files are discovered with an anti join and recorded in manifests, one Parquet file per batch.
Spark streams the manifests, and executors read the files listed in them. The driver therefore
tracks batches rather than individual files, no matter how many files the directory contains.
"""

from __future__ import annotations

import logging
import math
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.sources.landing import (
    FILE_OPEN_COST_BYTES,
    BYTES_PER_TASK,
    list_files,
    read_batches,
    read_records,
)
from gustlake.storage.intermediate import materialize_with_total, create_scratch_folder
from gustlake.storage.locations import (
    UNLIMITED_FILE_AGE,
    Location,
    ScratchFolder,
    escape_glob,
)

log = logging.getLogger(__name__)

# Default number of files per batch.
LARGE_BATCH = 1_000_000

_PREVIEW_FILES = 64

# Name of the observed metric that reports a batch's file count in the streaming query progress.
FILE_COUNT = "landed_files"

_ENTRY_DDL = "path string, size long"
_TASK_COUNT_FILE = "_tasks"

# Partition directories of a refill, in the order their manifests are processed.
_BATCH_PARTITIONS = ("full=true", "full=false")

# A manifest's name is its path relative to the queue directory.
_MANIFEST_NAME_EXPR = "substring_index(_metadata.file_path, '/', -3)"

# `monotonically_increasing_id` puts the row index in this many low bits, the partition ID above.
_ROW_BITS = 33

# Task startup costs about as much as parsing this many bytes, so don't split the work any
# further, even when cores are idle.
_MIN_BYTES_PER_TASK = 2 << 20


class QueuedBatch(NamedTuple):
    """The manifest `name` of a batch and the number of `files` it lists."""

    name: str
    files: int


class FileQueue:
    """Tracks the processed and pending files of one stream. Each path is processed only once.

    The queue is stored in the stream's checkpoint, with one directory per refill, named after the
    refill's first batch ID.
    """

    def __init__(
        self, landing: Location, checkpoint: Location, whole_files: bool = False
    ):
        self.folder = checkpoint / "files"
        self._commits = checkpoint / "commits"
        self._landing = landing
        self._whole_files = whole_files

    def refill(
        self, files_per_batch: int | None = None, ignore_pattern: str | None = None
    ) -> FileQueue:
        """Atomically enqueue newly landed files. Every batch except the last is full.

        Paths containing a match for the regex `ignore_pattern` are left for a later refill, and
        their count is logged.
        """
        spark = self.folder.spark
        refills = self.folder.create().names()
        new_files_df = list_files(self._landing).select("path", "size")
        if refills:
            new_files_df = new_files_df.join(
                self._entries(refills), "path", "left_anti"
            )
        if ignore_pattern:
            is_ignored = F.col("path").rlike(ignore_pattern)
            log.warning(
                "Ignoring %d files that match %s",
                new_files_df.filter(is_ignored).count(),
                ignore_pattern,
            )
            new_files_df = new_files_df.filter(~is_ignored)
        with create_scratch_folder(spark) as scratch_dir, ScratchFolder(
            self.folder
        ) as staging_dir:
            indexed_df = new_files_df.withColumn(
                "place", F.monotonically_increasing_id()
            )
            new_files_df, cost_bytes = materialize_with_total(
                indexed_df, F.col("size") + FILE_OPEN_COST_BYTES, scratch_dir
            )
            if cost_bytes:
                _write_batch_manifests(
                    new_files_df,
                    cost_bytes,
                    files_per_batch or LARGE_BATCH,
                    staging_dir,
                )
                staging_dir.rename(self.folder / f"{self._batch_count(refills):010d}")
        return self

    def stream(self) -> DataFrame:
        """Stream the records of the queued files, with the same schema as `read_records`."""
        latest_refill = self.folder.names()[-1:]
        files_df = self._follow().observe(FILE_COUNT, F.count("*"))
        num_tasks = self._tasks(latest_refill[0]) if latest_refill else 1
        return read_records(self._landing, files_df, self._whole_files, tasks=num_tasks)

    def stream_batches(self) -> DataFrame:
        """Stream one empty micro-batch per manifest, for readers that process many in one job.

        The overhead of one job per batch would exceed the cost of reading its files. The batches
        therefore carry no rows; use `queued_with` to map batch IDs to manifests.
        """
        return self._follow().limit(0)

    def queued_with(self, batch_id: int) -> dict[int, QueuedBatch]:
        """Return all batches in the same refill as `batch_id`, keyed by batch ID."""
        refill = self._refills_from(batch_id)[0]
        batches = []
        for partition in _BATCH_PARTITIONS:
            manifests = [
                f"{refill}/{partition}/{name}"
                for name in (self.folder / refill / partition).names()
            ]
            # Full manifests all have the same file count, and at most one manifest is partial.
            file_count = self._entries(manifests[:1]).count() if manifests else 0
            batches += [QueuedBatch(name, file_count) for name in manifests]
        return dict(enumerate(batches, start=int(refill)))

    def lists_from(self, first_manifest: str, max_tasks: int) -> list[str]:
        """Return `first_manifest` and as many later ones in its refill as fit in `max_tasks`."""
        refill, _, name = first_manifest.partition("/")
        names = _list_manifests(self.folder / refill)
        max_manifests = max(max_tasks // self._tasks(refill), 1)
        return [
            f"{refill}/{name}" for name in names[names.index(name) :][:max_manifests]
        ]

    def records_of(self, manifests: list[str], index_col: str) -> DataFrame:
        """Read the records for `manifests` of one refill, with each one's index in `index_col`."""
        manifest_names = F.split(F.lit(",".join(manifests)), ",")
        files_df = self._entries(manifests).withColumn(
            index_col, F.array_position(manifest_names, F.expr(_MANIFEST_NAME_EXPR)) - 1
        )
        tasks_per_batch = self._tasks(manifests[0].partition("/")[0])
        num_cores = self.folder.spark.sparkContext.defaultParallelism
        num_tasks = max(
            tasks_per_batch, min(tasks_per_batch * len(manifests), 2 * num_cores)
        )
        return read_batches(
            self._landing,
            files_df,
            index_col,
            num_tasks,
            tasks_per_batch,
            self._whole_files,
        )

    def is_large(self, manifest: str) -> bool:
        """Return whether a manifest needs more tasks than there are cores."""
        num_cores = self.folder.spark.sparkContext.defaultParallelism
        return self._tasks(manifest.partition("/")[0]) > num_cores

    def preview(self, manifest: str) -> DataFrame:
        """Read the records of the first few small files in a manifest."""
        small_files_df = self._entries([manifest]).filter(
            F.col("size") <= BYTES_PER_TASK // _PREVIEW_FILES
        )
        return read_records(
            self._landing,
            small_files_df.limit(_PREVIEW_FILES),
            self._whole_files,
            tasks=1,
        )

    def backlog(self, batch_id: int) -> DataFrame:
        """Read the records queued in the same refill as `batch_id` or in any later refill."""
        pending_df = self._entries(self._refills_from(batch_id))
        return read_records(self._landing, pending_df, self._whole_files)

    def _refills_from(self, batch_id: int) -> list[str]:
        refills = self.folder.names()
        batch_refill = max(name for name in refills if int(name) <= batch_id)
        return refills[refills.index(batch_refill) :]

    def _follow(self) -> DataFrame:
        reader = self.folder.spark.readStream.schema(_ENTRY_DDL).options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=1,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        return reader.parquet(escape_glob(self.folder.create().path))

    def _tasks(self, refill: str) -> int:
        return int((self.folder / refill / _TASK_COUNT_FILE).read_text())

    def _entries(self, names: list[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(_ENTRY_DDL).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            *(escape_glob((self.folder / name).path) for name in names)
        )

    def _batch_count(self, refills: list[str]) -> int:
        if not refills:
            # If only the queue was lost, resume numbering after the last committed batch.
            return max(map(int, self._commits.names()), default=-1) + 1
        latest_dir = self.folder / refills[-1]
        return int(refills[-1]) + sum(
            len((latest_dir / partition).names()) for partition in latest_dir.names()
        )


def _list_manifests(refill_dir: Location) -> list[str]:
    return [
        f"{partition}/{name}"
        for partition in _BATCH_PARTITIONS
        for name in (refill_dir / partition).names()
    ]


def _write_batch_manifests(
    files_df: DataFrame, cost_bytes: int, files_per_batch: int, output_dir: Location
) -> None:
    partition_id = F.shiftright("place", _ROW_BITS)
    partition_counts = dict(files_df.groupBy(partition_id).count().collect())
    file_count = sum(partition_counts.values())
    offsets = accumulate(
        (partition_counts.get(i, 0) for i in range(max(partition_counts))), initial=0
    )
    offset = F.get(
        F.expr(f"array({', '.join(map(str, offsets))})"), partition_id.cast("int")
    )
    batch_index = F.floor(
        (offset + F.col("place") % (1 << _ROW_BITS)) / files_per_batch
    )
    batched_df = files_df.withColumn("batch", batch_index).repartition("batch")
    batched_df = batched_df.withColumn(
        "full", F.col("batch") < file_count // files_per_batch
    )
    writer = (
        batched_df.sortWithinPartitions("full", "batch")
        .select("path", "size", "full")
        .write
    )
    writer.option("maxRecordsPerFile", files_per_batch).parquet(
        output_dir.path, partitionBy="full"
    )

    # The file stream source processes manifests in modification time order.
    output_dir.stamp_in_order(_list_manifests(output_dir))
    batch_cost = cost_bytes * min(files_per_batch / file_count, 1)
    num_cores = output_dir.spark.sparkContext.defaultParallelism
    num_tasks = max(
        batch_cost / BYTES_PER_TASK, min(batch_cost / _MIN_BYTES_PER_TASK, num_cores)
    )
    output_dir.add_file(_TASK_COUNT_FILE, str(math.ceil(num_tasks)))
