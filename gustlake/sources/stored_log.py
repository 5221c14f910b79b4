"""A Parquet-backed message log, for replays and for running the jobs without a broker."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame

from gustlake.storage.locations import (
    UNLIMITED_FILE_AGE,
    Location,
    ScratchFolder,
    escape_glob,
)

# Message envelope schema, using the column names of Spark's Kafka source.
ENVELOPE_DDL = (
    "key binary, value binary, topic string, partition bigint, offset bigint, "
    "timestamp timestamp, timestampType int"
)

# Tasks read whole row groups, and parsing is slow enough that even small files are worth splitting.
ROW_GROUP_BYTES = 4 << 20

# Limits how much data is reprocessed after a failure and how much a job has to cache.
BYTES_PER_BATCH = 64 << 30


class MessageLog(Protocol):
    """A source of message envelopes: a broker topic, a stored log or an archive."""

    def read(self) -> DataFrame:
        """Read all currently available envelopes."""

    def stream(self) -> DataFrame:
        """Stream the envelopes, starting from the earliest when the checkpoint is new."""


class StoredLog:
    """An append-only directory of envelopes. Streams read them in append order."""

    def __init__(self, folder: Location):
        self.folder = folder

    def append(
        self, envelopes_df: DataFrame, messages_per_file: int | None = None
    ) -> None:
        """Append envelopes sorted by enqueue time, partition and offset."""
        sort_cols = "timestamp", "partition", "offset"
        sorted_df = envelopes_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        options = {
            "maxRecordsPerFile": messages_per_file or 0,
            "parquet.block.size": ROW_GROUP_BYTES,
        }
        with ScratchFolder(self.folder) as staging_dir:
            sorted_df.write.options(**options).parquet(staging_dir.path)
            staging_dir.stamp_in_order(staging_dir.names())
            for name in staging_dir.names():
                (staging_dir / name).rename(self.folder / name)

    def file_count(self) -> int:
        return len(self.folder.names())

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(ENVELOPE_DDL).parquet(
            escape_glob(self.folder.path)
        )

    def stream(
        self, files_per_batch: int | None = None, bytes_per_batch: int = BYTES_PER_BATCH
    ) -> DataFrame:
        """Stream the log, limiting batches by `files_per_batch` if set, else `bytes_per_batch`."""
        reader = self.folder.spark.readStream.schema(ENVELOPE_DDL)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        return reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(
            escape_glob(self.folder.path)
        )
