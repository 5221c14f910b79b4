"""Archive the message log as JSON files, so messages can be replayed after retention expires."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.functions.times import utc_day
from gustlake.storage.locations import UNLIMITED_FILE_AGE, Location
from gustlake.storage.namespace import Namespace
from gustlake.streaming.runs import BatchReport, collect_batch_reports

# Archive record schema. Spark encodes binary as Base64; `timestamp` is in epoch microseconds.
_ARCHIVE_DDL = (
    "key binary, value binary, topic string, partition bigint, offset bigint, "
    "timestamp bigint, timestampType int, archive_day date"
)


@dataclass(frozen=True)
class LogArchive:
    """An archive of complete message envelopes, partitioned by UTC enqueue date.

    A single stream writes to it, so Spark's built-in file sink provides exactly-once semantics.
    """

    namespace: Namespace
    name: str = "log_archive"

    @property
    def folder(self) -> Location:
        return self.namespace.folder / "archives" / self.name

    def add(self, envelopes: DataFrame) -> list[BatchReport]:
        """Archive the messages that have arrived since the last run."""
        archive_df = envelopes.withColumns(
            {
                "timestamp": F.unix_micros("timestamp"),
                "archive_day": utc_day("timestamp"),
            }
        )
        query = archive_df.writeStream.trigger(availableNow=True).start(
            self.folder.path,
            format="json",
            partitionBy="archive_day",
            checkpointLocation=self.namespace.checkpoint(self.name).path,
        )
        query.awaitTermination()
        return collect_batch_reports(query)

    def read(self) -> DataFrame:
        """Read the original envelopes, byte for byte. Filter on `archive_day` to prune partitions."""
        return _restore_envelopes(
            self.namespace.spark.read.schema(_ARCHIVE_DDL).json(self.folder.path)
        )

    def stream(self) -> DataFrame:
        """Read the archive as a stream that any message job can use in place of the log."""
        reader = self.namespace.spark.readStream.schema(_ARCHIVE_DDL).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        return _restore_envelopes(reader.json(self.folder.path))


def _restore_envelopes(archive_df: DataFrame) -> DataFrame:
    return archive_df.withColumn("timestamp", F.timestamp_micros("timestamp"))
