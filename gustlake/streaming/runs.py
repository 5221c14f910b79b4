"""Run a streaming query over all available data and report on its batches."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from gustlake.session import settings
from gustlake.sources.file_queue import FILE_COUNT
from gustlake.storage.keyed_tables import KeyedTable
from gustlake.storage.locations import Location
from gustlake.storage.object_tables import ObjectStoreTable
from gustlake.storage.tables import Table, batch_load_id, stream_of

log = logging.getLogger(__name__)

# Writes a batch under a load id. May return a row count to override the source's count.
BatchWriter = Callable[[DataFrame, str], int | None]

# Called with the batch id after the batch is written, before it is committed to the checkpoint.
AfterWrite = Callable[[int], None]

# On a mounted file system these two settings cut per-batch overhead by a third.
_LOCAL_FS_SETTINGS = {
    # Listing a few hundred files on the driver is faster than launching a job for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": 512,
    # The default manager spawns several processes for each rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


class LostCheckpointError(RuntimeError):
    """The checkpoint is missing, so a stream would reprocess data already written to its table."""


class BatchReport(NamedTuple):
    """Metrics for a completed batch. `load` is its load id; `files` is None for a log source."""

    batch_id: int
    load: str
    input_rows: int
    trigger_ms: int
    files: int | None


# Called for each completed batch before the next one is written, or when the run ends or fails.
OnReport = Callable[[BatchReport], None]

AnyTable = Table | KeyedTable | ObjectStoreTable


def process_available_batches(
    stream: DataFrame,
    checkpoint: Location,
    write_batch: BatchWriter,
    output_tables: Sequence[AnyTable] = (),
    after_write: AfterWrite | None = None,
    output_mode: str = "append",
    on_report: OnReport | None = None,
    count_files: Callable[[int], int] | None = None,
) -> list[BatchReport]:
    """Call `write_batch` for each batch not yet committed to `checkpoint`, then stop.

    After a failure Spark retries the uncommitted batch with the same rows. It gets the same load
    id, so table writes under that id are exactly-once. A different checkpoint produces different
    ids. Exceptions from `write_batch` or `after_write` propagate unwrapped. `on_report` is called
    for each completed batch during the run; `count_files` supplies a batch's file count when the
    stream does not. The catalog entries of `output_tables` are refreshed at the end, even if the
    run fails.
    """
    spark = stream.sparkSession
    query_future: Future[StreamingQuery] = Future()
    unreported_counts: dict[int, int | None] = {}
    reports: list[BatchReport] = []
    errors: list[Exception] = []

    def report_progress(progress: StreamingQueryProgress | None) -> None:
        if _is_batch(progress) and progress.batchId in unreported_counts:
            report = _build_batch_report(
                progress, unreported_counts.pop(progress.batchId)
            )
            reports.append(
                report._replace(files=count_files(report.batch_id))
                if count_files
                else report
            )
            if on_report:
                on_report(reports[-1])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            active_query = query_future.result()
            report_progress(_last_progress(active_query))
            unreported_counts[batch_id] = write_batch(
                batch_df, batch_load_id(active_query.id, batch_id)
            )
            log.info("Wrote batch %d", batch_id)
            if after_write:
                after_write(batch_id)
        except Exception as error:
            errors.append(error)
            raise

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    with settings(spark, _run_settings(checkpoint)):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint.path
        )
        try:
            query_future.set_result(query)
            query.awaitTermination()
        except StreamingQueryException:
            if errors:
                raise errors[0] from None
            raise
        finally:
            query.stop()
            for progress in query.recentProgress:
                report_progress(progress)
            for table in output_tables:
                table.register()
    return reports


def append_stream(
    stream: DataFrame,
    table: Table | ObjectStoreTable,
    checkpoint: Location,
    after_write: AfterWrite | None = None,
    on_report: OnReport | None = None,
) -> list[BatchReport]:
    """Append the stream's new rows to the table exactly once, creating the table if needed."""

    def write_batch(batch_df: DataFrame, load_id: str) -> int | None:
        # A batch written by an earlier run is not read again, so its source reports zero rows.
        return (
            None if table.append_once(batch_df, load_id) else table.count_load(load_id)
        )

    output_tables = [table.create(stream.schema)]
    return process_available_batches(
        stream, checkpoint, write_batch, output_tables, after_write, on_report=on_report
    )


def require_checkpoint(
    checkpoint: Location, table: AnyTable, recovery_hint: str
) -> Location:
    """Return the checkpoint, or raise if it is missing and a run would duplicate the table's rows."""
    if not checkpoint.exists() and any(map(stream_of, table.loads())):
        raise LostCheckpointError(
            f"{table.name} has rows, but {checkpoint} is missing: {recovery_hint}"
        )
    return checkpoint


def update_derived_table(
    table: Table | KeyedTable,
    stream: DataFrame,
    checkpoint: Location,
    write_batch: BatchWriter,
    after_write: AfterWrite | None = None,
    output_mode: str = "append",
) -> None:
    """Run `process_available_batches` for a result table derived solely from this stream."""
    require_checkpoint(checkpoint, table, "derive the table anew in another schema")
    process_available_batches(
        stream, checkpoint, write_batch, [table], after_write, output_mode
    )


def collect_batch_reports(query: StreamingQuery) -> list[BatchReport]:
    """Log and return a report for each completed batch still in `query.recentProgress`."""
    return [
        _build_batch_report(progress, None)
        for progress in filter(_is_batch, query.recentProgress)
    ]


def _last_progress(query: StreamingQuery) -> StreamingQueryProgress | None:
    """Fetch `query.lastProgress` as JSON, since per-field calls take longer than a small batch."""
    progress = query._jsq.lastProgress()
    return progress and StreamingQueryProgress.fromJson(json.loads(progress.json()))


def _is_batch(progress: StreamingQueryProgress | None) -> bool:
    """Return whether a batch ran. Idle triggers also report progress, under the next batch's id."""
    return progress is not None and "addBatch" in progress.durationMs


def _build_batch_report(
    progress: StreamingQueryProgress, row_count: int | None
) -> BatchReport:
    """Log and return a batch report. The writer's `row_count`, if set, overrides the source's."""
    report = BatchReport(
        batch_id=progress.batchId,
        load=batch_load_id(str(progress.id), progress.batchId),
        input_rows=progress.numInputRows if row_count is None else row_count,
        trigger_ms=progress.durationMs["triggerExecution"],
        files=progress.observedMetrics.get(FILE_COUNT, [None])[0],
    )
    log.info("Batch %d took %d rows in %d ms", report.batch_id, *report[2:4])
    return report


def _run_settings(checkpoint: Location) -> dict[str, object]:
    num_cores = checkpoint.spark.sparkContext.defaultParallelism
    common_settings = {
        # Each batch is reported before the next is written, so only a few updates need retaining.
        "spark.sql.streaming.numRecentProgressUpdates": 4,
        # By default each batch launches one task per file just to look up its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
        # By default a file source keeps superseded log files, and every batch lists them all.
        "spark.sql.streaming.fileSource.log.cleanupDelay": 0,
        # Each compaction of that log rewrites the stream's whole history.
        "spark.sql.streaming.fileSource.log.compactInterval": 50,
        # By default each query start gets its own class loader and recompiles its generated code.
        "spark.sql.artifact.isolation.enabled": False,
    }
    return (
        common_settings | _LOCAL_FS_SETTINGS
        if checkpoint.scheme() == "file"
        else common_settings
    )
