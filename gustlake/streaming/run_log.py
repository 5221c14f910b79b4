"""Persist batch reports so that runs can be audited after Spark discards their progress."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import functions as F

from gustlake.session import create_report_df
from gustlake.storage.namespace import Namespace
from gustlake.storage.tables import LOAD_ID, Table, stream_of
from gustlake.streaming.runs import BatchReport, OnReport
from gustlake.telemetry import INGEST_TS

RUN_LOG_TABLE = "batch_progress"

REPORTS_PER_APPEND = 100

_REPORT_DDL = (
    "run_id string, stream_id string, source_kind string, "
    f"batch_id bigint, {LOAD_ID} string, input_rows bigint, trigger_ms bigint"
)


@contextmanager
def recorded_run(
    namespace: Namespace,
    source_kind: str,
    bronze: Table,
    reports_per_append: int = REPORTS_PER_APPEND,
) -> Iterator[OnReport]:
    """Yield a callback that buffers and persists the batch reports of a run writing to `bronze`.

    The buffer is flushed when full and on exit, including on failure. A killed process loses at
    most `reports_per_append` reports.
    """
    run_id, pending_reports = uuid.uuid4().hex, []

    def buffer_report(report: BatchReport) -> None:
        pending_reports.append(report)
        if len(pending_reports) >= reports_per_append:
            _append_reports(namespace, run_id, source_kind, bronze, pending_reports)
            pending_reports.clear()

    try:
        yield buffer_report
    finally:
        if pending_reports:
            _append_reports(namespace, run_id, source_kind, bronze, pending_reports)


def _append_reports(
    namespace: Namespace,
    run_id: str,
    source_kind: str,
    bronze: Table,
    reports: Sequence[BatchReport],
) -> None:
    """Append consecutive reports of one run. `batch_ts` is the batch's ingest time in `bronze`."""
    rows = [
        (run_id, stream_of(report.load), source_kind, *report[:4]) for report in reports
    ]
    batch_timestamps = (
        bronze.read(with_load_id=True)
        .filter(F.col(LOAD_ID).between(reports[0].load, reports[-1].load))
        .groupBy(LOAD_ID)
        .agg(F.max(INGEST_TS).alias("batch_ts"))
    )
    reports_df = create_report_df(namespace.spark, rows, _REPORT_DDL).join(
        batch_timestamps, LOAD_ID, "left"
    )
    namespace.table(RUN_LOG_TABLE).append(reports_df.drop(LOAD_ID).coalesce(1))
