"""Tests that batch reports are passed to callbacks and persisted while a run is in progress."""

from __future__ import annotations

import pytest

from gustlake.operators.payloads import with_ingest_timestamp
from gustlake.plans.drills import InjectedFailure, fail_at
from gustlake.sources.stored_log import StoredLog
from gustlake.streaming.run_log import RUN_LOG_TABLE, recorded_run
from gustlake.streaming.runs import append_stream
from tests.comparing import assert_rows
from tests.samples import make_envelope, make_envelopes_df, make_json_line


@pytest.fixture
def five_batches(spark, namespace):
    log = StoredLog(namespace.folder / "log")
    for offset in range(5):
        log.append(make_envelopes_df(spark, [make_envelope(offset, make_json_line())]))
    return with_ingest_timestamp(log.stream(files_per_batch=1))


def test_reports_are_persisted_before_run_ends(namespace, five_batches):
    bronze_table = namespace.table("bronze")
    run_log = namespace.table(RUN_LOG_TABLE)
    report_counts = []

    def record_report_count(_batch_id):
        report_counts.append(run_log.read().count() if run_log.exists() else 0)

    with recorded_run(
        namespace, "messages", bronze_table, reports_per_append=2
    ) as on_report:
        append_stream(
            five_batches,
            bronze_table,
            namespace.checkpoint("bronze"),
            record_report_count,
            on_report,
        )
    assert report_counts == [0, 0, 2, 2, 4]
    reports_df = run_log.read().selectExpr(
        "batch_id", "input_rows", "batch_ts IS NOT NULL"
    )
    assert_rows(reports_df, [(batch_id, 1, True) for batch_id in range(5)])
    assert run_log.read().select("run_id").distinct().count() == 1


def test_each_batch_is_reported_once_across_restart(namespace, five_batches):
    bronze_table = namespace.table("bronze")
    checkpoint = namespace.checkpoint("bronze")
    reports = []
    with pytest.raises(InjectedFailure):
        append_stream(
            five_batches, bronze_table, checkpoint, fail_at(2), reports.append
        )
    assert [report.batch_id for report in reports] == [0, 1]
    append_stream(five_batches, bronze_table, checkpoint, on_report=reports.append)
    assert [(report.load, report.input_rows) for report in reports] == [
        (load_id, 1) for load_id in bronze_table.loads()
    ]
