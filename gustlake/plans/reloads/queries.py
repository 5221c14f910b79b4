"""Backfill a main table's missing rows from its source using insert-only merges."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustlake.functions.text import file_name
from gustlake.operators.offsets import ENVELOPE_KEY, StoredOffsets
from gustlake.operators.payloads import parse_messages
from gustlake.operators.positions import committed_positions
from gustlake.operators.skew import skew_safe_join
from gustlake.plans.drills import InjectedFailure, fail_at
from gustlake.plans.inputs import stream_log_in_stages, land_all, copy_source_table
from gustlake.session import create_report_df
from gustlake.sources.datasets import read_commits, read_log, read_source, stream_log
from gustlake.storage.namespace import Namespace
from gustlake.storage.tables import LOAD_ID
from gustlake.streaming.archive import LogArchive
from gustlake.streaming.message_ingest import (
    MESSAGE_TABLE,
    ingest_messages,
    merge_messages,
)
from gustlake.streaming.reload import ReloadReport, reload_messages
from gustlake.telemetry import (
    FIELDS,
    INGEST_TS,
    OFFSET,
    PARTITION,
    RECORD_NO,
    SOURCE_FILE,
)

# The outbox has no offsets, so its join key is the turbine ID and the raw event time string.
OUTBOX_KEY = ("device_id", "event_time")

# The landing folder path used when `file_bronze_numbered` was ingested.
STORED_FOLDER = "/landing/fleet/"


def safe_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload `hub_bronze` from the log and return reconciliation and before/after row counts."""
    namespace = Namespace.fresh(spark, "reload")
    copy_source_table(namespace, sf_dir, "hub_bronze", MESSAGE_TABLE)
    return _reload_counts_df(
        spark, reload_messages(namespace, stream_log(spark, sf_dir))
    )


def safe_reload_from_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the log and reload `hub_bronze` from the archive, as if the log had expired."""
    namespace = Namespace.fresh(spark, "archive_reload")
    copy_source_table(namespace, sf_dir, "hub_bronze", MESSAGE_TABLE)
    archive = LogArchive(namespace)
    archive.add(stream_log(spark, sf_dir))
    return _reload_counts_df(spark, reload_messages(namespace, archive.stream()))


def safe_reload_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the table after two failed reloads and a successful retry.

    The first attempt fails before the merge and the second before cleanup.
    """
    namespace = Namespace.fresh(spark, "reload_restart")
    table = copy_source_table(namespace, sf_dir, "hub_bronze", MESSAGE_TABLE)
    log_stream = stream_log(spark, sf_dir)
    for step in ("staged", "merged"):
        with suppress(InjectedFailure):
            reload_messages(namespace.reopened(), log_stream, after_step=fail_at(step))
    reload_messages(namespace.reopened(), log_stream)
    return table.read().drop(INGEST_TS)


def safe_reload_consumed_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload only messages below the committed offsets, then resume the consumer.

    Return the row counts of both steps per partition.
    """
    namespace = Namespace.fresh(spark, "reload_consumed")
    table = copy_source_table(namespace, sf_dir, "hub_bronze", MESSAGE_TABLE)
    existing_load_ids = table.loads()
    log_stream = stream_log(spark, sf_dir)
    positions = committed_positions(read_commits(spark, sf_dir))
    reload_report = reload_messages(namespace, log_stream, positions=positions)
    ingest_reports = ingest_messages(namespace, log_stream, positions=positions)

    load_id = F.col(LOAD_ID)
    bronze_df = table.read(with_load_id=True)
    return bronze_df.groupBy(PARTITION).agg(
        F.count_if(load_id.isin(existing_load_ids)).alias("rows_before"),
        F.count_if(load_id.eqNullSafe(reload_report.load)).alias("merged_rows"),
        F.count_if(load_id.isin([report.load for report in ingest_reports])).alias(
            "consumed_rows"
        ),
        F.count("*").alias("rows_after"),
        (F.count("*") - F.count_distinct(OFFSET)).alias("repeated_rows"),
    )


def reload_present_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return retained messages already in `hub_bronze`, which a plain append would duplicate."""
    log_df = read_log(spark, sf_dir)
    stored_offsets = StoredOffsets.near(
        read_source(spark, sf_dir, "hub_bronze"), log_df
    )
    return parse_messages(stored_offsets.present(log_df, ENVELOPE_KEY))


def reload_missing_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return retained messages that a reload would insert into `hub_bronze`, parsing only those."""
    log_df = read_log(spark, sf_dir)
    stored_offsets = StoredOffsets.near(
        read_source(spark, sf_dir, "hub_bronze"), log_df
    )
    return parse_messages(stored_offsets.missing(log_df, ENVELOPE_KEY))


def stream_merge_two_consumers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the log into `hub_bronze` with two alternating consumers; count rows per partition."""
    namespace = Namespace.fresh(spark, "two_consumers")
    table = copy_source_table(namespace, sf_dir, "hub_bronze", MESSAGE_TABLE)
    is_existing_row = F.col(LOAD_ID).isin(table.loads())
    consumers = ["first", "second"]
    for log_stream in stream_log_in_stages(namespace, sf_dir):
        for consumer in consumers:
            merge_messages(namespace, log_stream, consumer)
        consumers.reverse()

    bronze_df = table.read(with_load_id=True)
    return bronze_df.groupBy(PARTITION).agg(
        F.count_if(is_existing_row).alias("rows_before"),
        F.count_if(~is_existing_row).alias("rows_inserted"),
        F.count("*").alias("rows_after"),
        F.count_distinct(OFFSET).alias("distinct_offsets"),
    )


def _reload_counts_df(spark: SparkSession, report: ReloadReport) -> DataFrame:
    *counts, _load_id = report
    return create_report_df(
        spark,
        [counts],
        "staged_rows bigint, present_rows bigint, missing_rows bigint, "
        "rows_before bigint, rows_after bigint",
    )
