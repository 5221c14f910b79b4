"""Reconcile the bronze tables with the log, landing directory, batch reports and each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustlake.analytics.estimates import distinct_readings
from gustlake.operators import audits, offsets, positions
from gustlake.operators.payloads import parse_messages, detect_schema_drift
from gustlake.sources.datasets import read_commits, read_log, read_source
from gustlake.sources.landing import record_count
from gustlake.telemetry import FIELDS, INGEST_TS, RESCUED_DATA, record_schema


def bronze_column_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute completeness by table, load day and column to spot fields appearing or going null."""
    messages = read_source(spark, sf_dir, "hub_bronze").select(*FIELDS, INGEST_TS)
    files = read_source(spark, sf_dir, "file_bronze").select(
        *FIELDS, RESCUED_DATA, INGEST_TS
    )
    return audits.compute_column_completeness(
        {"hub_bronze": messages, "file_bronze": files}
    )


def file_load_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check for each file that `file_bronze` contains every landed record exactly once."""
    landed_counts = read_source(spark, sf_dir, "landing_files").select(
        "file_name", record_count("file_text").alias("landed_records")
    )
    return audits.reconcile_file_loads(
        landed_counts, read_source(spark, sf_dir, "file_bronze")
    )


def reload_content_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored messages whose values differ from the log. A reload will not repair these."""
    bronze = read_source(spark, sf_dir, "hub_bronze")
    return audits.content_differences(read_log(spark, sf_dir), bronze)


def offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find offset gaps in `hub_bronze` and count the messages a reload can recover for each."""
    return offsets.find_offset_gaps(
        read_log(spark, sf_dir), read_source(spark, sf_dir, "hub_bronze")
    )


def approx_reload_precheck(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the messages a reload would restore in each partition, using only offsets."""
    bronze = read_source(spark, sf_dir, "hub_bronze")
    counts = offsets.count_missing_messages(read_log(spark, sf_dir), bronze)
    return counts.toDF("msg_partition", "retained_messages", "approx_missing")


def consumer_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report consumer lag, backlog age and log skew by partition."""
    committed = positions.committed_positions(read_commits(spark, sf_dir))
    lag = positions.consumer_lag(read_log(spark, sf_dir), committed)
    return lag.withColumnRenamed("partition", "msg_partition")


def progress_row_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each batch's reported row count with its actual row count in the tables."""
    tables = {
        "messages": read_source(spark, sf_dir, "hub_bronze"),
        "files": read_source(spark, sf_dir, "file_bronze"),
    }
    return audits.reconcile_batch_counts(
        read_source(spark, sf_dir, "batch_progress"), tables
    )


def ingest_run_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each run's batch reports: row count, duration, throughput and slowest batch."""
    return audits.compute_run_throughput(read_source(spark, sf_dir, "batch_progress"))


def ingest_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly latency from turbine to log and from log to table."""
    return audits.compute_hourly_latency(read_source(spark, sf_dir, "hub_bronze"))


def cross_path_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per turbine and day whether readings arrived by message, by file or both."""
    return audits.compute_source_coverage(
        read_source(spark, sf_dir, "hub_bronze"),
        read_source(spark, sf_dir, "file_bronze"),
    )


def message_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report unknown fields and type mismatches that the fixed message schema silently drops."""
    return detect_schema_drift(read_log(spark, sf_dir))


def approx_distinct_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the log's distinct turbines and readings, daily and overall, to monitor resends."""
    schema = record_schema("device_id", "event_time")
    return distinct_readings(parse_messages(read_log(spark, sf_dir), schema))
