"""Audits that reconcile the bronze tables with their sources, batch reports and each other.

Each audit aggregates its inputs to the required grain before joining them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustlake.functions.text import file_name, join_names_where, quoted_name
from gustlake.functions.times import (
    parse_iso_timestamp,
    micros_between,
    utc_day,
    utc_hour,
)
from gustlake.operators.copies import READING_KEY, union_sources
from gustlake.operators.offsets import ENVELOPE_KEY, StoredOffsets
from gustlake.operators.payloads import parse_messages
from gustlake.operators.percentiles import exact_percentiles
from gustlake.operators.skew import skew_safe_join
from gustlake.telemetry import (
    ENQUEUED_TS,
    INGEST_TS,
    MESSAGE_KEY,
    RECORD_SCHEMA,
    SOURCE_FILE,
    filter_readings,
)


def count_total_and_non_null(bronze_df: DataFrame, column: str) -> tuple[int, int]:
    """Return the total row count and the non-null count of `column` (0 if it does not exist)."""
    value = F.col(quoted_name(column)) if column in bronze_df.columns else F.lit(None)
    return tuple(bronze_df.agg(F.count("*"), F.count(value)).first())


def compute_column_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count and fraction of non-null values per table, UTC load day and column."""
    return reduce(
        DataFrame.union,
        [_compute_table_completeness(name, df) for name, df in tables.items()],
    )


def _compute_table_completeness(table_name: str, bronze_df: DataFrame) -> DataFrame:
    columns = [name for name in bronze_df.columns if name != INGEST_TS]
    count_exprs = [F.count(quoted_name(name)) for name in columns]
    non_null_counts = F.map_from_arrays(F.lit(columns), F.array(*count_exprs))
    return (
        bronze_df.groupBy(utc_day(INGEST_TS).alias("load_day"))
        .agg(F.count("*").alias("row_count"), non_null_counts.alias("filled"))
        .select(
            "load_day",
            "row_count",
            F.explode("filled").alias("column_name", "filled_rows"),
        )
        .select(
            F.lit(table_name).alias("table_name"),
            "load_day",
            "column_name",
            "row_count",
            "filled_rows",
            F.expr("filled_rows / row_count AS filled_share"),
        )
    )


def reconcile_file_loads(landed_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Compare each file's `landed_records` with its bronze row count and add a `verdict`."""
    loaded_df = bronze_df.groupBy(file_name(SOURCE_FILE).alias("file_name")).agg(
        F.count("*").alias("loaded_rows"),
        F.count_distinct(INGEST_TS).alias("load_count"),
    )
    verdict_sql = """
        CASE WHEN landed_records IS NULL THEN 'archived'
             WHEN loaded_rows = landed_records THEN 'complete'
             WHEN loaded_rows = 0 THEN 'not_loaded'
             WHEN loaded_rows < landed_records THEN 'short'
             ELSE 'excess' END
    """
    joined_df = landed_df.join(loaded_df, "file_name", "full").fillna(
        0, ["loaded_rows", "load_count"]
    )
    return joined_df.withColumn("verdict", F.expr(verdict_sql))


def content_differences(
    envelopes_df: DataFrame, bronze_df: DataFrame, schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Find messages that differ from a bronze row with the same key and list the differing fields.

    Only messages present in the bronze table are parsed.
    """
    matched_df = (
        StoredOffsets.of(bronze_df).computed().present(envelopes_df, ENVELOPE_KEY)
    )
    payload_struct = F.struct(*map(quoted_name, schema.names)).alias("logged")
    source_df = parse_messages(matched_df, schema).select(*MESSAGE_KEY, payload_struct)
    mismatch_conditions = {
        name: "NOT {0} <=> logged.{0}".format(quoted_name(name))
        for name in schema.names
    }
    mismatch_flags = {
        name: F.expr(f"any({condition})")
        for name, condition in mismatch_conditions.items()
    }
    return (
        skew_safe_join(bronze_df, source_df, MESSAGE_KEY)
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_if(F.expr(" OR ".join(mismatch_conditions.values()))).alias(
                "differing_rows"
            ),
            join_names_where(mismatch_flags).alias("differing_fields"),
        )
        .filter("differing_rows > 0")
    )


def reconcile_batch_counts(
    reports_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare reported and stored row counts per batch. `tables` is keyed by `source_kind`."""
    batch_key = ["source_kind", "batch_ts"]
    reported_df = (
        reports_df.filter("input_rows > 0")
        .distinct()
        .groupBy(*batch_key)
        .agg(F.sum("input_rows").alias("reported_rows"))
    )
    batch_key_dfs = [
        df.select(F.lit(kind), INGEST_TS).toDF(*batch_key)
        for kind, df in tables.items()
    ]
    stored_df = (
        reduce(DataFrame.union, batch_key_dfs)
        .groupBy(*batch_key)
        .agg(F.count("*").alias("stored_rows"))
    )
    verdict_sql = """
        CASE WHEN reported_rows IS NULL THEN 'unreported'
             WHEN stored_rows = reported_rows THEN 'match'
             WHEN stored_rows < reported_rows THEN 'short'
             ELSE 'excess' END
    """
    joined_df = reported_df.join(stored_df, batch_key, "full").fillna(
        0, ["stored_rows"]
    )
    return joined_df.withColumn("verdict", F.expr(verdict_sql))


def compute_run_throughput(reports_df: DataFrame) -> DataFrame:
    """Compute each run's batch count, row count, processing time, slowest batch and throughput.

    Reports with no input rows contribute only to the run's start time.
    """
    non_empty_filter = "FILTER (WHERE input_rows > 0)"
    timed_filter = "FILTER (WHERE input_rows > 0 AND trigger_ms IS NOT NULL)"
    return (
        reports_df.distinct()
        .groupBy("stream_id", "run_id")
        .agg(
            F.min("batch_ts").alias("started_ts"),
            F.expr(f"count(*) {non_empty_filter}").alias("batch_count"),
            F.expr(f"coalesce(sum(input_rows) {non_empty_filter}, 0)").alias(
                "total_rows"
            ),
            F.expr(f"sum(trigger_ms) {timed_filter}").alias("busy_ms"),
            F.expr(f"min_by(batch_id, (-trigger_ms, batch_id)) {timed_filter}").alias(
                "slowest_batch_id"
            ),
            F.expr(f"sum(input_rows) {timed_filter}").alias("timed_rows"),
        )
        .withColumn(
            "rows_per_second", F.try_divide(F.col("timed_rows") * 1000.0, "busy_ms")
        )
        .drop("timed_rows")
    )


def compute_hourly_latency(bronze_df: DataFrame) -> DataFrame:
    """Compute exact p50, p95 and maximum send and load latency in microseconds per enqueue hour.

    Send latency is event time to enqueue time; load latency is enqueue time to ingestion time.
    """
    latency_by_stage = F.create_map(
        F.lit("send"),
        micros_between(parse_iso_timestamp("event_time"), ENQUEUED_TS),
        F.lit("load"),
        micros_between(ENQUEUED_TS, INGEST_TS),
    )
    latencies_df = bronze_df.select(
        utc_hour(ENQUEUED_TS).alias("hour_start"),
        F.explode(latency_by_stage).alias("leg", "delay"),
    )
    percentile_labels = {50: "p50", 95: "p95", 100: "max"}

    def get_value_count(stage: str) -> Column:
        return F.expr(f"max(IF(leg = '{stage}', value_count, 0))")

    return (
        exact_percentiles(
            latencies_df, ["hour_start", "leg"], "delay", list(percentile_labels)
        )
        .groupBy("hour_start")
        .agg(
            get_value_count("load").alias("row_count"),
            get_value_count("send").alias("timed_rows"),
            *[
                F.expr(
                    f"max(value) FILTER (WHERE leg = '{stage}' AND percent = {percent})"
                ).alias(f"{stage}_{label}_us")
                for stage in ("send", "load")
                for percent, label in percentile_labels.items()
            ],
        )
    )


def compute_source_coverage(messages_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Count distinct readings found in both sources or in only one, per turbine and UTC day."""
    return (
        filter_readings(union_sources(messages_df, files_df))
        .groupBy(*READING_KEY)
        .agg(
            F.expr("any(source_kind = 'messages') AS by_message"),
            F.expr("any(source_kind = 'files') AS by_file"),
        )
        .groupBy("device_id", utc_day("event_ts").alias("event_day"))
        .agg(
            F.expr("count_if(by_message AND by_file) AS in_both"),
            F.expr("count_if(NOT by_file) AS messages_only"),
            F.expr("count_if(NOT by_message) AS files_only"),
        )
    )
