"""Detect and remove duplicate messages, readings and files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustlake.functions.text import file_name, quoted_name
from gustlake.operators.payloads import JSON_TIME_FORMATS
from gustlake.operators.skew import skew_safe_join
from gustlake.storage.intermediate import materialize
from gustlake.telemetry import (
    ENQUEUED_TS,
    FIELDS,
    INGEST_TS,
    LOAD_DAY,
    MEASURES,
    MESSAGE_KEY,
    SOURCE_FILE,
    filter_readings,
)

READING_KEY = ("device_id", "event_ts")

# The order in which messages arrived in the log.
ARRIVAL_ORDER = (ENQUEUED_TS, *MESSAGE_KEY)

_FINGERPRINT_COLUMNS = ("record_count", "high", "low")


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the `order_by` columns of each key's first row (nulls last), with its `copy_count`.

    Uses an aggregation rather than a window, so each task shuffles only one candidate per key
    regardless of the number of duplicates.
    """
    order_cols = [quoted_name(name) for name in order_by]
    sort_key = ", ".join(
        f"isnull({name}) AS _null_{i}, {name}" for i, name in enumerate(order_cols)
    )
    key_cols = [quoted_name(key) for key in keys]
    return (
        df.groupBy(*key_cols)
        .agg(
            F.expr(f"min(struct({sort_key})) AS _first"),
            F.count("*").alias("copy_count"),
        )
        .selectExpr(*key_cols, *[f"_first.{name}" for name in order_cols], "copy_count")
    )


def deduplicate_messages(bronze: DataFrame) -> DataFrame:
    """Return the earliest ingested row for each partition and offset, with its `copy_count`."""
    time_cols = (INGEST_TS, ENQUEUED_TS)
    value_cols = [
        name for name in bronze.columns if name not in (*MESSAGE_KEY, *time_cols)
    ]
    deduped = get_first_per_key(bronze, MESSAGE_KEY, [*time_cols, *value_cols])
    return deduped.select(*map(quoted_name, bronze.columns), "copy_count")


def deduplicate_readings(bronze: DataFrame) -> DataFrame:
    """Return the measures and status of the first message to arrive per turbine and event time."""
    deduped = get_first_per_key(
        filter_readings(bronze), READING_KEY, [*ARRIVAL_ORDER, INGEST_TS, *FIELDS[1:]]
    )
    return deduped.select(*READING_KEY, *MEASURES, "status")


def union_sources(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Union the message and file tables, tagging each row with its `source_kind`."""
    from_messages = messages.select(
        *FIELDS, *ARRIVAL_ORDER, INGEST_TS, F.lit("messages").alias("source_kind")
    )
    from_files = files.select(
        *FIELDS, INGEST_TS, SOURCE_FILE, F.lit("files").alias("source_kind")
    )
    return from_messages.unionByName(from_files, allowMissingColumns=True)


def deduplicate_across_sources(df: DataFrame) -> DataFrame:
    """Deduplicate `union_sources` rows by turbine and event time, preferring messages to files."""
    readings = filter_readings(df).withColumn(
        "from_file", F.col("source_kind") == "files"
    )
    order_by = ["from_file", *ARRIVAL_ORDER, INGEST_TS, SOURCE_FILE, *FIELDS[1:]]
    source_kind = (
        F.when(F.col("from_file"), "files").otherwise("messages").alias("source_kind")
    )
    return get_first_per_key(readings, READING_KEY, order_by).select(
        *READING_KEY, *MEASURES, "status", source_kind, "copy_count"
    )


def fullest_loads(bronze: DataFrame) -> DataFrame:
    """Keep the load with the most rows for each file, breaking ties by earliest ingest time.

    File rows have no key and a file may repeat a record, so whole loads are deduplicated rather
    than rows. Files are identified by path. A file with the same name at another path is treated
    as a moved file only if its rows are identical.
    """
    lineage_cols = (SOURCE_FILE, INGEST_TS, LOAD_DAY)
    content = F.struct(
        *[quoted_name(name) for name in bronze.columns if name not in lineage_cols]
    )
    sort_key = F.struct(-F.col("record_count"), INGEST_TS)
    largest_load = F.min_by(F.struct(INGEST_TS, *_FINGERPRINT_COLUMNS), sort_key)
    selected_loads = materialize(
        bronze.groupBy(SOURCE_FILE, INGEST_TS)
        .agg(*_build_fingerprint_aggs(F.to_json(content, JSON_TIME_FORMATS)))
        .groupBy(SOURCE_FILE)
        .agg(largest_load.alias("load"))
        .select(SOURCE_FILE, "load.*")
        .groupBy(file_name(SOURCE_FILE), *_FINGERPRINT_COLUMNS)
        .agg(F.min(F.struct(INGEST_TS, SOURCE_FILE)).alias("load"))
        .select("load.*")
    )
    return skew_safe_join(bronze, selected_loads, selected_loads.columns, "left_semi")


def copied_files(records: DataFrame) -> DataFrame:
    """Find files with the same records, in any order, as a `first_file` whose name sorts first."""
    fingerprints = records.groupBy(SOURCE_FILE).agg(
        *_build_fingerprint_aggs(F.col("record"))
    )
    files = materialize(fingerprints.withColumn("file_name", file_name(SOURCE_FILE)))
    duplicate_groups = (
        files.groupBy(*_FINGERPRINT_COLUMNS)
        .agg(
            F.min(F.struct("file_name", SOURCE_FILE)).alias("first"),
            F.count("*").alias("files"),
        )
        .filter("files > 1")
    )
    return (
        skew_safe_join(files, duplicate_groups, _FINGERPRINT_COLUMNS)
        .filter(F.col(SOURCE_FILE) != F.col("first")[SOURCE_FILE])
        .selectExpr(
            "file_name",
            "first.file_name AS first_file",
            "record_count",
            "files AS equal_files",
        )
    )


def _build_fingerprint_aggs(record: Column) -> list[Column]:
    """Build aggregates that count records and sum their 120-bit digests.

    This lets many tasks read a large file in parallel, each shuffling only one row.
    """
    digest = F.sha2(record, 256)
    halves = (F.conv(F.substring(digest, start, 15), 16, 10) for start in (1, 16))
    aggs = F.count("*"), *(F.sum(half.cast("decimal(20, 0)")) for half in halves)
    return [agg.alias(name) for agg, name in zip(aggs, _FINGERPRINT_COLUMNS)]
