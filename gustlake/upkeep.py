"""Batch jobs that maintain bronze tables and derive cleaned tables from them.

Each job replaces its output atomically, so it is safe to interrupt or rerun at any time.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustlake.functions.text import quoted_name
from gustlake.functions.times import utc_day
from gustlake.operators.cleaning import (
    repair_rescued_values,
    with_failed_fields,
    with_record_types,
)
from gustlake.operators.copies import (
    union_sources,
    deduplicate_messages,
    fullest_loads,
    deduplicate_across_sources,
)
from gustlake.operators.merge import missing_rows
from gustlake.operators.offsets import ENVELOPE_KEY, StoredOffsets
from gustlake.operators.payloads import parse_messages
from gustlake.operators.skew import skew_safe_join
from gustlake.storage.intermediate import estimate_row_bytes
from gustlake.storage.tables import DayPartitioning, Table
from gustlake.telemetry import (
    ENQUEUED_TS,
    INGEST_TS,
    LOAD_DAY,
    MESSAGE_KEY,
    is_reading,
    with_event_timestamp,
)

BY_ENQUEUE_DAY = DayPartitioning("enqueued_day", ENQUEUED_TS)
BY_LOAD_DAY = DayPartitioning(LOAD_DAY, INGEST_TS)

TARGET_FILE_BYTES = 128 << 20

# Maximum amount of data sorted by one task, in uncompressed bytes.
SORT_BYTES_PER_TASK = 384 << 20


def compact(
    table: Table,
    layout: DayPartitioning | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> Table:
    """Compact a table into files near the target size, keeping its partitioning by default.

    With a layout, rows are partitioned by day and sorted by time, and later appends follow that
    layout. Files are then capped by the per-task sort limit, so highly compressible data produces
    files below the target size.
    """
    layout = layout or table.layout()
    file_count = math.ceil(table.size() / target_file_bytes)
    if layout is None:
        return table.rewrite(lambda df: df.coalesce(file_count))
    return table.rewrite(lambda df: _repartition_by_day(df, layout, file_count), layout)


def _repartition_by_day(
    df: DataFrame, layout: DayPartitioning, file_count: int
) -> DataFrame:
    """Give each day that fits in one file its own partition, and range-partition the rest by time.

    The input partition id is the tiebreaker, so even a single hot timestamp can be split.
    """
    dated_df = df.withColumn(layout.column, utc_day(layout.source))
    # Safe to collect: one row per calendar day, regardless of table size.
    day_number = F.unix_date(layout.column)
    day_stats = (
        dated_df.groupBy(day_number)
        .agg(F.count("*"), F.sum(estimate_row_bytes(df.schema)))
        .collect()
    )
    rows_per_day = {day: row_count for day, row_count, _ in day_stats}
    num_sort_tasks = math.ceil(
        sum(size_bytes for *_, size_bytes in day_stats) / SORT_BYTES_PER_TASK
    )
    rows_per_file = max(sum(rows_per_day.values()) / max(file_count, num_sort_tasks), 1)
    large_days = {
        day: row_count
        for day, row_count in rows_per_day.items()
        if row_count > rows_per_file
    }
    is_large_day = F.coalesce(
        day_number.isin(list(large_days)), F.lit(None in large_days)
    )

    # Assign partition ids explicitly, since hash partitioning would put several days in one task.
    small_days = sorted(rows_per_day.keys() - large_days.keys() - {None})
    partition_id = F.nvl(
        F.array_position(F.lit(small_days).cast("array<int>"), day_number), F.lit(0)
    )
    small_days_df = dated_df.filter(~is_large_day).repartitionById(
        len(small_days) + 1, partition_id.cast("int")
    )
    num_ranges = math.ceil(sum(large_days.values()) / rows_per_file) or 1
    large_days_df = (
        dated_df.filter(is_large_day)
        .withColumn("_part", F.spark_partition_id())
        .repartitionByRange(num_ranges, layout.source, "_part")
        .drop("_part")
    )
    return small_days_df.union(large_days_df).sortWithinPartitions(
        layout.column, layout.source
    )


def deduplicate(
    bronze: DataFrame, target_table: Table, count_as: str | None = None
) -> int:
    """Write the first stored row of each message and return the number of duplicates removed.

    If `count_as` is set, that column holds the number of duplicates removed for each row. `bronze`
    is read once and may come from the table being replaced.
    """
    layout = target_table.layout() if target_table.exists() else None
    duplicate_count = F.col("copy_count") - 1
    observation = Observation()
    deduplicated_df = deduplicate_messages(bronze).observe(
        observation, F.sum(duplicate_count).alias("removed")
    )
    if count_as:
        deduplicated_df = deduplicated_df.withColumn(count_as, duplicate_count)
    target_table.replace(deduplicated_df.drop("copy_count"), layout)
    return observation.get["removed"] or 0


def deduplicate_files(table: Table) -> Table:
    """Deduplicate a file table, keeping only one load of each source file."""
    return table.rewrite(fullest_loads)


def archive_expired_messages(
    main_table: Table, history_table: Table, envelopes: DataFrame, before: datetime
) -> None:
    """Archive rows enqueued earlier than `before` whose messages have expired from the log.

    Messages still in the log stay in the main table, since a reload would restore them. Rows are
    appended to `history_table` only if absent, and removed from `main_table` only once archived, so
    an interrupted run is safe to retry.
    """
    # Rows with the same key get the same archival decision, so they always move together.
    join_keys = [*MESSAGE_KEY, ENQUEUED_TS, INGEST_TS]
    log_offsets = StoredOffsets.of(
        envelopes.select(*ENVELOPE_KEY).toDF(*MESSAGE_KEY)
    ).computed()
    is_before_cutoff = F.col(ENQUEUED_TS) < before
    expired_df = log_offsets.missing(main_table.read().filter(is_before_cutoff))
    history_table.create(expired_df.schema, main_table.layout())
    min_enqueued_micros = expired_df.agg(F.unix_micros(F.min(ENQUEUED_TS))).first()[0]
    if min_enqueued_micros is None:
        return

    def exclude_archived(df: DataFrame) -> DataFrame:
        archived_df = history_table.read().filter(
            F.col(ENQUEUED_TS) >= F.timestamp_micros(F.lit(min_enqueued_micros))
        )
        return missing_rows(df, archived_df, join_keys)

    history_table.append(exclude_archived(expired_df))
    is_recent_or_null = ~is_before_cutoff.eqNullSafe(True)
    main_table.rewrite(
        lambda df: df.filter(is_recent_or_null).union(
            exclude_archived(df.filter(is_before_cutoff))
        )
    )


def backfill_fields(table: Table, envelopes: DataFrame, fields: StructType) -> Table:
    """Add `fields` dropped during ingestion to a message table, and backfill them from the log.

    No rows are added or removed, and non-null values are preserved. Expired messages stay null.
    """
    log_df = parse_messages(envelopes, fields).select(
        *MESSAGE_KEY, F.struct(*map(quoted_name, fields.names)).alias("_logged")
    )
    log_values = {name: F.col("_logged").getField(name) for name in fields.names}
    backfill_df = log_df.filter(
        F.array_contains(F.array(*map(F.isnotnull, log_values.values())), True)
    )
    backfilled_columns = {
        name: F.coalesce(quoted_name(name), value) for name, value in log_values.items()
    }

    def apply_backfill(df: DataFrame) -> DataFrame:
        return (
            skew_safe_join(df, backfill_df, MESSAGE_KEY, "left")
            .withColumns(backfilled_columns)
            .drop("_logged")
        )

    return table.create(fields).rewrite(apply_backfill)


def repair(bronze: DataFrame, target_table: Table) -> None:
    """Write a copy of a file table with usable rescued values restored to their columns."""
    target_table.replace(repair_rescued_values(with_record_types(bronze)))


def validate_bronze(
    bronze: DataFrame, valid_table: Table, quarantine_table: Table
) -> None:
    """Write valid rows to `valid_table`, and quarantine the rest with their `failed_fields`."""
    validated_df = with_failed_fields(bronze)
    valid_table.replace(validated_df.filter("failed_fields = ''").drop("failed_fields"))
    quarantine_table.replace(validated_df.filter("failed_fields != ''"))


def unify_bronze_tables(
    messages: DataFrame, files: DataFrame, target_table: Table, set_aside: Table
) -> None:
    """Union and deduplicate both bronze tables' readings, and write invalid rows to `set_aside`."""
    combined_df = union_sources(messages, files)
    target_table.replace(deduplicate_across_sources(combined_df))
    set_aside.replace(
        with_event_timestamp(combined_df).filter(~is_reading()).drop("event_ts")
    )
