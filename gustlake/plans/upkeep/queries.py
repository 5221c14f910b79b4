"""Run maintenance jobs on copies of the bronze tables and read back the results."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustlake import upkeep
from gustlake.functions.times import DAY, is_on_day, time_slot
from gustlake.plans.inputs import copy_source_table
from gustlake.sources.datasets import read_log, read_source
from gustlake.storage.namespace import Namespace
from gustlake.telemetry import (
    BLADE_PITCH,
    FIELDS,
    INGEST_TS,
    MESSAGE_KEY,
    RESCUED_DATA,
    SOURCE_FILE,
    record_schema,
)

RETENTION_CUTOFF = datetime(2026, 3, 5, tzinfo=UTC)


def bronze_schema_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the outbox, whose columns differ, to `file_bronze` and read with the merged schema."""
    table = copy_source_table(
        Namespace.fresh(spark, "widening"), sf_dir, "file_bronze", "bronze"
    )
    table.append(read_source(spark, sf_dir, "turbine_outbox"))
    return table.read().select(
        *FIELDS, BLADE_PITCH, RESCUED_DATA, INGEST_TS, SOURCE_FILE
    )


def bronze_deduplicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate `hub_bronze` and return each message with its count of removed duplicates."""
    table = Namespace.fresh(spark, "deduplication").table("bronze")
    upkeep.deduplicate(
        read_source(spark, sf_dir, "hub_bronze"), table, count_as="removed_copies"
    )
    return table.read()


def file_bronze_deduplicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate `file_bronze` to one load per file, as a lost checkpoint causes re-ingestion."""
    table = copy_source_table(
        Namespace.fresh(spark, "file_copies"), sf_dir, "file_bronze", "bronze"
    )
    return upkeep.deduplicate_files(table).read()


def message_field_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the blade pitch dropped by `hub_bronze`'s fixed schema, where the log retains it."""
    table = copy_source_table(
        Namespace.fresh(spark, "new_field"), sf_dir, "hub_bronze", "bronze"
    )
    return upkeep.backfill_fields(
        table, read_log(spark, sf_dir), record_schema(BLADE_PITCH)
    ).read()


def bronze_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build `hub_bronze` with one append per ingestion date, then compact it by enqueue date."""
    table = Namespace.fresh(spark, "compaction").table("bronze")
    bronze_df = read_source(spark, sf_dir, "hub_bronze")
    table.create(bronze_df.schema)
    for (day,) in sorted(
        bronze_df.select(time_slot(INGEST_TS, DAY)).distinct().collect()
    ):
        table.append_once(
            bronze_df.filter(is_on_day(INGEST_TS, day)), load=f"day_{day}"
        )
    return upkeep.compact(table, upkeep.BY_ENQUEUE_DAY).read()


def bronze_retention(
    spark: SparkSession, sf_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Archive expired `hub_bronze` rows older than `cutoff`; return the main and history tables.

    The job runs twice to exercise idempotency.
    """
    namespace = Namespace.fresh(spark, "retention")
    main_table = copy_source_table(namespace, sf_dir, "hub_bronze", "main")
    for _run in range(2):
        upkeep.archive_expired_messages(
            main_table, namespace.table("history"), read_log(spark, sf_dir), cutoff
        )
    retained_df, archived_df = (
        namespace.table(name).read().select(F.lit(name).alias("table_name"), "*")
        for name in ("main", "history")
    )
    return retained_df.union(archived_df)


def rescued_value_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a repaired copy of `file_bronze` and return the rows with restored values."""
    repaired_table = Namespace.fresh(spark, "repair").table("file_repaired")
    upkeep.repair(read_source(spark, sf_dir, "file_bronze"), repaired_table)
    changed_df = repaired_table.read().filter(F.col("repaired_fields") != "")
    return changed_df.select(*FIELDS, SOURCE_FILE, "repaired_fields")


def telemetry_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate `hub_bronze` against format and range rules and return the quarantined rows."""
    namespace = Namespace.fresh(spark, "validation")
    accepted_table = namespace.table("accepted")
    quarantine_table = namespace.table("quarantine")
    upkeep.validate_bronze(
        read_source(spark, sf_dir, "hub_bronze"), accepted_table, quarantine_table
    )
    return quarantine_table.read().select(*FIELDS, *MESSAGE_KEY, "failed_fields")


def unified_telemetry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Combine both bronze tables into one row per turbine and event time."""
    namespace = Namespace.fresh(spark, "unification")
    unified_table = namespace.table("telemetry")
    upkeep.unify_bronze_tables(
        read_source(spark, sf_dir, "hub_bronze"),
        read_source(spark, sf_dir, "file_bronze"),
        unified_table,
        set_aside=namespace.table("telemetry_set_aside"),
    )
    return unified_table.read()
