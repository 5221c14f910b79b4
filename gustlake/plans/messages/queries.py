"""Queries that ingest and archive the `hub_messages` log and publish `turbine_outbox`."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustlake.functions.times import parse_iso_timestamp
from gustlake.operators.offsets import StoredOffsets
from gustlake.operators.payloads import (
    validate_messages,
    decode_payload,
    with_ingest_timestamp,
)
from gustlake.operators.positions import committed_positions, expired_offsets
from gustlake.plans.drills import InjectedFailure, fail_at
from gustlake.plans.inputs import (
    FIRST_RUN_AT,
    stream_log_in_stages,
    stream_log_in_batches,
    copy_source_table,
)
from gustlake.session import create_report_df
from gustlake.sources.datasets import (
    read_commits,
    read_log,
    read_source,
    stream_log,
    stream_source,
)
from gustlake.storage.namespace import Namespace
from gustlake.storage.tables import LOAD_ID
from gustlake.streaming.archive import LogArchive
from gustlake.streaming.dead_letters import replay_dead_letters
from gustlake.streaming.message_ingest import (
    MESSAGE_TABLE,
    dead_letter_table_name,
    ingest_messages,
    ingest_to_object_store,
    ingest_with_dead_letters,
)
from gustlake.streaming.publish import publish_stream
from gustlake.streaming.runbook import OUTBOX_TABLE, run_message_pipeline
from gustlake.streaming.runs import BatchReport
from gustlake.telemetry import FIELDS, INGEST_TS, MESSAGE_KEY, OFFSET, PARTITION

# Readings before this cutoff are already in the outbox on the first publish run.
FIRST_PUBLISH_CUTOFF = datetime(2026, 3, 8, 18, tzinfo=UTC)


def message_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the log into an empty table: one parsed row per message, with partition and offset."""
    namespace = Namespace.fresh(spark, "message_ingest")
    ingest_messages(namespace, stream_log(spark, sf_dir))
    return namespace.table(MESSAGE_TABLE).read().drop(INGEST_TS)


def message_ingest_incremental(
    spark: SparkSession, sf_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Ingest the log incrementally and count the rows each run adds per partition.

    Ingestion runs at `first_run_at`, then on the full log, then again with no new messages.
    """
    namespace = Namespace.fresh(spark, "incremental")
    runs = []
    for log_stream in stream_log_in_stages(namespace, sf_dir, first_run_at):
        runs.append(ingest_messages(namespace, log_stream))
    runs.append(ingest_messages(namespace, log_stream))

    def summarize_run(run_no: int) -> Column:
        added_offsets = _offset_if_written_by(runs[run_no - 1])
        cumulative_offsets = _offset_if_written_by(
            [report for run in runs[:run_no] for report in run]
        )
        return F.struct(
            F.lit(run_no).alias("run_no"),
            PARTITION,
            F.count(added_offsets).alias("rows_added"),
            F.min(added_offsets).alias("first_offset"),
            F.max(added_offsets).alias("last_offset"),
            F.count(cumulative_offsets).alias("total_rows"),
        )

    bronze_df = namespace.table(MESSAGE_TABLE).read(with_load_id=True)
    summaries = F.array(*map(summarize_run, range(1, len(runs) + 1)))
    return (
        bronze_df.groupBy(PARTITION)
        .agg(summaries.alias("runs"))
        .select(F.inline("runs"))
    )


def message_ingest_resume_expired(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume from `consumer_offsets` and count added rows and expired offsets per partition."""
    namespace = Namespace.fresh(spark, "resume")
    table = copy_source_table(namespace, sf_dir, "hub_bronze", MESSAGE_TABLE)
    positions = committed_positions(read_commits(spark, sf_dir))
    reports = ingest_messages(namespace, stream_log(spark, sf_dir), positions=positions)

    added_offsets = _offset_if_written_by(reports)
    partition_stats_df = (
        table.read(with_load_id=True)
        .groupBy(PARTITION)
        .agg(
            F.min(added_offsets).alias("start_offset"),
            F.count(added_offsets).alias("rows_added"),
            F.count("*").alias("total_rows"),
        )
    )
    return (
        expired_offsets(read_log(spark, sf_dir), positions)
        .withColumnRenamed("partition", PARTITION)
        .join(partition_stats_df, PARTITION, "left")
        .fillna(0, ["rows_added", "total_rows"])
        .select(
            PARTITION,
            "committed_offset",
            "start_offset",
            "skipped_offsets",
            "rows_added",
            "total_rows",
        )
    )


def message_ingest_crash_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restart ingestion after a crash and return row counts per partition.

    The failure is injected after the second batch is written but before it is committed.
    """
    namespace = Namespace.fresh(spark, "crash_recovery")
    log_stream = stream_log_in_batches(namespace, sf_dir)
    with suppress(InjectedFailure):
        ingest_messages(namespace, log_stream, after_write=fail_at(1))
    ingest_messages(namespace, log_stream)

    all_fields_null = " AND ".join(f"{name} IS NULL" for name in FIELDS)
    bronze_df = namespace.table(MESSAGE_TABLE).read()
    return bronze_df.groupBy(PARTITION).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(OFFSET).alias("distinct_offsets"),
        F.min(OFFSET).alias("first_offset"),
        F.max(OFFSET).alias("last_offset"),
        F.count_if(F.expr(all_fields_null)).alias("blank_rows"),
    )


def object_store_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the log without directory renames, recovering from two mid-write failures.

    The first batch fails before writing any files, and the second after its files are written.
    """
    namespace = Namespace.fresh(spark, "object_store")
    log_stream = stream_log_in_batches(namespace, sf_dir)
    for failure_hook in (fail_at("begun"), fail_at("written", visit=2)):
        with suppress(InjectedFailure):
            ingest_to_object_store(
                namespace.object_table(MESSAGE_TABLE, failure_hook), log_stream
            )
    ingest_to_object_store(namespace.object_table(MESSAGE_TABLE), log_stream)
    return namespace.object_table(MESSAGE_TABLE).read().drop(INGEST_TS)


def message_dead_letters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest valid messages and return the dead letters with their rejection reasons."""
    namespace = Namespace.fresh(spark, "dead_letters")
    ingest_with_dead_letters(namespace, stream_log(spark, sf_dir))
    dead_letters_df = namespace.table(dead_letter_table_name()).read()
    return dead_letters_df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("enqueued_ts"),
        "reason",
        F.expr("bigint(coalesce(length(value), 0)) AS payload_bytes"),
        decode_payload().alias("payload_text"),
    )


def dead_letter_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the log's dead letters into `hub_bronze` twice and return each message's outcome."""
    namespace = Namespace.fresh(spark, "dead_letter_replay")
    main_table = copy_source_table(namespace, sf_dir, "hub_bronze", MESSAGE_TABLE)
    dead_letter_table = namespace.table(dead_letter_table_name())
    validated_df = validate_messages(read_log(spark, sf_dir))
    dead_letter_table.append(
        with_ingest_timestamp(validated_df.filter(F.isnotnull("reason")).drop("fields"))
    )
    dead_letters_df = dead_letter_table.read().select(
        "partition", "offset", "timestamp", "reason"
    )
    dead_letters_df = dead_letters_df.toDF(*MESSAGE_KEY, "enqueued_ts", "reason")
    is_replayed = F.col(LOAD_ID).isin(
        [replay_dead_letters(namespace) for _ in range(2)]
    )

    stored_df = (
        StoredOffsets.of(dead_letters_df)
        .computed()
        .present(main_table.read(with_load_id=True))
    )
    stored_df = stored_df.groupBy(*MESSAGE_KEY).agg(
        F.count("*").alias("rows"),
        F.max(F.when(is_replayed, F.struct(*FIELDS))).alias("inserted"),
    )
    return dead_letters_df.join(stored_df, list(MESSAGE_KEY), "left").selectExpr(
        f"{PARTITION} AS msg_partition",
        f"{OFFSET} AS msg_offset",
        "enqueued_ts",
        "reason",
        "IF(rows IS NULL, 'dead', IF(inserted IS NULL, 'present', 'loaded')) AS outcome",
        "inserted.*",
        "coalesce(rows, 0) AS stored_rows",
    )


def log_archive_to_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the log as JSON files partitioned by day, then read every message envelope back."""
    archive = LogArchive(Namespace.fresh(spark, "archive"))
    archive.add(stream_log(spark, sf_dir))
    return archive.read().selectExpr(
        "partition AS msg_partition",
        "offset AS msg_offset",
        "archive_day",
        "topic",
        "timestamp AS enqueued_ts",
        "timestampType AS timestamp_type",
        "hex(key) AS key_hex",
        "hex(value) AS value_hex",
    )


def message_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the outbox to a table-backed topic and return each payload with its parsed fields."""
    namespace = Namespace.fresh(spark, "publish")
    outbox_stream = stream_source(spark, sf_dir, "turbine_outbox")
    topic_table = namespace.table("topic")
    publish_stream(outbox_stream, topic_table, namespace.checkpoint("topic"))
    decoded_df = validate_messages(topic_table.read(), outbox_stream.schema)
    return decoded_df.select(decode_payload().alias("payload"), "fields.*")


def message_load_runbook(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and ingest the outbox in three rounds, then abort one reload and complete another.

    Each ingested row includes its round number, that round's input row count and the reload's
    staged row count.
    """
    namespace = Namespace.fresh(spark, "message_runbook")
    readings_df = read_source(spark, sf_dir, "turbine_outbox")
    is_first_round = (
        parse_iso_timestamp("event_time") < FIRST_PUBLISH_CUTOFF
    ).eqNullSafe(True)

    def simulate_arrivals() -> Iterator[None]:
        for round_filter in (is_first_round, ~is_first_round):
            namespace.table(OUTBOX_TABLE).append(readings_df.filter(round_filter))
            yield
        yield

    round_reports = []
    with suppress(InjectedFailure):
        run_message_pipeline(
            namespace,
            simulate_arrivals(),
            round_reports.append,
            after_step=fail_at("staged"),
        )
    reload_report = run_message_pipeline(namespace.reopened(), arrivals=())

    load_stats = [
        (
            batch.load,
            round_no,
            sum(report.input_rows for report in batches),
            reload_report.staged_rows,
        )
        for round_no, batches in enumerate(round_reports, start=1)
        for batch in batches
    ]
    ddl = f"{LOAD_ID} string, round_no int, round_input_rows bigint, staged_rows bigint"
    bronze_df = (
        namespace.table(MESSAGE_TABLE).read(with_load_id=True).select(*FIELDS, LOAD_ID)
    )
    return bronze_df.join(
        F.broadcast(create_report_df(spark, load_stats, ddl)), LOAD_ID
    ).drop(LOAD_ID)


def _offset_if_written_by(reports: list[BatchReport]) -> Column:
    return F.when(
        F.col(LOAD_ID).isin([report.load for report in reports]), F.col(OFFSET)
    )
