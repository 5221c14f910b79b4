"""Tests for message ingestion, reloads, dead letters, archiving and publishing (synthetic data)."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from gustlake.operators.payloads import parse_messages
from gustlake.operators.positions import stored_positions
from gustlake.plans.drills import InjectedFailure, fail_at
from gustlake.storage.namespace import Namespace
from gustlake.storage.tables import Table
from gustlake.streaming.archive import LogArchive
from gustlake.streaming.message_ingest import (
    MESSAGE_TABLE,
    dead_letter_table_name,
    ingest_messages,
    ingest_to_object_store,
    ingest_with_dead_letters,
    merge_messages,
)
from gustlake.streaming.publish import publish_stream
from gustlake.streaming.reload import reload_messages, staging_table_name
from gustlake.streaming.runs import LostCheckpointError
from gustlake.telemetry import INGEST_TS, OFFSET
from tests.comparing import assert_rows, collect_rows
from tests.samples import (
    at_minute,
    make_envelope,
    make_df,
    make_healthy_envelopes,
    local_path,
    send,
)


def get_stored_offsets(namespace: Namespace) -> list[int]:
    offsets_df = namespace.table(MESSAGE_TABLE).read().select(OFFSET)
    return sorted(offset for (offset,) in offsets_df.collect())


def list_staging_files(namespace: Namespace) -> list:
    return list(
        local_path(namespace.folder / "scratch" / staging_table_name()).iterdir()
    )


def test_ingest_is_incremental_and_reload_finds_no_missing_rows(spark, namespace):
    log = send(namespace, make_healthy_envelopes(range(300)))
    assert [batch.input_rows for batch in ingest_messages(namespace, log.stream())] == [
        300
    ]
    send(namespace, make_healthy_envelopes(range(300, 400)))
    assert [batch.input_rows for batch in ingest_messages(namespace, log.stream())] == [
        100
    ]

    assert reload_messages(namespace, log.stream()) == (400, 400, 0, 400, 400, None)
    assert ingest_messages(namespace, log.stream()) == []
    ingest_counts_df = (
        spark.table(namespace.qualified(MESSAGE_TABLE)).groupBy(INGEST_TS).count()
    )
    assert_rows(ingest_counts_df.select("count"), [(300,), (100,)])


@pytest.mark.parametrize("stopped_batch", [0, 1])
def test_interrupted_batch_is_written_and_reported_exactly_once(
    namespace, stopped_batch
):
    send(namespace, make_healthy_envelopes([0, 1]))
    stream_df = send(namespace, make_healthy_envelopes([2, 3])).stream(
        files_per_batch=1
    )
    with pytest.raises(InjectedFailure):
        ingest_messages(namespace, stream_df, after_write=fail_at(stopped_batch))

    reports = ingest_messages(namespace, stream_df)
    assert [(batch.batch_id, batch.input_rows) for batch in reports] == [
        (batch_id, 2) for batch_id in range(stopped_batch, 2)
    ]
    assert get_stored_offsets(namespace) == [0, 1, 2, 3]


def test_task_retry_does_not_duplicate_rows(namespace):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A made-up loss of the executor")

    stream_df = send(namespace, make_healthy_envelopes(range(50))).stream()
    ingest_messages(
        namespace, stream_df.mapInArrow(fail_first_attempt, stream_df.schema)
    )
    assert get_stored_offsets(namespace) == list(range(50))


def test_lost_checkpoint_blocks_ingest_until_rebuilt(namespace):
    log = send(namespace, make_healthy_envelopes([0, 1]))
    ingest_messages(namespace, log.stream())
    namespace.checkpoint(MESSAGE_TABLE).rename(namespace.checkpoint("mislaid"))
    send(namespace, make_healthy_envelopes([2]))
    with pytest.raises(LostCheckpointError):
        ingest_messages(namespace, log.stream())

    positions_df = stored_positions(namespace.table(MESSAGE_TABLE).read())
    ingest_messages(namespace, log.stream(), positions=positions_df)
    assert ingest_messages(namespace, log.stream()) == []
    assert get_stored_offsets(namespace) == [0, 1, 2]


@pytest.mark.parametrize("step", ["staged", "merged"])
def test_interrupted_reload_can_be_retried_from_new_namespace_instance(
    spark, tmp_path, step
):
    interrupted, restarted = (
        Namespace(spark, "spark_catalog", step, str(tmp_path)) for _ in range(2)
    )
    ingest_messages(
        interrupted,
        send(interrupted, make_healthy_envelopes([0, 2]), "earlier_log").stream(),
    )
    original_rows = collect_rows(interrupted.table(MESSAGE_TABLE).read())
    log = send(
        interrupted,
        [
            *make_healthy_envelopes([1]),
            make_envelope(2, "other content"),
            *make_healthy_envelopes([2], partition=1),
        ],
    )
    with pytest.raises(InjectedFailure):
        reload_messages(interrupted, log.stream(), after_step=fail_at(step))

    report = reload_messages(restarted, log.stream())
    assert (report.staged_rows, report.missing_rows) == (
        3,
        2 if step == "staged" else 0,
    )
    assert get_stored_offsets(restarted) == [0, 1, 2, 2]
    assert set(original_rows) < set(collect_rows(restarted.table(MESSAGE_TABLE).read()))
    assert not spark.catalog.tableExists(restarted.qualified(staging_table_name()))
    assert list_staging_files(restarted) == []


def test_reload_logs_and_preserves_staging_folder_from_another_process(
    namespace, caplog
):
    other_staging_folder = (
        namespace.folder / "scratch" / staging_table_name() / "_scratch-made-up"
    ).create()
    assert (
        reload_messages(
            namespace, send(namespace, make_healthy_envelopes([0])).stream()
        ).rows_after
        == 1
    )
    assert other_staging_folder.exists() and other_staging_folder.path in caplog.text


def test_object_table_exposes_only_committed_batches_after_failures(namespace):
    send(namespace, make_healthy_envelopes([0, 1]))
    stream_df = send(namespace, make_healthy_envelopes([2, 3])).stream(
        files_per_batch=1
    )
    table = namespace.object_table(MESSAGE_TABLE)
    for failure_hook, row_count, file_count in (
        (fail_at("begun"), 0, 0),
        (fail_at("written", visit=2), 2, 2),
    ):
        with pytest.raises(InjectedFailure):
            ingest_to_object_store(
                namespace.object_table(MESSAGE_TABLE, failure_hook), stream_df
            )
        assert table.read().count() == row_count
        assert len(list(local_path(table.folder).rglob("*.parquet"))) == file_count

    assert [batch.batch_id for batch in ingest_to_object_store(table, stream_df)] == [1]
    assert_rows(table.read().select(OFFSET), zip(range(4)))


def test_reload_bounded_by_consumer_offsets_avoids_duplicates_on_next_run(namespace):
    consumed_log = send(namespace, make_healthy_envelopes([0, 2]))
    ingest_messages(namespace, consumed_log.stream())
    full_log = send(namespace, make_healthy_envelopes(range(4)), "whole_log")
    positions_df = stored_positions(namespace.table(MESSAGE_TABLE).read())

    reload_messages(namespace, full_log.stream(), positions=positions_df)
    assert get_stored_offsets(namespace) == [0, 1, 2]
    assert list_staging_files(namespace) == []
    ingest_messages(namespace, send(namespace, make_healthy_envelopes([3])).stream())
    assert get_stored_offsets(namespace) == [0, 1, 2, 3]


def test_resume_from_committed_offsets_handles_expiry_and_new_partitions(
    spark, namespace
):
    log = send(
        namespace,
        [
            *make_healthy_envelopes([0, 1]),
            *make_healthy_envelopes([10], 1),
            *make_healthy_envelopes([20], 2),
        ],
    )
    positions_df = make_df(
        spark, "partition bigint, committed_offset bigint", [(0, 1), (1, 4)]
    )
    for _run in range(2):
        ingest_messages(namespace, log.stream(), positions=positions_df)
        assert get_stored_offsets(namespace) == [1, 10, 20]


def test_merge_messages_is_idempotent_across_consumers(namespace):
    log = send(namespace, make_healthy_envelopes([0, 1]))
    with pytest.raises(InjectedFailure):
        merge_messages(namespace, log.stream(), "first", after_write=fail_at(0))
    send(namespace, make_healthy_envelopes([2]))
    merge_messages(namespace, log.stream(), "second")
    merge_messages(namespace, log.stream(), "first")
    assert get_stored_offsets(namespace) == [0, 1, 2]


def test_retry_after_failed_dead_letter_write_stores_each_message_once(
    namespace, monkeypatch
):
    log = send(namespace, [*make_healthy_envelopes([0]), make_envelope(1, b"\xff\x00")])
    dead_letter_table = namespace.table(dead_letter_table_name())
    append_once = Table.append_once

    def fail_on_dead_letter_write(table, *args):
        fail_at(dead_letter_table.name)(table.name)
        return append_once(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Table, "append_once", fail_on_dead_letter_write)
        ingest_with_dead_letters(namespace, log.stream())
    ingest_with_dead_letters(namespace, log.stream())

    assert get_stored_offsets(namespace) == [0]
    dead_letters_df = dead_letter_table.read().select("offset", "value", "reason")
    assert_rows(dead_letters_df, [(1, b"\xff\x00", "not_utf8")])


def test_archive_stores_each_message_once_and_preserves_raw_bytes(namespace):
    messages = [
        make_envelope(0, None, minute=-1e-5),
        make_envelope(1, b""),
        make_envelope(2, b"\xff\n"),
    ]
    archive = LogArchive(namespace)
    for new_messages in (messages[:1], messages[1:], []):
        archive.add(send(namespace, new_messages).stream())
    assert_rows(archive.read().drop("archive_day"), messages)
    assert archive.folder.names() == [
        "archive_day=2026-03-06",
        "archive_day=2026-03-07",
    ]


def test_rerun_does_not_republish_messages(namespace):
    readings_df = parse_messages(
        send(namespace, make_healthy_envelopes([0, 1])).stream()
    )
    topic = namespace.table("topic")
    for _run in range(2):
        publish_stream(readings_df, topic, namespace.checkpoint("topic"))
    published_df = parse_messages(topic.read()).select("event_time")
    assert_rows(published_df, [(at_minute(minute).isoformat(),) for minute in (0, 1)])
