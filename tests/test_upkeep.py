"""Tests for the side effects of table maintenance jobs, beyond the rows their plans return."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from gustlake import upkeep
from gustlake.plans.drills import InjectedFailure, fail_at
from gustlake.sources.datasets import read_source
from gustlake.telemetry import OFFSET, RESCUED_DATA, SOURCE_FILE
from tests.comparing import assert_rows, collect_rows
from tests.samples import (
    at_minute,
    make_envelope,
    make_envelopes_df,
    make_json_line,
    message_bronze,
    make_record,
)


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, tables, namespace):
    bronze_df = read_source(spark, tables, "hub_bronze")
    accepted_table = namespace.table("accepted")
    quarantine_table = namespace.table("quarantine")
    for _run in range(2):
        upkeep.validate_bronze(bronze_df, accepted_table, quarantine_table)
    assert_rows(
        accepted_table.read().union(quarantine_table.read().drop("failed_fields")),
        collect_rows(bronze_df),
    )


def test_repair_preserves_all_rows_and_rescued_data(spark, tables, namespace):
    bronze_df = read_source(spark, tables, "file_bronze")
    repaired_table = namespace.table("repaired")
    upkeep.repair(bronze_df, repaired_table)
    preserved_columns = RESCUED_DATA, SOURCE_FILE
    assert_rows(
        repaired_table.read().select(*preserved_columns),
        collect_rows(bronze_df.select(*preserved_columns)),
    )


def test_every_row_is_either_unified_or_rejected(spark, tables, namespace):
    messages_df, files_df = (
        read_source(spark, tables, name) for name in ("hub_bronze", "file_bronze")
    )
    unified_table = namespace.table("unified")
    rejected_table = namespace.table("set_aside")
    for _run in range(2):
        upkeep.unify_bronze_tables(messages_df, files_df, unified_table, rejected_table)
    (total_copies,) = unified_table.read().groupBy().sum("copy_count").first()
    assert (
        total_copies + rejected_table.read().count()
        == messages_df.count() + files_df.count()
    )


def test_in_place_deduplication_is_idempotent(spark, tables, namespace):
    bronze_df = read_source(spark, tables, "hub_bronze")
    table = namespace.table("bronze")
    table.append(bronze_df)
    removed_count = upkeep.deduplicate(table.read(), table)
    assert 0 < removed_count == bronze_df.count() - table.read().count()
    assert table.read().columns == bronze_df.columns
    assert upkeep.deduplicate(table.read(), table) == 0


def test_deduplicate_counts_removed_rows_in_partitioned_and_empty_tables(
    spark, namespace
):
    table = namespace.table("bronze")
    for _copy in range(3):
        table.append(message_bronze(spark, [make_record()] * 2))
    upkeep.compact(table, upkeep.BY_ENQUEUE_DAY)
    assert upkeep.deduplicate(table.read(), table) == 4
    assert (table.read().count(), table.layout()) == (2, upkeep.BY_ENQUEUE_DAY)
    empty_table = namespace.table("empty").create(table.schema())
    assert upkeep.deduplicate(empty_table.read(), empty_table) == 0


def test_backfill_fills_only_nulls_and_keeps_expired_rows(spark, namespace):
    table = namespace.table("bronze")
    table.append(
        message_bronze(spark, [make_record(), make_record(), make_record(status=None)])
    )
    log_df = make_envelopes_df(
        spark,
        [
            make_envelope(offset, make_json_line(status="WARN", pitch=offset))
            for offset in (1, 2, 3)
        ],
    )
    upkeep.backfill_fields(
        table, log_df, StructType.fromDDL("pitch double, status string")
    )
    backfilled_df = table.read().select(OFFSET, "status", "pitch")
    assert_rows(backfilled_df, [(0, "OK", None), (1, "OK", 1.0), (2, "WARN", 2.0)])


def test_interrupted_retention_job_does_not_lose_or_duplicate_rows(
    spark, namespace, monkeypatch
):
    main_table = namespace.table("main")
    history_table = namespace.table("history")
    for _copy in range(2):
        main_table.append(message_bronze(spark, [make_record()] * 3))
    log_df = make_envelopes_df(
        spark, [make_envelope(offset, make_json_line()) for offset in (1, 2)]
    )
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(
            main_table, "rewrite", lambda transform: fail_at("removal")("removal")
        )
        upkeep.archive_expired_messages(main_table, history_table, log_df, at_minute(1))
    assert (main_table.read().count(), history_table.read().count()) == (6, 2)

    upkeep.archive_expired_messages(
        main_table, history_table, log_df.filter("offset = 2"), at_minute(1)
    )
    assert_rows(main_table.read().select(OFFSET), [(2,)] * 2)
    assert_rows(history_table.read().select(OFFSET), [(0,), (1,)] * 2)
