"""Tests for tables, scratch tables and the shared folder for intermediate results."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gustlake import upkeep
from gustlake.storage import keyed_tables
from gustlake.storage import namespace as namespaces
from gustlake.storage.intermediate import (
    discard_materialized,
    materialize,
    get_shared_folder,
)
from gustlake.storage.namespace import Namespace
from gustlake.storage.tables import DayPartitioning, batch_load_id
from tests.comparing import assert_rows
from tests.samples import at_minute, make_df, local_path

DAILY_LAYOUT = DayPartitioning("day", "seen")


def make_ids_df(spark, *ids):
    return make_df(spark, "id bigint", [(row_id,) for row_id in ids])


def inject_failure(df):
    return df.filter(F.assert_true(F.col("id") < 3).isNull())


@pytest.mark.parametrize(
    "catalog, schema", [("", "raw"), ("spark_catalog", ""), ("a", "../b")]
)
def test_namespace_requires_valid_catalog_and_schema_names(
    spark, tmp_path, catalog, schema
):
    with pytest.raises(ValueError, match="name of letters"):
        Namespace(spark, catalog, schema, str(tmp_path))


def test_root_without_atomic_rename_supports_only_object_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(namespaces, "_WITHOUT_ATOMIC_RENAME", ("file",))
    namespace = Namespace(spark, "spark_catalog", "bucket", str(tmp_path))
    for table_factory in (namespace.table, namespace.scratch_table):
        with pytest.raises(ValueError, match="cannot rename"):
            table_factory("rows")
    assert namespace.object_table("rows").loads() == []


def test_partition_pruning_handles_many_requested_days(spark):
    days_df = spark.range(-4000, 4000).selectExpr(
        "date_from_unix_date(int(id)) AS day", "id"
    )
    requested_df = days_df.filter("abs(id) > 1000 AND id % 2 = 0")
    retained_ids = {
        row.id
        for row in keyed_tables.prune_day_partitions(
            days_df, "day", requested_df.select("day")
        ).collect()
    }
    assert {row.id for row in requested_df.collect()} <= retained_ids
    assert not retained_ids & set(range(-1000, 1001))


def test_append_evolves_schema_without_rewriting_files(spark, tmp_path):
    table = Namespace(
        spark, "spark_catalog", "widening", f"{tmp_path}/a [1] {{b}}%"
    ).table("rows")
    table.append(make_df(spark, "id bigint, old string", [(1, "a")]))
    snapshot_df = table.read()
    table.append(make_df(spark, "`new.one` double, id bigint", [(0.5, 2)]))

    assert set(snapshot_df.inputFiles()) < set(table.read().inputFiles())
    assert_rows(snapshot_df, [(1, "a")])
    assert_rows(table.read(), [(1, "a", None), (2, None, 0.5)])
    assert_rows(
        spark.sql(f"SELECT count(*), count(`new.one`) FROM {table.name}"), [(2, 1)]
    )


def test_append_rejects_column_type_change(spark, namespace):
    table = namespace.table("rows")
    table.append(make_ids_df(spark, 1))
    with pytest.raises(TypeError, match="bigint, not string"):
        table.append(make_df(spark, "ID string", [("one",)]))


def test_replace_updates_catalog_schema(spark, namespace):
    table = namespace.table("rows").replace(make_ids_df(spark, 1))
    table.replace(make_df(spark, "id string", [("one",)]))
    assert_rows(spark.table(table.name).select("id"), [("one",)])


def test_failed_write_leaves_no_partial_rows_or_orphan_files(spark, namespace):
    table = namespace.table("rows")
    table.append(make_ids_df(spark, 2, 3))
    original_files = set(local_path(table.folder).rglob("*.parquet"))
    with pytest.raises(PySparkException):
        table.append(inject_failure(spark.range(4, numPartitions=1)))
    with pytest.raises(PySparkException):
        table.rewrite(lambda df: inject_failure(df.coalesce(1)))
    assert_rows(table.read(), [(2,), (3,)])
    assert set(local_path(table.folder).rglob("*.parquet")) == original_files


def test_append_once_stays_idempotent_after_rewrite(spark, namespace):
    table = namespace.table("rows")
    load_id = batch_load_id("stream", 7)
    assert table.append_once(make_ids_df(spark, 1), load_id)
    assert not table.append_once(make_ids_df(spark, 1), load_id)
    table.rewrite(lambda df: df)
    assert not table.append_once(make_ids_df(spark, 1), load_id)
    assert_rows(table.read(), [(1,)])


def test_rewrite_aborts_on_concurrent_append(spark, namespace):
    table = namespace.table("rows")
    table.append(make_ids_df(spark, 1))

    def append_during_rewrite(df):
        table.append(make_ids_df(spark, 2))
        return df

    with pytest.raises(RuntimeError, match="written to while"):
        table.rewrite(append_during_rewrite)
    assert_rows(table.read(), [(1,), (2,)])


def test_compaction_partitions_by_day_without_breaking_existing_readers(
    spark, namespace
):
    def make_timestamps_df(*minutes):
        return make_df(
            spark, "seen timestamp", [(at_minute(minute),) for minute in minutes]
        )

    table = namespace.table("rows")
    for _ in range(3):
        table.append(make_timestamps_df(-1, 0))
    snapshot_df = table.read()
    upkeep.compact(table, DAILY_LAYOUT)

    assert len(table.read().inputFiles()) == 2
    assert snapshot_df.count() == 6
    assert len(table.retired_folders()) == 1
    table.append(make_timestamps_df(1))
    daily_counts_df = spark.table(table.name).groupBy("day").count()
    assert_rows(daily_counts_df, [(date(2026, 3, 6), 3), (date(2026, 3, 7), 4)])


def test_compaction_splits_rows_with_same_timestamp_across_files(spark, namespace):
    table = namespace.table("rows")
    table.append(
        spark.range(40_000, numPartitions=8).select(
            F.lit(at_minute(0)).alias("seen"), "id"
        )
    )
    upkeep.compact(table, DAILY_LAYOUT, target_file_bytes=table.size() // 4 + 1)
    rows_per_file = (
        table.read().groupBy(F.input_file_name()).count().select("count").collect()
    )
    assert sum(row_count for (row_count,) in rows_per_file) == 40_000
    assert len(rows_per_file) == 4


def test_compaction_sorts_each_day_in_separate_task(spark, namespace):
    table = namespace.table("rows")
    table.append(
        make_df(
            spark,
            "seen timestamp",
            [(None,), *((at_minute(1440 * n),) for n in range(8))],
        )
    )
    files = upkeep.compact(table, DAILY_LAYOUT).read().inputFiles()
    assert len({path.rpartition("/part-")[2][:5] for path in files}) == 9


def test_compaction_limits_sort_size_for_highly_compressible_rows(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr(upkeep, "SORT_BYTES_PER_TASK", 1 << 20)
    table = namespace.table("rows")
    table.append(
        spark.range(4000).selectExpr(
            "timestamp_seconds(id) seen", "repeat('x', 1000) x"
        )
    )
    compacted_df = upkeep.compact(table, DAILY_LAYOUT).read()
    assert (compacted_df.count(), len(compacted_df.inputFiles())) == (4000, 4)


def test_scratch_table_reset_drops_table_and_checkpoint(spark, namespace):
    scratch = namespace.scratch_table("staging")
    scratch.drop()
    scratch.table.append(make_ids_df(spark, 1))
    old_folder = scratch.table.folder
    old_checkpoint = scratch.checkpoint.create()

    scratch.reset()
    assert not (
        old_folder.exists() or old_checkpoint.exists() or scratch.table.exists()
    )
    assert not spark.catalog.tableExists(scratch.table.name)


def test_scratch_table_reset_does_not_drop_unrelated_table(spark, namespace):
    make_ids_df(spark, 1).write.saveAsTable(namespace.qualified("staging"))
    with pytest.raises(ValueError, match="unrelated table"):
        namespace.scratch_table("staging").reset()
    assert spark.table(namespace.qualified("staging")).count() == 1


def test_materialized_data_is_stored_in_shared_folder_until_discarded(spark, namespace):
    materialized_df = materialize(make_ids_df(spark, 1))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    table = namespace.table("kept").replace(materialized_df)

    discard_materialized()
    assert_rows(table.read(), [(1,)])
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        materialized_df.collect()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    # Stub a Spark session running on a cluster.
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("layout", [None, DAILY_LAYOUT])
def test_keyed_table_returns_latest_revision_per_key(
    spark, namespace, monkeypatch, layout
):
    def make_notes_df(*values):
        notes = [(at_minute(minute), note) for minute, note in values]
        return make_df(spark, "seen timestamp, note string", notes)

    monkeypatch.setattr(keyed_tables, "LOADS_BETWEEN_FOLDS", 3)
    load_ids = [batch_load_id("stream", batch_id) for batch_id in range(4)]
    table = namespace.keyed_table("notes", ["seen"], layout).create(
        make_notes_df().schema
    )
    table.upsert(make_notes_df((-1, "a"), (0, "a"), (1, "a")), load_ids[0])
    table.upsert(
        make_notes_df((0, None)), load_ids[1], deleted=make_notes_df((1, None))
    )
    assert_rows(table.read(), [(at_minute(-1), "a"), (at_minute(0), None)])

    table.upsert(
        make_notes_df((1, "c")), load_ids[2], deleted=make_notes_df((-1, None))
    )
    assert table.revisions.read().count() == 2
    assert not table.upsert(make_notes_df((1, "repeated")), load_ids[2])
    table.upsert(make_notes_df((0, "d")), load_ids[3])
    table.register()
    assert_rows(spark.table(table.name), [(at_minute(0), "d"), (at_minute(1), "c")])
    assert_rows(
        table.lookup(make_notes_df((1, None), (-1, None)), ["seen"]),
        [(at_minute(1), "c")],
    )


def test_compacting_revisions_preserves_rows_and_revision_order(spark, namespace):
    def make_note_df(text):
        return make_df(spark, "id bigint, note string", [(1, text)])

    table = namespace.keyed_table("notes", ["id"]).create(make_note_df("").schema)
    for text in "abc":
        table.upsert(make_note_df(text), load=text)
    upkeep.compact(table.revisions)
    assert len(table.revisions.read().inputFiles()) == 1
    assert_rows(table.read(), [(1, "c")])
    table.upsert(make_note_df("d"), load="d")
    assert_rows(table.read(), [(1, "d")])
