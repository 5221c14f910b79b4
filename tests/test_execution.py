"""Tests for the physical plans and partitioning that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.operators.offsets import (
    ENVELOPE_KEY,
    StoredOffsets,
    filter_to_offset_ranges,
)
from gustlake.operators.payloads import parse_messages
from gustlake.plans.audits import queries as audits
from gustlake.plans.fleet import queries as fleet
from gustlake.sources.datasets import read_log, read_source
from gustlake.sources.landing import list_files
from gustlake.storage.intermediate import broadcast_if_small
from tests.samples import write_landing_files


@pytest.fixture
def explained(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_reload_compares_only_keys_and_does_not_shuffle_messages(
    spark, tables, explained
):
    stored_offsets = StoredOffsets.of(read_source(spark, tables, "hub_bronze"))
    assert "ReadSchema: struct<_eh_partition:bigint,_eh_offset:bigint>" in explained(
        stored_offsets.words
    )

    log_df = read_log(spark, tables)
    materialized_offsets = stored_offsets.computed()
    assert "msg_value" not in explained(
        materialized_offsets.reconcile(log_df, ENVELOPE_KEY)
    )
    assert "hashpartitioning" not in explained(
        materialized_offsets.missing(log_df, ENVELOPE_KEY)
    )


def test_reload_pushes_down_retained_offset_range_filter(spark, tables, explained):
    filtered_df = filter_to_offset_ranges(
        read_source(spark, tables, "hub_bronze"), read_log(spark, tables)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(_eh_offset", explained(filtered_df)
    )


def test_lookup_pushes_predicate_down_to_scan(spark, namespace, explained):
    df = spark.range(3).selectExpr("id", "id AS reached")
    table = namespace.keyed_table("rows", ["id"]).create(df.schema)
    table.upsert(df, "first")
    matched_df = table.lookup(df, ["id"], lasting="reached >= 2")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(reached", explained(matched_df)
    )


def test_file_listing_is_distributed_across_partitions(namespace):
    write_landing_files(namespace, {f"{i}.json": "" for i in range(400)})
    partition_counts = (
        list_files(namespace.landing).groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(count for _, count in partition_counts) == 400
    assert max(count for _, count in partition_counts) < 200


def test_broadcast_threshold_uses_uncompressed_size(spark, explained):
    lookup_df = spark.range(100).selectExpr("id", "repeat('x', 10000) AS note")
    large_df = spark.range(10**9)
    assert "Broadcast" in explained(
        large_df.join(broadcast_if_small(lookup_df, 2_000_000), "id")
    )
    assert "Broadcast" not in explained(
        large_df.join(broadcast_if_small(lookup_df, 1_000_000), "id")
    )


@pytest.mark.parametrize(
    "plan",
    [
        fleet.daily_energy_availability,
        fleet.fault_episodes,
        fleet.temperature_spikes,
        fleet.ten_minute_series,
        audits.offset_gaps,
        audits.cross_path_reconcile,
    ],
)
def test_plans_avoid_skew_prone_shuffles_and_cross_joins(
    spark, tables, explained, plan
):
    physical_plan = explained(plan(spark, tables))
    assert not re.search(
        r"hashpartitioning\(\w+#\w+, \d+\)|SinglePartition", physical_plan
    )
    assert not re.search("CartesianProduct|NestedLoop", physical_plan)
