"""Tests for key-based comparisons and merges, checked against plain Python results."""

from __future__ import annotations

from itertools import pairwise

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gustlake.operators import offsets
from gustlake.operators.offsets import ENVELOPE_KEY, StoredOffsets
from gustlake.operators.skew import skew_safe_join
from gustlake.session import settings
from gustlake.telemetry import MESSAGE_KEY
from tests.comparing import assert_rows, collect_rows
from tests.samples import make_df

PARTITION_OFFSET_SCHEMA = "partition bigint, offset bigint"

NULLABLE_SMALL_INTS = st.none() | st.integers(0, 3)
KEYS = st.lists(st.tuples(NULLABLE_SMALL_INTS, NULLABLE_SMALL_INTS), min_size=10)

# Offsets on both sides of bitmap word boundaries, zero and the 32-bit limit.
OFFSETS = st.integers(-70, 400) | st.integers(2**40 - 3, 2**40 + 3)
PARTITION_OFFSETS = st.lists(
    st.tuples(st.integers(0, 1), OFFSETS), min_size=60, unique=True
)

NO_AUTO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@given(log_offsets=PARTITION_OFFSETS, stored_offsets=PARTITION_OFFSETS)
@example(log_offsets=[(0, 63), (0, 64), (1, 63)], stored_offsets=[])
def test_offset_bitmap_identifies_present_and_missing_messages(
    spark, log_offsets, stored_offsets
):
    messages_df = make_df(spark, PARTITION_OFFSET_SCHEMA, log_offsets)
    bronze_df = make_df(spark, PARTITION_OFFSET_SCHEMA, stored_offsets * 2).toDF(
        *MESSAGE_KEY
    )
    bitmap = StoredOffsets.of(bronze_df)
    missing = set(log_offsets) - set(stored_offsets)

    assert_rows(bitmap.missing(messages_df, ENVELOPE_KEY), missing)
    assert_rows(bitmap.present(messages_df, ENVELOPE_KEY), set(log_offsets) - missing)
    expected_counts = len(log_offsets), len(log_offsets) - len(missing), len(missing)
    assert_rows(bitmap.reconcile(messages_df, ENVELOPE_KEY), [expected_counts])


@given(log_offsets=PARTITION_OFFSETS, stored_offsets=PARTITION_OFFSETS)
@example(
    log_offsets=[(0, 128), (0, 191)],
    stored_offsets=[(0, offset) for offset in (*range(128), *range(192, 321), 322)],
)
def test_offset_gaps_are_merged_across_bitmap_words_and_blocks(
    spark, log_offsets, stored_offsets
):
    expected = []
    for (partition, low), (next_partition, high) in pairwise(sorted(stored_offsets)):
        if partition == next_partition and (gap_size := high - low - 1):
            retained_count = sum(
                (partition, low) < position < (partition, high)
                for position in log_offsets
            )
            expected.append(
                (
                    partition,
                    low + 1,
                    high - 1,
                    gap_size,
                    retained_count,
                    gap_size - retained_count,
                )
            )

    bronze_df = make_df(spark, PARTITION_OFFSET_SCHEMA, stored_offsets).toDF(
        *MESSAGE_KEY
    )
    assert_rows(
        offsets.find_offset_gaps(
            make_df(spark, PARTITION_OFFSET_SCHEMA, log_offsets),
            bronze_df,
            words_per_block=2,
        ),
        expected,
    )


@pytest.mark.parametrize(
    "ranges, expected", [(2, [(0, 5), (1, 9)]), (1, [(0, 5), (0, 9), (1, 9)])]
)
def test_bronze_is_filtered_to_batch_offset_ranges(
    spark, monkeypatch, ranges, expected
):
    monkeypatch.setattr(offsets, "MAX_OFFSET_RANGES", ranges)
    bronze_df = make_df(
        spark, PARTITION_OFFSET_SCHEMA, [(0, 1), (0, 5), (0, 9), (1, 9), (1, 10)]
    ).toDF(*MESSAGE_KEY)
    batch_df = make_df(spark, PARTITION_OFFSET_SCHEMA, [(0, 4), (0, 6), (1, 9)])
    assert_rows(offsets.filter_to_offset_ranges(bronze_df, batch_df), expected)


def test_offset_range_pruning_handles_many_partitions(spark):
    batch_df = spark.range(12_000).selectExpr(
        "id AS partition", "1000 + id % 3 AS offset"
    )
    bronze_df = make_df(spark, PARTITION_OFFSET_SCHEMA, [(7, 5), (7, 1001)]).toDF(
        *MESSAGE_KEY
    )
    assert_rows(offsets.filter_to_offset_ranges(bronze_df, batch_df), [(7, 1001)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN id END AS key"
    skewed_df = spark.range(200, numPartitions=5).selectExpr(key_expr, "id")
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS found")
    joined_df = skew_safe_join(skewed_df, lookup_df, ["key"], how, rows_per_salt=10)
    assert_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key", how)))


def test_salting_spreads_identical_hot_key_rows_across_partitions(spark):
    skewed_df = spark.range(1600, numPartitions=16).selectExpr("0L AS key")
    with settings(
        spark, NO_AUTO_BROADCAST_OR_AQE_CONF | {"spark.sql.shuffle.partitions": 16}
    ):
        joined_df = skew_safe_join(
            skewed_df, spark.range(3).toDF("key"), ["key"], rows_per_salt=100
        )
        partition_sizes = [
            row_count
            for (_, row_count) in joined_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 1600
    assert max(partition_sizes) <= 400
