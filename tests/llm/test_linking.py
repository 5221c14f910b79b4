"""Tests for shared bucket detection, checked against an in-memory count."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from gustlake.llm import linking
from gustlake.llm.workspace import open_workspace
from tests.comparing import assert_rows


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_bucket_counts_are_exact_for_uniform_and_skewed_batches(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(linking, "LOT_KEYS", 50)
    monkeypatch.setattr("gustlake.llm.workspace.MAX_BROADCAST_BYTES", broadcast_bytes)
    buckets = [*random.Random(0).choices(range(-900, 900), k=1500), *[7] * 400]
    buckets += [-(2**63), 2**63 - 1] * 2
    buckets_df = spark.createDataFrame([(bucket,) for bucket in buckets], "bucket long")
    expected = [
        (bucket, count) for bucket, count in Counter(buckets).items() if count > 1
    ]
    with open_workspace(spark) as workspace:
        assert_rows(
            linking.find_shared_buckets(buckets_df, len(buckets), workspace), expected
        )
