"""Tests for the Feistel permutation and shard assignment."""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gustlake.llm.queries import document_shards
from gustlake.llm.sharding import FeistelPermutation, assign_shards, write_shards
from gustlake.session import settings
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import make_documents_df, with_colliding_columns


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 1025])
def test_permutation_covers_every_position_and_is_invertible(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted = spark.range(size).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    ids, positions, restored_ids = zip(
        *collect_rows(permuted.select("*", permutation.backward(permuted[1])))
    )
    assert sorted(positions) == list(range(size)) and restored_ids == ids


def test_permutes_trillion_rows_without_overflow(spark):
    size = 10**12 + 1
    permutation = FeistelPermutation(size)
    permuted = spark.range(size - 500, size).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    assert permuted.filter(
        permutation.backward(F.col("position")) != F.col("id")
    ).isEmpty()
    decile_counts = Counter(
        position * 10 // size for _, position in collect_rows(permuted)
    )
    assert sorted(decile_counts) == list(range(10)) and min(decile_counts.values()) > 25


def test_shards_are_balanced_and_depend_on_seed_not_partitioning(spark, tmp_path):
    rows = [*((7 * index, "text") for index in range(99)), (None, ""), (-1, None)]
    rows += [(-2, "x" * 10**6), *[(3, "repeated")] * 50]
    docs = make_documents_df(spark, rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assigned_df = assign_shards(docs.repartition(5), 4)
    assigned_rows = collect_rows(assigned_df)

    assert_rows([row[:-3] for row in assigned_rows], with_colliding_columns(rows))
    assert sorted(4 * slot + shard for *_, shard, slot in assigned_rows) == list(
        range(len(rows))
    )
    assert_rows(assign_shards(docs.coalesce(1), 4), assigned_rows)
    assert (
        len(set(collect_rows(assign_shards(docs, 4, seed=1))) & set(assigned_rows)) < 10
    )

    write_shards(assigned_df, f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=2/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(38))


def test_query_computes_text_digests_without_python_workers(spark, tmp_path, capsys):
    make_documents_df(spark, [(1, None), (2, "é")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    shards = document_shards(spark, str(tmp_path))
    digests = [(1, 1, 0), (2, 3, zlib.crc32("é".encode()))]
    assert_rows(
        shards.drop("shard"), [(*digest, "rows", 0, None) for digest in digests]
    )
    shards.explain()
    assert "Python" not in capsys.readouterr().out
    assert assign_shards(make_documents_df(spark, []), 4).isEmpty()
