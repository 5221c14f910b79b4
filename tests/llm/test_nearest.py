"""Tests for top-k search, checked against brute-force scoring of every pair."""

from __future__ import annotations

from math import inf, nan

import duckdb
import numpy as np
from pyspark.sql import functions as F

from gustlake.llm.expected import NEAREST_EMBEDDINGS_SQL
from gustlake.llm.nearest import TopKMatches, KdTree, quantize, find_top_inner_products
from gustlake.llm.queries import nearest_embeddings
from tests.comparing import assert_rows, collect_rows
from tests.samples import make_df

VECTOR_DDL = "vec_id long, vector array<long>"


def brute_force_knn(vectors: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    matches = []
    for query_id, query in queries:
        scores = [
            (-min(sum(map(int.__mul__, query, vector)), 2**63 - 1), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], start=1)
        matches += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return matches


def test_matches_are_exact_across_shards_and_blocks(spark):
    points = np.random.default_rng(0).integers(-3, 4, (400, 4)).tolist()
    edge_cases = [
        [],
        [5],
        [0, 0, 0, 0],
        [2**40 + 1, 0, 0, 0, 1],
        [2**40, 0, 0, 0, 1],
        [2**20 + 1],
    ]
    vectors = list(enumerate([*edge_cases, *points, *[[3, 3, 3, 3]] * 200]))
    queries = [*vectors[:6], *vectors[20::20]]
    vectors += vectors[-1:]
    invalid_rows = [(None, [9, 9, 9, 9]), (900, None), (901, [9, None])]
    actual = find_top_inner_products(
        make_df(spark, VECTOR_DDL, vectors + invalid_rows).selectExpr(
            "*", "0 AS shard", "0 AS score"
        ),
        make_df(spark, VECTOR_DDL, queries + queries[:1] + invalid_rows).toDF(
            "query_id", "vector"
        ),
        k=5,
        shard_rows=30,
        block_rows=20,
    )
    assert_rows(actual, brute_force_knn(vectors, queries, 5))


def test_handles_fewer_than_k_vectors_and_empty_inputs(spark):
    vectors = make_df(spark, VECTOR_DDL, [(0, [1]), (1, [-2])])
    queries = vectors.toDF("query_id", "vector")
    assert_rows(
        find_top_inner_products(vectors, queries, 10), [(0, 1, 1, -2), (1, 1, 0, -2)]
    )
    assert find_top_inner_products(vectors.limit(0), queries, 10).isEmpty()
    assert find_top_inner_products(vectors, queries.limit(0), 10).isEmpty()


def test_kd_tree_prunes_nodes_and_skips_all_given_unbeatable_score():
    points = np.random.default_rng(1).integers(-1000, 1000, (4096, 3))
    tree = KdTree(np.arange(len(points)), points, leaf_rows=16)
    query = np.array([[3, -1, 2]])

    def search(score_threshold: int) -> tuple[int, list[tuple]]:
        top_k = TopKMatches(
            np.array([-1]), np.array([score_threshold]), np.array([0]), 3
        )
        return tree.search(query, top_k), collect_rows(top_k.table())

    num_scored, matches = search(-(10**9))
    assert [score for _, _, score in matches] == sorted(points @ query[0])[:-4:-1]
    assert num_scored < len(points) / 20
    assert search(6000) == (0, [])


def test_only_finite_vectors_are_quantized(spark):
    cases = [
        ([0.5, -0.001], [512, -2]),
        *(([1.0, invalid], None) for invalid in (None, nan, -inf)),
    ]
    df = make_df(
        spark, "x array<float>", [*((vector,) for vector, _ in cases), (None,)]
    )
    expected = [*((quantized,) for _, quantized in cases), (None,)]
    assert_rows(df.select(quantize(F.col("x"), 1024)), expected)


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/sf0.1/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(NEAREST_EMBEDDINGS_SQL).fetchall()
    assert_rows(nearest_embeddings(spark, f"{data_dir}/sf0.1"), expected)
