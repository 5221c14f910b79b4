"""Exact top-k maximum inner product search, with one KD-tree per shard of vectors.

Shards are searched in batches of increasing size. Each query's current k-th best match is the
cutoff for the next batch, where it prunes bounding boxes and keeps worse matches out of the shuffle.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustlake.llm.workspace import open_workspace
from gustlake.session import create_report_df
from gustlake.storage.intermediate import materialize

# Each task holds one shard of vectors and one block of queries.
SHARD_ROWS = 16_384
BLOCK_ROWS = 8_192
LEAF_ROWS = 128

_WAVE_GROWTH_FACTOR = 16
_MATCHES_SCHEMA = "query_id long, vec_id long, score long"
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def quantize(embedding: Column, scale: int) -> Column:
    """Return `floor(scale * x)` for each component, or null if any is null or non-finite."""
    values = embedding.cast("array<double>")
    is_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    return F.when(is_finite, F.transform(values, lambda value: F.floor(value * scale)))


def find_top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `query_id`, one-based `rank`, `vec_id` and `score` for each query's top `k` matches.

    `vectors` has `vec_id`, `queries` has `query_id`, and both have an integer array `vector`. A
    query never matches its own id, and ties go to the lower id. Scores are exact, and are clamped
    to the range of a long.

    Rows with a null id, vector or component are skipped. Shorter vectors are zero-padded.
    Duplicate vectors match separately; queries are deduplicated by id, keeping the minimum vector.
    The result is empty if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"At least one match must be asked for: {k}")
    spark = vectors.sparkSession

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k)

    with open_workspace(spark) as workspace:
        vectors = _filter_valid_vectors(vectors, "vec_id").withColumn(
            "place", F.monotonically_increasing_id()
        )
        vectors, vector_count = workspace.keep_with_total(vectors, F.lit(1))
        min_vector = F.min("vector").alias("query")
        queries = (
            _filter_valid_vectors(queries, "query_id")
            .groupBy("query_id")
            .agg(min_vector)
        )
        queries, query_count = workspace.keep_with_total(queries, F.lit(1))
        num_shards = math.ceil(vector_count / shard_rows)
        num_blocks = math.ceil(query_count / block_rows)
        vectors = vectors.withColumn(
            "shard", _hash_partition_id("place", num_shards)
        ).drop("place")
        queries = queries.withColumn(
            "block", _hash_partition_id("query_id", num_blocks)
        )

        top_k = _rank_top_k(create_report_df(spark, [], _MATCHES_SCHEMA), k)
        next_shard = 0
        while num_blocks and next_shard < num_shards:
            shard_batch = range(
                next_shard, min(max(next_shard * _WAVE_GROWTH_FACTOR, 1), num_shards)
            )
            batch_vectors = vectors.filter(
                F.col("shard").between(shard_batch[0], shard_batch[-1])
            )
            batch_vectors = batch_vectors.withColumn(
                "block", _explode_range(range(num_blocks))
            ).groupBy("shard", "block")
            batch_queries = queries.join(
                top_k.filter(F.col("rank") == k).drop("rank"), "query_id", "left"
            )
            batch_queries = batch_queries.withColumn(
                "shard", _explode_range(shard_batch)
            ).groupBy("shard", "block")
            matches = batch_vectors.cogroup(batch_queries).applyInArrow(
                search, _MATCHES_SCHEMA
            )
            top_k = _rank_top_k(matches.unionByName(top_k.drop("rank")), k)
            next_shard = shard_batch.stop
            top_k = (
                workspace.keep(top_k) if next_shard < num_shards else materialize(top_k)
            )
        return top_k


@dataclass(frozen=True)
class Node:
    """A KD-tree node with its rows and their tight bounding box (upper corner, then lower)."""

    corners: np.ndarray
    lowest_id: int
    rows: np.ndarray
    children: tuple[Node, ...]


class KdTree:
    """A KD-tree split at the median of the widest dimension, with up to `leaf_rows` points per leaf."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self._ids = ids
        self._points = points
        self._leaf_rows = leaf_rows
        self._root = self._build(np.arange(len(ids)))

    def search(self, queries: np.ndarray, top_k: TopKMatches) -> int:
        """Update `top_k` in place and return the number of points scored across all queries.

        Queries traverse the tree together, so each leaf takes one matrix product. The node with the
        highest upper bound is visited first, and only for queries whose k-th match it could beat.
        """
        # Within a box, positive components score highest at the upper corner, negative at the lower.
        signed_parts = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        tiebreaker = count()
        all_indices = np.arange(len(queries))
        heap = [
            (
                0,
                next(tiebreaker),
                self._root,
                all_indices,
                np.full(len(queries), _HIGHEST),
            )
        ]
        scored_count = 0
        while heap:
            _, _, node, active, bounds = heapq.heappop(heap)
            active = active[
                top_k.would_accept(active, bounds[:, None], node.lowest_id)[:, 0]
            ]
            if not len(active):
                continue
            if node.children:
                corners = np.stack([child.corners for child in node.children])
                for child, bounds in zip(
                    node.children,
                    _compute_inner_products(corners, signed_parts[active]),
                ):
                    heapq.heappush(
                        heap,
                        (-int(bounds.max()), next(tiebreaker), child, active, bounds),
                    )
            else:
                scores = _compute_inner_products(
                    queries[active], self._points[node.rows]
                )
                top_k.offer(active, scores, self._ids[node.rows])
                scored_count += scores.size
        return scored_count

    def _build(self, rows: np.ndarray) -> Node:
        points = self._points[rows]
        upper = points.max(axis=0)
        lower = points.min(axis=0)
        halves = []
        if len(rows) > self._leaf_rows:
            split_dim = np.argmax(upper.astype(float) - lower)
            halves = np.array_split(
                rows[np.lexsort([self._ids[rows], points[:, split_dim]])], 2
            )
        children = tuple(map(self._build, halves))
        return Node(
            np.concatenate([upper, lower]), self._ids[rows].min(), rows, children
        )


class TopKMatches:
    """Sorted top-k matches per query. All k slots are initialized to the query's cutoff match."""

    def __init__(
        self, query_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
    ):
        self._query_ids = query_ids
        self._scores = np.repeat(scores[:, None], k, axis=1)
        self._ids = np.repeat(ids[:, None], k, axis=1)
        self._is_found = np.zeros(self._ids.shape, bool)

    def would_accept(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_score = self._scores[query_indices, -1:]
        kth_id = self._ids[query_indices, -1:]
        return (scores > kth_score) | (scores == kth_score) & (ids < kth_id)

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates into the top k. `scores` has one row per query and one column per id."""
        accepted = self.would_accept(query_indices, scores, ids) & (
            ids != self._query_ids[query_indices, None]
        )
        rows, columns = accepted.nonzero()
        changed = query_indices[accepted.any(axis=1)]
        k = self._ids.shape[1]
        all_query_indices = np.append(np.repeat(changed, k), query_indices[rows])
        all_scores = np.append(self._scores[changed], scores[rows, columns])
        all_ids = np.append(self._ids[changed], ids[columns])
        is_found = np.append(self._is_found[changed], np.ones(len(rows), bool))
        order = np.lexsort([all_ids, ~all_scores, all_query_indices])
        top_indices = order[
            np.searchsorted(all_query_indices[order], changed)[:, None] + np.arange(k)
        ]
        self._scores[changed], self._ids[changed] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )
        self._is_found[changed] = is_found[top_indices]

    def table(self) -> pa.Table:
        query_ids = self._query_ids[self._is_found.nonzero()[0]]
        columns = [query_ids, self._ids[self._is_found], self._scores[self._is_found]]
        return pa.table(columns, ["query_id", "vec_id", "score"])


def _search_shard(shard: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    cutoffs = query_block["score"].fill_null(_LOWEST), query_block["vec_id"].fill_null(
        _HIGHEST
    )
    top_k = TopKMatches(
        query_block["query_id"].to_numpy(),
        *(column.to_numpy() for column in cutoffs),
        k,
    )
    if len(shard) and len(query_block):
        points, queries = _to_matrices(shard["vector"], query_block["query"])
        KdTree(shard["vec_id"].to_numpy(), points).search(queries, top_k)
    return top_k.table()


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert list columns to matrices, zero-padded to the same width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(row_lengths.max() for row_lengths in lengths))
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
    return matrices


def _compute_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact row inner products, using doubles if sums stay below 2^53, else big integers."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    if np.abs(left_float).max() * np.abs(right_float).max() * left.shape[1] < 1 << 53:
        return (left_float @ right_float.T).astype(np.int64)
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(_LOWEST, _HIGHEST)
        .astype(np.int64)
    )


def _filter_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    typed_df = df.select(
        F.col(id_col).cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.filter(F.col(id_col).isNotNull() & F.forall("vector", F.isnotnull))


def _hash_partition_id(column: str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(max(num_partitions, 1))).cast("int")


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.select(
        "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)
