"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustlake.functions.evaluation import let
from gustlake.llm.numbering import number_rows

_ROUNDS = 8


class FeistelPermutation:
    """A keyed permutation of the integers in `[0, size)`, implemented as column expressions.

    The network permutes a nearly square grid that can be slightly larger than `size`. Out-of-range
    results are permuted again until they are back in range (cycle walking). A walk never revisits
    an out-of-range value, so their count bounds its length. About one in sqrt(size) inputs needs one.
    """

    def __init__(self, size: int, seed: int = 0):
        self._size = max(size, 1)
        self._seed = F.lit(seed).cast("long")
        self._height = math.isqrt(self._size - 1) + 1
        self._width = -(-self._size // self._height)

    def forward(self, row_number: Column) -> Column:
        """Return the permuted position of a row number."""
        return self._walk(row_number, range(_ROUNDS), self._round)

    def backward(self, position: Column) -> Column:
        """Return the row number at a permuted position, so a reader can resume without an index."""
        return self._walk(position, range(_ROUNDS)[::-1], self._undo_round)

    def _round(self, value: Column, round_index: Column) -> Column:
        left = _integer_divide(value, self._width)
        right = value % self._width
        return (
            right * self._height
            + (left + self._shift(right, round_index)) % self._height
        )

    def _undo_round(self, value: Column, round_index: Column) -> Column:
        right = _integer_divide(value, self._height)
        return (
            F.pmod(value - self._shift(right, round_index), F.lit(self._height))
            * self._width
            + right
        )

    def _shift(self, right: Column, round_index: Column) -> Column:
        return F.pmod(F.xxhash64(self._seed, round_index, right), F.lit(self._height))

    def _walk(
        self, start: Column, rounds: range, round_fn: Callable[[Column, Column], Column]
    ) -> Column:
        max_steps = self._height * self._width - self._size

        def permute(value: Column) -> Column:
            return F.aggregate(F.lit(list(rounds)), value, round_fn)

        def permute_if_out_of_range(value: Column, _: Column) -> Column:
            return F.when(value < self._size, value).otherwise(permute(value))

        def cycle_walk(value: Column) -> Column:
            result = F.aggregate(
                F.array_repeat(value, max_steps), value, permute_if_out_of_range
            )
            return F.when(value < self._size, value).otherwise(result)

        return let(permute(start.cast("long")), cycle_walk)


def assign_shards(
    df: DataFrame, num_shards: int, order: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add `row_number`, `shard` and `slot`, the zero-based, gapless position within the shard.

    Rows are numbered by `order` and assigned round-robin by their permuted row number, which is
    `slot * num_shards + shard`. Shard sizes therefore differ by at most one row, and the result
    depends only on the seed and the data, not on partitioning.

    Every row gets a unique position regardless of its text, and empty input returns no rows. Null
    keys sort first. Rows that tie on `order`, such as duplicates, are numbered in arbitrary order.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard: {num_shards}")
    numbered, row_count = number_rows(df, order, "row_number")
    position = FeistelPermutation(row_count, seed).forward(F.col("row_number"))
    position_col = F.col("shard")
    return numbered.withColumn("shard", position).withColumns(
        {
            "shard": (position_col % num_shards).cast("int"),
            "slot": _integer_divide(position_col, num_shards),
        }
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Files sorted by name are in slot order.

    The number of tasks that write a shard scales with its size.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
