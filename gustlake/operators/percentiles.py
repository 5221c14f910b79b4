"""Compute exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gustlake.storage.intermediate import broadcast_if_small, materialize

# Radix selection finds a 64-bit value in three steps, each resolving this many more bits.
_BITS_PER_STEP = 21
_SHIFTS = (42, 21, 0)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percents: Sequence[int]
) -> DataFrame:
    """Return a bigint column's `value` at rank ceil(percent * n / 100) per group and `percent`.

    Nulls are ignored, keys must not be null, and `value_count` is n. Spark's built-in exact
    percentile collects each group in one task. This uses radix selection instead: values are
    bucketed by their leading bits, and each step keeps only the bucket containing the target rank,
    so no window partition or join key exceeds 2**22 rows.
    """
    values = materialize(df.filter(F.isnotnull(column)).select(*keys, column))
    target_buckets = None
    bucket_size = F.count("*").alias("size")
    for shift in _SHIFTS:
        bucket = F.shiftright(column, shift).alias("cell")
        if target_buckets is None:
            histogram = values.groupBy(*keys, bucket).agg(bucket_size)
            window = Window.partitionBy(*keys)
            candidates = (
                _with_cumulative_counts(histogram, window)
                .withColumn("value_count", F.sum("size").over(window))
                .withColumn("percent", F.explode(F.lit(list(percents))))
                .withColumn("rank", F.expr("(percent * value_count + 99) DIV 100"))
            )
        else:
            with_prefix = values.withColumn(
                "value", F.shiftright(column, shift + _BITS_PER_STEP)
            )
            matched = with_prefix.join(
                broadcast_if_small(target_buckets), [*keys, "value"]
            )
            histogram = matched.groupBy(*target_buckets.columns, bucket).agg(
                bucket_size
            )
            window = Window.partitionBy(*keys, "value", "percent")
            candidates = _with_cumulative_counts(histogram, window)
        target_buckets = candidates.filter(
            "below < rank AND rank <= below + size"
        ).selectExpr(
            *keys, "percent", "value_count", "cell AS value", "rank - below AS rank"
        )
    return target_buckets.drop("rank")


def _with_cumulative_counts(histogram: DataFrame, window: WindowSpec) -> DataFrame:
    return histogram.withColumn(
        "below", F.sum("size").over(window.orderBy("cell")) - F.col("size")
    )
