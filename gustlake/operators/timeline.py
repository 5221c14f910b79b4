"""Process rows in time order without sending a turbine's full history to a single task."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustlake.functions.times import HOUR, to_micros, micros_between, time_slot

BUCKET_WIDTH = HOUR / 100


def time_bucket(time_col: str) -> Column:
    """Return the index of the time bucket (`slice`) within which a row is sorted locally."""
    return time_slot(time_col, BUCKET_WIDTH).alias("slice")


def with_preceding_max(
    df: DataFrame, output_col: str, value: Column, time_col: str
) -> DataFrame:
    """Add `output_col` with the maximum `value` over all of the turbine's preceding rows.

    `time_col` must be unique per turbine. The running maximum is computed within each time bucket
    and across the per-bucket maxima.
    """

    def preceding_max(
        value: Column | str, order_by: str, *partition_cols: str
    ) -> Column:
        window = Window.partitionBy("device_id", *partition_cols).orderBy(order_by)
        return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    bucketed = df.select("*", time_bucket(time_col))
    prior_buckets_max = (
        bucketed.groupBy("device_id", "slice")
        .agg(F.max(value).alias("_carried"))
        .withColumn("_carried", preceding_max("_carried", "slice"))
    )
    running_max = F.greatest("_carried", preceding_max(value, time_col, "slice"))
    joined = bucketed.join(prior_buckets_max, ["device_id", "slice"])
    return joined.select(*df.columns, running_max.alias(output_col))


def aggregate_intervals(
    df: DataFrame, time_col: str, max_gap: timedelta, *aggs: Column
) -> DataFrame:
    """Aggregate rows by turbine and time slot, including each slot's first and last timestamp.

    Slots are `max_gap` wide, so none can contain a longer gap. Regardless of its reporting rate, a
    turbine has at most one interval per slot, which is few enough to sort in one task.
    """
    bounds = F.min(time_col).alias("start_ts"), F.max(time_col).alias("end_ts")
    slot = time_slot(time_col, max_gap).alias("slot")
    return df.groupBy("device_id", slot).agg(*bounds, *aggs).drop("slot")


def merge_intervals(
    intervals: DataFrame, max_gap: timedelta, *aggs: Column
) -> DataFrame:
    """Merge and aggregate each turbine's intervals that overlap or are at most `max_gap` apart."""
    window = Window.partitionBy("device_id").orderBy("start_ts")
    prev_end = F.max("end_ts").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.withColumn(
            "after_gap", micros_between(prev_end, "start_ts") > to_micros(max_gap)
        )
        .withColumn("gaps_so_far", F.count_if("after_gap").over(window))
        .groupBy("device_id", "gaps_so_far")
        .agg(
            F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), *aggs
        )
        .drop("gaps_so_far")
    )
