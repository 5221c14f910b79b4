"""Approximate aggregates using mergeable sketches whose size does not grow with the row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.functions.times import utc_day
from gustlake.telemetry import (
    ENQUEUED_TS,
    MEASURES,
    null_if_not_finite,
    is_reading,
    with_event_timestamp,
)

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
HLL_PRECISION = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 1000


def distinct_readings(messages: DataFrame) -> DataFrame:
    """Count messages and estimate distinct turbines and readings per UTC enqueue day and overall.

    The overall row, labeled 'all', merges the daily sketches, so the log is scanned only once.
    """
    reading_hash = F.when(is_reading(), F.xxhash64("device_id", "event_ts"))
    # Hash the id because sketches ignore empty strings, which are valid ids here.
    device_hash = F.when(F.isnotnull("device_id"), F.xxhash64("device_id"))
    daily_sketches = (
        with_event_timestamp(messages)
        .groupBy(utc_day(ENQUEUED_TS).alias("day"))
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg(device_hash, HLL_PRECISION).alias("devices"),
            F.hll_sketch_agg(reading_hash, HLL_PRECISION).alias("readings"),
        )
    )
    agg_exprs = [
        F.expr("coalesce(sum(messages), 0) AS message_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(devices)) AS approx_devices"),
        F.expr("hll_sketch_estimate(hll_union_agg(readings)) AS approx_readings"),
    ]
    per_day = daily_sketches.groupBy(
        F.col("day").cast("string").alias("day_label")
    ).agg(*agg_exprs)
    return per_day.unionByName(
        daily_sketches.agg(F.lit("all").alias("day_label"), *agg_exprs)
    )


def estimate_measure_quantiles(df: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of finite values per turbine and measure."""
    summaries = [
        F.struct(
            F.lit(measure).alias("measure_name"),
            F.count(measure).alias("value_count"),
            F.percentile_approx(measure, [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
        for measure in MEASURES
    ]
    return (
        df.filter(F.isnotnull("device_id"))
        .select(
            "device_id",
            *[null_if_not_finite(measure).alias(measure) for measure in MEASURES],
        )
        .groupBy("device_id")
        .agg(F.array(*summaries).alias("summaries"))
        .select("device_id", F.inline("summaries"))
        .filter("value_count > 0")
        .selectExpr("* EXCEPT (at)", "at[0] AS p05", "at[1] AS p50", "at[2] AS p95")
    )
