"""Compute each sensor's normal operating limits by iterative sigma clipping.

Each pass computes the mean and sample standard deviation of the remaining values and permanently
drops those more than three standard deviations from the mean. Iteration stops when a pass drops
nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.storage.intermediate import broadcast_if_small
from gustlake.telemetry import MEASURES, null_if_not_finite

CLIP_STDDEVS = 3
MAX_PASSES = 10

# Prevents floating-point error from clipping the values of a constant sensor.
TOLERANCE = 1e-6

_SENSOR_KEY = ["device_id", "measure_name"]


def compute_sensor_limits(df: DataFrame) -> DataFrame:
    """Compute limits for each turbine and measure with at least two finite values.

    Retained values are tracked by a lower and upper bound, so a sensor's history is never
    collected. Each pass is a single aggregation over only the sensors that have not converged.
    """
    values = (
        df.select(
            "device_id",
            *[null_if_not_finite(measure).alias(measure) for measure in MEASURES],
        )
        .unpivot("device_id", MEASURES, "measure_name", "value")
        .dropna()
    )
    values_with_bounds = values.selectExpr(
        "*", "double('-inf') AS low", "double('inf') AS high"
    )
    final_stats = []
    for iteration in range(MAX_PASSES + 1):
        stats = broadcast_if_small(_compute_clipped_stats(values_with_bounds))
        needs_clipping = F.expr("lowest < low OR highest > high") & F.lit(
            iteration < MAX_PASSES
        )
        final_stats.append(
            stats.filter(~needs_clipping).withColumn("clip_rounds", F.lit(iteration))
        )
        if stats.filter(needs_clipping).isEmpty():
            break
        values_with_bounds = values.join(
            stats.filter(needs_clipping).select(*_SENSOR_KEY, "low", "high"),
            _SENSOR_KEY,
        )
    return (
        reduce(DataFrame.union, final_stats)
        .filter("total >= 2")
        .selectExpr(
            *_SENSOR_KEY,
            "clip_rounds",
            "kept AS kept_count",
            "total - kept AS dropped_count",
            f"mean - {CLIP_STDDEVS} * deviation AS lower_limit",
            f"mean + {CLIP_STDDEVS} * deviation AS upper_limit",
        )
    )


def _compute_clipped_stats(values_with_bounds: DataFrame) -> DataFrame:
    """Compute per-sensor statistics within [`low`, `high`] and tighten the bounds for the next pass.

    Values near the maximum double can overflow the standard deviation, in which case the sensor's
    bounds are left unchanged.
    """
    margin = F.col("deviation") * CLIP_STDDEVS + TOLERANCE
    tightened_bounds = {
        "low": F.greatest("low", F.nanvl(F.col("mean") - margin, "low")),
        "high": F.least("high", F.nanvl(F.col("mean") + margin, "high")),
    }
    return (
        values_with_bounds.withColumn(
            "value", F.expr("IF(value BETWEEN low AND high, value, NULL)")
        )
        .groupBy(*_SENSOR_KEY, "low", "high")
        .agg(
            F.count("*").alias("total"),
            F.count("value").alias("kept"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            F.expr("least(greatest(avg(value), min(value)), max(value)) AS mean"),
            F.stddev_samp("value").alias("deviation"),
        )
        .withColumns(tightened_bounds)
    )
