"""Resample irregular readings onto a common time grid so that turbines can be compared."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustlake.functions.times import to_micros, time_slot
from gustlake.telemetry import MEASURES, null_if_out_of_range

STEP = timedelta(minutes=10)
MAX_INTERPOLATION_GAP = timedelta(minutes=60)

# Each window partition sorts at most this many steps of one sensor, plus the lookahead overlap.
_STEPS_PER_SLICE = 1024


def resample_readings(
    readings: DataFrame,
    step: timedelta = STEP,
    max_gap: timedelta = MAX_INTERPOLATION_GAP,
) -> DataFrame:
    """Resample each turbine's measures at multiples of `step` (`grid_ts`), omitting all-null rows.

    Each measure is linearly interpolated between the nearest in-range values before and after the
    grid point, if they are at most `max_gap` apart. Outages are not filled, and nothing is
    extrapolated. Only the first and last value of each step are needed, so bursts of readings are
    pre-aggregated before the shuffle.
    """
    step_micros = to_micros(step)
    lookahead_steps = max_gap // step + 1
    measures = [null_if_out_of_range(measure).alias(measure) for measure in MEASURES]
    step_endpoints = (
        readings.unpivot(["device_id", "event_ts"], measures, "measure", "value")
        .dropna()
        .withColumn("at", F.unix_micros("event_ts"))
        .groupBy("device_id", "measure", time_slot("event_ts", step).alias("step"))
        .agg(
            F.min("at").alias("first_at"),
            F.min_by("value", "at").alias("first_value"),
            F.max("at").alias("last_at"),
            F.max_by("value", "at").alias("last_value"),
        )
    )
    primary_bucket = F.floor(F.col("step") / _STEPS_PER_SLICE)
    buckets = F.sequence(
        F.floor((F.col("step") - lookahead_steps) / _STEPS_PER_SLICE), primary_bucket
    )
    bucket_window = Window.partitionBy("device_id", "measure", "slice").orderBy("step")
    next_step = F.lead(F.struct("step", "first_at", "first_value")).over(bucket_window)

    # Each step emits its starting grid point if a reading falls exactly on it, plus the grid
    # points between its last reading and the next one.
    last_grid_index = (
        f"IF(next.first_at - last_at <= {to_micros(max_gap)}, next.step, step)"
    )
    fraction = "(at - last_at) / (next.first_at - last_at)"
    interpolated = f"last_value + (next.first_value - last_value) * {fraction}"
    value = F.expr(f"IF(at = first_at, first_value, {interpolated})")
    return (
        step_endpoints.withColumn("slice", F.explode(buckets))
        .withColumn("next", next_step)
        .filter(F.col("slice") == primary_bucket)
        .withColumn("at", F.expr(f"explode(sequence(step, {last_grid_index}))"))
        .withColumn("at", F.col("at") * step_micros)
        .filter("at = first_at OR at > last_at AND at < next.first_at")
        .groupBy("device_id", F.timestamp_micros("at").alias("grid_ts"))
        .agg(
            *[
                F.max(F.when(F.col("measure") == name, value)).alias(name)
                for name in MEASURES
            ]
        )
    )
