"""Per-turbine production and health metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustlake.functions.times import HOUR, to_micros, micros_between, utc_day
from gustlake.operators.copies import READING_KEY
from gustlake.operators.sliding import Earliest, Total, with_window_aggregates
from gustlake.operators.timeline import time_bucket
from gustlake.storage.intermediate import materialize
from gustlake.telemetry import STATUSES, has_status, null_if_out_of_range, in_range

# Turbines report every ten minutes, so a reading is valid for at most that long.
MAX_READING_DURATION = timedelta(minutes=10)

WIND_BINS_PER_MPS = 2


def wind_bin() -> Column:
    """Return the index of the 0.5 m/s bin containing the wind speed."""
    return (
        F.floor(F.col("wind_speed_mps") * WIND_BINS_PER_MPS)
        .cast("int")
        .alias("wind_bin")
    )


def compute_daily_energy(
    readings: DataFrame, max_duration: timedelta = MAX_READING_DURATION
) -> DataFrame:
    """Compute energy and availability per turbine and UTC day.

    Availability is the fault-free fraction of reported time. A reading lasts until the next one,
    capped at `max_duration`, and its entire duration is attributed to the day of its timestamp.
    """
    power_readings = readings.select(
        *READING_KEY,
        has_status("FAULT").alias("fault"),
        null_if_out_of_range("power_output_kw").alias("kw"),
    )
    window_aggs = {"next_ts": Earliest(F.col("event_ts"), ahead=True)}
    duration = F.coalesce(
        micros_between("event_ts", "next_ts"), F.lit(to_micros(max_duration))
    )
    return (
        with_window_aggregates(power_readings, max_duration, window_aggs)
        .withColumn("duration", duration)
        .groupBy("device_id", utc_day("event_ts").alias("event_day"))
        .agg(
            F.count("*").alias("reading_count"),
            F.expr("sum(duration) / 1e6 AS covered_seconds"),
            F.expr("sum(IF(fault, duration, 0)) / 1e6 AS fault_seconds"),
            F.expr("sum(IF(fault, 0, duration)) / sum(duration) AS availability"),
            F.expr(f"sum(kw * duration) / {to_micros(HOUR)} AS energy_kwh"),
        )
    )


def fault_episodes(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive FAULT readings, each with its prior status and recovery time.

    Readings with an unknown status are skipped, and reporting gaps do not end a run. Runs are first
    detected within time buckets. Only boundary runs, at most two per bucket, are then sorted per
    turbine; the `alone` column puts each interior run in its own window partition.
    """
    is_interior = F.isnotnull("prior_status") & F.isnotnull("recovered_ts")
    run_window = Window.partitionBy("device_id", "alone").orderBy("start_ts")
    boundary_fills = {
        "prior_status": F.coalesce(
            "prior_status", F.lag("last_status").over(run_window)
        ),
        "recovered_ts": F.coalesce("recovered_ts", F.lead("start_ts").over(run_window)),
    }
    starts_episode = ~F.col("prior_status").eqNullSafe("FAULT")
    return (
        _compute_status_runs(readings)
        .filter(F.col("fault") | ~is_interior)
        .withColumn("alone", F.when(is_interior, F.col("start_ts")))
        .withColumns(boundary_fills)
        .filter("fault")
        .withColumn("episode", F.count_if(starts_episode).over(run_window))
        .groupBy("device_id", "alone", "episode")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("reading_count").alias("reading_count"),
            F.min_by("prior_status", "start_ts").alias("prior_status"),
            F.max_by("recovered_ts", "start_ts").alias("recovered_ts"),
        )
        .drop("alone", "episode")
    )


def compute_power_curves(readings: DataFrame) -> DataFrame:
    """Compute power statistics per turbine and wind bin from OK readings, with the fleet mean."""
    is_valid = (
        has_status("OK") & in_range("wind_speed_mps") & in_range("power_output_kw")
    )
    curves = materialize(
        readings.filter(is_valid)
        .groupBy("device_id", wind_bin())
        .agg(
            F.count("*").alias("reading_count"),
            F.avg("power_output_kw").alias("mean_power_kw"),
            F.min("power_output_kw").alias("min_power_kw"),
            F.max("power_output_kw").alias("max_power_kw"),
        )
    )
    fleet_means = curves.groupBy("wind_bin").agg(
        F.expr(
            "sum(mean_power_kw * reading_count) / sum(reading_count) AS fleet_mean_power_kw"
        )
    )
    # Safe to broadcast: wind speeds from 0 to 25 m/s produce at most 51 bins.
    joined = curves.join(F.broadcast(fleet_means), "wind_bin")
    return joined.select(*curves.columns, "fleet_mean_power_kw")


def temperature_spikes(
    readings: DataFrame,
    threshold_c: int = 10,
    lookback: timedelta = HOUR,
    min_readings: int = 3,
) -> DataFrame:
    """Find readings more than `threshold_c` above the turbine's mean over the preceding `lookback`.

    Temperatures are converted to integer tenths of a degree so that the comparison is exact.
    """
    temp_tenths = F.expr("bigint(CAST(nacelle_temp_c AS decimal(4, 1)) * 10) AS tenths")
    valid_readings = readings.filter(in_range("nacelle_temp_c")).select(
        *READING_KEY, temp_tenths
    )
    window_aggs = {
        "baseline_count": Total(F.lit(1)),
        "baseline_sum": Total(F.col("tenths")),
    }
    return (
        with_window_aggregates(valid_readings, lookback, window_aggs)
        .filter(F.col("baseline_count") >= min_readings)
        .filter(
            (F.col("tenths") - threshold_c * 10) * F.col("baseline_count")
            > F.col("baseline_sum")
        )
        .selectExpr(
            *READING_KEY,
            "tenths / 10 AS nacelle_temp_c",
            "baseline_count",
            "baseline_sum / (baseline_count * 10) AS baseline_mean_c",
        )
    )


def _compute_status_runs(readings: DataFrame) -> DataFrame:
    """Group consecutive readings into fault and non-fault runs per turbine and time bucket.

    `prior_status` is null for a bucket's first run, and `recovered_ts` is null for its last.
    """
    bucket_window = Window.partitionBy("device_id", "slice").orderBy("event_ts")
    transition_count = F.count_if(F.col("fault") != (F.col("prior_status") == "FAULT"))
    return (
        readings.filter(has_status(*STATUSES))
        .select(*READING_KEY, "status", time_bucket("event_ts"))
        .withColumns(
            {
                "fault": has_status("FAULT"),
                "prior_status": F.lag("status").over(bucket_window),
                "next_ts": F.lead("event_ts").over(bucket_window),
            }
        )
        .withColumn("run", transition_count.over(bucket_window))
        .groupBy("device_id", "slice", "run", "fault")
        .agg(
            F.min("event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
            F.count("*").alias("reading_count"),
            F.min_by("prior_status", "event_ts").alias("prior_status"),
            F.max_by("status", "event_ts").alias("last_status"),
            F.max_by("next_ts", "event_ts").alias("recovered_ts"),
        )
    )
