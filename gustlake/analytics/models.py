"""Models trained on turbine readings without downsampling.

Training data is materialized once in the shared folder and reused for fitting and prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gustlake.analytics.fleet import wind_bin
from gustlake.functions.times import HOUR
from gustlake.operators.copies import READING_KEY
from gustlake.operators.sliding import Total, with_window_aggregates
from gustlake.session import create_report_df
from gustlake.storage.intermediate import materialize
from gustlake.telemetry import (
    MEASURE_RANGES,
    MEASURES,
    has_status,
    null_if_out_of_range,
    in_range,
    with_event_timestamp,
)

SEED = 7

# The power curve is tabulated every 0.05 m/s.
CURVE_STEPS_PER_MPS = 20

# Prior weights (pseudo-counts) for smoothing a group's fault rate toward its parent group's rate.
STATUS_PRIOR_WEIGHT = 20
CASE_PRIOR_WEIGHT = 2000

TEMPERATURE_BAND_C = 10


def cluster_operating_regimes(readings: DataFrame, num_regimes: int = 5) -> DataFrame:
    """Run k-means on readings whose measures are all in range, scaling each measure by its range."""
    scaled_measures = [
        F.col(name) / (high - low) for name, (low, high) in MEASURE_RANGES.items()
    ]
    measures = [null_if_out_of_range(name).alias(name) for name in MEASURES]
    valid_readings = readings.select(*READING_KEY, *measures).dropna()
    features = array_to_vector(F.array(*scaled_measures))
    points = materialize(valid_readings).withColumn("features", features)
    if points.isEmpty():
        return points.select(*READING_KEY, F.lit(0).alias("regime"))
    # The default solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(k=num_regimes, seed=SEED, maxIter=100, tol=1e-3, solver="row")
    model = k_means.setPredictionCol("regime").fit(points)
    return model.transform(points).select(*READING_KEY, "regime")


def predict_expected_power(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict a healthy turbine's power from wind speed for readings at or after `cutoff`.

    The power curve interpolates the median wind speed and power per wind bin of earlier OK
    readings. It is fitted fleet-wide, so a consistently underperforming turbine is not its own
    baseline.
    """
    is_valid = in_range("wind_speed_mps") & in_range("power_output_kw")
    required_cols = *READING_KEY, "wind_speed_mps", "power_output_kw", "status"
    valid_readings = materialize(readings.filter(is_valid).select(*required_cols))
    # Safe to collect: wind speeds from 0 to 25 m/s produce at most 51 bins.
    knots = sorted(
        valid_readings.filter(has_status("OK") & (F.col("event_ts") < cutoff))
        .groupBy(wind_bin())
        .agg(
            *[
                F.percentile_approx(name, 0.5)
                for name in ("wind_speed_mps", "power_output_kw")
            ]
        )
        .collect()
    )
    _, wind_speeds, powers = zip(*knots or [(0, 0.0, 0.0)])
    steps = np.arange(MEASURE_RANGES["wind_speed_mps"][1] * CURVE_STEPS_PER_MPS + 1)
    curve = F.lit(np.interp(steps / CURVE_STEPS_PER_MPS, wind_speeds, powers))
    expected = F.get(
        curve, F.rint(F.col("wind_speed_mps") * CURVE_STEPS_PER_MPS).cast("int")
    )
    return valid_readings.filter(F.col("event_ts") >= cutoff).withColumn(
        "expected_power_kw", expected
    )


def fault_risk(
    readings: DataFrame, cutoff: datetime, horizon: timedelta = HOUR
) -> DataFrame:
    """Predict fault probability within `horizon` for OK and WARN readings at or after `cutoff`.

    The probability is the historical fault rate of the reading's segment, defined by status,
    temperature band and whether the turbine had a recent fault. Sparse segments are smoothed toward
    the rate for their status. Training data ends one `horizon` before `cutoff` to prevent label
    leakage from the scoring period.
    """
    examples = materialize(_build_fault_examples(readings, horizon))
    segment_cols = ["status", "temperature_band", "after_fault"]
    is_training = F.col("event_ts") < cutoff - horizon
    # Safe to collect: two statuses, nine bands and a boolean flag produce at most 36 segments.
    segment_counts = examples.groupBy(*segment_cols).agg(
        F.count_if(is_training).alias("seen"),
        F.count_if(is_training & F.col("fault_follows")).alias("faults"),
    )
    rates = create_report_df(
        examples.sparkSession,
        _smooth_fault_rates(segment_counts.collect()),
        "status string, temperature_band bigint, after_fault boolean, fault_risk double",
    )
    return (
        examples.filter(F.col("event_ts") >= cutoff)
        .join(F.broadcast(rates), segment_cols)
        .select(*READING_KEY, "fault_follows", "fault_risk")
    )


def estimate_wind_speed(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate the wind speed for each row with a valid timestamp, rotor speed and power.

    A regression tree is trained on rows before `cutoff`, using status and the other sensors as
    features.
    """
    missing_temp_sentinel = F.lit(MEASURE_RANGES["nacelle_temp_c"][0] - 1)
    feature_array = F.array(
        "rotor_rpm",
        "power_output_kw",
        F.coalesce(null_if_out_of_range("nacelle_temp_c"), missing_temp_sentinel),
        has_status("OK", "WARN").cast("double"),
    )
    examples = materialize(
        with_event_timestamp(
            df.filter(in_range("rotor_rpm") & in_range("power_output_kw"))
        )
        .filter(F.isnotnull("event_ts"))
        .select(
            *READING_KEY,
            null_if_out_of_range("wind_speed_mps").alias("measured_wind_mps"),
            feature_array.alias("sensors"),
        )
    ).withColumn("features", array_to_vector(F.col("sensors")))
    training = examples.filter(
        F.isnotnull("measured_wind_mps") & (F.col("event_ts") < cutoff)
    )
    if training.isEmpty():
        range_midpoint = sum(MEASURE_RANGES["wind_speed_mps"]) / 2
        predictions = examples.withColumn("prediction", F.lit(range_midpoint))
    else:
        tree = DecisionTreeRegressor(
            labelCol="measured_wind_mps",
            maxDepth=7,
            maxBins=128,
            minInstancesPerNode=4,
            seed=SEED,
        )
        predictions = tree.fit(training).transform(examples)
    estimate = F.col("prediction").alias("estimated_wind_mps")
    return predictions.select(*READING_KEY, "measured_wind_mps", estimate)


def _build_fault_examples(readings: DataFrame, horizon: timedelta) -> DataFrame:
    min_temp_c = MEASURE_RANGES["nacelle_temp_c"][0]
    band = F.floor(
        (null_if_out_of_range("nacelle_temp_c") - min_temp_c) / TEMPERATURE_BAND_C
    )
    features = readings.select(
        *READING_KEY, "status", F.coalesce(band, F.lit(-1)).alias("temperature_band")
    )
    is_fault = has_status("FAULT").cast("int")
    window_aggs = {
        "faults_before": Total(is_fault),
        "faults_after": Total(is_fault, ahead=True),
    }
    flag_exprs = "faults_before > 0 AS after_fault", "faults_after > 0 AS fault_follows"
    fault_counts = with_window_aggregates(features, horizon, window_aggs)
    return fault_counts.filter(has_status("OK", "WARN")).selectExpr(
        *features.columns, *flag_exprs
    )


def _smooth_fault_rates(segments: list[Row]) -> Iterator[tuple]:
    """Yield each segment's fault rate, smoothed toward the rate for its status.

    Each status rate is in turn smoothed toward the overall rate.
    """

    def compute_smoothed_rate(
        rows: list[Row], prior: float, prior_weight: float
    ) -> float:
        fault_count = sum(row.faults for row in rows)
        example_count = sum(row.seen for row in rows)
        return (fault_count + prior * prior_weight) / (example_count + prior_weight)

    overall_rate = compute_smoothed_rate(segments, 0.5, 1)
    for segment in segments:
        status_segments = [
            other for other in segments if other.status == segment.status
        ]
        status_rate = compute_smoothed_rate(
            status_segments, overall_rate, STATUS_PRIOR_WEIGHT
        )
        yield *segment[:3], compute_smoothed_rate(
            [segment], status_rate, CASE_PRIOR_WEIGHT
        )
