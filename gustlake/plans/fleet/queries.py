"""Fleet metrics and models from the bronze tables. Deduplication keeps a reading's first record."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gustlake.analytics import fleet, models
from gustlake.analytics.estimates import estimate_measure_quantiles
from gustlake.analytics.grid import resample_readings
from gustlake.analytics.limits import compute_sensor_limits
from gustlake.operators.copies import union_sources, deduplicate_readings
from gustlake.sources.datasets import read_source

SCORING_CUTOFF = datetime(2026, 3, 6, tzinfo=UTC)
WIND_TRAINING_CUTOFF = datetime(2026, 3, 4, tzinfo=UTC)


def daily_energy_availability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily energy and availability (fault-free share of reported time) per turbine."""
    return fleet.compute_daily_energy(_readings(spark, sf_dir))


def fault_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find episodes of consecutive FAULT readings, with the preceding state and recovery time."""
    return fleet.fault_episodes(_readings(spark, sf_dir))


def power_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each turbine's measured power curve with the fleet-wide curve."""
    return fleet.compute_power_curves(_readings(spark, sf_dir))


def temperature_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect nacelle temperatures over ten degrees above the turbine's previous-hour baseline."""
    return fleet.temperature_spikes(_readings(spark, sf_dir))


def ten_minute_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample each turbine's readings to 10-minute intervals, filling gaps of up to an hour."""
    return resample_readings(_readings(spark, sf_dir))


def approx_measure_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles for each sensor over all rows of both bronze tables."""
    messages_df = read_source(spark, sf_dir, "hub_bronze")
    return estimate_measure_quantiles(
        union_sources(messages_df, read_source(spark, sf_dir, "file_bronze"))
    )


def sensor_limits_clipping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each sensor's normal limits from all its stored values, excluding outliers."""
    return compute_sensor_limits(read_source(spark, sf_dir, "hub_bronze"))


def operating_regimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster complete readings into five operating regimes, such as calm or full load."""
    return models.cluster_operating_regimes(_readings(spark, sf_dir))


def expected_power_model(
    spark: SparkSession, sf_dir: str, cutoff: datetime = SCORING_CUTOFF
) -> DataFrame:
    """Predict healthy-turbine power for readings from `cutoff` onward to identify lost output."""
    return models.predict_expected_power(_readings(spark, sf_dir), cutoff)


def fault_risk_model(
    spark: SparkSession, sf_dir: str, cutoff: datetime = SCORING_CUTOFF
) -> DataFrame:
    """Predict a running turbine's probability of a fault within an hour, from `cutoff` onward."""
    return models.fault_risk(_readings(spark, sf_dir), cutoff)


def wind_speed_imputation(
    spark: SparkSession, sf_dir: str, cutoff: datetime = WIND_TRAINING_CUTOFF
) -> DataFrame:
    """Estimate wind speeds in `file_bronze`, including missing values, from the other sensors."""
    return models.estimate_wind_speed(read_source(spark, sf_dir, "file_bronze"), cutoff)


def _readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return deduplicate_readings(read_source(spark, sf_dir, "hub_bronze"))
