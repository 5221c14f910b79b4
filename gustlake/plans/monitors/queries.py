"""Streaming monitors over `hub_messages`. Each job runs twice, resuming from its checkpoint."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from gustlake.plans.inputs import stream_log_in_stages, land_all
from gustlake.storage.namespace import Namespace
from gustlake.streaming import delivery, monitors

Result = TypeVar("Result")


def stream_latest_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest reading for each turbine."""
    return _follow(spark, sf_dir, monitors.latest_state).read()


def stream_hourly_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate wind, power, temperature and faults by turbine and hour, including late data."""
    hourly_stats_df = _follow(spark, sf_dir, monitors.hourly_stats).read()
    return hourly_stats_df.select(
        "device_id",
        "hour_start",
        "reading_count",
        "fault_count",
        "mean_wind_mps",
        "mean_power_kw",
        "max_temp_c",
    )


def stream_sliding_fault_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one-hour sliding windows in which at least half of a turbine's readings are faults."""
    return (
        _follow(spark, sf_dir, monitors.fault_rates)
        .read()
        .filter("is_alert")
        .drop("is_alert")
    )


def stream_reporting_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each turbine's sessions of continuous reporting."""
    return _follow(spark, sf_dir, monitors.reporting_sessions).read()


def stream_warning_to_fault(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return faults with a warning from the same turbine in the preceding 30 minutes."""
    return _follow(spark, sf_dir, monitors.warned_faults).read()


def stream_both_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the landing folder and the log, and report which sources delivered each reading."""
    namespace = Namespace.fresh(spark, "arrival_paths")
    land_all(namespace, sf_dir)
    for log_stream in stream_log_in_stages(namespace, sf_dir):
        table = monitors.arrival_paths(namespace, log_stream)
    return table.read()


def stream_drop_resends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate readings, keeping the first message for each."""
    return _follow(spark, sf_dir, delivery.drop_resends).read()


def stream_late_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return late readings, over an hour behind a newer one already received from the turbine."""
    return _follow(spark, sf_dir, delivery.late_readings).read()


def stream_silence_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return reporting gaps longer than an hour, including ongoing ones."""
    return _follow(spark, sf_dir, delivery.silence_alerts).read()


def approx_heavy_senders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters (turbines sending at least 5% of all messages) in bounded memory."""
    return delivery.find_heavy_hitters(_follow(spark, sf_dir, delivery.count_senders))


def _follow(
    spark: SparkSession, sf_dir: str, job: Callable[[Namespace, DataFrame], Result]
) -> Result:
    namespace = Namespace.fresh(spark, job.__name__)
    for log_stream in stream_log_in_stages(namespace, sf_dir):
        result = job(namespace, log_stream)
    return result
