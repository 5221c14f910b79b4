"""Audit and fleet reports over a deployment's tables, landing folder and message log."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from gustlake.analytics import estimates, fleet, grid, limits, models
from gustlake.operators import (
    audits,
    cleaning,
    copies,
    offsets,
    payloads,
    positions,
    rescue,
)
from gustlake.sources import landing
from gustlake.sources.stored_log import MessageLog
from gustlake.storage.namespace import Namespace
from gustlake.streaming import delivery
from gustlake.streaming.file_ingest import FILE_TABLE
from gustlake.streaming.message_ingest import MESSAGE_TABLE
from gustlake.streaming.run_log import RUN_LOG_TABLE


@dataclass(frozen=True)
class Reports:
    """Read-only reports, one per public instance method.

    `open_log` is called only by reports that read the log. Models train on data before `cutoff`.
    """

    namespace: Namespace
    open_log: Callable[[], MessageLog]
    cutoff: datetime

    @classmethod
    def purposes(cls) -> dict[str, str]:
        """Map each report name to its description, taken from the method's docstring."""
        methods = {name: value for name, value in vars(cls).items() if callable(value)}
        return {
            name: method.__doc__ for name, method in methods.items() if name[0] != "_"
        }

    def inventory(self) -> DataFrame:
        """Count files and bytes in the landing folder by day."""
        return landing.inventory(self.namespace.landing)

    def copied_files(self) -> DataFrame:
        """Find landed files that duplicate another under a new name."""
        return copies.copied_files(landing.read_records(self.namespace.landing))

    def file_loads(self) -> DataFrame:
        """Check that each landed record is in the file table exactly once."""
        return audits.reconcile_file_loads(
            landing.landed_records(self.namespace.landing), self._files()
        )

    def rescued_rows(self) -> DataFrame:
        """List file table rows that contain rescued data."""
        return rescue.rescued_rows(self._files())

    def column_fill(self) -> DataFrame:
        """Compute column completeness by ingestion date."""
        return audits.compute_column_completeness(
            {MESSAGE_TABLE: self._messages(), FILE_TABLE: self._files()}
        )

    def consumer_lag(self) -> DataFrame:
        """Compute consumer lag between the log and the message table."""
        return positions.consumer_lag(
            self._log(), positions.stored_positions(self._messages())
        )

    def expired_offsets(self) -> DataFrame:
        """Count messages that expired from the log before being consumed."""
        stored_positions = positions.stored_positions(self._messages())
        return positions.expired_offsets(self._log(), stored_positions)

    def missing_messages(self) -> DataFrame:
        """Count the missing messages that a reload would restore."""
        return offsets.count_missing_messages(self._log(), self._messages())

    def offset_gaps(self) -> DataFrame:
        """Find message table offset gaps and how much is recoverable from the log."""
        return offsets.find_offset_gaps(self._log(), self._messages())

    def content_differences(self) -> DataFrame:
        """Find stored messages whose values differ from the log."""
        return audits.content_differences(self._log(), self._messages())

    def schema_drift(self) -> DataFrame:
        """Detect payload data that the fixed message schema drops."""
        return payloads.detect_schema_drift(self._log())

    def distinct_readings(self) -> DataFrame:
        """Estimate distinct turbine and reading counts in the log by day."""
        return estimates.distinct_readings(payloads.parse_messages(self._log()))

    def heavy_senders(self) -> DataFrame:
        """Find heavy-hitter turbines as of the last sender_counters monitor run."""
        return delivery.find_heavy_hitters(delivery.sender_counters(self.namespace))

    def batch_rows(self) -> DataFrame:
        """Reconcile reported and stored row counts for each batch."""
        tables = {"messages": self._messages(), "files": self._files()}
        return audits.reconcile_batch_counts(self._run_log(), tables)

    def run_throughput(self) -> DataFrame:
        """Compute row count, duration and throughput per ingestion run."""
        return audits.compute_run_throughput(self._run_log())

    def latency(self) -> DataFrame:
        """Compute hourly turbine-to-log and log-to-table latency."""
        return audits.compute_hourly_latency(self._messages())

    def path_coverage(self) -> DataFrame:
        """Report which readings arrived by file, by message or by both."""
        return audits.compute_source_coverage(self._messages(), self._files())

    def daily_energy(self) -> DataFrame:
        """Compute daily energy and availability per turbine."""
        return fleet.compute_daily_energy(self._readings())

    def fault_episodes(self) -> DataFrame:
        """Find episodes of consecutive faults and their recovery times."""
        return fleet.fault_episodes(self._readings())

    def power_curves(self) -> DataFrame:
        """Compare each turbine's power curve with the fleet-wide curve."""
        return fleet.compute_power_curves(self._readings())

    def temperature_spikes(self) -> DataFrame:
        """Detect nacelle temperature spikes relative to the previous hour."""
        return fleet.temperature_spikes(self._readings())

    def regular_series(self) -> DataFrame:
        """Resample each turbine's readings to 10-minute intervals."""
        return grid.resample_readings(self._readings())

    def measure_quantiles(self) -> DataFrame:
        """Compute approximate quantiles for each sensor."""
        return estimates.estimate_measure_quantiles(
            copies.union_sources(self._messages(), self._files())
        )

    def sensor_limits(self) -> DataFrame:
        """Compute each sensor's normal limits."""
        return limits.compute_sensor_limits(self._messages())

    def operating_regimes(self) -> DataFrame:
        """Cluster readings into five operating regimes."""
        return models.cluster_operating_regimes(self._readings())

    def expected_power(self) -> DataFrame:
        """Predict the expected power output of a healthy turbine."""
        return models.predict_expected_power(self._readings(), self.cutoff)

    def fault_risk(self) -> DataFrame:
        """Predict the probability of a fault within the next hour."""
        return models.fault_risk(self._readings(), self.cutoff)

    def estimated_wind(self) -> DataFrame:
        """Estimate wind speeds in the file table from the other sensors."""
        return models.estimate_wind_speed(self._files(), self.cutoff)

    def _log(self) -> DataFrame:
        return self.open_log().read()

    def _files(self) -> DataFrame:
        return cleaning.with_record_types(self.namespace.table(FILE_TABLE).read())

    def _messages(self) -> DataFrame:
        return self.namespace.table(MESSAGE_TABLE).read()

    def _readings(self) -> DataFrame:
        return copies.deduplicate_readings(self._messages())

    def _run_log(self) -> DataFrame:
        return self.namespace.table(RUN_LOG_TABLE).read()
