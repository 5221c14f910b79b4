"""The turbine telemetry schema and the metadata columns added by the bronze tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from gustlake.functions.evaluation import pushdown_barrier
from gustlake.functions.times import parse_iso_timestamp, to_micros, micros_between

# The valid (min, max) range of each turbine sensor, inclusive.
MEASURE_RANGES = {
    "wind_speed_mps": (0.0, 25.0),
    "rotor_rpm": (0.0, 20.0),
    "power_output_kw": (0.0, 3000.0),
    "nacelle_temp_c": (-10.0, 60.0),
}
MEASURES = tuple(MEASURE_RANGES)

# Valid turbine status values.
STATUSES = ("OK", "WARN", "FAULT")

# The standard telemetry fields, and the extra field sent by newer turbines.
FIELDS = ("device_id", "event_time", *MEASURES, "status")
BLADE_PITCH = "blade_pitch_deg"

# Message table metadata: each row's log partition, offset and enqueue time.
PARTITION = "_eh_partition"
OFFSET = "_eh_offset"
ENQUEUED_TS = "_eh_enqueued_ts"
MESSAGE_KEY = (PARTITION, OFFSET)
ENVELOPE_COLUMNS = (PARTITION, OFFSET, ENQUEUED_TS)

# File table metadata. The ingest timestamp is also present in the message table.
RESCUED_DATA = "_rescued_data"
INGEST_TS = "_ingest_ts"
SOURCE_FILE = "_source_file"

# A record's 1-based position in its source file, if the table's loader tracks it.
RECORD_NO = "_record_no"

# The day partition column of a compacted file table. The prefix avoids collisions with JSON keys.
LOAD_DAY = "_gustlake_load_day"

# How far a turbine's clock may run ahead of the log's before its timestamps are implausible.
MAX_CLOCK_SKEW = timedelta(minutes=5)


def record_schema(*field_names: str) -> StructType:
    """Build a schema for the given telemetry fields, all nullable."""
    numeric_fields = {*MEASURES, BLADE_PITCH}
    return StructType(
        [
            StructField(name, DoubleType() if name in numeric_fields else StringType())
            for name in field_names
        ]
    )


RECORD_SCHEMA = record_schema(*FIELDS)


def in_range(measure: str) -> Column:
    """Return whether the measure is within its sensor's range. Never true for null or NaN."""
    return F.col(measure).between(*MEASURE_RANGES[measure])


def null_if_out_of_range(measure: str) -> Column:
    """Return the measure, or null if it is outside its sensor's range."""
    return F.when(in_range(measure), F.col(measure))


def null_if_not_finite(measure: str) -> Column:
    """Return the measure, or null if it is NaN or infinite."""
    return F.when(F.abs(measure) < float("inf"), F.col(measure))


def has_status(*statuses: str) -> Column:
    """Return whether the status exactly matches one of `statuses`; false if it is null."""
    return F.coalesce(F.col("status").isin(*statuses), F.lit(False))


def with_event_timestamp(df: DataFrame) -> DataFrame:
    """Parse `event_time` into a new `event_ts` column, which is null for invalid timestamps."""
    return df.select(
        "*", pushdown_barrier(parse_iso_timestamp("event_time")).alias("event_ts")
    )


def is_reading() -> Column:
    """Return whether a row from `with_event_timestamp` has a device id and a valid timestamp."""
    return F.isnotnull("device_id") & F.isnotnull("event_ts")


def filter_readings(df: DataFrame) -> DataFrame:
    """Add `event_ts` and keep only rows with a device id and a valid timestamp."""
    return with_event_timestamp(df).filter(is_reading())


def has_plausible_timestamp() -> Column:
    """Return whether the event time is at most `MAX_CLOCK_SKEW` after the enqueue time."""
    return micros_between(ENQUEUED_TS, "event_ts") <= to_micros(MAX_CLOCK_SKEW)
