"""Readers for the directory of Parquet source tables that feeds the built-in plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustlake.storage.locations import UNLIMITED_FILE_AGE, escape_glob

_RECORD_DDL = (
    "device_id string, event_time string, wind_speed_mps double, rotor_rpm double, "
    "power_output_kw double, nacelle_temp_c double, status string"
)
_FILE_ROW_DDL = (
    f"{_RECORD_DDL}, _rescued_data string, _ingest_ts timestamp, _source_file string"
)

# Schema of each source table. A table is stored as the file or directory `<name>.parquet`.
TABLE_SCHEMAS = {
    "hub_messages": (
        "msg_partition bigint, msg_offset bigint, msg_key binary, msg_value binary, "
        "topic string, enqueued_ts timestamp, timestamp_type int"
    ),
    "hub_bronze": (
        f"{_RECORD_DDL}, _eh_partition bigint, _eh_offset bigint, _eh_enqueued_ts timestamp, "
        "_ingest_ts timestamp"
    ),
    "consumer_offsets": (
        "msg_partition bigint, stream_id bigint, batch_id bigint, next_offset bigint, "
        "committed_ts timestamp"
    ),
    "landing_files": "file_name string, wave int, modified_ts timestamp, file_text string",
    "file_bronze": _FILE_ROW_DDL,
    "file_bronze_numbered": f"{_FILE_ROW_DDL}, _record_no bigint",
    "turbine_outbox": f"{_RECORD_DDL}, blade_pitch_deg double",
    "batch_progress": (
        "run_id bigint, stream_id bigint, source_kind string, batch_id bigint, "
        "batch_ts timestamp, input_rows bigint, trigger_ms bigint"
    ),
}

# Maps each message envelope field to its column name in the source tables.
ENVELOPE_COLUMN_MAP = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "enqueued_ts",
    "timestampType": "timestamp_type",
}

# Cap the micro-batch size so that a failure reprocesses only one batch of a large table.
MAX_BATCH_BYTES = 256 << 30


def read_source(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a source table with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{escape_glob(str(source_dir))}/{table_name}.parquet"
    )


def stream_source(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a source table as a stream. File order is not guaranteed."""
    options = {"maxFileAge": UNLIMITED_FILE_AGE, "maxBytesPerTrigger": MAX_BATCH_BYTES}
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).options(**options)
    # The file stream source only accepts a single file through a glob, hence the braces.
    return reader.parquet(f"{escape_glob(str(source_dir))}/{{{table_name}.parquet}}")


def read_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the retained messages as envelopes."""
    return _as_envelopes(read_source(spark, source_dir, "hub_messages"))


def stream_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the retained messages as a stream of envelopes."""
    return _as_envelopes(stream_source(spark, source_dir, "hub_messages"))


def read_commits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the consumer's offsets for planned and completed batches, per `partition`."""
    commits_df = read_source(spark, source_dir, "consumer_offsets")
    return commits_df.withColumnRenamed(ENVELOPE_COLUMN_MAP["partition"], "partition")


def _as_envelopes(messages_df: DataFrame) -> DataFrame:
    return messages_df.selectExpr(
        *[
            f"{source_col} AS {alias}"
            for alias, source_col in ENVELOPE_COLUMN_MAP.items()
        ]
    )
