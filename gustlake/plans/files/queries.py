"""Queries that write `landing_files` to the landing folder and run the file ingestion pipeline."""

from __future__ import annotations

from contextlib import suppress
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, NumericType, StructType

from gustlake.functions.text import file_name
from gustlake.operators.audits import count_total_and_non_null
from gustlake.operators.copies import copied_files
from gustlake.plans.drills import InjectedFailure, fail_at
from gustlake.plans.inputs import land_all, land_incrementally
from gustlake.session import create_report_df
from gustlake.sources.datasets import read_source
from gustlake.sources.landing import (
    RECORDS_PER_FILE,
    export_json,
    inventory,
    land_files,
    read_records,
)
from gustlake.storage.intermediate import materialize
from gustlake.storage.namespace import Namespace
from gustlake.streaming.runbook import run_file_pipeline
from gustlake.telemetry import (
    BLADE_PITCH,
    FIELDS,
    INGEST_TS,
    RECORD_SCHEMA,
    SOURCE_FILE,
    record_schema,
)

RECORD_SCHEMA_WITH_PITCH = record_schema(*FIELDS, BLADE_PITCH)

# Additional fields reported by turbines with a service module.
SERVICE_FIELDS = """
    grid_connected boolean, error_code bigint,
    gearbox struct<oil_temp_c: double, vibration_mm_s: double>,
    alarms array<string>, service_note string
"""


def file_load_runbook(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the file pipeline end to end and return the table row counts after each stage."""
    namespace = Namespace.fresh(spark, "file_runbook")
    counts = run_file_pipeline(namespace, land_incrementally(namespace, sf_dir))
    return create_report_df(
        spark, [counts], ", ".join(f"{name} bigint" for name in counts._fields)
    )


def landing_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and size of files in the landing folder by modification date."""
    namespace = Namespace.fresh(spark, "inventory")
    land_all(namespace, sf_dir)
    return inventory(namespace.landing)


def landing_copied_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find landed files that duplicate another under a new name and would be ingested twice."""
    namespace = Namespace.fresh(spark, "copied_files")
    land_all(namespace, sf_dir)
    return copied_files(read_records(namespace.landing))


def _file_name() -> Column:
    return file_name(SOURCE_FILE).alias("file_name")


def _record_columns(bronze_df: DataFrame) -> list[Column]:
    """Return the telemetry columns of a table with an inferred schema, cast to the expected types.

    Missing columns, and numeric fields inferred as a non-numeric type, become null.
    """
    inferred_types = {field.name: field.dataType for field in bronze_df.schema}

    def cast_or_null(name: str, target_type: DataType) -> Column:
        is_compatible = isinstance(
            inferred_types.get(name),
            NumericType if target_type == DoubleType() else DataType,
        )
        return (
            (F.col(name) if is_compatible else F.lit(None))
            .cast(target_type)
            .alias(name)
        )

    return [
        cast_or_null(field.name, field.dataType) for field in RECORD_SCHEMA_WITH_PITCH
    ]
