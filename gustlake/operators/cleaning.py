"""Validate telemetry rows and repair values from the rescued data column."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from gustlake.functions.evaluation import let, pushdown_barrier
from gustlake.functions.json_text import parse_unique_members
from gustlake.functions.text import join_names_where, quoted_name
from gustlake.functions.times import parse_iso_timestamp
from gustlake.telemetry import (
    FIELDS,
    MEASURES,
    RECORD_SCHEMA,
    RESCUED_DATA,
    STATUSES,
    has_status,
    in_range,
)

DEVICE_ID_PATTERN = r"\AWT-[0-9]{4,}\z"

# A numeric string with optional surrounding spaces and a point or comma as the decimal separator.
NUMERIC_STRING_PATTERN = r"\A *-?[0-9]+([.,][0-9]+)? *\z"


def with_record_types(bronze: DataFrame) -> DataFrame:
    """Cast inferred telemetry columns to the record schema, adding missing ones as nulls.

    Without a schema hint, one bad value in the first upload permanently types a measure as a
    string. Such values are cast here, including decimal commas; non-numeric values become null.
    """
    actual_types = {field.name: field.dataType for field in bronze.schema}

    def cast_field(field: StructField) -> Column:
        text = (F.col(field.name) if field.name in actual_types else F.lit(None)).cast(
            "string"
        )
        return (
            F.translate(text, ",", ".").try_cast("double")
            if field.name in MEASURES
            else text
        )

    to_cast = [
        field
        for field in RECORD_SCHEMA
        if actual_types.get(field.name) != field.dataType
    ]
    return bronze.withColumns({field.name: cast_field(field) for field in to_cast})


def with_failed_fields(df: DataFrame) -> DataFrame:
    """Add `failed_fields`, listing the null, malformed or out-of-range fields (empty if none)."""
    checks = {
        "device_id": F.col("device_id").rlike(DEVICE_ID_PATTERN),
        "event_time": F.isnotnull(parse_iso_timestamp("event_time")),
        "status": has_status(*STATUSES),
        **{measure: in_range(measure) for measure in MEASURES},
    }
    failures = {name: ~is_valid.eqNullSafe(True) for name, is_valid in checks.items()}
    return df.select(
        "*", pushdown_barrier(join_names_where(failures)).alias("failed_fields")
    )


def repair_rescued_values(bronze: DataFrame) -> DataFrame:
    """Fill null fields from `_rescued_data` and list them in `repaired_fields` (empty if none).

    Rescued keys are matched to fields ignoring ASCII case; if several match, the first in sort
    order is used. Text fields require a string, and measures require a number or numeric string.
    No rows are dropped, and `_rescued_data` is unchanged.
    """

    def build_repairs(rescued: Column) -> Column:
        return F.struct(*[_repair_field(rescued, name).alias(name) for name in FIELDS])

    repairs = F.when(
        F.isnotnull(RESCUED_DATA),
        let(parse_unique_members(F.col(RESCUED_DATA)), build_repairs),
    )
    filled_cols = {
        name: F.coalesce(name, f"repairs.{name}").alias(name) for name in FIELDS
    }
    repaired_fields = join_names_where(
        {name: F.isnotnull(f"repairs.{name}") for name in FIELDS}
    )
    return bronze.select("*", pushdown_barrier(repairs).alias("repairs")).select(
        *[filled_cols.get(name, quoted_name(name)) for name in bronze.columns],
        repaired_fields.alias("repaired_fields"),
    )


def as_number(value: Column) -> Column:
    """Cast a JSON number or numeric string to double, returning null for anything else."""
    text = value["text"]
    is_number = (value["kind"] == "number") | text.rlike(NUMERIC_STRING_PATTERN)
    return F.when(is_number, F.translate(text, ",", ".").try_cast("double"))


def _repair_field(rescued: Column, name: str) -> Column:
    matches = F.filter(
        rescued,
        lambda member: F.translate(member["key"], ascii_uppercase, ascii_lowercase)
        == name,
    )
    convert = as_number if name in MEASURES else _as_text
    return F.when(F.isnull(name), let(F.array_min(matches), convert))


def _as_text(value: Column) -> Column:
    return F.when(value["kind"] == "string", value["text"])
