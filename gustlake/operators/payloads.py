"""Parse log messages into rows with a fixed schema, and serialize rows as messages."""

from __future__ import annotations

from functools import lru_cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustlake.functions.evaluation import let, project_and_unpack
from gustlake.functions.json_fit import (
    build_exact_parse_steps,
    parse_conforming_fields,
    is_lossless_parse,
    split_member,
    split_members,
)
from gustlake.functions.json_text import (
    try_parse,
    get_exact_value,
    parse_members_keep_last,
)
from gustlake.telemetry import (
    ENQUEUED_TS,
    INGEST_TS,
    OFFSET,
    PARTITION,
    RECORD_SCHEMA,
    has_status,
    filter_readings,
    record_schema,
)

# Spark's default JSON timestamp format has only millisecond precision.
JSON_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def decode_payload(payload_col: str = "value") -> Column:
    """Decode the payload as UTF-8, returning null if it is null or invalid."""
    return F.try_validate_utf8(F.col(payload_col).cast("string"))


def validate_messages(
    envelopes: DataFrame, schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Add the parsed `fields` and the validation failure `reason`, if any, to each envelope.

    `reason` is the first that applies of `no_payload`, `not_utf8`, `not_object` and `misfit`
    (a type mismatch).
    """
    return project_and_unpack(envelopes, _parsing_steps(schema))


def select_message_columns(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the parsed fields, partition, offset, enqueue time and any `extra_cols`."""
    return validated.selectExpr(
        "fields.*",
        f"CAST(partition AS bigint) AS {PARTITION}",
        f"offset AS {OFFSET}",
        f"timestamp AS {ENQUEUED_TS}",
        *extra_cols,
    )


def parse_messages(
    envelopes: DataFrame, schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Parse each message into one row, even if its payload is malformed.

    Values of the wrong type become null, unknown keys are dropped and duplicate keys keep their
    last value. If the payload is not a single UTF-8 JSON object, every field is null.
    """
    return select_message_columns(validate_messages(envelopes, schema))


def parse_readings(envelopes: DataFrame, *fields: str) -> DataFrame:
    """Extract readings from messages, parsing only the device ID, event time and `fields`."""
    return filter_readings(
        parse_messages(envelopes, record_schema("device_id", "event_time", *fields))
    )


def readings_with_status(envelopes: DataFrame, *statuses: str) -> DataFrame:
    """Return the readings with any of `statuses`, which are expected to be rare.

    A payload is parsed only if it contains one of them or an escape sequence that might encode one.
    """
    text = F.col("value").cast("string")
    may_match = reduce(
        or_, [text.contains(substring) for substring in (*statuses, "\\")]
    )
    return parse_readings(envelopes.filter(may_match), "status").filter(
        has_status(*statuses)
    )


def with_ingest_timestamp(df: DataFrame) -> DataFrame:
    """Add the ingest timestamp. In a stream it is constant per micro-batch, even across retries."""
    return df.withColumn(INGEST_TS, F.current_timestamp())


def encode_messages(df: DataFrame) -> DataFrame:
    """Serialize each row as a UTF-8 JSON message `value` with no key, omitting null fields."""
    return df.select(
        F.to_json(F.struct("*"), JSON_TIME_FORMATS).cast("binary").alias("value")
    )


def detect_schema_drift(
    envelopes: DataFrame, schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Count the values that `schema` drops by key and JSON type, with first and last seen times."""
    text = decode_payload()
    is_lossless = is_lossless_parse(
        text, get_exact_value(F.col("attempt"), text), schema
    )
    dropped_members = F.filter(
        parse_members_keep_last(text),
        lambda member: F.isnotnull(split_member(member, schema)["rest"]),
    )
    problem = F.when(F.col("key").isin(schema.names), "misfit").otherwise("unknown")
    return (
        envelopes.withColumn("attempt", try_parse(text, schema))
        .select("timestamp", F.inline(F.when(~is_lossless, dropped_members)))
        .groupBy(
            F.col("key").alias("field_name"),
            F.col("kind").alias("json_kind"),
            problem.alias("problem"),
        )
        .agg(
            F.count("*").alias("message_count"),
            F.min("timestamp").alias("first_seen_ts"),
            F.max("timestamp").alias("last_seen_ts"),
        )
    )


@lru_cache(maxsize=32)
def _parsing_steps(schema: StructType) -> dict[str, Column]:
    """Build steps that parse well-typed payloads once and fall back to per-member parsing."""
    text, exact = decode_payload(), F.col("exact")

    def build_result(fields: Column | None, reason: Column | None) -> Column:
        return F.struct(F.lit(fields).alias("fields"), F.lit(reason).alias("reason"))

    def parse_partial(parts: Column) -> Column:
        conforming = parts["fitting"]
        reason = F.when(F.isnotnull(parts["rest"]), "misfit")
        return F.when(
            F.isnotnull(conforming),
            build_result(parse_conforming_fields(conforming, schema), reason),
        )

    known_members = F.filter(
        parse_members_keep_last(text), lambda member: member["key"].isin(schema.names)
    )
    failure_reason = (
        F.when(F.coalesce(F.length("value"), F.lit(0)) == 0, "no_payload")
        .when(F.isnull(text), "not_utf8")
        .otherwise("not_object")
    )
    return {
        **build_exact_parse_steps(text, schema),
        "parsed": F.coalesce(
            F.when(F.isnotnull(exact), build_result(exact, None)),
            let(split_members(known_members, schema), parse_partial),
            build_result(None, failure_reason),
        ),
    }
