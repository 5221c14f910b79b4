"""Reprocess dead-letter messages with a corrected schema."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustlake.functions.evaluation import pushdown_barrier
from gustlake.functions.json_text import parse_members_keep_last
from gustlake.operators.cleaning import as_number
from gustlake.operators.offsets import ENVELOPE_KEY, StoredOffsets
from gustlake.operators.payloads import (
    validate_messages,
    select_message_columns,
    decode_payload,
    with_ingest_timestamp,
)
from gustlake.storage.namespace import Namespace
from gustlake.streaming.message_ingest import MESSAGE_TABLE, dead_letter_table_name
from gustlake.telemetry import FIELDS, MEASURES


def replay_dead_letters(namespace: Namespace, name: str = MESSAGE_TABLE) -> str:
    """Replay dead letters rejected only because a measure was sent as a string, such as "7,5".

    Atomically append the repaired messages missing from the bronze table and return the load ID.
    They are removed from the dead-letter table only after that commit, so the job is safe to
    interrupt or rerun. Messages that still fail remain, with their original reason and payload.
    """
    bronze = namespace.table(name)
    dead_letters = namespace.table(dead_letter_table_name(name))
    stored_offsets = StoredOffsets.near(bronze.read(), dead_letters.read())
    repaired_df = _repair_dead_letters(
        stored_offsets.missing(dead_letters.read(), ENVELOPE_KEY)
    ).filter("is_mended")
    load_id = bronze.append(with_ingest_timestamp(select_message_columns(repaired_df)))
    dead_letters.rewrite(
        lambda df: _repair_dead_letters(df).filter("NOT is_mended").select(*df.columns)
    )
    return load_id


def _repair_dead_letters(dead_letters_df: DataFrame) -> DataFrame:
    """Add `fields` with string measures coerced, and `is_mended` if all type mismatches are fixed."""

    def get_json_member(measure: str) -> Column:
        return F.get(F.filter("members", lambda member: member["key"] == measure), 0)

    values = {name: F.col("fields")[name] for name in FIELDS}
    values |= {
        name: F.coalesce(values[name], as_number(get_json_member(name)))
        for name in MEASURES
    }
    type_checks = [
        F.isnotnull(values[name]) | F.isnull(get_json_member(name)["text"])
        for name in MEASURES
    ]
    column_updates = {
        "fields": F.struct(*[value.alias(name) for name, value in values.items()]),
        "is_mended": reduce(and_, type_checks, F.col("reason").eqNullSafe("misfit")),
        "reason": F.col("original_reason"),
    }
    validated_df = validate_messages(
        dead_letters_df.withColumnRenamed("reason", "original_reason")
    )
    return validated_df.withColumn(
        "members", pushdown_barrier(parse_members_keep_last(decode_payload()))
    ).withColumns(column_updates)
