"""Ingest a log of JSON messages into a bronze table.

Each job consumes a stream of envelopes from a broker, a stored log or an archive. A table holds
a single topic, so partition and offset uniquely identify a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustlake.operators.offsets import ENVELOPE_KEY, StoredOffsets
from gustlake.operators.payloads import (
    validate_messages,
    select_message_columns,
    parse_messages,
    with_ingest_timestamp,
)
from gustlake.operators.positions import unread_messages
from gustlake.storage.intermediate import cached
from gustlake.storage.namespace import Namespace
from gustlake.storage.object_tables import ObjectStoreTable
from gustlake.streaming.runs import (
    AfterWrite,
    BatchReport,
    OnReport,
    append_stream,
    process_available_batches,
    require_checkpoint,
)
from gustlake.telemetry import INGEST_TS, RECORD_SCHEMA

MESSAGE_TABLE = "message_bronze"

_RECOVERY_HINT = "load once from the positions that the table shows (--skip-loaded)"


def ingest_messages(
    namespace: Namespace,
    envelopes: DataFrame,
    *,
    name: str = MESSAGE_TABLE,
    schema: StructType = RECORD_SCHEMA,
    positions: DataFrame | None = None,
    after_write: AfterWrite | None = None,
    on_report: OnReport | None = None,
) -> list[BatchReport]:
    """Append each message that is new since the last run, exactly once and without a shuffle.

    Invalid payloads never fail the run. To resume from a previous consumer, pass `positions` with
    a `committed_offset` per `partition`. Messages below those offsets are skipped, and offsets that
    have since expired do not cause an error.
    """
    table = namespace.table(name)
    checkpoint = namespace.checkpoint(name)
    if positions is None:
        require_checkpoint(checkpoint, table, _RECOVERY_HINT)
    else:
        envelopes = unread_messages(envelopes, positions)
    messages_df = with_ingest_timestamp(parse_messages(envelopes, schema))
    return append_stream(messages_df, table, checkpoint, after_write, on_report)


def ingest_to_object_store(
    table: ObjectStoreTable, envelopes: DataFrame, schema: StructType = RECORD_SCHEMA
) -> list[BatchReport]:
    """`ingest_messages` for storage that cannot rename a folder. The table keeps the checkpoint."""
    checkpoint = require_checkpoint(
        table.folder / "checkpoint", table, "load into a new table"
    )
    return append_stream(
        with_ingest_timestamp(parse_messages(envelopes, schema)), table, checkpoint
    )


def merge_messages(
    namespace: Namespace,
    envelopes: DataFrame,
    consumer: str,
    *,
    name: str = MESSAGE_TABLE,
    schema: StructType = RECORD_SCHEMA,
    after_write: AfterWrite | None = None,
    on_report: OnReport | None = None,
) -> list[BatchReport]:
    """Run an insert-only merge for each batch, parsing only messages not already in the table.

    Multiple consumers never write duplicates, provided they have distinct names and run serially.
    """
    incoming_df = with_ingest_timestamp(envelopes)

    def parse_envelopes(df: DataFrame) -> DataFrame:
        return select_message_columns(validate_messages(df, schema), INGEST_TS)

    table = namespace.table(name).create(parse_envelopes(incoming_df).schema)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            stored_offsets = StoredOffsets.near(table.read(), batch_df)
            table.append_once(
                parse_envelopes(stored_offsets.missing(batch_df, ENVELOPE_KEY)), load_id
            )

    checkpoint = namespace.checkpoint(f"{name}_{consumer}")
    return process_available_batches(
        incoming_df, checkpoint, write_batch, [table], after_write, on_report=on_report
    )


def dead_letter_table_name(name: str = MESSAGE_TABLE) -> str:
    return f"{name}_dead_letters"


def ingest_with_dead_letters(
    namespace: Namespace,
    envelopes: DataFrame,
    *,
    name: str = MESSAGE_TABLE,
    schema: StructType = RECORD_SCHEMA,
    after_write: AfterWrite | None = None,
    on_report: OnReport | None = None,
) -> list[BatchReport]:
    """Like `ingest_messages`, but route invalid payloads intact to a dead-letter table with a `reason`.

    Both tables are written under the batch's load ID, so a restart between the two writes
    completes the second without repeating the first.
    """
    validated_df = with_ingest_timestamp(validate_messages(envelopes, schema))

    def select_valid(df: DataFrame) -> DataFrame:
        return select_message_columns(df.filter(F.isnull("reason")), INGEST_TS)

    def select_invalid(df: DataFrame) -> DataFrame:
        return df.filter(F.isnotnull("reason")).drop("fields")

    bronze = namespace.table(name).create(select_valid(validated_df).schema)
    dead_letters = namespace.table(dead_letter_table_name(name)).create(
        select_invalid(validated_df).schema
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        payload_if_invalid = F.when(F.isnotnull("reason"), F.col("value"))
        with cached(batch_df.withColumn("value", payload_if_invalid)) as messages_df:
            bronze.append_once(select_valid(messages_df), load_id)
            dead_letters.append_once(select_invalid(messages_df), load_id)

    checkpoint = require_checkpoint(namespace.checkpoint(name), bronze, _RECOVERY_HINT)
    output_tables = [bronze, dead_letters]
    return process_available_batches(
        validated_df,
        checkpoint,
        write_batch,
        output_tables,
        after_write,
        on_report=on_report,
    )
