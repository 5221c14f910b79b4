"""Publish rows to a topic, one JSON message per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustlake.operators.payloads import encode_messages
from gustlake.sources.broker import BrokerTopic
from gustlake.sources.stored_log import ENVELOPE_DDL
from gustlake.storage.locations import Location
from gustlake.storage.tables import Table
from gustlake.streaming.runs import BatchReport, process_available_batches

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def publish_stream(
    stream: DataFrame, topic: BrokerTopic | Table, checkpoint: Location
) -> list[BatchReport]:
    """Publish the rows added since `checkpoint`, so that a rerun does not resend them.

    A table can be used in place of the topic. It stores each message exactly once, in an envelope,
    and can be streamed like a log. Broker delivery is at-least-once: an interrupted batch is resent.
    """
    messages = encode_messages(stream)
    if isinstance(topic, BrokerTopic):
        return process_available_batches(
            messages, checkpoint, lambda batch_df, _load_id: topic.send(batch_df)
        )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        topic.append_once(_wrap_in_envelopes(batch_df, topic), load_id)

    return process_available_batches(
        messages,
        checkpoint,
        write_batch,
        [topic.create(StructType.fromDDL(ENVELOPE_DDL))],
    )


def _wrap_in_envelopes(messages: DataFrame, topic: Table) -> DataFrame:
    """Add envelope columns, mapping each Spark partition to one topic partition.

    Offsets increase from batch to batch but are not contiguous.
    """
    row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
    return messages.select(
        "value",
        F.lit(topic.name).alias("topic"),
        F.spark_partition_id().cast("long").alias("partition"),
        (row_index + (topic.version() << _ROW_BITS)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestampType"),
    )
