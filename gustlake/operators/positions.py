"""Track consumer positions and lag for each log partition.

Positions are a DataFrame of `partition` and `committed_offset`, the next offset to read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustlake.storage.intermediate import broadcast_if_small
from gustlake.telemetry import OFFSET, PARTITION


def committed_positions(commits: DataFrame) -> DataFrame:
    """Return each partition's `committed_offset`, or null if it has no committed batch."""
    committed_offset = F.when(F.isnotnull("committed_ts"), F.col("next_offset"))
    return commits.groupBy("partition").agg(
        F.max(committed_offset).alias("committed_offset")
    )


def stored_positions(bronze: DataFrame) -> DataFrame:
    """Infer consumer positions from a table as each partition's maximum offset plus one.

    They are too high if an unrestricted reload has inserted messages ahead of the consumer.
    """
    by_partition = bronze.groupBy(F.col(PARTITION).alias("partition"))
    return by_partition.agg((F.max(OFFSET) + 1).alias("committed_offset"))


def unread_messages(envelopes: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each partition's messages from its committed offset onward, or all if it has none."""
    with_positions = envelopes.join(broadcast_if_small(positions), "partition", "left")
    return with_positions.filter(_is_unread()).select(*envelopes.columns)


def consumed_rows(bronze: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the rows below their partition's committed offset."""
    lookup = broadcast_if_small(positions)
    is_consumed = bronze[OFFSET] < lookup["committed_offset"]
    return bronze.join(
        lookup, (bronze[PARTITION] == lookup["partition"]) & is_consumed, "left_semi"
    )


def consumer_lag(envelopes: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute each partition's retained and unread message counts and its share of the log."""
    is_unread = _is_unread()
    backlog = (
        envelopes.select(
            "partition", "offset", "timestamp", F.length("value").alias("size")
        )
        .join(broadcast_if_small(positions), "partition", "left")
        .groupBy("partition")
        .agg(
            F.count("*").alias("retained_messages"),
            F.min("offset").alias("oldest_offset"),
            F.max("offset").alias("newest_offset"),
            F.count_if(is_unread).alias("unread_messages"),
            F.sum(F.when(is_unread, F.col("size"))).alias("unread_bytes"),
            F.min(F.when(is_unread, F.col("timestamp"))).alias("oldest_unread_ts"),
        )
    )
    total_messages = envelopes.agg(F.count("*")).scalar()
    share = F.coalesce(F.try_divide("retained_messages", total_messages), F.lit(0.0))
    return (
        positions.join(backlog, "partition", "full")
        .fillna(0, ["retained_messages", "unread_messages", "unread_bytes"])
        .withColumn("log_share", share)
    )


def expired_offsets(envelopes: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each log partition's position and count the `skipped_offsets` that expired unread."""
    earliest_offsets = envelopes.groupBy("partition").agg(
        F.min("offset").alias("oldest_offset")
    )
    return earliest_offsets.join(positions, "partition", "left").selectExpr(
        "partition",
        "committed_offset",
        "greatest(oldest_offset - committed_offset, 0) AS skipped_offsets",
    )


def _is_unread() -> Column:
    return F.expr("committed_offset IS NULL OR offset >= committed_offset")
