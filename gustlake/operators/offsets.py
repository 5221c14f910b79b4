"""Track the log offsets stored in a bronze table and find gaps between them.

Offsets are dense, so they are packed into bitmaps of 64-bit words, one bit per offset. Each task
packs its own rows before the shuffle, regardless of duplicate messages or partition skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustlake.storage.intermediate import broadcast_if_small
from gustlake.telemetry import MESSAGE_KEY, OFFSET, PARTITION

# Key columns of a raw message envelope.
ENVELOPE_KEY = ("partition", "offset")

# More ranges than this make a filter too long for the JVM to compile, so partitions share ranges.
MAX_OFFSET_RANGES = 8

# Maximum number of bitmap words from one log partition that a task sorts.
WORDS_PER_BLOCK = 1 << 18


@dataclass(frozen=True)
class StoredOffsets:
    """A bitmap index of a message table's keys, used to look up replayed messages.

    In each method, `key` names the partition and offset columns of `messages`.
    """

    words: DataFrame

    @classmethod
    def of(cls, bronze: DataFrame) -> StoredOffsets:
        word_key = F.col(PARTITION).alias("_partition"), F.shiftright(OFFSET, 6).alias(
            "_word"
        )
        return cls(
            bronze.groupBy(*word_key).agg(
                F.expr(f"bit_or({_offset_bitmask(OFFSET)}) AS _stored")
            )
        )

    @classmethod
    def near(
        cls, bronze: DataFrame, messages: DataFrame, key: tuple[str, str] = ENVELOPE_KEY
    ) -> StoredOffsets:
        """Build a materialized index for the offset ranges of `messages`, skipping older data."""
        return cls.of(
            filter_to_offset_ranges(bronze, messages.select(*key).toDF(*ENVELOPE_KEY))
        ).computed()

    def computed(self) -> StoredOffsets:
        """Materialize the index so that the table is read only once.

        Up to about 60 million messages, the bitmaps can be broadcast to avoid shuffling messages.
        """
        return StoredOffsets(broadcast_if_small(self.words))

    def present(
        self, messages: DataFrame, key: tuple[str, str] = MESSAGE_KEY
    ) -> DataFrame:
        """Return the messages already in the table, which a plain append would duplicate."""
        return messages.join(self.words, _is_stored(*key), "left_semi")

    def missing(
        self, messages: DataFrame, key: tuple[str, str] = MESSAGE_KEY
    ) -> DataFrame:
        """Return the messages that are not in the table."""
        return messages.join(self.words, _is_stored(*key), "left_anti")

    def reconcile(
        self, messages: DataFrame, key: tuple[str, str] = MESSAGE_KEY
    ) -> DataFrame:
        """Count the `staged_rows`, `present_rows` and `missing_rows` in one scan of the keys."""
        return messages.join(self.words, _is_stored(*key), "left").selectExpr(
            "count(*) AS staged_rows",
            "count(_stored) AS present_rows",
            "count_if(_stored IS NULL) AS missing_rows",
        )


def filter_to_offset_ranges(bronze: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Filter `bronze` to a batch's offset ranges, keeping every row that could match its keys.

    The ranges, one per topic partition, are pushed down to the scan as literals, so Parquet skips
    the row groups of older loads.
    """
    ranges = envelopes.groupBy("partition").agg(F.min("offset"), F.max("offset"))
    sorted_ranges = sorted(ranges.collect(), key=itemgetter(1))
    predicates = ["false"]
    chunk_size = math.ceil(len(sorted_ranges) / MAX_OFFSET_RANGES) or 1
    for start in range(0, len(sorted_ranges), chunk_size):
        partitions, lows, highs = zip(*sorted_ranges[start : start + chunk_size])
        partition_filter = f"{PARTITION} IN ({', '.join(map(str, partitions))})"
        predicates.append(
            f"{partition_filter} AND {OFFSET} BETWEEN {min(lows)} AND {max(highs)}"
        )
    return bronze.filter(" OR ".join(predicates))


def count_missing_messages(envelopes: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count each log partition's `retained_messages` and the `missing_messages` not in `bronze`.

    Offsets are dense, so bitmaps give an exact count at a lower cost than a Bloom filter.
    """
    return (
        _offset_bitmaps(envelopes, bronze)
        .groupBy("partition")
        .agg(
            F.expr("sum(bit_count(retained)) AS retained_messages"),
            F.expr("sum(bit_count(retained & ~stored)) AS missing_messages"),
        )
        .filter("retained_messages > 0")
    )


def find_offset_gaps(
    envelopes: DataFrame, bronze: DataFrame, words_per_block: int = WORDS_PER_BLOCK
) -> DataFrame:
    """Find gaps between the offsets in `bronze` and count the messages recoverable from the log.

    No step processes a whole log partition in one task. Ranges are first merged within blocks of
    offsets, then only the first and last range of each block are sorted across the partition.
    """
    ranges = _unstored_ranges(_offset_bitmaps(envelopes, bronze))
    block = F.floor(F.shiftright("start", 6) / words_per_block)
    block_ranges = _merge_adjacent_ranges(ranges, block)
    is_bounded = F.isnotnull("last_stored") & F.isnotnull("next_stored")
    return (
        _merge_adjacent_ranges(block_ranges, F.when(is_bounded, F.col("start")))
        .selectExpr(
            f"partition AS {PARTITION}",
            "last_stored + 1 AS first_offset",
            "next_stored - 1 AS last_offset",
            "next_stored - last_stored - 1 AS missing_offsets",
            "recoverable",
        )
        .filter("missing_offsets > 0")
        .withColumn("unrecoverable", F.col("missing_offsets") - F.col("recoverable"))
    )


def _offset_bitmask(offset: str) -> str:
    """Return the SQL expression for a 64-bit mask with only this offset's bit set."""
    return f"shiftleft(1L, int({offset} & 63))"


def _is_stored(partition: str, offset: str) -> Column:
    same_word = f"{partition} = _partition AND shiftright({offset}, 6) = _word"
    return F.expr(f"{same_word} AND (_stored & {_offset_bitmask(offset)}) != 0")


def _offset_bitmaps(envelopes: DataFrame, bronze: DataFrame) -> DataFrame:
    """Build the `retained` and `stored` bitmaps for each partition and 64-offset word."""
    tagged_offsets = envelopes.selectExpr(
        "partition", "offset", "false AS in_table"
    ).union(bronze.selectExpr(PARTITION, OFFSET, "true"))
    mask = _offset_bitmask("offset")
    return tagged_offsets.groupBy(
        "partition", F.shiftright("offset", 6).alias("word")
    ).agg(
        F.expr(f"bit_or(IF(in_table, 0L, {mask})) AS retained"),
        F.expr(f"bit_or(IF(in_table, {mask}, 0L)) AS stored"),
    )


def _unstored_ranges(bitmaps: DataFrame) -> DataFrame:
    """Split each bitmap word into the possibly empty ranges around its runs of stored offsets.

    A range begins at `start` and is bounded by `last_stored` and `next_stored`, each null if it
    falls outside the word. `recoverable` counts the retained messages in the range.
    """

    def find_set_bits(mask: str) -> str:
        return f"filter(sequence(0, 63), bit -> getbit({mask}, bit) = 1)"

    run_ends = find_set_bits("stored & ~shiftrightunsigned(stored, 1)")
    run_starts = find_set_bits("stored & ~shiftleft(stored, 1)")
    bounds = f"arrays_zip(concat(array(NULL), {run_ends}), {run_starts})"
    range_mask = (
        "coalesce(shiftleft(-2L, low), -1L) & coalesce(~shiftleft(-1L, high), -1L)"
    )
    return bitmaps.selectExpr("*", f"inline({bounds}) AS (low, high)").selectExpr(
        "partition",
        "shiftleft(word, 6) + coalesce(low, 0) AS start",
        "shiftleft(word, 6) + low AS last_stored",
        "shiftleft(word, 6) + high AS next_stored",
        f"bit_count(retained & {range_mask}) AS recoverable",
    )


def _merge_adjacent_ranges(ranges: DataFrame, group_key: Column) -> DataFrame:
    """Merge each range with no lower bound into the previous one, per partition and `group_key`."""
    window = Window.partitionBy("partition", "group").orderBy("start", "last_stored")
    return (
        ranges.withColumn("group", group_key)
        .withColumn("last_stored", F.max("last_stored").over(window))
        .groupBy("partition", "group", "last_stored")
        .agg(
            F.min("start").alias("start"),
            F.min("next_stored").alias("next_stored"),
            F.sum("recoverable").alias("recoverable"),
        )
        .filter("next_stored - last_stored IS DISTINCT FROM 1")
    )
