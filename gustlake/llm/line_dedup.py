"""Remove exact and near-duplicate lines across the corpus using only DataFrame operations.

Signatures use one permutation hashing, so a shingle is hashed and compared only once per round.
Each shingle is assigned to a bin (one per band row) and a slot within that bin (one per band).
A band combines its slot's minimum from every bin. Empty slots are densified from the other slots
in the bin, each with its own probe order. Lines with Jaccard similarity J collide in a band of
r rows with a probability of about J^r.

All bands of a binning round miss if any bin has no shingle common to both lines, which is likely
when there are few shingles. Short lines therefore get several rounds, and thus more bands.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustlake.functions.evaluation import let
from gustlake.llm.documents import (
    DOCUMENT_KEY,
    join_by_key,
    select_keyed_texts,
    get_unused_column_name,
)
from gustlake.llm.linking import with_group_leaders
from gustlake.llm.workspace import open_workspace, get_shuffle_partitions
from gustlake.session import settings
from gustlake.storage.intermediate import broadcast_if_small, materialize

SHINGLE_CHARS = 8
THRESHOLD = 0.8

# These LSH parameters give about 99.8% recall at a similarity of 0.8, and 99.99% at 0.85.
BANDS = 16
BAND_ROWS = 5

# Binning rounds repeat until this many shingles have been binned for a line, capped at the number
# of rounds the shortest lines need to match the recall of long ones.
_PLACED_SHINGLES = 100
_MAX_BINNING_ROUNDS = 8

LINE_KEY = [*DOCUMENT_KEY, "line_no"]
PADDING = " \t\r"
_BYTES_PER_CHAR = 4
_CHOICE_BITS = 16
_DIGEST_HALVES = ("high", "low")

# Line hashes have high cardinality, so two-level aggregation and dictionary encoding don't help.
_HIGH_CARDINALITY_SETTINGS = {
    "spark.sql.codegen.aggregate.map.twolevel.enabled": False,
    "parquet.enable.dictionary": False,
}

# Target bytes of shuffled text per slice when computing signatures, and the maximum number of
# slices per shuffle partition of the session.
_SLICE_BYTES = 2 << 20
_SLICES_PER_PARTITION = 6


def find_duplicate_lines(
    docs: DataFrame,
    shingle_chars: int = SHINGLE_CHARS,
    threshold: float = THRESHOLD,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
    signatures: Callable[[DataFrame, int, int, int], DataFrame] | None = None,
) -> DataFrame:
    """Return duplicate lines as `doc_id`, `text_hash`, `line_no`, `kept_doc_id`, `kept_line_no`.

    Lines are split on line feeds and numbered from 0. Each trimmed line becomes a set of shingles
    of `shingle_chars` characters; a shorter line is a single shingle. Lines are linked if the
    Jaccard similarity of their full sets of 64-bit shingle hashes is at least `threshold`. Each
    connected component keeps only the first line with the lowest `doc_id`, so duplicates within a
    document are reported too. `signatures` overrides the default, `sql_signatures`.

    Blank lines, null texts and rows with a null ID are skipped. Long lines are not truncated.
    Rows with the same ID and text count as one document, and other columns are ignored. Empty
    input returns an empty result.
    """
    texts = select_keyed_texts(docs).filter(F.col("doc_id").isNotNull())

    def hash_line_shingles(line: Column) -> Column:
        return let(
            _encode_utf32(line), lambda chars: _hash_shingles(chars, shingle_chars)
        )

    spark = docs.sparkSession
    with settings(spark, _HIGH_CARDINALITY_SETTINGS), open_workspace(
        spark
    ) as workspace:

        def fetch_lines(line_keys: DataFrame) -> DataFrame:
            positions = F.collect_list(F.struct("item", "line_no")).alias("places")
            by_document = workspace.lookup(
                line_keys.groupBy(*DOCUMENT_KEY).agg(positions)
            )
            matched_docs = texts.join(by_document, DOCUMENT_KEY).withColumn(
                "lines", _split_lines()
            )
            content = _trim_padding(F.get("lines", "line_no")).alias("content")
            return matched_docs.select("lines", F.inline("places")).select(
                "item", content
            )

        sketches = (signatures or sql_signatures)(
            texts, shingle_chars, bands, band_rows
        )
        grouped = with_group_leaders(
            sketches,
            LINE_KEY,
            fetch_lines,
            threshold,
            workspace,
            hash_line_shingles,
            _get_slice_settings(spark),
        )
        duplicates = grouped.filter(F.col("leader") != F.struct(*LINE_KEY)).selectExpr(
            *LINE_KEY, "leader.doc_id AS kept_doc_id", "leader.line_no AS kept_line_no"
        )
        return materialize(duplicates)


def remove_lines(
    docs: DataFrame, duplicates: DataFrame, count_as: str = "removed_lines"
) -> DataFrame:
    """Remove `duplicates` from each `text` and store the removed line count in column `count_as`.

    All rows are returned, with their remaining lines unchanged and in order. A text with every
    line removed becomes empty, and a null text stays null.
    """
    line_numbers_col = get_unused_column_name(docs, "line_numbers")
    by_document = duplicates.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("line_no").alias(line_numbers_col)
    )
    removed_indices = F.col(line_numbers_col)

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: F.get(lines, index)), "\n"
        )

    column_updates = {
        "text": F.when(removed_indices.isNull(), F.col("text")).otherwise(
            let(_split_lines(), rebuild_text)
        ),
        count_as: F.coalesce(F.array_size(removed_indices), F.lit(0)),
    }
    joined = join_by_key(docs, broadcast_if_small(by_document), "left")
    return joined.withColumns(column_updates).drop(line_numbers_col)


def sql_signatures(
    texts: DataFrame, shingle_chars: int, bands: int, band_rows: int
) -> DataFrame:
    """Compute a 128-bit `digest` and the LSH `bands` for each non-blank line.

    Shingles are exploded into rows rather than held in arrays, so they stay in generated code.
    Repartitioning by document first lets all aggregations run in the task that makes the shingles.
    """
    line = _trim_padding(F.col("line"))
    chars = F.col("chars")
    line_struct = F.struct(
        F.xxhash64(line).alias("high"),
        F.xxhash64(F.lit(1), line).alias("low"),
        _encode_utf32(line).alias("chars"),
    )
    num_shingles = F.greatest(
        F.length(chars) / _BYTES_PER_CHAR - shingle_chars + 1, F.lit(1)
    )
    num_rounds = F.least(
        F.ceil(_PLACED_SHINGLES / num_shingles), F.lit(_MAX_BINNING_ROUNDS)
    ).cast("int")
    shingles = (
        texts.repartition(*DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, F.posexplode(_split_lines()).alias("line_no", "line"))
        .select(*LINE_KEY, F.inline(F.array(line_struct)))
        .filter(F.length(chars) > 0)
        .withColumn("deal", F.explode(F.sequence(F.lit(0), num_rounds - 1)))
        .withColumn("start", F.explode(_starts(chars, shingle_chars)))
        .withColumn(
            "shingle",
            F.xxhash64("deal", _slice_chars(chars, F.col("start"), shingle_chars)),
        )
        .withColumn("slot", _bits_to_index(F.col("shingle"), bands))
        .withColumn(
            "bin", _bits_to_index(F.shiftright("shingle", _CHOICE_BITS), band_rows)
        )
    )
    min_hashes = [
        F.expr(f"min(shingle) FILTER (WHERE slot = {slot})") for slot in range(bands)
    ]
    densified = [
        value.alias(f"band_{band}") for band, value in enumerate(_densify(min_hashes))
    ]
    digest = [
        F.expr(f"max({half}) FILTER (WHERE start = 1) AS {half}")
        for half in _DIGEST_HALVES
    ]
    bins = shingles.groupBy(*LINE_KEY, "deal", "bin").agg(*digest, *densified)
    digest_halves = [F.max(half).alias(half) for half in _DIGEST_HALVES]
    band_keys = F.array(*(F.bit_xor(f"band_{band}") for band in range(bands)))
    rounds = bins.groupBy(*LINE_KEY, "deal").agg(
        *digest_halves, band_keys.alias("keys")
    )
    ordered_keys = F.flatten(
        F.sort_array(F.collect_list(F.struct("deal", "keys")))["keys"]
    )
    lines = rounds.groupBy(*LINE_KEY).agg(
        F.struct(*digest_halves).alias("digest"), ordered_keys.alias("bands")
    )
    return lines.coalesce(get_shuffle_partitions(texts.sparkSession))


def _get_slice_settings(spark: SparkSession) -> dict[str, object]:
    """Return settings that keep partitions small enough for their bins to fit the fast hash map.

    That map holds one memory page. Extra bins fall back to the regular map, with the same result.
    """
    num_slices = get_shuffle_partitions(spark) * _SLICES_PER_PARTITION
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_slices,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SLICE_BYTES,
        "spark.sql.codegen.aggregate.map.twolevel.enabled": True,
        "spark.sql.codegen.aggregate.map.twolevel.partialOnly": False,
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": 18,
    }


def _bits_to_index(bits: Column, count: int) -> Column:
    """Map the low bits to an index in `[0, count)`. Modulo would require null checks."""
    return F.shiftright(bits.bitwiseAND((1 << _CHOICE_BITS) - 1) * count, _CHOICE_BITS)


def _densify(slots: list[Column]) -> list[Column]:
    """Fill each null slot with the first non-null value of the others, in a seeded random order."""
    rng, densified = random.Random(0), []
    for index, slot in enumerate(slots):
        other_slots = slots[:index] + slots[index + 1 :]
        densified.append(F.coalesce(slot, *rng.sample(other_slots, len(other_slots))))
    return densified


def _encode_utf32(line: Column) -> Column:
    """Encode as UTF-32 for random access to characters; UTF-8 must be scanned from the start."""
    return F.encode(line, "UTF-32")


def _starts(chars: Column, width: int) -> Column:
    last_start = F.greatest(F.length(chars) - width * _BYTES_PER_CHAR + 1, F.lit(1))
    return F.sequence(F.lit(1), last_start, F.lit(_BYTES_PER_CHAR))


def _slice_chars(chars: Column, start: Column, width: int) -> Column:
    return F.substring(chars, start, width * _BYTES_PER_CHAR)


def _hash_shingles(chars: Column, width: int) -> Column:
    return F.transform(
        _starts(chars, width),
        lambda start: F.xxhash64(_slice_chars(chars, start, width)),
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _trim_padding(line: Column) -> Column:
    """Trim padding, checking the ends first since trimming a character set scans the whole line."""
    is_padded = reduce(
        or_, [line.startswith(pad) | line.endswith(pad) for pad in PADDING]
    )
    return F.when(is_padded, F.btrim(line, F.lit(PADDING))).otherwise(line)
