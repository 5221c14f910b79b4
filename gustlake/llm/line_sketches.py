"""Arrow-based line signatures, a faster alternative to `line_dedup.sql_signatures`.

Spark SQL must pass every shingle through a hash aggregate, which costs more than all other line
deduplication steps combined. This module replaces only the signature step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.llm.documents import DOCUMENT_KEY
from gustlake.llm.line_dedup import LINE_KEY, PADDING
from gustlake.llm.sketches import SUMMARY_SCHEMA, summarize_sets
from gustlake.llm.texts import (
    to_object_array,
    to_code_points,
    build_list_array,
    map_texts,
    counts_to_offsets,
    concat_ranges,
)

# Each character produces a shingle, so chunks must be small to fit in the CPU cache.
_CHUNK_BYTES = 512 << 10


def arrow_signatures(
    texts: DataFrame, shingle_chars: int, bands: int, band_rows: int
) -> DataFrame:
    """Compute a `digest` and the LSH `bands` for each non-blank line."""

    def sketch_lines(chunk: pa.Array) -> pa.Array:
        line_lists = pc.split_pattern(chunk, "\n")
        shingle_counts, shingles = _hash_shingles(
            pc.ascii_trim(line_lists.flatten(), PADDING), shingle_chars
        )
        line_counts = pc.list_value_length(line_lists).to_numpy()
        return build_list_array(
            line_counts, summarize_sets(shingle_counts, shingles, bands, band_rows)
        )

    sketches = map_texts(
        sketch_lines, f"array<{SUMMARY_SCHEMA}>", F.col("text"), _CHUNK_BYTES
    )
    lines = texts.select(*DOCUMENT_KEY, F.posexplode(sketches).alias("line_no", "line"))
    return lines.filter("line.size > 0").select(*LINE_KEY, "line.digest", "line.bands")


def _hash_shingles(lines: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's count of `width`-character shingles and a flat array of their hashes."""
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
    # Pad each line with line feeds so that a short line still yields one full-width shingle.
    chars = to_code_points(
        ("\n" * (width - 1)).join([*to_object_array(lines), ""])
    ).astype(np.uint64)
    hashes = np.zeros(len(chars) - width + 1, np.uint64)
    for offset in range(width):
        hashes *= 0x9E3779B97F4A7C15
        hashes += chars[offset : offset + len(hashes)]
    shingle_counts = np.maximum(lengths - width + 1, lengths > 0)
    return (
        shingle_counts,
        hashes[
            concat_ranges(counts_to_offsets(lengths + width - 1)[:-1], shingle_counts)
        ],
    )
