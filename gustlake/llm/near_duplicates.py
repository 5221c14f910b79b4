"""Near-duplicate detection using fast similarity sketching, LSH banding and exact verification."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.llm.documents import DOCUMENT_KEY, join_by_key, select_keyed_texts
from gustlake.llm.linking import with_group_leaders
from gustlake.llm.sketches import SUMMARY_SCHEMA, summarize_sets
from gustlake.llm.texts import (
    build_list_array,
    map_texts,
    counts_to_offsets,
    concat_ranges,
    split_words,
    hash_windows,
)
from gustlake.llm.workspace import Workspace, open_workspace
from gustlake.storage.intermediate import broadcast_if_small, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Sketch values per LSH band. Higher values give fewer false positives but require more bands.
BAND_ROWS = 6

# Maximum probability that a pair exactly at the threshold shares no band. Determines the band count.
MAX_FALSE_NEGATIVE_RATE = 1e-6


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    Each document is represented by its set of `shingle_words`-word shingles after ASCII
    lowercasing; a shorter text produces one shingle. Documents are linked if their Jaccard
    similarity, computed on the full sets of 64-bit shingle hashes, is at least `threshold`. Each
    connected component is identified by its lowest document id, and that document is kept.

    A null or blank text has no shingles and forms its own component. Texts are never truncated.
    A row with a null id is never linked, has a null component and is kept. Duplicate rows get the
    same result, empty input returns no rows, and other columns are ignored.
    """
    with open_workspace(docs.sparkSession) as workspace:
        groups = _assign_groups(docs, shingle_words, threshold, band_rows, workspace)
        return materialize(groups.drop("text_hash"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as `kept`, with all their columns.

    Rows with the same id and text count as one document and are kept or dropped together.
    """
    with open_workspace(docs.sparkSession) as workspace:
        groups = _assign_groups(docs, shingle_words, threshold, band_rows, workspace)
        duplicate_keys = broadcast_if_small(
            groups.filter("NOT kept").select(*DOCUMENT_KEY)
        )
    return join_by_key(docs, duplicate_keys, "left_anti")


def compute_band_count(threshold: float, band_rows: int) -> int:
    """Return the number of bands needed to meet `MAX_FALSE_NEGATIVE_RATE` at the threshold."""
    if not 0 < threshold < 1:
        return 1
    return math.ceil(
        math.log(MAX_FALSE_NEGATIVE_RATE) / math.log1p(-(threshold**band_rows))
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each text's shingle set, and a flat array of each set's sorted hashes."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = words.counts()
    # Zero-pad each text so that a short text still produces one full shingle.
    starts = counts_to_offsets(word_counts + shingle_words - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = words.hashes()
    window_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingles = hash_windows(padded, shingle_words)[
        concat_ranges(starts[:-1], window_counts)
    ]

    offsets = counts_to_offsets(window_counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][window_counts > 0]] = True
    return np.diff(counts_to_offsets(is_first)[offsets]), shingles[is_first]


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    band_rows: int,
    workspace: Workspace,
) -> DataFrame:
    num_bands = compute_band_count(threshold, band_rows)
    texts = select_keyed_texts(docs)

    def compute_sketches(batch: pa.Array) -> pa.Array:
        return summarize_sets(
            *build_shingle_sets(batch, shingle_words), num_bands, band_rows
        )

    def compute_shingles(batch: pa.Array) -> pa.Array:
        sizes, shingles = build_shingle_sets(batch, shingle_words)
        return build_list_array(sizes, shingles.view(np.int64))

    def fetch_contents(candidates: DataFrame) -> DataFrame:
        content = map_texts(compute_shingles, "array<long>", F.col("text")).alias(
            "content"
        )
        return texts.join(workspace.lookup(candidates), DOCUMENT_KEY).select(
            "item", content
        )

    summary = map_texts(compute_sketches, SUMMARY_SCHEMA, F.col("text"))
    sketches = texts.select(*DOCUMENT_KEY, summary.alias("set")).select(
        *DOCUMENT_KEY, "set.*"
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    sketches = sketches.withColumn("digest", F.when(is_eligible, F.col("digest")))
    component_id = F.coalesce("leader.doc_id", "doc_id")
    return with_group_leaders(
        sketches, DOCUMENT_KEY, fetch_contents, threshold, workspace
    ).select(
        *DOCUMENT_KEY,
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )
