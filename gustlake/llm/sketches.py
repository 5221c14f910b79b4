"""Vectorized fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

The sketch has the same concentration bounds as MinHash, but computing t coordinates takes
O(n + t log t) instead of O(n t). Sets are passed as their `sizes` and a flat array of hashed
`shingles`.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from gustlake.llm.texts import (
    build_list_array,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
)

SUMMARY_SCHEMA = "struct<size: long, digest: binary, bands: array<long>>"

_EMPTY_BIN = np.iinfo(np.uint64).max


def compute_similarity_sketches(
    sizes: np.ndarray, shingles: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return a sketch with `num_bins` coordinates for each set, one sketch per row.

    The probability that two sketches match at a coordinate equals the sets' Jaccard similarity.

    Each round hashes every element into a bin, and each bin keeps the minimum value from the first
    round that hits it. A set is skipped once all its bins are filled. After `num_bins` rounds, all
    elements are assigned to each bin in turn, which guarantees that every coordinate of a
    non-empty set is filled.
    """
    sketches = np.full((len(sizes), num_bins), _EMPTY_BIN, np.uint64)
    active_sets = np.flatnonzero(sizes)
    row_offsets = counts_to_segment_ids(sizes) * num_bins
    for round_idx, seed in enumerate(
        mix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    ):
        if not len(active_sets):
            break
        hashes = mix64(shingles + seed)
        random_bins = ((hashes >> 32) * num_bins >> 32).view(np.int64)
        bins = random_bins if round_idx < num_bins else round_idx - num_bins
        np.minimum.at(
            sketches.reshape(-1),
            row_offsets + bins,
            hashes & 0xFFFFFFFF | round_idx << 32,
        )
        has_empty_bins = sketches[active_sets].max(axis=1) == _EMPTY_BIN
        if not has_empty_bins.all():
            mask = np.repeat(has_empty_bins, sizes[active_sets])
            active_sets = active_sets[has_empty_bins]
            shingles = shingles[mask]
            row_offsets = row_offsets[mask]
    return sketches


def summarize_sets(
    sizes: np.ndarray, shingles: np.ndarray, num_bands: int, rows_per_band: int
) -> pa.Array:
    """Return the size, 128-bit digest and LSH band keys of each set."""
    bands = compute_similarity_sketches(
        sizes, shingles, num_bands * rows_per_band
    ).reshape(-1, rows_per_band)
    keys = np.zeros(len(bands), np.uint64)
    for coordinate in bands.T:
        keys = mix64(keys + coordinate)
    bounds = pairwise(counts_to_offsets(sizes).tolist())
    digests = [
        xxhash.xxh3_128_digest(shingles[start:stop].tobytes()) for start, stop in bounds
    ]
    band_keys = build_list_array(np.full(len(sizes), num_bands), keys.view(np.int64))
    columns = [pa.array(sizes), pa.array(digests, pa.binary()), band_keys]
    return pa.StructArray.from_arrays(columns, ["size", "digest", "bands"])
