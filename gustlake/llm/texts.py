"""Executor-side text utilities on flat arrays: chunking, word splitting and n-gram hashing."""

from __future__ import annotations

import ctypes
import string
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text a task processes at a time. A longer text starts a new chunk and is never split.
CHUNK_BYTES = 2 << 20
_BYTES_PER_ROW = 256

_SPACE, _LETTER, _MARK = range(3)


def _build_byte_class_table(punctuation_class: int) -> bytes:
    char_classes = dict.fromkeys(string.whitespace, _SPACE)
    char_classes |= dict.fromkeys(string.punctuation, punctuation_class)
    return bytes(char_classes.get(chr(byte), _LETTER) for byte in range(256))


# ASCII punctuation handling modes for `split_words`. ASCII whitespace always separates words.
PUNCTUATION_ATTACHED = _build_byte_class_table(_LETTER)
PUNCTUATION_AS_WORDS = _build_byte_class_table(_MARK)
PUNCTUATION_DROPPED = _build_byte_class_table(_SPACE)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts. Text `i` is `codes[offsets[i]:offsets[i + 1]]`.

    Codes index into `vocabulary`, so each distinct word's properties are computed once per chunk.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return counts_to_segment_ids(self.counts())

    def hashes(self) -> np.ndarray:
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest,
            to_object_array(self.vocabulary.cast("large_binary")),
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]


def sanitize_text(text: Column) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of sanitized text in an Arrow UDF that returns `return_type`."""

    def process_batch(texts: pa.Array) -> pa.Array:
        result = pa.concat_arrays([func(chunk) for chunk in chunks(texts, chunk_bytes)])
        _release_memory()
        return result

    return F.arrow_udf(process_batch, return_type)(sanitize_text(text))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    for start, stop in chunk_by_weight(sizes, chunk_bytes):
        yield texts[start:stop]


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return the bounds of chunks whose weight, excluding the first element, is at most `limit`."""
    split_points = np.flatnonzero(np.diff(np.cumsum(weights) // limit)) + 1
    return pairwise([0, *split_points.tolist(), len(weights)])


def split_words(
    texts: pa.Array, byte_class_table: bytes = PUNCTUATION_ATTACHED
) -> EncodedWords:
    data, text_offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(byte_class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    starts = bounds[:-1]
    is_word = byte_classes[starts] != _SPACE
    runs = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(bounds), pa.py_buffer(data)
    )
    words = runs.filter(is_word).dictionary_encode()
    offsets = np.searchsorted(starts[is_word], text_offsets)
    return EncodedWords(
        words.dictionary, words.indices.to_numpy().astype(np.intp), offsets
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and each string's offsets into them."""
    offsets = counts_to_offsets(pc.binary_length(values).to_numpy())
    if offsets[-1] == 0:
        return np.empty(0, np.uint8), offsets
    # Concatenation copies the data, so the buffer starts at offset 0 even if `values` is a slice.
    return (
        np.frombuffer(pa.concat_arrays([values]).buffers()[2], np.uint8, offsets[-1]),
        offsets,
    )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def to_object_array(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each string in `value_set`, or -1 if it is not found."""
    return pc.index_in(values, value_set.cast(values.type)).fill_null(-1).to_numpy()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to the segment index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at `starts[i]` and have length `counts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and their counts."""
    return np.unique(keys, return_counts=True)


def build_list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `window_size` hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.full(num_windows, window_size, np.uint64)
    for shift in range(window_size):
        combined = mix64(combined + hashes[shift : shift + num_windows])
    return combined


def _release_memory() -> None:
    """Release freed memory to the OS so workers do not retain each operator's peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
