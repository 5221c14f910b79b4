"""Fuzzy-match benchmark items in documents using q-gram filtering and banded alignment.

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least
m + 1 - q (k + 1) of its q-grams with the text, on at most k + 1 neighbouring diagonals. Counting
shared q-grams in overlapping diagonal bands, with a sliding window over every offset of an item,
therefore produces no false negatives and leaves few candidates to align.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.llm.documents import DOCUMENT_KEY, join_by_key, select_keyed_texts
from gustlake.llm.texts import (
    to_object_array,
    chunks,
    to_code_points,
    chunk_by_weight,
    map_texts,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    count_by_key,
    sanitize_text,
)
from gustlake.storage.intermediate import (
    broadcast_if_small,
    materialize,
    create_scratch_folder,
)
from gustlake.storage.locations import Location

# The benchmark is indexed in blocks of about this size, and a task loads one block at a time.
BLOCK_CHARS = 2 << 20

# A task reads each block once per batch of up to this many bytes of text.
_BYTES_PER_SCAN = 64 << 20

_LEAK_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_id", "start", "end", "edits")]
)
_LEAKS_SCHEMA = "array<struct<item_id: long, start: long, end: long, edits: long>>"

# These limits bound task memory regardless of how much a text overlaps the benchmark.
_CHUNK_BYTES = 1 << 20
_HITS_AT_ONCE = 1 << 20
_ANCHOR_BATCH_SIZE = 1 << 10

# Within an exact match, alignments start at the first character and then at this interval.
_ANCHOR_STRIDE = 16

_SPACE = ord(" ")
_TEXT_SEPARATOR = 0


@dataclass(frozen=True)
class MatchRule:
    """Criteria for treating a benchmark item as leaked.

    Matching is case-insensitive and collapses each run of non-alphanumeric characters to one space.
    A passage is any substring of an item with at least `passage_chars` characters; a shorter item
    is a single passage. An item has leaked if any passage occurs with at most `error_rate` edits
    per character. Edits in short passages are capped so that at least one q-gram stays intact.
    Items shorter than `min_chars` never match, because they can occur by chance.
    """

    error_rate: float = 0.1
    gram_chars: int = 8
    passage_chars: int = 50
    min_chars: int = 20

    def passage_sizes(self, length: int) -> range:
        """Return the passage sizes to try. If a longer one matches, so does one of its halves."""
        if length < max(self.min_chars, self.gram_chars):
            return range(0)
        return range(
            min(length, self.passage_chars), min(length + 1, 2 * self.passage_chars)
        )

    def edit_budget(self, length: int) -> int:
        return min(int(length * self.error_rate + 1e-9), length // self.gram_chars - 1)

    def shared_grams(self, length: int, gram_chars: int) -> int:
        """Return the minimum number of q-grams of this size that any match shares with an item."""
        sizes = self.passage_sizes(length)
        intact_counts = (
            size + 1 - gram_chars * (self.edit_budget(size) + 1) for size in sizes
        )
        return min(intact_counts, default=0)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document span that matches an item in `benchmark` (`item_id`, `text`).

    The output has `doc_id`, `text_hash`, `item_id`, the character offsets `start` and `end`
    (zero-based, end-exclusive) and `edits`, the minimum edit distance among the span's passages.
    Documents are scanned once regardless of benchmark size and are never shuffled.

    Null and empty texts never match, and long texts are not truncated. Null ids are preserved.
    Items with identical text all match, and duplicate documents are each reported. The result is
    empty if either input is empty. Other columns are ignored.
    """
    text = sanitize_text(F.col("text")).alias("text")
    items = benchmark.select(F.col("item_id").cast("long"), text).distinct()
    total_chars = items.agg(F.sum(F.length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_chars / block_chars)
    items = items.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    )
    with create_scratch_folder(docs.sparkSession) as scratch:
        index_store = PassageIndexStore.of(items, rule, scratch)
        leaks = map_texts(
            index_store.leaks, _LEAKS_SCHEMA, F.col("text"), _BYTES_PER_SCAN
        )
        return materialize(
            select_keyed_texts(docs).select(*DOCUMENT_KEY, F.inline(leaks))
        )


def mark_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add a `contaminated` flag and `leaked_items`, the distinct matched item count, to each row."""
    item_count = F.count_distinct(F.struct("item_id")).alias("leaked_items")
    counts = broadcast_if_small(leaks.groupBy(*DOCUMENT_KEY).agg(item_count))
    joined = join_by_key(docs.drop("leaked_items"), counts, "left")
    count = F.coalesce("leaked_items", F.lit(0))
    return joined.withColumns({"leaked_items": count, "contaminated": count > 0})


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows with no matches from `find_leaks`, preserving all columns."""
    contaminated_keys = broadcast_if_small(leaks.select(*DOCUMENT_KEY).distinct())
    return join_by_key(docs, contaminated_keys, "left_anti")


@dataclass(frozen=True)
class PassageIndexStore:
    """File store with one `PassageIndex` per benchmark block, written and read by executors."""

    system: arrow_fs.FileSystem
    paths: list[str]

    @classmethod
    def of(
        cls, items: DataFrame, rule: MatchRule, folder: Location
    ) -> PassageIndexStore:
        """Build and write an index of the (`item_id`, `text`) rows in each `block`."""
        filesystem, root = folder.create().for_tasks()

        def write_index(block: pa.Table) -> pa.Table:
            index = PassageIndex(
                block["item_id"].to_pylist(), block["text"].to_pylist(), rule
            )
            # Each task attempt writes a unique file, so output from failed attempts is never read.
            path = f"{root}/{uuid.uuid4().hex}"
            with filesystem.open_output_stream(path) as file:
                file.write(cloudpickle.dumps(index))
            return pa.table({"path": [path]})

        # Repartition explicitly, or AQE would coalesce blocks of a few megabytes into one task.
        partitioned = items.repartition(
            folder.spark.sparkContext.defaultParallelism, "block"
        )
        files = (
            partitioned.groupBy("block")
            .applyInArrow(write_index, "path string")
            .collect()
        )
        return cls(filesystem, [file.path for file in files])

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks for each text across all blocks."""
        leaks = [[] for _ in range(len(texts))]
        for path in self.paths:
            for text_leaks, block_leaks in zip(
                leaks, self._search(path, texts), strict=True
            ):
                text_leaks.extend(block_leaks)
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))

    def _search(self, path: str, texts: pa.Array) -> Iterator[list[dict]]:
        with self.system.open_input_file(path) as file:
            index = cloudpickle.loads(file.read())
        for chunk in chunks(texts, _CHUNK_BYTES):
            yield from index.leaks(chunk).to_pylist()


@dataclass(frozen=True)
class NormalizedTexts:
    """Texts normalized as described in `MatchRule` and concatenated, with separators around each.

    `origins` maps each character to its offset before normalization, where text `i` begins at
    `starts[i]`.
    """

    chars: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], gap: int) -> NormalizedTexts:
        code_points = to_code_points((" " * gap).join(["", *texts, ""]))
        char_map = np.full(int(code_points.max(initial=0)) + 1, _SPACE, np.uint32)
        for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
            if chr(code_point).isalnum():
                char_map[code_point] = ord(chr(code_point).casefold()[0])
        chars = char_map.take(code_points)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        gap_offsets = counts_to_offsets(lengths + gap)
        chars[concat_ranges(gap_offsets, np.full(len(gap_offsets), gap))] = (
            _TEXT_SEPARATOR
        )
        keep_mask = chars != _SPACE
        keep_mask[1:] |= chars[:-1] > _SPACE
        source_offsets = np.flatnonzero(keep_mask)
        return cls(
            chars.take(source_offsets), source_offsets, gap_offsets[:-1] + gap, lengths
        )

    def locate(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Map each normalized span to its text index and its offsets in the original text."""
        text_indices = (
            np.searchsorted(self.starts, self.origins[(starts + ends) // 2], "right")
            - 1
        )
        first_offsets, last_offsets = (
            self.origins[np.stack([starts, ends - 1])] - self.starts[text_indices]
        )
        return (
            text_indices,
            np.maximum(first_offsets, 0),
            np.minimum(last_offsets + 1, self.lengths[text_indices]),
        )


class PassageIndex:
    """An inverted index from q-grams to their offsets in concatenated benchmark items.

    An anchor is a q-gram shared by an item and a text, identified by its offset in the index and
    its position in the text.
    """

    def __init__(
        self, item_ids: Sequence[int | None], texts: Sequence[str], rule: MatchRule
    ):
        normalized = (
            NormalizedTexts.of(texts, gap=1)
            .chars.astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        items = [item.strip() for item in normalized.split(chr(_TEXT_SEPARATOR))[1:-1]]
        lengths = np.fromiter(map(len, items), np.int64, len(items))
        max_passage_chars = 2 * rule.passage_chars - 1
        self._item_ids = item_ids
        self._gram_chars = rule.gram_chars
        self._short_chars = rule.gram_chars // 2 + 1
        # No match can shift by this many diagonals or span a gap of this many characters.
        self._drift = rule.edit_budget(max_passage_chars) + 1
        # Every matching passage lies within this many characters of one of its anchors.
        self._reach = max_passage_chars + _ANCHOR_STRIDE
        self._budgets = np.array(
            [rule.edit_budget(size) for size in range(2 * self._reach + 1)]
        )

        self._chars = to_code_points("".join(items))
        self._starts = counts_to_offsets(lengths)
        self._items = counts_to_segment_ids(lengths).astype(np.int32)
        self._short_grams = self._short_grams_of(self._chars)
        sizes, size_indices = np.unique(lengths, return_inverse=True)

        def map_item_lengths(func: Callable[[int], int]) -> np.ndarray:
            return np.array([func(size) for size in sizes.tolist()], np.int64)[
                size_indices
            ]

        self._shortest = map_item_lengths(lambda size: rule.passage_sizes(size).start)
        self._needed = map_item_lengths(
            lambda size: rule.shared_grams(size, self._gram_chars)
        )
        self._short_needed = map_item_lengths(
            lambda size: rule.shared_grams(size, self._short_chars)
        )

        counts = np.where(self._shortest > 0, lengths - rule.gram_chars + 1, 0)
        offsets = concat_ranges(self._starts[:-1], counts)
        self._slot_bits = min(len(offsets).bit_length() + 4, 23)
        slots = self._slots(self._chars)[offsets]
        self._gram_offsets = offsets[np.argsort(slots)].astype(np.int32)
        slot_counts = np.bincount(slots, minlength=1 << self._slot_bits)
        self._is_used = slot_counts > 0
        self._first_grams = counts_to_offsets(slot_counts).astype(np.int32)

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks for each text, merging overlapping passages of the same item."""
        normalized = NormalizedTexts.of(to_object_array(texts), gap=self._drift)
        matches = []
        for anchors in self._anchors(normalized.chars):
            items, starts, ends, edits = self._align(normalized.chars, *anchors)
            text_indices, starts, ends = normalized.locate(starts, ends)
            matches += _merge_overlapping_matches(
                np.column_stack([text_indices, items, starts, ends, edits]).tolist()
            )
        leaks = [[] for _ in range(len(texts))]
        for text_index, item_index, start, end, edits in _merge_overlapping_matches(
            matches
        ):
            leaks[text_index].append((self._item_ids[item_index], start, end, edits))
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a slot. Collisions only inflate counts, so no matches are missed."""
        return (_hash_qgrams(chars, self._gram_chars) >> (32 - self._slot_bits)).astype(
            np.intp
        )

    def _short_grams_of(self, chars: np.ndarray) -> np.ndarray:
        """Hash each short q-gram, padding both ends to fit the window around any anchor."""
        hashes = (_hash_qgrams(chars, self._short_chars) >> 16).astype(np.uint16)
        return np.pad(hashes, self._reach + self._drift)

    def _anchors(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of offsets and positions for the anchors that pass both count filters."""
        slots = self._slots(chars)
        short_grams = self._short_grams_of(chars)
        positions = np.flatnonzero(self._is_used.take(slots))
        slots = slots[positions]
        slot_starts = self._first_grams[slots]
        counts = self._first_grams[slots + 1] - slot_starts
        for start, stop in (
            chunk_by_weight(counts, _HITS_AT_ONCE) if len(positions) else ()
        ):
            # Chunks overlap so that all hits of a match fall in the chunk where it starts.
            last_position = positions[stop - 1]
            chunk = slice(
                start,
                np.searchsorted(positions, last_position + self._reach + self._drift),
            )
            offsets = self._gram_offsets[
                concat_ranges(slot_starts[chunk], counts[chunk])
            ]
            anchors = self._window_starts(
                offsets, np.repeat(positions[chunk], counts[chunk])
            )
            anchors = anchors[
                :, (anchors[1] <= last_position) & ~self._is_inner(chars, *anchors)
            ]
            filtered_batches = [
                batch[:, self._share_short_grams(short_grams, *batch)]
                for batch in _iter_anchor_batches(anchors)
            ]
            anchors = np.hstack(filtered_batches or [anchors])
            yield from _iter_anchor_batches(
                anchors[:, self._is_same_gram(chars, *anchors)]
            )

    def _is_inner(
        self, chars: np.ndarray, offsets: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Flag hits already covered by a nearby earlier anchor in the same exact match."""
        is_off_stride = (
            offsets - self._starts[self._items[offsets]]
        ) % _ANCHOR_STRIDE != 0
        return is_off_stride & (self._chars[offsets - 1] == chars[positions - 1])

    def _is_same_gram(
        self, chars: np.ndarray, offsets: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compare q-grams exactly, since a hash collision next to a leak would widen its span."""
        steps = np.arange(self._gram_chars)[:, None]
        return (self._chars[offsets + steps] == chars[positions + steps]).all(axis=0)

    def _window_starts(self, offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the hits that start a window with enough hits in a single diagonal band.

        Two sets of bands, offset by half a band, ensure that every match fits within one band.
        """
        band_bits = (2 * self._drift - 1).bit_length()
        offset_bits = (len(self._chars) + self._reach).bit_length()
        band_width, packed_hits = 1 << band_bits, []
        for shift in (len(self._chars), len(self._chars) + band_width // 2):
            diagonals = positions - offsets + shift
            keys = (diagonals >> band_bits << offset_bits | offsets) << band_bits
            keys = np.sort(keys | diagonals & band_width - 1)
            rows = keys >> band_bits
            hit_offsets = rows & (1 << offset_bits) - 1
            last_indices = (
                np.arange(len(keys))
                + self._needed.take(self._items.take(hit_offsets))
                - 1
            )
            has_enough_hits = (last_indices < len(keys)) & (
                rows.take(last_indices, mode="clip") - rows < self._reach
            )
            keys = keys[has_enough_hits]
            hit_offsets = hit_offsets[has_enough_hits]
            diagonals = (
                keys >> (offset_bits + band_bits) << band_bits | keys & band_width - 1
            )
            packed_hits.append((diagonals - shift + hit_offsets) << 32 | hit_offsets)
        hits, _ = count_by_key(np.concatenate(packed_hits))
        return np.stack([hits & 0xFFFFFFFF, hits >> 32])

    def _share_short_grams(
        self, short_grams: np.ndarray, offsets: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Check whether the q-gram lemma's bound also holds for shorter q-grams around each anchor.

        A single shared long word can pass the first filter for a short passage, but fails this one.
        """
        width = 2 * (self._reach + self._drift)
        max_shift = self._drift - 1
        text_grams = sliding_window_view(short_grams, width)[positions].ravel()
        item_grams = sliding_window_view(self._short_grams, width)[offsets].ravel()
        count = len(text_grams) - 2 * max_shift
        is_shared = np.zeros(len(text_grams), bool)
        for diagonal in range(2 * max_shift + 1):
            is_shared[:count] |= (
                text_grams[diagonal : diagonal + count]
                == item_grams[max_shift : max_shift + count]
            )
        shared_counts = np.bitwise_count(
            np.packbits(is_shared.reshape(-1, width), axis=1)
        ).sum(axis=1)
        return shared_counts >= self._short_needed[self._items[offsets]]

    def _align(
        self, chars: np.ndarray, offsets: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the item, start, end and minimum edits for each anchor in a matching passage.

        Tries every split of the edit budget between the two sides of the anchor. The span comes
        from the best match, scored as its length minus a penalty of one q-gram per edit.
        """
        items = self._items[offsets]
        max_left = offsets - self._starts[items]
        max_right = self._starts[items + 1] - offsets
        item_before, text_before = self._extend(
            chars, offsets - 1, positions - 1, max_left, -1
        )
        item_after, text_after = self._extend(chars, offsets, positions, max_right, 1)
        edit_counts = np.arange(self._drift)
        left_edits, right_edits = np.nonzero(
            edit_counts[:, None] + edit_counts < self._drift
        )
        sizes = item_before[left_edits] + item_after[right_edits]
        edits = (left_edits + right_edits)[:, None]
        is_match = (sizes >= self._shortest[items]) & (edits <= self._budgets[sizes])
        best_splits = np.where(is_match, sizes - edits * self._gram_chars, -1).argmax(
            axis=0
        )
        anchors = np.arange(len(items))
        starts = np.maximum(
            positions - text_before[left_edits[best_splits], anchors], 0
        )
        ends = np.minimum(
            positions + text_after[right_edits[best_splits], anchors], len(chars)
        )
        min_edits = np.where(is_match, edits, self._drift).min(axis=0)
        return np.stack([items, starts, ends, min_edits])[:, is_match.any(axis=0)]

    def _extend(
        self,
        chars: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
        max_lengths: np.ndarray,
        direction: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item and text lengths of the longest extension per edit count and anchor.

        Runs a banded alignment in `direction`, one item character per step, vectorized over anchors.
        """
        max_shift = self._drift - 1
        band_width = 2 * self._drift - 1
        steps = np.arange(self._reach + band_width)[:, None]
        text_chars = chars.take(
            positions + direction * (steps - max_shift), mode="clip"
        )
        item_chars = self._chars.take(
            offsets + direction * steps[: self._reach], mode="clip"
        )
        diagonals = np.arange(band_width) - max_shift
        distances = np.empty((self._reach + 1, band_width, len(positions)), np.int16)
        distances[0] = np.where(diagonals < 0, self._drift, diagonals)[:, None]
        insertions = [1 << bit for bit in range(max_shift.bit_length())]
        for step, (previous, current) in enumerate(pairwise(distances)):
            np.add(
                previous,
                text_chars[step : step + band_width] != item_chars[step],
                out=current,
            )
            np.minimum(current[:-1], previous[1:] + 1, out=current[:-1])
            for count in insertions:
                np.minimum(
                    current[count:], current[:-count] + count, out=current[count:]
                )
        min_edits = distances[1:].min(axis=1)
        sizes = np.minimum(
            [(min_edits <= edits).sum(axis=0) for edits in range(self._drift)],
            max_lengths,
        )
        return (
            sizes,
            sizes
            + diagonals[distances[sizes, :, np.arange(len(positions))].argmin(axis=2)],
        )


def _hash_qgrams(chars: np.ndarray, gram_chars: int) -> np.ndarray:
    count = max(len(chars) - gram_chars + 1, 0)
    hashes = np.zeros(count, np.uint32)
    for shift in range(gram_chars):
        hashes += chars[shift : shift + count]
        hashes *= 0x9E3779B1
    return hashes


def _merge_overlapping_matches(matches: list[list[int]]) -> list[list[int]]:
    """Merge overlapping [text, item, start, end, edits] rows for the same text and item."""
    merged = []
    for text_index, item_index, start, end, edits in sorted(matches):
        if (
            merged
            and merged[-1][:2] == [text_index, item_index]
            and start <= merged[-1][3]
        ):
            *_, start, previous_end, previous_edits = merged.pop()
            end = max(end, previous_end)
            edits = min(edits, previous_edits)
        merged.append([text_index, item_index, start, end, edits])
    return merged


def _iter_anchor_batches(anchors: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, anchors.shape[1], _ANCHOR_BATCH_SIZE):
        yield anchors[:, start : start + _ANCHOR_BATCH_SIZE]
