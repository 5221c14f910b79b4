"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gustlake.llm.texts import (
    to_object_array,
    chunks,
    flatten_bytes,
    build_list_array,
    map_texts,
    counts_to_offsets,
    lookup_indices,
    concat_ranges,
    split_words,
)

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_TYPE = np.dtype("<u4")

# Size limit of each worker's word-to-ids cache. Uncached words are tokenized again when they recur.
_MAX_CACHE_BYTES = 48 << 20
_CHUNK_BYTES = 4 << 20
_PROBE_TEXT = "A probe's  words,\n\t1 22 (spaced) - oddly\r\n"


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str | Path, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize documents into rows of `doc_id`, `piece`, `start`, `length` and binary `ids`.

    Each document is encoded without special tokens and terminated with `end_id`. Only documents
    longer than `max_tokens` are split, into full-length pieces and a remainder. `start` is the
    piece's token offset within its document. `tokenizer_file` must be in the `tokenizers` package
    format and is read only on the driver.

    Null or empty text produces just `end_id`. Every row is tokenized, including duplicates and
    rows with a null id. Empty input produces empty output, and other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError(f"A piece must hold at least one token: {max_tokens}")
    definition = Path(tokenizer_file).read_text("utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_chunk(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return _split_into_pieces(*state["encoder"].encode(texts), max_tokens, end_id)

    pieces = map_texts(tokenize_chunk, "array<binary>", F.col("text"), _CHUNK_BYTES)
    return docs.select("doc_id", F.posexplode(pieces).alias("piece", "ids")).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_tokens}L AS start",
        f"length(ids) div {TOKEN_TYPE.itemsize} AS length",
        "ids",
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace."""

    def __init__(self, definition: str):
        # Spark allocates one core per task, and each extra thread would use additional memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema(
            {"word": pa.large_string(), "ids": pa.large_binary()}
        ).empty_table()
        text_ids, *ids_per_word = self._tokenize(
            pa.array([_PROBE_TEXT, *_PROBE_TEXT.split()])
        ).to_pylist()
        self._ignores_space = text_ids == b"".join(ids_per_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if self._ignores_space:
            words = split_words(texts)
            data, offsets = flatten_bytes(
                self._recall(words.vocabulary).take(words.codes)
            )
            offsets = offsets[words.offsets]
        else:
            data, offsets = flatten_bytes(self._tokenize(texts))
        return data.view(TOKEN_TYPE), offsets // TOKEN_TYPE.itemsize

    def _recall(self, words: pa.Array) -> pa.Array:
        word_indices = lookup_indices(self._known["word"], words)
        hit_indices = word_indices[word_indices >= 0]
        is_cache_miss = np.ones(len(words), bool)
        is_cache_miss[hit_indices] = False
        new_words = words.filter(is_cache_miss)
        new_ids = self._tokenize(new_words)
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(word_indices >= 0).chunks, new_ids]
        )
        if len(new_words) and self._known.nbytes < _MAX_CACHE_BYTES:
            new_entries = pa.table([new_words, new_ids], schema=self._known.schema)
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.take(np.append(hit_indices, np.flatnonzero(is_cache_miss)).argsort())

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        ids, counts = [], []
        for chunk in chunks(texts):
            batch = to_object_array(chunk).tolist()
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                counts.append(len(encoding))
        return _as_binary(np.array(ids, TOKEN_TYPE), counts_to_offsets(counts))


def _split_into_pieces(
    ids: np.ndarray, offsets: np.ndarray, max_tokens: int, end_id: int
) -> pa.Array:
    ids_with_eos = np.insert(ids, offsets[1:], end_id)
    lengths = np.diff(offsets) + 1
    counts = -(-lengths // max_tokens)
    piece_indices = concat_ranges(np.zeros_like(counts), counts)
    starts = (
        np.repeat(counts_to_offsets(lengths)[:-1], counts) + piece_indices * max_tokens
    )
    return build_list_array(
        counts,
        _as_binary(ids_with_eos, np.append(starts, len(ids_with_eos))).cast(
            pa.binary()
        ),
    )


def _as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * TOKEN_TYPE.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
