"""Tests for tokenization and packing: round trips, and plans checked against a bin-by-bin reference."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from gustlake.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from gustlake.llm.queries import TOKENIZER_FILE, packed_documents
from gustlake.llm.tables import read_table
from gustlake.llm.tokens import tokenize_pieces
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import make_documents_df, random_text
from tests.samples import make_df


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_chunks(
    rows: list[tuple], tokenizer_path: str, max_tokens: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            piece_tokens = token_ids[start : start + max_tokens]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def reference_bin_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(current_bin) > 1:
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(length)
                remaining.remove(length)
        bins.append(sorted(current_bin))
    return bins


def planned_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    plan = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements()) for pattern, repeats in plan for _ in range(repeats)
    ]


@pytest.mark.parametrize("seed", range(8))
def test_plan_matches_reference_bin_packing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 61), 4 + 5 * seed), k=120)
    assert planned_bins(lengths, 60) == reference_bin_packing(lengths, 60)


def test_swap_uses_fewer_bins_than_greedy_packing():
    assert planned_bins([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4]] * 2


def test_plan_size_does_not_grow_with_corpus_size():
    plan = list(
        best_two_fit({length: 10**12 // length for length in range(1, 513)}, 512)
    )
    assert len(plan) < 4 * 512


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_tokens_round_trip_through_packed_sequences(spark, name):
    edge_cases = [
        None,
        "",
        " \n",
        "It's 12\u00a0É\u0301 \u0301x\x1cy <|endoftext|>ΟΣ 😀",
        "x" * 9000,
    ]
    rows = list(
        enumerate([*edge_cases, *(random_text(seed, seed) for seed in range(40))])
    )
    rows += [rows[-1], (None, "no id")]
    pieces = tokenize_pieces(
        make_documents_df(spark, rows), tokenizer_file(name), 64, end_id=1
    )
    packed = pack_pieces(pieces.selectExpr("*", "'kept' AS rank", "'kept' AS run"), 64)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}

    restored = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]),
        )
        for row in packed.filter("rank = 'kept' AND run = 'kept'").collect()
    ]
    assert_rows(restored, reference_chunks(rows, tokenizer_file(name), 64))
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(len(row.ids) for row in sequences.values()) == 4 * 64


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark):
    pieces = tokenize_pieces(
        make_documents_df(spark, []), tokenizer_file(), 8, end_id=1
    )
    assert pack_pieces(pieces, 8).isEmpty()
    invalid_pieces = make_df(
        spark, "doc_id long, piece int, length long", [(0, 0, 9), (1, 0, None)]
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(invalid_pieces, 8)


def test_query_uses_near_minimal_sequence_count(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.001"
    rows = collect_rows(
        read_table(spark, dataset_dir, "documents").select("doc_id", "text")
    )
    pieces = reference_chunks(rows, tokenizer_file(), 4096)
    packed = collect_rows(packed_documents(spark, dataset_dir))
    assert_rows(
        [row[:5] for row in packed], [(*row[:4], zlib.crc32(row[4])) for row in pieces]
    )
    assert len({row[5] for row in packed}) < sum(row[3] for row in pieces) / 4096 + 2
