"""Tests for benchmark leak detection, checked against a full alignment of every passage with every text."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from gustlake.llm import decontamination
from gustlake.llm.decontamination import (
    MatchRule,
    PassageIndex,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from tests.comparing import assert_rows
from tests.llm.corpus import make_documents_df, random_text, with_colliding_columns
from tests.samples import make_df

ITEM_DDL = "item_id long, text string"


def min_edit_distance(item: str, text: str, rule: MatchRule) -> int | None:
    """Return the minimum edit distance over passages of any offset and size within their edit budget."""
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1, dtype=np.int16)
    mismatches = np.array(list(item), "U1")[:, None] != text_chars
    distances = np.zeros((len(item), len(text) + 1), np.int16)
    within_budget = []
    for size in range(1, len(item) + 1):
        distances = distances[: len(item) - size + 1]
        costs = np.minimum(
            distances[:, :-1] + mismatches[size - 1 :], distances[:, 1:] + 1
        )
        distances = (
            np.minimum.accumulate(
                np.hstack([distances[:, :1] + 1, costs]) - offsets, axis=1
            )
            + offsets
        )
        if size >= min(
            len(item), rule.passage_chars
        ) and distances.min() <= rule.edit_budget(size):
            within_budget.append(distances.min())
    return min(within_budget, default=None)


def leaks_of(item: str, texts: list[str]) -> list[list[dict]]:
    return PassageIndex([1], [item], MatchRule()).leaks(pa.array(texts)).to_pylist()


def add_typos(text: str, count: int, rng: random.Random) -> str:
    # Generate synthetic corruption with random insertions, substitutions and deletions.
    for _ in range(count):
        position = rng.randrange(len(text))
        inserted, num_deleted = rng.choice([("x", 0), ("x", 1), ("", 1)])
        text = text[:position] + inserted + text[position + num_deleted :]
    return text


@pytest.mark.parametrize("hits_at_once", [50, 1 << 20])
def test_filter_has_no_false_negatives_or_false_positives(monkeypatch, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)
    rule = MatchRule()

    def random_letters(count: int) -> str:
        return "".join(rng.choices("abc", k=count))

    items = [random_letters(length) for length in (20, 41, 80, 100, 250)]
    texts = [
        random_letters(rng.choice([0, 3, 90]))
        + add_typos(item, rng.randint(0, len(item) // 5), rng)
        + random_letters(rng.choice([0, 60]))
        for item in items * 12
    ]
    texts += [items[3][:50], items[3][50:], ""]
    expected = {}
    for text_index, text in enumerate(texts):
        for item_id, item in enumerate(items):
            if (edits := min_edit_distance(item, text, rule)) is not None:
                expected[text_index, item_id] = edits

    leaks = (
        PassageIndex(range(len(items)), items, rule).leaks(pa.array(texts)).to_pylist()
    )
    actual = {
        (text_index, leak["item_id"]): leak["edits"]
        for text_index, text_leaks in enumerate(leaks)
        for leak in sorted(text_leaks, key=lambda leak: -leak["edits"])
    }
    assert actual == expected and 20 < len(actual) < 55


@pytest.mark.parametrize("words", [18, 30, 70])
@pytest.mark.parametrize("size", [51, 75])
def test_finds_excerpt_at_every_offset(words, size):
    item = random_text(5, words)
    padding = "0123456789" * 3
    texts = [
        padding + item[start : start + size] + padding
        for start in range(len(item) - size + 1)
    ]
    leak = {"item_id": 1, "start": len(padding), "end": len(padding) + size, "edits": 0}
    assert texts and leaks_of(item, texts) == [[leak]] * len(texts)


def test_finds_item_with_missing_middle_line():
    first = random_text(6, 11)
    middle = random_text(7, 8)
    last = random_text(8, 11)
    assert all(
        leaks_of(
            f"{first}\n{middle}\n{last}", [f"{random_text(9, 30)}\n{first}\n{last}"]
        )
    )


def test_long_passage_allows_contiguous_edits_up_to_budget():
    # Every minimum-length passage contains all of these synthetic edits and exceeds its own budget.
    item = random_text(10, 30).replace(" ", "")[:80]
    within_budget, over_budget = (
        item[:36] + "0" * edits + item[36 + edits :] for edits in (8, 9)
    )
    leak = {"item_id": 1, "start": 0, "end": 80, "edits": 8}
    assert leaks_of(item, [within_budget, over_budget]) == [[leak], []]


def test_locates_leaks_and_drops_or_marks_contaminated_documents(spark):
    item = random_text(1, 25)
    essay = random_text(2, 400)
    filler = random_text(3, 300_000)
    items = [(1, item), (1, item), (None, essay), (3, None), (4, ""), (5, "too short")]
    reformatted = item.upper().replace(" ", "!!\n ")
    clean = [
        (10, None),
        (11, ""),
        (12, item[:40]),
        (13, "too short"),
        (None, random_text(4, 50)),
    ]
    contaminated = [
        *[(20, item)] * 2,
        (21, f"😀 {reformatted}?"),
        (22, f"{filler} {item}"),
        (23, item[:60]),
        (None, essay[500:800]),
    ]
    docs = make_documents_df(spark, [*clean, *contaminated])
    leaks = find_leaks(docs, make_df(spark, ITEM_DDL, items), block_chars=1500)

    trailing_leak = 22, len(filler) + 1, len(filler) + 1 + len(item), 0
    assert_rows(
        leaks.filter("item_id = 1").select("doc_id", "start", "end", "edits"),
        [
            *[(20, 0, len(item), 0)] * 2,
            (21, 2, 2 + len(reformatted), 0),
            trailing_leak,
            (23, 0, 60, 0),
        ],
    )
    assert_rows(drop_contaminated(docs, leaks), with_colliding_columns(clean))
    marked = [
        *((*row, 0, False) for row in clean),
        *((*row, 1, True) for row in contaminated),
    ]
    assert_rows(mark_contaminated(docs, leaks), with_colliding_columns(marked))


def test_scans_documents_once_regardless_of_block_count(spark):
    rows = [(seed, random_text(seed, 30)) for seed in range(12)]
    combined_doc = 99, "\n".join(text for _, text in rows)
    docs = make_documents_df(spark, [*rows, combined_doc])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = docs.select("doc_id", "text").mapInArrow(
        count_rows, "doc_id long, text string"
    )
    leaks = find_leaks(docs, make_df(spark, ITEM_DDL, rows), block_chars=500)

    expected = [(doc_id, item_id) for item_id, _ in rows for doc_id in (item_id, 99)]
    assert_rows(leaks.select("doc_id", "item_id"), expected)
    assert rows_read.value == len(rows) + 1


def test_returns_no_leaks_when_either_table_is_empty(spark):
    rows = [(1, random_text(1, 30))]
    assert find_leaks(
        make_documents_df(spark, rows), make_df(spark, ITEM_DDL, [])
    ).isEmpty()
    assert find_leaks(
        make_documents_df(spark, []), make_df(spark, ITEM_DDL, rows)
    ).isEmpty()
