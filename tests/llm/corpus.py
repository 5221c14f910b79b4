"""Synthetic test corpora and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Hashable, Iterable, Mapping
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_df

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = [
    *(
        "item",
        "root",
        "size",
        "line",
        "rank",
        "run",
        "text_hash",
        "decided_doc_id",
        "label",
    ),
    *("line_numbers", "row_number_place", "a.b"),
]


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "éü"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_words: int) -> str:
    """Return the text with `num_words` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_words):
        words[index] = random_text(rng.randrange(1 << 30), 1)
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, followed by `COLLIDING_COLUMNS` set to "kept"."""
    extra_columns = [F.lit("kept").alias(name) for name in COLLIDING_COLUMNS]
    return make_df(spark, "doc_id long, text string", rows).select("*", *extra_columns)


def with_colliding_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Expand rows to the `make_documents_df` layout, with extra values after the colliding columns."""
    return [(*row[:2], *["kept"] * len(COLLIDING_COLUMNS), *row[2:]) for row in rows]


def word_shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def lowest_connected(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_by_similarity(sets: Mapping[Hashable, set], threshold: str) -> dict:
    """Map each key to the lowest key reachable via pairs with Jaccard similarity >= `threshold`."""
    min_similarity = Fraction(threshold)
    edges = (
        (left, right)
        for left, right in combinations(sets, 2)
        if (overlap := len(sets[left] & sets[right]))
        and overlap >= min_similarity * (len(sets[left]) + len(sets[right]) - overlap)
    )
    return lowest_connected(sets, edges)
