"""Tests for near-duplicate document detection, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest

from gustlake.llm import linking
from gustlake.llm.components import connected_components
from gustlake.llm.expected import NEAR_DUPLICATE_DOCUMENTS_SQL
from gustlake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from gustlake.llm.queries import near_duplicate_documents
from gustlake.llm.sketches import compute_similarity_sketches
from gustlake.llm.workspace import open_workspace
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    lowest_connected,
    cluster_by_similarity,
    random_text,
    with_colliding_columns,
    word_shingles,
)
from tests.samples import make_df


def test_groups_match_brute_force_clustering(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_SHINGLES", 2000)
    original = random_text(1, 120)
    long_text = random_text(2, 60_000)
    boundary_words = random_text(3, 22).split()
    chain = [random_text(4, 60)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 1))
    texts = [
        *(replace_random_words(original, seed, 2 + seed % 4) for seed in range(80)),
        *[original] * 40,
        *chain,
        *(
            " ".join(boundary_words[:count]) for count in (22, 19, 15)
        ),  # The first two share 17 of 20 shingles.
        *(long_text, replace_random_words(long_text, 0, 50)),
        *(
            None,
            "",
            " \n",
            "",
            "One two",
            "one\tTWO ",
            "one",
            "É",
            "é",
            "a a a a",
            "a a a",
        ),
    ]
    random.Random(0).shuffle(texts)
    shingles = {index - 5: word_shingles(text, 3) for index, text in enumerate(texts)}
    roots = cluster_by_similarity(shingles, "0.85")
    expected = [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    ]

    rows = list(zip(shingles, texts))
    docs = make_documents_df(spark, [*rows, *rows[:9], (None, original)])
    assert_rows(
        find_near_duplicate_groups(docs, shingle_words=3, threshold=0.85),
        [*expected, *expected[:9], (None, 118, None, True)],
    )


def test_links_similar_bucket_members_that_differ_from_pivot(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_SHINGLES", 600)
    monkeypatch.setattr("gustlake.llm.workspace.MAX_BROADCAST_BYTES", 0)
    rng = random.Random(1)
    shingle_pools = [[rng.getrandbits(63) for _ in range(20)] for _ in range(15)]
    shingles = {
        key: rng.sample(shingle_pools[key % 15], 18 - key % 2) for key in range(45)
    }
    shingles_df = make_df(spark, "key long, content array<long>", shingles.items())
    single_bucket_df = shingles_df.selectExpr(
        "key", "key AS digest", "array(7L) AS bands"
    )

    def fetch_content(candidates):
        return candidates.join(shingles_df, "key").select("item", "content")

    with open_workspace(spark) as workspace:
        grouped = linking.with_group_leaders(
            single_bucket_df, ["key"], fetch_content, 0.8, workspace
        )
        actual = dict(
            collect_rows(grouped.selectExpr("key", "coalesce(leader.key, key)"))
        )
    assert actual == cluster_by_similarity(
        {key: set(hashes) for key, hashes in shingles.items()}, "0.8"
    )
    assert 15 < len(set(actual.values())) < 40


def test_long_chain_forms_single_component(spark):
    edges = [*((node + 1, node) for node in range(200)), (500, 501), (501, 500), (7, 7)]
    with open_workspace(spark) as workspace:
        edges_df = make_df(spark, "item long, other long", edges)
        roots = dict(collect_rows(connected_components(edges_df, workspace)))
    assert lowest_connected(roots, roots.items()) == lowest_connected(roots, edges)
    assert len(roots) == 203 and not workspace.folder.exists()


def test_drop_near_duplicates_keeps_lowest_id_and_all_columns(spark):
    text = random_text(1, 200)
    retained = [
        (1, text),
        (1, text),
        (2, random_text(2, 9)),
        (None, text),
        (4, None),
        (5, None),
    ]
    docs = make_documents_df(
        spark, [*retained, (2, text), (3, replace_random_words(text, 0, 1))]
    )
    assert_rows(drop_near_duplicates(docs), with_colliding_columns(retained))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("shared, own", [(1, 1), (16, 2), (3000, 1000)])
def test_sketches_fill_every_slot_and_estimate_jaccard_similarity(shared, own):
    trials = 200
    length = 128
    similarity = shared / (shared + 2 * own)
    union = np.random.default_rng(0).integers(
        1 << 63, size=(trials, shared + 2 * own), dtype="u8"
    )
    left, right = (
        compute_similarity_sketches(
            np.full(trials, shared + own), elements.ravel(), length
        )
        for elements in (union[:, own:], union[:, :-own])
    )
    assert left.max() >> 32 < 2 * length
    agreement = (left == right).mean(axis=1)
    assert agreement.mean() == pytest.approx(similarity, abs=0.01)
    assert agreement.var() < 1.25 * similarity * (1 - similarity) / length


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(NEAR_DUPLICATE_DOCUMENTS_SQL).fetchall()
    assert_rows(near_duplicate_documents(spark, f"{data_dir}/sf0.01"), expected)
