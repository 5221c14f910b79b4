"""Tests for line deduplication, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from operator import eq

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from gustlake.llm.documents import select_keyed_texts
from gustlake.llm.line_dedup import remove_lines, find_duplicate_lines, sql_signatures
from gustlake.llm.line_sketches import arrow_signatures
from gustlake.llm.queries import deduplicated_lines
from tests.comparing import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    cluster_by_similarity,
    random_text,
    with_colliding_columns,
)


def reference_line_dedup(rows: list[tuple[int, str]]) -> list[tuple[int, str, int]]:
    shingles = {
        (doc_id, line_no): {
            line[start : start + 8] for start in range(max(len(line) - 7, 1))
        }
        for doc_id, text in rows
        for line_no, raw_line in enumerate(text.split("\n"))
        if (line := raw_line.strip(" \t\r"))
    }
    duplicate_keys = {
        key
        for key, root in cluster_by_similarity(shingles, "0.8").items()
        if root != key
    }
    cleaned = []
    for doc_id, text in rows:
        lines = text.split("\n")
        retained = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in duplicate_keys
        ]
        cleaned.append((doc_id, "\n".join(retained), len(lines) - len(retained)))
    return cleaned


@pytest.mark.parametrize("signatures", [sql_signatures, arrow_signatures])
def test_keeps_one_line_per_component(spark, monkeypatch, capsys, signatures):
    banner = random_text(1, 50)
    long_line = random_text(2, 20_000)
    emojis = "".join(map(chr, range(0x1F600, 0x1F611)))
    lines = [
        *(replace_random_words(banner, seed, 1 + seed % 5) for seed in range(60)),
        *[banner] * 70,
        *(random_text(seed, seed % 30) for seed in range(10, 90)),
        *(long_line, replace_random_words(long_line, 0, 20)),
        *(emojis, emojis[:15], emojis[:12]),  # The first two share 8 of 10 shingles.
        *("Home", " Home\r", "home", "", " ", "\t", "ha " * 40, "ha " * 90),
    ]
    random.Random(0).shuffle(lines)
    rows = [
        (50 - start, "\n".join(lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]
    rows += [(100, ""), (101, banner), (102, "twice\n\ntwice\n")]
    expected = reference_line_dedup(rows)

    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or write_parquet(writer, path),
    )
    docs = make_documents_df(spark, [*rows, *rows[:2], (103, None), (None, banner)])
    cleaned = remove_lines(docs, find_duplicate_lines(docs, signatures=signatures))
    assert_rows(
        cleaned,
        with_colliding_columns(
            [*expected, *expected[:2], (103, None, 0), (None, banner, 0)]
        ),
    )
    cleaned.explain()
    plans = capsys.readouterr().out
    assert not re.search("Cartesian|NestedLoop", plans)
    assert bool(re.search("Python|Arrow|Pandas", plans)) == (
        signatures is arrow_signatures
    )


@pytest.mark.parametrize("signatures", [sql_signatures, arrow_signatures])
def test_pairs_at_threshold_share_lsh_band_at_any_line_length(spark, signatures):
    pairs_per_size, rng = 1000, random.Random(0)
    sizes = [5, 10, 20, 40, 80, 130, 400] * pairs_per_size
    # Pair a line of `size` shingles with a prefix that contains 80% of them.
    lines = ["".join(rng.choices("abcdefghijklmnoé", k=size + 7)) for size in sizes]
    texts = [f"{line}\n{line[: -size // 5]}" for line, size in zip(lines, sizes)]
    sketches = signatures(
        select_keyed_texts(make_documents_df(spark, enumerate(texts))), 8, 16, 5
    )
    bands = {(row.doc_id, row.line_no): row.bands for row in sketches.collect()}
    misses_by_size = Counter(
        size
        for doc_id, size in enumerate(sizes)
        if not any(map(eq, bands[doc_id, 0], bands[doc_id, 1]))
    )
    assert (
        max(misses_by_size.values(), default=0) < pairs_per_size / 100
    ), misses_by_size


def test_each_shingle_updates_one_min_aggregate_instead_of_one_per_band(spark, capsys):
    texts = select_keyed_texts(make_documents_df(spark, [(1, random_text(1, 50))]))
    sql_signatures(texts, 8, 16, 5).explain("formatted")
    plan = capsys.readouterr().out
    slots = re.findall(r"partial_min\(\S+\) FILTER \(WHERE \(slot\S+ = (\d+)\)", plan)
    assert (
        sorted(map(int, slots)) == list(range(16)) and plan.count("partial_min(") == 16
    )


def test_matches_lines_with_similar_shingles_despite_length_difference(spark):
    rng = random.Random(0)
    phrases = [
        "".join(rng.choices("abcdefghijklmnoé", k=size)) for size in range(10, 200, 5)
    ]
    docs = make_documents_df(
        spark, enumerate(f"{phrase * 2}!\n{phrase * 40}" for phrase in phrases)
    )
    duplicates = find_duplicate_lines(docs).select(
        "doc_id", "line_no", "kept_doc_id", "kept_line_no"
    )
    assert_rows(duplicates, [(doc_id, 1, doc_id, 0) for doc_id in range(len(phrases))])


def test_empty_input_returns_no_documents(spark):
    docs = make_documents_df(spark, [])
    assert remove_lines(docs, find_duplicate_lines(docs)).isEmpty()


def test_deduplicates_table_without_python_workers(
    spark, monkeypatch, capsys, tmp_path
):
    make_documents_df(spark, [(1, "Home\nfirst"), (2, "Home")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or write_parquet(writer, path),
    )
    assert_rows(
        deduplicated_lines(spark, str(tmp_path)), [(1, "Home\nfirst", 0), (2, "", 1)]
    )
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_repartitions_signature_input_and_shuffles_keys_in_batches(
    spark, monkeypatch, capsys
):
    write_parquet = DataFrameWriter.parquet
    original_conf = spark.conf.getAll
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or write_parquet(writer, path),
    )
    duplicates = find_duplicate_lines(
        make_documents_df(spark, [(1, "Home\nfirst"), (2, "Home")])
    )
    assert_rows(duplicates.select("doc_id", "line_no"), [(2, 0)])
    plans = capsys.readouterr().out
    repartition_match = re.search(
        r"hashpartitioning\(doc_id\S+ text_hash\S+ (\d+)\), REPARTITION", plans
    )
    assert int(repartition_match[1]) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert "partial_collect_list(bucket" in plans
    assert spark.conf.getAll == original_conf
