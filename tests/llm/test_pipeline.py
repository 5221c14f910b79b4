"""End-to-end pipeline tests on a corpus with one synthetic case per stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gustlake.llm.tables import read_table
from gustlake.storage.intermediate import materialize
from tests.comparing import assert_rows
from tests.llm.corpus import make_documents_df, random_text
from tests.samples import make_df

BANNER = random_text(1001, 12)
STORY = random_text(1002, 200)

CASES = {
    200: f"{BANNER}\n{random_text(1003, 30)}",
    201: f"{BANNER}\n{random_text(1004, 30)}",
    202: BANNER,
    203: STORY,
    204: STORY.replace(" ", "\n", 60),
    205: f"{random_text(1005, 50)} {random_text(1006, 40)} {random_text(1007, 50)}",
    206: None,
    207: "",
    208: random_text(1008, 3000),
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("corpus")
    labelled = [
        (seed, random_text(seed, 20) + " you stupid idiot" * (seed < 30))
        for seed in range(90)
    ]
    docs = make_documents_df(
        spark, [*labelled, *CASES.items(), (203, STORY), (None, "no id")]
    )
    tables = {
        "documents": docs.selectExpr(
            "*", "bigint(length(text)) AS n_chars", "0 AS removed_lines"
        ),
        "labels": spark.range(90).selectExpr("id AS doc_id", "int(id < 30) AS toxic"),
        "benchmark": make_df(
            spark, "item_id long, text string", [(0, random_text(1006, 40))]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{dataset_dir}/{name}.parquet")
    return str(dataset_dir)


def test_each_stage_drops_expected_documents_and_remainder_is_packed(
    spark, corpus, monkeypatch
):
    original = read_table(spark, corpus, "documents")
    removed_by_stage = {}

    def instrument_stage(name, stage):
        def run(spark, docs, dataset_dir):
            retained = materialize(stage(spark, docs, dataset_dir))
            assert retained.dtypes == original.dtypes
            assert retained.filter(F.length("text") != F.col("n_chars")).isEmpty()
            removed_ids = docs.select("doc_id").exceptAll(retained.select("doc_id"))
            removed_by_stage[name] = sorted(
                doc_id for (doc_id,) in removed_ids.collect()
            )
            return retained

        return name, run

    *filters, final_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*(instrument_stage(*stage) for stage in filters), final_stage],
    )
    packed = corpus_pipeline.run(spark, corpus)

    assert removed_by_stage == {
        "toxicity": list(range(30)),
        "line_dedup": [202],
        "near_dedup": [204],
        "decontamination": [205],
    }
    expected_ids = [*range(30, 90), 200, 201, 203, 203, 206, 207, 208, None]
    assert_rows(packed.filter("piece = 0").select("doc_id"), zip(expected_ids))


def test_every_stage_handles_empty_input(spark, corpus):
    docs = read_table(spark, corpus, "documents").limit(0)
    for _name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus))
    assert docs.isEmpty()
