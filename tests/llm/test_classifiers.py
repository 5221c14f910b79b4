"""Tests for the toxicity and quality classifiers on held-out labels. Insults and junk text are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gustlake.llm import ftrl
from gustlake.llm.boosting import BoostedTrees, IsotonicCalibration
from gustlake.llm.documents import sample_labelled_documents
from gustlake.llm.quality import score_quality, train_quality_model
from gustlake.llm.queries import quality_scores, toxicity_scores
from gustlake.llm.tables import is_held_out, read_table, read_training_labels
from gustlake.llm.toxicity import score_toxicity, train_toxicity_model
from gustlake.llm.toxicity_features import FEATURES, Lexicon, extract_dense_features
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import make_documents_df, random_text, with_colliding_columns
from tests.samples import make_df

LABEL_DDL = "doc_id long, label int"

CLASSIFIERS = [
    (train_toxicity_model, score_toxicity),
    (train_quality_model, score_quality),
]


@pytest.mark.parametrize(
    "query, label", [(toxicity_scores, "toxic"), (quality_scores, "quality")]
)
def test_classifies_held_out_documents_accurately(spark, data_dir, query, label):
    dataset_dir = f"{data_dir}/sf0.1"
    scored = (
        query(spark, dataset_dir)
        .join(read_table(spark, dataset_dir, "labels"), "doc_id")
        .toPandas()
    )
    held_out = scored[scored.held_out]
    for _, class_rows in held_out.groupby(label):
        assert (class_rows.predicted == class_rows[label]).mean() > 0.9
    assert (held_out.predicted == held_out[label]).mean() > 0.98
    assert held_out.score.mean() == pytest.approx(held_out[label].mean(), abs=0.02)


def test_training_excludes_held_out_labels_and_caps_sample_size(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    labels = read_training_labels(spark, dataset_dir, "toxic")
    assert labels.where(is_held_out()).isEmpty()
    assert (
        sample_labelled_documents(
            read_table(spark, dataset_dir, "documents"), labels, 50
        ).count()
        == 50
    )


@pytest.mark.parametrize("train, score", CLASSIFIERS)
def test_learns_keyword_and_scores_edge_case_rows(spark, monkeypatch, train, score):
    monkeypatch.setattr(ftrl, "SHARD_BYTES", 50_000)
    examples = [
        (seed, random_text(seed, 20) + " zorp" * (seed % 3 == 0) * 3)
        for seed in range(150)
    ]
    labels = [(seed, int(seed % 3 == 0)) for seed in range(152)]
    model = train(
        make_documents_df(
            spark, [*examples, *examples[:5], (151, None), (None, "zorp")]
        ),
        make_df(spark, LABEL_DDL, [*labels, *labels[:5], (None, 1), (1, None)]),
    )

    positive_text = f"{random_text(200, 20)} zorp zorp zorp"
    rows = [
        (1, None),
        (2, ""),
        (3, positive_text),
        (3, positive_text),
        (None, positive_text),
        (4, random_text(201, 20)),
    ]
    rows += [(5, "word " * 600_000 + "zorp " * 60_000)]
    scored = collect_rows(
        score(make_documents_df(spark, rows).withColumn("score", F.lit("old")), model)
    )
    assert_rows([row[:-2] for row in scored], with_colliding_columns(rows))
    results = {row[0]: row[-2:] for row in scored}
    assert results[1] == results[2] and results[3] == results[None]
    assert [results[doc_id][1] for doc_id in (3, 4, 5)] == [1, 0, 1]
    assert all(0 <= probability <= 1 for probability, _ in results.values())


@pytest.mark.parametrize("train, score", CLASSIFIERS)
def test_trains_and_scores_on_empty_tables(spark, train, score):
    model = train(make_documents_df(spark, []), make_df(spark, LABEL_DDL, []))
    assert score(make_documents_df(spark, []), model).isEmpty()
    assert 0 < score(make_documents_df(spark, [(1, "")]), model).first().score <= 0.5


def test_detects_obfuscated_insults_and_scopes_pronoun_targeting_to_each_text():
    texts = ["you 1d10t, such a m.o.r.o.n!! STUUUPID", "idiot", "", "Zorping in 2024"]
    rows = extract_dense_features(
        pa.array(texts), Lexicon(pa.array(["zorp*"]), np.array([3.5]))
    )
    targeted, untargeted, empty, stem_match = (dict(zip(FEATURES, row)) for row in rows)
    assert (targeted["insult_hits"], targeted["aimed_hits"]) == (3, 2)
    assert targeted["second_person_closeness"] == 1
    rate_features = (
        "obfuscation_rate",
        "capitals_rate",
        "exclamation_rate",
        "punctuation_rate",
    )
    assert [targeted[feature] * 6 for feature in rate_features] == pytest.approx(
        [3, 1, 2, 7]
    )
    assert (untargeted["insult_density"], untargeted["aimed_hits"]) == (1, 0)
    assert not any(empty.values())
    assert (
        stem_match["stem_top"],
        stem_match["word_top"],
        stem_match["obfuscation_rate"],
    ) == (3.5, 0, 0)


def test_trees_learn_feature_interaction_and_calibration_recovers_true_rates():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    true_rates = np.where((features[:, 0] > 0.4) ^ (features[:, 1] > 0.7), 0.9, 0.2)
    labels = (rng.random(len(features)) < true_rates).astype(float)
    raw = (
        BoostedTrees.fit(features[:3000], labels[:3000]).probabilities(features[3000:])
        ** 3
    )
    calibrated = IsotonicCalibration.fit(raw, labels[3000:]).apply(raw)
    assert (
        np.abs(calibrated - true_rates[3000:]).mean()
        < 0.06
        < np.abs(raw - true_rates[3000:]).mean()
    )
    assert (np.diff(calibrated[raw.argsort()]) >= 0).all()
