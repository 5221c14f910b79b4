"""Toxicity scoring using gradient-boosted trees on dense features, with isotonic calibration.

The lexicon and the trees are trained on the same labels. To prevent target leakage into the trees
and the calibration, the examples are split into folds, and each example's features and score are
computed out-of-fold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustlake.llm.boosting import BoostedTrees, IsotonicCalibration
from gustlake.llm.documents import (
    MAX_TRAINING_ROWS,
    sample_labelled_documents,
    with_prediction,
)
from gustlake.llm.texts import chunks, map_texts
from gustlake.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    extract_dense_features,
    distinct_terms,
)
from gustlake.llm.workspace import open_workspace

THRESHOLD = 0.5
MAX_LEXICON_TERMS = 20_000

_FOLDS = 5

# A lexicon term must occur in at least this many toxic texts, and in no fewer toxic than clean ones.
_MIN_TOXIC_TEXTS = 2

# Pseudo-count for smoothing: treat each term as if it also occurred in this many average texts.
_PRIOR_TEXTS = 4


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCalibration

    def probabilities(self, texts: pa.Array) -> pa.Array:
        raw_scores = self.trees.probabilities(
            extract_dense_features(texts, self.lexicon)
        )
        return pa.array(self.calibration.apply(raw_scores))

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic."""
        return map_texts(self.probabilities, "double", text)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_LEXICON_TERMS,
) -> ToxicityModel:
    """Train on at most `max_rows` documents using `labels` (`doc_id`, `label`), where 1 is toxic.

    Term counting and feature extraction run in Spark. The driver collects the top `max_terms` terms
    and one small feature row per example. Duplicate texts count once, and rows with a null id or
    label are ignored. Without training data, the model classifies no text as toxic.
    """
    with open_workspace(docs.sparkSession) as workspace:
        sample_df = (
            sample_labelled_documents(docs, labels, max_rows)
            .select("text", "label")
            .distinct()
        )
        sample_df = workspace.keep(
            sample_df.withColumn("fold", F.pmod(F.xxhash64("text"), _FOLDS))
        )
        *oof_lexicons, lexicon = _train_lexicons(sample_df, max_terms)
        folds, labels, features = _extract_training_features(sample_df, oof_lexicons)

    oof_scores = np.empty(len(features))
    for fold in range(_FOLDS):
        in_fold = folds == fold
        trees = BoostedTrees.fit(features[~in_fold], labels[~in_fold])
        oof_scores[in_fold] = trees.probabilities(features[in_fold])
    calibration = IsotonicCalibration.fit(oof_scores, labels)
    return ToxicityModel(lexicon, BoostedTrees.fit(features, labels), calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (toxicity probability) and `predicted` (1 if `score` is at least `threshold`).

    The score depends only on the full text, so identical texts and duplicate rows score the same.
    Null text is scored as an empty string, and empty input produces empty output. No shuffle is
    required.
    """
    return with_prediction(docs, model.score(F.col("text")), threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that `score_toxicity` would predict as 0, without adding any columns."""
    return docs.filter(model.score(F.col("text")) < threshold)


def _train_lexicons(sample_df: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by one trained on all folds."""
    terms = F.explode(map_texts(distinct_terms, "array<string>", F.col("text"))).alias(
        "term"
    )
    count_cols = [
        [f"{class_name}_{fold}" for fold in range(_FOLDS)]
        for class_name in ("clean", "toxic")
    ]
    count_exprs = [
        F.count_if(F.expr(f"label = {label} AND fold = {fold}")).alias(name)
        for label in (0, 1)
        for fold, name in enumerate(count_cols[label])
    ]
    clean_count, toxic_count = (F.expr(" + ".join(cols)) for cols in count_cols)
    term_counts_df = (
        sample_df.select("label", "fold", terms).groupBy("term").agg(*count_exprs)
    )
    # Filter more loosely than any single lexicon so that no fold limits what the others can learn.
    candidates_df = term_counts_df.filter(
        (toxic_count >= _MIN_TOXIC_TEXTS) & (3 * toxic_count >= clean_count)
    )
    top_terms = (
        candidates_df.orderBy(
            F.desc(toxic_count / (clean_count + _PRIOR_TEXTS)), "term"
        )
        .limit(max_terms)
        .toArrow()
    )
    toxic_prior = sample_df.selectExpr(
        "(count_if(label = 1) + 1) / (count(*) + 2)"
    ).first()[0]

    fold_counts = np.array(
        [[top_terms[name].to_numpy() for name in cols] for cols in count_cols]
    )
    totals = fold_counts.sum(axis=1)
    lexicon_counts = [
        *(totals - fold_counts[:, fold] for fold in range(_FOLDS)),
        totals,
    ]
    return [
        _build_lexicon(top_terms["term"].combine_chunks(), *counts, toxic_prior)
        for counts in lexicon_counts
    ]


def _build_lexicon(
    terms: pa.Array,
    clean_counts: np.ndarray,
    toxic_counts: np.ndarray,
    toxic_prior: float,
) -> Lexicon:
    weights = np.log(
        (toxic_counts / toxic_prior + _PRIOR_TEXTS)
        / (clean_counts / (1 - toxic_prior) + _PRIOR_TEXTS)
    )
    in_lexicon = (toxic_counts >= np.maximum(clean_counts, _MIN_TOXIC_TEXTS)) & (
        weights > 0
    )
    return Lexicon(terms.filter(in_lexicon), weights[in_lexicon])


def _extract_training_features(
    sample_df: DataFrame, lexicons: Sequence[Lexicon]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect folds, labels and features, sorted so the order is independent of partitioning."""
    col_names = ["fold", "label", *FEATURES]

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold in pc.unique(batch["fold"]).to_pylist():
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                features = [
                    extract_dense_features(texts, lexicons[fold])
                    for texts in chunks(fold_batch["text"])
                ]
                matrix = np.column_stack(
                    [fold_batch["fold"], fold_batch["label"], np.vstack(features)]
                )
                yield pa.record_batch(list(matrix.T), col_names)

    features_df = sample_df.mapInArrow(
        featurize_batches, ", ".join(f"{name} double" for name in col_names)
    )
    columns = np.array([column.to_numpy() for column in features_df.toArrow().columns])
    matrix = columns.T[np.lexsort(columns)]
    return matrix[:, 0], matrix[:, 1], matrix[:, 2:]
