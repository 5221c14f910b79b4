"""Classify text quality using logistic regression on hashed word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.llm.documents import (
    MAX_TRAINING_ROWS,
    sample_labelled_documents,
    with_prediction,
)
from gustlake.llm.ftrl import (
    Ftrl,
    LinearModel,
    SparseRows,
    fit_linear_model,
    hash_ngrams,
)
from gustlake.llm.texts import PUNCTUATION_AS_WORDS, split_words

NGRAM_WORDS = (1, 2)

# A word counts as a repetition if it also appears within this many preceding words.
REPETITION_NGRAM_WORDS = 4

_START_OF_TEXT, _ECHO = 1, 2


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    learner: Ftrl = Ftrl(),
) -> LinearModel:
    """Train on up to `max_rows` documents. `labels` has `doc_id` and `label` (1 for good quality).

    Null ids and labels are ignored. With no training data, every score is 0.5.
    """
    return fit_linear_model(
        sample_labelled_documents(docs, labels, max_rows), word_ngrams, learner
    )


def score_quality(
    docs: DataFrame, model: LinearModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability of good quality, and `predicted`, 1 if `score >= threshold`.

    The score depends only on the full text, so identical texts and duplicate rows score the same.
    A null text is scored as an empty string, and empty input returns no rows. Requires no shuffle.
    """
    return with_prediction(docs, model.score(F.col("text")), threshold)


def word_ngrams(texts: pa.Array) -> SparseRows:
    """Extract hashed word n-gram features.

    Case is preserved and punctuation runs count as words, since both can signal low quality. Each
    text starts with a marker token whose relative frequency tells the model how short the text is.
    Another marker follows each repeated word, so repetition is detected regardless of the word.
    """
    words = split_words(texts, PUNCTUATION_AS_WORDS)
    text_indices = words.owners()
    word_keys = text_indices << 32 | words.codes
    is_repeat = np.zeros(len(word_keys), bool)
    for distance in range(1, REPETITION_NGRAM_WORDS + 1):
        is_repeat[distance:] |= word_keys[distance:] == word_keys[:-distance]
    repeat_indices = np.flatnonzero(is_repeat)
    markers = np.repeat([_ECHO, _START_OF_TEXT], [len(repeat_indices), len(texts)])
    token_hashes = np.insert(
        words.hashes(), np.append(repeat_indices + 1, words.offsets[:-1]), markers
    )
    token_counts = (
        words.counts()
        + 1
        + np.bincount(text_indices[repeat_indices], minlength=len(texts))
    )
    return hash_ngrams(token_hashes, token_counts, NGRAM_WORDS)
