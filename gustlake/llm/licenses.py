"""Detect license notices with a paragraph classifier and confirm them against templates.

The classifier is a multinomial logistic regression on a paragraph's word unigrams and bigrams.
It has one class per license family, one for ordinary text and one for unknown licenses.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.llm.license_templates import (
    FAMILIES,
    HARD_NEGATIVES,
    OTHER_LICENSES,
    LicenseFamily,
    generate_notices,
)
from gustlake.llm.texts import (
    PUNCTUATION_DROPPED,
    EncodedWords,
    build_list_array,
    map_texts,
    counts_to_offsets,
    counts_to_segment_ids,
    lookup_indices,
    split_words,
    count_by_key,
    sanitize_text,
)

UNKNOWN = "unknown"

# Maximum number of corpus paragraphs sampled as training examples of ordinary text.
MAX_BACKGROUND_ROWS = 1_000

# Fraction of a template's bigrams that a paragraph must contain to confirm the predicted family.
MIN_SIMILARITY = 0.8

# Matching paragraphs may be license notices, so they are excluded from the background sample.
_LEGAL_TERMS_PATTERN = (
    r"(?i)licen[cs]|lizenz|copyright|©|rights|rechte|droits|derechos|public domain|permission"
    r"|redistribut|warrant|creative commons|gpl|\b(cc|cc0|bsd|mpl|gfdl|apache)\b"
)

_ORDINARY, _UNKNOWN = 0, 1
_STEPS, _STEP_SIZE, _L2 = 60, 0.2, 1e-4
_HOLDOUT_FRACTION = 0.2

_FINDINGS_SCHEMA = (
    "array<struct<paragraph: long, start: long, end: long, family: string, probability: double, "
    "template_similarity: double>>"
)


class NgramVocabulary:
    """Unigram and bigram vocabulary built from paragraphs. Unknown n-grams are ignored."""

    def __init__(self, paragraphs: pa.Array):
        self._words = pc.unique(_words(paragraphs).vocabulary)
        _, _, _, bigrams = self._ngrams(paragraphs)
        self._pairs = np.unique(bigrams)
        self.first_pair = len(self._words)
        self.size = self.first_pair + len(self._pairs)

    def features(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return paragraph and feature indices of known n-grams, deduplicated and sorted."""
        unigram_rows, unigrams, bigram_rows, bigrams = self._ngrams(paragraphs)
        bigram_ids = np.searchsorted(self._pairs, bigrams)
        is_known = self._pairs.take(bigram_ids, mode="clip") == bigrams
        bigram_keys = (bigram_rows << 32 | self.first_pair + bigram_ids)[is_known]
        keys, _ = count_by_key(np.append(unigram_rows << 32 | unigrams, bigram_keys))
        return keys >> 32, keys & 0xFFFFFFFF

    def matrix(self, paragraphs: Sequence[str]) -> np.ndarray:
        matrix = np.zeros((len(paragraphs), self.size), np.float32)
        matrix[self.features(pa.array(paragraphs, pa.string()))] = 1
        return matrix

    def _ngrams(self, paragraphs: pa.Array) -> tuple[np.ndarray, ...]:
        words = _words(paragraphs)
        word_ids = lookup_indices(words.vocabulary, self._words)[words.codes]
        positions = np.flatnonzero(word_ids >= 0)
        rows = words.owners()[positions]
        unigrams = word_ids[positions].astype(np.int64)
        bigram_starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
        return (
            rows,
            unigrams,
            rows[bigram_starts],
            unigrams[bigram_starts] << 32 | unigrams[bigram_starts + 1],
        )


@dataclass(frozen=True)
class LicenseModel:
    """License classifier with a name, a `weights` column, a bias and template n-grams per class."""

    vocabulary: NgramVocabulary
    classes: Sequence[str | None]
    weights: np.ndarray
    biases: np.ndarray
    templates: Sequence[Sequence[frozenset[int]]]

    def findings(self, texts: pa.Array, separator: str) -> pa.Array:
        """For each text, list the paragraphs whose probability of being a notice exceeds 0.5."""
        paragraph_lists = pc.split_pattern(texts, separator)
        paragraphs = paragraph_lists.flatten()
        counts = pc.list_value_length(paragraph_lists).to_numpy()
        rows, features = self.vocabulary.features(paragraphs)
        scored_rows, feature_counts = count_by_key(rows)
        feature_offsets = counts_to_offsets(feature_counts)
        probs = _softmax(
            np.add.reduceat(self.weights[features], feature_offsets[:-1]) + self.biases
        )
        hits = np.flatnonzero(probs[:, _ORDINARY] < 0.5)
        class_ids = probs[hits, _UNKNOWN:].argmax(axis=1) + _UNKNOWN
        similarities = [
            self._similarity(
                class_id, features[feature_offsets[hit] : feature_offsets[hit + 1]]
            )
            for hit, class_id in zip(hits, class_ids)
        ]

        notice_rows = scored_rows[hits]
        text_indices = counts_to_segment_ids(counts)[notice_rows]
        first_rows = counts_to_offsets(counts)[text_indices]
        lengths = pc.utf8_length(paragraphs).to_numpy()
        char_offsets = counts_to_offsets(lengths + len(separator))
        columns = {
            "paragraph": notice_rows - first_rows,
            "start": char_offsets[notice_rows] - char_offsets[first_rows],
            "end": char_offsets[notice_rows]
            - char_offsets[first_rows]
            + lengths[notice_rows],
            "family": pa.array(self.classes).take(class_ids),
            "probability": probs[hits, class_ids].astype(float),
            "template_similarity": np.array(similarities, float),
        }
        findings = pa.record_batch(columns).to_struct_array()
        return build_list_array(
            np.bincount(text_indices, minlength=len(texts)), findings
        )

    def _similarity(self, class_id: int, features: np.ndarray) -> float:
        ngrams = set(features.tolist())
        return max(
            (
                len(template & ngrams) / len(template)
                for template in self.templates[class_id]
            ),
            default=0.0,
        )


def train_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    max_rows: int = MAX_BACKGROUND_ROWS,
) -> LicenseModel:
    """Train on notices generated from `families` and up to `max_rows` ordinary lines of `docs`.

    The holdout set contains a fraction of the notices and lines, plus half of `OTHER_LICENSES`. It
    is used to fit a temperature and the unknown-class prior, which calibrates that class's
    probability for licenses not seen in training. `docs` may be empty.
    """
    family_notices = [generate_notices(family) for family in families.values()]
    texts_by_class = [
        _sample_background_lines(docs, max_rows),
        generate_notices(LicenseFamily(OTHER_LICENSES[::2])),
        *family_notices,
    ]
    examples = [
        (text, class_id)
        for class_id, texts in enumerate(texts_by_class)
        for text in texts
    ]
    holdout_mask = np.random.default_rng(0).random(len(examples)) < _HOLDOUT_FRACTION
    training = [
        example for example, is_holdout in zip(examples, holdout_mask) if not is_holdout
    ]
    holdout = [
        example for example, is_holdout in zip(examples, holdout_mask) if is_holdout
    ]
    holdout += [
        (text, _UNKNOWN)
        for text in generate_notices(LicenseFamily(OTHER_LICENSES[1::2]))
    ]

    texts = [text for class_texts in texts_by_class[_UNKNOWN:] for text in class_texts]
    vocabulary = NgramVocabulary(pa.array([*texts, *HARD_NEGATIVES]))
    # Add each hard-negative word as its own example so that none alone is classified as a notice.
    negative_words = sorted(set(" ".join(HARD_NEGATIVES).lower().split()))
    training += [(text, _ORDINARY) for text in (*HARD_NEGATIVES * 3, *negative_words)]

    weights, biases = _fit_softmax_regression(
        *_vectorize_examples(training, vocabulary), len(texts_by_class)
    )
    features, labels = _vectorize_examples(holdout, vocabulary)
    scale, shifts = _calibrate(features @ weights + biases, labels)
    templates = [
        [],
        [],
        *(_build_template_ngrams(family, vocabulary) for family in families.values()),
    ]
    classes = [None, UNKNOWN, *families]
    return LicenseModel(
        vocabulary, classes, weights * scale, biases * scale + shifts, templates
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    separator: str = "\n",
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per license notice, scanning all paragraphs in one pass with no shuffle.

    Each row has `doc_id`, the `paragraph` index, its `start` and `end` character offsets (0-based,
    end exclusive), the predicted `family` and `probability`, `template_similarity`, and `license`:
    the family if a template confirms it, otherwise "unknown". Ties resolve to the first family.

    Null and empty texts yield no notices, and long paragraphs are not truncated. Null IDs pass
    through, duplicate rows are reported separately, and other columns are ignored. Empty input
    returns an empty result.
    """

    def find_notices(texts: pa.Array) -> pa.Array:
        return model.findings(texts, separator)

    notices = docs.select(
        "doc_id", F.inline(map_texts(find_notices, _FINDINGS_SCHEMA, F.col("text")))
    )
    is_confirmed = F.col("template_similarity") >= min_similarity
    return notices.withColumn(
        "license", F.when(is_confirmed, F.col("family")).otherwise(UNKNOWN)
    )


def _sample_background_lines(docs: DataFrame, max_rows: int) -> list[str]:
    """Sample documents and one line from each by hash, dropping lines that contain legal terms.

    Documents are downsampled first; otherwise every task would send `max_rows` rows to one task.
    """
    doc_hash = F.xxhash64("doc_id")
    step = max(docs.count() // max(max_rows, 1), 1)
    lines = F.split(sanitize_text(F.col("text")), "\n")
    line = F.get(lines, F.pmod(F.hash("doc_id"), F.size(lines))).alias("line")
    downsampled = docs.filter(doc_hash % step == 0).select("doc_id", line)
    sample = downsampled.orderBy(doc_hash, "line").limit(max_rows).select("line")
    return sorted(
        line
        for (line,) in sample.filter(
            ~F.col("line").rlike(_LEGAL_TERMS_PATTERN)
        ).collect()
    )


def _words(paragraphs: pa.Array) -> EncodedWords:
    words = split_words(paragraphs, PUNCTUATION_DROPPED)
    normalized = pc.replace_substring(
        pc.utf8_lower(words.vocabulary), "licenc", "licens"
    )
    return EncodedWords(normalized, words.codes, words.offsets)


def _vectorize_examples(
    examples: Sequence[tuple[str, int]], vocabulary: NgramVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    texts, labels = zip(*examples)
    return vocabulary.matrix(texts), np.array(labels)


def _build_template_ngrams(
    family: LicenseFamily, vocabulary: NgramVocabulary
) -> list[frozenset[int]]:
    """Return the bigram features of each name and passage, or the unigram for a single word."""
    templates = []
    for row in vocabulary.matrix(family.names + family.passages):
        features = np.flatnonzero(row).tolist()
        bigrams = [feature for feature in features if feature >= vocabulary.first_pair]
        templates.append(frozenset(bigrams or features))
    return templates


def _fit_softmax_regression(
    features: np.ndarray, labels: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases with Adam, minimizing L2-regularized cross-entropy.

    Ordinary text is the reference class and has only a bias, so prose does not mask a notice.
    """
    features = np.column_stack([features, np.full(len(features), 4, np.float32)])
    targets = np.eye(num_classes, dtype=np.float32)[labels]
    weights, mean, variance = np.zeros((3, features.shape[1], num_classes), np.float32)
    for step in range(1, _STEPS + 1):
        gradient = (
            features.T @ (_softmax(features @ weights) - targets) / len(features)
            + _L2 * weights
        )
        gradient[:-1, _ORDINARY] = 0
        mean += 0.2 * (gradient - mean)
        variance += 0.01 * (gradient**2 - variance)
        gradient_rms = np.sqrt(variance / (1 - 0.99**step)) + 1e-4
        weights -= _STEP_SIZE * mean / (1 - 0.8**step) / gradient_rms
    return weights[:-1], weights[-1] * features[0, -1]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and unknown-class shift that minimize log loss."""
    is_unknown = np.arange(logits.shape[1]) == _UNKNOWN

    def log_loss(params: tuple[float, float]) -> float:
        probs = _softmax(logits * params[0] + is_unknown * params[1])
        return -np.log(probs[np.arange(len(labels)), labels] + 1e-12).mean()

    scale, shift = min(
        product(np.linspace(0.5, 2, 7), np.linspace(-4, 4, 17)), key=log_loss
    )
    return float(scale), (is_unknown * shift).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
