"""Logistic regression on hashed n-grams, trained with FTRL-Proximal (McMahan et al., 2013).

Shards train in parallel from a shared state, and Spark averages their updates.
The driver holds only that state, whose size is fixed by the number of hash slots.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustlake.llm.texts import (
    chunks,
    map_texts,
    counts_to_segment_ids,
    count_by_key,
    hash_windows,
)
from gustlake.llm.workspace import open_workspace

SLOT_BITS = 18

# Approximate bytes of text per training task. Each example also adds a fixed overhead.
SHARD_BYTES = 12 << 20
_BYTES_PER_EXAMPLE = 1024

_BIAS_SLOT = 1 << SLOT_BITS


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: row `i` is the slice `offsets[i]:offsets[i + 1]` of `slots` and `values`."""

    offsets: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        counts = np.diff(self.offsets)
        return np.bincount(
            counts_to_segment_ids(counts),
            weights[self.slots] * self.values,
            len(counts),
        )


Featurizer = Callable[[pa.Array], SparseRows]


@dataclass(frozen=True)
class LinearModel:
    """Binary classifier with one weight per hash slot, followed by the bias."""

    featurize: Featurizer
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.featurize(texts).dot(self.weights) + self.weights[_BIAS_SLOT])
        )

    def score(self, text: Column) -> Column:
        """Return the predicted probability that a text has label 1."""
        return map_texts(self.probabilities, "double", text)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with L1/L2 penalties and a per-slot learning rate `alpha / (beta + sqrt(n))`.

    The state has two rows: z, each slot's adjusted gradient sum, and n, its sum of squared
    gradients. Training runs `mixings` rounds of `passes` epochs, averaging shards after each round.
    """

    alpha: float = 10.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01
    mixings: int = 2
    passes: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the closed-form FTRL weights. Slots with `|z| <= l1` get zero weight."""
        thresholded = z.clip(-self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, batches: Iterable[SparseRows], labels: Sequence[int]
    ) -> np.ndarray:
        """Return the state after one update per example per epoch, shuffling with a fixed seed."""
        examples = [
            (
                np.append(batch.slots[start:stop], _BIAS_SLOT),
                np.append(batch.values[start:stop], 1),
            )
            for batch in batches
            for start, stop in pairwise(batch.offsets)
        ]
        z, n = state = state.copy()
        rng = np.random.default_rng(0)
        for _ in range(self.passes):
            for index in rng.permutation(len(examples)):
                slots, values = examples[index]
                old_z, old_n = z[slots], n[slots]
                weights = self.weights(old_z, old_n)
                gradient = (sigmoid(weights @ values) - labels[index]) * values
                n[slots] = new_n = old_n + gradient**2
                sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha
                z[slots] = old_z + gradient - sigma * weights
        return state


def fit_linear_model(
    examples: DataFrame, featurize: Featurizer, optimizer: Ftrl
) -> LinearModel:
    """Fit a model on `key`, `text` and `label` rows. With no examples, every score is 0.5.

    The key determines an example's shard and order, so the model does not depend on partitioning.
    """
    state = np.zeros((2, _BIAS_SLOT + 1))
    with open_workspace(examples.sparkSession) as workspace:
        example_bytes = F.octet_length("text") + _BYTES_PER_EXAMPLE
        examples, total_bytes = workspace.keep_with_total(examples, example_bytes)
        num_shards = math.ceil(total_bytes / SHARD_BYTES)
        for _ in range(optimizer.mixings if num_shards else 0):
            state = state + _compute_mean_update(
                state, examples, num_shards, featurize, optimizer
            )
    return LinearModel(featurize, optimizer.weights(*state))


def hash_ngrams(
    symbols: np.ndarray, counts: np.ndarray, widths: Iterable[int]
) -> SparseRows:
    """Hash the n-grams of concatenated 64-bit symbol sequences into one sparse row per sequence.

    Each value is the square root of the n-gram's relative frequency, so rows have unit L2 norm.
    """
    segment_ids = counts_to_segment_ids(counts)
    keys = []
    for width in widths:
        slots = (hash_windows(symbols, width) >> (64 - SLOT_BITS)).view(np.int64)
        start_segments = segment_ids[: len(slots)]
        keys.append(
            (start_segments << SLOT_BITS | slots)[
                start_segments == segment_ids[width - 1 :]
            ]
        )
    unique_keys, key_counts = count_by_key(np.concatenate(keys))
    row_ids = unique_keys >> SLOT_BITS
    values = np.sqrt(key_counts / np.bincount(row_ids, key_counts)[row_ids])
    offsets = np.searchsorted(row_ids, np.arange(len(counts) + 1))
    return SparseRows(offsets, unique_keys & (_BIAS_SLOT - 1), values)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _compute_mean_update(
    state: np.ndarray,
    examples: DataFrame,
    num_shards: int,
    featurize: Featurizer,
    optimizer: Ftrl,
) -> np.ndarray:
    def compute_shard_update(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("key", "text", "label")]
        )
        batches = map(featurize, chunks(shard["text"].combine_chunks()))
        delta = optimizer.learn(state, batches, shard["label"].to_numpy()) - state
        slots = np.flatnonzero(delta.any(axis=0))
        return pa.table([slots, delta[0, slots], delta[1, slots]], ["slot", "z", "n"])

    sharded = examples.withColumn("shard", F.pmod(F.hash("key"), F.lit(num_shards)))
    updates = sharded.groupBy("shard").applyInArrow(
        compute_shard_update, "slot long, z double, n double"
    )
    slots, *sums = updates.groupBy("slot").sum("z", "n").toArrow().columns
    total_update = np.zeros_like(state)
    total_update[:, slots.to_numpy()] = [column.to_numpy() for column in sums]
    return total_update / num_shards
