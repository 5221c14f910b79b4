"""URL filtering with allow/block rules, falling back to a character n-gram model."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustlake.llm.ftrl import (
    Ftrl,
    LinearModel,
    SparseRows,
    fit_linear_model,
    hash_ngrams,
)
from gustlake.llm.texts import (
    to_object_array,
    to_code_points,
    counts_to_segment_ids,
    sanitize_text,
)

ALLOW, BLOCK = "allow", "block"

NGRAM_CHARS = (3, 4, 5)

# A small training set needs a low learning rate, more passes and a sparse model.
LEARNER = Ftrl(alpha=2.0, beta=0.1, l1=0.2, passes=5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}: {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_suffix = _ascii_lower(F.lit(f".{self.host}"))
        return F.concat(F.lit("."), host).endswith(host_suffix) & path.startswith(
            self.path
        )


def train_url_model(labelled_df: DataFrame, learner: Ftrl = LEARNER) -> LinearModel:
    """Train on all distinct `url` and `label` pairs (1 means block), ignoring rows with nulls."""
    valid_df = labelled_df.select("url", F.col("label").cast("int")).dropna().distinct()
    text = sanitize_text(_build_model_input(*parse_host_and_path(F.col("url")))).alias(
        "text"
    )
    training_df = valid_df.select(F.xxhash64("url").alias("key"), text, "label")
    return fit_linear_model(training_df, _hash_char_ngrams, learner)


def classify_urls(
    df: DataFrame,
    model: LinearModel,
    rules: Iterable[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `block_score` and `verdict` to a DataFrame with a `url` column.

    The longest matching rule takes precedence. Ties go to the longer host, then to a block rule.
    If no rule matches, a URL is blocked when its `block_score` exceeds `threshold`. No shuffle is
    required.

    A URL that is null or has no `://` is scored with an empty host and path. Long URLs are not
    truncated, duplicate rows get the same verdict, and empty input produces empty output.
    """
    url_parts = dict(zip(("host", "path"), parse_host_and_path(F.col("url"))))
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK)
    )
    rule_names = [
        F.when(rule.fits(host, path), rule.name) for rule in reversed(sorted_rules)
    ]
    rule_verdicts = [
        F.when(F.col("rule") == rule.name, rule.verdict)
        for rule in reversed(sorted_rules)
    ]
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return (
        df.withColumns(url_parts)
        .withColumn("rule", F.coalesce(*rule_names, F.lit(None).cast("string")))
        .withColumn("block_score", model.score(_build_model_input(host, path)))
        .withColumn("verdict", F.coalesce(*rule_verdicts, model_verdict))
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first `://`, and the path up to `?` or `#`."""
    url_or_empty = F.coalesce(url, F.lit(""))
    host, path = (
        F.regexp_extract(url_or_empty, _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_model_input(host: Column, path: Column) -> Column:
    """Normalize the host and path to lowercase, space-padded words and join them with a slash."""
    normalized = [
        F.regexp_replace(F.lower(part), r"[\p{Punct}\s]+", " ") for part in (host, path)
    ]
    return F.format_string(" %s / %s ", *map(F.trim, normalized))


def _hash_char_ngrams(inputs: pa.Array) -> SparseRows:
    """Hash and scale host and path n-grams separately so a long path cannot outweigh a bad host."""
    parts = pc.split_pattern(inputs, "/").flatten()
    lengths = pc.utf8_length(parts).to_numpy()
    symbols = to_code_points("".join(to_object_array(parts))) + (
        counts_to_segment_ids(lengths) % 2 << 32
    )
    features = hash_ngrams(symbols.view(np.uint64), lengths, NGRAM_CHARS)
    return SparseRows(features.offsets[::2], features.slots, features.values)
