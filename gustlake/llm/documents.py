"""Join per-document results back to their source rows, preserving any other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustlake.llm.texts import sanitize_text

# A document is identified by its id and text. The hash distinguishes texts that share an id.
DOCUMENT_KEY = ["doc_id", "text_hash"]

# Default maximum number of labelled documents used to train a classifier.
MAX_TRAINING_ROWS = 20_000


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, a computed `text_hash` and `text`."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def join_by_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to `results` on `DOCUMENT_KEY`, dropping the right side's join keys."""
    doc_id, text_hash = (
        get_unused_column_name(docs, f"decided_{name}") for name in DOCUMENT_KEY
    )
    results = results.withColumnsRenamed({"doc_id": doc_id, "text_hash": text_hash})
    join_condition = F.col("doc_id").eqNullSafe(F.col(doc_id)) & (
        F.xxhash64("text") == F.col(text_hash)
    )
    return docs.join(results, join_condition, how).drop(doc_id, text_hash)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Deterministically sample up to `max_rows` labelled documents as `key`, `text` and `label`.

    `labels` has `doc_id` and `label` (0 or 1). Rows with a null id or label are ignored. If a
    document has multiple labels, the highest is used.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max(F.col("label").cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    text = sanitize_text(F.col("text")).alias("text")
    return labelled.select(F.col("doc_id").alias("key"), text, "label")


def with_prediction(df: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Add `score` and `predicted`, which is 1 if the score is at least `threshold`, else 0."""
    scored = df.withColumn("score", score)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
