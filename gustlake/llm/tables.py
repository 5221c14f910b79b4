"""Readers for the Parquet tables in a text corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustlake.storage.locations import escape_glob


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet`, where `name` is one of the following tables.

    - `documents`: doc_id, text, lang, source, n_chars
    - `labels`: doc_id, quality (0 or 1), toxic (0 or 1), for a subset of the documents
    - `benchmark`: item_id, text
    - `embeddings`: vec_id, embedding
    - `pages`: page_id, url
    """
    return spark.read.parquet(f"{escape_glob(str(corpus_dir))}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate classifiers."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def read_training_labels(
    spark: SparkSession, corpus_dir: str, label_col: str
) -> DataFrame:
    """Read `doc_id` and `label_col` (as `label`) from `labels`, excluding the holdout set."""
    labels_df = read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    return labels_df.select("doc_id", F.col(label_col).alias("label"))
