"""Build packed training sequences from raw documents.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing
the tables defined in `gustlake.llm.tables`. All stages but the last preserve their input columns.

Null and empty texts pass every stage, unless the toxicity model has learned to reject empty ones,
and are packed as a single end token. Long texts are not truncated. Rows with a null id are never
treated as duplicates, identical rows are kept or dropped together, and empty input produces empty
output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustlake.llm.decontamination import drop_contaminated, find_leaks
from gustlake.llm.documents import get_unused_column_name
from gustlake.llm.line_dedup import remove_lines, find_duplicate_lines
from gustlake.llm.near_duplicates import drop_near_duplicates
from gustlake.llm.queries import build_packing_manifest
from gustlake.llm.tables import read_table, read_training_labels
from gustlake.llm.toxicity import drop_toxic, train_toxicity_model
from gustlake.session import build_session
from gustlake.storage.intermediate import (
    discard_materialized,
    materialize,
    create_scratch_folder,
)


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labeled documents."""
    labels = read_training_labels(spark, sf_dir, "toxic")
    return drop_toxic(
        docs, train_toxicity_model(read_table(spark, sf_dir, "documents"), labels)
    )


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents that become blank as a result."""
    removed_count_col = get_unused_column_name(docs, "removed_lines")
    cleaned = remove_lines(docs, find_duplicate_lines(docs), count_as=removed_count_col)
    is_unchanged = F.col(removed_count_col) == 0
    if "n_chars" in docs.columns:
        length = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
        cleaned = cleaned.withColumn("n_chars", length)
    return cleaned.filter(is_unchanged | F.col("text").rlike(r"\S")).drop(
        removed_count_col
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with create_scratch_folder(spark) as scratch:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch)
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "manifest", help="new folder for the places of the packed pieces"
    )
    options = parser.parse_args()
    try:
        run(build_session(), options.corpus).write.parquet(options.manifest)
    finally:
        discard_materialized()


if __name__ == "__main__":
    main()
