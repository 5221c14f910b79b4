"""Queries that run each operator on a full table in a corpus directory (see `gustlake.llm.tables`)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustlake.llm.decontamination import find_leaks, mark_contaminated
from gustlake.llm.licenses import scan_licenses, train_license_model
from gustlake.llm.line_dedup import remove_lines, find_duplicate_lines
from gustlake.llm.near_duplicates import find_near_duplicate_groups
from gustlake.llm.nearest import quantize, find_top_inner_products
from gustlake.llm.packing import pack_pieces
from gustlake.llm.quality import score_quality, train_quality_model
from gustlake.llm.sharding import assign_shards
from gustlake.llm.tables import is_held_out, read_table, read_training_labels
from gustlake.llm.tokens import tokenize_pieces
from gustlake.llm.toxicity import score_toxicity, train_toxicity_model
from gustlake.llm.url_examples import generate_starter_urls
from gustlake.llm.urls import ALLOW, BLOCK, Rule, classify_urls, train_url_model

# The tokenizer file under TOKENIZER_DIR, and the end-of-document token id.
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096

SHARDS = 16

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return build_packing_manifest(read_table(spark, sf_dir, "documents"))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with their CRC-32 checksum."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag and number of leaked benchmark items."""
    docs = read_table(spark, sf_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return mark_contaminated(docs, leaks).select(
        "doc_id", "contaminated", "leaked_items"
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, sf_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=3, threshold=0.85)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_lines(docs, find_duplicate_lines(docs))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every hundredth id, return the ten other embeddings with the highest inner product."""
    vector = quantize(F.col("embedding"), 1024).alias("vector")
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id")
    return find_top_inner_products(vectors, queries, k=10)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity. Rows marked `held_out` are excluded from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_toxicity_model(docs, read_training_labels(spark, sf_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, model, threshold=0.5))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for quality. Rows marked `held_out` are excluded from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    return _select_predictions(score_quality(docs, model, threshold=0.3))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to a model trained on starter URLs."""
    model = train_url_model(generate_starter_urls(spark))
    classified = classify_urls(read_table(spark, sf_dir, "pages"), model, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot after shuffling, with the size and CRC-32 of its text.

    A null text is treated as empty. Shards are balanced by row count, as recorded in `law`, so
    `grown_shard` is always null: changing the number of shards redistributes all rows.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(text_bytes).cast("long") + 1
    docs = read_table(spark, sf_dir, "documents")
    digests = docs.select(
        "doc_id", size.alias("size"), F.crc32(text_bytes).alias("text_crc32")
    )
    return assign_shards(digests, SHARDS, order=digests.columns).selectExpr(
        *digests.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every document paragraph that contains a license notice, with its license family."""
    docs = read_table(spark, sf_dir, "documents")
    return scan_licenses(docs, train_license_model(docs))


def _select_predictions(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
