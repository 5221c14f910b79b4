"""Tests for ingestion from landing zone to table, using synthetic files, some deliberately malformed."""

from __future__ import annotations

import gzip
import json

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter
from gustlake.functions.text import file_name
from gustlake.sources import file_queue, landing
from gustlake.sources.landing import (
    land_files,
    landed_records,
    list_files,
    read_records,
)
from gustlake.storage.namespace import Namespace
from gustlake.streaming.runbook import run_file_pipeline
from gustlake.telemetry import RECORD_NO, RESCUED_DATA
from tests.comparing import assert_rows
from tests.samples import (
    at_minute,
    make_df,
    write_landing_files,
    make_json_line,
    local_path,
)

UPLOAD_SCHEMA = "file_name string, file_text string, modified_ts timestamp"


def make_single_record_files(indices, **overrides):
    return {f"unit_{i:05d}.json": make_json_line(i, **overrides) for i in indices}


@pytest.fixture
def parsing_jobs(monkeypatch):
    """Capture the output path of each job that writes parsed records."""
    original_parquet = DataFrameWriter.parquet
    output_paths = []

    def parquet_spy(writer, path, **options):
        if RESCUED_DATA in writer._df.columns:
            output_paths.append(path)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return output_paths


@pytest.mark.parametrize("part_bytes", [1, 7, 10_000])
def test_file_splits_yield_each_record_once(namespace, monkeypatch, part_bytes):
    monkeypatch.setattr(landing, "BYTES_PER_TASK", part_bytes)
    records = [f"{number}{'ü' * (number % 9)}" for number in range(30)]
    write_landing_files(
        namespace,
        {"a.json": "\n".join(records[:15]) + "\n \t\n\n" + "\r\n".join(records[15:])},
    )
    assert_rows(read_records(namespace.landing).select("record"), zip(records))
    numbered_df = read_records(namespace.landing, numbered=True).select(
        RECORD_NO, "record"
    )
    assert_rows(numbered_df, enumerate(records, start=1))


def test_landing_preserves_file_metadata_and_counts_empty_files(spark, namespace):
    files = [
        ("a b.json", "ü\r\n \t\n\r\n{}", at_minute(0)),
        ("empty.json", "", at_minute(-(10**6))),
    ]
    for _attempt in range(2):
        land_files(make_df(spark, UPLOAD_SCHEMA, files), namespace.landing)

    listing_df = list_files(namespace.landing).select(
        file_name("path"), "size", "modified_ts"
    )
    assert_rows(
        listing_df,
        [(name, len(text.encode()), modified_ts) for name, text, modified_ts in files],
    )
    assert_rows(landed_records(namespace.landing), [("a b.json", 2), ("empty.json", 0)])


@pytest.mark.parametrize(
    "name, error", [("../a.json", "Not a plain"), ("a.json", "Another file")]
)
def test_landing_rejects_path_traversal_and_overwrites(spark, namespace, name, error):
    write_landing_files(namespace, {"a.json": make_json_line()})
    with pytest.raises(PythonException, match=error):
        land_files(
            make_df(spark, UPLOAD_SCHEMA, [(name, "{}", at_minute(0))]),
            namespace.landing,
        )
    assert (local_path(namespace.landing) / "a.json").read_text() == make_json_line()


def test_small_files_are_grouped_into_few_jobs_and_tasks(namespace, parsing_jobs):
    write_landing_files(namespace, make_single_record_files(range(400)))
    assert run_file_pipeline(namespace) == (400, 400, 0, 0, 400, 400, 400)
    assert len(parsing_jobs) == 2

    queue = file_queue.FileQueue(
        namespace.landing, namespace.checkpoint("whole")
    ).refill()
    assert (queue.folder / "0000000000" / "_tasks").read_text() == "1"


@pytest.fixture
def small_handovers(spark, monkeypatch):
    """Fail any task whose Python worker receives an Arrow batch larger than 2 MB."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_with_size_limit(df, func, schema):
        def check_batch_size(batch):
            if batch.nbytes > 2 << 20:
                raise MemoryError(batch.nbytes)
            return batch

        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_size_limit)


def make_padded_upload(spark, num_files):
    padded_text = F.concat(F.lit('{"id":1}\n'), F.repeat(F.lit(" "), 200_000))
    files_df = spark.range(num_files).select(
        F.col("id").cast("string"), padded_text, F.lit(at_minute(0))
    )
    return files_df.toDF("file_name", "file_text", "modified_ts")


def test_landing_limits_arrow_batch_size(spark, namespace, small_handovers):
    land_files(make_padded_upload(spark, 100), namespace.landing, subfolder=F.lit("1"))
    assert_rows(list_files(namespace.landing).select("size"), [(200_009,)] * 100)
