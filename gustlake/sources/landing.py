"""List, read and write JSON files in the landing directory.

Spark's file sources skip empty files and names that start with a dot or an underscore, and fail on
names that contain a colon. To support every file name, executors list and read the files directly.
Only the staging directories that writers use for in-progress files are excluded.
"""

from __future__ import annotations

import io
import math
import os
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustlake.functions.text import file_name
from gustlake.functions.times import utc_day
from gustlake.operators.payloads import JSON_TIME_FORMATS
from gustlake.session import ship_module_with_tasks, settings
from gustlake.storage.locations import SCRATCH_PREFIX, Location, ScratchFolder
from gustlake.telemetry import RECORD_NO, SOURCE_FILE

ship_module_with_tasks(__name__)

RECORDS_PER_FILE = 1000

# Target input size per task, kept small because JSON is slow to parse. Each file adds an open cost.
BYTES_PER_TASK = 16 << 20
FILE_OPEN_COST_BYTES = 4 << 10

_BLOCK_BYTES = 1 << 20
_FILES_PER_BLOCK = 10_000
_LISTING_TASKS = 4
_STAGING_FOLDERS = ("_temporary", SCRATCH_PREFIX)

# Maps a file extension to its compression codec and magic bytes.
_CODECS = {
    ".gz": ("gzip", b"\x1f\x8b"),
    ".bz2": ("bz2", b"BZh"),
    ".zst": ("zstd", b"\x28\xb5"),
}

# By default a Python worker receives 10,000 whole files per Arrow batch and copies all of them.
_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": _BLOCK_BYTES}

# Suppress Spark's default success markers and checksum files, which a load would ingest as data.
_DATA_ONLY_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def list_files(folder: Location, tasks: int = _LISTING_TASKS) -> DataFrame:
    """List the relative `path`, `size` and `modified_ts` of every file under `folder`.

    File systems cannot list part of a directory, so every task iterates over all paths. It only
    fetches metadata for, and emits, the paths that hash to its shard.
    """
    fs, root = folder.create().for_tasks()

    def list_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids = {
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        }
        files = []
        for path, listed_info in _walk(fs, root):
            if zlib.crc32(os.fsencode(path)) % tasks in shard_ids:
                file_info = listed_info or fs.get_file_info(path)
                files.append(
                    (path[len(root) + 1 :], file_info.size, file_info.mtime_ns // 1000)
                )
            if len(files) == _FILES_PER_BLOCK:
                yield _drain_to_record_batch(files, ["path", "size", "modified_us"])
        if files:
            yield _drain_to_record_batch(files, ["path", "size", "modified_us"])

    shards_df = folder.spark.range(tasks, numPartitions=tasks)
    files_df = shards_df.mapInArrow(
        list_shards, "path string, size long, modified_us long"
    )
    return files_df.select(
        "path", "size", F.timestamp_micros("modified_us").alias("modified_ts")
    )


def read_records(
    folder: Location,
    files: DataFrame | None = None,
    whole_files: bool = False,
    numbered: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Read the raw `record` text and `_source_file` from all files, or a subset of `list_files`.

    A record is a line that contains more than spaces and tabs or, with `whole_files`, a file that
    contains more than whitespace. `files` may be a streaming DataFrame. Files are distributed
    across `tasks`, one per core by default. A large file is split across tasks unless it is
    compressed, read whole or `numbered`, which adds `_record_no`.
    """
    splits_df = _plan_splits(
        list_files(folder) if files is None else files, whole_files or numbered
    )
    tasks = tasks or folder.spark.sparkContext.defaultParallelism
    if tasks > 1:
        splits_df = splits_df.repartition(tasks, "path", "start")
    return _read_splits(folder, splits_df, whole_files, numbered)


def read_batches(
    folder: Location,
    files: DataFrame,
    batch_col: str,
    tasks: int,
    tasks_per_batch: int,
    whole_files: bool = False,
) -> DataFrame:
    """Read records like `read_records`, passing through the zero-based long column `batch_col`.

    Batches are assigned to `tasks` round-robin so that each can be written to only a few files.
    """
    partition_id = F.col(batch_col) * tasks_per_batch + F.pmod(
        F.hash("path", "start"), tasks_per_batch
    )
    splits_df = _plan_splits(files, whole_files, batch_col).repartitionById(
        tasks, partition_id.cast("int")
    )
    return _read_splits(folder, splits_df, whole_files, False, batch_col)


def relative_source_path(folder: Location) -> Column:
    """Return `_source_file` relative to `folder`, or only the file name for paths outside it."""
    prefix = f"{folder.absolute()}/"
    relative_path = F.substr(SOURCE_FILE, F.lit(len(prefix) + 1))
    return F.when(F.col(SOURCE_FILE).startswith(prefix), relative_path).otherwise(
        file_name(SOURCE_FILE)
    )


def record_count(file_text: Column | str) -> Column:
    """Count the records that the line-based readers would find in `file_text`."""
    return F.regexp_count(file_text, F.lit(r"(?md)^[ \t]*+(?!\r?$)")).cast("long")


def inventory(folder: Location) -> DataFrame:
    """Aggregate file counts and sizes in `folder` by UTC modification date."""
    return (
        list_files(folder)
        .groupBy(utc_day("modified_ts").alias("modified_day"))
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(F.col("size") == 0).alias("empty_files"),
            F.sum("size").alias("total_bytes"),
            F.max("size").alias("largest_bytes"),
        )
    )


def landed_records(folder: Location) -> DataFrame:
    """Count `landed_records` per `file_name` in `folder`, including files with no records."""
    files_df = list_files(folder).select(file_name("path"), F.lit(0))
    records_df = read_records(folder).select(file_name(SOURCE_FILE), F.lit(1))
    combined_df = files_df.union(records_df).toDF("file_name", "records")
    return combined_df.groupBy("file_name").agg(
        F.sum("records").alias("landed_records")
    )


def land_files(
    files: DataFrame, folder: Location, subfolder: Column | None = None
) -> None:
    """Write each row of `file_name`, `file_text` and `modified_ts` as a file, from the executors.

    Each file is staged and renamed once complete, so task retries are safe. Existing files are
    never overwritten: one with the same name and size is skipped, and a size mismatch is an error.
    Mounted file systems preserve `modified_ts`; object stores and HDFS use the upload time instead.
    """
    fs, root = folder.for_tasks()
    path_parts = (
        F.array("file_name") if subfolder is None else F.array(subfolder, "file_name")
    )
    contents_df = files.repartition(
        folder.spark.sparkContext.defaultParallelism, "file_name"
    ).select(
        path_parts.alias("names"),
        F.col("file_text").cast("binary"),
        F.unix_micros("modified_ts"),
    )
    with ScratchFolder(folder) as staging_dir, settings(
        folder.spark, _ARROW_BATCH_SETTINGS
    ):
        _, staging_root = staging_dir.create().for_tasks()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in zip(*batch.to_pydict().values()):
                    _land_file(fs, root, staging_root, *row)
                yield batch.select(["names"])

        contents_df.mapInArrow(write_partition, "names array<string>").write.format(
            "noop"
        ).mode("append").save()


def export_json(
    df: DataFrame, folder: Location, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Append rows to `folder` as JSON Lines that round-trip through the file load unchanged."""
    if records_per_file < 1:
        raise ValueError("records_per_file must be at least 1")
    options = {
        "maxRecordsPerFile": records_per_file,
        **JSON_TIME_FORMATS,
        **_DATA_ONLY_WRITE_OPTIONS,
    }
    df.write.options(**options).mode("append").json(folder.path)


def _plan_splits(
    files: DataFrame, disable_splitting: bool, *passthrough_cols: str
) -> DataFrame:
    """Return the `path`, `start` and `length` of each split. Unsplittable files get null length."""
    is_unsplittable = F.lit(disable_splitting)
    for suffix in _CODECS:
        is_unsplittable |= F.col("path").endswith(suffix)
    return files.withColumn(
        "length", F.when(~is_unsplittable, BYTES_PER_TASK)
    ).selectExpr(
        "path",
        "explode(sequence(0, size, nvl(length, size + 1))) AS start",
        "length",
        *passthrough_cols,
    )


def _read_splits(
    folder: Location,
    splits_df: DataFrame,
    whole_files: bool,
    numbered: bool,
    *passthrough_cols: str,
) -> DataFrame:
    fs, root = folder.for_tasks()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = ["path", "before", "records", *passthrough_cols]
        blocks = []
        buffered_bytes = 0
        for batch in batches:
            for path, start, length, *passthrough_values in zip(
                *batch.to_pydict().values()
            ):
                record_offset = 0
                for records in _read_blocks(
                    fs, f"{root}/{path}", start, length, whole_files
                ):
                    if records:
                        blocks.append(
                            (path, record_offset, records, *passthrough_values)
                        )
                    record_offset = record_offset + len(records)
                    buffered_bytes = buffered_bytes + sum(map(len, records))
                    if buffered_bytes >= _BLOCK_BYTES:
                        yield _drain_to_record_batch(blocks, column_names)
                        buffered_bytes = 0
        if blocks:
            yield _drain_to_record_batch(blocks, column_names)

    ddl = [
        "path string, before long, records array<binary>",
        *(f"{name} long" for name in passthrough_cols),
    ]
    blocks_df = splits_df.mapInArrow(read_partition, ", ".join(ddl))
    return blocks_df.select(
        "*", F.posexplode("records").alias("place", "record")
    ).select(
        F.col("record").cast("string"),
        F.concat(F.lit(f"{folder.absolute()}/"), "path").alias(SOURCE_FILE),
        *([F.expr(f"before + place + 1 AS {RECORD_NO}")] if numbered else []),
        *passthrough_cols,
    )


def _walk(
    fs: arrow_fs.FileSystem, folder: str
) -> Iterator[tuple[str, arrow_fs.FileInfo | None]]:
    """Recursively yield each file's path, with its `FileInfo` if the listing provides one."""
    if isinstance(fs, arrow_fs.LocalFileSystem):
        entries = ((entry.path, entry.is_file(), None) for entry in os.scandir(folder))
    else:
        listing = fs.get_file_info(arrow_fs.FileSelector(folder))
        entries = ((entry.path, entry.is_file, entry) for entry in listing)
    for path, is_file, file_info in entries:
        if is_file:
            yield path, file_info
        elif not path.rpartition("/")[2].startswith(_STAGING_FOLDERS):
            yield from _walk(fs, path)


def _read_blocks(
    fs: arrow_fs.FileSystem, path: str, start: int, length: int | None, whole_file: bool
) -> Iterator[list[bytes]]:
    """Yield a file's records in blocks. With `length`, yield only those starting in the split."""
    with fs.open_input_file(path) as file:
        codec, magic = _CODECS.get(os.path.splitext(path)[1], (None, b""))
        is_compressed = codec and file.read(len(magic)) == magic
        file.seek(max(start - 1, 0))
        stream = pa.CompressedInputStream(file, codec) if is_compressed else file
        reader = io.BufferedReader(stream)
        if whole_file:
            yield [text] if (text := reader.read()).strip() else []
            return
        # A line that crosses the start boundary belongs to the previous split.
        remaining_bytes = (length or math.inf) - (
            len(reader.readline()) - 1 if start else 0
        )
        while remaining_bytes > 0 and (
            block := reader.read(min(remaining_bytes, _BLOCK_BYTES))
        ):
            if not block.endswith(b"\n"):
                block += reader.readline()
            remaining_bytes -= len(block)
            lines = block.removesuffix(b"\r").replace(b"\r\n", b"\n").split(b"\n")
            yield [line for line in lines if line.strip(b" \t")]


def _land_file(
    fs: arrow_fs.FileSystem,
    root: str,
    staging_root: str,
    path_parts: list[str],
    content: bytes,
    modified_us: int,
) -> None:
    if any("/" in part or part in ("", ".", "..") for part in path_parts):
        raise ValueError(f"Not a plain file name: {'/'.join(path_parts)!r}")
    target = fs.get_file_info("/".join([root, *path_parts]))
    if target.type != arrow_fs.FileType.NotFound:
        if target.size != len(content):
            raise FileExistsError(f"Another file has already landed as {target.path}")
        return
    temp_path = f"{staging_root}/{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as output:
        output.write(content)
    if isinstance(fs, arrow_fs.LocalFileSystem):
        os.utime(temp_path, ns=(modified_us * 1000, modified_us * 1000))
    if len(path_parts) > 1:
        fs.create_dir(target.path.rpartition("/")[0])
    fs.move(temp_path, target.path)


def _drain_to_record_batch(
    rows: list[tuple], column_names: list[str]
) -> pa.RecordBatch:
    batch = pa.record_batch(list(zip(*rows)), column_names)
    rows.clear()
    return batch
