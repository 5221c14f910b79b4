"""Materialize and cache intermediate results for reuse, in ways that tolerate executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from gustlake.functions.text import quoted_name
from gustlake.session import CHECKPOINT_DIR_CONF, settings
from gustlake.storage.locations import Location, ScratchFolder, escape_glob

# Broadcast join threshold, in uncompressed bytes.
MAX_BROADCAST_BYTES = 32 << 20

_BYTES_PER_FIELD = 8

# Scratch directories holding this process's materialized data, keyed by shared directory.
_scratch_folders: dict[str, ScratchFolder] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gustlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Return a new scratch directory under the shared one. A `with` block deletes it on exit."""
    return ScratchFolder(Location(spark, get_shared_folder(spark)))


def materialize(rows: DataFrame, scratch_dir: ScratchFolder | None = None) -> DataFrame:
    """Write `rows` to the shared directory and read them back.

    The result has no lineage, survives executor loss and has size statistics that Spark can use
    to choose a join strategy. It remains readable until `scratch_dir` is deleted or, if none is
    given, until `discard_materialized` is called.
    """
    spark = rows.sparkSession
    scratch_dir = scratch_dir or _scratch_folders.setdefault(
        get_shared_folder(spark), create_scratch_folder(spark)
    )
    output_dir = scratch_dir / uuid.uuid4().hex
    rows.write.parquet(output_dir.path)
    return spark.read.schema(rows.schema).parquet(escape_glob(output_dir.path))


def materialize_with_total(
    rows: DataFrame, value_col: Column, scratch_dir: ScratchFolder | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows` and also return the sum of `value_col`, observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.sum(value_col).alias("total")), scratch_dir
    )
    return materialized_df, observation.get["total"] or 0


def discard_materialized() -> None:
    """Delete the data materialized by this process. Call it after a job's output is written."""
    while _scratch_folders:
        _, scratch_dir = _scratch_folders.popitem()
        scratch_dir.remove()


def broadcast_if_small(
    lookup_df: DataFrame,
    max_bytes: int = MAX_BROADCAST_BYTES,
    scratch_dir: ScratchFolder | None = None,
) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it fits in `max_bytes`.

    The size is estimated during the write. Larger inputs get a sort-merge hint, so both sides are
    plain shuffles, the plan shape in which adaptive query execution splits skewed partitions.
    """
    materialized_df, size_bytes = materialize_with_total(
        lookup_df, estimate_row_bytes(lookup_df.schema), scratch_dir
    )
    return materialized_df.hint("broadcast" if size_bytes <= max_bytes else "merge")


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost blocks are recomputed from the source.

    Set `eager` if the first query reads them twice: its stages run concurrently, and each would
    otherwise compute them.
    """
    # Allow small results to be cached in fewer partitions, and so be written to fewer files.
    aqe_conf = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True}
    with settings(rows.sparkSession, aqe_conf):
        rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size, in bytes, of a row with this schema."""
    field_sizes = [
        _estimate_value_bytes(F.col(quoted_name(field.name)), field.dataType)
        for field in schema
    ]
    return sum(field_sizes, F.lit(_BYTES_PER_FIELD))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size, in bytes, of a value in a Spark row."""
    fixed_bytes = F.lit(_BYTES_PER_FIELD).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return fixed_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            fixed_bytes,
        )
    if isinstance(data_type, ArrayType):
        total_bytes = F.aggregate(
            value,
            fixed_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.coalesce(total_bytes, fixed_bytes)
    return fixed_bytes
