"""Assign global row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.functions.text import quoted_name
from gustlake.llm.documents import get_unused_column_name
from gustlake.session import create_report_df
from gustlake.storage.intermediate import materialize

# `monotonically_increasing_id` stores the row index in these low bits and the partition id above.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add `output_col`, a zero-based row number sorted by `order`. Also return the row count.

    Rows are range-partitioned, sorted and materialized once, so their numbers are stable across
    retries. Only partition sizes are collected to the driver. Ties are broken by input partition,
    so a skewed key that fills many partitions is spread over many ranges.
    """
    source_partition_col, row_id_col, partition_col, offset_col = (
        get_unused_column_name(df, f"{output_col}_{suffix}")
        for suffix in ("origin", "place", "part", "first")
    )
    sort_keys = [*map(quoted_name, order), source_partition_col]
    partitioned = df.withColumn(
        source_partition_col, F.spark_partition_id()
    ).repartitionByRange(*sort_keys)
    indexed = partitioned.sortWithinPartitions(*sort_keys).withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    indexed = materialize(indexed.drop(source_partition_col)).withColumn(
        partition_col, F.shiftright(row_id_col, _ROW_BITS)
    )

    partition_sizes = dict(sorted(indexed.groupBy(partition_col).count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    offsets_df = create_report_df(
        df.sparkSession, offsets, f"{partition_col} long, {offset_col} long"
    )
    row_number = F.col(offset_col) + F.col(row_id_col) % (1 << _ROW_BITS)
    numbered = indexed.join(F.broadcast(offsets_df), partition_col).withColumn(
        output_col, row_number
    )
    return numbered.drop(row_id_col, partition_col, offset_col), sum(
        partition_sizes.values()
    )
