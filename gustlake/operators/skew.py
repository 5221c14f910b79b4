"""Salted joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.functions.text import quoted_name

# Target number of rows per salt. A key with more rows than this is treated as a hot key.
ROWS_PER_SALT = 100_000
MAX_SALTS = 4096

# Any key outside the top 1,000 has under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1000

# Number of rows sampled per salt when detecting hot keys.
_SAMPLES_PER_SALT = 100


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join `df` to a `lookup` of any size that has at most one row per join key.

    The result matches a plain inner, left, left_semi or left_anti join, with the columns of `df`
    first. Hot keys, including null keys, are salted and their lookup row is replicated for each
    salt. The salt is derived from the input partition ID, so identical rows are also distributed
    and task retries assign the same salts. `df` is scanned once up front to sample its keys; the
    sample affects only the partitioning, not the result.
    """
    key_cols = [quoted_name(key) for key in keys]
    aliases = [f"_hot_{index}" for index in range(len(keys))]
    fraction = min(_SAMPLES_PER_SALT / rows_per_salt, 1.0)
    num_salts = F.least(
        F.ceil(F.col("count") / (fraction * rows_per_salt)), F.lit(MAX_SALTS)
    )
    counts = (
        df.select(*key_cols)
        .toDF(*aliases)
        .sample(fraction, seed=0)
        .groupBy(*aliases)
        .count()
    )
    top_keys = counts.filter(num_salts > 1).orderBy(F.desc("count")).limit(MAX_HOT_KEYS)
    top_keys = top_keys.select(*aliases, num_salts.cast("int").alias("_salts"))
    hot_keys = df.sparkSession.createDataFrame(top_keys.toArrow(), top_keys.schema)
    is_hot = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in zip(key_cols, aliases))
    )

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = side.join(F.broadcast(hot_keys), is_hot, "left")
        return with_salt_counts.withColumn("_salt", F.expr(salt_expr)).drop(
            *aliases, "_salts"
        )

    joined = add_salt(df, "pmod(spark_partition_id(), coalesce(_salts, 1))").join(
        add_salt(lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))"),
        [*keys, "_salt"],
        how,
    )
    lookup_cols = [
        name for name in joined.columns if name not in (*df.columns, "_salt")
    ]
    return joined.selectExpr(*map(quoted_name, [*df.columns, *lookup_cols]))
