"""Helpers for evaluating an expensive expression, such as JSON parsing, only once per row."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often `body` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def pushdown_barrier(value: Column) -> Column:
    """Wrap `value` for use in a `select` so that it blocks predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. It does not do so through a generator, and this one yields exactly one row per
    input row.
    """
    return F.explode(F.array(value))


def project_and_unpack(df: DataFrame, named_exprs: Mapping[str, Column]) -> DataFrame:
    """Evaluate named expressions in order and append the fields of the last one, a struct.

    Each expression may reference earlier ones. As with `pushdown_barrier`, downstream filters do
    not cause Spark to re-evaluate them.
    """
    projected = df
    for name, expr in named_exprs.items():
        projected = projected.withColumn(name, expr)
    return projected.select(*df.columns, F.inline(F.array(list(named_exprs)[-1])))
