"""Sliding window aggregates over the readings before or after each of a turbine's readings.

No self-join is needed, and each task processes only a small part of a turbine's history:

- Each reading is assigned to a time bucket (`_slice`) and replicated to every other bucket whose
  windows can include it.
- Spark recomputes a sliding frame for every row, which is quadratic in a turbine's reporting rate.
  Every aggregate is therefore derived from cumulative frames, which are linear.
- The window length is split into cells, which are assigned to lanes round-robin. A window then
  starts and ends in cells of the same lane, so one task sees both. The full cells between them
  are pre-aggregated.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gustlake.functions.times import HOUR, to_micros

# Windows are partitioned by turbine, time bucket and lane.
BUCKET_WIDTH = HOUR
LANES = 100


@dataclass(frozen=True)
class WindowAggregate(ABC):
    """An aggregate over the window preceding a reading, or following it if `ahead` is set.

    The window includes its outer bound and excludes the reading's own timestamp.
    """

    value: Column
    ahead: bool = False

    def ends(self, size: int) -> tuple[int, int]:
        return (1, size) if self.ahead else (-size, -1)

    @abstractmethod
    def of_cell(self) -> Column:
        """Return the aggregate expression for a single cell."""

    @abstractmethod
    def sliding(
        self, value: Column, window: WindowSpec, order_by: str, size: int
    ) -> Column:
        """Aggregate `value` over the rows of `window` within a range of `size` on `order_by`."""

    @abstractmethod
    def combined(self, partials: Sequence[Column | str], size: int) -> Column:
        """Merge partial aggregates into the result for the full window."""


class Total(WindowAggregate):
    """The sum of an integer column, or 0 for an empty window."""

    def of_cell(self) -> Column:
        return F.sum(self.value)

    def sliding(
        self, value: Column, window: WindowSpec, order_by: str, size: int
    ) -> Column:
        def cumulative_sum(end: int) -> Column:
            return F.zeroifnull(
                F.sum(value).over(_cumulative_window(window.orderBy(order_by), end))
            )

        lower, upper = self.ends(size)
        return cumulative_sum(upper) - cumulative_sum(lower - 1)

    def combined(self, partials: Sequence[Column | str], size: int) -> Column:
        return reduce(add, map(F.zeroifnull, partials))


class Earliest(WindowAggregate):
    """The earliest `value`, which must be the reading's own timestamp or null."""

    def of_cell(self) -> Column:
        return F.min(self.value)

    def sliding(
        self, value: Column, window: WindowSpec, order_by: str, size: int
    ) -> Column:
        lower, _ = self.ends(size)
        return F.min(value).over(
            _cumulative_window(window.orderBy(F.desc(order_by)), -lower)
        )

    def combined(self, partials: Sequence[Column | str], size: int) -> Column:
        return _timestamp_if_in_bounds(F.least(*partials, F.lit(None)), self.ends(size))


class Latest(WindowAggregate):
    """The latest `value`, which must be the reading's own timestamp or null."""

    def of_cell(self) -> Column:
        return F.max(self.value)

    def sliding(
        self, value: Column, window: WindowSpec, order_by: str, size: int
    ) -> Column:
        _, upper = self.ends(size)
        return F.max(value).over(_cumulative_window(window.orderBy(order_by), upper))

    def combined(self, partials: Sequence[Column | str], size: int) -> Column:
        return _timestamp_if_in_bounds(
            F.greatest(*partials, F.lit(None)), self.ends(size)
        )


def with_window_aggregates(
    readings: DataFrame, duration: timedelta, aggs: Mapping[str, WindowAggregate]
) -> DataFrame:
    """Add a column for each of `aggs` over a window of `duration`, in whole milliseconds."""
    size = to_micros(duration)
    bounds = [bound for agg in aggs.values() for bound in agg.ends(size)]
    micros = F.unix_micros("event_ts")
    df = readings.select(
        "*", micros.alias("_at"), _floor_divide(micros, size // LANES).alias("_cell")
    )

    cells = df.groupBy("device_id", "_cell").agg(
        *[agg.of_cell().alias(name) for name, agg in aggs.items()]
    )
    bucket_window = Window.partitionBy("device_id", "_slice")
    full_cell_exprs = {
        name: agg.sliding(F.col(name), bucket_window, "_cell", LANES - 1)
        for name, agg in aggs.items()
    }
    cells = cells.withColumn("_at", F.col("_cell") * (size // LANES))
    full_cell_aggs = _apply_bucketed_windows(cells, bounds, full_cell_exprs).drop("_at")

    lane_window = Window.partitionBy("device_id", "_slice", "_lane")
    result_exprs = {
        name: agg.combined(
            [agg.sliding(agg.value, lane_window, "_at", size), name], size
        )
        for name, agg in aggs.items()
    }
    df = df.join(full_cell_aggs, ["device_id", "_cell"]).withColumn(
        "_lane", F.pmod("_cell", LANES)
    )
    return _apply_bucketed_windows(df, bounds, result_exprs).select(
        *readings.columns, *aggs
    )


def _apply_bucketed_windows(
    df: DataFrame, bounds: Sequence[int], exprs: Mapping[str, Column]
) -> DataFrame:
    """Evaluate window expressions per time bucket, replicating rows to cover `bounds`."""

    def get_bucket(shift: int) -> Column:
        return _floor_divide(F.col("_at") - shift, to_micros(BUCKET_WIDTH))

    target_buckets = F.sequence(
        get_bucket(max(0, *bounds)), get_bucket(min(0, *bounds))
    )
    exploded = df.withColumn("_slice", F.explode(target_buckets))
    return (
        exploded.withColumns(dict(exprs))
        .filter(F.col("_slice") == get_bucket(0))
        .drop("_slice")
    )


def _cumulative_window(ordered_window: WindowSpec, end: int) -> WindowSpec:
    return ordered_window.rangeBetween(Window.unboundedPreceding, end)


def _timestamp_if_in_bounds(timestamp: Column, bounds: tuple[int, int]) -> Column:
    return F.when((F.unix_micros(timestamp) - F.col("_at")).between(*bounds), timestamp)


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))
