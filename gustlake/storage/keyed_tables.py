"""Output tables that streams upsert into by key."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustlake.functions.text import quoted_name
from gustlake.storage.tables import DayPartitioning, Table, stream_of

REVISION = "_revision"
DELETED = "_deleted"

# A batch's dates are merged into at most this many ranges by bridging the smallest gaps.
DAY_RANGES = 64

# Number of upserts between compaction checks.
LOADS_BETWEEN_FOLDS = 32


class KeyedTable:
    """A merge-on-read table with one row per key.

    An upsert appends only the changed rows to a revisions table, so its cost depends on the batch
    size rather than the table size. Readers get the latest revision of each key, which the catalog
    exposes as a view called `name`.
    """

    def __init__(
        self,
        name: str,
        revisions: Table,
        keys: Sequence[str],
        partitioning: DayPartitioning | None = None,
    ):
        self.name = name
        self.revisions = revisions
        self.keys = list(keys)
        self.layout = partitioning

    def create(self, schema: StructType) -> KeyedTable:
        """Create an empty table if it does not exist."""
        revision_schema = (
            StructType(list(schema)).add(REVISION, "long").add(DELETED, "boolean")
        )
        self.revisions.create(revision_schema, self.layout)
        return self

    def loads(self) -> list[str]:
        return self.revisions.loads()

    def is_new(self) -> bool:
        """Return whether no upsert has been applied yet."""
        return self.revisions.is_new()

    def has_load(self, load: str) -> bool:
        return self.revisions.has_load(load)

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._current(self.revisions.read())

    def lookup(
        self,
        keys_df: DataFrame,
        on: Sequence[str],
        day_expr: Column | None = None,
        lasting: str = "true",
    ) -> DataFrame:
        """Return the current rows that match `keys_df` on the key columns `on`.

        If `day_expr`, an expression over `keys_df`, is given, only those day partitions are read.
        Rows must also satisfy the predicate `lasting`. It is pushed down to the scan, so once it
        is true for a key it must remain true in later revisions.
        """
        revisions = self.revisions.read().filter(f"{DELETED} OR ({lasting})")
        if self.is_new():
            return self._current(revisions.limit(0))
        if day_expr is not None:
            revisions = prune_day_partitions(
                revisions, self.layout.column, keys_df.select(day_expr)
            )
        return self._current(revisions.join(keys_df.select(*on), list(on), "left_semi"))

    def upsert(
        self, updates_df: DataFrame, load: str, deleted: DataFrame | None = None
    ) -> bool:
        """Atomically upsert `updates_df` and delete the `deleted` keys. Idempotent per load.

        Returns False, without evaluating `updates_df`, if the load has already been applied.
        """
        changes_df = updates_df.withColumn(DELETED, F.lit(False))
        if deleted is not None:
            tombstones_df = deleted.select(*self.keys, F.lit(True).alias(DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn(REVISION, self._next_revision())
        applied = self.revisions.append_once(changes_df, load)
        if (
            applied
            and len(self.loads()) % LOADS_BETWEEN_FOLDS == 0
            and self._is_worth_folding()
        ):
            self.fold()
        return applied

    def fold(self) -> None:
        """Compact the table by rewriting it without superseded revisions or tombstones."""
        metadata_cols = {REVISION: self._next_revision(), DELETED: F.lit(False)}
        self.revisions.rewrite(
            lambda revisions: self._current(revisions).withColumns(metadata_cols)
        )

    def register(self) -> None:
        """Create or update the view and its underlying revisions table in the catalog."""
        self.revisions.register()
        query = self._newest_sql(self.revisions.name, self.revisions.schema().names)
        self.revisions.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")

    def _next_revision(self) -> Column:
        return F.lit(self.revisions.version()).cast("long")

    def _is_worth_folding(self) -> bool:
        """Return whether the table has doubled in size since the last compaction.

        Compacting only at that point keeps the amortized cost per row constant.
        """
        compacted_loads = [load for load in self.loads() if stream_of(load) is None]
        return self.revisions.size() >= 2 * sum(
            map(self.revisions.size, compacted_loads)
        )

    def _columns(self, stored: Sequence[str]) -> list[str]:
        internal_cols = {REVISION, DELETED, self.layout and self.layout.column}
        return [name for name in stored if name not in internal_cols]

    def _current(self, revisions: DataFrame) -> DataFrame:
        if self.revisions.version() <= 1:
            return revisions.filter(~F.col(DELETED)).select(
                *self._columns(revisions.columns)
            )
        query = self._newest_sql("{revisions}", revisions.columns)
        return revisions.sparkSession.sql(query, revisions=revisions)

    def _newest_sql(self, source: str, stored: Sequence[str]) -> str:
        columns = [quoted_name(name) for name in self._columns(stored)]
        key_cols = [quoted_name(name) for name in self.keys]
        value_cols = [name for name in columns if name not in key_cols]
        select_exprs = [
            name if name in key_cols else f"newest.{name}" for name in columns
        ]
        return f"""
            SELECT {", ".join(select_exprs)}
            FROM (
                SELECT {", ".join(key_cols)},
                       max_by(struct({", ".join([*value_cols, DELETED])}), {REVISION}) AS newest
                FROM {source}
                GROUP BY {", ".join(key_cols)}
            )
            WHERE NOT newest.{DELETED}
        """


def prune_day_partitions(
    df: DataFrame, partition_col: str, days: DataFrame
) -> DataFrame:
    """Filter `df` to date ranges that cover `days`, so other partitions are never scanned.

    Dates are collected as days since the epoch because Spark's date range is wider than Python's.
    """
    epoch_days = sorted(
        day for (day,) in days.select(F.unix_date(days[0])).distinct().collect()
    )
    largest_gaps = heapq.nlargest(
        DAY_RANGES - 1, pairwise(epoch_days), key=lambda gap: gap[1] - gap[0]
    )
    bounds = sorted(
        [
            *epoch_days[:1],
            *(day for gap in largest_gaps for day in gap),
            *epoch_days[-1:],
        ]
    )
    date_exprs = [f"date_from_unix_date({day})" for day in bounds]
    predicates = [
        f"{quoted_name(partition_col)} BETWEEN {start} AND {end}"
        for start, end in zip(date_exprs[::2], date_exprs[1::2])
    ]
    return df.filter(" OR ".join(["false", *predicates]))
