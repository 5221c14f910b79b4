"""String helpers for column names, file names and name lists."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted_name(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def decode_file_uri(uri: Column | str) -> Column:
    """Decode a percent-encoded file URI, preserving literal plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def join_distinct_names(names: Column) -> Column:
    """Join distinct names with commas in byte order, or return null if there are none."""
    return F.when(
        F.size(names) > 0, F.array_join(F.sort_array(F.array_distinct(names)), ",")
    )


def join_names_where(conditions: Mapping[str, Column]) -> Column:
    """Join names whose condition is true with commas in byte order; empty if none match."""
    return F.concat_ws(
        ",", *[F.when(conditions[name], F.lit(name)) for name in sorted(conditions)]
    )
