"""Pack document pieces into training sequences using best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so bin packing is planned on a length histogram, which
has at most `max_tokens` entries regardless of corpus size. The plan is global, which avoids a
partially filled sequence per partition. Spark then ranks the pieces and joins them to the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.llm.documents import get_unused_column_name
from gustlake.llm.numbering import number_rows
from gustlake.llm.workspace import open_workspace
from gustlake.session import create_report_df

# A run of equal-length pieces that occupy the same offsets in consecutive sequences.
_RUN_SCHEMA = (
    "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, "
    "first_offset long"
)


def pack_pieces(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Add zero-based, gapless `sequence_id` and `offset` columns to the output of `tokenize_pieces`.

    `pieces` has `doc_id`, `piece` and a `length` from 1 to `max_tokens`; any other length raises
    `ValueError`. Pieces of equal length are assigned in id order, nulls first, so the result does
    not depend on partitioning. Duplicate rows are packed separately, empty input returns no rows,
    and other columns are preserved.
    """
    spark = pieces.sparkSession
    rank_col = get_unused_column_name(pieces, "rank")
    run_col = get_unused_column_name(pieces, "run")
    with open_workspace(spark) as workspace:
        pieces = workspace.keep(pieces)
        valid_length = F.when(F.col("length").between(1, max_tokens), F.col("length"))
        histogram = dict(pieces.groupBy(valid_length).count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces have no length from 1 to {max_tokens}"
            )
        ranked, _ = number_rows(pieces, ["length", "doc_id", "piece"], rank_col)

    runs = create_report_df(
        spark, _plan_packing_runs(histogram, max_tokens), _RUN_SCHEMA
    ).select(F.struct("*").alias(run_col))
    is_in_run = f"length = {run_col}.length AND {rank_col} >= {run_col}.first_rank AND {rank_col} < {run_col}.end_rank"
    index_in_run = f"({rank_col} - {run_col}.first_rank)"
    position_cols = {
        "sequence_id": F.expr(
            f"{run_col}.first_sequence + {index_in_run} div {run_col}.per_sequence"
        ),
        "offset": F.expr(
            f"{run_col}.first_offset + {index_in_run} % {run_col}.per_sequence * length"
        ),
    }
    return (
        ranked.join(F.broadcast(runs), F.expr(is_in_run))
        .withColumns(position_cols)
        .drop(rank_col, run_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its binary `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each bin pattern (piece counts by length) and the number of bins that use it.

    A bin is filled greedily with the longest pieces that fit. Its smallest piece is then replaced
    by two unpacked pieces if they leave less free space. A bin's only piece is never replaced,
    since it would need a bin anyway. The pattern repeats until too few pieces of one of its lengths
    remain, so the number of patterns scales with distinct lengths rather than with the piece count.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        pattern, free_space = Counter(), capacity
        while len(fitting_lengths := remaining[: free_space + 1].nonzero()[0]):
            smallest = int(fitting_lengths[-1])
            pattern[smallest] = min(int(remaining[smallest]), free_space // smallest)
            remaining[smallest] -= pattern[smallest]
            free_space -= smallest * pattern[smallest]
        if free_space and pattern.total() > 1:
            pair = _find_best_fit_pair(remaining, free_space + smallest)
            if sum(pair) > smallest:
                pattern = pattern - Counter([smallest]) + Counter(pair)
                np.add.at(remaining, [smallest, *pair], [1, -1, -1])
        extra_bins = min(
            int(remaining[length]) // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= extra_bins * count
        yield pattern, extra_bins + 1


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two lengths that best fill `free_space`. On ties, save short pieces for later."""
    lengths = remaining[:free_space].nonzero()[0]
    shorter = lengths[lengths <= free_space // 2][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    pair_totals = np.where(
        (longer > shorter) | (remaining[shorter] > 1), shorter + longer, 0
    )
    if not pair_totals.any():
        return ()
    best_index = pair_totals.argmax()
    return int(shorter[best_index]), int(longer[best_index])


def _plan_packing_runs(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    next_rank, total = {}, 0
    for length in sorted(histogram):
        next_rank[length], total = total, total + histogram[length]
    sequence_id = 0
    for pattern, num_bins in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += count * num_bins
            yield length, first_rank, next_rank[length], count, sequence_id, offset
            offset += length * count
        sequence_id += num_bins
