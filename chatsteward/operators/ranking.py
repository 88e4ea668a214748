"""Global row numbering without moving the full dataset into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsteward.sources.scratch import saved

# monotonically_increasing_id() stores the row offset in this many low bits and the partition ID in the high bits.
_ROW_BITS = 33


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a 1-based global row number, ordered by `order_by`. The ordering must have no ties.

    Range partitioning distributes rows evenly, even when the first sort key is skewed. Rows are numbered within
    each partition, then offset by the row counts of the preceding partitions; only those counts are collected.
    The sorted rows are materialized first because recomputing them could produce different range boundaries.
    """
    sorted_df = saved(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset = F.get(
        F.from_json(F.lit(str(list(offsets))), "array<bigint>"), partition_id
    )
    return sorted_df.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def rank_top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, output_col: str = "rank"
) -> DataFrame:
    """Return the top `k` rows by `order_by`, ranked from 1. Each task emits at most `k` rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )
