"""Skew-resistant joins, row numbering and sampling by key."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.operators.ranking import with_position
from chatsteward.sources.scratch import ScratchStorage, saved

MAX_HOT_KEYS = 4096
_HOT_KEY_THRESHOLD = 100


def hot_key_join(
    df: DataFrame, lookup_df: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Inner join `df` to `lookup_df`, which has one row per `key` with that key's row count in `df` as `count_col`.

    Up to `MAX_HOT_KEYS` of the largest groups use a broadcast join to avoid a shuffle, so no shuffled key is both
    hot and larger than 1 / `MAX_HOT_KEYS` of the rows. Both inputs are read more than once.
    """
    hot_keys_df = _broadcast_hot_keys(lookup_df, key, count_col)
    return df.join(hot_keys_df, key).unionByName(
        df.join(hot_keys_df, key, "left_anti").join(lookup_df, key)
    )


def split_by_group_size(
    df: DataFrame, key: str, max_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into the rows of groups with at most `max_size` rows and those of larger groups (None if none exist).

    `key` must not be null, but may be a struct containing a null. Hot keys are handled as in `hot_key_join`.
    """
    large_keys_df = saved(df.groupBy(key).count().filter(F.col("count") > max_size))
    if large_keys_df.isEmpty():
        return df, None
    hot_keys_df = _broadcast_hot_keys(large_keys_df, key, "count")
    non_hot_df = df.join(hot_keys_df, key, "left_anti")
    large_groups_df = df.join(hot_keys_df, key, "left_semi").unionByName(
        non_hot_df.join(large_keys_df, key, "left_semi")
    )
    return non_hot_df.join(large_keys_df, key, "left_anti"), large_groups_df


def with_group_row_numbers(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `position` (zero-based index within the group), `n_rows` (group size) and `row` (global row number).

    Unlike a window function, this distributes a group of any size across all tasks, even if its rows are identical.
    Ties in `order_by` are broken arbitrarily. `key` must not be null.
    """
    with ScratchStorage(df.sparkSession) as scratch:
        with_id_df = scratch.save(df.withColumn("tie", F.monotonically_increasing_id()))
        numbered_df = with_position(with_id_df, [key, *order_by, "tie"], "row").drop(
            "tie"
        )
    group_stats_df = saved(
        numbered_df.groupBy(key).agg(
            F.min("row").alias("first_row"), F.count("*").alias("n_rows")
        )
    )
    joined_df = hot_key_join(numbered_df, group_stats_df, key, "n_rows")
    return joined_df.withColumn("position", F.col("row") - F.col("first_row")).drop(
        "first_row"
    )


def sample_by_quota(
    df: DataFrame,
    quota: Column | int,
    group: Column | str = "",
    weight: Column | int = 1,
) -> pa.Table:
    """Take each `group`'s rows in ascending `draw` order until their total `weight` reaches `quota` or none remain.

    The sample is collected to the driver in that order, so `group` must be a low-cardinality string. Rows are
    deduplicated on group and draw, keeping an arbitrary one. With a 64-bit hash as `draw`, the sample is uniform and
    independent of partitioning. A histogram first gives each group a cutoff, so tasks need not each return a full
    sample. The input is read twice.
    """
    helper_cols = {
        "_group": F.lit(group),
        "_quota": F.lit(quota),
        "_weight": F.lit(weight),
    }
    df = df.withColumns(helper_cols)
    bucket = F.floor(16 * F.log1p(F.col("draw").cast("double") + 2.0**63))
    buckets = (
        df.select(*helper_cols, "draw").distinct().groupBy("_group", "_quota", bucket)
    )
    cutoffs, cumulative_weights = {}, Counter()
    for name, group_quota, _, max_draw, bucket_weight in sorted(
        buckets.agg(F.max("draw"), F.sum("_weight")).collect()
    ):
        if cumulative_weights[name] < group_quota:
            cutoffs[name] = max_draw
        cumulative_weights[name] += bucket_weight
    cutoff = F.from_json(F.lit(json.dumps(cutoffs)), "map<string, long>")[
        F.col("_group")
    ]
    candidates = (
        df.filter(F.col("draw") <= cutoff)
        .dropDuplicates(["_group", "draw"])
        .toArrow()
        .sort_by("draw")
    )
    groups, quotas, weights = (candidates[name].to_numpy() for name in helper_cols)
    preceding_weights = np.zeros(len(candidates))
    for group_mask in (groups == name for name in cutoffs):
        preceding_weights[group_mask] = (
            weights[group_mask].cumsum() - weights[group_mask]
        )
    return candidates.filter(preceding_weights < quotas).drop_columns(list(helper_cols))


def _broadcast_hot_keys(df: DataFrame, key: str, count_col: str) -> DataFrame:
    return F.broadcast(
        df.filter(F.col(count_col) > _HOT_KEY_THRESHOLD)
        .orderBy(F.desc(count_col), key)
        .limit(MAX_HOT_KEYS)
    )
