"""Join helpers for skewed data, where one user, channel or thread accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def skew_join(
    left_df: DataFrame, right_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a string `key` that may be skewed in `left_df`, allowing Spark to split hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle
    and nothing downstream depends on the join's partitioning. An input just grouped by the key, or a
    downstream step on the same key, silently disables this. Joining on a temporary binary copy of the key
    satisfies both conditions. There is no broadcast hint: Spark broadcasts `right_df` if it is small enough.
    """
    binary_key = F.col(key).cast("binary")
    keyed_right_df = right_df.withColumn("_raw_key", binary_key).drop(key)
    return (
        left_df.withColumn("_raw_key", binary_key)
        .join(keyed_right_df, "_raw_key", how)
        .drop("_raw_key")
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, only: Column | None = None
) -> DataFrame:
    """Left join `df` to `lookup_df`, which must have at most one row per `key`.

    Rows that do not satisfy `only` bypass the join to avoid a shuffle, and get nulls in the lookup columns.
    """
    if only is None:
        return skew_join(df, lookup_df, key, "left")
    return union_all(
        [
            skew_join(df.filter(only), lookup_df, key, "left"),
            df.filter(~only.eqNullSafe(True)),
        ]
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is reasonable for stored data but unreliable for join results."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(stored: DataFrame) -> bool:
    """Whether the files of a stored table are within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        stored.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(stored) <= threshold


def missing_ids(referenced_ids: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Return, as `id`, the distinct `referenced_ids` absent from `existing_ids`. Each input must have one column.

    Broken references are rare, so the result is far smaller than either input. Shuffles distinct ids once, with no join.
    """
    tagged_ids = (
        referenced_ids.toDF("id")
        .selectExpr("id", "false AS found")
        .union(existing_ids.selectExpr("*", "true"))
    )
    return (
        tagged_ids.groupBy("id")
        .agg(F.bool_or("found").alias("found"))
        .filter("NOT found")
        .select("id")
    )


def ids(df: DataFrame, foreign_key: str, *columns: str) -> DataFrame:
    """Select `id` aliased as `foreign_key`, plus any additional `columns`."""
    return df.select(F.col("id").alias(foreign_key), *columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Spark re-analyses both sides of every union, so inputs are combined as a balanced tree rather than sequentially.
    """
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def union_with_source_index(dfs: Sequence[DataFrame], index_column: str) -> DataFrame:
    """Union DataFrames as `union_all` does, recording the index of each row's source in `index_column`."""
    return union_all(
        df.selectExpr("*", f"{index} AS {index_column}") for index, df in enumerate(dfs)
    )
