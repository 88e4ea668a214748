"""Tests for the data skew helpers, using a hot key that holds a third of the rows."""

from pyspark.sql import functions as F

from chatsteward.llm import shards
from chatsteward.llm.columns import row_key
from chatsteward.llm.groups import hot_key_join, sample_by_quota, with_group_row_numbers
from tests.support import NO_BROADCASTS, to_multiset, configured


def make_skewed_df(spark, num_partitions=16):
    return spark.range(0, 30_000, 1, num_partitions).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 5000) AS key"
    )


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_hot_key_join_avoids_partition_skew(spark):
    skewed_df = make_skewed_df(spark)
    key_counts_df = skewed_df.groupBy("key").count()
    with configured(spark, NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = hot_key_join(skewed_df, key_counts_df, "key", "count")
        assert to_multiset(joined_df) == to_multiset(
            skewed_df.join(key_counts_df, "key")
        )
        assert max(get_partition_sizes(joined_df)) < 3500


def test_sample_respects_group_quota_and_is_independent_of_partitioning(spark):
    hashed_dfs = [
        make_skewed_df(spark, n).selectExpr(
            "string(key < 0) AS hot", "xxhash64(id) AS draw"
        )
        for n in (2, 9)
    ]
    sorted_rows = sorted(hashed_dfs[0].collect(), key=lambda row: row.draw)
    expected = [
        row.draw
        for hot in ("true", "false")
        for row in [row for row in sorted_rows if row.hot == hot][:12_000]
    ]
    for df in (hashed_dfs[0], hashed_dfs[1].union(hashed_dfs[1])):
        assert sample_by_quota(df, 12_000, F.col("hot"))["draw"].to_pylist() == sorted(
            expected
        )
    assert len(expected) == 10_000 + 12_000


def test_group_row_numbers_match_window_functions(spark):
    numbered_df = with_group_row_numbers(make_skewed_df(spark), "key", ["id"]).select(
        "id", "position", "n_rows"
    )
    over_clauses = "OVER (PARTITION BY key ORDER BY id) - 1", "OVER (PARTITION BY key)"
    assert to_multiset(numbered_df) == to_multiset(
        make_skewed_df(spark).selectExpr(
            "id", f"row_number() {over_clauses[0]}", f"count(*) {over_clauses[1]}"
        )
    )


def test_shards_are_balanced_and_capped_despite_null_id_skew(spark, monkeypatch):
    monkeypatch.setattr(shards, "MAX_SHARDS", 10)
    keys_df = (
        make_skewed_df(spark)
        .withColumn("doc_id", F.nullif("key", F.lit(-1)))
        .select(row_key("id").alias("key"))
    )
    assert (
        get_partition_sizes(
            shards.plan_shards(keys_df, F.lit(1), shard_weight=7).arrange(keys_df)
        )
        == [3000] * 10
    )
