"""Physical plan checks for the optimizations that let jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsteward.maintenance.job import run_maintenance
from chatsteward.operators import activity
from chatsteward.operators.joins import fits_broadcast, lookup
from chatsteward.operators.ranking import with_position
from chatsteward.plans import badges
from chatsteward.settings import EXAMPLE_SITE
from chatsteward.sources.scratch import ScratchStorage, saved
from chatsteward.sources.workspace import Workspace, scan_tables
from tests.support import NO_BROADCASTS, days_ago, configured, job


@pytest.fixture
def plan(spark, capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_skew_join_applies_between_aggregations_on_join_key(spark, plan):
    skewed_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "id", "IF(id % 3 = 0, 'hot', string(id % 50000)) AS key"
    )
    counts_df = (
        spark.range(50_000)
        .selectExpr("IF(id < 7, 'hot', string(id)) AS key")
        .groupBy("key")
        .count()
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, NO_BROADCASTS | skew_conf):
        totals_df = (
            lookup(skewed_df, counts_df, "key")
            .groupBy("key")
            .agg(F.sum("count").alias("total"), F.max("id"))
        )
        assert {row.key: row.total for row in totals_df.collect()}["hot"] == 700_000
        assert "skew=true" in plan(totals_df)


def test_ranking_is_distributed_across_tasks_when_most_scores_tie(spark):
    scores_df = spark.range(20_000).selectExpr("id", "IF(id % 10 = 0, id, 0) AS score")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_position(scores_df, [F.desc("score"), "id"])
    sorted_rows = sorted(ranked_df.collect(), key=lambda row: (-row.score, row.id))
    assert [row.position for row in sorted_rows] == list(range(1, 20_001))
    rows_per_task = (
        ranked_df.select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .collect()
    )
    assert max(row_count for _, row_count in rows_per_task) < 5_000


def test_channel_metrics_scan_posts_once_with_column_pruning_and_pushdown(
    spark, small, plan
):
    tables = scan_tables(spark, small, "posts", "channels", "teams")
    plan_text = plan(
        activity.compute_channel_metrics(
            *tables, {"cutoff": days_ago(900), "day": days_ago(1)}
        )
    )
    (scan,) = [line for line in plan_text.splitlines() if "posts.parquet" in line]
    assert (
        "struct<userid:string,channelid:string,createat:bigint,deleteat:bigint>" in scan
    )
    assert (
        f"GreaterThan(createat,{days_ago(900)})" in scan
        and "EqualTo(deleteat,0)" in scan
    )


def test_weekly_top_posters_pushes_down_time_filter(spark, small, plan):
    assert f"GreaterThan(createat,{days_ago(7)})" in plan(
        badges.weekly_top_posters(spark, small)
    )


@pytest.mark.parametrize(
    "name",
    [
        "user_activity_counts",
        "top_reacted_posts",
        "weekly_standings_history",
        "active_user_history",
        "channel_purge_impact",
        "channel_storage_usage",
        "idle_threshold_what_if",
        "reference_integrity_audit",
        "unverified_user_purge",
        "orphan_memberships",
        "orphan_user_state",
        "approx_orphan_file_records",
    ],
)
def test_plan_has_no_forced_broadcast_cross_join_or_python_udf(
    spark, small, plan, name
):
    with configured(spark, NO_BROADCASTS):
        assert not re.search(
            "Broadcast|Cartesian|NestedLoop|Python", plan(job(name)(spark, small))
        )


def test_fits_broadcast_respects_session_threshold(spark):
    materialized_df = saved(spark.range(10_000).selectExpr("sha1(string(id)) AS id"))
    assert fits_broadcast(materialized_df)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert not fits_broadcast(materialized_df)


def test_maintenance_does_not_shuffle_posts_when_few_ids_are_missing(
    spark, small, plan
):
    with ScratchStorage(spark) as scratch:
        plan_text = plan(
            run_maintenance(Workspace(spark, small), EXAMPLE_SITE, scratch)
            .settle()
            .table("posts")
        )
    assert (
        "Exchange hashpartitioning" not in plan_text
        and plan_text.count("posts.parquet") == 1
    )


def test_maintenance_shuffles_message_text_once_when_broadcast_is_disabled(
    spark, small, plan
):
    with configured(spark, NO_BROADCASTS), ScratchStorage(spark) as scratch:
        run = run_maintenance(Workspace(spark, small), EXAMPLE_SITE, scratch)
        assert run.read("posts", "message").distinct().count() <= 6
        plan_text = plan(run.settle().table("posts"))
    assert (
        re.findall(r"Exchange hashpartitioning\((\w+)", plan_text) == ["id", "id"]
        and "Broadcast" not in plan_text
    )
