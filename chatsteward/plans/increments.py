"""Incremental updates to stored tables. Only changed rows are written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.clock import utc_month
from chatsteward.functions.predicates import counts_toward_badges
from chatsteward.operators.joins import ids, skew_join
from chatsteward.sources.scratch import ScratchStorage
from chatsteward.sources.store import ByMonth, Store, Upsert


def merge_post_changes(
    store: Store, changes: DataFrame, tombstones: DataFrame
) -> DataFrame:
    """Upsert `changes` into the store's `posts` table and delete the posts whose `id` is in `tombstones`.

    Changes are deduplicated to the latest version of each post, and a tombstone takes precedence over any version.
    Returns the merged table, with each post's `origin` in this merge: 'kept', 'updated' or 'inserted'.
    """
    existing_posts = store.read("posts")
    value_cols = existing_posts.drop("id", "updateat").columns
    deleted_ids = tombstones.select("id").distinct()
    latest_versions = (
        changes.groupBy("id")
        .agg(F.max(F.struct("updateat", *value_cols)).alias("version"))
        .join(deleted_ids, "id", "left_anti")
        .select("id", "version.*")
    )
    store.commit(
        {
            "posts": Upsert(
                latest_versions.select(*existing_posts.columns),
                key=["id"],
                removed=deleted_ids,
            )
        }
    )
    existing_ids = existing_posts.select("id", F.lit("updated").alias("origin"))
    origins = (
        changes.select("id")
        .distinct()
        .join(existing_ids, "id", "left")
        .fillna("inserted", ["origin"])
    )
    return store.read("posts").join(origins, "id", "left").fillna("kept", ["origin"])


def _filter_counted_posts(posts: DataFrame, users: DataFrame) -> DataFrame:
    eligible_posts = posts.filter(counts_toward_badges()).select(
        "id", "userid", "createat"
    )
    return skew_join(eligible_posts, ids(users, "userid"), "userid", "left_semi")


def initialize_user_totals(store: Store, posts: DataFrame, users: DataFrame) -> None:
    """Build `user_totals` from a full scan of `posts`, and record the contributing posts in `counted_posts`."""
    with ScratchStorage(store.spark) as scratch:
        counted_posts = scratch.save(_filter_counted_posts(posts, users))
        totals = counted_posts.groupBy("userid").agg(F.count("*").alias("posts"))
        empty_changes = totals.limit(0).selectExpr(
            "userid", "0L AS added", "0L AS removed"
        )
        partitioned_write = ByMonth(counted_posts, "createat")
        store.commit(
            {
                "counted_posts": partitioned_write,
                "user_totals": totals,
                "user_total_changes": empty_changes,
            }
        )


def merge_user_totals(
    store: Store, changed_posts: DataFrame, users: DataFrame
) -> DataFrame:
    """Incrementally update `user_totals` from `changed_posts`, which holds one current row per new or changed post.

    A post is added if it counts and is not yet in `counted_posts`, and removed in the opposite case. The merge is
    therefore idempotent and handles late-arriving posts regardless of timestamp. `createat` is immutable, so only the
    monthly partitions of the changed posts are read. Returns each user's total, with the number of posts added and
    removed by the most recent merge that changed anything.
    """
    affected_months = {
        month
        for (month,) in changed_posts.select(utc_month(F.col("createat")))
        .distinct()
        .collect()
    }
    previously_counted = store.read(
        "counted_posts", affected_months, keys=changed_posts.select("id")
    )
    deltas = (
        _filter_counted_posts(changed_posts, users)
        .selectExpr("*", "1 AS step")
        .union(previously_counted.selectExpr("*", "-1 AS step"))
    )
    with ScratchStorage(store.spark) as scratch:
        deltas = scratch.save(
            deltas.groupBy(*previously_counted.columns)
            .agg(F.sum("step").alias("step"))
            .filter("step != 0")
        )
        if not deltas.isEmpty():
            is_added = F.col("step") > 0
            added_posts = deltas.filter(is_added).drop("step")
            user_changes = deltas.groupBy("userid").agg(
                F.count_if(is_added), F.count_if(~is_added)
            )
            user_changes = user_changes.toDF("userid", "added", "removed")
            totals = user_changes.join(store.read("user_totals"), "userid", "left")
            totals = totals.selectExpr(
                "userid", "coalesce(posts, 0) + added - removed AS posts"
            )
            store.commit(
                {
                    "counted_posts": Upsert(
                        added_posts,
                        key=["id"],
                        removed=deltas.join(added_posts, "id", "left_anti"),
                    ),
                    "user_totals": Upsert(totals, key=["userid"]),
                    "user_total_changes": user_changes,
                }
            )
    return (
        store.read("user_totals")
        .join(store.read("user_total_changes"), "userid", "left")
        .fillna(0, ["added", "removed"])
        .selectExpr(
            "userid",
            "posts - added + removed AS stored_posts",
            "added",
            "removed",
            "posts",
        )
    )
