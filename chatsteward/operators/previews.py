"""Dry-run impact reports for maintenance deletions, and an audit of the foreign keys they rely on."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.clock import DAY_MS, to_epoch_ms
from chatsteward.functions.predicates import is_guest, is_soft_deleted
from chatsteward.operators.files import get_joinable_attachments
from chatsteward.operators.joins import ids, skew_join, union_all
from chatsteward.sources.scratch import create_literal_df

# Foreign keys of the main tables, as {table: {column: referenced table}}.
FOREIGN_KEYS = {
    "posts": {
        "userid": "users",
        "channelid": "channels",
        "rootid": "posts",
        "originalid": "posts",
    },
    "reactions": {"userid": "users", "postid": "posts"},
    "threads": {"postid": "posts"},
    "channels": {"creatorid": "users", "teamid": "teams"},
    "channelmembers": {"userid": "users", "channelid": "channels"},
    "sessions": {"userid": "users"},
    "preferences": {"userid": "users"},
}
LINKED_TABLES = (*FOREIGN_KEYS, "users", "teams")


def _count_by(df: DataFrame, key: str, count_column: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias(count_column))


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def compute_purge_impact(
    channels: DataFrame,
    posts: DataFrame,
    reactions: DataFrame,
    threads: DataFrame,
    channelmembers: DataFrame,
    fileinfo: DataFrame,
) -> DataFrame:
    """Count the rows a purge would delete per archived channel, excluding files that a retained post references."""
    archived = ids(channels.filter(is_soft_deleted()), "channelid", "name", "type")
    archived_ids = archived.select("channelid")
    content_counts = (
        skew_join(
            ids(posts, "postid", "channelid", "userid"), archived_ids, "channelid"
        )
        .join(_count_by(reactions, "postid", "reactions"), "postid", "left")
        .join(threads.select("postid", F.lit(1).alias("threads")), "postid", "left")
        .groupBy("channelid", "userid")
        .agg(
            F.count("*").alias("posts"),
            *[F.sum(name).alias(name) for name in ("reactions", "threads")],
        )
        .groupBy("channelid")
        .agg(
            F.count("userid").alias("authors"),
            *[F.sum(n).alias(n) for n in ("posts", "reactions", "threads")],
        )
    )
    attachments = get_joinable_attachments(posts, fileinfo, "channelid").distinct()
    archived_attachments = skew_join(attachments, archived_ids, "channelid")
    retained_file_ids = (
        skew_join(attachments, archived_ids, "channelid", "left_anti")
        .select("fileid")
        .distinct()
    )
    deletable_file_ids = ids(fileinfo, "fileid").join(
        retained_file_ids, "fileid", "left_anti"
    )
    purged_file_counts = _count_by(
        skew_join(archived_attachments, deletable_file_ids, "fileid"),
        "channelid",
        "file_records",
    )
    count_columns = [
        "posts",
        "authors",
        "reactions",
        "threads",
        "members",
        "file_records",
    ]
    return (
        archived.join(content_counts, "channelid", "left")
        .join(_count_by(channelmembers, "channelid", "members"), "channelid", "left")
        .join(purged_file_counts, "channelid", "left")
        .select("channelid", "name", "type", *count_columns)
        .fillna(0, count_columns)
    )


def compute_idle_limit_impact(
    user_activity: DataFrame,
    posts: DataFrame,
    channelmembers: DataFrame,
    now: datetime,
    idle_limits: Sequence[int],
) -> DataFrame:
    """Count idle accounts and their posts and memberships, by idle limit (in days) and guest status.

    `user_activity` contains the users with their `last_activity`.
    """
    post_stats = posts.groupBy("userid").agg(
        F.count("*").alias("posts"), F.max("createat").alias("last_post")
    )
    threshold = to_epoch_ms(now) - F.col("idle_days").cast("bigint") * DAY_MS
    idle_users = (
        user_activity.select(
            F.col("id").alias("userid"), is_guest().alias("is_guest"), "last_activity"
        )
        .filter(F.col("last_activity") < to_epoch_ms(now) - min(idle_limits) * DAY_MS)
        .join(post_stats, "userid", "left")
        .join(_count_by(channelmembers, "userid", "memberships"), "userid", "left")
        .withColumn("idle_days", F.explode(F.lit(sorted(set(idle_limits)))))
        .filter(F.col("last_activity") < threshold)
    )
    all_groups = [(days, guest) for days in idle_limits for guest in (False, True)]
    return (
        union_all(
            [
                idle_users,
                create_literal_df(
                    posts.sparkSession, all_groups, "idle_days int, is_guest boolean"
                ),
            ]
        )
        .groupBy("idle_days", "is_guest")
        .agg(
            F.count("userid").alias("accounts"),
            _sum_or_zero("posts").alias("posts"),
            _sum_or_zero("memberships").alias("memberships"),
            F.count_if(F.col("last_post") > threshold).alias("still_posting"),
        )
    )


def audit_referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, empty and broken references for each foreign key.

    Each table is scanned once for all its foreign keys, and the distinct values are checked in a single join.
    """
    reference_dfs = []
    reference_names = []
    parent_tables = set()
    for table, foreign_keys in FOREIGN_KEYS.items():
        stack_args = ", ".join(
            f"'{table}.{column}', '{parent}', {column}"
            for column, parent in foreign_keys.items()
        )
        reference_dfs.append(
            tables[table].selectExpr(
                f"stack({len(foreign_keys)}, {stack_args}) AS (reference, parent, id)"
            )
        )
        reference_names += [(f"{table}.{column}",) for column in foreign_keys]
        parent_tables.update(foreign_keys.values())
    reference_counts = (
        union_all(reference_dfs)
        .groupBy("reference", "parent", "id")
        .agg(F.count("*").alias("n"))
    )
    existing_ids = union_all(
        tables[parent].select(
            F.lit(parent).alias("parent"), "id", F.lit(True).alias("found")
        )
        for parent in sorted(parent_tables)
    )
    joined = reference_counts.join(existing_ids, ["parent", "id"], "left")
    is_broken = (F.col("id") != "") & F.col("found").isNull()
    return (
        union_all(
            [
                joined,
                create_literal_df(
                    reference_counts.sparkSession, reference_names, "reference string"
                ),
            ]
        )
        .groupBy("reference")
        .agg(
            _sum_or_zero("n").alias("n_rows"),
            _sum_or_zero(F.when(F.col("id").isNull(), F.col("n"))).alias("n_null"),
            _sum_or_zero(F.when(F.col("id") == "", F.col("n"))).alias("n_empty"),
            _sum_or_zero(F.when(is_broken, F.col("n"))).alias("n_broken"),
            F.count_if(is_broken).alias("missing_ids"),
        )
    )
