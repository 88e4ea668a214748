"""Streaming aggregates that are maintained incrementally, avoiding a nightly recomputation.

Rows can arrive months late and must still be counted, so there are no watermarks: the state has one entry per key,
and each micro-batch upserts the keys it changed. Static tables are read when a stream starts. Adaptive query
execution does not handle skew in stateful streams, so hot keys are salted or pre-aggregated before a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsteward.functions.clock import months_before, get_report_windows, utc_date
from chatsteward.functions.predicates import (
    PUBLIC,
    counts_toward_badges,
    is_reply,
    is_reportable,
)
from chatsteward.operators.activity import public_channels
from chatsteward.operators.badges import highest_tier_reached
from chatsteward.operators.counters import channel_counters, thread_summaries
from chatsteward.operators.joins import fits_broadcast, ids, union_all
from chatsteward.settings import EXAMPLE_SITE, Settings
from chatsteward.sources.scratch import ScratchStorage, resolve_output_dir, saved
from chatsteward.sources.store import Store, Upsert, WriteOperation
from chatsteward.sources.workspace import scan_tables
from chatsteward.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_table_stream,
    upsert_stream,
    publish_batches,
    published,
)

_NUM_SALT_BUCKETS = 32


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting the first occurrence of each row.

    Unlike an aggregation, streaming deduplication shuffles every duplicate of a row to the same task. To limit
    skew, rows are first deduplicated within salt buckets derived from the input partition id.
    """
    salted_df = df.withColumn("_salt", F.spark_partition_id() % _NUM_SALT_BUCKETS)
    return salted_df.dropDuplicates().drop("_salt").dropDuplicates()


def filter_by_channels(posts: DataFrame, channels: DataFrame) -> DataFrame:
    """Semi-join streaming posts to `channels` on `channelid`, so that no state is kept for other channels."""
    channel_ids = saved(channels.select("channelid"))
    if fits_broadcast(channel_ids):
        return posts.join(F.broadcast(channel_ids), "channelid", "left_semi")
    salted_channels = channel_ids.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    salted_posts = posts.withColumn(
        "_salt", F.pmod(F.hash("id"), F.lit(_NUM_SALT_BUCKETS))
    )
    return salted_posts.join(salted_channels, ["channelid", "_salt"], "left_semi").drop(
        "_salt"
    )


def stream_channel_counters(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each channel's message counts and last-post times in `channel_counters`."""
    counters = channel_counters(read_table_stream(spark, source, "posts", pace))
    return upsert_stream(
        counters,
        "channel_counters",
        ["channelid"],
        resolve_output_dir(spark, target),
        pace,
    )


def stream_thread_summaries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each thread's reply count and participants in `thread_summaries`, even before its root post arrives.

    The published table is the only state. Each micro-batch is pre-aggregated by thread and author, then merged with
    the existing rows of the affected threads only.
    """
    table, target = "thread_summaries", resolve_output_dir(spark, target)
    posts = (
        read_table_stream(spark, source, "posts", pace)
        .filter(is_reply())
        .select("rootid", "userid", "createat")
    )

    def build_writes(
        batch_df: DataFrame, scratch: ScratchStorage
    ) -> dict[str, WriteOperation]:
        updates_df = scratch.save(thread_summaries(batch_df))
        existing_df = published(
            Store(spark, target), table, updates_df, keys=updates_df.select("postid")
        )
        existing_df = existing_df.select("postid", F.struct("*").alias("stored"))
        merged_df = updates_df.join(existing_df, "postid", "left").selectExpr(
            "postid",
            "replycount + coalesce(stored.replycount, 0) AS replycount",
            "sort_array(array_union(participants, coalesce(stored.participants, array()))) AS participants",
            "greatest(last_reply_at, stored.last_reply_at) AS last_reply_at",
        )
        return {table: Upsert(merged_df, ["postid"])}

    return published(
        publish_batches(posts, table, build_writes, target, pace),
        table,
        thread_summaries(posts),
    )


def stream_user_post_totals(
    spark: SparkSession,
    source: str,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each user's badge-eligible post count, character count and badge tier in `user_post_totals`."""
    (users,) = scan_tables(spark, source, "users")
    totals = (
        read_table_stream(spark, source, "posts", pace)
        .filter(counts_toward_badges())
        .groupBy("userid")
        .agg(F.count("*").alias("posts"), F.sum(F.length("message")).alias("chars"))
        .join(ids(users, "userid"), "userid", "left_semi")
        .withColumn("tier", highest_tier_reached(F.col("posts"), settings.tiers))
    )
    return upsert_stream(
        totals, "user_post_totals", ["userid"], resolve_output_dir(spark, target), pace
    )


def stream_channel_daily_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain post counts and exact distinct author counts per public channel and date in `channel_days`.

    Authors are counted on their first post per channel and date. Each (channel, date, author) is a separate state
    entry, so a hot channel's authors are distributed across all tasks instead of being collected into one set.
    """
    key_columns = ["channelid", "post_date"]
    channels = public_channels(*scan_tables(spark, source, "channels", "teams"))
    posts = (
        filter_by_channels(read_table_stream(spark, source, "posts", pace), channels)
        .filter(is_reportable() & F.isnotnull("createat"))
        .select("channelid", utc_date(F.col("createat")).alias("post_date"), "userid")
    )
    daily_activity = (
        union_all(
            [
                posts.select(*key_columns, F.lit(1).alias("post")),
                deduplicate_stream(posts),
            ]
        )
        .groupBy(*key_columns)
        .agg(F.count("post").alias("posts"), F.count("userid").alias("authors"))
    )
    return upsert_stream(
        daily_activity,
        "channel_days",
        key_columns,
        resolve_output_dir(spark, target),
        pace,
    )


def stream_post_reaction_counts(
    spark: SparkSession,
    source: str,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain reaction counts for each recent public post in `reaction_standings`.

    Both streams are unioned and aggregated by post, so either side may arrive first. A stream-stream join would
    have to buffer every reaction to a popular post in one task until the post arrived.
    """
    (channels,) = scan_tables(spark, source, "channels")
    window_start = months_before(settings.now, settings.top_post_months)
    posts = read_table_stream(spark, source, "posts", pace).filter(
        F.col("createat") > window_start
    )
    reactions = read_table_stream(spark, source, "reactions", pace).filter(
        F.isnotnull("postid")
    )
    events = [
        ids(
            filter_by_channels(
                posts, ids(channels.filter(F.col("type") == PUBLIC), "channelid")
            ),
            "postid",
            "channelid",
        ),
        reactions.select("postid", "createat", F.lit(1).alias("reaction")),
        deduplicate_stream(reactions).select("postid", F.lit(1).alias("new_reaction")),
    ]
    reaction_counts = (
        union_all(events)
        .groupBy("postid")
        .agg(
            F.max("channelid").alias("channelid"),
            F.count("reaction").alias("reactions"),
            F.count("new_reaction").alias("distinct_reactions"),
            F.max("createat").alias("last_reaction_at"),
        )
        .filter((F.col("reactions") > 0) & F.isnotnull("channelid"))
    )
    return upsert_stream(
        reaction_counts,
        "reaction_standings",
        ["postid"],
        resolve_output_dir(spark, target),
        pace,
    )


def stream_user_presence(
    spark: SparkSession,
    source: str,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each user's last activity time in `presence` from the stream of session records.

    Returns the table with `seen_within`, the shortest report window that contains the last activity.
    """
    users, status = scan_tables(spark, source, "users", "status")
    latest_status = status.groupBy("userid").agg(
        F.max("lastactivityat").alias("status_at")
    )
    baseline = saved(
        ids(users, "userid", "updateat")
        .join(latest_status, "userid", "left")
        .select("userid", F.greatest("updateat", "status_at").alias("last_activity"))
    )
    store = Store(spark, resolve_output_dir(spark, target))
    if "presence" not in store:
        store.commit({"presence": Upsert(baseline, ["userid"])})
    presence = (
        read_table_stream(spark, source, "sessions", pace)
        .groupBy("userid")
        .agg(F.max("lastactivityat").alias("session_at"))
        .join(baseline, "userid")
        .select(
            "userid", F.greatest("last_activity", "session_at").alias("last_activity")
        )
    )
    windows = get_report_windows(settings.now, settings.cutoff)
    last_activity = F.col("last_activity")
    seen_within = F.coalesce(
        *[
            F.when(last_activity > windows[name], name)
            for name in ("day", "week", "month")
        ],
        F.when(last_activity.isNull(), "never").otherwise("earlier"),
    )
    return upsert_stream(presence, "presence", ["userid"], store.path, pace).withColumn(
        "seen_within", seen_within
    )
