"""Stateless streaming jobs that process each post once, on arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsteward.functions.clock import DAY_MS, to_epoch_ms, utc_date
from chatsteward.functions.lifetimes import can_expire, expiry_property, lifetime_days
from chatsteward.operators.joins import (
    fits_broadcast,
    ids,
    lookup,
    missing_ids,
    union_all,
)
from chatsteward.settings import EXAMPLE_SITE, Settings
from chatsteward.sources.scratch import ScratchStorage, resolve_output_dir
from chatsteward.sources.store import Append, WriteOperation
from chatsteward.sources.workspace import scan_tables
from chatsteward.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_table_stream,
    publish_batches,
    published,
)


def _with_rejection_reason(
    posts: DataFrame, channels: DataFrame, users: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    """Add a rejection `reason` column, which is null for valid posts.

    Posts are joined to the small set of unknown ids instead of all known ids, which usually avoids a shuffle. If a
    shuffle is needed, the result is materialized because both output tables read it.
    """
    parent_tables = {"channelid": channels, "userid": users}
    unknown_id_queries = {
        column: missing_ids(posts.select(column).dropna(), df.select("id"))
        for column, df in parent_tables.items()
    }
    unknown_ids = scratch.save_all(unknown_id_queries)
    for column in parent_tables:
        posts = lookup(
            posts,
            ids(unknown_ids[column], column).withColumn(
                f"unknown_{column}", F.lit(True)
            ),
            column,
        )
    reason = (
        F.when(F.isnull("createat"), "no_time")
        .when(F.isnull("channelid") | F.col("unknown_channelid"), "no_channel")
        .when(F.isnull("userid") | F.col("unknown_userid"), "no_author")
    )
    validated_df = posts.withColumn("reason", reason).drop(
        "unknown_channelid", "unknown_userid"
    )
    return (
        validated_df
        if all(map(fits_broadcast, unknown_ids.values()))
        else scratch.save(validated_df)
    )


def stream_post_ingestion(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append valid posts to `accepted_posts`, and those missing a timestamp, channel or author to `quarantine`.

    Posts are validated against the channels and users as of stream start, and both tables are committed
    together. Accepted posts are partitioned by `post_date` to allow partition pruning.
    Returns the outcome of every post ingested so far.
    """
    channels, users = scan_tables(spark, source, "channels", "users")
    posts = read_table_stream(spark, source, "posts", pace).withColumn(
        "post_date", utc_date(F.col("createat"))
    )

    def build_writes(
        batch_df: DataFrame, scratch: ScratchStorage
    ) -> dict[str, WriteOperation]:
        validated_df = _with_rejection_reason(batch_df, channels, users, scratch)
        accepted_df = validated_df.filter(F.isnull("reason")).drop("reason")
        rejected_df = validated_df.filter(F.isnotnull("reason"))
        return {
            "accepted_posts": Append(accepted_df, "post_date"),
            "quarantine": Append(rejected_df),
        }

    store = publish_batches(
        posts, "post_intake", build_writes, resolve_output_dir(spark, target), pace
    )
    template_df = posts.withColumn("reason", F.lit(None).cast("string"))
    ingested_df = union_all(
        published(store, table, template_df)
        for table in ("accepted_posts", "quarantine")
    )
    outcome = F.coalesce("reason", F.lit("accepted")).alias("outcome")
    return ingested_df.select("id", outcome, "post_date", "channelid", "userid")


def stream_expiry_schedule(
    spark: SparkSession,
    source: str,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append the expiry time of each post that has a TTL to `expiry_schedule`.

    This lets the expiry job look up due posts instead of scanning all posts. Returns the schedule with an
    `overdue` flag, evaluated at `settings.now`.
    """
    table = "expiry_schedule"
    due_at = F.try_add("createat", F.col("lifetime_days").cast("bigint") * DAY_MS)
    entries = (
        read_table_stream(spark, source, "posts", pace)
        .filter(can_expire() & F.isnotnull("createat"))
        .withColumn("asked", expiry_property())
        .withColumn("lifetime_days", lifetime_days(F.col("asked")))
        .filter(F.isnotnull("lifetime_days"))
        .select("id", "lifetime_days", due_at.alias("due_at"))
    )
    store = publish_batches(
        entries,
        table,
        lambda batch_df, _: {table: Append(batch_df)},
        resolve_output_dir(spark, target),
        pace,
    )
    is_overdue = F.coalesce(F.col("due_at") < to_epoch_ms(settings.now), F.lit(False))
    return published(store, table, entries).withColumn("overdue", is_overdue)
