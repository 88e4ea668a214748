"""Channel and thread aggregates that the chat server derives from posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.predicates import (
    is_reply,
    is_root,
    counts_toward_channel_total,
)


def channel_counters(posts: DataFrame) -> DataFrame:
    """Return message counts and last-post timestamps per `channelid`, including soft-deleted posts."""
    return (
        posts.filter(F.isnotnull("channelid"))
        .groupBy("channelid")
        .agg(
            F.count_if(counts_toward_channel_total()).alias("totalmsgcount"),
            F.count_if(counts_toward_channel_total() & is_root()).alias(
                "totalmsgcountroot"
            ),
            F.coalesce(F.max("createat"), F.lit(0)).alias("lastpostat"),
            F.coalesce(F.max(F.when(is_root(), F.col("createat"))), F.lit(0)).alias(
                "lastrootpostat"
            ),
        )
    )


def thread_summaries(posts: DataFrame) -> DataFrame:
    """Return the reply count, sorted distinct reply authors and last reply time per `postid` with replies.

    Only the participant list required in the output is collected per thread, never the replies. Replies are
    pre-aggregated by thread and author, which distributes a very large thread across tasks.
    """
    replies_by_author = (
        posts.filter(is_reply())
        .groupBy(F.col("rootid").alias("postid"), "userid")
        .agg(F.count("*").alias("replies"), F.max("createat").alias("createat"))
    )
    return replies_by_author.groupBy("postid").agg(
        F.sum("replies").alias("replycount"),
        F.sort_array(F.collect_set("userid")).alias("participants"),
        F.max("createat").alias("last_reply_at"),
    )
