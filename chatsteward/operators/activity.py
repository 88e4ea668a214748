"""Posting and online activity metrics over trailing windows.

`windows` maps each window name to its exclusive start time in epoch milliseconds. Posts are scanned once for
all windows and pre-aggregated to one row per author before any join or distinct count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.predicates import PRIVATE, PUBLIC, is_reportable
from chatsteward.operators.joins import ids, lookup, skew_join, union_all
from chatsteward.operators.ranking import rank_top_k, with_position

Windows = Mapping[str, int]


def public_channels(channels: DataFrame, teams: DataFrame) -> DataFrame:
    """Return `channelid` and `label` for each public channel whose team exists."""
    public_df = ids(
        channels.filter(F.col("type") == PUBLIC), "channelid", "teamid", "name"
    )
    return skew_join(public_df, _select_team_names(teams), "teamid").select(
        "channelid", F.concat("team_name", F.lit("|"), "name").alias("label")
    )


def _select_team_names(teams: DataFrame) -> DataFrame:
    return teams.select(F.col("id").alias("teamid"), F.col("name").alias("team_name"))


def _count_posts_and_authors(
    posts: DataFrame, windows: Windows, *group_cols: str
) -> DataFrame:
    author_counts = (
        posts.filter(is_reportable() & (F.col("createat") > min(windows.values())))
        .groupBy(*group_cols, "userid")
        .agg(
            *[
                F.count_if(F.col("createat") > start).alias(name)
                for name, start in windows.items()
            ]
        )
    )
    agg_exprs = []
    for name in windows:
        agg_exprs.append(F.coalesce(F.sum(name), F.lit(0)).alias(f"{name}_posts"))
        agg_exprs.append(
            F.count(F.when(F.col(name) > 0, F.col("userid"))).alias(f"{name}_authors")
        )
    return author_counts.groupBy(*group_cols).agg(*agg_exprs)


def compute_channel_metrics(
    posts: DataFrame, channels: DataFrame, teams: DataFrame, windows: Windows
) -> DataFrame:
    """Count posts and distinct authors per window for each public channel with a post since the cutoff."""
    metrics = _count_posts_and_authors(posts, windows, "channelid").filter(
        F.col("cutoff_posts") > 0
    )
    return public_channels(channels, teams).join(metrics, "channelid")


def rank_channels_by_posts(metrics: DataFrame) -> DataFrame:
    """Add a `position` column that ranks channels by post count since the cutoff."""
    ranked = with_position(metrics, [F.desc("cutoff_posts"), "channelid"])
    return ranked.select(
        "channelid", "label", "position", *metrics.drop("channelid", "label").columns
    )


def build_team_report(metrics: DataFrame, team: str, min_posts: int) -> DataFrame:
    """Rank the channels of teams whose name ends in `team`, and append a row of post totals.

    Author counts are not summed, because one user can post in several channels.
    """
    is_included = F.col("label").contains(f"{team}|") & (
        F.col("cutoff_posts") >= min_posts
    )
    ranked = rank_channels_by_posts(metrics.filter(is_included))
    totals = ranked.agg(
        F.lit("Totals").alias("label"),
        (F.count("*") + 1).alias("position"),
        *[
            F.coalesce(F.sum(c), F.lit(0)).alias(c)
            for c in ranked.columns
            if c.endswith("_posts")
        ],
    )
    return union_all(
        [ranked.select("position", *ranked.drop("position").columns), totals]
    )


def compute_workspace_metrics(posts: DataFrame, windows: Windows) -> DataFrame:
    """Return one row per window with workspace-wide counts of distinct authors and posts."""
    period_structs = [
        F.struct(
            F.lit(name).alias("period"),
            F.col(f"{name}_authors").alias("authors"),
            F.col(f"{name}_posts").alias("posts"),
        )
        for name in windows
    ]
    return _count_posts_and_authors(posts, windows).select(
        F.inline(F.array(*period_structs))
    )


def get_most_reacted_posts(
    reactions: DataFrame,
    posts: DataFrame,
    channels: DataFrame,
    teams: DataFrame,
    *,
    since: int,
    k: int,
    base_url: str,
) -> DataFrame:
    """Return the top `k` public posts created after `since`, ranked by reaction count.

    Posts without a team or channel name have no link. They are dropped after ranking, which leaves gaps in the ranks.
    """
    reaction_counts = reactions.groupBy("postid").agg(F.count("*").alias("reactions"))
    reacted_posts = ids(
        posts.filter(F.col("createat") > since), "postid", "channelid"
    ).join(reaction_counts, "postid")
    public_df = ids(
        channels.filter(F.col("type") == PUBLIC), "channelid", "teamid", "name"
    )
    top_posts = rank_top_k(
        skew_join(reacted_posts, public_df, "channelid"),
        [F.desc("reactions"), "postid"],
        k,
    )
    return (
        top_posts.join(_select_team_names(teams), "teamid")
        .select(
            "postid",
            "rank",
            F.concat("team_name", F.lit("::"), "name").alias("label"),
            F.concat(F.lit(base_url), "team_name", F.lit("/pl/"), "postid").alias(
                "url"
            ),
            "reactions",
        )
        .filter(F.col("label").isNotNull())
    )


def with_last_activity(
    users: DataFrame, sessions: DataFrame, status: DataFrame
) -> DataFrame:
    """Add `status_at`, `session_at` and `last_activity` (the latest of those two and `updateat`) to `users`."""
    activity_events = union_all(
        df.select(F.col("userid").alias("id"), F.col("lastactivityat").alias(name))
        for name, df in (("status_at", status), ("session_at", sessions))
    )
    latest_df = activity_events.groupBy("id").agg(
        *[F.max(name).alias(name) for name in ("status_at", "session_at")]
    )
    last_activity = F.greatest("updateat", "status_at", "session_at")
    return users.join(latest_df, "id", "left").withColumn(
        "last_activity", last_activity
    )


def count_active_users(
    activity: DataFrame, posts: DataFrame, channels: DataFrame, windows: Windows
) -> DataFrame:
    """Count the users in each window who were online, posted anywhere, and posted in each channel type.

    `activity` is the output of `with_last_activity`. Deleted posts are included because they still indicate activity.
    """
    conditions = {
        "posted": F.lit(True),
        "posted in pubchan": F.col("type") == PUBLIC,
        "posted in privchan": F.col("type") == PRIVATE,
        "posted private": ~F.col("type").isin(PUBLIC, PRIVATE),
    }
    last_post_by_channel_user = (
        posts.filter(F.col("createat") > min(windows.values()))
        .groupBy("channelid", "userid")
        .agg(F.max("createat").alias("latest"))
    )
    last_post_by_user = (
        lookup(
            last_post_by_channel_user, ids(channels, "channelid", "type"), "channelid"
        )
        .groupBy("userid")
        .agg(
            *[
                F.max(F.when(condition, F.col("latest"))).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    latest_df = union_all(
        [
            activity.select(F.col("last_activity").alias("online")),
            last_post_by_user.drop("userid"),
        ]
    )
    measures = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(measure).alias("measure"),
            *[
                F.count_if(F.col(measure) > start).alias(f"{name}_users")
                for name, start in windows.items()
            ],
        )
        for position, measure in enumerate(["online", *conditions], start=1)
    ]
    return latest_df.agg(F.array(*measures).alias("measures")).select(
        F.inline("measures")
    )
