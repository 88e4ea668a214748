"""Profile badges. Holders stay as rows rather than an array per badge, because one tier can contain most users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.predicates import is_one_of
from chatsteward.operators.joins import union_all
from chatsteward.operators.leaderboard import qualifies, get_weekly_winners
from chatsteward.operators.ranking import rank_top_k
from chatsteward.settings import Badge, Settings
from chatsteward.sources.scratch import create_literal_df

_BOT_LABEL = ":robot: **Bot**"
_AWARD_LABELS = {
    "week_posts": ":crown: **Most posts this week ({score})**",
    "week_chars": ":crown: **Most characters this week ({score})**",
}
_MEDAL_LABELS = {
    "medal_1": ":1st_place_medal: **Top poster ({score} posts)**",
    "medal_2": ":2nd_place_medal: **Top poster ({score} posts)**",
    "medal_3": ":3rd_place_medal: **Top poster ({score} posts)**",
}


def highest_tier_reached(post_count: Column, tiers: Sequence[int]) -> Column:
    """Return the highest tier less than or equal to `post_count`."""
    return F.coalesce(
        *[F.when(post_count >= tier, tier) for tier in sorted(tiers, reverse=True)]
    )


def post_count_badges(totals: DataFrame, settings: Settings) -> DataFrame:
    """Assign one badge per poster: a medal for the top three club members, otherwise a tier badge.

    A banned user's tier is capped below the club threshold.
    """
    eligible_users = totals.filter(qualifies(settings)).select("userid", "posts")
    medals = rank_top_k(
        eligible_users, [F.desc("posts"), "userid"], len(_MEDAL_LABELS)
    ).drop("posts")
    post_count_cap = F.when(
        is_one_of("userid", settings.banned_users), settings.club_min_posts - 1
    )
    tier = highest_tier_reached(F.least(F.col("posts"), post_count_cap), settings.tiers)
    badge = F.coalesce(
        F.concat(F.lit("medal_"), F.col("rank")), F.concat(F.lit("tier_"), tier)
    )
    return (
        totals.filter(~is_one_of("userid", settings.ignored_users))
        .join(F.broadcast(medals), "userid", "left")
        .select("userid", "posts", badge.alias("badge"))
    )


def get_configured_badge_holders(
    channelmembers: DataFrame, badges: Sequence[Badge]
) -> DataFrame:
    """Return `badge` and `userid` for holders of the configured badges, scanning the referenced channels once."""
    spark = channelmembers.sparkSession
    channel_rules, user_rules = [], []
    for badge in badges:
        criteria = (
            (True, badge.channel, badge.users),
            (False, badge.except_channel, badge.except_users),
        )
        for is_granted, channel, users in criteria:
            channel_rules += [(badge.name, channel, is_granted)] if channel else []
            user_rules += [(badge.name, user, is_granted) for user in users]
    channel_rules_df = create_literal_df(
        spark, channel_rules, "badge string, channelid string, grants boolean"
    )
    members = (
        channelmembers.filter(
            is_one_of("channelid", [channel for _, channel, _ in channel_rules])
        )
        .select("channelid", "userid")
        .join(F.broadcast(channel_rules_df), "channelid")
    )
    return (
        union_all(
            [
                members,
                create_literal_df(
                    spark, user_rules, "badge string, userid string, grants boolean"
                ),
            ]
        )
        .groupBy("badge", "userid")
        .agg(F.bool_and("grants").alias("holds"))
        .filter("holds")
        .drop("holds")
    )


def build_badge_catalog(
    channelmembers: DataFrame, totals: DataFrame | None, settings: Settings
) -> DataFrame:
    """Build the full badge catalog with display positions, one row per badge and holder.

    A badge with no holders gets a placeholder row with userid ''. If `totals` is None, badges that depend
    on posts are omitted.
    """
    bot = Badge("bot", _BOT_LABEL, users=settings.bots)
    labels = {bot.name: bot.label}
    null_score = F.lit(None).cast("bigint")
    holder_dfs = [
        get_configured_badge_holders(
            channelmembers, [bot, *settings.badges]
        ).withColumn("score", null_score)
    ]
    if totals is not None:
        labels |= _AWARD_LABELS | _MEDAL_LABELS
        labels |= {
            f"tier_{n}": f":envelope: {n}+ posts"
            for n in sorted(settings.tiers, reverse=True)
        }
        medal_score = F.when(F.col("badge").isin(*_MEDAL_LABELS), F.col("posts"))
        holder_dfs.append(
            get_weekly_winners(totals, settings).withColumnRenamed("award", "badge")
        )
        holder_dfs.append(
            post_count_badges(totals, settings).withColumn("score", medal_score)
        )
    if conflicting_names := [
        badge.name for badge in settings.badges if badge.name in labels
    ]:
        raise ValueError(f"badge names {conflicting_names} belong to built-in badges")
    labels |= {badge.name: badge.label or badge.name for badge in settings.badges}

    catalog_rows = [
        (position, *entry) for position, entry in enumerate(labels.items(), start=1)
    ]
    catalog = create_literal_df(
        channelmembers.sparkSession,
        catalog_rows,
        "position int, badge string, label string",
    )
    assigned_badges = union_all(
        df.select("badge", "userid", "score") for df in holder_dfs
    )
    unassigned_badges = catalog.join(
        assigned_badges.select("badge").distinct(), "badge", "left_anti"
    )
    label = F.replace(
        "label", F.lit("{score}"), F.coalesce(F.col("score").cast("string"), F.lit("-"))
    )
    return (
        union_all(
            [
                assigned_badges,
                unassigned_badges.select("badge", F.lit("").alias("userid")),
            ]
        )
        .join(F.broadcast(catalog), "badge")
        .select("position", "badge", "userid", "score", label.alias("label"))
    )
