"""Per-user post counts, weekly winners, the leaderboard and club membership for top posters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.predicates import counts_toward_badges, is_one_of
from chatsteward.operators.joins import ids, lookup, union_all
from chatsteward.operators.ranking import with_position
from chatsteward.settings import Settings

WEEKLY_AWARDS = ("week_posts", "week_chars")


def compute_post_totals(
    posts: DataFrame, users: DataFrame, week_start: int
) -> DataFrame:
    """Count badge-eligible posts and their characters per user: all-time, after `week_start` and before it.

    All other results in this module derive from this single scan of the posts.
    """
    created = F.col("createat")
    periods = {
        "": F.lit(True),
        "week_": created > week_start,
        "prior_": created < week_start,
    }
    aggregations = []
    for prefix, in_period in periods.items():
        aggregations.append(F.count_if(in_period).alias(f"{prefix}posts"))
        aggregations.append(
            F.sum(F.when(in_period, F.length("message"))).alias(f"{prefix}chars")
        )
    totals = posts.filter(counts_toward_badges()).groupBy("userid").agg(*aggregations)
    return ids(users, "userid", "username").join(totals, "userid")


def get_weekly_winners(totals: DataFrame, settings: Settings) -> DataFrame:
    """Return the week's top user by post count and by character count. A null character count ranks first."""
    winner_aggs = [
        F.min(
            F.struct(
                (-F.col(award)).alias("lead"),
                "userid",
                "username",
                F.lit(award).alias("award"),
            )
        )
        for award in WEEKLY_AWARDS
    ]
    return (
        totals.filter(
            (F.col("week_posts") > 0) & ~is_one_of("userid", settings.banned_users)
        )
        .agg(F.array_compact(F.array(*winner_aggs)).alias("winners"))
        .select(F.inline("winners"))
        .select("award", "userid", "username", (-F.col("lead")).alias("score"))
    )


def qualifies(settings: Settings) -> Column:
    """Return a predicate for users who meet the club's minimum post count and are not banned or ignored."""
    is_excluded = is_one_of("userid", settings.banned_users + settings.ignored_users)
    return (F.col("posts") >= settings.club_min_posts) & ~is_excluded


def with_prior_rank(totals: DataFrame, settings: Settings) -> DataFrame:
    """Filter out banned users and add last week's rank as `prior_rank`, null for users with no prior posts."""
    eligible_users = totals.filter(~is_one_of("userid", settings.banned_users))
    ranked = with_position(
        eligible_users, [F.desc("prior_posts"), "userid"], "prior_rank"
    )
    return ranked.withColumn(
        "prior_rank", F.when(F.col("prior_posts") > 0, F.col("prior_rank"))
    )


def build_leaderboard(
    totals: DataFrame, settings: Settings, club_only: bool = False
) -> DataFrame:
    """Rank users by post count, with week-over-week changes. Ignored users count toward prior ranks only.

    Club members rank highest, so `club_only` gives the same ranks without sorting the remaining users.
    """
    is_listed = (
        qualifies(settings)
        if club_only
        else ~is_one_of("userid", settings.ignored_users)
    )
    listed_users = with_prior_rank(totals, settings).filter(is_listed)
    return with_position(listed_users, [F.desc("posts"), "userid"], "rank").select(
        "userid",
        "username",
        "rank",
        "prior_rank",
        qualifies(settings).alias("in_club"),
        "posts",
        "chars",
        F.rint(F.col("chars") / F.col("posts")).cast("bigint").alias("chars_per_post"),
        (F.col("posts") - F.col("prior_posts")).alias("posts_change"),
        (F.col("chars") - F.coalesce("prior_chars", F.lit(0))).alias("chars_change"),
    )


def compute_club_eligibility(totals: DataFrame, settings: Settings) -> DataFrame:
    """Flag whether each poster qualifies for the club, omitting ignored users."""
    candidates = totals.filter(~is_one_of("userid", settings.ignored_users))
    return candidates.select("userid", "posts", qualifies(settings).alias("qualifies"))


def club_actions(eligibility: DataFrame, settings: Settings) -> DataFrame:
    """Return the sequence of idempotent chat server calls that updates each user's club membership."""

    def build_action_array(*steps: tuple[str, str]) -> Column:
        return F.array(
            *[
                F.struct(
                    F.lit(action).alias("action"), F.lit(target).alias("target_id")
                )
                for action, target in steps
            ]
        )

    add_actions = build_action_array(
        ("add_to_team", settings.club_team),
        ("add_to_channel", settings.club_channel),
        ("grant_user_and_admin", settings.club_channel),
    )
    remove_actions = build_action_array(("remove_from_channel", settings.club_channel))
    steps = F.posexplode(
        F.when(F.col("qualifies"), add_actions).otherwise(remove_actions)
    ).alias("index", "call")
    return eligibility.select("userid", "posts", steps).select(
        "userid", (F.col("index") + 1).alias("seq"), "call.*", "posts"
    )


def merge_club_members(
    channelmembers: DataFrame, eligibility: DataFrame, club_channel: str
) -> DataFrame:
    """Merge `eligibility` into the club channel's memberships and label each row with its `change` type.

    Rows marked 'removed' are included for reporting only and have null roles.
    """
    members = channelmembers.filter(F.col("channelid") == club_channel)
    is_member = F.col("channelid").isNotNull()
    is_eligible = F.col("qualifies")
    has_roles = (F.col("schemeuser") & F.col("schemeadmin")).eqNullSafe(True)
    change_type = (
        F.when(is_eligible & ~is_member, "added")
        .when(is_eligible & ~has_roles, "promoted")
        .when(~is_eligible, "removed")
        .otherwise("kept")
    )
    role_updates = {
        role: F.when(is_eligible, True).when(is_eligible.isNull(), F.col(role))
        for role in ("schemeuser", "schemeadmin")
    }
    new_member_defaults = {
        "channelid": club_channel,
        "msgcount": 0,
        "msgcountroot": 0,
        "lastviewedat": 0,
    }
    filled_columns = {
        column: F.when(is_member, F.col(column)).otherwise(value)
        for column, value in (new_member_defaults | {"schemeguest": False}).items()
    }
    return (
        members.join(eligibility.select("userid", "qualifies"), "userid", "full")
        .filter(is_member | is_eligible)
        .withColumns({"change": change_type} | role_updates | filled_columns)
        .select(*channelmembers.columns, "change")
    )


def upsert_team_members(
    teammembers: DataFrame, eligibility: DataFrame, club_team: str
) -> DataFrame:
    """Upsert eligible users as active members of the club's team and return all team memberships."""
    eligible_users = eligibility.filter("qualifies").select("userid", "qualifies")
    in_team = F.col("teamid") == club_team
    active_values = {"deleteat": F.lit(0).cast("bigint"), "schemeuser": F.lit(True)}
    updated = lookup(teammembers, eligible_users, "userid", only=in_team).withColumns(
        {
            name: F.when(F.col("qualifies"), value).otherwise(F.col(name))
            for name, value in active_values.items()
        }
    )
    max_rowno = teammembers.agg(F.coalesce(F.max("rowno"), F.lit(0))).scalar()
    inserted = eligible_users.join(
        teammembers.filter(in_team).select("userid").distinct(), "userid", "left_anti"
    )
    inserted = inserted.withColumns(
        active_values
        | {
            "teamid": F.lit(club_team),
            "schemeadmin": F.lit(False),
            "schemeguest": F.lit(False),
        }
        | {"rowno": max_rowno + 1 + F.monotonically_increasing_id()}
    )
    return union_all([updated, inserted]).select(*teammembers.columns)
