"""Leaderboards, badges and the heavy posters' club.

A post counts if it is not deleted, has an existing author and did not come from a webhook. On a dry run, every job
returns its result and publishes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsteward.functions.clock import days_before
from chatsteward.operators import badges, history, leaderboard, messages
from chatsteward.operators.joins import union_all
from chatsteward.plans.statistics import OutboxMessage, build_outbox_upsert
from chatsteward.settings import EXAMPLE_SITE, Settings
from chatsteward.sources.scratch import resolve_output_dir, saved
from chatsteward.sources.store import Store, Upsert, WriteOperation
from chatsteward.sources.workspace import (
    Source,
    open_workspace,
    scan_tables,
    scan_window,
)


def _load_post_totals(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    return leaderboard.compute_post_totals(
        *scan_tables(spark, source, "posts", "users"), days_before(settings.now, 7)
    )


def _require_club(settings: Settings) -> None:
    if not settings.has_club:
        raise ValueError("this job needs club_team and club_channel")


def _publish(
    spark: SparkSession,
    writes: Mapping[str, WriteOperation],
    settings: Settings,
    target: str | None,
) -> Store | None:
    """Commit `writes` and return the store. On a dry run, skip the commit and return None."""
    if settings.dry_run:
        return None
    store = Store(spark, resolve_output_dir(spark, target))
    store.commit(writes)
    return store


def user_post_totals(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """Return each user's all-time post and character counts."""
    return _load_post_totals(spark, source, settings).select(
        "userid", "username", "posts", "chars"
    )


def weekly_top_posters(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """Return the week's top poster by post count and by character count."""
    week_start = days_before(settings.now, 7)
    totals = leaderboard.compute_post_totals(
        *scan_window(spark, source, week_start, "users"), week_start
    )
    return leaderboard.get_weekly_winners(totals, settings)


def prior_week_standings(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """Return the ranking as of one week ago, the baseline for rank changes on the leaderboard."""
    totals = _load_post_totals(spark, source, settings).select(
        "userid", "username", "prior_posts", "prior_chars"
    )
    return leaderboard.with_prior_rank(
        totals.filter(F.col("prior_posts") > 0), settings
    )


def poster_leaderboard(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """Rank all posters, including last week's rank, weekly gains and club membership."""
    return leaderboard.build_leaderboard(
        _load_post_totals(spark, source, settings), settings
    )


def post_count_badges(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """Return each poster's badge: a medal for the top three club members, otherwise the highest tier reached."""
    return badges.post_count_badges(
        saved(_load_post_totals(spark, source, settings).select("userid", "posts")),
        settings,
    )


def channel_membership_badges(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """Return the holders of configured badges that are awarded for channel membership."""
    channel_badges = [badge for badge in settings.badges if badge.channel]
    return badges.get_configured_badge_holders(
        *scan_tables(spark, source, "channelmembers"), channel_badges
    )


def club_membership_actions(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """Return the chat server API calls needed to sync club membership with the post counts."""
    _require_club(settings)
    eligibility = leaderboard.compute_club_eligibility(
        _load_post_totals(spark, source, settings), settings
    )
    return leaderboard.club_actions(eligibility, settings)


def club_membership_merge(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Merge club membership changes into `channelmembers` and `teammembers`, publish both, and return the changes."""
    _require_club(settings)
    workspace = open_workspace(spark, source)
    channel_members, team_members, *_ = workspace.load(
        "channelmembers", "teammembers", "posts", "users"
    )
    eligibility = saved(
        leaderboard.compute_club_eligibility(
            _load_post_totals(spark, workspace, settings), settings
        )
    )
    club_members = leaderboard.merge_club_members(
        channel_members, eligibility, settings.club_channel
    )
    current_members = club_members.filter(F.col("change") != "removed").drop("change")
    tables = {
        "channelmembers": channel_members.filter(
            F.col("channelid") != settings.club_channel
        ).unionByName(current_members),
        "teammembers": leaderboard.upsert_team_members(
            team_members, eligibility, settings.club_team
        ),
    }
    _publish(spark, tables, settings, target)
    return club_members.select("userid", "change", "schemeuser", "schemeadmin")


def weekly_standings_history(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """Return the top ten of the all-time leaderboard as of each Monday since the cutoff."""
    posts, users = scan_tables(spark, source, "posts", "users")
    excluded_users = settings.banned_users + settings.ignored_users
    return history.compute_weekly_standings(
        posts, users, settings.cutoff, settings.today, excluded_users
    )


def badge_tier_milestones(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """Return when, and with which post, each user reached each badge tier."""
    return history.find_tier_milestones(
        *scan_tables(spark, source, "posts", "users"), settings.tiers
    )


def _build_weekly_digest(
    totals: DataFrame, settings: Settings
) -> tuple[DataFrame, Upsert]:
    """Return the digest's data lines and an outbox upsert for its message, dated Monday of the current week."""
    winners = leaderboard.get_weekly_winners(totals, settings)
    club_table = messages.format_club_table(
        winners, leaderboard.build_leaderboard(totals, settings, club_only=True)
    )
    monday_settings = replace(
        settings, now=settings.now - timedelta(days=settings.today.weekday())
    )
    sections = {
        "winners": messages.format_winner_lines(winners),
        "table": club_table.lines,
    }
    lines = union_all(
        df.select(F.lit(name).alias("section"), "*") for name, df in sections.items()
    )
    return lines, build_outbox_upsert(
        [OutboxMessage("club_digest", settings.club_channel, None, club_table)],
        monday_settings,
    )


def club_digest(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Queue the club's weekly message with the two winners and the ranked members. Returns its data lines."""
    _require_club(settings)
    lines, outbox_upsert = _build_weekly_digest(
        saved(_load_post_totals(spark, source, settings)), settings
    )
    _publish(spark, {"outbox": outbox_upsert}, settings, target)
    return lines


def weekly_badges_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Run the weekly badge job and return one row per badge and holder.

    Overwrites `badges` and `club_actions` and queues the club digest in `outbox`, using a single commit and
    a single scan of the posts. If no club is configured, posts are not read and only `badges` is written.
    """
    workspace = open_workspace(spark, source)
    totals = (
        saved(_load_post_totals(spark, workspace, settings))
        if settings.has_club
        else None
    )
    writes: dict[str, WriteOperation] = {
        "badges": badges.build_badge_catalog(
            workspace["channelmembers"], totals, settings
        )
    }
    if totals is not None:
        eligibility = leaderboard.compute_club_eligibility(totals, settings)
        writes["club_actions"] = leaderboard.club_actions(eligibility, settings)
        _, writes["outbox"] = _build_weekly_digest(totals, settings)
    store = _publish(spark, writes, settings, target)
    return (store.read("badges") if store else writes["badges"]).drop("label")
