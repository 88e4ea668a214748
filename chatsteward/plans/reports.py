"""Current activity reports and historical backfills."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from chatsteward.functions.clock import months_before, get_report_windows
from chatsteward.operators import activity, history
from chatsteward.settings import EXAMPLE_SITE, Settings
from chatsteward.sources.scratch import resolve_output_dir
from chatsteward.sources.store import ReplaceDates, Store
from chatsteward.sources.workspace import Source, scan_tables, scan_window


def _load_channel_metrics(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    windows = get_report_windows(settings.now, settings.cutoff)
    return activity.compute_channel_metrics(
        *scan_window(spark, source, min(windows.values()), "channels", "teams"), windows
    )


def channel_activity(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """Count posts and distinct authors per public channel for the last day, week and month, and since the cutoff."""
    return activity.rank_channels_by_posts(
        _load_channel_metrics(spark, source, settings)
    )


def channel_activity_totals(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """Return channel activity for the report team with a totals row, excluding low-activity channels."""
    metrics_df = _load_channel_metrics(spark, source, settings)
    return activity.build_team_report(
        metrics_df, settings.report_team, settings.report_min_posts
    )


def top_reacted_posts(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """Return the recent public posts with the most reactions, including their permalinks."""
    since = months_before(settings.now, settings.top_post_months)
    posts, reactions, *dimension_dfs = scan_window(
        spark, source, since, "reactions", "channels", "teams"
    )
    return activity.get_most_reacted_posts(
        reactions,
        posts,
        *dimension_dfs,
        since=since,
        k=settings.top_posts,
        base_url=settings.base_url,
    )


def user_last_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's last activity time, based on presence status, sessions and account updates."""
    users = activity.with_last_activity(
        *scan_tables(spark, source, "users", "sessions", "status")
    )
    return users.selectExpr(
        "id AS userid", "username", "status_at", "session_at", "last_activity"
    )


def user_activity_counts(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """Count the users per window who were online, posted, and posted in public, private and direct channels."""
    shortest_first = dict(
        reversed(get_report_windows(settings.now, settings.cutoff).items())
    )
    earliest = min(shortest_first.values())
    posts, channels, *user_dfs = scan_window(
        spark, source, earliest, "channels", "users", "sessions", "status"
    )
    return activity.count_active_users(
        activity.with_last_activity(*user_dfs), posts, channels, shortest_first
    )


def active_users_and_posts(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """Count distinct authors and posts across the workspace for the last day and week, and since the cutoff."""
    windows = get_report_windows(settings.now, settings.cutoff)
    periods = {name: windows[name] for name in ("day", "week", "cutoff")}
    return activity.compute_workspace_metrics(
        *scan_window(spark, source, min(periods.values())), periods
    )


def active_user_history(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """Return the workspace's author and post counts as of midnight on each date since the cutoff."""
    return history.compute_workspace_history(
        *scan_tables(spark, source, "posts"), settings.cutoff, settings.today
    )


def channel_activity_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Backfill `channel_history` with the channel activity for each past date, and return the table.

    Defaults to all dates since the cutoff. Only the dates from `first` to `last` are overwritten.
    """
    first = first or settings.cutoff + timedelta(days=1)
    last = last or settings.today
    history_df = history.channel_history(
        *scan_tables(spark, source, "posts", "channels", "teams"), first, last
    )
    store = Store(spark, resolve_output_dir(spark, target))
    store.commit(
        {"channel_history": ReplaceDates(history_df, "report_date", first, last)}
    )
    return store.read("channel_history")
