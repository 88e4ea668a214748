"""Approximate reports for workspaces where exact computation is too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chatsteward.functions.clock import get_report_windows
from chatsteward.operators import sketches
from chatsteward.settings import EXAMPLE_SITE, Settings
from chatsteward.sources.scratch import resolve_output_dir
from chatsteward.sources.store import Store
from chatsteward.sources.workspace import Source, scan_tables


def approx_channel_authors(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """Estimate distinct authors per public channel over the four report windows."""
    tables = scan_tables(spark, source, "posts", "channels", "teams")
    return sketches.estimate_channel_authors(
        *tables, get_report_windows(settings.now, settings.cutoff)
    )


def approx_active_user_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write `team_summaries` and use it to estimate rolling weekly and monthly authors per team and date."""
    summaries = sketches.build_daily_team_summaries(
        *scan_tables(spark, source, "posts", "channels", "teams")
    )
    store = Store(spark, resolve_output_dir(spark, target))
    store.commit({"team_summaries": summaries})
    return sketches.estimate_rolling_authors(store.read("team_summaries"))


def approx_post_count_quantiles(
    spark: SparkSession,
    source: Source,
    permilles: Sequence[int] = (500, 750, 900, 990, 999),
) -> DataFrame:
    """Estimate quantiles of posts per user and message length, to help tune badge tiers and the club threshold."""
    return sketches.estimate_post_quantiles(
        *scan_tables(spark, source, "posts", "users"), permilles
    )


def approx_heavy_posters(
    spark: SparkSession, source: Source, share: float = 0.02
) -> DataFrame:
    """Find authors who wrote at least `share` of a month's posts, without computing exact per-user counts."""
    return sketches.find_heavy_posters(*scan_tables(spark, source, "posts"), share)


def approx_orphan_file_records(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned upload records cheaply. May miss a few orphans, but never returns a record in use."""
    return sketches.find_definite_orphan_uploads(
        *scan_tables(spark, source, "fileinfo", "posts")
    )
