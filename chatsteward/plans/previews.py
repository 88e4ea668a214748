"""Impact analyses and integrity checks to run before maintenance deletes any data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chatsteward.operators import previews
from chatsteward.operators.activity import with_last_activity
from chatsteward.settings import EXAMPLE_SITE, Settings
from chatsteward.sources.workspace import Source, scan_tables


def channel_purge_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the dependent data that the next maintenance run will delete with each archived channel."""
    table_names = (
        "channels",
        "posts",
        "reactions",
        "threads",
        "channelmembers",
        "fileinfo",
    )
    return previews.compute_purge_impact(*scan_tables(spark, source, *table_names))


def idle_threshold_what_if(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    limits: Sequence[int] = (31, 91, 182, 365, 730, 1461),
) -> DataFrame:
    """Count the accounts, posts and memberships that each idle threshold in `limits` (in days) would affect."""
    table_names = ("users", "sessions", "status", "posts", "channelmembers")
    *user_dfs, posts, channelmembers = scan_tables(spark, source, *table_names)
    return previews.compute_idle_limit_impact(
        with_last_activity(*user_dfs), posts, channelmembers, settings.now, limits
    )


def reference_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count unset and dangling foreign keys in the main tables. Many dangling keys suggest a bad export."""
    tables = scan_tables(spark, source, *previews.LINKED_TABLES)
    return previews.audit_referential_integrity(
        dict(zip(previews.LINKED_TABLES, tables, strict=True))
    )
