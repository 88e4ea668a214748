"""Scheduled statistics job that writes reports to an outbox table as Markdown messages.

A downstream consumer reads `outbox` and posts to the chat server. Each message starts with an expiry marker so
that table maintenance later removes it from the channel.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsteward.functions.lifetimes import DAY_MARKER, MONTH_MARKER, WEEK_MARKER
from chatsteward.operators import messages
from chatsteward.operators.joins import union_all
from chatsteward.operators.messages import MarkdownTable
from chatsteward.plans import reports
from chatsteward.session import run_concurrently
from chatsteward.settings import EXAMPLE_SITE, Settings
from chatsteward.sources.scratch import create_literal_df, resolve_output_dir, saved
from chatsteward.sources.store import Store, Upsert
from chatsteward.sources.workspace import Source, Workspace, open_workspace

log = logging.getLogger(__name__)

ReportBuilder = Callable[[Workspace, Settings], MarkdownTable]


def _build_channel_activity_report(
    workspace: Workspace, settings: Settings
) -> MarkdownTable:
    report_df = reports.channel_activity_totals(workspace.spark, workspace, settings)
    return messages.format_channel_activity_table(report_df, settings.cutoff)


def _build_user_activity_report(
    workspace: Workspace, settings: Settings
) -> MarkdownTable:
    report_df = reports.user_activity_counts(workspace.spark, workspace, settings)
    return messages.format_user_activity_table(report_df, settings.cutoff)


def _build_active_users_report(
    workspace: Workspace, settings: Settings
) -> MarkdownTable:
    report_df = reports.active_users_and_posts(workspace.spark, workspace, settings)
    return messages.format_workspace_table(report_df, settings.cutoff)


def _build_top_reacted_posts_report(
    workspace: Workspace, settings: Settings
) -> MarkdownTable:
    report_df = reports.top_reacted_posts(workspace.spark, workspace, settings)
    return messages.format_most_reacted_table(
        report_df, settings.top_posts, settings.top_post_months
    )


# Registry of the reports available to the `daily_reports` and `weekly_reports` settings.
REPORTS: Mapping[str, ReportBuilder] = {
    "channel_activity": _build_channel_activity_report,
    "user_activity": _build_user_activity_report,
    "active_users_and_posts": _build_active_users_report,
    "top_reacted_posts": _build_top_reacted_posts_report,
}


@dataclass(frozen=True)
class OutboxMessage:
    """A report that is ready to be sent to a channel."""

    report: str
    channel_id: str
    marker: str | None
    table: MarkdownTable


def build_outbox_upsert(
    outbox_messages: list[OutboxMessage], settings: Settings
) -> Upsert:
    """Build an upsert of the messages into the outbox, replacing those from an earlier run on the same date."""
    outbox_df = union_all(
        messages.render_message(message.table, message.marker).select(
            F.lit(settings.today).alias("run_date"),
            F.lit(message.report).alias("report"),
            F.lit(message.channel_id).alias("channel_id"),
            "*",
        )
        for message in outbox_messages
    )
    return Upsert(outbox_df, key=["run_date", "report", "channel_id"])


def _format_error(error: Exception) -> str:
    """Format an exception's type and message, without the stack frames that Spark adds."""
    lines = [
        line
        for line in str(error).splitlines()
        if not line.lstrip().startswith(("at ", "... "))
    ]
    return f"{type(error).__name__}: " + "\n".join(dict.fromkeys(lines))


def stats_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
    week: bool = False,
    available: Mapping[str, ReportBuilder] = REPORTS,
) -> DataFrame:
    """Queue the daily reports, plus the weekly ones if `week` is set, and return their Markdown table lines.

    All reports read the same workspace snapshot. A failed report is replaced by an error message and does not
    block the others. Pass custom reports in `available` to use them in the settings. A dry run queues nothing.
    """
    workspace = open_workspace(spark, source)
    due_reports = [
        (name, "daily", settings.daily_channel, WEEK_MARKER)
        for name in settings.daily_reports
    ]
    if week:
        due_reports += [
            (name, "weekly", settings.weekly_channel, MONTH_MARKER)
            for name in settings.weekly_reports
        ]
    if not due_reports:
        raise ValueError("no reports are configured")

    def build_message(report_spec: tuple[str, str, str, str]) -> OutboxMessage:
        name, _, channel_id, marker = report_spec
        try:
            table = available[name](workspace, settings)
            return OutboxMessage(
                name,
                channel_id,
                marker,
                MarkdownTable(table.heading, saved(table.lines)),
            )
        except Exception as error:
            log.exception("report %s failed", name)
            error_message = f"The report `{name}` failed: {_format_error(error)}"
            empty_df = create_literal_df(spark, [], "line_no int, line string")
            return OutboxMessage(
                name, channel_id, DAY_MARKER, MarkdownTable(error_message, empty_df)
            )

    outbox_messages = run_concurrently(spark, build_message, due_reports)
    if not settings.dry_run:
        Store(spark, resolve_output_dir(spark, target)).commit(
            {"outbox": build_outbox_upsert(outbox_messages, settings)}
        )
    return union_all(
        message.table.lines.select(
            F.lit(message.report).alias("report"),
            "line_no",
            F.lit(destination).alias("destination"),
            F.lit(message.marker).alias("marker"),
            "line",
        )
        for message, (_, destination, _, _) in zip(
            outbox_messages, due_reports, strict=True
        )
    )


def daily_stats_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Queue the daily channel and user activity reports, marked to expire after a week."""
    return stats_run(spark, source, settings, target).drop("destination")


def weekly_stats_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Queue Monday's reports: the daily ones, plus the most-reacted posts report, which expires after a month."""
    return stats_run(spark, source, settings, target, week=True)
