"""Rendering of reports as Markdown messages for the outbox."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.text import render_template
from chatsteward.operators.leaderboard import WEEKLY_AWARDS
from chatsteward.operators.ranking import rank_top_k

_LINES_PER_BLOCK = 10_000


@dataclass(frozen=True)
class MarkdownTable:
    """A Markdown table: its heading through the header separator, and its body as rows of `line_no` and `line`."""

    heading: str
    lines: DataFrame


def _format_table_header(
    title: str, left_aligned: list[str], right_aligned: list[str]
) -> str:
    return f"{title}\n\n|{'|'.join(left_aligned + right_aligned)}|\n|{':--|' * len(left_aligned)}{'--:|' * len(right_aligned)}\n"


def _select_lines(df: DataFrame, line_no: Column, line: Column) -> DataFrame:
    return df.select(line_no.cast("int").alias("line_no"), line.alias("line"))


def _sort_position(column: str, order: tuple[str, ...]) -> Column:
    return F.array_position(F.lit(list(order)), F.col(column))


def format_channel_activity_table(
    team_report: DataFrame, cutoff: date
) -> MarkdownTable:
    channel_line = render_template(
        "|{label}|{cutoff_posts}|{cutoff_authors}|{month_posts}|{month_authors}"
        "|{week_posts}|{week_authors}|{day_posts}|{day_authors}|"
    )
    totals_line = render_template(
        "||**Totals**|**{cutoff_posts}**||**{month_posts}**||**{week_posts}**||**{day_posts}**||"
    )
    periods = (f"since {cutoff}", "last month", "last week", "last day")
    metric_headers = [
        header for period in periods for header in (f"Posts {period}", "Authors")
    ]
    line = F.when(F.col("channelid").isNull(), totals_line).otherwise(channel_line)
    heading = _format_table_header(
        "Posts and distinct authors per public channel",
        ["Team", "Channel"],
        metric_headers,
    )
    return MarkdownTable(heading, _select_lines(team_report, F.col("position"), line))


def format_user_activity_table(user_counts: DataFrame, cutoff: date) -> MarkdownTable:
    line = render_template(
        "|{measure}|{day_users}|{week_users}|{month_users}|{cutoff_users}|"
    )
    heading = _format_table_header(
        "Distinct active users",
        ["Activity"],
        ["Day", "Week", "Month", f"Since {cutoff}"],
    )
    return MarkdownTable(heading, _select_lines(user_counts, F.col("position"), line))


def format_workspace_table(workspace_metrics: DataFrame, cutoff: date) -> MarkdownTable:
    heading = _format_table_header(
        f"Authors and posts; the cutoff is {cutoff}", ["Period"], ["Authors", "Posts"]
    )
    line_no = _sort_position("period", ("day", "week", "cutoff"))
    return MarkdownTable(
        heading,
        _select_lines(
            workspace_metrics, line_no, render_template("|{period}|{authors}|{posts}|")
        ),
    )


def format_most_reacted_table(
    most_reacted_posts: DataFrame, k: int, months: int
) -> MarkdownTable:
    title = (
        f"The {k} posts of the last {months} months with the most reactions. "
        "Please don't react to a post that you found here: it would skew the list."
    )
    top_posts = rank_top_k(most_reacted_posts, ["rank"], k, "line_no")
    lines = _select_lines(
        top_posts, F.col("line_no"), render_template("|[{label}]({url})|{reactions}|")
    )
    return MarkdownTable(_format_table_header(title, ["Post"], ["Reactions"]), lines)


def format_winner_lines(winners: DataFrame) -> DataFrame:
    return _select_lines(
        winners,
        _sort_position("award", WEEKLY_AWARDS),
        render_template("**@{username}** ({score})"),
    )


def format_club_table(winners: DataFrame, members: DataFrame) -> MarkdownTable:
    """Format club members by rank, with the two weekly winners in the heading."""
    titles = {1: "Most posts this week", 2: "Most characters this week"}
    winner_lines = [
        f":crown: {titles[line_no]}: {line}"
        for line_no, line in sorted(format_winner_lines(winners).head(2))
    ]
    metric_headers = [
        "Posts",
        "Characters",
        "Characters per post",
        "Posts gained",
        "Characters gained",
    ]
    heading = _format_table_header(
        "\n\n".join(["The club's week", *winner_lines]),
        ["Rank (last week)", "User"],
        metric_headers,
    )
    line = render_template(
        "|{rank} ({prior_rank})|**``{username}``**|{posts}|{chars}|{chars_per_post}"
        "|{posts_change}|{chars_change}|"
    )
    return MarkdownTable(heading, _select_lines(members, F.col("rank"), line))


def render_message(table: MarkdownTable, expiry_marker: str | None) -> DataFrame:
    """Return a single row whose `message` contains the optional expiry marker, the heading and all lines.

    Blocks of lines are sorted and concatenated in parallel, so the final task only has to combine the blocks.
    """

    def concat_sorted_lines(sort_column: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct(sort_column, "line")))["line"], "\n"
        )

    block = F.floor(F.col("line_no") / _LINES_PER_BLOCK).alias("block")
    blocks = table.lines.groupBy(block).agg(
        concat_sorted_lines("line_no").alias("line")
    )
    prefix = f"{expiry_marker} {table.heading}" if expiry_marker else table.heading
    return blocks.agg(
        F.concat(F.lit(prefix), concat_sorted_lines("block")).alias("message")
    )
