"""Test the activity reports and the statistics job against hand-computed results."""

from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from chatsteward.functions.clock import start_of_day_ms, to_epoch_ms, months_before
from chatsteward.operators.messages import MarkdownTable, render_message
from chatsteward.plans import reports, statistics
from chatsteward.settings import EXAMPLE_SITE
from chatsteward.sources.scratch import create_literal_df
from chatsteward.sources.store import Store
from tests.support import (
    NOW,
    accounts,
    days_ago,
    to_multiset,
    column,
    get_file_mtimes,
    collect_as_dict,
)

TEAM_AND_CHANNEL_TABLES = dict(teams=[dict(id="team")], channels=[dict(id="town")])


def make_posts_at(*timestamps, **overrides):
    prefix = "".join(map(str, overrides.values()))
    return [
        dict(id=f"{prefix}{n}", createat=timestamp, **overrides)
        for n, timestamp in enumerate(timestamps)
    ]


def test_months_before_clamps_to_last_day_of_shorter_month():
    now = datetime(2024, 3, 31, 6, tzinfo=UTC)
    assert months_before(now, 1) == to_epoch_ms(datetime(2024, 2, 29, 6, tzinfo=UTC))
    assert months_before(now, 13) == to_epoch_ms(datetime(2023, 2, 28, 6, tzinfo=UTC))


def test_windows_have_exclusive_start_and_unbounded_end(spark, export):
    source = export(
        posts=make_posts_at(days_ago(1), days_ago(1) + 1, NOW + 5, None),
        **TEAM_AND_CHANNEL_TABLES,
    )
    row = reports.channel_activity(spark, source).first()
    assert (row.label, row.day_posts, row.week_posts, row.week_authors) == (
        "campus|square",
        2,
        3,
        1,
    )


def test_trailing_windows_are_not_clipped_to_the_cutoff(spark, export):
    source = export(
        posts=make_posts_at(days_ago(2), days_ago(10)), **TEAM_AND_CHANNEL_TABLES
    )
    row = reports.channel_activity(
        spark, source, replace(EXAMPLE_SITE, cutoff=date(2025, 3, 7))
    ).first()
    assert (row.cutoff_posts, row.month_posts) == (1, 2)


def test_totals_exclude_low_activity_channels(spark, export):
    posts = make_posts_at(NOW, NOW, channelid="quiet") + make_posts_at(
        NOW, NOW, NOW, channelid="town"
    )
    source = export(
        posts=posts,
        teams=TEAM_AND_CHANNEL_TABLES["teams"],
        channels=[dict(id="town"), dict(id="quiet")],
    )
    totals_df = reports.channel_activity_totals(spark, source)
    assert to_multiset(
        totals_df.select("position", "channelid", "cutoff_posts", "cutoff_authors")
    ) == to_multiset([(1, "town", 3, 1), (2, None, 3, None)])


def test_post_without_permalink_leaves_gap_in_ranking(spark, export):
    posts = [
        dict(id=f"p{n:02}", channelid="town" if n else "teamless") for n in range(31)
    ]
    source = export(
        posts=posts,
        reactions=[dict(postid=post["id"]) for post in posts],
        teams=TEAM_AND_CHANNEL_TABLES["teams"],
        channels=[dict(id="town"), dict(id="teamless", teamid="gone")],
    )
    top_posts_df = reports.top_reacted_posts(spark, source)
    assert column(top_posts_df, "rank") == list(range(2, 31))
    assert (
        collect_as_dict(top_posts_df, "rank", "url")[2]
        == "https://chat.example/campus/pl/p01"
    )


def test_deleted_post_counts_toward_user_activity_but_not_active_authors(spark, export):
    source = export(
        posts=make_posts_at(NOW, deleteat=NOW),
        users=accounts("ann"),
        **TEAM_AND_CHANNEL_TABLES,
    )
    assert (
        collect_as_dict(
            reports.user_activity_counts(spark, source), "measure", "day_users"
        )["posted in pubchan"]
        == 1
    )
    assert column(reports.active_users_and_posts(spark, source), "authors") == [0, 0, 0]


def test_month_window_uses_calendar_months_at_month_end(spark, export):
    january_timestamps = [start_of_day_ms(date(2023, 1, day)) for day in (28, 29, 31)]
    source = export(
        posts=make_posts_at(*january_timestamps, start_of_day_ms(date(2023, 2, 26))),
        **TEAM_AND_CHANNEL_TABLES,
    )
    month_posts = collect_as_dict(
        reports.channel_activity_backfill(spark, source), "report_date", "month_posts"
    )
    assert [
        month_posts[day]
        for day in (date(2023, 2, 27), date(2023, 2, 28), date(2023, 3, 1))
    ] == [4, 3, 1]


def test_partial_backfill_overwrites_only_its_date_range(spark, small, bare, target):
    all_rows = to_multiset(
        reports.channel_activity_backfill(spark, small, target=target)
    )
    range_kwargs = dict(target=target, first=date(2024, 3, 31), last=date(2024, 4, 20))
    remaining_rows = to_multiset(
        reports.channel_activity_backfill(spark, bare, **range_kwargs)
    )
    assert (
        remaining_rows
        == to_multiset(
            row
            for row in all_rows
            if not range_kwargs["first"] <= row[0] <= range_kwargs["last"]
        )
        != all_rows
    )
    assert (
        to_multiset(reports.channel_activity_backfill(spark, small, **range_kwargs))
        == all_rows
    )


def test_outbox_has_one_complete_message_per_report_after_rerun(spark, small, target):
    mtimes_before = get_file_mtimes(small)
    statistics.daily_stats_run(spark, small, target=target)
    lines = (
        statistics.weekly_stats_run(spark, small, target=target)
        .orderBy("line_no")
        .collect()
    )
    outbox = Store(spark, target).read("outbox").collect()
    assert sorted((row.report, row.channel_id) for row in outbox) == [
        ("channel_activity", "daily"),
        ("top_reacted_posts", "weekly"),
        ("user_activity", "daily"),
    ]
    for row in outbox:
        report_lines = [line for line in lines if line.report == row.report]
        assert row.message.startswith(f"{report_lines[0].marker} ")
        assert row.message.endswith(
            "--:|\n" + "\n".join(line.line for line in report_lines)
        )
    assert get_file_mtimes(small) == mtimes_before


def test_next_day_run_appends_to_outbox(spark, bare, target):
    for day in (10, 11):
        now = datetime(2025, 3, day, tzinfo=UTC)
        settings = replace(
            EXAMPLE_SITE, now=now, daily_reports=("active_users_and_posts",)
        )
        lines_df = statistics.daily_stats_run(spark, bare, settings, target)
    assert collect_as_dict(lines_df, "line_no", "line") == {
        1: "|day|0|0|",
        2: "|week|0|0|",
        3: "|cutoff|0|0|",
    }
    assert column(Store(spark, target).read("outbox"), "run_date") == [
        date(2025, 3, 10),
        date(2025, 3, 11),
    ]


def test_report_runtime_failure_does_not_block_other_reports(spark, bare, target):
    def build_failing_report(workspace, settings):
        return MarkdownTable(
            "",
            workspace["users"].selectExpr(
                "1 AS line_no", "string(raise_error(id)) AS line"
            ),
        )

    settings = replace(EXAMPLE_SITE, daily_reports=("broken", "user_activity"))
    lines_df = statistics.stats_run(
        spark,
        bare,
        settings,
        target,
        available={**statistics.REPORTS, "broken": build_failing_report},
    )
    messages = collect_as_dict(Store(spark, target).read("outbox"), "report", "message")
    assert messages["broken"].startswith(
        "``AUTODELETE-DAY`` The report `broken` failed"
    )
    assert (
        EXAMPLE_SITE.placeholder_user in messages["broken"]
        and "org.apache" not in messages["broken"]
    )
    assert messages["user_activity"].startswith("``AUTODELETE-WEEK`` ")
    assert column(lines_df, "report") == ["user_activity"] * 5


@pytest.mark.parametrize("n_lines", [0, 50_001])
def test_table_of_any_length_renders_as_one_message_in_line_order(spark, n_lines):
    lines_df = create_literal_df(
        spark, [(n, str(n)) for n in range(n_lines, 0, -1)], "line_no int, line string"
    )
    body = "\n".join(str(n + 1) for n in range(n_lines))
    assert column(render_message(MarkdownTable("H\n", lines_df), "M"), "message") == [
        f"M H\n{body}"
    ]


def test_dry_run_returns_reports_without_queuing_messages(spark, bare, target):
    lines_df = statistics.daily_stats_run(
        spark, bare, replace(EXAMPLE_SITE, dry_run=True), target
    )
    assert lines_df.count() == 6 and get_file_mtimes(target) == {}
