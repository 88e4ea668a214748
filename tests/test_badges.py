"""Leaderboard, badge and club tests with manually computed expected results and low site thresholds."""

from dataclasses import replace
from datetime import timedelta

import pytest

from chatsteward.plans import badges
from chatsteward.settings import EXAMPLE_SITE, Badge
from chatsteward.sources.store import Store
from tests.support import (
    BANNED,
    IGNORED,
    NOW,
    accounts,
    days_ago,
    to_multiset,
    column,
    get_file_mtimes,
    collect_as_dict,
    write_export,
)

SITE = replace(EXAMPLE_SITE, club_min_posts=4, tiers=(1, 2, 4, 8))
CLUB, TEAM = SITE.club_channel, SITE.club_team


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    old_ts, new_ts = days_ago(30), NOW
    posts_by_user = {
        BANNED: [(old_ts, "b")] * 5 + [(new_ts, "b" * 99)] * 9,
        IGNORED: [(old_ts, "i")] * 9,
        "ann": [(old_ts, "aa")] * 3
        + [(days_ago(7), "aaa"), (new_ts, "aaa"), (new_ts, "aaa")],
        "bob": [(new_ts, "bbb")] * 2 + [(new_ts, "bbbb")] * 2,
        "cyd": [(old_ts, None)] * 4,
        "dee": [(old_ts, "d")] * 4,
        "eve": [(old_ts, "e")] * 3,
    }
    return write_export(
        tmp_path_factory.mktemp("club"),
        users=[
            *accounts(BANNED, IGNORED, "ann", "bob", "dee", "eve", "mute"),
            dict(id="cyd"),
        ],
        posts=[
            dict(id=f"{user}{n}", userid=user, createat=created_at, message=text)
            for user, posts in posts_by_user.items()
            for n, (created_at, text) in enumerate(posts)
        ],
        channelmembers=[
            *[
                dict(channelid=CLUB, userid=user, schemeuser=True)
                for user in (BANNED, IGNORED, "bob", "mute")
            ],
            dict(
                channelid=CLUB,
                userid="ann",
                schemeuser=True,
                schemeadmin=True,
                msgcount=7,
            ),
            dict(channelid="town", userid=BANNED),
        ],
        teammembers=[
            dict(teamid=TEAM, userid="ann", deleteat=5),
            dict(teamid="other", userid="bob", deleteat=5),
        ],
    )


def test_leaderboard(spark, source):
    leaderboard_df = badges.poster_leaderboard(spark, source, SITE)
    assert to_multiset(
        leaderboard_df.select(
            "userid", "rank", "prior_rank", "in_club", "chars_per_post", "posts_change"
        )
    ) == to_multiset(
        [
            ("ann", 1, 4, True, 2, 3),
            ("bob", 2, None, True, 4, 4),
            ("cyd", 3, 2, True, None, 0),
            ("dee", 4, 3, True, 1, 0),
            ("eve", 5, 5, False, 1, 0),
        ]
    )


def test_awards_medals_to_club_members_and_caps_banned_users_below_club_tier(
    spark, source
):
    assert collect_as_dict(
        badges.post_count_badges(spark, source, SITE), "userid", "badge"
    ) == {
        "ann": "medal_1",
        "bob": "medal_2",
        "cyd": "medal_3",
        "dee": "tier_4",
        "eve": "tier_2",
        BANNED: "tier_2",
    }


def test_leaves_medals_unassigned_with_too_few_club_members(spark, source):
    badge_by_user = collect_as_dict(
        badges.post_count_badges(spark, source, replace(SITE, club_min_posts=5)),
        "userid",
        "badge",
    )
    assert (badge_by_user["ann"], badge_by_user["bob"]) == ("medal_1", "tier_4")


def test_digest_lists_winners_and_renders_nulls_as_dashes(spark, source, target):
    lines = {
        (row.section, row.line_no): row.line
        for row in badges.club_digest(spark, source, SITE, target).collect()
    }
    assert (lines["winners", 1], lines["winners", 2]) == (
        "**@bob** (4)",
        "**@bob** (14)",
    )
    assert lines["table", 2] == "|2 (-)|**``bob``**|4|14|4|4|14|"
    assert lines["table", 3] == "|3 (2)|**``-``**|4|-|-|0|-|"
    (outbox_row,) = Store(spark, target).read("outbox").collect()
    assert outbox_row.channel_id == CLUB and "AUTODELETE" not in outbox_row.message
    assert len(lines) == 6 and all(
        line in outbox_row.message for line in lines.values()
    )


def test_club_membership_merge_is_idempotent(spark, source, target, tmp_path):
    first_merge_df = badges.club_membership_merge(spark, source, SITE, target)
    assert collect_as_dict(first_merge_df, "userid", "change") == {
        "ann": "kept",
        "bob": "promoted",
        "cyd": "added",
        "dee": "added",
        BANNED: "removed",
        IGNORED: "kept",
        "mute": "kept",
    }
    store = Store(spark, target)
    channel_members_df = store.read("channelmembers")
    team_members_df = store.read("teammembers")
    assert column(channel_members_df.filter("channelid = 'town'"), "userid") == [BANNED]
    read_counts = collect_as_dict(
        channel_members_df.filter(channel_members_df.channelid == CLUB),
        "userid",
        "msgcount",
    )
    assert read_counts == {
        "ann": 7,
        "bob": None,
        "cyd": 0,
        "dee": 0,
        IGNORED: None,
        "mute": None,
    }
    expected_members = [(TEAM, user, 0) for user in ("ann", "bob", "cyd", "dee")]
    assert to_multiset(
        team_members_df.select("teamid", "userid", "deleteat")
    ) == to_multiset([*expected_members, ("other", "bob", 5)])
    assert len(set(column(team_members_df, "rowno"))) == 5

    store.commit(
        {
            table: spark.read.parquet(f"{source}/{table}.parquet")
            for table in ("posts", "users")
        }
    )
    rerun_target = str(tmp_path / "again")
    assert set(
        column(
            badges.club_membership_merge(spark, target, SITE, rerun_target), "change"
        )
    ) == {"kept"}
    assert to_multiset(Store(spark, rerun_target).read("teammembers")) == to_multiset(
        team_members_df
    )


def test_rerun_in_same_week_creates_no_duplicates(spark, source, target):
    for settings in (SITE, replace(SITE, now=SITE.now + timedelta(days=1))):
        badges_df = badges.weekly_badges_run(spark, source, settings, target)
    store = Store(spark, target)
    assert store.read("outbox").count() == 1
    assert to_multiset(store.read("club_actions")) == to_multiset(
        badges.club_membership_actions(spark, source, SITE)
    )
    assert max(to_multiset(badges_df).values()) == 1
    labels = collect_as_dict(
        store.read("badges").filter("position IN (3, 4)"), "badge", "label"
    )
    assert "(14)" in labels["week_chars"] and "(6 posts)" in labels["medal_1"]


def test_writes_only_configured_badges_when_club_is_disabled(spark, source, target):
    custom_badges = (
        Badge(
            "insider", channel=CLUB, except_channel="town", except_users=("bob", "mute")
        ),
        Badge("unheld"),
    )
    settings = replace(
        SITE, club_channel=None, bots=("bot", "bot"), badges=custom_badges
    )
    badges_df = badges.weekly_badges_run(spark, source, settings, target)
    assert to_multiset(badges_df.drop("score")) == to_multiset(
        [
            (1, "bot", "bot"),
            (2, "insider", "ann"),
            (2, "insider", IGNORED),
            (3, "unheld", ""),
        ]
    )
    assert Store(spark, target).tables == ["badges"]


def test_rejects_configured_badge_with_built_in_name(spark, source):
    with pytest.raises(ValueError, match="built-in"):
        badges.weekly_badges_run(
            spark, source, replace(SITE, badges=(Badge("tier_1"),))
        )


@pytest.mark.parametrize(
    "job", [badges.club_membership_merge, badges.club_digest, badges.weekly_badges_run]
)
def test_dry_run_publishes_no_memberships_actions_or_messages(
    spark, source, target, job
):
    assert not job(spark, source, replace(SITE, dry_run=True), target).isEmpty()
    assert get_file_mtimes(target) == {}
