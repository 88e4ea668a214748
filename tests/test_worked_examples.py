"""Hand-computed examples on small workspaces, covering boundary conditions, nulls and ties for each job."""

from dataclasses import replace
from datetime import date

from chatsteward.functions.clock import DAY_MS
from chatsteward.plans import badges, files, previews, reports
from chatsteward.settings import EXAMPLE_SITE
from chatsteward.streaming import aggregates, intake
from tests.support import (
    BANNED,
    IGNORED,
    NO_BROADCASTS,
    NOW,
    accounts,
    days_ago,
    to_multiset,
    column,
    configured,
)

WEBHOOK_PROPS = '{"from_webhook": "true"}'
TEAM_AND_CHANNEL_TABLES = dict(
    teams=[dict(id="team")],
    channels=[
        dict(id="town"),
        dict(id="den", type="P"),
        dict(id="teamless", teamid="gone"),
    ],
)


def assign_post_ids(*rows):
    return [dict(id=f"p{n}") | row for n, row in enumerate(rows)]


def test_last_activity_is_latest_of_three_sources_and_ignores_posts(spark, export):
    source = export(
        users=[
            dict(id="ann", updateat=5),
            dict(id="bob", updateat=None),
            dict(id="cyd", updateat=None),
        ],
        status=[dict(userid="ann", lastactivityat=ts) for ts in (3, 4, None)]
        + [dict(userid=None, lastactivityat=99)],
        sessions=assign_post_ids(
            dict(userid="bob", lastactivityat=1001),
            dict(userid="gone", lastactivityat=99),
        ),
        posts=assign_post_ids(dict(userid="cyd")),
    )
    actual_df = reports.user_last_activity(spark, source).drop("username")
    assert to_multiset(actual_df) == to_multiset(
        [("ann", 4, None, 5), ("bob", None, 1001, 1001), ("cyd", None, None, None)]
    )


def test_midnight_post_counts_toward_previous_day_and_weekly_window_extends_before_cutoff(
    spark, export
):
    posts = assign_post_ids(
        dict(userid="ann", createat=days_ago(8)),
        dict(userid="bob", createat=days_ago(3)),
        dict(userid="ann", createat=days_ago(2)),
        dict(userid=None, createat=days_ago(1) + 1),
        dict(userid="cyd", createat=NOW + 1),
        dict(userid="cyd", createat=days_ago(2), deleteat=None),
    )
    actual_df = reports.active_user_history(
        spark, export(posts=posts), replace(EXAMPLE_SITE, cutoff=date(2025, 3, 7))
    )
    expected_by_day = {
        8: (1, 1, 2, 3, 1, 1),
        9: (0, 0, 2, 2, 1, 1),
        10: (0, 1, 2, 3, 1, 2),
    }
    assert to_multiset(actual_df) == to_multiset(
        (date(2025, 3, day), *row) for day, row in expected_by_day.items()
    )


def test_past_standings_break_ties_by_id_and_carry_forward_through_inactive_weeks(
    spark, export
):
    post_specs = [
        ("bob", 9),
        ("ann", 9),
        ("bob", 7),
        ("ann", 1),
        *[(IGNORED, 9)] * 2,
        *[(BANNED, 9)] * 3,
        ("gone", 9),
    ]
    posts = [
        dict(userid=user, createat=days_ago(days)) for user, days in post_specs
    ] + [dict(createat=days_ago(9), props=WEBHOOK_PROPS)]
    source = export(
        posts=assign_post_ids(*posts), users=accounts("ann", "bob", BANNED, IGNORED)
    )

    prior_df = badges.prior_week_standings(spark, source).select(
        "userid", "prior_posts", "prior_chars", "prior_rank"
    )
    assert to_multiset(prior_df) == to_multiset(
        [(IGNORED, 2, 10, 1), ("ann", 1, 5, 2), ("bob", 1, 5, 3)]
    )

    history_df = badges.weekly_standings_history(
        spark, source, replace(EXAMPLE_SITE, cutoff=date(2025, 2, 22))
    )
    expected = [
        (3, 1, "bob", 2, 2),
        (3, 2, "ann", 1, 1),
        (10, 1, "ann", 2, 1),
        (10, 2, "bob", 2, 0),
    ]
    assert to_multiset(history_df) == to_multiset(
        (date(2025, 3, day), *row) for day, *row in expected
    )


def test_tier_milestone_is_nth_eligible_post_ordered_by_time_and_id(spark, export):
    timestamps = dict(
        z=-1,
        c=days_ago(3),
        b=days_ago(3),
        d=days_ago(2),
        e=days_ago(1),
        a=days_ago(1) + 1,
        timeless=None,
    )
    posts = [dict(id=post_id, createat=ts) for post_id, ts in timestamps.items()]
    posts += [
        dict(id="hook", createat=0, props=WEBHOOK_PROPS),
        dict(id="stray", userid="gone"),
    ]
    site = replace(EXAMPLE_SITE, tiers=(1, 2, 3, 6, 7))
    actual_df = badges.badge_tier_milestones(
        spark, export(posts=posts, users=accounts("ann")), site
    )
    expected_by_tier = {1: "z", 2: "b", 3: "c", 6: "a"}
    assert to_multiset(actual_df) == to_multiset(
        ("ann", tier, post_id, timestamps[post_id])
        for tier, post_id in expected_by_tier.items()
    )


def test_referenced_files_excludes_empty_paths(spark, export):
    source = export(
        fileinfo=[
            dict(id="f", path="a", thumbnailpath="", previewpath=None),
            dict(id="g", path="a", previewpath="b"),
        ],
        teams=[dict(id="plain"), dict(id="unsure", lastteamiconupdate=None)],
        users=accounts("ann"),
        emoji=[dict(id="wave"), dict(id=None)],
    )
    image_paths = [
        "emoji/wave/image",
        "emoji/wave/image_deleted",
        "teams/unsure/teamIcon.png",
        "users/ann/profile.png",
    ]
    assert column(files.referenced_files(spark, source), "path") == [
        "a",
        "b",
        *image_paths,
    ]


def test_attachments_match_stored_files_exactly_and_are_deduplicated(spark, export):
    source = export(
        **TEAM_AND_CHANNEL_TABLES,
        fileinfo=[
            dict(id="f", path="one", thumbnailpath="ONE", previewpath="folder"),
            dict(id="g", path="one", thumbnailpath="two", previewpath=""),
            dict(id="", path="lost", thumbnailpath="sizeless"),
        ],
        storefiles=[
            *[dict(path="one", size=10)] * 2,
            dict(path="two", size=5),
            dict(path="sizeless"),
        ]
        + [dict(path="folder", is_dir=True)],
        posts=assign_post_ids(
            dict(fileids='["f", "f"]', deleteat=None),
            dict(fileids='["f","g"]', deleteat=1),
            dict(fileids='["g"', channelid="den"),
            dict(fileids="[]", channelid="den"),
            dict(fileids=None, channelid="teamless"),
        ),
    )
    expected_missing = [
        ("f", "thumbnailpath", "ONE", 1),
        ("f", "previewpath", "folder", 1),
        ("", "path", "lost", 1),
    ]
    assert to_multiset(files.missing_attachments(spark, source)) == to_multiset(
        expected_missing
    )
    expected_usage = [("town", "team", 2, 15, 5), ("den", "team", 3, 15, 0)]
    assert to_multiset(files.channel_storage_usage(spark, source)) == to_multiset(
        expected_usage
    )


def test_channel_purge_impact_excludes_files_referenced_outside_channel(spark, export):
    source = export(
        channels=[
            dict(id="old", deleteat=1),
            dict(id="void", deleteat=1),
            dict(id="town", deleteat=None),
        ],
        posts=assign_post_ids(
            dict(channelid="old", fileids='["own", "shared", "unrecorded"]'),
            dict(channelid="old", fileids='["own"]', deleteat=1),
            dict(channelid="old", userid=None),
            dict(channelid=None, fileids='["shared"]'),
        ),
        fileinfo=[dict(id="own"), dict(id="shared")],
        reactions=[dict(postid="p0"), dict(postid="p0"), dict(postid="p3")],
        threads=[dict(postid="p1")],
        channelmembers=[dict(channelid="old", userid="gone")],
    )
    actual_df = previews.channel_purge_impact(spark, source).drop("name", "type")
    assert to_multiset(actual_df) == to_multiset(
        [("old", 3, 1, 2, 1, 1, 1), ("void", 0, 0, 0, 0, 0, 0)]
    )


def test_idle_threshold_is_exclusive(spark, export):
    source = export(
        users=[
            dict(id="ann", updateat=days_ago(91), roles=None),
            dict(id="gus", updateat=days_ago(91) - 1, roles="reader system_guest"),
            dict(id="never seen", updateat=None),
        ],
        posts=assign_post_ids(
            dict(userid="gus", createat=days_ago(31)), dict(userid="ann", deleteat=1)
        ),
        channelmembers=[dict(channelid=channel, userid="gus") for channel in "ab"],
    )
    actual = previews.idle_threshold_what_if(spark, source).collect()
    expected_nonzero = [
        (31, False, 1, 1, 0, 1),
        (31, True, 1, 1, 2, 0),
        (91, True, 1, 1, 2, 1),
    ]
    assert len(actual) == 12 and to_multiset(
        row for row in actual if any(row[2:])
    ) == to_multiset(expected_nonzero)


def test_integrity_audit_classifies_references_as_null_empty_dangling_or_valid(
    spark, export
):
    root_ids = [None, "", "p0", "gone", "gone", "P0"]
    posts = assign_post_ids(*[dict(rootid=root_id, deleteat=1) for root_id in root_ids])
    source = export(posts=posts, reactions=[dict(postid="x")] * 2)
    actual = {
        row[0]: row[1:]
        for row in previews.reference_integrity_audit(spark, source).collect()
    }
    assert len(actual) == 13 and actual["threads.postid"] == (0, 0, 0, 0, 0)
    assert (actual["posts.rootid"], actual["reactions.postid"]) == (
        (6, 1, 1, 3, 2),
        (2, 0, 0, 2, 1),
    )


def test_streaming_totals_count_code_points_and_skip_null_messages(spark, export):
    posts = [dict(message="é😀", createat=None)] * 10 + [
        dict(props=WEBHOOK_PROPS),
        dict(props=None),
        dict(deleteat=None),
    ]
    posts += [
        dict(userid="bob", message=None, props='{"from_webhook": true}'),
        dict(userid="gone"),
    ]
    actual_df = aggregates.stream_user_post_totals(
        spark, export(posts=assign_post_ids(*posts), users=accounts("ann", "bob"))
    )
    assert to_multiset(actual_df) == to_multiset(
        [("ann", 10, 20, 10), ("bob", 1, None, 1)]
    )


def test_streaming_daily_activity_covers_public_team_channels_with_any_join_strategy(
    spark, export
):
    posts = [dict(), dict(), dict(userid=None), dict(userid=None, createat=NOW)]
    excluded_posts = [
        dict(createat=None),
        dict(deleteat=None),
        dict(channelid="den"),
        dict(channelid="teamless"),
    ]
    source = export(
        **TEAM_AND_CHANNEL_TABLES, posts=assign_post_ids(*posts, *excluded_posts)
    )
    for spark_conf in ({}, NO_BROADCASTS):
        with configured(spark, spark_conf):
            actual_df = aggregates.stream_channel_daily_activity(spark, source)
        assert to_multiset(actual_df) == to_multiset(
            [("town", date(2025, 3, 9), 3, 1), ("town", date(2025, 3, 10), 1, 0)]
        )


def test_streaming_reaction_deduplication_is_null_safe(spark, export):
    posts = assign_post_ids(
        dict(deleteat=1),
        dict(channelid="teamless"),
        dict(channelid="den"),
        dict(createat=days_ago(181)),
        {},
    )
    reactions = [dict(postid="p0", userid=None, createat=ts) for ts in (5, 5, 7)]
    reactions += [
        dict(postid=post_id, createat=None)
        for post_id in ("p1", "p2", "p3", "gone", None)
    ]
    actual_df = aggregates.stream_post_reaction_counts(
        spark, export(**TEAM_AND_CHANNEL_TABLES, posts=posts, reactions=reactions)
    )
    assert to_multiset(actual_df) == to_multiset(
        [("p0", "town", 3, 2, 7), ("p1", "teamless", 1, 1, None)]
    )


def test_expiry_schedule_uses_shortest_ttl_and_post_due_now_is_not_overdue(
    spark, export
):
    posts = assign_post_ids(
        dict(
            message="``AUTODELETE-WEEK`` hi", props='{"somecleaner_autodelete": "day"}'
        ),
        dict(message="``BOT-AUTODELETE-DAY``"),
        dict(message="``AUTODELETE\nlater``"),
        dict(props='{"somecleaner_autodelete": null}'),
        dict(
            message=" ``AUTODELETE-DAY``",
            props='{"nested": {"somecleaner_autodelete": "day"}}',
        ),
        dict(message="``AUTODELETE-DAY``", ispinned=None),
    )
    actual_df = intake.stream_expiry_schedule(
        spark, export(posts=[post | dict(createat=days_ago(2)) for post in posts])
    )
    expected = [("p0", 1, True), ("p1", 2, False), ("p2", 31, False), ("p3", 31, False)]
    assert to_multiset(actual_df) == to_multiset(
        (post_id, ttl_days, days_ago(2) + ttl_days * DAY_MS, overdue)
        for post_id, ttl_days, overdue in expected
    )
