"""Hand-computed test cases for individual rules and the output of the rule jobs."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from chatsteward.maintenance.job import PlaceholderMissingError
from chatsteward.maintenance.phases import ALL_RULES, get_rules_by_name
from chatsteward.plans import maintenance, rules
from chatsteward.settings import EXAMPLE_SITE
from chatsteward.sources.store import Store
from chatsteward.sources.workspace import Workspace, count_table_rows
from tests.support import (
    NO_BROADCASTS,
    NOW,
    PLACEHOLDER,
    accounts,
    days_ago,
    to_multiset,
    column,
    configured,
    get_file_mtimes,
    job,
    collect_as_dict,
)

DRY_RUN_SITE = replace(EXAMPLE_SITE, dry_run=True)


@pytest.fixture
def hits(spark, export):
    """Return a function that dry-runs the named rules and lists the affected row keys.

    When several rules are given, each key is paired with its rule name.
    """

    def run_rules(*rule_names, **tables):
        name_by_code = {rule.code: rule.name for rule in ALL_RULES}
        changes = (
            rules.apply_rules(spark, export(**tables), rule_names, DRY_RUN_SITE)
            .orderBy("row_key", "step")
            .collect()
        )
        return [
            (
                row.row_key
                if len(rule_names) == 1
                else (name_by_code[row.rule], row.row_key)
            )
            for row in changes
        ]

    return run_rules


def test_rules_are_unique_and_resolved_by_name_or_code():
    assert (
        len({rule.code for rule in ALL_RULES})
        == len({rule.name for rule in ALL_RULES})
        == 70
    )
    assert get_rules_by_name([ALL_RULES[9].name, ALL_RULES[2].code]) == [
        ALL_RULES[2],
        ALL_RULES[9],
    ]
    with pytest.raises(ValueError, match="nonsense"):
        get_rules_by_name(["nonsense"])


def test_unverified_user_purge_ignores_presence_and_skips_post_authors(hits):
    users = [
        dict(id=name, emailverified=False, updateat=days_ago(40))
        for name in ("ann", "bob")
    ]
    tables = dict(users=users, status=[dict(userid="bob", lastactivityat=NOW)])
    assert hits(
        "purge_unverified_users", posts=[dict(id="p", deleteat=NOW)], **tables
    ) == ["bob"]
    assert (
        hits("purge_unverified_users", posts=[dict(id="p", userid=None)], **tables)
        == []
    )


def test_posts_are_reassigned_again_when_placeholder_is_idle(hits):
    users = [
        dict(id="ann", roles="system_guest", updateat=0),
        dict(id=PLACEHOLDER, updateat=0),
    ]
    rule_names = ("reassign_idle_guest_posts", "reassign_idle_user_posts")
    assert hits(*rule_names, users=users, posts=[dict(id="p")]) == [
        (rule_names[0], "p"),
        (rule_names[1], "p"),
    ]
    assert hits(*rule_names, users=users[:1], posts=[dict(id="p")]) == [
        (rule_names[0], "p")
    ]


def test_purges_idle_private_channels_with_fewer_than_two_members(hits):
    channels = [
        dict(id=f"with{n}", type="P", lastpostat=0, updateat=0) for n in range(3)
    ]
    members = [
        dict(channelid=f"with{n}", userid=f"gone{m}")
        for n in range(3)
        for m in range(n)
    ]
    assert hits(
        "purge_idle_solo_channels", channels=channels, channelmembers=members
    ) == ["with0", "with1"]


@pytest.mark.parametrize(
    ("groups", "deleted"),
    [(["a", "a"], ["2"]), (["a", None], []), ([], ["1", "2", "3"])],
)
def test_orphan_detection_follows_not_in_null_semantics(hits, groups, deleted):
    members = [
        dict(rowno=n, groupid=group)
        for n, group in enumerate(["a", "b", None], start=1)
    ]
    usergroups = [dict(rowno=10 + n, id=group) for n, group in enumerate(groups)]
    assert (
        hits("orphan_group_members", groupmembers=members, usergroups=usergroups)
        == deleted
    )


@pytest.mark.parametrize(
    ("users", "deleted"), [(["ann"], ["bob"]), ([], ["None", "ann", "bob"])]
)
def test_session_with_null_user_is_deleted_only_when_users_table_is_empty(
    hits, users, deleted
):
    sessions = [dict(id=str(user), userid=user) for user in ("ann", "bob", None)]
    assert hits("orphan_sessions", sessions=sessions, users=accounts(*users)) == deleted


def test_orphan_replies_are_deleted_one_level_per_run(hits):
    posts = [
        dict(id="x", rootid="gone"),
        dict(id="y", rootid="x"),
        dict(id="self", rootid="self"),
    ]
    assert hits("orphan_replies", posts=posts) == ["x"]


def test_orphan_file_detection_ignores_whitespace_in_file_id_list(hits):
    tables = dict(
        posts=[dict(id="p", fileids='[ "a" , "b"')],
        fileinfo=[dict(id=file_id) for file_id in "abc"],
    )
    assert hits("orphan_file_records", **tables) == ["c"]


def test_markers_and_properties_have_separate_ttls(spark, export):
    posts = [
        dict(id="month", createat=days_ago(40), message="``AUTODELETE-MONTH`` x"),
        dict(
            id="bot month", createat=days_ago(40), message="``BOT-AUTODELETE-MONTH`` x"
        ),
        dict(id="day marker", createat=days_ago(1.5), message="``AUTODELETE-DAY`` x"),
        dict(
            id="day property",
            createat=days_ago(1.5),
            props='{"somecleaner_autodelete":"day"}',
        ),
        dict(
            id="null property",
            createat=days_ago(40),
            props='{"somecleaner_autodelete":null}',
        ),
        dict(
            id="pinned",
            createat=days_ago(40),
            props='{"somecleaner_autodelete":null}',
            ispinned=True,
        ),
    ]
    subsecond_site = replace(
        DRY_RUN_SITE, now=DRY_RUN_SITE.now.replace(microsecond=750_000)
    )
    expired_df = rules.marked_message_expiry(spark, export(posts=posts), subsecond_site)
    assert collect_as_dict(expired_df, "id", "deleteat") == {
        "month": NOW,
        "day property": NOW,
        "null property": NOW,
    }


def test_resets_both_last_post_timestamps_when_one_exceeds_latest_post(spark, export):
    source = export(
        channels=[dict(id="town", lastpostat=100, lastrootpostat=10)],
        posts=[
            dict(id="root", createat=40),
            dict(id="reply", rootid="root", createat=50),
        ],
    )
    assert to_multiset(
        rules.channel_counter_rebuild(spark, source, DRY_RUN_SITE)
    ) == to_multiset([("town", 2, 1, 50, 40, True, True)])


def test_member_counter_clamp_preserves_null_counts(spark, export, target):
    members = [
        dict(channelid="town", userid=f"u{read_count}", msgcount=read_count)
        for read_count in (None, 3, 9)
    ]
    source = export(channels=[dict(id="town", totalmsgcount=5)], channelmembers=members)
    rules.member_counter_clamp(spark, source, target=target)
    clamped = collect_as_dict(
        Store(spark, target).read("channelmembers"), "userid", "msgcount"
    )
    assert clamped == {"uNone": None, "u3": 3, "u9": 5}


def test_reply_closures_traverse_deep_chains_and_skip_cycles(spark, export):
    def make_chain(prefix, root_id):
        return [
            dict(id=f"{prefix}{n}", rootid=f"{prefix}{n - 1}" if n > 1 else root_id)
            for n in range(1, 301)
        ]

    cycle = [*make_chain("c", "c300"), dict(id="tail", rootid="c7")]
    source = export(
        posts=[
            dict(id="deleted", deleteat=9),
            *make_chain("o", "gone"),
            *make_chain("d", "deleted"),
            *cycle,
        ]
    )
    depths = range(1, 301)
    assert to_multiset(
        maintenance.orphan_reply_closure(spark, source, DRY_RUN_SITE)
    ) == to_multiset((f"o{n}", n, "gone") for n in depths)
    propagated_df = maintenance.reply_delete_closure(spark, source, DRY_RUN_SITE)
    assert to_multiset(propagated_df) == to_multiset(
        (f"d{n}", "deleted", n, 9) for n in depths
    )


@pytest.mark.parametrize(
    ("name", "deletes", "is_final"),
    [
        ("history_retention", True, True),
        ("deleted_post_purge", True, True),
        ("soft_deleted_row_purge", True, True),
        ("orphan_reply_closure", True, True),
        ("orphan_cascade_run", True, False),
        ("idle_author_reassignment", False, True),
        ("system_message_expiry", False, True),
        ("marked_message_expiry", False, True),
        ("thread_delete_propagation", False, False),
        ("thread_summary_rebuild", False, True),
        ("channel_counter_rebuild", False, True),
        ("member_counter_clamp", False, True),
        ("reply_delete_closure", False, True),
    ],
)
def test_published_row_counts_reconcile_with_source(
    spark, messy, target, name, deletes, is_final
):
    n_changes = job(name)(spark, messy, target=target).count()
    store = Store(spark, target)
    workspace = Workspace(spark, messy)
    tables = [
        table for table in store.tables if table not in ("changes", "rule_counts")
    ]

    def count_rows(read_table):
        return (
            count_table_rows(spark, {table: read_table(table) for table in tables})
            .agg(F.sum("n_rows"))
            .first()[0]
        )

    assert n_changes > 0
    assert count_rows(workspace.__getitem__) - count_rows(store.read) == (
        n_changes if deletes else 0
    )
    assert all(store.read(table).dtypes == workspace[table].dtypes for table in tables)
    if is_final:
        unchanged_tables = {"posts", "channels", "users", "sessions", "status"} - set(
            tables
        )
        store.commit({table: workspace[table] for table in unchanged_tables})
        assert job(name)(spark, target, DRY_RUN_SITE).isEmpty()


def test_public_channel_refresh_overwrites_table(spark, export, target):
    source = export(
        channels=[dict(id="town"), dict(id="den", type="P")],
        publicchannels=[dict(id="old")],
    )
    rules.public_channel_refresh(spark, source, target=target)
    assert column(Store(spark, target).read("publicchannels"), "id") == ["town"]


def test_policy_changes_are_always_reported_but_written_only_when_enforced(
    spark, export, target
):
    source = export(
        users=[*accounts(PLACEHOLDER), dict(id="ann", updateat=0)], posts=[dict(id="p")]
    )
    reported = to_multiset(
        rules.account_policy_run(
            spark, source, replace(EXAMPLE_SITE, enforce_policy=False), target
        )
    )
    assert get_file_mtimes(target) == {}
    assert (
        to_multiset(rules.account_policy_run(spark, source, target=target)) == reported
    )
    store = Store(spark, target)
    assert (
        column(store.read("users"), "id")
        == column(store.read("posts"), "userid")
        == [PLACEHOLDER]
    )


def test_policy_raises_if_placeholder_would_be_purged(spark, export, target):
    with pytest.raises(PlaceholderMissingError):
        rules.account_policy_run(
            spark, export(users=[dict(id=PLACEHOLDER, updateat=0)]), target=target
        )
    assert get_file_mtimes(target) == {}


@pytest.mark.parametrize(
    "name",
    ["misfiled_preference_purge", "former_guest_promotion", "consistency_repair_run"],
)
def test_logs_suspected_server_faults(spark, messy, bare, caplog, name):
    job(name)(spark, bare, DRY_RUN_SITE)
    assert "fault in the chat server" not in caplog.text
    job(name)(spark, messy, DRY_RUN_SITE)
    assert "fault in the chat server" in caplog.text


def test_post_reassignment_requires_placeholder_user(spark, export):
    settings = replace(EXAMPLE_SITE, enforce_policy=False, placeholder_user=None)
    with pytest.raises(PlaceholderMissingError):
        rules.idle_author_reassignment(spark, export(), settings)


def test_rule_lookups_survive_intermediate_materialization_of_target_table(spark, hits):
    tables = dict(
        users=[*accounts(PLACEHOLDER), dict(id="ann", updateat=0)],
        channels=[dict(id="town")],
        posts=[dict(id="inherited"), dict(id="lost", userid="gone")],
    )
    with configured(spark, NO_BROADCASTS):
        actual = hits("reassign_idle_user_posts", "orphan_posts", **tables)
    assert actual == [
        ("reassign_idle_user_posts", "inherited"),
        ("orphan_posts", "lost"),
    ]


def test_every_rule_is_listed_with_a_description(spark):
    rule_rows = rules.list_rules(spark).collect()
    assert [(row.step, row.name) for row in rule_rows] == list(
        enumerate((rule.name for rule in ALL_RULES), start=1)
    )
    assert all(row.description for row in rule_rows)
