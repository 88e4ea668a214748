"""Test the outputs, input validation and failure recovery of the workspace-wide maintenance jobs."""

import os
from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chatsteward.definitions import load_sql_definition
from chatsteward.maintenance import job
from chatsteward.maintenance.phases import ALL_RULES, get_rules_by_name
from chatsteward.maintenance.run import MaintenanceRun
from chatsteward.plans import maintenance, rules
from chatsteward.plans.files import IncompleteListingError
from chatsteward.settings import EXAMPLE_SITE
from chatsteward.sources.scratch import ScratchStorage, create_literal_df
from chatsteward.sources.store import ReplaceDates, Store
from chatsteward.sources.workspace import (
    IncompleteSnapshotError,
    Workspace,
    open_snapshot,
)
from tests.support import (
    HOUSE_BOT,
    NO_BROADCASTS,
    NOW,
    PLACEHOLDER,
    accounts,
    days_ago,
    assert_matches_sql,
    to_multiset,
    column,
    configured,
    counted_jobs,
    get_file_mtimes,
    collect_as_dict,
)

NEXT_DAY_SITE = replace(EXAMPLE_SITE, now=EXAMPLE_SITE.now + timedelta(days=1))
TABLES = dict(
    teams=[dict(id="team")],
    channels=[dict(id="town")],
    users=[*accounts(PLACEHOLDER, "ann"), dict(id="idle", updateat=0)],
    posts=[
        dict(id="inherited", userid="idle", message="kept word for word"),
        dict(id="notice", type="system_join_team"),
        dict(id="reply", rootid="gone", fileids='["upload"]'),
        dict(id="reply to reply", rootid="reply"),
    ],
    fileinfo=[dict(id="upload", path="2024/upload")],
    storefiles=[
        dict(path="2024", is_dir=True),
        *[
            dict(path=path, size=10)
            for path in (
                "2024/upload",
                "users/idle/profile.png",
                "users/ann/profile.png",
            )
        ],
    ],
)


def test_dry_run_writes_nothing_and_logs_skipped_rules(spark, export, target, caplog):
    settings = replace(
        EXAMPLE_SITE, dry_run=True, enforce_policy=False, expire_marked_messages=False
    )
    counts_after = collect_as_dict(
        maintenance.nightly_maintenance_run(spark, export(**TABLES), settings, target),
        "item",
        "n_after",
    )
    assert (
        counts_after["users"],
        counts_after["posts"],
        counts_after["store_files"],
    ) == (3, 3, 2)
    assert get_file_mtimes(target) == {}
    assert "rolled back" in caplog.text and "expire_day_markers" in caplog.text
    assert "expire_system_messages" not in caplog.text


def test_file_cleanup_follows_table_publish_in_same_run(spark, export, target):
    maintenance.nightly_maintenance_run(spark, export(**TABLES), target=target)
    first_version = Store(spark, target, version=1)
    store = Store(spark, target)
    assert "posts" in first_version and "removal_manifest" not in first_version
    assert first_version.read("rule_counts").count() == 70
    manifest = [row.path for row in store.read("removal_manifest").collect()]
    assert manifest == ["users/idle/profile.png", "2024/upload", "2024"]
    assert collect_as_dict(store.read("storage_footprint"), "folder", "bytes") == {
        "users": 10,
        "": 10,
    }


def test_incomplete_listing_aborts_file_cleanup_but_tables_are_published(
    spark, export, target
):
    source = export(
        **TABLES | dict(storefiles=[dict(path="a"), dict(path="b"), dict(path="b")])
    )
    with pytest.raises(IncompleteListingError):
        maintenance.nightly_maintenance_run(spark, source, target=target)
    store = Store(spark, target)
    assert "posts" in store and "removal_manifest" not in store


def test_missing_placeholder_user_prevents_publish(spark, export, target):
    with pytest.raises(job.PlaceholderMissingError):
        maintenance.table_maintenance_run(
            spark, export(**TABLES | dict(users=accounts("ann"))), target=target
        )
    assert get_file_mtimes(target) == {}


def test_consecutive_runs_preserve_extra_snapshot_columns(spark, export, target):
    source = export(**TABLES)
    for table in ("posts", "users"):
        arrow_table = pq.read_table(f"{source}/{table}.parquet")
        extra_column = pa.array(range(len(arrow_table)))
        for name in ("edit count", "rule", "a.b"):
            arrow_table = arrow_table.append_column(name, extra_column)
        pq.write_table(arrow_table, f"{source}/{table}.parquet")
    maintenance.table_maintenance_run(spark, source, target=target)
    maintenance.table_maintenance_run(spark, target, NEXT_DAY_SITE, target)
    snapshot = open_snapshot(spark, target)
    assert snapshot.version == 2
    assert to_multiset(
        snapshot["posts"].select(
            "id", "userid", "message", "edit count", "rule", "`a.b`"
        )
    ) == to_multiset(
        [
            ("inherited", PLACEHOLDER, "kept word for word", 0, 0, 0),
            ("notice", "ann", "hello", 1, 1, 1),
        ]
    )
    assert collect_as_dict(snapshot["users"], "id", "rule") == {
        PLACEHOLDER: 0,
        "ann": 1,
    }


def test_rerun_overwrites_change_log_for_its_run_date_only(spark, export, target):
    today = EXAMPLE_SITE.today
    tomorrow = NEXT_DAY_SITE.today
    existing_df = create_literal_df(
        spark, [(today, "stale"), (tomorrow, "kept")], "run_date date, row_key string"
    )
    Store(spark, target).commit(
        {"change_log": ReplaceDates(existing_df, "run_date", today, tomorrow)}
    )
    logged_keys = column(
        maintenance.maintenance_change_log(spark, export(**TABLES), target=target),
        "row_key",
    )
    assert "inherited" in logged_keys and "stale" not in logged_keys
    stored_df = Store(spark, target).read("change_log").select("run_date", "row_key")
    assert to_multiset(stored_df) == to_multiset(
        [(tomorrow, "kept"), *[(today, key) for key in logged_keys]]
    )


def test_run_resumes_after_stops_and_crashes_without_reapplying_rules(
    spark, export, target, monkeypatch
):
    source = export(**TABLES)
    applied_rules = []
    original_apply = MaintenanceRun.apply
    monkeypatch.setattr(
        MaintenanceRun,
        "apply",
        lambda run, rules: applied_rules.extend(rules) or original_apply(run, rules),
    )

    job.start_or_resume(spark, source, target, EXAMPLE_SITE, stop_after="policy")
    job.start_or_resume(spark, source, target, NEXT_DAY_SITE, stop_after="orphans")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(job, "write_snapshot", lambda *args, **kwargs: 1 / 0)
        job.start_or_resume(spark, source, target, NEXT_DAY_SITE)
    with pytest.raises(IncompleteSnapshotError):
        open_snapshot(spark, target)

    counts_df = maintenance.resumable_maintenance(spark, source, target, NEXT_DAY_SITE)
    assert applied_rules == list(ALL_RULES)
    posts_df = open_snapshot(spark, target)["posts"]
    assert collect_as_dict(posts_df, "id", "deleteat") == {
        "inherited": 0,
        "notice": NOW,
        "reply to reply": 0,
    }

    mtimes_before_rerun = get_file_mtimes(target)
    job.start_or_resume(spark, source, target, EXAMPLE_SITE)
    assert get_file_mtimes(target) == mtimes_before_rerun
    assert_matches_sql(counts_df, source, load_sql_definition("table_maintenance_run"))

    next_day_counts_df = maintenance.resumable_maintenance(
        spark, target, target, NEXT_DAY_SITE
    )
    assert collect_as_dict(
        next_day_counts_df.filter("n_rows > 0 AND table_name = 'posts'"),
        "rule",
        "n_rows",
    ) == {"O5": 1}


def test_channel_reassigned_to_placeholder_in_later_pass_is_purged(spark, export):
    source = export(
        teams=[dict(id=EXAMPLE_SITE.managed_team)],
        users=[
            *accounts(PLACEHOLDER),
            dict(id=HOUSE_BOT, emailverified=False, updateat=days_ago(40)),
        ],
        channels=[
            dict(
                id="made by the bot",
                teamid=EXAMPLE_SITE.managed_team,
                creatorid=HOUSE_BOT,
            )
        ],
        posts=[dict(id="recent", userid=HOUSE_BOT, channelid="gone")],
    )
    with ScratchStorage(spark) as scratch:
        run = MaintenanceRun(Workspace(spark, source), EXAMPLE_SITE, scratch)
        passes_df = job.run_to_fixed_point(
            run.apply(get_rules_by_name(["P1", "P6", "P8", "O4"]))
        )
    assert to_multiset(passes_df.select("pass_no", "rule")) == to_multiset(
        [(1, "O4"), (2, "P1"), (2, "P6"), (2, "P8")]
    )


def test_changed_posts_include_message_under_every_execution_strategy(spark, export):
    source = export(**TABLES)
    for spark_conf, slim_posts in (({}, False), ({}, True), (NO_BROADCASTS, True)):
        with configured(spark, spark_conf), ScratchStorage(spark) as scratch:
            run = MaintenanceRun(
                Workspace(spark, source), EXAMPLE_SITE, scratch, slim_posts
            )
            run.apply(get_rules_by_name(["P4", "O5"])).settle()
            for df in (
                run.changes("posts"),
                run.touched("posts"),
                run.all_changes("id", "message"),
            ):
                assert collect_as_dict(df, "id", "message") == {
                    "inherited": "kept word for word",
                    "reply": "hello",
                }


def test_run_scans_source_posts_twice_and_triggers_under_100_spark_jobs(
    spark, small, tmp_path, target
):
    def get_physical_plans():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [
            executions.apply(n).physicalPlanDescription()
            for n in range(executions.size())[-150:]
        ]

    source = str(tmp_path / "export")
    os.symlink(small, source)
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        with counted_jobs(spark) as jobs:
            maintenance.table_maintenance_run(spark, source, target=target)
        assert (
            sum(f"{source}/posts.parquet" in plan for plan in get_physical_plans()) == 2
            and 0 < len(jobs) < 100
        )
        rules.marked_message_expiry(spark, source)
        assert (
            sum(f"{source}/posts.parquet" in plan for plan in get_physical_plans()) == 3
        )


def test_each_removed_post_is_traced_to_its_root_cause(spark, export):
    cases = {
        "purged": (dict(deleteat=1), ("D1", False, "posts", "purged", "D1")),
        "in the archive": (
            dict(channelid="old", userid="gone"),
            ("O4", True, "channels", "old", "D3"),
        ),
        "nowhere": (
            dict(channelid="gone", deleteat=NOW),
            ("O4", False, "channels", "gone", "absent"),
        ),
        "unverified": (
            dict(userid="spam", createat=0),
            ("O4", True, "users", "spam", "P1"),
        ),
        "by nobody": (
            dict(userid="gone", channelid=None, deleteat=None),
            ("O4", True, "users", "gone", "absent"),
        ),
        "re: archive": (
            dict(rootid="in the archive"),
            ("O5", True, "channels", "old", "D3"),
        ),
        "re: purged": (dict(rootid="purged"), ("O5", True, "posts", "purged", "D1")),
        "re: nothing": (dict(rootid="gone"), ("O5", True, "posts", "gone", "absent")),
        "re: re: nothing": (dict(rootid="re: nothing"), None),
        "inherited": (dict(userid="idle"), None),
    }
    source = export(
        teams=TABLES["teams"],
        channels=[dict(id="town"), dict(id="old", deleteat=1)],
        users=[
            *TABLES["users"],
            dict(id="spam", emailverified=False, updateat=days_ago(40)),
        ],
        posts=[dict(id=post_id, **values) for post_id, (values, _) in cases.items()],
    )
    causes_df = maintenance.post_loss_causes(spark, source)
    assert causes_df.columns == [
        "id",
        "rule",
        "was_live",
        "cause_table",
        "cause_id",
        "cause_rule",
    ]
    assert to_multiset(causes_df) == to_multiset(
        (post_id, *expected) for post_id, (_, expected) in cases.items() if expected
    )


def test_removed_account_traces_finds_all_remaining_whole_id_matches(spark, export):
    source = export(
        teams=TABLES["teams"],
        users=[*TABLES["users"], dict(id="a-b", updateat=0)],
        channels=[
            dict(id="town", header="ask idle!", purpose="Idle, idle2, gone"),
            dict(id="dm", name="ann__idle"),
        ],
        posts=[
            dict(id="soft", message="idle and idle", props='{"by":"idle', deleteat=NOW),
            dict(id="purged", message="idle", deleteat=1),
            dict(
                id="inherited",
                userid="idle",
                message="a-b",
                props='{"disable_group_highlight":"idle"}',
            ),
        ],
        reactions=[dict(postid="soft", emojiname="éidle")] * 2,
        drafts=[dict(message="to a-b and idle")],
        storefiles=[*TABLES["storefiles"], dict(path="plugins/idle.json")],
    )
    mtimes_before = get_file_mtimes(source)
    traces_df = maintenance.removed_account_traces(spark, source)
    locations = [
        *[(table, "header", "town") for table in ("channels", "publicchannels")],
        *[(table, "name", "dm") for table in ("channels", "publicchannels")],
        ("posts", "message", "soft"),
        ("posts", "props", "soft"),
        ("reactions", "emojiname", "soft/ann/éidle"),
        ("drafts", "message", "1"),
        ("storefiles", "path", "plugins/idle.json"),
    ]
    assert to_multiset(traces_df) == to_multiset(
        [
            ("a-b", "P5", "posts", "message", "inherited"),
            *[("idle", "P5", *location) for location in locations],
        ]
    )
    assert get_file_mtimes(source) == mtimes_before
