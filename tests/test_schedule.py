"""Tests for scheduled jobs that run in sequence on the same store, and the output they publish."""

import pytest

from chatsteward.maintenance.job import start_or_resume
from chatsteward.plans.schedule import scheduled_jobs_run
from chatsteward.sources.schemas import OPTIONAL_COLUMNS, WORKSPACE_TABLES
from chatsteward.sources.store import Store
from chatsteward.sources.workspace import Workspace
from tests.support import NOW, to_multiset, column, get_file_mtimes, write_export
from tests.test_maintenance_jobs import TABLES

MINUTE_MS = 60_000


@pytest.fixture(scope="module")
def period(spark, tmp_path_factory):
    """Run two days of jobs on a snapshot without optional columns, crashing once after the first nightly publish."""
    base_dir = tmp_path_factory.mktemp("period")
    listing = [
        *TABLES["storefiles"],
        dict(path="brand/logo"),
        dict(path="plugins/poll"),
    ]
    export = write_export(base_dir / "export", **TABLES | dict(storefiles=listing))
    snapshot = str(base_dir / "lean")
    target = str(base_dir / "target")
    tables = Workspace(spark, export)
    pruned_tables = {
        name: tables[name].drop(*OPTIONAL_COLUMNS.get(name, ()))
        for name in WORKSPACE_TABLES
    }
    Store(spark, snapshot).commit(pruned_tables)

    def run_schedule():
        return scheduled_jobs_run(spark, snapshot, target=target, listing=export)

    def failing_commit(store, writes, original_commit=Store.commit, **notes):
        if {"results", "storefiles"} <= writes.keys():
            raise ConnectionError("crash")
        original_commit(store, writes, **notes)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Store, "commit", failing_commit)
        run_schedule()
    return run_schedule, run_schedule().collect(), target


def test_jobs_run_on_schedule_against_latest_nightly_snapshot(period):
    _, rows, _ = period
    assert sorted({((row.run_at - NOW) // MINUTE_MS, row.job) for row in rows}) == [
        (0, "weekly_stats_run"),
        (719, "weekly_badges_run"),
        (1435, "nightly_maintenance_run"),
        (1440, "daily_stats_run"),
        (2875, "nightly_maintenance_run"),
        (2880, "daily_stats_run"),
    ]

    def get_values(item):
        return [
            row.value
            for row in sorted(rows, key=lambda row: row.run_at)
            if row.item == item
        ]

    assert (get_values("posts"), get_values("store_files"), get_values("18/idle")) == (
        ["3", "2"],
        ["3", "3"],
        [None],
    )
    assert [line.split("|")[2:4] for line in get_values("user_activity/2")] == [
        ["2", "2"],
        ["0", "2"],
        ["0", "2"],
    ]


def test_each_job_publishes_output_exactly_once(spark, period):
    run_schedule, rows, target = period
    report_store = Store(spark, f"{target}/reports")
    workspace_store = Store(spark, f"{target}/workspace")
    assert report_store.read("outbox").count() == 8 and {
        "badges",
        "club_actions",
    } <= set(report_store.tables)
    first_night_store = Store(spark, workspace_store.path, workspace_store.version - 2)
    assert column(first_night_store.read("removal_manifest"), "path") == [
        "2024",
        "2024/upload",
        "users/idle/profile.png",
    ]
    assert (
        workspace_store.read("removal_manifest").isEmpty()
        and "id" not in workspace_store.read("drafts").columns
    )
    assert workspace_store.folders("teams") == first_night_store.folders("teams")

    mtimes_before = get_file_mtimes(target)
    assert (
        to_multiset(run_schedule()) == to_multiset(rows)
        and get_file_mtimes(target) == mtimes_before
    )
