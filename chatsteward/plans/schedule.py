"""Catch-up runs: execute every job scheduled in a time range in order, each against the latest nightly snapshot."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, replace
from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsteward.functions.clock import to_epoch_ms
from chatsteward.plans.badges import weekly_badges_run
from chatsteward.plans.maintenance import nightly_maintenance_run
from chatsteward.plans.statistics import daily_stats_run, weekly_stats_run
from chatsteward.settings import EXAMPLE_SITE, Settings
from chatsteward.sources.scratch import create_literal_df, resolve_output_dir
from chatsteward.sources.store import Append, Store, WriteOperation
from chatsteward.sources.workspace import Workspace, import_export

log = logging.getLogger(__name__)

_RESULTS_SCHEMA = "run_at bigint, job string, item string, value string"


@dataclass(frozen=True)
class _Slot:
    """A job, its schedule (UTC; Monday is 0), and the item and value SQL expressions summarizing each result row."""

    job: Callable[..., DataFrame]
    weekdays: Collection[int]
    at: time
    item: str
    value: str


_SCHEDULE = (
    _Slot(weekly_stats_run, [0], time(0, 0), "concat(report, '/', line_no)", "line"),
    _Slot(
        daily_stats_run, range(1, 7), time(0, 0), "concat(report, '/', line_no)", "line"
    ),
    _Slot(
        weekly_badges_run, [0], time(11, 59), "concat(position, '/', userid)", "score"
    ),
    _Slot(nightly_maintenance_run, range(7), time(23, 55), "item", "n_after"),
)


def _iter_due_jobs(start: datetime, end: datetime) -> Iterator[tuple[datetime, _Slot]]:
    day = start.astimezone(UTC).date()
    while day <= end.astimezone(UTC).date():
        for entry in _SCHEDULE:
            if (
                day.weekday() in entry.weekdays
                and start <= (run_at := datetime.combine(day, entry.at, UTC)) <= end
            ):
                yield run_at, entry
        day += timedelta(days=1)


def scheduled_jobs_run(
    spark: SparkSession,
    source: str,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
    listing: str | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Run the statistics, badge and nightly jobs due between `settings.now` and `until` (default: two days later).

    Each job runs as of its scheduled time, and reads the tables and file `listing` as of the latest nightly run.
    Under the target directory, nightly runs publish to `workspace` and other jobs to `reports`. Progress is
    checkpointed in `journal`, so rerunning the same or a longer range resumes after the last completed job.
    Returns the result rows of every job.
    """
    if settings.dry_run:
        raise ValueError(
            "each job works on what the one before it published, so there is no dry run"
        )
    target = resolve_output_dir(spark, target).rstrip("/")
    until = until or settings.now + timedelta(days=2)
    journal = Store(spark, f"{target}/journal")
    workspace_path = f"{target}/workspace"
    if not journal.version:
        _initialize_inputs(
            journal,
            Workspace(spark, source),
            Workspace(spark, listing or source),
            workspace_path,
        )

    for run_at, entry in _iter_due_jobs(settings.now, until):
        if to_epoch_ms(run_at) <= journal.notes.get("done_until", -1):
            continue
        log.info("running %s as of %s", entry.job.__name__, run_at)
        # The journal pins the input version, so retrying a nightly run that crashed after publishing is idempotent.
        snapshot_ref = journal.notes["tables"]
        job_settings = replace(settings, now=run_at)
        writes: dict[str, WriteOperation] = {}
        if entry.job is nightly_maintenance_run:
            output_df = entry.job(
                spark,
                Workspace(spark, *snapshot_ref),
                job_settings,
                workspace_path,
                listing=journal.path,
            )
            workspace_store = Store(spark, workspace_path)
            removed_df = workspace_store.read("removal_manifest")
            writes["storefiles"] = journal.read("storefiles").join(
                removed_df, ["path", "is_dir"], "left_anti"
            )
            snapshot_ref = [workspace_store.path, workspace_store.version]
        else:
            output_df = entry.job(
                spark,
                Workspace(spark, *snapshot_ref),
                job_settings,
                f"{target}/reports",
            )
        writes["results"] = Append(
            output_df.selectExpr(
                f"{to_epoch_ms(run_at)}L AS run_at",
                f"'{entry.job.__name__}' AS job",
                f"{entry.item} AS item",
                f"string({entry.value}) AS value",
            )
        )
        journal.commit(writes, done_until=to_epoch_ms(run_at), tables=snapshot_ref)
    results = (
        journal.read("results")
        if "results" in journal
        else create_literal_df(spark, [], _RESULTS_SCHEMA)
    )
    return results.filter(
        F.col("run_at").between(to_epoch_ms(settings.now), to_epoch_ms(until))
    )


def _initialize_inputs(
    journal: Store, source: Workspace, listing: Workspace, workspace_path: str
) -> None:
    """Pin the file listing and table snapshot that the first job reads. A raw export is imported first."""
    staged_listing = journal.stage("storefiles", listing["storefiles"])
    snapshot = source
    if source.has_exported_tables:
        snapshot = Store(journal.spark, workspace_path)
        import_export(source, snapshot)
    journal.commit(
        {"storefiles": staged_listing}, tables=[snapshot.path, snapshot.version]
    )
