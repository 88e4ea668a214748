"""The table maintenance job: run the phases, report on them and publish the result."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsteward.maintenance import cascade, expiry, orphans, policy, repair
from chatsteward.maintenance.phases import ALL_RULES, PHASES, STEPS, enabled
from chatsteward.maintenance.rule import Effect, Rule
from chatsteward.maintenance.run import MaintenanceRun
from chatsteward.operators.joins import fits_broadcast, union_all
from chatsteward.session import run_concurrently
from chatsteward.settings import Settings
from chatsteward.sources.schemas import KEYS, SCHEMAS, SIDE_TABLES, WORKSPACE_TABLES
from chatsteward.sources.scratch import ScratchStorage, create_literal_df
from chatsteward.sources.store import Narrow, Store, Upsert, WriteOperation
from chatsteward.sources.versions import RUNS_DIR, get_unfinished_runs
from chatsteward.sources.workspace import Workspace, partition_by_month

log = logging.getLogger(__name__)

# Rows deleted by these rules are logged in full because an operator may need to audit them.
_NOTABLE_RULES = (*policy.RULES, orphans.orphan_channels)


class PlaceholderMissingError(RuntimeError):
    """The placeholder user is missing, so all posts reassigned to it would be deleted as orphans."""


def require_placeholder(run: MaintenanceRun) -> None:
    placeholder = run.settings.placeholder_user
    if run.read("users", "id").filter(F.col("id") == F.lit(placeholder)).isEmpty():
        raise PlaceholderMissingError(
            f"the placeholder user {placeholder} is absent or would be purged"
        )


def warn_on_faults(counts_by_code: Mapping[str, int]) -> None:
    for rule in repair.FAULT_RULES:
        if n_rows := counts_by_code.get(rule.code):
            log.warning(
                "%s found %d rows, which points to a fault in the chat server",
                rule.name,
                n_rows,
            )


def _check_policy(run: MaintenanceRun) -> None:
    if run.settings.enforce_policy and not run.settings.dry_run:
        require_placeholder(run)


def _run_phase(run: MaintenanceRun, phase: str) -> None:
    run.apply(enabled(PHASES[phase], run.settings))
    if phase == "policy":
        _check_policy(run)


def run_maintenance(
    workspace: Workspace, settings: Settings, scratch: ScratchStorage
) -> MaintenanceRun:
    """Validate all table schemas, then apply every enabled rule once."""
    workspace.load(*WORKSPACE_TABLES)
    run = MaintenanceRun(
        workspace,
        settings,
        scratch,
        slim_posts=True,
        markers=settings.expire_marked_messages,
    )
    _check_policy(run.apply(enabled(ALL_RULES, settings)))
    return run


def run_to_fixed_point(run: MaintenanceRun) -> DataFrame:
    """Repeat a finished run's rules until a pass changes nothing, and return the affected row counts per pass.

    Later passes are computed together from the first pass's changes, then one full pass verifies convergence.
    If verification fails or `cascade` returns no result, the passes run sequentially instead.
    """

    def get_change_counts(counts: Mapping[Rule, int]) -> dict[Rule, int]:
        if run.settings.enforce_policy:
            # Even a dry run needs the placeholder here, or its channels would be reassigned in every pass.
            require_placeholder(run)
        return {
            rule: n_rows
            for rule, n_rows in counts.items()
            if n_rows and rule.effect is not Effect.REPLACE
        }

    rules, passes = list(run.rules), [get_change_counts(run.end_pass())]
    after_first_pass = run.marked(run.changed_tables)
    if passes[0] and (result := cascade.foresee(run)):
        run.restore(after_first_pass | result.tables)
        if get_change_counts(run.apply(rules).settle(changes_only=True).counts()):
            log.warning(
                "the rules do more in later passes than was foreseen, so those are made one by one"
            )
            run.restore(after_first_pass)
        else:
            run.restore(
                after_first_pass | result.tables | run.marked(run.replaced_tables)
            )
            passes += [*result.passes, {}]
    while passes[-1]:
        passes.append(get_change_counts(run.apply(rules).end_pass()))
    rows = [
        (n, rule.code, rule.table, counts[rule])
        for n, counts in enumerate(passes, start=1)
        for rule in counts
    ]
    return create_literal_df(
        run.spark, rows, "pass_no int, rule string, table_name string, n_rows bigint"
    )


def _build_log_tables(runs: Mapping[bool, MaintenanceRun]) -> dict[str, DataFrame]:
    """Build `rule_counts`, `removed_users` and `removed_channels` from `runs`, keyed by whether each is applied."""

    def get_audited_deletions(table: str) -> DataFrame:
        is_audited = F.col("rule").isin(
            [rule.code for rule in _NOTABLE_RULES if rule.effect is Effect.DELETE]
        )
        return union_all(
            run.changes(table)
            .filter(is_audited)
            .selectExpr("rule", *SCHEMAS[table].names, f"{applied} AS applied")
            for applied, run in runs.items()
        )

    counts = sorted(
        (STEPS[rule], rule.code, rule.table, n_rows, applied)
        for applied, run in runs.items()
        for rule, n_rows in run.counts().items()
    )
    schema = "step int, rule string, table_name string, n_rows bigint, applied boolean"
    return {
        "rule_counts": create_literal_df(runs[True].spark, counts, schema).coalesce(1),
        "removed_users": get_audited_deletions("users"),
        "removed_channels": get_audited_deletions("channels"),
    }


def write_snapshot(
    run: MaintenanceRun,
    target: Store,
    hit_tables: Collection[str],
    logs: Mapping[str, DataFrame],
    **notes: object,
) -> None:
    """Publish all workspace tables and the run's `logs` as one version of `target`.

    If `target` is also the source, unchanged tables and unchanged monthly partitions of posts are reused from the
    previous version instead of copied.
    """

    def plan_write(table: str) -> WriteOperation:
        if table == "posts":
            months = (
                run.touched_months()
                if table in current_tables and target.can_replace_months(table)
                else None
            )
            return partition_by_month(run.table(table, months), months)
        df = run.table(table)
        return (
            Narrow(df)
            if table in SIDE_TABLES and set(df.columns) <= set(SCHEMAS[table].names)
            else df
        )

    current_tables = {
        table
        for table in WORKSPACE_TABLES
        if run.workspace.is_current_in(target, table)
    }
    tables = [
        table
        for table in WORKSPACE_TABLES
        if table not in current_tables - {*hit_tables, *run.replaced_tables}
    ]
    _publish(
        target,
        dict(zip(tables, run_concurrently(run.spark, plan_write, tables), strict=True))
        | dict(logs),
        **notes,
    )


def write_changes(
    run: MaintenanceRun,
    target: Store,
    hit_tables: Collection[str],
    logs: Mapping[str, DataFrame],
    **notes: object,
) -> None:
    """Publish a run incrementally on the version of `target` it read, storing only updated rows and deleted keys.

    Tables without a key are matched on all schema columns. Rules read no other columns, so duplicate rows are always
    treated identically.
    """

    def plan_write(table: str) -> WriteOperation:
        if table in run.replaced_tables:
            return run.table(table)
        if not run.workspace.is_current_in(target, table):
            raise ValueError(
                f"the run did not read table {table} as it is published in {target.path}"
            )
        updated_df = run.updated(table)
        key_columns = KEYS.get(table) or [
            name for name in SCHEMAS[table].names if name in updated_df.columns
        ]
        return Upsert(updated_df, key_columns, run.removed(table), folds=False)

    tables = [
        table
        for table in WORKSPACE_TABLES
        if table in hit_tables or table in run.replaced_tables
    ]
    _publish(
        target,
        dict(zip(tables, run_concurrently(run.spark, plan_write, tables), strict=True))
        | dict(logs),
        **notes,
    )


def _publish(
    target: Store, writes: Mapping[str, WriteOperation], **notes: object
) -> None:
    target.commit(writes, **notes)
    n_bytes = sum(run_concurrently(target.spark, target.n_bytes, WORKSPACE_TABLES))
    log.info("published %s, version %d: %d bytes", target.path, target.version, n_bytes)


def finalize_run(
    run: MaintenanceRun, target: Store | None, as_changes: bool = False, **notes: object
) -> DataFrame:
    """Publish a run and its log tables to `target`, if given, and return the affected row count per rule.

    Policy that is not enforced is still evaluated against the input tables and reported with `applied` set to false.
    """
    runs = {True: run.settle(changes_only=as_changes or not target)}
    if not run.settings.enforce_policy:
        runs[False] = (
            MaintenanceRun(run.workspace, run.settings, run.scratch)
            .apply(policy.RULES)
            .settle()
        )
    logs = _build_log_tables(runs)
    if target:
        affected_tables = {
            rule.table for rule, n_rows in run.counts().items() if n_rows
        }
        (write_changes if as_changes else write_snapshot)(
            run, target, affected_tables, logs, **notes
        )

    if not run.settings.enforce_policy:
        log.warning(
            "account policy is not enforced: its changes were counted and rolled back"
        )
    if skipped := [rule.name for rule in expiry.RULES if rule not in run.rules]:
        log.warning("message expiry skipped: %s", ", ".join(skipped))
    warn_on_faults({rule.code: n_rows for rule, n_rows in run.counts().items()})
    return logs["rule_counts"]


def _checkpoint_phase(
    run: MaintenanceRun, checkpoint: Store, phase: str, tables: set[str]
) -> None:
    """Checkpoint the `tables` of a completed phase and continue the run from that state.

    Nearly every phase changes some posts, so one early version of `checkpoint` stores a full snapshot of posts and
    later versions store only the edits.
    """
    snapshot_tables = sorted(tables - {"posts"})
    edits = {"posts": run.post_edits()} if "posts" in tables else {}
    checkpoint.commit(
        edits | run.marked(snapshot_tables), phases=[*checkpoint.notes["phases"], phase]
    )
    run.restore({table: checkpoint.read(table) for table in snapshot_tables})
    if edits and fits_broadcast(saved_edits := checkpoint.read("posts")):
        run.replay(saved_edits)


def start_or_resume(
    spark: SparkSession,
    source: str,
    target: str,
    settings: Settings,
    name: str | None = None,
    stop_after: str | None = None,
) -> None:
    """Start a checkpointed maintenance run, or resume the one with the same `name`.

    Each completed phase is checkpointed under `target`, along with the original source and settings, which override
    those passed on resume. `stop_after` names a phase after which to pause. Starting a run that is already
    published is a no-op. Without a name, the latest unfinished run is resumed; if there is none, a new run is
    named after its date.
    """
    if stop_after is not None and stop_after not in PHASES:
        raise ValueError(f"stop_after must be one of {', '.join(PHASES)}")
    if settings.dry_run:
        raise ValueError("a dry run writes nothing, so it cannot be resumed")
    output = Store(spark, target)
    finished_runs = output.notes.get("finished_runs", [])
    unfinished_runs = list(get_unfinished_runs(output))
    name = name or (
        unfinished_runs[-1] if unfinished_runs else settings.today.isoformat()
    )
    if name in finished_runs:
        log.warning(
            "the run named %r is already published; give a new run another name", name
        )
        return
    checkpoint = Store(spark, f"{output.path}/{RUNS_DIR}/{name}")
    workspace = Workspace(
        spark,
        checkpoint.notes.get("source", source),
        checkpoint.notes.get("source_version"),
    )
    workspace.load(*WORKSPACE_TABLES)
    if name not in unfinished_runs:
        Store(spark, f"{output.path}/{RUNS_DIR}").commit(
            {}, started=[*unfinished_runs, name]
        )
    if not checkpoint.version:
        checkpoint.commit(
            {},
            source=source,
            source_version=workspace.version,
            settings=settings.to_dict(),
            phases=[],
        )
    settings = Settings.from_dict(checkpoint.notes["settings"])

    with ScratchStorage(spark) as scratch:
        run = MaintenanceRun(
            workspace,
            settings,
            scratch,
            slim_posts=True,
            markers=settings.expire_marked_messages,
        )
        finished_rules = [
            rule
            for phase in checkpoint.notes["phases"]
            for rule in enabled(PHASES[phase], settings)
        ]
        if "whole_posts_version" not in checkpoint.notes:
            baseline_writes = (
                {} if "posts" in checkpoint else {"posts": run.untouched_posts()}
            )
            checkpoint.commit(
                baseline_writes, whole_posts_version=checkpoint.version + 1
            )
        baseline = Store(
            spark, checkpoint.path, checkpoint.notes["whole_posts_version"]
        )
        saved_tables = {
            table: (baseline if table == "posts" else checkpoint).read(table)
            for table in checkpoint.tables
        }
        run.restore(saved_tables, finished_rules)
        if checkpoint.folders("posts") != baseline.folders("posts"):
            run.replay(checkpoint.read("posts"))
        for phase, rules in PHASES.items():
            if phase not in checkpoint.notes["phases"]:
                _run_phase(run, phase)
                _checkpoint_phase(
                    run,
                    checkpoint,
                    phase,
                    {rule.table for rule in enabled(rules, settings)},
                )
            if phase == stop_after:
                return
        finalize_run(run, output, finished_runs=[*finished_runs, name])
