"""Workspace-wide maintenance jobs. They commit new versions to a store and never modify data in place."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsteward.maintenance import causes, job
from chatsteward.maintenance.phases import enabled
from chatsteward.maintenance.run import MaintenanceRun
from chatsteward.operators import chains, files, traces
from chatsteward.operators.joins import union_all
from chatsteward.plans.files import FILE_REFERENCE_TABLES, CleanupPlan, plan_cleanup
from chatsteward.settings import EXAMPLE_SITE, Settings
from chatsteward.sources.schemas import WORKSPACE_TABLES, row_key_sql
from chatsteward.sources.scratch import ScratchStorage, resolve_output_dir, saved
from chatsteward.sources.store import ReplaceDates, Store
from chatsteward.sources.versions import summarize_version_changes
from chatsteward.sources.workspace import (
    Source,
    Workspace,
    import_export,
    open_snapshot,
    open_workspace,
    count_table_rows,
    scan_tables,
)


def _open_output_store(
    spark: SparkSession, settings: Settings, target: str | None
) -> Store | None:
    """Open the output store, or return None on a dry run. Call this first so that concurrent commits are detected."""
    return None if settings.dry_run else Store(spark, resolve_output_dir(spark, target))


def table_maintenance_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Apply the enabled phases once and, unless it is a dry run, publish a new snapshot.

    Returns the number of rows affected by each rule.
    """
    store = _open_output_store(spark, settings, target)
    with ScratchStorage(spark) as scratch:
        return job.finalize_run(
            job.run_maintenance(open_workspace(spark, source), settings, scratch), store
        )


def table_maintenance_dry_run(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """Preview maintenance with the safest settings: report-only policy, no message expiry and no publishing."""
    preview_settings = replace(
        settings,
        dry_run=True,
        enforce_policy=False,
        expire_system_messages=False,
        expire_marked_messages=False,
    )
    return table_maintenance_run(spark, source, preview_settings)


def nightly_maintenance_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
    listing: Source | None = None,
) -> DataFrame:
    """Run table maintenance, then plan the file store cleanup against the maintained tables.

    Returns the size of each table and of the file store, before and after. The listing is materialized before any
    table is read, so a new upload can't be mistaken for an orphan. The removal manifest is published after the
    tables, so no file is deleted while a published row still references it. `listing` is the directory containing
    the `storefiles` table, if that table is not in `source`.
    """
    store = _open_output_store(spark, settings, target)
    workspace = open_workspace(spark, source)
    with ScratchStorage(spark) as scratch:
        inventory = _materialize_listing(listing or workspace, scratch)
        run = job.run_maintenance(workspace, settings, scratch)
        job.finalize_run(run.settle(), store)
        maintained_tables = {
            table: store.read(table) if store else run.table(table)
            for table in WORKSPACE_TABLES
        }

        referenced_paths = files.get_referenced_files(
            *[maintained_tables[table] for table in FILE_REFERENCE_TABLES]
        )
        cleanup_plan = plan_cleanup(inventory, referenced_paths, settings, scratch)
        if store:
            cleanup_plan.publish(store)

        counts_before = count_table_rows(
            spark, {table: workspace[table] for table in WORKSPACE_TABLES}
        )
        table_counts = counts_before.toDF("item", "n_before").join(
            count_table_rows(spark, maintained_tables).toDF("item", "n_after"), "item"
        )
        return saved(
            table_counts.unionByName(_summarize_store_sizes(inventory, cleanup_plan))
        )


def _materialize_listing(source: Source, scratch: ScratchStorage) -> DataFrame:
    (inventory,) = scan_tables(scratch.spark, source, "storefiles")
    return scratch.save(inventory.select("path", "is_dir", "size").distinct())


def _summarize_store_sizes(
    inventory: DataFrame, cleanup_plan: CleanupPlan
) -> DataFrame:
    measures = {
        "store_files": F.when(~F.col("is_dir"), 1),
        "store_directories": F.when(F.col("is_dir"), 1),
        "store_bytes": F.when(~F.col("is_dir"), F.col("size")),
    }
    signed_entries = union_all(
        [
            inventory.withColumn("sign", F.lit(1)),
            cleanup_plan.manifest.withColumn("sign", F.lit(-1)),
        ]
    )
    summary_structs = [
        F.struct(
            F.lit(item).alias("item"),
            F.coalesce(F.sum(F.when(F.col("sign") > 0, amount)), F.lit(0)).alias(
                "n_before"
            ),
            F.coalesce(F.sum(F.col("sign") * amount), F.lit(0)).alias("n_after"),
        )
        for item, amount in measures.items()
    ]
    return signed_entries.agg(F.array(*summary_structs).alias("items")).select(
        F.inline("items")
    )


def maintain_by_changes(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """Run maintenance on the latest snapshot version and commit only the changes as a new version.

    The delta contains the updated rows, the keys of deleted rows and the new search copy of the public channels. It is
    merged on read with the base data, which is unchanged until `compact_tables` runs. Returns the new version's total,
    deleted, inserted, updated and written row counts per table.
    """
    if settings.dry_run:
        raise ValueError(
            "this job reports on the version that it publishes; preview with table_maintenance_run"
        )
    snapshot = open_snapshot(spark, source)
    store = Store(spark, source, snapshot.version)
    with ScratchStorage(spark) as scratch:
        run = job.run_maintenance(snapshot, settings, scratch)
        job.finalize_run(run, store, as_changes=True)
        counts_before = run.known_input_sizes()
    return summarize_version_changes(
        store, WORKSPACE_TABLES, run.replaced_tables, counts_before
    )


def maintenance_delta_publish(
    spark: SparkSession,
    source: str,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
    nights: int = 2,
) -> DataFrame:
    """Import an export, then run `maintain_by_changes` on it for consecutive nights starting at `settings.now`."""
    if settings.dry_run or nights < 1:
        raise ValueError(
            "each night works on what the one before it published, so at least one has to publish"
        )
    store = Store(spark, resolve_output_dir(spark, target))
    import_export(Workspace(spark, source), store)
    nightly_settings = (
        replace(settings, now=settings.now + timedelta(days=day_offset))
        for day_offset in range(nights)
    )
    return union_all(
        maintain_by_changes(spark, store.path, run_settings)
        for run_settings in nightly_settings
    )


def removed_account_traces(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    listing: Source | None = None,
) -> DataFrame:
    """Find the account ID references that would remain after the nightly job removes those accounts.

    Searches all text columns of the maintained tables and the paths remaining after file cleanup. An ID matches
    the entire value or a complete ASCII alphanumeric token within it. Nothing is published.
    """
    workspace = open_workspace(spark, source)
    with ScratchStorage(spark) as scratch:
        inventory = _materialize_listing(listing or workspace, scratch)
        run = job.run_maintenance(
            workspace, replace(settings, dry_run=True), scratch
        ).settle()
        maintained_tables = {table: run.table(table) for table in WORKSPACE_TABLES}
        referenced_paths = files.get_referenced_files(
            *[maintained_tables[table] for table in FILE_REFERENCE_TABLES]
        )
        removal_manifest = plan_cleanup(
            inventory, referenced_paths, settings, scratch
        ).manifest
        text_values = [
            traces.unpivot_text_columns(table, df, row_key_sql(table))
            for table, df in maintained_tables.items()
        ]
        remaining_paths = inventory.join(
            removal_manifest, ["path", "is_dir"], "left_anti"
        )
        removed_accounts = scratch.save(
            run.removed("users").selectExpr("id AS userid", "_deleted_by AS rule")
        )
        return saved(
            traces.find_account_references(
                union_all(
                    [
                        *text_values,
                        traces.unpivot_text_columns(
                            "storefiles", remaining_paths, "path"
                        ),
                    ]
                ),
                removed_accounts,
            )
        )


def maintenance_change_log(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Return the audit log of a maintenance run: every row that each rule deletes, updates or inserts.

    The log is written to the `change_log` table under the run date, overwriting existing entries for that date.
    The maintained tables themselves are not published.
    """
    store = Store(spark, resolve_output_dir(spark, target))
    run_date = settings.today
    with ScratchStorage(spark) as scratch:
        run = job.run_maintenance(
            open_workspace(spark, source), replace(settings, dry_run=True), scratch
        )
        run.settle(changes_only=True)
        entries = union_all(
            run.changes(table, as_json=True) for table in run.changed_tables
        )
        change_log = entries.withColumn("run_date", F.lit(run_date))
        store.commit(
            {"change_log": ReplaceDates(change_log, "run_date", run_date, run_date)}
        )
    return (
        store.read("change_log").filter(F.col("run_date") == run_date).drop("run_date")
    )


def post_loss_causes(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """Return each post that maintenance would remove, with the row and rule that originally caused the deletion.

    That row is the post itself if it was purged; otherwise it is the missing channel or author, or the row that caused
    the removal of the thread root. The rule is 'absent' if the row was missing before the run. Nothing is published.
    """
    run = MaintenanceRun(
        open_workspace(spark, source),
        settings,
        ScratchStorage(spark),
        slim_posts=True,
        markers=False,
    )
    return causes.find_deletion_causes(
        run.apply(enabled(causes.ROOT_CAUSE_RULES, settings))
    )


def maintenance_fixed_point(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Repeat maintenance until nothing changes, to clear a large cleanup backlog in one job.

    Only the final tables are published. Returns the number of rows affected by each rule in each pass.
    """
    store = _open_output_store(spark, settings, target)
    with ScratchStorage(spark) as scratch:
        run = job.run_maintenance(open_workspace(spark, source), settings, scratch)
        pass_counts = job.run_to_fixed_point(run)
        if store:
            job.write_snapshot(
                run,
                store,
                {row.table_name for row in pass_counts.collect()},
                {"pass_counts": pass_counts},
            )
    return pass_counts


def resumable_maintenance(
    spark: SparkSession,
    source: str,
    target: str,
    settings: Settings = EXAMPLE_SITE,
    name: str | None = None,
) -> DataFrame:
    """Run table maintenance with a checkpoint after each phase. Rerun the job to resume after a failure.

    If `name` is omitted, resumes an unfinished run or starts a new one named after the run date.
    """
    job.start_or_resume(spark, source, target, settings, name)
    return Store(spark, target).read("rule_counts")


def maintenance_resume(
    spark: SparkSession,
    source: str,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
    stop_after: str = "orphans",
) -> DataFrame:
    """Simulate a restart: stop maintenance after the given phase, resume it, and return the published posts."""
    target = resolve_output_dir(spark, target)
    job.start_or_resume(spark, source, target, settings, stop_after=stop_after)
    job.start_or_resume(spark, source, target, settings)
    posts = open_snapshot(spark, target)["posts"]
    return posts.select(
        "id", "userid", "channelid", "rootid", "createat", "updateat", "deleteat"
    )


def _publish_posts(
    posts: DataFrame,
    changes: DataFrame,
    settings: Settings,
    target: str | None,
    scratch: ScratchStorage,
) -> DataFrame:
    if settings.dry_run:
        return changes
    store = Store(scratch.spark, resolve_output_dir(scratch.spark, target))
    with scratch:
        store.commit({"posts": posts, "changes": changes})
    return store.read("changes")


def orphan_reply_closure(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Remove entire reply chains whose root is missing, instead of one level per nightly run.

    Returns the removed posts, each with its depth below the missing root.
    """
    scratch = ScratchStorage(spark)
    posts_with_ancestor = chains.with_missing_ancestor(
        *scan_tables(spark, source, "posts"), scratch
    )
    orphan_replies = posts_with_ancestor.filter("ancestor IS NOT NULL").selectExpr(
        "id", "ancestor.distance AS round", "ancestor.id AS lost_rootid"
    )
    return _publish_posts(
        posts_with_ancestor.filter("ancestor IS NULL").drop("ancestor"),
        orphan_replies,
        settings,
        target,
        scratch,
    )


def reply_delete_closure(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Cascade soft deletes through reply chains of any depth. Returns the posts deleted by the cascade."""
    scratch = ScratchStorage(spark)
    posts_with_ancestor = chains.with_deleted_ancestor(
        *scan_tables(spark, source, "posts"), scratch
    )
    updated_posts = posts_with_ancestor.withColumn(
        "deleteat", F.coalesce("ancestor.deleteat", "deleteat")
    )
    cascaded_deletes = updated_posts.filter("ancestor IS NOT NULL").selectExpr(
        "id", "ancestor.id AS source_id", "ancestor.distance", "deleteat"
    )
    return _publish_posts(
        updated_posts.drop("ancestor"), cascaded_deletes, settings, target, scratch
    )
