"""Read-only inspection of a store's version history and of the data directories that must be retained."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsteward.operators.joins import union_all
from chatsteward.session import run_concurrently
from chatsteward.sources.listing import build_file_inventory
from chatsteward.sources.scratch import ScratchStorage, create_literal_df
from chatsteward.sources.store import TOMBSTONE_COLUMN, Store

# Resumable runs checkpoint their progress in stores under this subdirectory of their target.
RUNS_DIR = "_runs"
# Captures the data directory, its run (if any), its table and the version it was written for. In a table partitioned
# by month, each partition is a separate data directory.
_DATA_DIR_PATTERN = (
    rf"^((?:{RUNS_DIR}/([^/]+)/)?([^/]+)/v(\d+)-[0-9a-f]{{12}}(?:\.months/[^/]+)?)/"
)


def get_unfinished_runs(store: Store) -> dict[str, Store]:
    """Return the progress store of each resumable run started for this store but not yet published, oldest first."""
    started_runs = Store(store.spark, f"{store.path}/{RUNS_DIR}").notes.get(
        "started", []
    )
    unfinished_runs = [
        name
        for name in started_runs
        if name not in store.notes.get("finished_runs", [])
    ]
    return {
        name: Store(store.spark, f"{store.path}/{RUNS_DIR}/{name}")
        for name in unfinished_runs
    }


def list_data_dirs(
    store: Store, keep_versions: int, scratch: ScratchStorage
) -> DataFrame:
    """Return `path`, `table_name`, `files`, `bytes` and `is_needed` for every data directory in the store.

    A directory is needed, regardless of age, if it belongs to one of the latest `keep_versions` versions, to an
    unfinished run or its source version, or to an in-progress write of the next version. Directories are discovered
    by listing files, so those orphaned by failed writes are included and marked as not needed.
    """
    if keep_versions < 1:
        raise ValueError("at least one version must be kept")
    unfinished_runs = get_unfinished_runs(store)
    run_metadata = [
        run_store.notes for run_store in unfinished_runs.values() if run_store.version
    ]
    versions = {
        metadata["source_version"]
        for metadata in run_metadata
        if store.is_at(metadata["source"])
    }
    versions |= set(range(max(store.version - keep_versions, 0) + 1, store.version + 1))
    snapshots = [Store(store.spark, store.path, version) for version in versions]
    referenced_dirs = {
        (path[len(store.path) + 1 :], True)
        for snapshot in snapshots
        for table in snapshot.tables
        for path in snapshot.folders(table)
    }

    path, run, table, version = (
        F.regexp_extract("path", _DATA_DIR_PATTERN, group) for group in range(1, 5)
    )
    data_dirs = (
        build_file_inventory(store.path, scratch)
        .filter(~F.col("is_dir") & (path != ""))
        .groupBy(
            path.alias("path"),
            run.alias("run"),
            table.alias("table_name"),
            version.cast("long").alias("version"),
        )
        .agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))
        .join(
            create_literal_df(
                store.spark, sorted(referenced_dirs), "path string, is_named boolean"
            ),
            "path",
            "left",
        )
    )
    in_use = F.isnotnull("is_named") | (F.col("version") > store.version)
    is_needed = F.when(F.col("run") == "", in_use).otherwise(
        ~F.col("run").isin(store.notes.get("finished_runs", []))
    )
    return data_dirs.select(
        "path", "table_name", "files", "bytes", is_needed.alias("is_needed")
    )


def get_row_retention(
    store: Store, retained_dirs_df: DataFrame, tables: Sequence[str]
) -> DataFrame:
    """Return `last_version` and `still_stored` for each `id` that appears in any version of the given tables.

    `still_stored` means physically present in a directory in `retained_dirs_df`, even if not visible to readers.
    """
    snapshots = [
        Store(store.spark, store.path, version)
        for version in range(1, store.version + 1)
    ]
    retained_dirs = (
        retained_dirs_df.filter(F.col("table_name").isin(*tables))
        .select("table_name", "path")
        .collect()
    )
    occurrences = []
    for table in tables:
        paths = [
            f"{store.path}/{path}" for name, path in retained_dirs if name == table
        ]
        table_occurrences = _get_id_occurrences(
            store,
            table,
            [snapshot for snapshot in snapshots if table in snapshot],
            set(paths),
        )
        occurrences += [
            df.withColumn("table_name", F.lit(table)) for df in table_occurrences
        ]
    empty_df = create_literal_df(
        store.spark, [], "table_name string, id string, version int, stored boolean"
    )
    return (
        union_all([empty_df, *occurrences])
        .groupBy("table_name", "id")
        .agg(
            F.max("version").alias("last_version"),
            (F.count("stored") > 0).alias("still_stored"),
        )
        .filter(F.isnotnull("last_version"))
    )


def _get_id_occurrences(
    store: Store, table: str, snapshots: Sequence[Store], retained_dirs: set[str]
) -> list[DataFrame]:
    """Return each `id` with a `version` it is visible in, a `stored` flag if it is in `retained_dirs`, or both.

    One scan of a directory covers both the `stored` check and all versions that expose its ids unchanged.
    """
    latest_version_by_dir = {}
    merge_on_read_snapshots = {}
    dir_groups = defaultdict(list)
    for snapshot in snapshots:
        if snapshot.shows_as_stored(table, "id"):
            latest_version_by_dir |= dict.fromkeys(
                snapshot.folders(table), snapshot.version
            )
        else:
            merge_on_read_snapshots[tuple(snapshot.folders(table))] = snapshot
    for data_dir in sorted(latest_version_by_dir.keys() | retained_dirs):
        dir_groups[
            latest_version_by_dir.get(data_dir), data_dir in retained_dirs
        ].append(data_dir)
    occurrences = [
        snapshot.read(table).selectExpr("id", f"{snapshot.version} AS version")
        for snapshot in merge_on_read_snapshots.values()
    ]
    for (version, is_retained), data_dirs in dir_groups.items():
        metadata_columns = {
            "version": F.lit(version).cast("int"),
            "stored": F.when(F.lit(is_retained), True),
        }
        occurrences.append(
            read_stored_row_ids(store, data_dirs)
            .select("id")
            .withColumns(metadata_columns)
        )
    return occurrences


def read_stored_row_ids(store: Store, data_dirs: Iterable[str]) -> DataFrame:
    """Read the `id` (null if absent) of every non-tombstone row in `data_dirs`, whether visible to readers or not."""
    return (
        store.spark.read.schema(f"id string, {TOMBSTONE_COLUMN} boolean")
        .parquet(*data_dirs)
        .filter(F.isnull(TOMBSTONE_COLUMN))
    )


def summarize_version_changes(
    store: Store,
    tables: Sequence[str],
    overwritten_tables: Collection[str],
    previous_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Summarize the row changes per table in the store's version. Assumes only `overwritten_tables` had inserts.

    Metrics are computed from the stored data: `n_rows` counts visible rows, and `rows_written` counts rows in the
    directories this version added. `previous_counts` supplies known row counts of the previous version to avoid recounts.
    """
    previous = Store(store.spark, store.path, store.version - 1)
    cached_counts = previous_counts or {}

    def get_previous_count(table: str) -> int:
        return (
            cached_counts[table]
            if table in cached_counts
            else previous.read(table).count()
        )

    def compute_table_metrics(table: str) -> tuple:
        n_rows = store.read(table).count()
        added_dirs = set(store.folders(table)) - set(previous.folders(table))
        n_before, n_written = (
            (get_previous_count(table), read_stored_row_ids(store, added_dirs).count())
            if added_dirs
            else (n_rows, 0)
        )
        n_inserted = n_written if table in overwritten_tables else 0
        return (
            store.version,
            table,
            n_rows,
            n_before + n_inserted - n_rows,
            n_inserted,
            n_written - n_inserted,
            n_written,
        )

    rows = run_concurrently(store.spark, compute_table_metrics, tables)
    metrics_ddl = ", ".join(
        f"{name} bigint"
        for name in ("n_rows", "deleted", "inserted", "updated", "rows_written")
    )
    return create_literal_df(
        store.spark, rows, f"version int, table_name string, {metrics_ddl}"
    )
