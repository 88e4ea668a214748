"""File store maintenance. These jobs never delete files; they publish a manifest of paths that are safe to remove."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsteward.operators import files
from chatsteward.settings import EXAMPLE_SITE, Settings
from chatsteward.sources.listing import build_file_inventory
from chatsteward.sources.scratch import ScratchStorage, resolve_output_dir
from chatsteward.sources.store import Store
from chatsteward.sources.workspace import Source, scan_tables

log = logging.getLogger(__name__)

# Tables that reference stored files, in the argument order of `files.get_referenced_files`.
FILE_REFERENCE_TABLES = ("fileinfo", "teams", "users", "emoji")


class IncompleteListingError(RuntimeError):
    """Raised when the inventory is nearly empty, which more likely means a failed listing than an empty store."""


@dataclass(frozen=True)
class CleanupPlan:
    """The removal manifest, remaining files and file counts for a file store cleanup."""

    manifest: DataFrame
    remaining_files: DataFrame
    counts: Mapping[str, int]

    def publish(self, target: Store) -> None:
        """Write `removal_manifest` in a safe deletion order, along with the post-cleanup `storage_footprint`."""
        sorted_manifest = self.manifest.orderBy("is_dir", F.desc("depth"), "path")
        tables = {
            "removal_manifest": sorted_manifest,
            "storage_footprint": files.summarize_storage_usage(self.remaining_files),
        }
        target.commit(tables, file_counts=self.counts)


def plan_cleanup(
    inventory: DataFrame,
    referenced: DataFrame,
    settings: Settings,
    scratch: ScratchStorage,
) -> CleanupPlan:
    """Reconcile the inventory with the referenced paths. Raises `IncompleteListingError` if it is nearly empty."""
    reconciled_paths = scratch.save(
        files.reconcile_files(inventory, referenced, settings.protected_prefixes)
    )
    flags = {
        "referenced": "is_referenced",
        "stored": "is_stored",
        "removable": "is_orphan",
    }
    counts = reconciled_paths.agg(
        *[F.count_if(flag).alias(name) for name, flag in flags.items()]
    ).first()
    if counts.stored < settings.min_listed_files:
        raise IncompleteListingError(
            f"only {counts.stored} files are listed; was the store readable?"
        )
    log.info("%d files are referenced, %d stored and %d removable", *counts)
    remaining_files = reconciled_paths.filter("is_stored AND NOT is_orphan")
    manifest = scratch.save(
        files.removal_manifest(
            inventory, reconciled_paths.filter("is_orphan"), remaining_files
        )
    )
    return CleanupPlan(manifest, remaining_files, counts.asDict())


def file_store_cleanup_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
    listing: Source | None = None,
) -> DataFrame:
    """Return the stored files that no table references, and the directories that removing them would leave empty.

    Unless it is a dry run, the result is published as `removal_manifest`. `listing` is the directory containing the
    `storefiles` table, if that table is not in `source`.
    """
    (inventory,) = scan_tables(spark, listing or source, "storefiles")
    reference_tables = scan_tables(spark, source, *FILE_REFERENCE_TABLES)
    cleanup_plan = plan_cleanup(
        inventory,
        files.get_referenced_files(*reference_tables),
        settings,
        ScratchStorage(spark),
    )
    if not settings.dry_run:
        cleanup_plan.publish(Store(spark, resolve_output_dir(spark, target)))
    return cleanup_plan.manifest


def referenced_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return every file path that the tables reference. A backup or migration must include these files."""
    return files.get_referenced_files(
        *scan_tables(spark, source, *FILE_REFERENCE_TABLES)
    )


def storage_footprint(spark: SparkSession, source: Source) -> DataFrame:
    """Return file and byte counts per top-level directory of the file store, with a grand total."""
    return files.summarize_storage_usage(
        files.get_stored_files(*scan_tables(spark, source, "storefiles"))
    )


def missing_attachments(spark: SparkSession, source: Source) -> DataFrame:
    """Return upload records whose file is missing from the store, with a count of non-deleted posts using each."""
    return files.find_missing_files(
        *scan_tables(spark, source, "fileinfo", "storefiles", "posts")
    )


def channel_storage_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return stored attachment bytes per channel, and the portion referenced only by soft-deleted posts."""
    return files.compute_usage_by_channel(
        *scan_tables(spark, source, "posts", "fileinfo", "storefiles", "channels")
    )


def list_file_store(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a recursive listing of `source` to the `storefiles` table and return it."""
    store = Store(spark, resolve_output_dir(spark, target))
    with ScratchStorage(spark) as scratch:
        store.commit({"storefiles": build_file_inventory(source, scratch)})
    return store.read("storefiles")
