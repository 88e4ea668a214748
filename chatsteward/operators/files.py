"""Reconciliation of the file store with the database tables.

An inventory has `path`, `is_dir` and `size` columns and may contain duplicate paths.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.predicates import referenced_file_ids, is_live
from chatsteward.operators.joins import ids, skew_join, union_all
from chatsteward.sources.scratch import create_literal_df

PATH_COLUMNS = ("path", "thumbnailpath", "previewpath")

# The chat server stores images that have no upload record at <folder>/<id>/<file>.
TEAM_FILES = ("teams", ["teamIcon.png"])
USER_FILES = ("users", ["profile.png"])
EMOJI_FILES = ("emoji", ["image", "image_deleted"])


def get_stored_files(inventory: DataFrame) -> DataFrame:
    """Return the `path` and `size` of each file in the inventory, deduplicated by path."""
    return (
        inventory.filter(~F.col("is_dir"))
        .groupBy("path")
        .agg(F.max("size").alias("size"))
    )


def get_referenced_files(
    fileinfo: DataFrame, teams: DataFrame, users: DataFrame, emoji: DataFrame
) -> DataFrame:
    """Return each distinct `path` referenced by the tables. Empty paths mean "no file" and are excluded."""

    def build_image_paths(
        owners: DataFrame, folder: str, filenames: list[str]
    ) -> DataFrame:
        paths = [
            F.concat(F.lit(f"{folder}/"), "id", F.lit(f"/{name}")) for name in filenames
        ]
        return owners.select(F.explode(F.array(*paths)).alias("path"))

    path_dfs = [
        fileinfo.select(F.explode(F.array(*PATH_COLUMNS)).alias("path")),
        build_image_paths(
            teams.filter(~F.col("lastteamiconupdate").eqNullSafe(0)), *TEAM_FILES
        ),
        build_image_paths(users, *USER_FILES),
        build_image_paths(emoji, *EMOJI_FILES),
    ]
    return union_all(path_dfs).filter(F.col("path") != "").distinct()


def reconcile_files(
    inventory: DataFrame, referenced_files: DataFrame, protected_prefixes: Sequence[str]
) -> DataFrame:
    """Flag each file with `is_stored`, `is_referenced` and `is_orphan` (unreferenced, outside protected prefixes)."""
    is_protected = reduce(
        or_,
        [F.col("path").startswith(prefix) for prefix in protected_prefixes],
        F.lit(False),
    )
    return (
        get_stored_files(inventory)
        .withColumn("is_stored", F.lit(True))
        .join(referenced_files.withColumn("is_referenced", F.lit(True)), "path", "full")
        .fillna(False, ["is_stored", "is_referenced"])
        .withColumn("is_orphan", ~F.col("is_referenced") & ~is_protected)
    )


def _path_depth() -> Column:
    return F.array_size(F.split("path", "/"))


def find_empty_directories(
    inventory: DataFrame, remaining_files: DataFrame
) -> DataFrame:
    """Return the `path` and `size` of inventory directories that contain no remaining files at any depth."""
    non_empty_directories = (
        remaining_files.filter(F.col("path").contains("/"))
        .select(
            "path", F.explode(F.sequence(F.lit(1), _path_depth() - 1)).alias("level")
        )
        .selectExpr("substring_index(path, '/', level) AS path")
        .distinct()
    )
    directories = (
        inventory.filter("is_dir").groupBy("path").agg(F.max("size").alias("size"))
    )
    return directories.join(non_empty_directories, "path", "left_anti")


def removal_manifest(
    inventory: DataFrame, orphans: DataFrame, remaining_files: DataFrame
) -> DataFrame:
    """List the orphaned files and the directories that will be empty after their removal."""
    files = orphans.withColumn("is_dir", F.lit(False))
    directories = find_empty_directories(inventory, remaining_files).withColumn(
        "is_dir", F.lit(True)
    )
    return union_all([files, directories]).select(
        "path", "is_dir", "size", _path_depth().alias("depth")
    )


def summarize_storage_usage(files: DataFrame) -> DataFrame:
    """Return the file count and bytes per top-level directory ('.' for the root), plus a grand total row."""
    folder = F.when(
        F.col("path").contains("/"), F.substring_index("path", "/", 1)
    ).otherwise(".")
    per_folder = files.groupBy(folder.alias("folder")).agg(
        F.count("*").alias("files"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")
    )
    with_total = per_folder.withColumn(
        "folder", F.explode(F.array("folder", F.lit(None)))
    )
    zero_total = create_literal_df(
        files.sparkSession, [(0, 0)], "files bigint, bytes bigint"
    )
    return (
        union_all([with_total, zero_total])
        .groupBy(
            F.col("folder").isNull().alias("is_total"),
            F.coalesce("folder", F.lit("")).alias("folder"),
        )
        .agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))
    )


def explode_attachments(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per post and attached `fileid`, with the given post `columns`."""
    return posts.select(F.explode(referenced_file_ids()).alias("fileid"), *columns)


def get_joinable_attachments(
    posts: DataFrame, fileinfo: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the result of `explode_attachments`, filtered for joining to `fileinfo`.

    An empty file list parses as the id '', so nearly all posts have that key. It is dropped unless it is in `fileinfo`.
    """
    attachments = explode_attachments(posts, *columns)
    return (
        attachments.filter(F.col("fileid") != "")
        if fileinfo.filter(F.col("id") == "").isEmpty()
        else attachments
    )


def _unpivot_file_paths(fileinfo: DataFrame) -> DataFrame:
    """Unpivot each upload record into three rows of `fileid`, `kind` and `path`."""
    paths_by_kind = F.create_map(
        *[part for kind in PATH_COLUMNS for part in (F.lit(kind), F.col(kind))]
    )
    return fileinfo.select(
        F.col("id").alias("fileid"), F.explode(paths_by_kind).alias("kind", "path")
    )


def find_missing_files(
    fileinfo: DataFrame, inventory: DataFrame, posts: DataFrame
) -> DataFrame:
    """Return `fileinfo` paths missing from the file store, with the number of live posts that reference each."""
    file_paths = _unpivot_file_paths(fileinfo).filter(F.col("path") != "")
    missing = skew_join(
        file_paths,
        inventory.filter(~F.col("is_dir")).select("path").distinct(),
        "path",
        "left_anti",
    )
    attachments = get_joinable_attachments(posts.filter(is_live()), fileinfo)
    live_post_counts = attachments.groupBy("fileid").agg(
        F.count("*").alias("live_posts")
    )
    return missing.join(live_post_counts, "fileid", "left").fillna(0, ["live_posts"])


def compute_usage_by_channel(
    posts: DataFrame, fileinfo: DataFrame, inventory: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return each channel's stored file count, total bytes and bytes referenced only by its soft-deleted posts."""
    attachments = (
        get_joinable_attachments(posts, fileinfo, "channelid", is_live().alias("live"))
        .groupBy("channelid", "fileid")
        .agg(F.bool_or("live").alias("live"))
    )
    stored_files = skew_join(
        _unpivot_file_paths(fileinfo), get_stored_files(inventory), "path"
    ).fillna(0, ["size"])
    usage = (
        skew_join(attachments, stored_files, "fileid")
        .groupBy("channelid", "path")
        .agg(F.max("size").alias("size"), F.bool_or("live").alias("live"))
        .groupBy("channelid")
        .agg(
            F.count("*").alias("files"),
            F.sum("size").alias("bytes"),
            F.sum(F.when(F.col("live"), 0).otherwise(F.col("size"))).alias(
                "deleted_bytes"
            ),
        )
    )
    return ids(channels, "channelid", "teamid").join(usage, "channelid")
