"""List a file store on the executors with a breadth-first traversal.

Spark's built-in file sources are unsuitable: they skip hidden and empty files and don't list directories, so a
non-empty directory could appear empty.
"""

from __future__ import annotations

import logging
import os
import stat
from collections.abc import Callable, Iterator
from functools import reduce
from importlib import import_module
from importlib.util import find_spec
from itertools import islice
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatsteward.sources import webhdfs
from chatsteward.sources.buckets import build_bucket_inventory
from chatsteward.sources.scratch import ScratchStorage, create_literal_df

log = logging.getLogger(__name__)

# `pending` marks a path to visit at the next level of the traversal.
_ENTRY_SCHEMA = "path string, is_dir boolean, size bigint, pending boolean"
_BATCH_ROWS = 10_000
_PATHS_PER_TASK = 100_000

Entry = tuple[str, bool | None, int | None, bool]


def build_file_inventory(
    root: str,
    scratch: ScratchStorage,
    open_url: webhdfs.Opener = webhdfs.DEFAULT_OPENER,
) -> DataFrame:
    """Return the relative `path`, `is_dir` and `size` for every file and directory under `root`.

    `root` is either a path mounted on all executors, whose listings are streamed, or an `s3://`, `webhdfs://` or
    `swebhdfs://` URI, whose listings are paginated. A Kerberos-secured NameNode needs an `open_url` that authenticates.
    Other URIs use Arrow, which loads each directory listing fully into a task's memory. Symbolic links on a mounted
    path are listed as files and never followed. An unreadable directory fails the job. Each level is materialized, so
    the result doesn't change after this returns.
    """
    spark, (scheme, _, location) = scratch.spark, root.partition("://")
    if scheme in ("s3", "s3a"):
        if find_spec("boto3"):
            bucket, _, prefix = location.partition("/")
            return build_bucket_inventory(
                bucket, prefix, lambda: import_module("boto3").client("s3"), scratch
            )
        log.warning(
            "without boto3, a task has to hold each directory of %s whole", root
        )
    elif scheme == "hdfs":
        log.warning(
            "a task has to hold each directory of %s whole; its webhdfs:// address is read in pages",
            root,
        )
    visit_paths = _make_path_visitor(
        root, to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA)), open_url
    )
    pending_df = create_literal_df(spark, [("",)], "path string")
    n_pending = 1
    level_dfs = []
    while n_pending:
        n_partitions = max(
            min(n_pending, spark.sparkContext.defaultParallelism),
            n_pending // _PATHS_PER_TASK,
        )
        level_df = scratch.save(
            pending_df.repartition(n_partitions, "path").mapInArrow(
                visit_paths, _ENTRY_SCHEMA
            )
        )
        level_dfs.append(
            level_df.where("is_dir IS NOT NULL AND path != ''").drop("pending")
        )
        pending_df = level_df.where("pending").select("path")
        n_pending = pending_df.count()
    return reduce(DataFrame.union, level_dfs)


def _make_path_visitor(
    root: str, schema: pa.Schema, open_url: webhdfs.Opener
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` function that visits pending paths.

    It is a closure, so executors don't need this package installed.
    """
    root_uri = urlparse(root)
    is_mounted = root_uri.scheme in ("", "file")
    mount_path = unquote(root_uri.path) if root_uri.scheme else root
    webhdfs_reader = (
        webhdfs.make_directory_reader(root, open_url)
        if root_uri.scheme in webhdfs.PROTOCOLS
        else None
    )

    def list_mounted_entries(paths: Iterator[str]) -> Iterator[Entry]:
        """Stat each path and emit its children as pending, to spread a large directory's stat calls across tasks."""
        for path in paths:
            full_path = os.path.join(mount_path, path)
            try:
                stat_result = os.lstat(full_path)
            except FileNotFoundError:
                if not path:
                    raise
                continue
            is_dir = stat.S_ISDIR(stat_result.st_mode)
            yield path, is_dir, None if is_dir else stat_result.st_size, False
            if is_dir:
                with os.scandir(full_path) as children:
                    for child in children:
                        yield (
                            f"{path}/{child.name}" if path else child.name
                        ), None, None, True

    def list_arrow_entries(paths: Iterator[str]) -> Iterator[Entry]:
        fs, base_path = arrow_fs.FileSystem.from_uri(root)
        for path in paths:
            for child in fs.get_file_info(
                arrow_fs.FileSelector(f"{base_path}/{path}" if path else base_path)
            ):
                is_dir = child.type == arrow_fs.FileType.Directory
                yield (
                    f"{path}/{child.base_name}" if path else child.base_name
                ), is_dir, child.size, is_dir

    def list_webhdfs_entries(paths: Iterator[str]) -> Iterator[Entry]:
        for path in paths:
            for name, is_dir, size in webhdfs_reader(path):
                yield f"{path}/{name}" if path else name, is_dir, size, is_dir

    list_entries = (
        list_mounted_entries
        if is_mounted
        else list_webhdfs_entries if webhdfs_reader else list_arrow_entries
    )

    def visit_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = list_entries(
            path for batch in batches for path in batch["path"].to_pylist()
        )
        while rows := list(islice(entries, _BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*rows, strict=True)], schema=schema
            )

    return visit_paths
