"""List a file store in an S3 bucket in parallel, partitioned by key range.

S3 has no directories, only keys, which it returns in sorted pages. Each task lists one key range up to a page limit.
If the range has more keys, the task splits the remainder into smaller ranges, which are redistributed in the next
round. A task therefore holds only one page in memory, and a flat directory of any size is spread across many tasks.
Directories are then derived from the keys in Spark.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from os.path import commonprefix
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatsteward.operators.joins import union_all
from chatsteward.sources.scratch import ScratchStorage, create_literal_df

PAGES_PER_RANGE = 100
# Each row is either an object or a pending key range (`after`, `up_to`]. A null `up_to` means no upper bound.
_LISTING_SCHEMA = "key string, size bigint, after string, up_to string"
# Ranges are split at these characters. Keys containing other characters are still listed.
_RANGE_SPLIT_CHARACTERS = string.digits + string.ascii_letters
_MAX_UNICODE_CHARACTER = "\U0010ffff"


def build_bucket_inventory(
    bucket: str,
    root: str,
    client_factory: Callable[[], Any],
    scratch: ScratchStorage,
    pages_per_range: int = PAGES_PER_RANGE,
) -> DataFrame:
    """Return `path`, `is_dir` and `size` for every file and directory under the prefix `root`.

    Each task calls `client_factory` to create its own S3 client. Directories are inferred from key prefixes and from
    keys with a trailing slash, which is how empty directories are stored.
    """
    spark = scratch.spark
    prefix = root.rstrip("/") + "/" if root.strip("/") else ""
    read_ranges = _make_range_reader(bucket, prefix, client_factory, pages_per_range)
    ranges_df = create_literal_df(spark, [("", None)], "after string, up_to string")
    n_ranges = 1
    listing_dfs = []
    while n_ranges:
        n_partitions = min(n_ranges, 4 * spark.sparkContext.defaultParallelism)
        listing_dfs.append(
            scratch.save(
                ranges_df.repartition(n_partitions, "after").mapInArrow(
                    read_ranges, _LISTING_SCHEMA
                )
            )
        )
        ranges_df = listing_dfs[-1].where("key IS NULL").select("after", "up_to")
        n_ranges = ranges_df.count()

    objects_df = union_all(listing_dfs).where("key != ''")
    files_df = objects_df.where(~F.col("key").endswith("/")).selectExpr(
        "key AS path", "false AS is_dir", "size"
    )
    level_col = F.explode(
        F.sequence(F.lit(1), F.regexp_count("key", F.lit("/")))
    ).alias("level")
    key_levels_df = objects_df.where(F.col("key").contains("/")).select(
        "key", level_col
    )
    directories_df = key_levels_df.selectExpr(
        "substring_index(key, '/', level) AS path", "true AS is_dir"
    ).where("path != ''")
    return union_all([files_df, directories_df.distinct()])


def _make_range_reader(
    bucket: str, prefix: str, client_factory: Callable[[], Any], pages_per_range: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` function that lists key ranges, with keys relative to `prefix`.

    It is a closure, so executors don't need this package installed.
    """
    schema = to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA))

    def split_remaining_range(
        first_key: str, last_key: str, up_to: str | None
    ) -> list[dict]:
        """Split (`last_key`, `up_to`] into subranges, using the keys listed so far to estimate the prefix depth.

        A split point follows each prefix of `last_key` down to that depth. At the position where `last_key` and
        `up_to` diverge, each split character between them gets its own range.
        """
        diverge_index = len(commonprefix([last_key, up_to or ""]))
        depth = len(commonprefix([first_key, last_key]))
        split_points = {
            last_key[:diverge_index] + character + _MAX_UNICODE_CHARACTER
            for character in _RANGE_SPLIT_CHARACTERS
        }
        split_points |= {
            last_key[: n + 1] + _MAX_UNICODE_CHARACTER
            for n in range(diverge_index, depth + 1)
        }
        boundaries = sorted(
            point
            for point in split_points
            if last_key < point and (up_to is None or point < up_to)
        )
        return [
            {"after": start, "up_to": end}
            for start, end in pairwise([last_key, *boundaries, up_to])
        ]

    def paginate_range(
        client: Any, after: str, up_to: str | None
    ) -> Iterator[list[dict]]:
        pagination_args = {"StartAfter": prefix + after}
        first_key = None
        n_pages = 0
        while True:
            page = client.list_objects_v2(
                Bucket=bucket, Prefix=prefix, **pagination_args
            )
            objects = [
                {"key": item["Key"][len(prefix) :], "size": item["Size"]}
                for item in page.get("Contents", [])
            ]
            objects_in_range = [
                item for item in objects if up_to is None or item["key"] <= up_to
            ]
            yield objects_in_range
            if len(objects_in_range) < len(objects) or not page["IsTruncated"]:
                return
            pagination_args = {"ContinuationToken": page["NextContinuationToken"]}
            n_pages = n_pages + 1
            if objects_in_range:
                first_key = first_key or objects_in_range[0]["key"]
                if n_pages >= pages_per_range:
                    yield split_remaining_range(
                        first_key, objects_in_range[-1]["key"], up_to
                    )
                    return

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        for batch in batches:
            for key_range in batch.to_pylist():
                for rows in filter(None, paginate_range(client, **key_range)):
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return read_ranges
