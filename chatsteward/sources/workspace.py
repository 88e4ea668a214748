"""Read a workspace from a raw export or from a snapshot published by a job.

A raw export is a directory with one `<table>.parquet` per main table, `siderows.parquet` for the narrow
side tables and `storefiles.parquet` for the file store listing.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsteward.functions.clock import months_after
from chatsteward.functions.text import quoted
from chatsteward.operators.joins import union_all
from chatsteward.session import run_concurrently
from chatsteward.sources.folders import Folder
from chatsteward.sources.schemas import (
    SCHEMAS,
    SIDE_TABLES,
    WORKSPACE_TABLES,
    SchemaError,
    get_missing_optional_columns,
    validate_schema,
)
from chatsteward.sources.scratch import create_literal_df
from chatsteward.sources.store import ByMonth, Store

UNKNOWN_ROWS_TABLE = "unknown"
# Column types that Arrow and Spark read identically from any Parquet file.
_ARROW_TO_SPARK_TYPES = {
    pa.string(): "string",
    pa.int64(): "bigint",
    pa.bool_(): "boolean",
}


class IncompleteSnapshotError(RuntimeError):
    """Raised when a directory has no published snapshot because its job failed, is still running or never ran."""


class Workspace:
    """Provides access to a directory's tables by name, validating each against its declared schema on first use.

    A published table takes precedence over an exported one. A table's files are listed once, so all readers
    of one Workspace see the same rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self._store = Store(spark, path, version)
        self._export = Folder(spark, path)
        self._opened: dict[str, DataFrame] = {}
        self._absent: dict[str, list[str]] = {}

    @property
    def path(self) -> str:
        return self._store.path

    @property
    def version(self) -> int:
        """The snapshot version, or 0 for a raw export."""
        return self._store.version

    @property
    def has_exported_tables(self) -> bool:
        """Whether the directory has no published snapshot, or has a raw export alongside one."""
        return not self.version or self._export.has("posts.parquet")

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            df = validate_schema(table, self._open(table))
            missing_columns = self._absent[table] = get_missing_optional_columns(
                table, df
            )
            null_columns = {
                name: F.lit(None).cast(SCHEMAS[table][name].dataType)
                for name in missing_columns
            }
            self._opened.setdefault(
                table, df.withColumns(null_columns) if null_columns else df
            )
        return self._opened[table]

    def posts_of(self, months: Collection[int] | None) -> DataFrame:
        """Return at least the posts created in `months`, or all posts if None.

        Partition pruning applies only to snapshots, so the result may include posts from other months.
        """
        if months is None or "posts" not in self._store:
            return self["posts"]
        return validate_schema("posts", self._store.read("posts", months))

    def as_given(self, table: str, df: DataFrame) -> DataFrame:
        """Drop the optional columns that were missing from the source table, which must already be loaded."""
        return df.drop(*self._absent[table]) if self._absent[table] else df

    def has_changes(self, table: str) -> bool:
        """Return whether the table has stored changes that must be merged on read."""
        return table in self._store and self._store.has_changes(table)

    def is_current_in(self, store: Store, table: str) -> bool:
        """Return whether `store` currently references the same data files for `table` as this workspace."""
        return (
            table in store
            and table in self._store
            and store.folders(table) == self._store.folders(table)
        )

    def load(self, *tables: str) -> list[DataFrame]:
        """Load and validate the given tables concurrently."""
        physical_tables = {
            "siderows" if self._is_packed(table) else table
            for table in set(tables) - self._opened.keys()
        }
        run_concurrently(self.spark, self.__getitem__, sorted(physical_tables))
        run_concurrently(
            self.spark, self.__getitem__, set(tables) - self._opened.keys()
        )
        return [self[table] for table in tables]

    def _is_packed(self, table: str) -> bool:
        return (
            table in SIDE_TABLES
            and table not in self._store
            and self._export.has("siderows.parquet")
        )

    def _open(self, table: str) -> DataFrame:
        if table in self._store:
            return self._store.read(table)
        if self._is_packed(table):
            return (
                self["siderows"]
                .filter(F.col("tablename") == table)
                .select(*SCHEMAS[table].names)
            )
        if self._export.has(name := f"{table}.parquet"):
            return self.spark.read.load(
                self._export / name,
                "parquet",
                _read_primitive_schema(self._export, name),
            )
        raise SchemaError(f"table {table} is missing from {self._export.path}")


def _read_primitive_schema(folder: Folder, name: str) -> str | None:
    """Return a single Parquet file's DDL schema if all its types are supported. Avoids a Spark job to read the footer."""
    if not folder.is_file(name) or (size := folder.size(name)) < 8:
        return None
    trailer = folder.read(name, size - 8)
    if not trailer.endswith(b"PAR1"):
        return None
    schema = pq.read_schema(
        pa.BufferReader(
            folder.read(name, size - 8 - int.from_bytes(trailer[:4], "little"))
        )
    )
    if not set(schema.types) <= _ARROW_TO_SPARK_TYPES.keys():
        return None
    return ", ".join(
        f"{quoted(field.name)} {_ARROW_TO_SPARK_TYPES[field.type]}" for field in schema
    )


# Jobs accept either the path of an export or snapshot, or a Workspace shared between jobs.
Source = str | Workspace


def open_workspace(spark: SparkSession, source: Source) -> Workspace:
    return source if isinstance(source, Workspace) else Workspace(spark, str(source))


def scan_tables(spark: SparkSession, source: Source, *tables: str) -> list[DataFrame]:
    """Load the given tables from an export or snapshot."""
    return open_workspace(spark, source).load(*tables)


def scan_window(
    spark: SparkSession, source: Source, created_after: int, *tables: str
) -> list[DataFrame]:
    """Return posts newer than `created_after`, pruning older month partitions, followed by the other given tables."""
    workspace = open_workspace(spark, source)
    return [
        workspace.posts_of(months_after(created_after)).filter(
            F.col("createat") > created_after
        ),
        *workspace.load(*tables),
    ]


def partition_by_month(
    posts: DataFrame, months: Collection[int] | None = None
) -> ByMonth:
    """Build a snapshot write that partitions posts by creation month, which no rule modifies."""
    return ByMonth(posts, "createat", months)


def open_snapshot(spark: SparkSession, path: str) -> Workspace:
    """Open a published snapshot, or raise IncompleteSnapshotError if there is none."""
    snapshot = Workspace(spark, path)
    if not snapshot.version:
        raise IncompleteSnapshotError(
            f"{path} holds no snapshot that is marked complete"
        )
    return snapshot


def import_export(export: Workspace, target: Store) -> None:
    """Publish a raw export as a snapshot with one directory per table. Rows of unknown side tables are quarantined."""
    export.load(*WORKSPACE_TABLES)
    tables = {
        table: export.as_given(table, export[table]) for table in WORKSPACE_TABLES
    }
    unknown_df = export["siderows"].filter(~F.col("tablename").isin(*SIDE_TABLES))
    target.commit(
        tables
        | {"posts": partition_by_month(tables["posts"]), UNKNOWN_ROWS_TABLE: unknown_df}
    )


def count_table_rows(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `n_rows` for each table, including empty ones."""
    zero_counts = create_literal_df(
        spark, [(table, 0) for table in tables], "table_name string, n_rows bigint"
    )
    unit_counts = [
        df.selectExpr(f"'{table}' AS table_name", "1L AS n_rows")
        for table, df in tables.items()
    ]
    return (
        union_all([zero_counts, *unit_counts])
        .groupBy("table_name")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def get_storage_sizes(store: Store, tables: Iterable[str]) -> DataFrame:
    """Return the data file count and bytes per table, plus an `is_total` row, without opening any file."""
    data_dirs = [data_dir for table in tables for data_dir in store.folders(table)]
    files = store.spark.read.format("binaryFile").load(data_dirs)
    return (
        files.select(
            F.regexp_extract("path", r".*/([^/]+)/v\d+-[0-9a-f]{12}[./]", 1).alias(
                "table_name"
            ),
            "length",
        )
        .rollup("table_name")
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        .select(
            F.col("table_name").isNull().alias("is_total"),
            F.coalesce("table_name", F.lit("total")).alias("table_name"),
            "files",
            "bytes",
        )
    )
