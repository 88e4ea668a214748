"""Versioned Parquet table store with atomic multi-table commits.

Spark writes each table to a new folder. A small manifest, written last, lists the folders that make up
each table. Readers use the latest manifest, so they never see a partial write, and a failed job leaves
the previous version intact. Files are never overwritten or deleted; `versions` lists what is safe to clean up.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import itemgetter, or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from chatsteward.functions.clock import NO_MONTH, utc_month
from chatsteward.functions.text import quoted
from chatsteward.operators.joins import fits_broadcast, union_with_source_index
from chatsteward.operators.sieve import Sieve, should_use_bloom_filter
from chatsteward.session import run_concurrently
from chatsteward.sources.folders import Folder, OwnFolder

# Compact an upserted table once it has this many folders, to keep reads cheap.
MAX_UPSERT_FOLDERS = 32
# Compact this many appended folders of one generation into one of the next, so the folder count grows logarithmically.
APPEND_FOLDERS_MERGED = 8
# True for delta rows that mark a key as deleted.
TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class Append:
    """Append rows to a table, partitioned by `date_column` if given."""

    rows: DataFrame
    date_column: str | None = None


@dataclass(frozen=True)
class Upsert:
    """Upsert `rows` by `key`, and delete the stored rows whose key is in `removed`.

    Only a delta is written, which is merged on read. Unless `folds` is False, the table is compacted once enough
    deltas accumulate.
    """

    rows: DataFrame
    key: Sequence[str]
    removed: DataFrame | None = None
    folds: bool = True


@dataclass(frozen=True)
class ReplaceDates:
    """Overwrite the rows whose date `column` is between `first` and `last` inclusive, even if `rows` is empty.

    The table is partitioned by date.
    """

    rows: DataFrame
    column: str
    first: date
    last: date


@dataclass(frozen=True)
class ByMonth:
    """Overwrite a table, partitioning it by the `utc_month` of its timestamp `column`.

    If `months` is given, only those partitions are overwritten; the rest are shared with the previous version.
    """

    rows: DataFrame
    column: str
    months: Collection[int] | None = None


@dataclass(frozen=True)
class Narrow:
    """Overwrite a table with a few simple columns. All such tables in a commit are written by one Spark job."""

    rows: DataFrame


@dataclass(frozen=True)
class Compact:
    """Merge a table's deltas into its base data, so its folders contain no deleted or superseded rows.

    For a table partitioned by month, only the affected partitions are rewritten.
    """


@dataclass(frozen=True)
class Staged:
    """A full table written by `Store.stage`. `rows` reads the staged data, including hidden columns."""

    rows: DataFrame
    entry: Mapping[str, Any]


# A plain DataFrame overwrites the whole table.
WriteOperation = (
    DataFrame | Append | Upsert | ReplaceDates | ByMonth | Narrow | Compact | Staged
)


def codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec if set, otherwise zstd, which unlike Snappy can compress random IDs."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


class Store:
    """A snapshot of the tables published in one folder, as of when it was opened or last committed to."""

    def __init__(
        self, spark: SparkSession, path: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.version = self._newest_version() if version is None else version
        manifest = self._read_manifest(self.version) if self.version else {}
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    @property
    def path(self) -> str:
        return self._folder.path

    @property
    def tables(self) -> list[str]:
        return list(self._tables)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def is_at(self, path: str) -> bool:
        """Return whether `path` resolves to this store's folder once fully qualified."""
        return Folder(self.spark, path).address("") == self._folder.address("")

    def folders(self, table: str) -> list[str]:
        return [self._folder / part["folder"] for part in self._tables[table]["parts"]]

    def n_bytes(self, table: str) -> int:
        return sum(
            self._folder.size(part["folder"]) for part in self._tables[table]["parts"]
        )

    def has_changes(self, table: str) -> bool:
        """Return whether the table has deltas that must be merged on read."""
        return bool(_get_base_and_delta_parts(self._tables[table])[1])

    def shows_as_stored(self, table: str, column: str) -> bool:
        """Return whether reading `column` yields exactly the values stored in the table's files."""
        entry = self._tables[table]
        is_direct_scan = "date_column" not in entry and not self.has_changes(table)
        return is_direct_scan and column in StructType.fromJson(entry["schema"]).names

    def can_replace_months(self, table: str) -> bool:
        return "month_column" in self._tables.get(table, {}) and not self.has_changes(
            table
        )

    def read(
        self,
        table: str,
        months: Collection[int] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, optionally pruning partitions or filtering by key.

        For a table partitioned by month, partitions outside `months` are never listed or opened, but the result may
        still contain rows from other months. With `keys`, each part is filtered to matching rows before deltas are
        merged.
        """
        if table not in self:
            raise LookupError(f"no table {table} is published in {self.path}")
        return self._assemble(self._tables[table], months, keys)

    def stage(self, table: str, df: DataFrame, hidden: Sequence[str] = ()) -> Staged:
        """Write a table ahead of its commit so that other tables can be derived from it.

        The `hidden` columns are excluded from the published schema.
        """
        parts = [self._write_part(table, df)]
        return Staged(
            self._scan(df.schema, parts),
            {"schema": df.drop(*hidden).schema.jsonValue(), "parts": parts},
        )

    def stage_apart(
        self, df: DataFrame, place: Column, tables: Mapping[str, Sequence[str]]
    ) -> dict[str, Staged]:
        """Split `df` into several staged tables in a single pass.

        `tables` maps each table name to its columns, and `place` gives the index of each row's target table.
        """
        projections = {
            table: df.select(*map(quoted, columns)) for table, columns in tables.items()
        }
        entries = self._write_apart(df.withColumn("_table", place), projections)
        return {
            table: Staged(self._assemble(entry), entry)
            for table, entry in entries.items()
        }

    def commit(
        self,
        writes: Mapping[str, WriteOperation],
        validate: Callable[[str, DataFrame], None] | None = None,
        **notes: Any,
    ) -> None:
        """Write the tables and publish them as the next version. Other tables and notes carry over.

        `validate` is called with each written table and can abort the commit by raising. `notes` are JSON
        metadata committed atomically with the data, such as a stream's progress. Raises FileExistsError if
        another writer has committed since this store was opened.
        """

        def write_group(group: list[str]) -> dict[str, dict[str, Any]]:
            if group is narrow_tables:
                entries = self._write_together(
                    {table: writes[table].rows for table in group}
                )
            else:
                entries = {table: self._write(table, writes[table]) for table in group}
            for table, entry in entries.items() if validate else ():
                validate(table, self._assemble(entry))
            return entries

        narrow_tables = [table for table in writes if isinstance(writes[table], Narrow)]
        groups = filter(
            None,
            [
                narrow_tables,
                *([table] for table in writes if table not in narrow_tables),
            ],
        )
        tables = reduce(
            or_, run_concurrently(self.spark, write_group, groups), self._tables
        )
        notes = self.notes | notes
        self._folder.create_text(
            _get_manifest_path(self.version + 1),
            json.dumps({"tables": tables, "notes": notes}),
        )
        self.version, self._tables, self.notes = self.version + 1, tables, notes

    def _read_manifest(self, version: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(_get_manifest_path(version)))

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so this takes only a few probes even if a stream has committed many.
        """
        latest_version, step = 0, 1
        while step:
            if self._folder.has(_get_manifest_path(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        return latest_version

    def _write(self, table: str, operation: WriteOperation) -> dict[str, Any]:
        """Execute a write operation and return the table's new manifest entry."""
        if isinstance(operation, Staged):
            return dict(operation.entry)
        if isinstance(operation, DataFrame):
            return {
                "schema": operation.schema.jsonValue(),
                "parts": [self._write_part(table, operation)],
            }
        if isinstance(operation, Compact):
            return self._folded(table, self._tables[table])
        if isinstance(operation, ByMonth):
            if operation.months is not None and not self.can_replace_months(table):
                raise ValueError(
                    f"table {table} is not stored in a way that lets single months be replaced"
                )
            return self._write_months(
                table, operation, self._tables.get(table, {}).get("parts", [])
            )
        entry = {
            "schema": operation.rows.schema.jsonValue(),
            "kind": type(operation).__name__,
        }
        existing_entry = self._tables.get(table, {"kind": entry["kind"], "parts": []})
        if isinstance(operation, Upsert) and "month_column" in existing_entry:
            entry["month_column"] = existing_entry["month_column"]
        elif existing_entry.get("kind") != entry["kind"] and (
            "kind" in existing_entry or isinstance(operation, ReplaceDates)
        ):
            raise ValueError(
                f"table {table} was written in a way that {entry['kind']} cannot continue"
            )
        existing_parts = existing_entry["parts"]
        match operation:
            case Append(df, column):
                entry |= {"date_column": column} if column else {}
                return self._compacted(
                    table,
                    entry
                    | {"parts": [*existing_parts, self._write_part(table, df, column)]},
                )
            case ReplaceDates(df, column, first, last):
                part = self._write_part(
                    table,
                    df.filter(F.col(column).between(first, last)),
                    column,
                    first < last,
                )
                parts = [
                    *_exclude_date_range(existing_parts, first, last),
                    part | _serialize_date_range(first, last),
                ]
                return entry | {"date_column": column, "parts": parts}
            case Upsert(df, key_columns, deletes_df, auto_compact):
                if deletes_df is not None and existing_parts:
                    tombstones_df = deletes_df.select(
                        *key_columns, F.lit(True).alias(TOMBSTONE_COLUMN)
                    )
                    df = df.unionByName(tombstones_df, allowMissingColumns=True)
                entry |= {
                    "key": list(key_columns),
                    "parts": [*existing_parts, self._write_part(table, df)],
                }
                should_compact = (
                    auto_compact
                    and len(_get_base_and_delta_parts(entry)[1]) + 1
                    >= MAX_UPSERT_FOLDERS
                )
                return self._folded(table, entry) if should_compact else entry

    def _write_months(
        self, table: str, operation: ByMonth, existing_parts: list[dict]
    ) -> dict[str, Any]:
        folder = f"{self._new_folder(table)}.months"
        df = operation.rows.withColumn("_month", utc_month(F.col(operation.column)))
        parts = (
            []
            if operation.months is None
            else [
                part for part in existing_parts if part["month"] not in operation.months
            ]
        )
        if operation.months is not None:
            df = df.filter(F.col("_month").isin(list(operation.months)))
        df.write.parquet(
            self._folder / folder, partitionBy="_month", compression=codec(self.spark)
        )
        for name in self._folder.names(folder):
            if name.startswith("_month="):
                parts.append(
                    {
                        "folder": f"{folder}/{name}",
                        "month": int(name.removeprefix("_month=")),
                    }
                )
        parts = parts or [
            self._write_part(table, operation.rows.limit(0)) | {"month": NO_MONTH}
        ]
        layout = {"kind": ByMonth.__name__, "month_column": operation.column}
        return {
            "schema": operation.rows.schema.jsonValue(),
            "parts": sorted(parts, key=itemgetter("month")),
        } | layout

    def _write_together(
        self, tables: Mapping[str, DataFrame]
    ) -> dict[str, dict[str, Any]]:
        """Write several tables in one job, each to its own folder.

        Each table's files also contain the other tables' columns, filled with nulls.
        """
        return self._write_apart(
            union_with_source_index(list(tables.values()), "_table"), tables
        )

    def _write_apart(
        self, df: DataFrame, tables: Mapping[str, DataFrame]
    ) -> dict[str, dict[str, Any]]:
        """Write each row to the table indexed by its `_table` column. Only the schemas of `tables` are used."""

        def finalize_table(place: int, table: str) -> dict[str, Any]:
            part = {"folder": self._new_folder(table)}
            if staging_folder.has(f"_table={place}"):
                staging_folder.hand_over(
                    f"_table={place}", self._folder / part["folder"]
                )
            else:
                part = self._write_part(table, tables[table].limit(0))
            return {"schema": tables[table].schema.jsonValue(), "parts": [part]}

        staging_folder = OwnFolder(self.spark, self.path, "_batch")
        try:
            df.write.parquet(
                staging_folder.path, partitionBy="_table", compression=codec(self.spark)
            )
            return {
                table: finalize_table(index, table)
                for index, table in enumerate(tables)
            }
        finally:
            staging_folder.remove()

    def _folded(self, table: str, entry: dict[str, Any]) -> dict[str, Any]:
        schema, (base_parts, delta_parts) = StructType.fromJson(
            entry["schema"]
        ), _get_base_and_delta_parts(entry)
        if not delta_parts:
            return entry
        if not (column := entry.get("month_column")):
            return entry | {"parts": [self._write_part(table, self._assemble(entry))]}
        delta_df = self._scan(_add_tombstone_field(schema), delta_parts)
        superseded_df = _filter_by_keys(
            self._scan(schema, base_parts), delta_df.select(*entry["key"]), "left_semi"
        )
        timestamps_df = superseded_df.select(column).union(
            delta_df.filter(F.isnull(TOMBSTONE_COLUMN)).select(column)
        )
        affected_months = {
            month
            for (month,) in timestamps_df.select(utc_month(F.col(column)))
            .distinct()
            .collect()
        }
        return self._write_months(
            table,
            ByMonth(self._assemble(entry, affected_months), column, affected_months),
            base_parts,
        )

    def _compacted(self, table: str, entry: dict[str, Any]) -> dict[str, Any]:
        older_parts = entry["parts"][:-APPEND_FOLDERS_MERGED]
        latest_parts = entry["parts"][-APPEND_FOLDERS_MERGED:]
        generations = [part.get("generation", 0) for part in latest_parts]
        if generations != [generations[0]] * APPEND_FOLDERS_MERGED:
            return entry
        merged_part = self._write_part(
            table,
            self._assemble(entry | {"parts": latest_parts}),
            entry.get("date_column"),
        )
        return self._compacted(
            table,
            entry
            | {
                "parts": [
                    *older_parts,
                    merged_part | {"generation": generations[0] + 1},
                ]
            },
        )

    def _write_part(
        self,
        table: str,
        df: DataFrame,
        date_column: str | None = None,
        has_multiple_dates: bool = True,
    ) -> dict[str, Any]:
        folder = self._new_folder(table)
        if date_column and has_multiple_dates:
            # Range-partition so a low-volume date ends up in one file while a high-volume date is spread across tasks.
            n_partitions = self.spark.sparkContext.defaultParallelism
            df = df.repartitionByRange(
                n_partitions, date_column, F.hash(*map(quoted, df.columns))
            )
        df.write.parquet(
            self._folder / folder,
            partitionBy=date_column,
            compression=codec(self.spark),
        )
        return {"folder": folder}

    def _new_folder(self, table: str) -> str:
        return f"{table}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def _assemble(
        self,
        entry: Mapping[str, Any],
        months: Collection[int] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        def apply_key_filter(df: DataFrame) -> DataFrame:
            return df if keys is None else _filter_by_keys(df, keys, "left_semi")

        schema, (base_parts, delta_parts) = StructType.fromJson(
            entry["schema"]
        ), _get_base_and_delta_parts(entry)
        base_parts = [
            part
            for part in base_parts
            if months is None or "month" not in part or part["month"] in months
        ]
        base_df = apply_key_filter(self._base_rows(entry, schema, base_parts))
        if not delta_parts:
            return base_df
        delta_df = apply_key_filter(
            union_with_source_index(
                [
                    self._scan(_add_tombstone_field(schema), [part])
                    for part in delta_parts
                ],
                "_order",
            )
        )
        delta_keys_df = delta_df.select(*entry["key"])
        recency_rank = (
            F.rank().over(Window.partitionBy(*entry["key"]).orderBy(F.desc("_order")))
            if delta_parts[1:]
            else F.lit(1)
        )
        latest_df = delta_df.withColumn("_age", recency_rank).filter(
            (F.col("_age") == 1) & F.isnull(TOMBSTONE_COLUMN)
        )
        if (
            keys is None
            and should_use_bloom_filter(base_df)
            and not fits_broadcast(delta_keys_df)
        ):
            might_match = Sieve.of(delta_keys_df).passes(*entry["key"])
            unchanged_df = base_df.filter(~might_match).union(
                _filter_by_keys(base_df.filter(might_match), delta_keys_df, "left_anti")
            )
        else:
            unchanged_df = _filter_by_keys(base_df, delta_keys_df, "left_anti")
        return unchanged_df.union(latest_df.select(*map(quoted, schema.names)))

    def _base_rows(
        self, entry: Mapping[str, Any], schema: StructType, parts: list[dict]
    ) -> DataFrame:
        if "date_column" not in entry:
            return self._scan(schema, parts)

        def read_valid_rows(part: dict) -> DataFrame:
            df = self._scan(schema, [part]).select(*map(quoted, schema.names))
            return (
                df.filter(F.col(entry["date_column"]).between(*_parse_date_range(part)))
                if "first" in part
                else df
            )

        return reduce(DataFrame.union, map(read_valid_rows, parts))

    def _scan(self, schema: StructType, parts: list[dict]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[self._folder / part["folder"] for part in parts]
        )


def _get_base_and_delta_parts(
    entry: Mapping[str, Any],
) -> tuple[list[dict], list[dict]]:
    """Split a table's parts into base data and upsert deltas, oldest first."""
    parts = entry["parts"]
    n_base = (
        max(sum("month" in part for part in parts), 1) if "key" in entry else len(parts)
    )
    return parts[:n_base], parts[n_base:]


def _add_tombstone_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(TOMBSTONE_COLUMN, BooleanType())])


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter `df` with a null-safe semi or anti join on the columns of `keys`."""
    join_condition = " AND ".join(
        f"{quoted(name)} <=> _key_{n}" for n, name in enumerate(keys.columns)
    )
    return df.join(
        keys.toDF(*(f"_key_{n}" for n in range(len(keys.columns)))),
        F.expr(join_condition),
        how,
    )


def _get_manifest_path(version: int) -> str:
    return f"_versions/{version:010d}.json"


def _serialize_date_range(first: date, last: date) -> dict[str, str]:
    return {"first": first.isoformat(), "last": last.isoformat()}


def _parse_date_range(part: Mapping[str, Any]) -> tuple[date, date]:
    return date.fromisoformat(part["first"]), date.fromisoformat(part["last"])


def _exclude_date_range(parts: list[dict], first: date, last: date) -> list[dict]:
    """Return `parts` with the dates from `first` to `last` inclusive removed from their valid ranges."""
    remaining_parts = []
    for part in parts:
        start, end = _parse_date_range(part)
        if end < first or start > last:
            remaining_parts.append(part)
            continue
        if start < first:
            remaining_parts.append(
                part | _serialize_date_range(start, first - timedelta(days=1))
            )
        if end > last:
            remaining_parts.append(
                part | _serialize_date_range(last + timedelta(days=1), end)
            )
    return remaining_parts
