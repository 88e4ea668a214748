"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import logging
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatsteward.operators.joins import union_with_source_index
from chatsteward.session import run_concurrently
from chatsteward.sources.folders import OwnFolder

log = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or else one in the warehouse, which executors share too.

    The warehouse that Spark makes up when none is configured lies on one machine's disk, so a cluster must name either.
    """
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if re.fullmatch("file:.*/spark-warehouse", warehouse_dir) and not re.match(
        r"local(\[|$)", spark.sparkContext.master
    ):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse_dir}/_checkpoints"


def resolve_output_dir(spark: SparkSession, target: str | None = None) -> str:
    """Return `target` if given, otherwise a unique path under the shared directory."""
    if target is None:
        target = f"{get_shared_dir(spark).rstrip('/')}/output-{uuid.uuid4().hex}"
        log.info("no target given; writing to %s", target)
    return target


class ScratchStorage:
    """Materializes DataFrames that are read more than once, which also truncates their lineage.

    A materialized table has a known size, so Spark broadcasts it exactly when it is under the broadcast
    threshold. When used as a context manager, the folder is deleted on exit. Otherwise it is kept until the
    application ends, because a DataFrame returned to the caller may still read from it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder = OwnFolder(spark, get_shared_dir(spark), "scratch")
        self._saved: list[tuple[DataFrame, OwnFolder]] = []

    def save(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        compression: str | None = None,
    ) -> DataFrame:
        folder = OwnFolder(self.spark, self._folder.path, "table")
        rows.write.parquet(
            folder.path, partitionBy=partition_by, compression=compression
        )
        self._folder.remove_at_exit()
        saved_df = self.spark.read.schema(rows.schema).parquet(folder.path)
        self._saved.append((saved_df, folder))
        return saved_df

    def save_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Save several named DataFrames concurrently."""
        return dict(
            zip(dfs, run_concurrently(self.spark, self.save, dfs.values()), strict=True)
        )

    def save_together(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Save several named DataFrames in a single query, so shared broadcasts and shuffles are computed once.

        The DataFrames are unioned. Columns of the same type share generic slot columns to keep the union narrow.
        """
        if len(dfs) < 2:
            return self.save_all(dfs)
        folder = OwnFolder(self.spark, self._folder.path, "tables")
        type_ids = {}

        def rename_to_slots(rows: DataFrame) -> DataFrame:
            type_counts, slot_names = Counter(), []
            for _, dtype in rows.dtypes:
                type_counts[dtype] += 1
                slot_names.append(
                    f"slot_{type_ids.setdefault(dtype, len(type_ids))}_{type_counts[dtype]}"
                )
            return rows.toDF(*slot_names)

        def read_partition(index: int) -> DataFrame:
            paths = [folder / name for name in [f"frame={index}"] if folder.has(name)]
            return (
                self.spark.read.schema(renamed_dfs[index].schema)
                .parquet(*paths)
                .toDF(*source_dfs[index].columns)
            )

        source_dfs = list(dfs.values())
        renamed_dfs = [rename_to_slots(df) for df in source_dfs]
        union_with_source_index(renamed_dfs, "frame").write.parquet(
            folder.path, partitionBy="frame"
        )
        self._folder.remove_at_exit()
        saved_dfs = run_concurrently(self.spark, read_partition, range(len(dfs)))
        self._saved += [(df, folder) for df in saved_dfs]
        return dict(zip(dfs, saved_dfs, strict=True))

    def keep_only(self, retained_dfs: Iterable[DataFrame]) -> None:
        """Delete all folders saved so far, except those backing `retained_dfs`."""
        retained_ids = {id(df) for df in retained_dfs}
        retained_folders = {
            folder for saved_df, folder in self._saved if id(saved_df) in retained_ids
        }
        for folder in {folder for _, folder in self._saved} - retained_folders:
            folder.remove()
        self._saved = [
            (saved_df, folder)
            for saved_df, folder in self._saved
            if folder in retained_folders
        ]

    def __enter__(self) -> ScratchStorage:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()


def saved(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared directory and return a DataFrame that reads the result."""
    return ScratchStorage(rows.sparkSession).save(rows)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Uses Arrow, which unlike a plain list needs no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
