"""Partition a table into contiguous shards of equal weight.

Spark's range partitioning balances row counts and resamples its boundaries on every run. These boundaries depend
only on the data, so files and sequences are deterministic across clusters and retries.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsteward.llm.batches import lengths_to_offsets, sliced_udf
from chatsteward.sources.scratch import ScratchStorage

# Cap the shard count to keep the plan within 10 MB. At the cap, shards grow beyond the target weight instead.
MAX_SHARDS = 1 << 18


@dataclass(frozen=True)
class ShardPlan:
    """The first `row_key` of each shard, and the cumulative weight of all preceding rows."""

    first_keys: np.ndarray
    starts: np.ndarray

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add a `shard` column and repartition so that partition n holds shard n, sorted by the `key` column."""
        spark = df.sparkSession
        boundaries_bc = spark.sparkContext.broadcast(self.first_keys[1:])

        def get_shard_ids(keys: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(boundaries_bc.value, _as_bytes(keys), "right"),
                pa.int32(),
            )

        sharded = df.withColumn("shard", sliced_udf(spark, get_shard_ids, "int")("key"))
        return sharded.repartitionById(
            max(len(self.starts), 1), "shard"
        ).sortWithinPartitions("key")


def plan_shards(df: DataFrame, weight: Column, shard_weight: int) -> ShardPlan:
    """Plan shards of about `shard_weight` each, ordered by the `key` column. Only keys and weights are sorted."""
    with ScratchStorage(df.sparkSession) as scratch:
        weights = df.groupBy("key").agg(F.sum(weight).alias("weight"))
        sorted_weights = scratch.save(
            weights.orderBy("key").withColumn("range", F.spark_partition_id())
        )
        partition_totals = dict(sorted_weights.groupBy("range").sum("weight").collect())
        partition_offsets = lengths_to_offsets(
            [
                partition_totals.get(i, 0)
                for i in range(max(partition_totals, default=0) + 1)
            ]
        ).tolist()
        shard_weight = max(shard_weight, -(-partition_offsets[-1] // MAX_SHARDS))
        start = (
            F.get(
                F.from_json(F.lit(json.dumps(partition_offsets)), "array<bigint>"),
                F.col("range"),
            )
            + F.sum("weight").over(Window.partitionBy("range").orderBy("key"))
            - F.col("weight")
        )
        boundaries = (
            sorted_weights.select("key", start.alias("start"))
            .groupBy(F.expr(f"start div {shard_weight}"))
            .agg(F.min("key").alias("key"), F.min("start").alias("start"))
            .toArrow()
            .sort_by("key")
        )
    return ShardPlan(_as_bytes(boundaries["key"]), boundaries["start"].to_numpy())


def _as_bytes(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(keys.to_pylist(), "S32")
