"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsteward.llm.groups import hot_key_join
from chatsteward.sources.scratch import ScratchStorage


def find_connected_components(
    links: DataFrame, output_storage: ScratchStorage
) -> DataFrame:
    """Map each linked `node` to the smallest node of its component, `root`, and save the result in `output_storage`.

    Each edge in `links` has a `high` endpoint and a smaller `low` one. Steps rewire edges towards smaller nodes, never
    increasing the edge count, until every component is a star. Even a path graph converges in O(log n) steps.
    """
    with ScratchStorage(links.sparkSession) as scratch:
        for step in cycle((_large_star, _small_star)):
            links = scratch.save(links.distinct())
            nodes = scratch.save(_aggregate_neighbourhoods(links))
            scratch.keep_only([links, nodes])
            if nodes.filter((F.col("n_smaller") > 0) & (F.col("degree") > 1)).isEmpty():
                break
            links = step(links, nodes)
        return output_storage.save(
            nodes.select("node", F.col("smallest").alias("root"))
        )


def _aggregate_neighbourhoods(links: DataFrame) -> DataFrame:
    endpoints = links.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("smallest"),
        F.count("*").alias("degree"),
        F.count_if(F.col("low") < F.col("node")).alias("n_smaller"),
    )


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = hot_key_join(
        links.withColumnRenamed("low", "node"), nodes, "node", "degree"
    )
    return joined.select("high", F.col("smallest").alias("low"))


def _small_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = hot_key_join(
        links.withColumnRenamed("high", "node"), nodes, "node", "degree"
    )
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("node")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("smallest").alias("low"))
