"""Traversal of reply chains of arbitrary depth.

Imported threads can contain nested replies and cycles. The ancestor search iterates only over distinct
parent posts, so thread size does not affect it. Each iteration doubles the distance traversed (pointer
jumping), so a chain of depth d takes about log2(d) iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.predicates import is_live, is_reply, is_soft_deleted
from chatsteward.operators.joins import lookup, skew_join, union_all
from chatsteward.sources.scratch import ScratchStorage

# Number of ancestor lookups chained into a single query in `propagate_to_replies`.
_HOPS = 8


def _find_nearest_matching_ancestor(
    posts: DataFrame, condition: Column, scratch: ScratchStorage
) -> DataFrame:
    """For each referenced `rootid`, return the nearest `ancestor` at or above it that matches `condition`.

    The ancestor is a struct of its `id`, its `deleteat` and its `distance` from a reply to that rootid.
    """
    parent_ids = posts.filter(is_reply()).select(F.col("rootid").alias("id")).distinct()
    existing_posts = posts.select(
        "id", "rootid", "deleteat", F.lit(True).alias("present")
    )
    is_match = condition.eqNullSafe(True)
    frontier = scratch.save(
        parent_ids.join(existing_posts, "id", "left")
        .filter(is_match | is_reply())
        .select(
            "id",
            is_match.alias("found"),
            F.when(is_match, F.col("id")).otherwise(F.col("rootid")).alias("reached"),
            F.when(is_match, 0).otherwise(1).cast("bigint").alias("steps"),
            "deleteat",
        )
    )
    resolved_dfs = [frontier.filter("found")]
    # Stop early if an iteration resolves nothing: the remaining chains are cyclic or have no matching ancestor.
    while frontier.select("found").distinct().count() == 2:
        unresolved = frontier.filter(~F.col("found"))
        next_hops = union_all([*resolved_dfs, unresolved]).select(
            F.col("id").alias("reached"),
            F.struct("found", "reached", "steps", "deleteat").alias("hop"),
        )
        frontier = scratch.save(
            skew_join(unresolved, next_hops, "reached").selectExpr(
                "id",
                "hop.found",
                "hop.reached",
                "steps + hop.steps AS steps",
                "hop.deleteat",
            )
        )
        resolved_dfs.append(frontier.filter("found"))
    distance = (F.col("steps") + 1).cast("int").alias("distance")
    ancestor = F.struct(F.col("reached").alias("id"), "deleteat", distance)
    return union_all(resolved_dfs).select(
        F.col("id").alias("rootid"), ancestor.alias("ancestor")
    )


def with_missing_ancestor(posts: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Add an `ancestor` column identifying the missing post in each reply chain, or null if there is none."""
    missing_ancestors = _find_nearest_matching_ancestor(
        posts, F.col("present").isNull(), scratch
    )
    return lookup(posts, missing_ancestors, "rootid", only=is_reply())


def with_deleted_ancestor(posts: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Add the nearest soft-deleted `ancestor` of each live post that has one. All other posts get null."""
    deleted_ancestors = _find_nearest_matching_ancestor(
        posts, is_soft_deleted(), scratch
    )
    return lookup(posts, deleted_ancestors, "rootid", only=is_reply() & is_live())


def propagate_to_replies(posts: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Propagate values from seed posts to their descendants, incrementing `pass_no` at each reply level.

    `posts` has `id`, `rootid`, `pass_no` (non-null for seed posts) and any payload columns to propagate. Returns
    the materialized `id`, earliest `pass_no` and corresponding payload of each seed post and descendant.
    """
    payload_columns = posts.drop("id", "rootid", "pass_no").columns
    seed = F.when(F.isnotnull("pass_no"), F.struct("pass_no", *payload_columns)).alias(
        "first"
    )
    state = posts.select("id", seed, F.when(is_reply(), F.col("rootid")).alias("up"))
    state = scratch.save(state.filter("first IS NOT NULL OR up IS NOT NULL"))
    distance = 1
    while True:
        # Invariant: `first` covers `distance` posts (a post and its nearest ancestors); `up` is the next ancestor.
        ancestors = state.selectExpr("id AS up", "struct(first, up) AS hop")
        pending = state.filter("up IS NOT NULL")
        for hops in range(1, _HOPS + 1):
            candidate = F.col("hop.first").withField(
                "pass_no", F.col("hop.first.pass_no") + hops * distance
            )
            earliest = F.least("first", candidate)
            pending = lookup(pending, ancestors, "up").select(
                "id",
                earliest.alias("first"),
                "hop.up",
                (~earliest.eqNullSafe(F.col("first"))).alias("is_new"),
            )
        state = scratch.save(
            union_all([pending, state.filter("up IS NULL").drop("is_new")])
        )
        distance *= _HOPS + 1
        # Check for convergence: if the last hop updated no post, further hops cannot either.
        if state.filter("is_new").isEmpty():
            return state.filter("first IS NOT NULL").select("id", "first.*")
