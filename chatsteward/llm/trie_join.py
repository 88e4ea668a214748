"""Find 64-bit fingerprints within a given Hamming distance of each other using a self-join on their binary trie.

Pairs of nodes at the same depth are traversed together, accumulating the Hamming distance between their paths.
A pair and its descendants are pruned once the distance exceeds the budget. Spark expands the top of the trie as a
DataFrame of node pairs until both nodes in a pair fit the size limit; a task then traverses that pair to the leaves.
Dense regions of the trie are therefore split further, and no task processes more than two size-limited nodes.

Near the root almost every pair exists, so the cost depends on the distance budget. By the pigeonhole principle, one
half of a pair's bits contains at most half of its mismatches. The search therefore uses two tries, one starting with
each half, and each allows only half of the budget in its leading half.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.llm.batches import map_batches
from chatsteward.llm.groups import hot_key_join
from chatsteward.sources.scratch import ScratchStorage, create_literal_df

_HALF_KEY_BITS = 32
_STRIDE_BITS = 4
# A node id is its root id followed by its path bits. The second trie stores keys with their halves swapped.
_PLAIN, _SWAPPED = 2, 3
_PAIR_BATCH_SIZE = 1 << 16


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, node_size: int, scratch: ScratchStorage
) -> DataFrame:
    """Return edges (`high`, `low`) that span the connected components of the distinct `fingerprint` values.

    The components are the same as if every pair within `max_distance` were connected. A task holds two nodes of at
    most `node_size` fingerprints each, and emits fewer edges than it has fingerprints.
    """
    if node_size < 1 << _STRIDE_BITS:
        raise ValueError(f"node_size must be at least {1 << _STRIDE_BITS}")
    value = F.col("fingerprint")
    swapped = F.shiftleft(value, _HALF_KEY_BITS).bitwiseOR(
        F.shiftrightunsigned(value, _HALF_KEY_BITS)
    )
    keys = fingerprints.select(
        F.stack(F.lit(2), F.lit(_PLAIN), value, F.lit(_SWAPPED), swapped).alias(
            "trie", "key"
        )
    )
    root_pairs = [(root, root, 0) for root in (_PLAIN, _SWAPPED)]
    pairs = create_literal_df(
        fingerprints.sparkSession, root_pairs, "left long, right long, errors int"
    )

    task_inputs = []
    for depth in count(_STRIDE_BITS, _STRIDE_BITS):
        node_keys = keys.withColumn("node", _node_id_at_depth(depth))
        nodes = scratch.save(node_keys.groupBy("node").agg(F.count("*").alias("size")))
        pairs = scratch.save(
            _expand_child_pairs(pairs, nodes, _get_distance_budget(depth, max_distance))
        )
        fits_in_task = F.greatest("left_size", "right_size") <= node_size
        fit_flags = {row[0] for row in pairs.select(fits_in_task).distinct().collect()}
        if True in fit_flags:
            task_inputs.append(
                _join_node_keys(
                    pairs.filter(fits_in_task), node_keys, nodes
                ).withColumn("depth", F.lit(depth))
            )
        if False not in fit_flags:
            break
        pairs = pairs.filter(~fits_in_task)
        if True in fit_flags:
            keys = scratch.save(
                _collect_node_keys(pairs, node_keys, nodes).select("trie", "key")
            )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_struct_array():
                yield _build_spanning_forest(pair, max_distance)

    if not task_inputs:
        return create_literal_df(fingerprints.sparkSession, [], "high long, low long")
    return map_batches(
        reduce(DataFrame.unionByName, task_inputs),
        generate_edges,
        "high long, low long",
    )


def _get_distance_budget(depth: int, max_distance: int) -> int:
    return max_distance // 2 if depth <= _HALF_KEY_BITS else max_distance


def _node_id_at_depth(depth: int) -> Column:
    return F.shiftleft(F.col("trie").cast("long"), depth).bitwiseOR(
        F.shiftrightunsigned("key", 64 - depth)
    )


def _expand_child_pairs(pairs: DataFrame, nodes: DataFrame, budget: int) -> DataFrame:
    """Expand node pairs by one stride, pairing each left child with the right children within the distance budget."""
    flip_masks = F.explode(
        F.lit([mask for mask in range(1 << _STRIDE_BITS) if mask.bit_count() <= budget])
    )
    right_child_bits = (
        F.col("node").bitwiseAND((1 << _STRIDE_BITS) - 1).bitwiseXOR(F.col("flip"))
    )
    candidates = (
        pairs.select("left", "right", "errors")
        .join(nodes, F.shiftright("node", _STRIDE_BITS) == F.col("left"))
        .withColumn("flip", flip_masks)
        .select(
            F.col("node").alias("left"),
            F.col("size").alias("left_size"),
            F.shiftleft("right", _STRIDE_BITS)
            .bitwiseOR(right_child_bits)
            .alias("right"),
            (F.col("errors") + F.bit_count("flip")).alias("errors"),
        )
        .filter((F.col("errors") <= budget) & (F.col("left") <= F.col("right")))
    )
    return candidates.join(nodes.toDF("right", "right_size"), "right")


def _collect_node_keys(
    pairs: DataFrame, node_keys: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the keys of the nodes in `pairs`. The join includes all `nodes` so that no hot key reaches the shuffle."""
    paired = pairs.select(
        F.explode(F.array("left", "right")).alias("node"), F.lit(True).alias("paired")
    ).distinct()
    flagged_keys = hot_key_join(
        node_keys, nodes.join(paired, "node", "left"), "node", "size"
    )
    return flagged_keys.filter("paired")


def _join_node_keys(
    pairs: DataFrame, node_keys: DataFrame, nodes: DataFrame
) -> DataFrame:
    key_lists = (
        _collect_node_keys(pairs, node_keys, nodes)
        .groupBy("node")
        .agg(F.collect_list("key"))
    )
    return pairs.join(key_lists.toDF("left", "left_keys"), "left").join(
        key_lists.toDF("right", "right_keys"), "right"
    )


def _build_spanning_forest(pair: pa.StructScalar, max_distance: int) -> pa.RecordBatch:
    """Build a spanning forest with the same connected components as the matching key pairs under two nodes."""
    left, right = (
        pair[side].values.to_numpy().view(np.uint64)
        for side in ("left_keys", "right_keys")
    )
    keys = np.union1d(left, right)
    depth = pair["depth"].as_py()
    initial_pair = [
        0,
        len(left),
        len(keys) - len(right),
        len(keys),
        pair["errors"].as_py(),
    ]
    roots = np.arange(len(keys))
    for src, dst in _find_close_leaf_pairs(
        keys, np.array(initial_pair, np.int32)[:, None], depth, max_distance
    ):
        roots = _union_sets(roots, src, dst)
    if pair["left"].as_py() >> depth == _SWAPPED:
        keys = keys << np.uint64(_HALF_KEY_BITS) | keys >> np.uint64(_HALF_KEY_BITS)
    has_parent = roots != np.arange(len(keys))
    endpoints = keys.view(np.int64)[has_parent], keys.view(np.int64)[roots[has_parent]]
    return pa.record_batch(
        {"high": np.maximum(*endpoints), "low": np.minimum(*endpoints)}
    )


def _find_close_leaf_pairs(
    keys: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Traverse node pairs depth-first and yield the indices in `keys` of leaf pairs within the distance budget.

    A node is a range of the sorted `keys`. Each column of `pairs` holds two such ranges and their accumulated distance.
    """

    @cache
    def get_bit_prefix_sums(level: int) -> np.ndarray:
        return np.cumulative_sum(
            keys >> np.uint64(63 - level) & np.uint64(1),
            dtype=np.int32,
            include_initial=True,
        )

    def get_child_ranges(
        start: np.ndarray, end: np.ndarray, level: int
    ) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        split = end - (
            get_bit_prefix_sums(level)[end] - get_bit_prefix_sums(level)[start]
        )
        return (start, split), (split, end)

    stack = [(pairs, depth)]
    while stack:
        pairs, depth = stack.pop()
        # A single-key node has no further branches, so two such nodes can be compared directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        leaves = pairs[:3:2, is_leaf_pair]
        yield leaves[
            :, np.bitwise_count(keys[leaves[0]] ^ keys[leaves[1]]) <= max_distance
        ]
        if is_leaf_pair.all():
            continue

        pairs, child_pairs, budget = (
            pairs[:, ~is_leaf_pair],
            [],
            _get_distance_budget(depth + 1, max_distance),
        )
        right_children = get_child_ranges(pairs[2], pairs[3], depth)
        for left_bit, left in enumerate(get_child_ranges(pairs[0], pairs[1], depth)):
            for right_bit, right in enumerate(right_children):
                distances = pairs[4] + (left_bit ^ right_bit)
                is_valid = (
                    (left[0] < left[1]) & (right[0] < right[1]) & (left[0] <= right[0])
                )
                child_pairs.append(
                    np.stack([*left, *right, distances])[
                        :, is_valid & (distances <= budget)
                    ]
                )
        pairs = np.concatenate(child_pairs, axis=1)
        stack += [
            (pairs[:, i : i + _PAIR_BATCH_SIZE], depth + 1)
            for i in range(0, pairs.shape[1], _PAIR_BATCH_SIZE)
        ]


def _union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the sets of each (`src`, `dst`) index pair using vectorized union-find and return the updated `roots`."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
