"""Near-duplicate detection with SimHash: documents match when their fingerprints are within a Hamming distance."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chatsteward.llm.batches import sliced_udf
from chatsteward.llm.columns import row_key, unique_column_name
from chatsteward.llm.components import find_connected_components
from chatsteward.llm.groups import hot_key_join
from chatsteward.llm.trie_join import find_spanning_edges
from chatsteward.sources.scratch import ScratchStorage, saved

_HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings.

    `node_size` limits the fingerprints per task and `broadcast_keys` limits the broadcast size. Neither affects
    the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    node_size: int = 1 << 16
    broadcast_keys: int = 1 << 20

    def fingerprint(self, text: bytes) -> int:
        """Compute the SimHash as a bitwise majority vote over the XXH64 hashes of all shingles, including duplicates.

        Text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer than `shingle_words` words
        forms a single shingle.
        """
        words = text.lower().split()
        shingles = zip(
            *(words[i:] for i in range(min(self.shingle_words, len(words)))),
            strict=False,
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(self.seed)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each input row.

    `component_id` is the smallest non-null id in the connected component, or null if all of its ids are null.
    Fingerprints are deduplicated before the search, which is exact.

    Null or blank texts have fingerprint 0 and are matched like any other. Long texts are not truncated. A bit set in
    exactly half of the shingle hashes resolves to 0. Duplicate rows are preserved, empty input returns no rows, and
    extra columns are ignored.
    """
    fingerprints = saved(docs.select("doc_id", _fingerprint(docs, config)))
    groups = _group_fingerprints(fingerprints, F.col("doc_id"), config)
    return hot_key_join(fingerprints, groups, "fingerprint", "copies").select(
        "doc_id",
        "fingerprint",
        F.col("first").alias("component_id"),
        F.col("size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each `find_near_duplicate_groups` group, preserving all columns.

    Equal or null ids are ordered by a hash of the text, and remaining ties are broken arbitrarily. Text is not
    shuffled as long as the keys of the dropped rows fit within the broadcast limit.
    """
    key = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(key, row_key("text"))
    with ScratchStorage(docs.sparkSession) as scratch:
        fingerprints = scratch.save(keyed_docs.select(key, _fingerprint(docs, config)))
        groups = _group_fingerprints(fingerprints, F.col(key), config).filter(
            F.col("size") > 1
        )
        is_canonical = (F.col(key) == F.col("first")).alias("stays")
        key_counts = (
            hot_key_join(fingerprints, groups, "fingerprint", "copies")
            .groupBy(key, is_canonical)
            .count()
        )
        duplicates = saved(key_counts.filter("NOT stays OR count > 1"))
    n_keys, n_tied_keys = duplicates.agg(F.count("*"), F.count_if("stays")).first()
    maybe_broadcast = F.broadcast if n_keys <= config.broadcast_keys else lambda df: df
    deduplicated = keyed_docs.join(
        maybe_broadcast(duplicates.select(key)), key, "left_anti"
    )
    if n_tied_keys:
        tied_docs = keyed_docs.join(
            maybe_broadcast(duplicates.filter("stays").select(key)), key, "left_semi"
        )
        deduplicated = deduplicated.union(tied_docs.dropDuplicates([key]))
    return deduplicated.drop(key)


def _fingerprint(docs: DataFrame, config: SimHashConfig) -> Column:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                config.fingerprint(text or b"")
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return sliced_udf(docs.sparkSession, compute_fingerprints, "long")("text").alias(
        "fingerprint"
    )


def _group_fingerprints(
    fingerprints: DataFrame, sort_key: Column, config: SimHashConfig
) -> DataFrame:
    """Group fingerprints into connected components and return one row per distinct fingerprint.

    `copies` and `own_first` are the fingerprint's row count and minimum `sort_key`. `size` and `first` are the same
    aggregates over its component.
    """
    with ScratchStorage(fingerprints.sparkSession) as scratch:
        nodes = scratch.save(
            fingerprints.groupBy("fingerprint").agg(
                F.count("*").alias("copies"), F.min(sort_key).alias("own_first")
            )
        )
        edges = find_spanning_edges(
            nodes, config.max_distance, config.node_size, scratch
        )
        roots = find_connected_components(edges, scratch).withColumnRenamed(
            "node", "fingerprint"
        )
        connected_nodes = scratch.save(nodes.join(roots, "fingerprint"))
        components = connected_nodes.groupBy("root").agg(
            F.count("*").alias("members"),
            F.sum("copies").alias("size"),
            F.min("own_first").alias("first"),
        )
        isolated_nodes = nodes.join(roots, "fingerprint", "left_anti")
        return saved(
            hot_key_join(connected_nodes, components, "root", "members")
            .drop("root", "members")
            .unionByName(
                isolated_nodes.withColumns(
                    {"size": F.col("copies"), "first": F.col("own_first")}
                )
            )
        )
