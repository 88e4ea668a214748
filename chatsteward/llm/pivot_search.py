"""Exact top-k inner product search using a pivot-distance index (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot, and the keys are range-partitioned into
annuli. Adjacent annuli share a bucket (`shelf`), so a query is shuffled once for all the annuli it needs from that
bucket. Buckets are stored in size-bounded blocks, so a skewed bucket or a heavily duplicated vector spans many tasks.

Each query ranks the annuli by their score upper bound and probes them in rounds that grow geometrically. Each round
joins batches of queries to the blocks of their next annuli and merges the hits into each query's running top k. The
k-th score is the pruning threshold: an annulus whose bound is below it is skipped, and a query finishes once all its
remaining annuli are pruned. Pruning only saves work; it never changes the result.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsteward.llm.annuli import (
    MAX_MATRIX_CELLS,
    Annuli,
    Pivots,
    inner_products,
    squared_norms,
)
from chatsteward.llm.batches import (
    lengths_to_offsets,
    chunk_slices,
    from_binary,
    map_batches,
    to_binary,
    to_lists,
)
from chatsteward.llm.groups import sample_by_quota
from chatsteward.sources.scratch import ScratchStorage, create_literal_df, saved

log = logging.getLogger(__name__)

_KEYED_SCHEMA = "vec_id long, vector binary, length double, annulus long, pivot long, distance double"
_PENDING_QUERY_SCHEMA = (
    "row long, query_id long, vector binary, score_to_beat long, id_to_beat long"
)
_HIT_SCHEMA = "row long, query_id long, vec_id long, score long"
_NO_SCORE = -(1 << 63)
# Even a small index needs enough buckets for parallelism, and a bucket's annuli must fit in one 64-bit bitmask.
_FEWEST_SHELVES, _WIDEST_SHELF = 32, 63


@dataclass(frozen=True)
class PivotLayout:
    """Tuning parameters for the index layout. None of them affects search results.

    Pivots are fitted on a sample of at most `sample_components` vector components. The pivot count is the cube root
    of the vector count, capped at `max_pivots`, and each pivot has `annuli_each` annuli; this bounds the broadcast
    size. `block_bytes` is the target size of an index block and the maximum size of a query batch. Each round
    multiplies the number of annuli covered by `growth`.
    """

    sample_components: int = 1 << 21
    max_pivots: int = 1024
    annuli_each: int = 4
    block_bytes: int = 1 << 20
    growth: int = 8


@dataclass(frozen=True)
class _VectorCodec:
    """Binary encoding of vectors as `width` integers of the narrowest type that fits every component."""

    width: int
    dtype: np.dtype

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        matrix = np.zeros((len(vectors), self.width), self.dtype)
        matrix[
            np.arange(self.width) < pc.list_value_length(vectors).to_numpy()[:, None]
        ] = pc.list_flatten(vectors)
        return matrix

    def pack(self, matrix: np.ndarray) -> pa.Array:
        return to_binary(matrix.ravel(), self.width * np.arange(len(matrix) + 1))

    def unpack(self, vectors: pa.Array) -> np.ndarray:
        return from_binary(vectors, self.dtype)[0].reshape(-1, self.width)

    def rows_in(self, n_bytes: int) -> int:
        return max(n_bytes // (8 + self.width * self.dtype.itemsize), 1)


@dataclass(frozen=True)
class PivotIndex:
    """The materialized `blocks`, the block count per bucket of `span` annuli, and the geometry used for pruning."""

    layout: PivotLayout
    packing: _VectorCodec
    pivots: Pivots
    annuli: Annuli
    span: int
    n_blocks: Column
    blocks: DataFrame


def quantise_embeddings(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return vec_id and an integer `vector` holding floor(`scale` * x) for each component x of `embedding`.

    Embeddings that are null, or have a null or non-finite component, are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def build_pivot_index(
    vectors: DataFrame, layout: PivotLayout = PivotLayout()
) -> PivotIndex:
    """Build an index over the `vec_id` and integer `vector` columns of `vectors`. Other columns are ignored.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are zero-padded.
    Duplicate rows are indexed separately. Raises ValueError if components are so large that scores could overflow.
    """
    vectors = _filter_valid_vectors(vectors)
    n_vectors, codec = _profile_vectors(vectors)
    hashed = vectors.select("vector", F.xxhash64("vector").alias("draw"))
    sample = sample_by_quota(hashed, max(layout.sample_components // codec.width, 1))[
        "vector"
    ]
    sample = (
        codec.matrix(sample) if n_vectors else np.zeros((1, codec.width), codec.dtype)
    )
    pivots = Pivots.fit(
        sample,
        min(math.ceil(math.cbrt(n_vectors)), layout.max_pivots),
        layout.annuli_each,
    )

    with ScratchStorage(vectors.sparkSession) as scratch:
        keyed = scratch.save(
            _assign_annuli(vectors, codec, pivots).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        annulus_stats = keyed.groupBy("annulus", "pivot").agg(
            F.min("distance"), F.max("distance"), F.max("length"), F.count("*")
        )
        annulus_ids, *geometry, sizes = (
            column.to_numpy()
            for column in annulus_stats.toArrow().sort_by("annulus").columns
        )
        rows_per_block = codec.rows_in(layout.block_bytes)
        n_annuli = len(pivots.points) * layout.annuli_each
        bucket_width = max(
            min(
                rows_per_block * n_annuli // max(n_vectors, 1),
                n_annuli // _FEWEST_SHELVES,
                _WIDEST_SHELF,
            ),
            1,
        )
        block_counts = -(
            -np.bincount(
                annulus_ids // bucket_width, sizes, n_annuli // bucket_width + 1
            ).astype(np.int64)
            // rows_per_block
        )
        n_blocks = F.from_json(F.lit(str(block_counts.tolist())), "array<long>")[
            F.col("shelf")
        ]
        blocks = (
            keyed.selectExpr(
                "*",
                f"annulus div {bucket_width} AS shelf",
                f"annulus % {bucket_width} AS place",
            )
            .withColumn("block", F.pmod(F.xxhash64("row"), n_blocks))
            .repartition("shelf", "block")
            .groupBy("shelf", "block")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("vec_id", "vector", "place"))
                ).alias("members")
            )
        )
        annuli = Annuli(pivots.points, annulus_ids, *geometry)
        return PivotIndex(
            layout, codec, pivots, annuli, bucket_width, n_blocks, saved(blocks)
        )


def find_top_matches(index: PivotIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return the top `k` inner products for each of `queries` (vec_id, vector) as query_id, rank, vec_id and score.

    Vectors with the query's own id are excluded. Ties go to the smaller id, and if there are fewer than `k` candidates
    all are returned. Invalid or short queries are handled as in `build_pivot_index`, and duplicate queries are answered
    separately. An empty index or empty `queries` returns no rows.
    """
    spark = queries.sparkSession
    queries = _filter_valid_vectors(queries)
    # Truncate queries to the index width, since any further components would be multiplied by zero.
    queries = queries.withColumn("vector", F.slice("vector", 1, index.packing.width))
    codec = _VectorCodec(index.packing.width, _profile_vectors(queries)[1].dtype)
    annuli_bc = spark.sparkContext.broadcast(index.annuli)
    scratch = ScratchStorage(spark)

    # Assign row ids in key order, so that the queries in a batch mostly probe the same blocks.
    keyed = _assign_annuli(queries, codec, index.pivots).withColumn(
        "tie", F.monotonically_increasing_id()
    )
    sorted_queries = scratch.save(keyed).orderBy("annulus", "distance", "tie")
    pending = scratch.save(
        sorted_queries.selectExpr(
            "monotonically_increasing_id() AS row", "vec_id AS query_id", "vector"
        )
    )
    top_k = create_literal_df(spark, [], f"{_HIT_SCHEMA}, rank int")
    probe_ranks = range(index.layout.annuli_each)
    while probe_ranks.start < len(index.annuli.numbers):
        thresholds = top_k.filter(F.col("rank") == k).selectExpr(
            "row", "score AS score_to_beat", "vec_id AS id_to_beat"
        )
        pending = pending.select("row", "query_id", "vector").join(
            thresholds, "row", "left"
        )
        pending = scratch.save(
            _with_candidate_annuli(pending, codec, annuli_bc, probe_ranks, index.span)
        )
        n_queries, n_probes = pending.agg(F.count("*"), F.sum("n_annuli")).first()
        if not n_queries:
            break
        log.info("%d open queries make %d visits to annuli", n_queries, n_probes)
        hits = top_k.drop("rank").union(_hits(index, pending, codec, k))
        rank = F.row_number().over(
            Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
        )
        top_k = scratch.save(hits.withColumn("rank", rank).filter(F.col("rank") <= k))
        scratch.keep_only([pending, top_k])
        probe_ranks = range(
            probe_ranks.stop, probe_ranks.stop * max(index.layout.growth, 2)
        )
    scratch.keep_only([top_k])
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_complete = F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    return vectors.filter(is_complete).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )


def _profile_vectors(vectors: DataFrame) -> tuple[int, _VectorCodec]:
    agg_exprs = (
        F.max(F.size("vector")),
        F.min(F.array_min("vector")),
        F.max(F.array_max("vector")),
    )
    n_vectors, width, min_value, max_value = (
        stat or 0 for stat in vectors.agg(F.count("*"), *agg_exprs).first()
    )
    max_abs = max(-min_value, max_value)
    if 4 * width * max_abs**2 >= 1 << 63:
        raise ValueError(
            f"with {width} components of up to {max_abs}, scores may not fit 64 bits"
        )
    return n_vectors, _VectorCodec(max(width, 1), np.min_scalar_type(-max_abs - 1))


def _assign_annuli(
    vectors: DataFrame, codec: _VectorCodec, pivots: Pivots
) -> DataFrame:
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(pivots)

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_slices(len(batch), MAX_MATRIX_CELLS // codec.width):
                matrix = codec.matrix(batch["vector"][rows])
                columns = {
                    "vec_id": batch["vec_id"][rows],
                    "vector": codec.pack(matrix),
                }
                yield pa.record_batch(
                    columns
                    | {"length": np.sqrt(squared_norms(matrix))}
                    | pivots_bc.value.keys(matrix)
                )

    return map_batches(vectors, compute_keys, _KEYED_SCHEMA)


def _with_candidate_annuli(
    queries: DataFrame,
    codec: _VectorCodec,
    annuli_bc: Broadcast[Annuli],
    probe_ranks: range,
    bucket_width: int,
) -> DataFrame:
    """Return the unfinished queries, each with the annuli in `probe_ranks` that could still improve its top k.

    Each entry of `visits` holds a bucket id (`shelf`) and a bitmask (`wanted`) of the annuli to probe in that bucket.
    """

    def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[rows]
                for rows in chunk_slices(
                    len(batch), MAX_MATRIX_CELLS // 4 // len(annuli_bc.value.numbers)
                )
            ):
                annulus_ids, upper_bounds = annuli_bc.value.ranked(
                    codec.unpack(chunk["vector"])
                )
                thresholds = chunk["score_to_beat"].fill_null(_NO_SCORE).to_numpy()
                is_candidate = (
                    upper_bounds[:, probe_ranks.start :] >= thresholds[:, None]
                )
                should_probe = is_candidate[:, : len(probe_ranks)]
                bucket, slot = np.divmod(
                    annulus_ids[:, probe_ranks.start : probe_ranks.stop][should_probe],
                    bucket_width,
                )
                bitmasks = np.zeros((len(chunk), bucket.max(initial=0) + 1), np.int64)
                np.bitwise_or.at(
                    bitmasks, (should_probe.nonzero()[0], bucket), 1 << slot
                )
                probes = pa.StructArray.from_arrays(
                    [bitmasks.nonzero()[1], bitmasks[bitmasks != 0]],
                    ["shelf", "wanted"],
                )
                planned = chunk.append_column(
                    "visits",
                    to_lists(
                        probes, lengths_to_offsets(np.count_nonzero(bitmasks, axis=1))
                    ),
                )
                yield planned.append_column(
                    "n_annuli", pa.array(should_probe.sum(axis=1))
                ).filter(is_candidate.any(axis=1))

    return map_batches(
        queries,
        plan_probes,
        f"{_PENDING_QUERY_SCHEMA}, visits array<struct<shelf: long, wanted: long>>, n_annuli long",
    )


def _hits(
    index: PivotIndex, queries: DataFrame, query_codec: _VectorCodec, k: int
) -> DataFrame:
    """Return up to `k` top vectors that beat the query's threshold, for each query, probed annulus and block."""
    index_codec = index.packing
    batch_id = F.expr(f"row div {query_codec.rows_in(index.layout.block_bytes)}")
    query_cols = queries.drop("visits", "n_annuli").columns
    query_batches = (
        queries.select(*query_cols, F.inline("visits"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), index.n_blocks - 1)))
        .repartition("shelf", "block")
        .groupBy("shelf", "block", batch_id)
        .agg(F.collect_list(F.struct(*query_cols, "wanted")).alias("queries"))
    )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_queries, members in zip(
                batch["queries"], batch["members"], strict=True
            ):
                bitmasks = block_queries.values.field("wanted").to_numpy()
                slots = members.values.field("place").to_numpy()
                for slot in np.unique(slots):
                    annulus_queries = block_queries.values.filter(
                        bitmasks >> slot & 1 > 0
                    )
                    annulus = members.values.filter(slots == slot)
                    vec_ids = annulus.field("vec_id").to_numpy()
                    vectors = index_codec.unpack(annulus.field("vector"))
                    for rows in chunk_slices(
                        len(annulus_queries), MAX_MATRIX_CELLS // len(vec_ids)
                    ):
                        chunk = pa.RecordBatch.from_struct_array(annulus_queries[rows])
                        yield _select_top_k(
                            chunk,
                            vec_ids,
                            inner_products(
                                query_codec.unpack(chunk["vector"]), vectors
                            ),
                            k,
                        )

    # Force a sort-merge join. Spark estimates the query batches at the size of the stored queries, although they hold
    # many copies of them, and would otherwise collect them all on the driver for a broadcast join.
    joined = query_batches.join(index.blocks.hint("merge"), ["shelf", "block"])
    return map_batches(joined.select("queries", "members"), scan_blocks, _HIT_SCHEMA)


def _select_top_k(
    queries: pa.RecordBatch, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Select each query's top `k` hits that beat its threshold, excluding self-matches.

    `vec_ids` must be in ascending order, so that keeping the first of tied scores keeps the smallest ids.
    """
    query_ids, score_to_beat, id_to_beat = (
        queries[name].fill_null(_NO_SCORE).to_numpy()[:, None]
        for name in ("query_id", "score_to_beat", "id_to_beat")
    )
    is_hit = (
        (scores > score_to_beat) | (scores == score_to_beat) & (vec_ids < id_to_beat)
    ) & (vec_ids != query_ids)
    if len(rows_over_k := np.flatnonzero(is_hit.sum(axis=1) > k)):
        hit_scores = np.where(is_hit[rows_over_k], scores[rows_over_k], _NO_SCORE)
        kth_score = np.partition(hit_scores, -k, axis=1)[:, -k, None]
        is_above = hit_scores > kth_score
        is_tied = hit_scores == kth_score
        is_hit[rows_over_k] = is_above | is_tied & (
            is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True)
        )
    query_idx, vector_idx = np.nonzero(is_hit)
    columns = {name: queries[name].take(query_idx) for name in ("row", "query_id")}
    return pa.record_batch(
        columns
        | {"vec_id": vec_ids[vector_idx], "score": scores[query_idx, vector_idx]}
    )
