import logging
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatsteward.llm.annuli import Annuli, Pivots, inner_products, squared_norms
from chatsteward.llm.pivot_search import (
    PivotLayout,
    build_pivot_index,
    quantise_embeddings,
    find_top_matches,
)
from chatsteward.llm.queries import read_corpus_table, top_inner_products
from chatsteward.sources.scratch import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, executed_plans


def table(spark, rows, schema="vec_id long, vector array<long>"):
    return with_conflicting_columns(create_literal_df(spark, rows, schema))


def brute_force_top_k(rows, queries, k):
    matches = []
    for query_id, query in queries:
        scores = [
            (-sum(map(math.prod, zip(query, vector, strict=False))), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return to_multiset(matches)


def test_top_k_matches_brute_force_on_sample_embeddings(spark, small):
    embeddings = read_corpus_table(spark, small, "embeddings").collect()
    rows = [
        (row.vec_id, [math.floor(64 * x) for x in row.embedding]) for row in embeddings
    ]
    actual = top_inner_products(spark, small)
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert to_multiset(actual) == brute_force_top_k(
        rows, [row for row in rows if row[0] % 20 == 0], 20
    )


def test_clustered_index_prunes_most_annuli_and_spreads_duplicates_across_blocks(
    spark, caplog
):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-900, 900, (12, 16)).repeat(200, axis=0) + rng.integers(
        -40, 40, (2400, 16)
    )
    vectors[::3] = vectors[0]
    rows = list(zip(rng.permutation(2400).tolist(), vectors.tolist(), strict=True))
    index = build_pivot_index(
        table(spark, rows), PivotLayout(block_bytes=2000, growth=4)
    )
    queries = rows[::40]
    with caplog.at_level(logging.INFO, "chatsteward.llm.pivot_search"):
        assert to_multiset(
            find_top_matches(index, table(spark, queries), 7)
        ) == brute_force_top_k(rows, queries, 7)
    visits = sum(
        record.args[1]
        for record in caplog.records
        if record.name.endswith("pivot_search")
    )
    assert 0 < visits < 0.2 * len(queries) * len(index.annuli.numbers)
    block_sizes = [size for (size,) in index.blocks.select(F.size("members")).collect()]
    assert sum(block_sizes) == 2400 and max(block_sizes) < 80


@pytest.mark.parametrize("scale", [2, 300, 100_000_000])
def test_scores_never_exceed_annulus_upper_bound(scale):
    rng = np.random.default_rng(scale)
    vectors = rng.integers(-scale, scale, (600, 3)) * rng.integers(1, 5, (600, 1))
    pivots = Pivots.fit(vectors[:200], 9, 4)
    keys = pivots.keys(vectors)
    norms = np.sqrt(squared_norms(vectors))
    singleton_annuli = Annuli(
        pivots.points,
        np.arange(600),
        keys["pivot"],
        keys["distance"],
        keys["distance"],
        norms,
    )
    annulus_ids, upper_bounds = singleton_annuli.ranked(vectors)
    scores = inner_products(vectors, vectors)
    assert (scores == vectors.astype(object) @ vectors.astype(object).T).all()
    assert (np.take_along_axis(scores, annulus_ids, axis=1) <= upper_bounds).all()


def test_handles_edge_case_embeddings_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, -0.01]),
        (0, [1.0, -0.01]),
        (-20, []),
        (1, [0.5]),
        (1, [2.0, 0.0, 3.0]),
        (2, [1e5, -1e5]),
    ]
    invalid_rows = [
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan]),
        (6, [-math.inf, 1.0]),
        (None, [1.0]),
    ]
    vectors = quantise_embeddings(
        table(spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>")
    )
    rows = [
        (vec_id, [math.floor(64 * x) for x in embedding])
        for vec_id, embedding in valid_rows
    ]
    higher_dim_query = (9, [3, 0, 0, 7])
    actual = find_top_matches(
        build_pivot_index(vectors),
        vectors.union(table(spark, [higher_dim_query]).select("vec_id", "vector")),
        20,
    )
    assert to_multiset(actual) == brute_force_top_k(rows, [*rows, higher_dim_query], 20)


def test_empty_index_returns_no_matches_and_overflow_raises(spark):
    assert (
        find_top_matches(
            build_pivot_index(table(spark, [])), table(spark, [(1, [1])]), 3
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="64 bits"):
        build_pivot_index(table(spark, [(1, [1 << 40])]))


def test_queries_join_multi_annulus_blocks_without_broadcast(spark):
    rows = list(
        enumerate(np.random.default_rng(1).integers(-9, 9, (3000, 24)).tolist())
    )
    index = build_pivot_index(table(spark, rows), PivotLayout(annuli_each=12))
    queries = rows[::100]
    with executed_plans(spark) as plans:
        assert to_multiset(
            find_top_matches(index, table(spark, queries), 20)
        ) == brute_force_top_k(rows, queries, 20)
    join_plans = [plan for plan in plans if "members" in plan]
    assert join_plans and not any("Broadcast" in plan for plan in join_plans)
    assert index.blocks.count() < len(index.annuli.numbers) / 4
