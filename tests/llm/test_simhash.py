import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from chatsteward.llm.components import find_connected_components
from chatsteward.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from chatsteward.llm.trie_join import find_spanning_edges
from chatsteward.sources.scratch import ScratchStorage, create_literal_df, saved
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    split_lowercase_words,
    generate_text,
)
from tests.support import NO_BROADCASTS, to_multiset, column, configured

LONG_TEXT = generate_text(1, 1000)
ROWS = [
    *[(n, generate_text(n, 40)) for n in range(10, 60)],
    *[(100 + n, f"{LONG_TEXT} {n}") for n in range(8)],
    *[(200 + n, "A third  of all\nROWS are this copy") for n in range(150)],
    (199, "a third of all rows are this copy"),
    *EDGE_CASE_ROWS,
]


def signed(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = split_lowercase_words(text)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def groups_of(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_hamming_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % (1 << 64)).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def expected():
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in ROWS]
    distinct = {value for _, value in fingerprints}
    components = groups_of(distinct, find_hamming_pairs(distinct, 2))
    assert max(map(len, components.values())) > 1
    member_ids = {
        value: [doc_id for doc_id, other in fingerprints if other in components[value]]
        for value in distinct
    }
    return [
        (
            doc_id,
            value,
            min((n for n in member_ids[value] if n is not None), default=None),
            len(member_ids[value]),
        )
        for doc_id, value in fingerprints
    ]


def test_near_duplicate_groups_match_brute_force(spark, expected):
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, ROWS))
    ) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark, expected):
    docs = documents(spark, ROWS)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    representatives = {row for row in expected if row[0] == row[2]}
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        row[0] for row in representatives
    )


@pytest.mark.parametrize(("distance", "node_size"), [(2, 100), (3, 1 << 16)])
def test_trie_join_preserves_connectivity_for_clustered_fingerprints(
    spark, distance, node_size
):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(300)] + [
        rng.getrandbits(56) for _ in range(200)
    ]
    values += [0, (1 << 64) - 1]
    for _ in range(700):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    values = set(map(signed, values))
    with ScratchStorage(spark) as scratch:
        fingerprints_df = create_literal_df(
            spark, [(value,) for value in values], "fingerprint long"
        )
        edges = find_spanning_edges(
            fingerprints_df, distance, node_size, scratch
        ).collect()
    assert groups_of(values, edges) == groups_of(
        values, find_hamming_pairs(values, distance)
    )


def test_chain_and_star_components_resolve_to_smallest_node(spark):
    chain = random.Random(0).sample(range(12), 12)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)]
    edges += [(1000, leaf) for leaf in range(500, 700)]
    with ScratchStorage(spark) as scratch:
        roots = dict(
            find_connected_components(
                create_literal_df(spark, edges, "high long, low long"), scratch
            ).collect()
        )
    assert roots == dict.fromkeys(chain, 0) | dict.fromkeys(
        [1000, *range(500, 700)], 500
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_text_is_not_shuffled_when_duplicate_keys_fit_broadcast_limit(spark):
    docs = saved(documents(spark, [(n, generate_text(n % 20, 60)) for n in range(50)]))
    with configured(spark, NO_BROADCASTS):
        broadcast_df, shuffled_df = (
            drop_near_duplicates(docs, SimHashConfig(broadcast_keys=limit))
            for limit in (30, 29)
        )
        plans = [
            df._jdf.queryExecution().executedPlan().toString()
            for df in (broadcast_df, shuffled_df)
        ]
        assert ["Exchange hashpartitioning" in plan for plan in plans] == [False, True]
        assert (
            column(broadcast_df, "doc_id")
            == column(shuffled_df, "doc_id")
            == list(range(20))
        )
