import random
import re
from collections import defaultdict

import numpy as np
import pytest

from chatsteward.llm import cgk
from chatsteward.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_contamination,
)
from chatsteward.llm.queries import benchmark_contamination, read_corpus_table
from chatsteward.sources.scratch import create_literal_df
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import to_multiset

STRATEGIES = {
    "broadcast": DecontaminationConfig(),
    "joined": DecontaminationConfig(broadcast_words=0),
}


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def extract_words(text):
    return re.findall("[a-z]+", text)


def closest(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def edited(words, n_edits, rng):
    words = list(words)
    for index in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        words[index : index + 1] = rng.choice([["other"], ["other", words[index]], []])
    return words


def test_detects_edited_passages_at_target_recall_with_exact_distances(spark):
    rng = random.Random(0)
    items = [extract_words(generate_text(n, 8 + n)) for n in range(56)]
    texts = []
    for n in range(560):
        item = items[n % 56]
        passage = edited(item, len(item) // 5 + rng.choice([0, 0, 0, 2]), rng)
        texts.append(
            extract_words(generate_text(1000 + n, n % 3 * 9))
            + passage
            + extract_words(generate_text(2000 + n, n % 5 * 4))
        )
    distances = {
        (n, n % 56, closest(items[n % 56], text)) for n, text in enumerate(texts)
    }
    expected = {match for match in distances if match[2] <= len(items[match[1]]) // 5}

    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    rows = find_contamination(
        docs_df, benchmark(spark, list(enumerate(map(" ".join, items))))
    ).collect()
    actual = {
        (row.doc_id, match.item_id, match.edits)
        for row in rows
        for match in row.matches
    }
    assert actual <= expected < distances
    assert len(actual) >= DecontaminationConfig().recall * len(expected)


def apply_max_edits(item, edit_position, rng):
    """Apply the maximum allowed edits, either as one span at the front, middle or end, or at random positions."""
    max_edits = len(item) // 5
    if edit_position == "anywhere":
        return edited(item, max_edits, rng)
    start = {
        "front": 0,
        "middle": (len(item) - max_edits) // 2,
        "end": len(item) - max_edits,
    }[edit_position]
    span = item[start : start + max_edits]
    new_words = [f"other{'x' * n}" for n in range(max_edits)]
    return (
        item[:start]
        + rng.choice([[], [], new_words, new_words + span])
        + item[start + max_edits :]
    )


def compute_edit_distances(item, texts):
    """Compute the minimum substring edit distance (`closest`) per text, vectorizing each DP row across texts."""
    padded = np.array(
        [
            [*map(hash, text), *[0] * (max(map(len, texts)) - len(text))]
            for text in texts
        ]
    )
    columns = np.arange(padded.shape[1] + 1)
    row = np.zeros((len(texts), padded.shape[1] + 1), int)
    for n, word in enumerate(item, start=1):
        row = np.column_stack(
            [
                [n] * len(texts),
                np.minimum(row[:, :-1] + (padded != hash(word)), row[:, 1:] + 1),
            ]
        )
        row = np.minimum.accumulate(row - columns, axis=1) + columns
    return row.min(axis=1).tolist()


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(1)
    items = [
        extract_words(generate_text(n, n))
        for n in (1, 2, 3, 4, 5, 7, 10, 14, 20, 33, 47, 64, 65, 90, 129, 300)
    ]
    positions = ("front", "middle", "end", "anywhere")
    cases = [
        (item, edit_position, item_position)
        for item in items
        for edit_position in positions
        for item_position in positions[:3]
    ] * 2
    texts = []
    for n, (item, edit_position, item_position) in enumerate(cases):
        prefix, suffix = (
            extract_words(generate_text(seed + n, 25)) for seed in (1000, 2000)
        )
        texts.append(
            prefix * (item_position != "front")
            + apply_max_edits(item, edit_position, rng)
            + suffix * (item_position != "end")
        )
    distances = {
        (n, i, d)
        for i, item in enumerate(items)
        for n, d in enumerate(compute_edit_distances(item, texts))
    }
    return (
        items,
        texts,
        cases,
        {match for match in distances if match[2] <= len(items[match[1]]) // 5},
    )


@pytest.mark.parametrize("settings", STRATEGIES.values(), ids=STRATEGIES)
def test_recall_against_all_pairs_reference_across_lengths_and_positions(
    spark, planted, settings
):
    items, texts, cases, expected = planted
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    rows = find_contamination(
        docs_df, benchmark(spark, list(enumerate(map(" ".join, items)))), settings
    ).collect()
    actual = {
        (row.doc_id, match.item_id, match.edits)
        for row in rows
        for match in row.matches
    }
    assert actual <= expected
    hits_by_group = defaultdict(list)
    for match in expected:
        item, edit_position, item_position = cases[match[0]]
        for group in (
            (len(item), f"edits {edit_position}", f"in the {item_position}")
            if item is items[match[1]]
            else ()
        ):
            hits_by_group[group].append(match in actual)
    assert (
        len(hits_by_group) == len(items) + 7
        and min(map(np.mean, hits_by_group.values())) >= 0.9
    )


def test_detects_partial_contamination_across_item_lengths(spark):
    items = [extract_words(generate_text(n, n)) for n in (64, 65)]
    docs_df = documents(
        spark,
        [(0, " ".join(items[0][:50])), (1, " ".join(items[1][:33])), (2, "ภาษาไทย")],
    )
    benchmark_df = benchmark(spark, [*enumerate(map(" ".join, items)), (2, "ภาษาไทย")])
    actual_df = find_contamination(docs_df, benchmark_df).drop("matches")
    assert to_multiset(actual_df) == to_multiset(
        [(0, False, [], [0]), (1, False, [], [1]), (2, True, [2], [])]
    )
    assert [
        drop_contaminated(docs_df, benchmark_df, partial_too=drop_partial).count()
        for drop_partial in (False, True)
    ] == [2, 0]


def test_bit_parallel_distances_are_exact():
    rng = np.random.default_rng(0)
    for n in range(1, 150):
        pattern = rng.integers(3, size=n)
        region = rng.integers(3, size=n * 7 % 160)
        assert cgk.find_best_substring_match(pattern, region)[0] == closest(
            pattern.tolist(), region.tolist()
        )


def test_sample_corpus_contamination_matches_substring_search(spark, small):
    items = read_corpus_table(spark, small, "benchmark").collect()
    docs = read_corpus_table(spark, small).collect()
    expected = [
        (doc.doc_id, sorted(item.item_id for item in items if item.text in doc.text))
        for doc in docs
    ]
    assert any(ids for _, ids in expected)
    assert to_multiset(
        benchmark_contamination(spark, small).select("doc_id", "item_ids")
    ) == to_multiset(expected)


@pytest.mark.parametrize("settings", STRATEGIES.values(), ids=STRATEGIES)
def test_handles_edge_case_documents_and_benchmark_items(spark, settings):
    short_text = generate_text(11, 20)
    long_text = generate_text(12, 200)
    items = [
        (1, short_text),
        (1, short_text),
        (2, short_text),
        (3, long_text),
        (4, None),
        (5, "?!"),
        (6, "One"),
        (None, "这是一个测试句子"),
    ]
    rows = [
        (1, generate_text(13, 40_000) + " " + short_text.upper().replace(" ", " - ")),
        (2, long_text[len(long_text) // 2 :]),
        (3, "前面这是一个测试句子后面"),
        (4, short_text[: len(short_text) // 2]),
        (5, short_text[len(short_text) // 2 :]),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows, 1)
    actual = find_contamination(docs_df, benchmark(spark, items), settings).collect()
    assert len(actual) == len(rows)
    assert {row.doc_id: row.item_ids for row in actual if row.contaminated} == {
        1: [1, 2],
        3: [None],
        9003: [6],
    }
    assert {
        row.doc_id: row.partial_item_ids for row in actual if row.partial_item_ids
    } == {2: [3]}
    assert [row.matches for row in actual if row.doc_id == 1] == [
        [(1, 0, 40_020, 20), (2, 0, 40_020, 20)]
    ]
    clean_df = drop_contaminated(docs_df, benchmark(spark, items), settings)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        row for row in rows if row[0] not in (1, 3, 9003)
    )


def test_distinguishes_items_that_share_a_template(spark):
    template = generate_text(0, 25)
    items = [(n, f"{template} {generate_text(n, 15)}") for n in range(1, 2000)]
    rows = [(n, f"{generate_text(-n, 30)} {items[n - 1][1]}") for n in range(1, 9)]
    actual_df = find_contamination(
        documents(spark, [*rows, (0, template)], 1), benchmark(spark, items)
    )
    assert to_multiset(actual_df.select("doc_id", "item_ids")) == to_multiset(
        [(0, []), *[(n, [n]) for n, _ in rows]]
    )


def test_empty_tables(spark):
    rows = [(1, "a b c d")]
    assert find_contamination(
        documents(spark, rows), benchmark(spark, [])
    ).collect() == [(1, False, [], [], [])]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, rows)).collect() == []
    )


def test_cgk_embeddings_realign_after_insertion():
    windows = np.random.default_rng(0).integers(1, 1 << 64, (200, 60), np.uint64)
    shifted = np.roll(windows, 1, axis=1)
    assert (
        cgk.embed_windows(windows, range(3)) == cgk.embed_windows(shifted, range(3))
    ).mean() > 0.6
