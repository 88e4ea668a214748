import zlib
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chatsteward.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack_sequences,
    explode_pieces,
)
from chatsteward.llm.queries import PACKING_TOKENIZER
from chatsteward.llm.tokens import tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import to_multiset

ROWS = [(7 * n % 101, generate_text(n, 9 * n)) for n in range(80)] + EDGE_CASE_ROWS
PACKING = PackingConfig(window=512, run_tokens=40_000, shard_bytes=100_000)


def pack(spark, rows, config=PACKING, partitions=3):
    return pack_sequences(
        documents(spark, rows, partitions), tokenizer_path(PACKING_TOKENIZER), config
    )


@pytest.fixture(scope="module")
def pieces(spark):
    return sorted(
        explode_pieces(pack(spark, ROWS)).collect(),
        key=lambda piece: (piece.sequence_id, piece.offset),
    )


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9)
)
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
def test_optimal_cuts_minimise_cost(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]

    def cost(cuts):
        padding = [10 - (end - start) for start, end in pairwise(cuts)]
        return (
            sum(padding) + sum(penalties[positions.index(cut)] for cut in cuts)
            if min(padding) >= 0
            else np.inf
        )

    candidates = (
        [0, *inner, positions[-1]]
        for n in range(len(steps))
        for inner in combinations(positions[1:-1], n)
    )
    assert cost(find_optimal_cuts(positions, penalties, 10)) == min(
        map(cost, candidates)
    )


def test_pieces_contain_every_token_once_and_in_order(pieces):
    actual = []
    for piece in pieces:
        if piece.start == 0:
            actual.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (actual[-1][0], len(actual[-1][2]))
        assert (piece.length, piece.ids_crc32) == (
            len(piece.ids) // 4,
            zlib.crc32(piece.ids),
        )
        actual[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in ROWS
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )
    assert [row[0] for row in actual] == [
        *sorted(n for n, _ in ROWS if n is not None),
        None,
        None,
    ]


def test_sequences_are_contiguous_and_nearly_full(pieces):
    sequences = [
        list(group) for _, group in groupby(pieces, lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        *offsets, size = accumulate((piece.length for piece in sequence), initial=0)
        assert [
            piece.offset for piece in sequence
        ] == offsets and size <= PACKING.window
    assert sum(piece.length for piece in pieces) > 0.95 * PACKING.window * len(
        sequences
    )


def test_packing_is_independent_of_partitioning(spark, pieces):
    assert to_multiset(
        explode_pieces(pack(spark, ROWS[::-1], partitions=5))
    ) == to_multiset(pieces)


def test_sequences_are_split_at_sentence_boundaries_and_padded(spark):
    rows = [(1, "one two three four. five six"), (2, "a b c d e")]
    sequences = pack(spark, rows, PackingConfig(window=7, pad_id=9)).collect()
    assert [(row.n_tokens, len(row.ids) // 4) for row in sequences] == [
        (5, 7),
        (3, 7),
        (6, 7),
    ]
    assert np.frombuffer(sequences[1].ids, "<u4")[2:].tolist() == [1, 9, 9, 9, 9]


def test_only_sentences_longer_than_window_are_split(spark):
    lengths = [300, 250, 511, 512, 130, 1500, 400, 90, 512]
    packed = explode_pieces(
        pack(
            spark, [(1, " ".join("word " * (length - 1) + "。" for length in lengths))]
        )
    ).collect()
    boundaries = list(accumulate(lengths, initial=0))
    mid_sentence_starts = [
        piece.start for piece in packed if piece.start not in boundaries
    ]
    assert mid_sentence_starts and all(
        boundaries[5] < start < boundaries[6] for start in mid_sentence_starts
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack(spark, []).collect() == []
