from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chatsteward.llm.batches import lengths_to_offsets
from chatsteward.llm.huffman import HuffmanCode, code_lengths
from chatsteward.llm.queries import FILE_TOKENIZER
from chatsteward.llm.token_files import read_token_files, write_token_files
from chatsteward.llm.tokens import tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import to_multiset

DETERMINISTIC_SETTINGS = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)


@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=6), st.integers(3, 4))
@DETERMINISTIC_SETTINGS
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = code_lengths(np.array([0, *counts]), max_bits).tolist()
    valid_lengths = [
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(2**-n for n in candidate) <= 1
    ]
    assert lengths[0] == 0 and tuple(lengths[1:]) in valid_lengths
    assert np.dot(lengths[1:], counts) == (np.array(valid_lengths) @ counts).min()


def test_rejects_max_bits_too_small_for_vocabulary():
    with pytest.raises(ValueError, match="enough for 5 ids"):
        code_lengths(np.ones(5, np.int64), 2)


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([2, 1, 3, 3], np.uint8), block_tokens=2)
    encoded = code.encode(np.array([1, 0, 2, 3, 1]), np.array([0, 5]))
    assert "".join(
        map(str, np.unpackbits(encoded.data))
    ) == "0 10 110 111 0 000000".replace(" ", "")
    assert encoded.checkpoints.tolist() == [0, 3, 9]
    assert code.decode_blocks(encoded.data, np.array([3]), np.array([2])).tolist() == [
        2,
        3,
    ]


@given(
    st.lists(st.lists(st.integers(0, 39), max_size=30), min_size=1, max_size=5),
    st.integers(1, 8),
)
@DETERMINISTIC_SETTINGS
def test_token_ids_round_trip_with_max_length_codes(token_lists, block_tokens):
    code = HuffmanCode(code_lengths(1 << np.arange(40), 24), block_tokens)
    ids = np.array(sum(token_lists, []), np.int64)
    offsets = lengths_to_offsets(list(map(len, token_lists)))
    encoded = code.encode(ids, offsets)
    assert (
        code.decode(
            encoded.data, encoded.byte_edges, encoded.checkpoints, offsets
        ).tolist()
        == ids.tolist()
    )


def test_token_files_are_sorted_by_doc_id_and_round_trip(spark, target):
    rows = [(7 * n % 101, generate_text(n, 20 * n)) for n in range(60)] + EDGE_CASE_ROWS
    docs = documents(spark, rows)
    write_token_files(
        docs,
        tokenizer_path(FILE_TOKENIZER),
        target,
        0,
        max_bits=12,
        shard_tokens=30_000,
    )
    actual = sorted(
        read_token_files(spark, target).collect(), key=lambda row: row.start
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(FILE_TOKENIZER))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == to_multiset(expected)
    assert [row.start for row in actual] == lengths_to_offsets(
        [row.n_tokens for row in actual]
    )[:-1].tolist()
    assert [row.doc_id for row in actual] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
        None,
    ]

    files = sorted(Path(target, "shards").glob("*.parquet"))
    assert len(files) > 2
    assert [n for file in files for n in pq.read_table(file)["start"].to_pylist()] == [
        row.start for row in actual
    ]
    assert sum(file.stat().st_size for file in files) < 1.5 * sum(
        row.n_tokens for row in actual
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_text_round_trips(spark, target, rows):
    write_token_files(documents(spark, rows), tokenizer_path(FILE_TOKENIZER), target, 0)
    assert to_multiset(read_token_files(spark, target)) == to_multiset(
        [(1, 0, 1, bytes(4))] * len(rows)
    )
