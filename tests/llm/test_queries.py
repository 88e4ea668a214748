"""Check the columns that the jobs derive from operator output against plain Python implementations."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from chatsteward.llm import queries
from chatsteward.llm.__main__ import main
from chatsteward.llm.tokens import tokenizer_path
from tests.llm.support import find_base_pii_spans
from tests.llm.test_host_rules import counts
from tests.llm.test_simhash import fingerprint
from tests.support import to_multiset


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, source):
    return dict(
        sorted(
            queries.read_corpus_table(spark, source).select("doc_id", "text").collect()
        )
    )


def encode_texts(texts, tokenizer_name, eos_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return {
        doc_id: np.array([*tokenizer.encode(text).ids, eos_id], "<u4")
        for doc_id, text in texts.items()
    }


def test_fingerprints_are_sixteen_hexadecimal_digits(spark, source, texts):
    actual = queries.simhash_groups(spark, source).select("doc_id", "fingerprint")
    assert to_multiset(actual) == to_multiset(
        (doc_id, f"{fingerprint(text) % (1 << 64):016x}")
        for doc_id, text in texts.items()
    )


def test_cli_runs_token_files_job(spark, source, texts, tmp_path):
    main(
        [
            "huffman_token_files",
            "--source",
            source,
            "--target",
            f"{tmp_path}/files",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    expected, start = [], 0
    for doc_id, ids in encode_texts(texts, queries.FILE_TOKENIZER, 0).items():
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out")) == to_multiset(expected)


def test_piece_checksums_match_token_slices(spark, source, texts):
    ids_by_doc = encode_texts(texts, queries.PACKING_TOKENIZER, 1)
    pieces = queries.packed_pieces(spark, source).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    assert all(
        zlib.crc32(ids_by_doc[piece.doc_id][piece.start :][: piece.length])
        == piece.ids_crc32
        for piece in pieces
    )


def test_base_pii_spans_are_counted_hashed_and_listed(spark, source, texts):
    for row in queries.personal_data_spans(spark, source).collect():
        spans = find_base_pii_spans(texts[row.doc_id])
        type_counts = Counter(span[0] for span in spans)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == (
            type_counts["email"],
            type_counts["ip"],
            type_counts["card"],
            type_counts["phone"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_short_or_repetitive_documents_are_rejected(spark, source, texts):
    rows = queries.host_rule_verdicts(spark, source).collect()
    for row in rows:
        n_words, word_chars, n_symbols, _, n_dup_lines, n_repeat_words = counts(
            texts[row.doc_id]
        )
        failed = n_words < 50 or 2 * n_repeat_words > n_words
        assert row[1:7] == (
            n_words,
            word_chars,
            n_symbols,
            n_dup_lines,
            n_repeat_words,
            failed,
        )
    assert {(row.base_failed, row.kept) for row in rows} == {
        (True, False),
        (False, False),
        (False, True),
    }
