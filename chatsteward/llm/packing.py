"""Pack documents, in order, into training sequences, choosing split points by dynamic programming."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsteward.llm.batches import (
    lengths_to_offsets,
    map_batches,
    concat_ranges,
    slices,
    to_binary,
    to_lists,
)
from chatsteward.llm.columns import null_to_empty, row_key
from chatsteward.llm.sentences import sentence_ends
from chatsteward.llm.shards import plan_shards
from chatsteward.llm.tokens import Encoder, encoder, read_tokenizer

_PIECE_FIELDS = (
    "doc_id: long, start: long, length: long, doc_tokens: long, offset: long"
)
_SEQUENCE_SCHEMA = f"sequence_id long, n_tokens long, ids binary, pieces array<struct<{_PIECE_FIELDS}>>"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Split penalties are measured in padding tokens; document boundaries have no penalty.

    A sentence is only split if it is longer than `window`, at a multiple of `fallback_stride` tokens.
    Each task packs one shard of `shard_bytes` of text. It processes runs of about `run_tokens` tokens to bound
    memory usage, leaving one partially filled sequence at the end of each run.
    """

    window: int = 2048
    end_id: int = 1
    pad_id: int = 0
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 96
    fallback_stride: int = 64
    run_tokens: int = 1 << 21
    shard_bytes: int = 1 << 23


class _Document(NamedTuple):
    doc_id: int | None
    ids: np.ndarray
    sentence_ends: np.ndarray


def pack_sequences(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack in `doc_id` order into sequences of at most `window` tokens.

    Returns one row per sequence: `sequence_id` (ascending in packing order, with gaps between shards), `n_tokens`,
    `ids` (little-endian uint32, padded to the window unless the token count is a power of two) and `pieces`, which
    maps each document span to its `offset` in the sequence.

    A null or empty text produces only `end_id`. A long text spans as many sequences as needed. Rows with duplicate
    `doc_id` values are all packed, ordered by text hash; null ids sort last. Ties between split points go to the
    later one. Empty input produces no sequences. Other columns are ignored.
    """
    tokenizer_definition = read_tokenizer(tokenizer_file)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        next_id = first_batch["shard"][0].as_py() << 32
        documents = _tokenize_documents(
            chain([first_batch], batches), encoder(tokenizer_definition), config.end_id
        )
        for run in _runs(documents, config.run_tokens):
            sequences = _pack_run(run, next_id, config)
            next_id += len(sequences)
            yield sequences

    texts = docs.select(
        row_key("text").alias("key"),
        F.col("doc_id").cast("long"),
        null_to_empty("text").alias("text"),
    )
    shard_plan = plan_shards(texts, F.octet_length("text") + 1, config.shard_bytes)
    return map_batches(
        shard_plan.arrange(texts).drop("key"), pack_shard, _SEQUENCE_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed `sequences` into one row per piece, with its token `ids` and their CRC-32 checksum."""
    piece_ids = F.substr(F.col("ids"), 4 * F.col("offset") + 1, 4 * F.col("length"))
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", piece_ids
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Select the cuts from ascending `positions` that minimize padding plus penalties, including both endpoints.

    A sequence from i to j costs `best[i] + window - (j - i) + penalty[j]`. Only `best[i] + i` depends on i, so a
    monotonic queue on that value keeps the best start within the sliding window at its front.
    """
    start_queue = deque([(positions[0], positions[0])])
    predecessors = {}
    for position, penalty in zip(positions[1:], penalties[1:], strict=True):
        while start_queue[0][1] < position - window:
            start_queue.popleft()
        cost, predecessors[position] = start_queue[0]
        cost += window + penalty
        while start_queue and start_queue[-1][0] >= cost:
            start_queue.pop()
        start_queue.append((cost, position))
    cuts = [positions[-1]]
    while cuts[-1] in predecessors:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], tokenizer: Encoder, end_id: int
) -> Iterator[_Document]:
    for batch in batches:
        for row_slice in slices(batch["text"]):
            texts = batch["text"][row_slice]
            ids, doc_offsets, sentence_boundaries = tokenizer.encode(
                texts, end_id, sentence_ends(texts)
            )
            boundary_offsets = np.searchsorted(sentence_boundaries, doc_offsets)
            for i, doc_id in enumerate(batch["doc_id"][row_slice].to_pylist()):
                doc_sentence_ends = (
                    sentence_boundaries[boundary_offsets[i] : boundary_offsets[i + 1]]
                    - doc_offsets[i]
                )
                yield _Document(
                    doc_id, ids[doc_offsets[i] : doc_offsets[i + 1]], doc_sentence_ends
                )


def _runs(documents: Iterable[_Document], run_tokens: int) -> Iterator[list[_Document]]:
    run, n_tokens = [], 0
    for document in documents:
        run.append(document)
        n_tokens += len(document.ids)
        if n_tokens >= run_tokens:
            yield run
            run, n_tokens = [], 0
    if run:
        yield run


def _pack_run(
    run: list[_Document], first_id: int, config: PackingConfig
) -> pa.RecordBatch:
    doc_tokens = np.array([len(document.ids) for document in run])
    doc_offsets = lengths_to_offsets(doc_tokens)
    penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
    sentence_boundaries = [
        document.sentence_ends + start
        for document, start in zip(run, doc_offsets[:-1], strict=True)
    ]
    penalties[np.concatenate(sentence_boundaries)] = config.sentence_penalty
    penalties[doc_offsets] = 0
    positions = np.flatnonzero(penalties >= 0)
    for oversized_idx in np.flatnonzero(np.diff(positions) > config.window).tolist():
        start, end = positions[oversized_idx : oversized_idx + 2]
        # If a document's last sentence fills the window exactly, split only before its end token.
        fits_exactly = end - start - 1 == config.window and penalties[end] == 0
        stride = (
            config.window
            if fits_exactly
            else min(config.fallback_stride, config.window)
        )
        penalties[start + stride : end : stride] = config.mid_sentence_penalty
    positions = np.flatnonzero(penalties >= 0)
    cuts = np.array(
        find_optimal_cuts(
            positions.tolist(), penalties[positions].tolist(), config.window
        )
    )

    piece_offsets = np.union1d(cuts, doc_offsets)
    piece_starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, piece_starts, "right") - 1
    pieces = {
        "doc_id": pa.array([document.doc_id for document in run], pa.int64()).take(
            doc_indices
        ),
        "start": piece_starts - doc_offsets[doc_indices],
        "length": np.diff(piece_offsets),
        "doc_tokens": doc_tokens[doc_indices],
        "offset": piece_starts - cuts[np.searchsorted(cuts, piece_starts, "right") - 1],
    }
    n_tokens = np.diff(cuts)
    padded_offsets = lengths_to_offsets(
        np.where(np.bitwise_count(n_tokens) == 1, n_tokens, config.window)
    )
    padded_ids = np.full(padded_offsets[-1], config.pad_id, "<u4")
    padded_ids[concat_ranges(padded_offsets[:-1], n_tokens)] = np.concatenate(
        [document.ids for document in run]
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(n_tokens)),
            "n_tokens": n_tokens,
            "ids": to_binary(padded_ids, padded_offsets),
            "pieces": to_lists(
                pa.record_batch(pieces).to_struct_array(),
                np.searchsorted(piece_offsets, cuts),
            ),
        }
    )
