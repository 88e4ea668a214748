"""Write and read a corpus as Huffman-encoded token ids.

A folder contains `header.json` (the code length of every id, and the block size) and `shards/`, sorted by
ascending `doc_id` both across file names and within each file. Each record is one document: `doc_id`, `start`
(its token offset in the corpus), `n_tokens`, `bits` (its codes, most significant bit first) and `checkpoints`
(the bit offset of each block). Uncompressed Parquet is used only as a container, so Spark's output committer
can write to any storage and retried tasks leave no partial files. The header is written last.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsteward.llm.batches import (
    lengths_to_offsets,
    from_binary,
    map_batches,
    slices,
    to_binary,
    to_lists,
)
from chatsteward.llm.columns import row_key
from chatsteward.llm.huffman import HuffmanCode, code_lengths
from chatsteward.llm.shards import ShardPlan, plan_shards
from chatsteward.llm.tokens import encoder, read_tokenizer
from chatsteward.sources.folders import Folder
from chatsteward.sources.scratch import ScratchStorage

_HEADER, _SHARDS = "header.json", "shards"
_ENCODED_SCHEMA = "doc_id long, n_tokens long, checkpoints array<long>, bits binary"
_RECORD_SCHEMA = f"{_ENCODED_SCHEMA}, start long"


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    output_dir: str,
    end_id: int,
    max_bits: int = 20,
    block_tokens: int = 256,
    shard_tokens: int = 1 << 24,
) -> None:
    """Tokenize each `text` in `docs`, append `end_id`, and write the encoded ids to the new folder `output_dir`.

    A single Huffman code with at most `max_bits` per id is built from corpus-wide token counts. Texts are
    tokenized once, and only the encoded bits are shuffled.

    A null or empty text is stored as just `end_id`, and each text is one record regardless of length. Rows with
    duplicate `doc_id` values are all written, ordered by a hash of their text; null ids sort last. Empty input
    produces files with no records. Extra columns are ignored.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(tokenizer_file)
    vocabulary_size = encoder(definition).vocabulary_size
    dtype = encoder(definition).dtype
    if not 0 <= end_id < vocabulary_size:
        raise ValueError(f"end_id {end_id} is not an id of the tokenizer")
    folder = Folder(spark, output_dir)
    with ScratchStorage(spark) as scratch:
        tokens = scratch.save(
            _tokenize_docs(docs, definition, end_id), compression="zstd"
        )
        lengths = code_lengths(
            _count_token_ids(tokens, dtype, vocabulary_size), max_bits
        )
        plan = plan_shards(tokens, F.col("n_tokens"), shard_tokens)
        records = _in_order(_encode_tokens(tokens, dtype, lengths, block_tokens), plan)
        records.write.parquet(folder / _SHARDS, compression="none")
    header = {
        "end_id": end_id,
        "block_tokens": block_tokens,
        "code_lengths": lengths.tolist(),
    }
    folder.create_text(_HEADER, json.dumps(header))


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode token files into `doc_id`, `start`, `n_tokens` and `ids` (packed little-endian uint32 token ids)."""
    folder = Folder(spark, input_dir)
    header = json.loads(folder.read_text(_HEADER))
    lengths = np.array(header["code_lengths"], np.uint8)
    block_tokens = header["block_tokens"]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(lengths, block_tokens)
        for batch in batches:
            for chunk in (batch[rows] for rows in slices(batch["bits"])):
                offsets = lengths_to_offsets(chunk["n_tokens"].to_numpy())
                ids = codec.decode(
                    *from_binary(chunk["bits"]),
                    chunk["checkpoints"].flatten().to_numpy(),
                    offsets,
                )
                yield chunk.select(["doc_id", "start", "n_tokens"]).append_column(
                    "ids", to_binary(ids, offsets)
                )

    records = spark.read.schema(_RECORD_SCHEMA).parquet(folder / _SHARDS)
    return map_batches(
        records, decode_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize_docs(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in slices(batch["text"])):
                ids, offsets, _ = encoder(definition).encode(chunk["text"], end_id)
                columns = [
                    chunk["key"],
                    chunk["doc_id"],
                    pa.array(np.diff(offsets)),
                    to_binary(ids, offsets),
                ]
                yield pa.record_batch(columns, ["key", "doc_id", "n_tokens", "ids"])

    texts = docs.select(
        row_key("text").alias("key"), F.col("doc_id").cast("long"), "text"
    )
    return map_batches(
        texts, tokenize_batches, "key string, doc_id long, n_tokens long, ids binary"
    )


def _count_token_ids(
    tokens: DataFrame, dtype: np.dtype, vocabulary_size: int
) -> np.ndarray:
    """Count the occurrences of each token id. Each task pre-aggregates to one count per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            np.add.at(counts, from_binary(batch["ids"], dtype)[0], 1)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    id_counts = (
        map_batches(tokens.select("ids"), count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(vocabulary_size, np.int64)
    totals[id_counts[0].to_numpy()] = id_counts[1].to_numpy()
    return totals


def _encode_tokens(
    tokens: DataFrame, dtype: np.dtype, lengths: np.ndarray, block_tokens: int
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(lengths, block_tokens)
        for batch in batches:
            for chunk in (batch[rows] for rows in slices(batch["ids"])):
                encoded = codec.encode(*from_binary(chunk["ids"], dtype))
                yield (
                    chunk.drop_columns("ids")
                    .append_column(
                        "checkpoints",
                        to_lists(encoded.checkpoints, encoded.block_edges),
                    )
                    .append_column("bits", to_binary(encoded.data, encoded.byte_edges))
                )

    return map_batches(tokens, encode_batches, f"key string, {_ENCODED_SCHEMA}")


def _in_order(encoded_docs: DataFrame, plan: ShardPlan) -> DataFrame:
    """Repartition into one sorted shard per partition and add each record's global token offset as `start`."""
    shard_starts = plan.starts

    def add_start_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            local_offsets = running_total + lengths_to_offsets(
                batch["n_tokens"].to_numpy()
            )
            starts = shard_starts[batch["shard"].to_numpy()] + local_offsets[:-1]
            running_total = local_offsets[-1]
            yield batch.drop_columns("shard").append_column("start", pa.array(starts))

    return map_batches(
        plan.arrange(encoded_docs).drop("key"), add_start_offsets, _RECORD_SCHEMA
    )
