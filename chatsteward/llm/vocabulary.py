"""Compute exact word counts for a corpus and encode its texts as symbol sequences for a language model.

Each distinct token has a unique symbol: its index when sorted by descending frequency band and then by code point.
Symbols and counts stay in a DataFrame regardless of vocabulary size. The most frequent words are broadcast to the
executors and the rest are resolved with a join; both paths give the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsteward.llm.batches import (
    lengths_to_offsets,
    from_binary,
    map_batches,
    slices,
    to_binary,
    to_lists,
)
from chatsteward.operators.joins import union_all
from chatsteward.operators.ranking import with_position
from chatsteward.sources.scratch import ScratchStorage

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""
# Bytes of text to tokenize per chunk. Larger chunks have a lower proportion of distinct words.
_TEXT_BYTES = 1 << 21
# Counts within a frequency band differ by less than 5%, and there are at most about a thousand bands.
_BANDS_PER_DOUBLING = 16
_MAX_BROADCAST_WORD_LENGTH = 64
_PARTIAL_ENCODING_SCHEMA = "doc_id long, draw long, n_tokens long, n_known long, base_score double, symbols binary, others array<string>"


@dataclass(frozen=True)
class Vocabulary:
    """A `table` of each `word` with its count `n` and `symbol`, plus word and token totals per frequency band.

    Additive smoothing applies to every observed token and to the last symbol, which represents all out-of-vocabulary
    (OOV) words.
    """

    table: DataFrame
    band_words: np.ndarray
    band_tokens: np.ndarray
    smoothing: float

    @property
    def n_tokens(self) -> int:
        return int(self.band_tokens.sum())

    @property
    def unseen(self) -> int:
        return int(self.band_words.sum()) - 1

    @property
    def band_mass(self) -> np.ndarray:
        return self.band_tokens + self.smoothing * self.band_words

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.unseen)


@dataclass(frozen=True)
class _VocabularyLookup:
    """Symbols and counts for a subset of the vocabulary. An extra final entry is the default for all other words."""

    words: list[bytes]
    symbols: np.ndarray
    counts: np.ndarray

    @cached_property
    def _places(self) -> dict[bytes, int]:
        return {word: index for index, word in enumerate(self.words)}

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = tokens.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.binary()).to_numpy(False)
        indices = encoded.indices.to_numpy()
        lookup_indices = np.fromiter(
            map(self._places.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        return (
            self.symbols[lookup_indices][indices],
            self.counts[lookup_indices][indices],
        )


def split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace and append `END_TOKEN`. Return flattened tokens and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(
        pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    )
    # Splitting an empty text, or one with a trailing space, yields a final empty string that serves as the end token.
    terminated = pc.if_else(
        pc.equal(trimmed, ""),
        trimmed,
        pc.binary_join_element_wise(trimmed, END_TOKEN, " "),
    )
    token_lists = pc.ascii_split_whitespace(terminated)
    return token_lists.flatten(), lengths_to_offsets(
        token_lists.value_lengths().to_numpy()
    )


def build_vocabulary(docs: DataFrame, smoothing: float) -> Vocabulary:
    """Build a vocabulary by counting every token in `text`. Counts are pre-aggregated before the shuffle."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch["text"], _TEXT_BYTES):
                yield pa.record_batch(
                    split_tokens(batch["text"][rows])[0].value_counts().flatten(),
                    ["word", "n"],
                )

    band = -F.floor(_BANDS_PER_DOUBLING * F.log2("n"))
    with ScratchStorage(docs.sparkSession) as scratch:
        partial_counts = map_batches(
            docs.select("text"), count_tokens, "word string, n long"
        )
        table = with_position(
            scratch.save(partial_counts.groupBy("word").agg(F.sum("n").alias("n"))),
            [band, "word"],
        )
    band_totals = sorted(table.groupBy(band).agg(F.count("*"), F.sum("n")).collect())
    _, band_words, band_tokens = np.array([*band_totals, (0, 1, 0)], np.int64).T
    return Vocabulary(
        table.selectExpr("word", "n", "position - 1 AS symbol"),
        band_words,
        band_tokens,
        smoothing,
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    broadcast_words: int,
    shard_tokens: int,
    scratch: ScratchStorage,
) -> DataFrame:
    """Encode each text as `symbols`, with `doc_id`, `n_tokens`, `n_known` and `base_score` (unigram log10 probability).

    The row hash `draw` assigns each row to a `shard` of about `shard_tokens` tokens. Each output partition is one
    shard, regardless of how `docs` is partitioned. The returned DataFrame reads from a table in `scratch`.
    """
    partial_docs = _encode_with_broadcast_words(
        docs, vocabulary, broadcast_words
    ).withColumn("row", F.monotonically_increasing_id())
    partial_docs = scratch.save(partial_docs, compression="zstd")
    n_shards = -(-(partial_docs.agg(F.sum("n_tokens")).first()[0] or 1) // shard_tokens)
    dtype = vocabulary.dtype
    oov_symbol = vocabulary.unseen

    # Words missing from the broadcast lookup were encoded as OOV. Join the full vocabulary to get symbols and counts.
    partial_docs = partial_docs.withColumn(
        "shard", F.pmod("draw", F.lit(n_shards)).cast("int")
    )
    matched_words = partial_docs.select(
        "row", "shard", F.posexplode("others").alias("place", "word")
    ).join(vocabulary.table, "word")
    sharded = union_all(
        [partial_docs.drop("others"), matched_words.drop("word")]
    ).repartitionById(n_shards, "shard")
    schema = partial_docs.drop("others", "row").schema.toNullable()
    smoothing = vocabulary.smoothing

    def merge_matches(rows: pa.RecordBatch) -> pa.RecordBatch:
        """Merge matched words into their texts. Each text row must directly follow its matched word rows."""
        is_text = rows["symbols"].is_valid().to_numpy(False)
        texts = rows.filter(is_text)
        matches = rows.filter(~is_text)
        text_idx = is_text.cumsum()[~is_text]
        symbols, offsets = from_binary(texts["symbols"], dtype)
        symbols, oov_idx = symbols.copy(), np.flatnonzero(symbols == oov_symbol)
        symbols[
            oov_idx[
                np.searchsorted(oov_idx, offsets)[text_idx]
                + matches["place"].to_numpy()
            ]
        ] = matches["symbol"].to_numpy()
        score_deltas = np.log10(1 + matches["n"].to_numpy() / smoothing)
        updated_columns = {
            "symbols": to_binary(symbols, offsets),
            "n_known": texts["n_known"].to_numpy()
            + np.bincount(text_idx, minlength=len(texts)),
            "base_score": texts["base_score"].to_numpy()
            + np.bincount(text_idx, score_deltas, len(texts)),
        }
        return pa.record_batch(
            {name: updated_columns.get(name, texts[name]) for name in schema.names}
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            if (
                n_ready := np.flatnonzero(
                    batch["symbols"].is_valid().to_numpy(False)
                ).max(initial=-1)
                + 1
            ):
                yield merge_matches(pa.concat_batches([*buffer, batch[:n_ready]]))
                buffer = []
            buffer.append(batch[n_ready:])

    return map_batches(
        sharded.sortWithinPartitions("row", F.isnull("n")),
        merge_partition,
        schema.toDDL(),
    )


def _encode_with_broadcast_words(
    docs: DataFrame, vocabulary: Vocabulary, broadcast_words: int
) -> DataFrame:
    """Partially encode texts using the broadcast lookup, listing each text's unmatched words in order in `others`."""
    should_broadcast = (F.col("symbol") < broadcast_words) & (
        F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    )
    top_words = vocabulary.table.filter(should_broadcast).toArrow()
    symbols = np.append(top_words["symbol"].to_numpy(), vocabulary.unseen).astype(
        vocabulary.dtype
    )
    lookup = _VocabularyLookup(
        top_words["word"].cast(pa.binary()).to_pylist(),
        symbols,
        np.append(top_words["n"].to_numpy(), 0),
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)
    smoothing = vocabulary.smoothing
    total_mass = vocabulary.band_mass.sum()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in slices(batch["text"], _TEXT_BYTES)):
                tokens, offsets = split_tokens(chunk["text"])
                symbols, counts = broadcast_lookup.value.look_up(tokens)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "draw": chunk["draw"],
                        "n_tokens": np.diff(offsets),
                        "n_known": np.diff(lengths_to_offsets(counts > 0)[offsets]),
                        "base_score": np.add.reduceat(
                            np.log10((counts + smoothing) / total_mass), offsets[:-1]
                        ),
                        "symbols": to_binary(symbols, offsets),
                        "others": to_lists(
                            tokens.filter(counts == 0),
                            lengths_to_offsets(counts == 0)[offsets],
                        ),
                    }
                )

    row_hash = F.xxhash64(
        F.coalesce(F.col("doc_id").cast("long"), F.monotonically_increasing_id()),
        "text",
    )
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), row_hash.alias("draw"), "text"),
        encode_batches,
        _PARTIAL_ENCODING_SCHEMA,
    )
