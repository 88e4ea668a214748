"""Text scoring with a maximum-entropy language model over hashed n-gram and skip-gram features.

Each training word is predicted from its context using the class hierarchy in `class_softmax`. Training makes one pass
over fixed-size shards assigned by row hash, so the model is reproducible on any cluster. In each round, every shard
takes gradient steps from the same initial weights, and Spark aggregates the updates by block. Early rounds use few
shards because the weights are still changing quickly, and larger datasets take more rounds. Only the weight table,
whose size is configurable, is ever collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.llm.batches import (
    SLICE_BYTES,
    from_binary,
    map_batches,
    slices,
    to_binary,
)
from chatsteward.llm.class_softmax import (
    BRANCHES,
    ClassSoftmax,
    ClassTree,
    inverse_step_size,
)
from chatsteward.llm.vocabulary import Vocabulary, build_vocabulary, encode_texts
from chatsteward.sources.scratch import ScratchStorage

_BLOCK_ROWS = 256
# Half precision is sufficient for weight deltas and halves the shuffle size.
_BLOCK_TYPES = {"change": np.float16, "uses": np.float32, "curvature": np.float32}
_UPDATE_SCHEMA = "block int, change binary, uses binary, curvature binary"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class MaxEntConfig:
    """Model settings. `features` holds offsets to preceding words: by default a bigram, a trigram and two skip-grams.

    The weight table has 2 ** `hash_bits` rows of 16 weights. Successive rounds use 1, 4, 16, ... shards of
    `shard_tokens` tokens, capped at `max_shards`. `smoothing` is added to every count. The symbols of `broadcast_words`
    words are broadcast and the rest are joined; this does not affect results.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    hash_bits: int = 18
    learning_rate: float = 0.3
    shard_tokens: int = 1 << 22
    max_shards: int = 1 << 14
    broadcast_words: int = 1 << 18
    smoothing: float = 0.1


@dataclass(frozen=True)
class LanguageModel:
    settings: MaxEntConfig
    vocabulary: Vocabulary
    classes: ClassTree
    weights: np.ndarray


def train_language_model(
    docs_df: DataFrame, config: MaxEntConfig = MaxEntConfig()
) -> LanguageModel:
    """Train on the full `text` of every row, including duplicates. With no texts, every token is out of vocabulary.

    Counts are exact. Words with equal or similar counts share a class and are ordered within it by code point.
    """
    vocabulary = build_vocabulary(docs_df, config.smoothing)
    with ScratchStorage(docs_df.sparkSession) as scratch:
        return _fit(
            _encode_texts(docs_df, vocabulary, config, scratch), vocabulary, config
        )


def score_texts(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's doc_id, n_tokens, n_known (in-vocabulary tokens) and the log10 probability of its full `text`.

    `base_score` uses only smoothed unigram counts, and `score` uses the model. A null or blank text is scored as just
    the end token. Duplicate rows and null ids are preserved, and empty input returns no rows. Other columns are ignored.
    """
    return _score_encoded_texts(
        _encode_texts(
            docs_df,
            model.vocabulary,
            model.settings,
            ScratchStorage(docs_df.sparkSession),
        ),
        model,
    )


def train_and_score(
    docs_df: DataFrame, is_held_out: Column, config: MaxEntConfig = MaxEntConfig()
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows whose `doc_id` is not held out, then score all rows. Texts are encoded once for both steps."""
    vocabulary = build_vocabulary(docs_df.filter(~is_held_out), config.smoothing)
    encoded_df = _encode_texts(
        docs_df, vocabulary, config, ScratchStorage(docs_df.sparkSession)
    )
    model = _fit(encoded_df.filter(~is_held_out), vocabulary, config)
    return model, _score_encoded_texts(encoded_df, model)


def _encode_texts(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    config: MaxEntConfig,
    output_storage: ScratchStorage,
) -> DataFrame:
    """Encode the texts and save them partitioned by `round`, with one file per shard."""
    round_col = F.floor(F.log2(3 * F.col("shard") + 1.5) / 2) + F.expr(
        f"shard div {config.max_shards}"
    )
    with ScratchStorage(docs_df.sparkSession) as scratch:
        encoded_df = encode_texts(
            docs_df, vocabulary, config.broadcast_words, config.shard_tokens, scratch
        )
        return output_storage.save(
            encoded_df.withColumn("round", round_col).sortWithinPartitions(
                "round", "draw"
            ),
            "round",
            "zstd",
        )


def _fit(
    encoded_df: DataFrame, vocabulary: Vocabulary, config: MaxEntConfig
) -> LanguageModel:
    if 1 << config.hash_bits < _BLOCK_ROWS:
        raise ValueError(f"hash_bits must allow at least {_BLOCK_ROWS} rows")
    classes = ClassTree(vocabulary.band_words, vocabulary.band_mass)
    weights = np.zeros((1 << config.hash_bits, BRANCHES), np.float32)
    usage = np.zeros(1 << config.hash_bits)
    for (round_id,) in sorted(encoded_df.select("round").distinct().collect()):
        delta, round_usage = _compute_weight_updates(
            encoded_df.filter(F.col("round") == round_id),
            weights,
            usage,
            classes,
            config,
        )
        weights = weights + delta
        usage = usage + round_usage
    return LanguageModel(config, vocabulary, classes, weights)


def _compute_weight_updates(
    encoded_df: DataFrame,
    weights: np.ndarray,
    usage: np.ndarray,
    classes: ClassTree,
    config: MaxEntConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the delta and usage count of each weight row, aggregated over one round's shards.

    A shard's delta for a row is roughly its summed gradient / (inverse step size + the shard's curvature). The
    gradients are recovered from this, summed, and divided by (inverse step size + total curvature). For rarely used
    rows this sums the deltas, as if the shards ran sequentially; for frequently used rows it averages them.
    """
    broadcast_state = encoded_df.sparkSession.sparkContext.broadcast(
        (weights, usage, classes)
    )
    learning_rate = config.learning_rate

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_weights, initial_usage, tree = broadcast_state.value
        for shard, shard_slices in groupby(_iter_shard_slices(batches), itemgetter(0)):
            softmax = ClassSoftmax(initial_weights, tree, config.features, seed=shard)
            row_stats = np.zeros((len(initial_weights), 2), np.float32)
            row_stats[:, 0] = initial_usage
            for _, symbols in shard_slices:
                softmax.learn(
                    *from_binary(symbols, tree.dtype), row_stats, learning_rate
                )
            yield _to_blocks(
                softmax.weights - initial_weights,
                row_stats[:, 0] - np.float32(initial_usage),
                row_stats[:, 1],
            )

    def merge_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inv_step_sizes = inverse_step_size(broadcast_state.value[1], learning_rate)
        gradients, (usage_sum, curvature_sum) = np.zeros_like(
            broadcast_state.value[0]
        ), np.zeros((2, len(inv_step_sizes)))
        for row_slice, delta, block_usage, curvature in _from_blocks(batches):
            gradients[row_slice] += (
                delta * (inv_step_sizes[row_slice] + curvature)[:, None]
            )
            usage_sum[row_slice] += block_usage
            curvature_sum[row_slice] += curvature
        gradients /= (inv_step_sizes + curvature_sum)[:, None]
        yield _to_blocks(gradients, usage_sum, curvature_sum)

    updates_df = map_batches(
        encoded_df.select("shard", "symbols"), train_shards, _UPDATE_SCHEMA
    )
    merged_updates = map_batches(
        updates_df.repartition("block"), merge_updates, _UPDATE_SCHEMA
    ).toArrow()
    broadcast_state.destroy()
    total_delta = np.zeros_like(weights)
    total_usage = np.zeros_like(usage)
    for row_slice, delta, block_usage, _ in _from_blocks(
        iter(merged_updates.to_batches())
    ):
        total_delta[row_slice], total_usage[row_slice] = delta, block_usage
    return total_delta, total_usage


def _iter_shard_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    """Yield each shard's texts in slices whose boundaries are independent of the input batch boundaries."""
    buffer, buffer_bytes, current_shard = [], 0, None
    for batch in batches:
        for shard, symbols in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            if buffer and (shard != current_shard or buffer_bytes > SLICE_BYTES):
                yield current_shard, pa.array(buffer)
                buffer, buffer_bytes = [], 0
            buffer.append(symbols)
            buffer_bytes = buffer_bytes + len(symbols)
            current_shard = shard
    if buffer:
        yield current_shard, pa.array(buffer)


def _to_blocks(
    delta: np.ndarray, usage: np.ndarray, curvature: np.ndarray
) -> pa.RecordBatch:
    """Serialise updates as one record per block of weight rows, skipping unused blocks."""
    used_blocks = np.flatnonzero(usage.reshape(-1, _BLOCK_ROWS).any(axis=1))
    columns = {"block": used_blocks.astype(np.int32)}
    for values, (name, dtype) in zip(
        (delta, usage, curvature), _BLOCK_TYPES.items(), strict=True
    ):
        blocks = values.reshape(len(usage) // _BLOCK_ROWS, -1)[used_blocks].astype(
            dtype
        )
        columns[name] = to_binary(
            blocks.ravel(), blocks.shape[1] * np.arange(len(used_blocks) + 1)
        )
    return pa.record_batch(columns)


def _from_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block in batch.to_struct_array():
            start_row = block["block"].as_py() * _BLOCK_ROWS
            delta, *row_stats = (
                np.frombuffer(block[name].as_buffer(), dtype)
                for name, dtype in _BLOCK_TYPES.items()
            )
            yield slice(start_row, start_row + _BLOCK_ROWS), delta.reshape(
                -1, BRANCHES
            ), *row_stats


def _score_encoded_texts(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(
        (model.weights, model.classes, model.settings.features)
    )
    dtype = model.classes.dtype

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        softmax = ClassSoftmax(*broadcast_model.value)
        for batch in batches:
            for sub_batch in (
                batch[row_slice] for row_slice in slices(batch["symbols"])
            ):
                symbols, offsets = from_binary(sub_batch["symbols"], dtype)
                scores = np.add.reduceat(
                    softmax.log_probabilities(symbols, offsets), offsets[:-1]
                ) / math.log(10)
                yield sub_batch.drop_columns("symbols").append_column(
                    "score", pa.array(scores)
                )

    return map_batches(
        encoded_df.select("doc_id", "n_tokens", "n_known", "base_score", "symbols"),
        score_batches,
        _SCORES_SCHEMA,
    )
