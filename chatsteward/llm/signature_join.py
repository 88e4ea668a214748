"""Match documents against a benchmark that is too large to broadcast, by joining on signatures.

Only two size-bounded hash filters are broadcast. One pass over the corpus selects the texts with a candidate window.
Window signatures are then joined to passage signatures, and each candidate pair is verified by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsteward.llm.batches import map_batches, slices
from chatsteward.llm.groups import hot_key_join
from chatsteward.llm.passage_index import (
    DecontaminationConfig,
    PassageMatch,
    HashFilter,
    WindowShape,
    PaddedTexts,
    packed_words,
    pairs_of,
    passage_signatures,
    unpack_words,
)
from chatsteward.sources.scratch import ScratchStorage

MATCH_SCHEMA = "struct<item_id: long, is_partial: boolean, edits: long, end_word: long, length: long>"
MATCH_ARROW_TYPE = pa.struct(
    dict.fromkeys(("item_id", *PassageMatch._fields), pa.int64())
    | {"is_partial": pa.bool_()}
)


def find_matches_by_join(
    texts: DataFrame,
    items: DataFrame,
    n_words: int,
    config: DecontaminationConfig,
    scratch: ScratchStorage,
) -> DataFrame:
    """Return each `key` of `texts` that matches any of the materialized `items`, with the best match per item."""
    passages = scratch.save(_compute_passage_signatures(items, config))
    shapes = sorted(
        {
            config.shape(length)
            for (length,) in passages.select("length").distinct().collect()
        }
    )
    pair_filter = _broadcast_hash_filter(
        map_batches(items.select("words"), _pairs, "hash long"), n_words
    )
    signature_filter = _broadcast_hash_filter(
        passages.select("signature"), passages.count()
    )

    candidate_texts = scratch.save(
        _filter_candidate_texts(texts, shapes, pair_filter).dropDuplicates(["key"])
    )
    windows = scratch.save(
        _compute_window_signatures(
            candidate_texts, shapes, pair_filter, signature_filter
        )
    )
    # Passages shared by many documents skew the join key. Adaptive query execution handles that for this plain join.
    candidates = scratch.save(
        windows.join(passages, "signature").drop("signature").distinct()
    )
    candidate_items = scratch.save(
        items.join(candidates.groupBy("item").count(), "item")
    )

    # Trim each candidate's text to the words that the full item could cover.
    region_start = "greatest(place - length(words) div 4, 0)"
    region = (
        f"substring(text, int(8 * {region_start} + 1), 5 * length(words)) AS region"
    )
    joined = hot_key_join(candidates, candidate_items, "item", "count").join(
        candidate_texts.toDF("key", "text"), "key"
    )
    joined = joined.selectExpr(
        "* EXCEPT (text, count)", f"{region_start} AS first", region
    )
    best_matches = (
        _verified(joined, config)
        .groupBy("key", "item")
        .agg(F.min("find").alias("find"))
    )
    return best_matches.groupBy("key").agg(F.collect_list("find"))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                "hash": np.concatenate(
                    list(map(pairs_of, unpack_words(batch[0])))
                ).view(np.int64)
            }
        )


def _broadcast_hash_filter(hashes: DataFrame, n_hashes: int) -> Broadcast[HashFilter]:
    hash_filter = HashFilter(n_hashes)
    slots = hashes.toDF("hash").select(
        F.shiftrightunsigned("hash", hash_filter.shift).alias("slot")
    )
    cells = (
        slots.groupBy(F.expr("slot div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
    )
    hash_filter.cells[cells[0].to_numpy()] = cells[1].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(hash_filter)


def _compute_passage_signatures(
    items: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in slices(batch["words"])):
                for _, passages, signatures in passage_signatures(
                    unpack_words(chunk["words"]), config
                ):
                    item_idx, start, length = passages.repeat(
                        signatures.shape[1], axis=0
                    ).T
                    columns = {
                        "item": chunk["item"].take(item_idx),
                        "start": start,
                        "length": length,
                    }
                    yield pa.record_batch(
                        {"signature": signatures.ravel().view(np.int64)} | columns
                    )

    return map_batches(
        items, compute_signatures, "signature long, item long, start long, length long"
    )


def _filter_candidate_texts(
    texts: DataFrame, shapes: Sequence[WindowShape], pair_filter: Broadcast[HashFilter]
) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in slices(batch["text"])):
                words = packed_words(chunk["text"])
                is_candidate = np.zeros(len(chunk), bool)
                padded_texts = PaddedTexts(unpack_words(words), shapes)
                for _, starts in padded_texts.hopeful_windows(
                    shapes, pair_filter.value
                ):
                    is_candidate[padded_texts.locate(starts)[0]] = True
                yield pa.record_batch({"key": chunk["key"], "words": words}).filter(
                    is_candidate
                )

    return map_batches(texts, filter_batches, "key string, words binary")


def _compute_window_signatures(
    candidate_texts: DataFrame,
    shapes: Sequence[WindowShape],
    pair_filter: Broadcast[HashFilter],
    signature_filter: Broadcast[HashFilter],
) -> DataFrame:
    """Compute the candidate window signatures that pass `signature_filter`.

    `place` is the window's start rounded down to a multiple of its width, so nearby equal signatures are deduplicated.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in slices(batch["words"])):
                padded_texts = PaddedTexts(unpack_words(chunk["words"]), shapes)
                for shape, starts in padded_texts.hopeful_windows(
                    shapes, pair_filter.value
                ):
                    signatures = shape.signatures(padded_texts.words, starts)
                    window_idx, table_idx = np.nonzero(
                        signature_filter.value.may_hold(signatures)
                    )
                    text_idx, offset = padded_texts.locate(starts[window_idx])
                    rows = np.stack(
                        [
                            signatures[window_idx, table_idx].view(np.int64),
                            text_idx,
                            offset - offset % shape.width,
                        ]
                    )
                    signature, text_idx, offset = np.unique(rows, axis=1)
                    yield pa.record_batch(
                        {
                            "signature": signature,
                            "key": chunk["key"].take(text_idx),
                            "place": offset,
                        }
                    )

    return map_batches(
        candidate_texts, compute_signatures, "signature long, key string, place long"
    )


def _verified(candidates: DataFrame, config: DecontaminationConfig) -> DataFrame:
    def verify_candidate(candidate: dict) -> dict | None:
        item, region = (
            np.frombuffer(candidate[name], np.uint64) for name in ("words", "region")
        )
        start = candidate["start"]
        length = candidate["length"]
        offset = candidate["place"] - candidate["first"]
        margin = length + 2 * config.budget(length)
        if not (
            match := config.closest(
                item[start : start + length], region, offset, margin, length < len(item)
            )
        ):
            return None
        if match.is_partial:
            match = (
                config.closest(
                    item,
                    region,
                    offset - start,
                    margin + config.budget(len(item)),
                    False,
                )
                or match
            )
        return candidate | {
            "find": (
                candidate["item_id"],
                *match._replace(end_word=candidate["first"] + match.end_word),
            )
        }

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"key": pa.string(), "item": pa.int64(), "find": MATCH_ARROW_TYPE}
        )
        for batch in batches:
            for rows in slices(batch["region"]):
                yield pa.RecordBatch.from_pylist(
                    list(filter(None, map(verify_candidate, batch[rows].to_pylist()))),
                    schema,
                )

    return map_batches(
        candidates, verify_batches, f"key string, item long, find {MATCH_SCHEMA}"
    )
