"""Detect benchmark items in documents by fuzzy matching that allows word substitutions, insertions and deletions.

Words are runs of letters and digits, or single Chinese and Japanese characters; case, punctuation and whitespace are
ignored. A benchmark within the size limit is indexed and broadcast, and documents are searched map-side, so even a
passage shared by a third of them causes no skew. Larger benchmarks use `signature_join`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.llm.batches import sliced_udf, to_lists
from chatsteward.llm.columns import row_key, unique_column_name
from chatsteward.llm.passage_index import (
    DecontaminationConfig,
    PassageIndex,
    hashed_words,
    packed_words,
    unpack_words,
)
from chatsteward.llm.signature_join import (
    MATCH_SCHEMA,
    MATCH_ARROW_TYPE,
    find_matches_by_join,
)
from chatsteward.sources.scratch import ScratchStorage, saved


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return doc_id, `contaminated`, sorted matching `item_ids`, `matches` and `partial_item_ids` per row of `docs`.

    A match is the occurrence of a full item with the lowest edit distance, taking the first on ties. It holds item_id,
    the exact word-level distance (`edits`), the word offset of its end (`end_word`) and the item's `length` in words,
    which lets callers discount items short enough to match by chance. Partial matches are listed separately and do not
    count as contamination. Texts and items of any length are searched in full.

    Null or empty text is clean, and an item with no words matches nothing. Items with the same text are all reported,
    and a duplicate item is reported once. Null ids are reported as null. Duplicate rows of `docs` are preserved.
    With an empty benchmark all rows are clean, and empty `docs` returns no rows. Other columns are ignored.
    """
    matched = _with_matches(docs.select("doc_id", "text"), "finds", benchmark, config)
    full, partial = (
        F.filter("finds", lambda match: match["is_partial"] == is_partial)
        for is_partial in (False, True)
    )
    return matched.select(
        "doc_id",
        (F.size(full) > 0).alias("contaminated"),
        F.sort_array(F.array_distinct(full["item_id"])).alias("item_ids"),
        F.sort_array(
            F.transform(full, lambda match: match.dropFields("is_partial"))
        ).alias("matches"),
        F.sort_array(F.array_distinct(partial["item_id"])).alias("partial_item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    partial_too: bool = False,
) -> DataFrame:
    """Drop rows flagged by `find_contamination`, preserving all columns. `partial_too` also drops partial matches."""
    matches_col = unique_column_name(docs, "finds")
    is_clean = F.forall(
        matches_col, lambda match: match["is_partial"] & (not partial_too)
    )
    return (
        _with_matches(docs, matches_col, benchmark, config)
        .filter(is_clean)
        .drop(matches_col)
    )


def _with_matches(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    config: DecontaminationConfig,
) -> DataFrame:
    spark = docs.sparkSession
    empty_matches = F.array().cast(f"array<{MATCH_SCHEMA}>")
    words = sliced_udf(spark, packed_words, "binary")("text").alias("words")
    with ScratchStorage(spark) as scratch:
        items = (
            benchmark.select(F.col("item_id").cast("long"), words)
            .filter(F.length("words") > 0)
            .distinct()
        )
        items = scratch.save(items.withColumn("item", F.monotonically_increasing_id()))
        (n_words,) = items.agg(F.sum(F.expr("length(words) div 8"))).first()
        if not n_words:
            return docs.withColumn(output_col, empty_matches)
        if n_words <= config.broadcast_words:
            return docs.withColumn(
                output_col, _find_matches_by_broadcast(items, config)
            )
        join_key = unique_column_name(docs, "key")
        texts = docs.select(row_key("text").alias("key"), "text")
        matches = saved(
            find_matches_by_join(texts, items, n_words, config, scratch)
        ).toDF(join_key, output_col)
    joined = (
        docs.withColumn(join_key, row_key("text"))
        .join(matches, join_key, "left")
        .drop(join_key)
    )
    return joined.withColumn(output_col, F.coalesce(output_col, empty_matches))


def _find_matches_by_broadcast(
    items: DataFrame, config: DecontaminationConfig
) -> Column:
    spark = items.sparkSession
    items_table = items.toArrow()
    passage_index = PassageIndex(unpack_words(items_table["words"]), config)
    broadcast_index = spark.sparkContext.broadcast(
        (passage_index, items_table["item_id"].to_pylist())
    )

    def search(texts: pa.Array) -> pa.Array:
        index, item_ids = broadcast_index.value
        hits = sorted(index.search(list(map(hashed_words, texts.to_pylist()))).items())
        matches = pa.array(
            [(item_ids[item_idx], *match) for (_, item_idx), match in hits],
            MATCH_ARROW_TYPE,
        )
        return to_lists(
            matches,
            np.searchsorted(
                [doc_idx for (doc_idx, _), _ in hits], np.arange(len(texts) + 1)
            ),
        )

    return sliced_udf(spark, search, f"array<{MATCH_SCHEMA}>")("text")
