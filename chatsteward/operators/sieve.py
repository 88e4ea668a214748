"""Bloom filters for pruning unmatched rows before a join.

When the join keys are too large to broadcast, the join shuffles every row of the other table, even if most have no
match. A Bloom filter on the keys identifies those rows so they can skip the shuffle. It has no false negatives and few
false positives. The join still does the exact matching, so the filter never affects the result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.operators.joins import estimate_size_bytes

# Below this size, shuffling the table is faster than building a filter.
MIN_TABLE_BYTES = 16 << 20
_KEYS_PER_WORD = 4
# Cap the filter at 16 MB. Beyond eight million keys, the false positive rate gradually increases.
_MOST_WORDS = 1 << 21
_WORDS_PER_CHUNK = 1 << 12


def should_use_bloom_filter(stored: DataFrame) -> bool:
    return estimate_size_bytes(stored) >= MIN_TABLE_BYTES


@dataclass(frozen=True, eq=False)
class Sieve:
    """A Bloom filter held in a single row as an array of `n_words` 64-bit words. Each key sets two bits in one word."""

    words: DataFrame
    n_words: int

    @classmethod
    def of(cls, keys: DataFrame) -> Sieve:
        """Build a filter from `keys`, which is counted eagerly and rescanned by each query that uses the filter."""
        n_words = min(keys.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
        zero_words = keys.sparkSession.range(n_words, numPartitions=1).selectExpr(
            "int(id) AS place", "0L AS bits"
        )
        chunks = (
            zero_words.union(
                keys.select(*_word_index_and_mask(F.xxhash64("*"), n_words))
            )
            .selectExpr("*", f"place div {_WORDS_PER_CHUNK} AS chunk")
            .repartition("chunk")
            .groupBy("chunk", "place")
            .agg(F.bit_or("bits").alias("bits"))
            .groupBy("chunk")
            .agg(F.expr("sort_array(collect_list(struct(place, bits))).bits AS words"))
        )
        return cls(
            chunks.selectExpr(
                "flatten(sort_array(collect_list(struct(chunk, words))).words) AS words"
            ),
            n_words,
        )

    def stored(self, materialize: Callable[[DataFrame], DataFrame]) -> Sieve:
        """Return a materialized copy of the filter for reuse across queries."""
        return Sieve(materialize(self.words), self.n_words)

    def passes(self, *key: Column | str) -> Column:
        """Test whether `key` might be in the filter (null-safe). Its types must match those of the original keys."""
        word_index, mask = _word_index_and_mask(F.xxhash64(*key), self.n_words)
        return F.bitwise_not(self.words.scalar()[word_index]).bitwiseAND(mask) == 0


def _word_index_and_mask(key_hash: Column, n_words: int) -> tuple[Column, Column]:
    def bit_mask(shift: int) -> Column:
        position = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return F.pmod(F.shiftright(key_hash, 12), F.lit(n_words)).cast("int"), bit_mask(
        0
    ).bitwiseOR(bit_mask(6))
