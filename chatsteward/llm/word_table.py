"""Cache token ids by word so that each worker avoids repeated tokenizer calls."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from chatsteward.llm.batches import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    to_binary,
)

# A key is a word's zero-padded bytes with its length in the last byte, so equal keys mean equal words.
_KEY_BYTES = 32
_PREFIX_MASKS = np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * np.uint8(0xFF)
_HASH_MULTIPLIERS = np.random.default_rng(0).integers(
    1 << 64, size=_KEY_BYTES // 8, dtype=np.uint64
) | np.uint64(1)
_IDS_PER_WORD = 8


class WordTable:
    """An open-addressing hash table with vectorized batch lookups and no per-word Python objects.

    It caches at most `capacity` words, using about 100 MB by default. Words that are too long or do not fit are
    tokenized again when they recur, so results never depend on the cache contents.
    """

    def __init__(
        self,
        tokenize: Callable[[pa.Array], pa.Array],
        dtype: np.dtype,
        capacity: int = 1_500_000,
    ) -> None:
        self._ask, self._capacity = tokenize, capacity
        self._slot_bits = (2 * capacity).bit_length()
        # Entries are 1-indexed. Entry 0 marks an empty slot or a cache miss, and has no token ids.
        self._slots = np.zeros(1 << self._slot_bits, np.int32)
        self._keys = np.zeros((capacity + 1, _KEY_BYTES // 8), np.uint64)
        self._edges = np.zeros(capacity + 2, np.int32)
        self._ids = np.zeros(capacity * _IDS_PER_WORD, dtype)
        self._size = 0

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word as one binary value. The `words` must be distinct."""
        keys = _pack_word_keys(words)
        entries = self._find(keys)
        starts = self._edges[entries]
        lengths = self._edges[entries + 1] - starts
        cached_ids = to_binary(
            self._ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        is_miss = entries == 0
        if not is_miss.any():
            return cached_ids
        new_ids = self._ask(words.filter(is_miss))
        new_keys = keys[is_miss]
        is_cacheable = new_keys.view(np.uint8)[:, -1] < _KEY_BYTES
        self._add(
            new_keys[is_cacheable],
            *from_binary(new_ids.filter(is_cacheable), self._ids.dtype),
        )
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        entries = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        slots = self._first_slots(keys)
        while len(pending):
            candidates = self._slots[slots]
            is_match = (self._keys.take(candidates, axis=0) == keys).all(axis=1)
            entries[pending] = candidates * is_match
            collided = np.flatnonzero(~is_match & (candidates > 0))
            pending = pending[collided]
            keys = keys.take(collided, axis=0)
            slots = (slots[collided] + 1) % len(self._slots)
        return entries

    def _add(self, keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        if self._room(offsets) < len(keys):
            # Frequent words tend to be cached first, so evict the newest entries.
            self._size = self._size * 3 // 4
            self._slots[self._slots > self._size] = 0
        n = self._room(offsets)
        first_entry = self._size + 1
        base_offset = self._edges[first_entry]
        self._keys[first_entry : first_entry + n] = keys[:n]
        self._edges[first_entry : first_entry + n + 1] = base_offset + offsets[: n + 1]
        self._ids[base_offset : base_offset + offsets[n]] = ids[: offsets[n]]
        self._size += n

        entries = np.arange(first_entry, first_entry + n)
        slots = self._first_slots(keys[:n])
        while len(entries):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[is_free]
            collided = self._slots[slots] != entries
            entries = entries[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def _room(self, offsets: np.ndarray) -> int:
        """Return how many words fit in the remaining capacity, given their token id `offsets`."""
        free_ids = len(self._ids) - self._edges[self._size + 1]
        return min(
            self._capacity - self._size,
            int(np.searchsorted(offsets[1:], free_ids, "right")),
        )

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys @ _HASH_MULTIPLIERS >> np.uint64(64 - self._slot_bits)).view(
            np.int64
        )


def _pack_word_keys(words: pa.Array) -> np.ndarray:
    data, offsets = from_binary(words)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[offsets[:-1]]
    keys &= _PREFIX_MASKS.take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64)
