"""Canonical, length-limited Huffman coding of token ids, vectorised over batches of documents."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np

from chatsteward.llm.batches import lengths_to_offsets, concat_ranges

# The decoder reads 32 bits from a byte boundary, of which up to seven belong to the previous code.
MAX_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute the optimal code length for each id using the package-merge algorithm. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be from 1 to {MAX_CODE_LENGTH}, and enough for {len(used_ids)} ids"
        )
    sorted_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[sorted_ids]
    merged, levels = leaves[:0], []
    for _ in range(max_bits):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        merged = items[order]
        levels.append(order < len(leaves))
    lengths = np.zeros(len(counts), np.uint8)
    n_items = max(2 * len(leaves) - 2, 1)
    for is_leaf in reversed(levels):
        n_selected_leaves = int(is_leaf[:n_items].sum())
        lengths[sorted_ids[:n_selected_leaves]] += 1
        n_items = 2 * (n_items - n_selected_leaves)
    return lengths


class EncodedDocuments(NamedTuple):
    """Concatenated, byte-aligned documents. Each checkpoint is a block's bit offset within its document."""

    data: np.ndarray
    byte_edges: np.ndarray
    checkpoints: np.ndarray
    block_edges: np.ndarray


class HuffmanCode:
    """A canonical Huffman code. Codes are assigned in (length, id) order, so the lengths fully determine them."""

    def __init__(self, lengths: np.ndarray, block_tokens: int) -> None:
        self._lengths = lengths.astype(np.int64)
        self._block_tokens = block_tokens
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._shares = 1 << (self._width - self._lengths[self._in_order])

    @cached_property
    def _codes(self) -> np.ndarray:
        """Each id's code, left-aligned in a 64-bit word."""
        codes = np.zeros(len(self._lengths), np.uint64)
        codes[self._in_order] = lengths_to_offsets(self._shares)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._width)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each `_width`-bit pattern to the id whose code is its prefix."""
        return np.repeat(self._in_order.astype(np.uint32), self._shares)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedDocuments:
        n_tokens = np.diff(offsets)
        bit_offsets = lengths_to_offsets(self._lengths[ids])
        byte_offsets = lengths_to_offsets((np.diff(bit_offsets[offsets]) + 7) // 8)
        bit_pos = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - bit_offsets[offsets[:-1]], n_tokens
        )

        # Each code starts in the upper 32 bits of its word. Any overflow into the lower 32 is carried to the next word.
        words = np.zeros(byte_offsets[-1] // 4 + 1, np.uint64)
        np.add.at(
            words, bit_pos >> 5, self._codes[ids] >> (bit_pos & 31).view(np.uint64)
        )
        words[1:] += words[:-1] << np.uint64(32)
        data = (words >> np.uint64(32)).astype(">u4").view(np.uint8)[: byte_offsets[-1]]

        doc_index, first_token, block_offsets = self._blocks(offsets)
        return EncodedDocuments(
            data,
            byte_offsets,
            bit_offsets[first_token] - bit_offsets[offsets[doc_index]],
            block_offsets,
        )

    def decode(
        self,
        data: np.ndarray,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Decode documents to token ids. `offsets` holds the document boundaries in tokens."""
        doc_index, first_token, _ = self._blocks(offsets)
        block_sizes = np.minimum(
            offsets[doc_index + 1] - first_token, self._block_tokens
        )
        return self.decode_blocks(
            data, 8 * byte_offsets[doc_index] + checkpoints, block_sizes
        )

    def decode_blocks(
        self, data: np.ndarray, bit_offsets: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Decode any subset of blocks. Blocks are independent, so all advance by one table lookup per step."""
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        words = np.ndarray(len(data), ">u4", padded, strides=(1,)).astype(np.uint32)
        ids = np.empty(block_sizes.sum(), "<u4")
        longest_first = np.argsort(-block_sizes, kind="stable")
        bit_pos = bit_offsets[longest_first]
        output_offsets = lengths_to_offsets(block_sizes)[longest_first]
        active_counts = np.searchsorted(
            -block_sizes[longest_first], -np.arange(block_sizes.max(initial=0))
        )
        for step, n_active in enumerate(active_counts):
            bit_pos = bit_pos[:n_active]
            decoded = self._table[
                words[bit_pos >> 3] >> (32 - self._width - (bit_pos & 7))
                & ((1 << self._width) - 1)
            ]
            ids[output_offsets[:n_active] + step] = decoded
            bit_pos += self._lengths[decoded]
        return ids

    def _blocks(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each block's document index and first token offset, and the document boundaries in blocks."""
        n_blocks = -(-np.diff(offsets) // self._block_tokens)
        doc_index = np.repeat(np.arange(len(n_blocks)), n_blocks)
        first_token = offsets[doc_index] + self._block_tokens * concat_ranges(
            np.zeros_like(n_blocks), n_blocks
        )
        return doc_index, first_token, lengths_to_offsets(n_blocks)
