"""Index benchmark items as passages and find approximate matches using sliding windows over a text.

Passages with the same edit budget have similar lengths and share a window width: the shortest length with that budget.
A window starts at every word. It is embedded and hashed by `cgk`, and each passage with a matching hash is then
verified against the surrounding words by exact edit distance.

An edit changes at most two of a window's bigrams. A window with too few bigrams that occur in any passage therefore
exceeds every passage's edit budget, and is pruned before embedding.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from chatsteward.llm import cgk
from chatsteward.llm.batches import lengths_to_offsets, chunk_slices, concat_ranges

_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_WINDOW_BATCH_SIZE = 512
_PAIR_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLLISION_BATCH_SIZE = 1 << 20
_COMPARISON_BATCH_SIZE = 2048
# Sentinel word hash that occurs in no text. Unlike 0, it lets a CGK walk advance.
_PAD_TOKEN = 1


def hashed_words(text: str | None) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, _WORD.findall((text or "").casefold()))),
        np.uint64,
    )


def packed_words(texts: pa.Array) -> pa.Array:
    """Serialize the `hashed_words` of each text to bytes."""
    return pa.array(
        [hashed_words(text).tobytes() for text in texts.to_pylist()], pa.binary()
    )


def unpack_words(packed: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(words, np.uint64) for words in packed.to_pylist()]


class WindowShape(NamedTuple):
    """Sliding window parameters shared by passages of similar length."""

    width: int
    budget: int
    n_walks: int

    def signatures(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return cgk.signatures(
            words[starts[:, None] + np.arange(self.width)], range(self.n_walks)
        )


class PassageMatch(NamedTuple):
    """A full or partial match of `length` item words, ending at `end_word` in the text, with edit distance `edits`."""

    is_partial: bool
    edits: int
    end_word: int
    length: int


@dataclass(frozen=True)
class DecontaminationConfig:
    """Leak detection settings. An item has leaked if it matches within floor(length * `max_edit_rate`) word edits.

    Exact matches are always found; matches at the edit limit are found with probability `recall`. Items longer than
    `passage_words` are split into equal passages, at least one of which must match as closely as the full item, and
    hits are then verified against the full item. Shorter items are searched in full, and also by halves if each has at
    least `partial_words` words. A passage match without a full match is a partial leak. Benchmarks of up to
    `broadcast_words` words are broadcast, at under 500 bytes per word; larger ones use a join.
    """

    max_edit_rate: float = 0.2
    recall: float = 0.98
    passage_words: int = 64
    partial_words: int = 16
    broadcast_words: int = 1 << 19

    def budget(self, length: int) -> int:
        return math.floor(length * self.max_edit_rate + 1e-9)

    def passages(self, length: int) -> list[tuple[int, int]]:
        """Return the (start, length) of each passage for an item of the given length."""
        n_parts = -(-length // self.passage_words)
        if n_parts == 1 and length >= 2 * self.partial_words:
            return [(0, length), (0, length // 2), (length // 2, length - length // 2)]
        boundaries = (length * i // max(n_parts, 1) for i in range(n_parts + 1))
        return [(start, end - start) for start, end in pairwise(boundaries)]

    def shape(self, length: int) -> WindowShape:
        budget = self.budget(length)
        width = math.ceil(budget / self.max_edit_rate - 1e-9) if budget else length
        return WindowShape(width, budget, cgk.walks_needed(width, budget, self.recall))

    def closest(
        self,
        pattern: np.ndarray,
        text: np.ndarray,
        start: int,
        radius: int,
        is_partial: bool,
    ) -> PassageMatch | None:
        """Return the best match within the edit budget that begins within `radius` words of `start`, or None."""
        budget = self.budget(len(pattern))
        search_start = max(start - radius, 0)
        edits, end = cgk.find_best_substring_match(
            pattern, text[search_start : max(start + radius + len(pattern) + budget, 0)]
        )
        return (
            PassageMatch(is_partial, edits, search_start + end, len(pattern))
            if edits <= budget
            else None
        )


class HashFilter:
    """Single-hash Bloom filter for 64-bit hashes. Allows false positives but no false negatives; uses at most 32 MB."""

    def __init__(self, n_hashes: int) -> None:
        self.shift = 64 - min(n_hashes.bit_length() + 7, 28)
        self.cells = np.zeros(1 << (58 - self.shift), np.uint64)

    @classmethod
    def of(cls, hashes: np.ndarray) -> HashFilter:
        hash_filter = cls(len(hashes))
        bit_indices = hashes >> hash_filter.shift
        np.bitwise_or.at(
            hash_filter.cells, bit_indices >> 6, np.uint64(1) << (bit_indices & 63)
        )
        return hash_filter

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes >> self.shift
        return (
            self.cells.take((bit_indices >> 6).view(np.int64)) >> (bit_indices & 63) & 1
        ).astype(bool)


class PaddedTexts:
    """Concatenated texts, each padded on both sides so a passage with deletions still fills a window at either end."""

    def __init__(
        self, texts: Sequence[np.ndarray], shapes: Iterable[WindowShape]
    ) -> None:
        self.margin = max((shape.budget for shape in shapes), default=0)
        padding = np.full(self.margin, _PAD_TOKEN, np.uint64)
        self.words = np.concatenate(
            [part for text in texts for part in (padding, text, padding)]
        )
        self.edges = lengths_to_offsets([len(text) + 2 * self.margin for text in texts])

    def locate(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map window starts to text indices and word offsets. Offsets in the leading padding are negative."""
        text_indices = np.searchsorted(self.edges, starts, "right") - 1
        return text_indices, starts - self.edges[text_indices] - self.margin

    def hopeful_windows(
        self, shapes: Iterable[WindowShape], bigrams: HashFilter
    ) -> Iterator[tuple[WindowShape, np.ndarray]]:
        """Yield batches of start offsets for windows with enough matching `bigrams` to be within an edit budget."""
        cumulative_hits = lengths_to_offsets(
            bigrams.may_hold(self.words[:-1] * _PAIR_HASH_MULTIPLIER + self.words[1:])
        ).astype(np.int32)
        for shape in shapes:
            n_windows = max(len(self.words) - shape.width + 1, 0)
            n_hits = (
                cumulative_hits[shape.width - 1 :][:n_windows]
                - cumulative_hits[:n_windows]
            )
            is_candidate = (
                n_hits >= shape.width - 1 - 2 * shape.budget
                if shape.width > 1
                else bigrams.may_hold(self.words)
            )
            starts = np.flatnonzero(is_candidate)
            yield from (
                (shape, starts[batch])
                for batch in chunk_slices(len(starts), _WINDOW_BATCH_SIZE)
            )


def pairs_of(item: np.ndarray) -> np.ndarray:
    """Return an item's bigram hashes, or the word hash for a single-word item."""
    return item[:-1] * _PAIR_HASH_MULTIPLIER + item[1:] if len(item) > 1 else item


def passage_signatures(
    items: Sequence[np.ndarray], settings: DecontaminationConfig
) -> Iterator[tuple[WindowShape, np.ndarray, np.ndarray]]:
    """Yield each window shape with its passages, as (item index, start, length) rows, and one signature row per passage."""
    words = np.concatenate(items)
    item_offsets = lengths_to_offsets(list(map(len, items)))
    passages_by_shape: dict[WindowShape, list[tuple[int, int, int]]] = {}
    for item_idx, item in enumerate(items):
        for start, length in settings.passages(len(item)):
            passages_by_shape.setdefault(settings.shape(length), []).append(
                (item_idx, start, length)
            )
    for shape, passage_rows in passages_by_shape.items():
        passages = np.array(passage_rows)
        starts = item_offsets[passages[:, 0]] + passages[:, 1]
        signature_batches = [
            shape.signatures(words, starts[batch])
            for batch in chunk_slices(len(starts), _WINDOW_BATCH_SIZE)
        ]
        yield shape, passages, np.concatenate(signature_batches)


class _SignatureTable(NamedTuple):
    """Lookup table from sorted signatures to passages, for one window shape."""

    passages: np.ndarray
    signatures: np.ndarray
    owners: np.ndarray


class PassageIndex:
    """Self-contained index that a task uses to search texts for `items`, given as arrays of word hashes."""

    def __init__(
        self, items: Sequence[np.ndarray], settings: DecontaminationConfig
    ) -> None:
        self._settings = settings
        self._words = np.concatenate(items)
        self._edges = lengths_to_offsets(list(map(len, items)))
        self._pairs = HashFilter.of(np.concatenate(list(map(pairs_of, items))))
        self._tables = {}
        for shape, passages, signatures in passage_signatures(items, settings):
            order = np.argsort(signatures, axis=None)
            self._tables[shape] = _SignatureTable(
                passages,
                signatures.ravel()[order],
                np.int32(order // signatures.shape[1]),
            )
        self._signatures = HashFilter.of(
            np.concatenate([table.signatures for table in self._tables.values()])
        )

    def search(
        self, documents: Sequence[np.ndarray]
    ) -> dict[tuple[int, int], PassageMatch]:
        """Return the best match per (document, item), preferring full matches, then fewest edits, then earliest end."""
        texts = PaddedTexts(documents, self._tables)
        hits = set()
        for shape, starts in texts.hopeful_windows(self._tables, self._pairs):
            for candidates in self._candidates(texts.words, starts, shape):
                hits.update(self._verified(texts, shape, *candidates))

        best_matches: dict[tuple[int, int], PassageMatch] = {}
        for doc_idx, item_idx, start, length, edits, end in sorted(
            hits, key=lambda hit: (-hit[3], hit[5])
        ):
            pattern = self._words[self._edges[item_idx] : self._edges[item_idx + 1]]
            best = best_matches.get((doc_idx, item_idx))
            match = PassageMatch(length < len(pattern), edits, end, length)
            if match.is_partial and (best is None or best[:2] > (False, 0)):
                radius = self._settings.budget(len(pattern)) + length
                match = (
                    self._settings.closest(
                        pattern, documents[doc_idx], end - length - start, radius, False
                    )
                    or match
                )
            best_matches[doc_idx, item_idx] = min(match, best or match)
        return best_matches

    def _candidates(
        self, words: np.ndarray, starts: np.ndarray, shape: WindowShape
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the distinct (window start, passage index) pairs that share a signature.

        Windows are deduplicated before embedding because repetitive text produces many identical ones. Passages from
        the same template can all share a signature, so pairs are yielded in batches.
        """
        table = self._tables[shape]
        window_hashes = words[starts[:, None] + np.arange(shape.width)] @ np.cumprod(
            np.full(shape.width, _PAIR_HASH_MULTIPLIER)
        )
        _, unique_indices, inverse = np.unique(
            window_hashes, return_index=True, return_inverse=True
        )
        signatures = shape.signatures(words, starts[unique_indices])
        hits = self._signatures.may_hold(signatures)
        bucket_bounds = np.zeros((2, *signatures.shape), np.int64)
        bucket_bounds[:, hits] = [
            np.searchsorted(table.signatures, signatures[hits], side)
            for side in ("left", "right")
        ]
        bucket_starts = bucket_bounds[0]
        bucket_sizes = bucket_bounds[1] - bucket_bounds[0]

        collision_counts = bucket_sizes.sum(axis=1)[inverse]
        colliding_windows = np.flatnonzero(collision_counts)
        batch_ids = (
            lengths_to_offsets(collision_counts[colliding_windows])[:-1]
            // _COLLISION_BATCH_SIZE
        )
        for batch in np.split(
            colliding_windows, np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            passages = table.owners[
                concat_ranges(
                    bucket_starts[inverse[batch]].ravel(),
                    bucket_sizes[inverse[batch]].ravel(),
                )
            ]
            yield np.divmod(
                np.unique(
                    np.repeat(starts[batch], collision_counts[batch]) << 32 | passages
                ),
                1 << 32,
            )

    def _verified(
        self,
        texts: PaddedTexts,
        shape: WindowShape,
        starts: np.ndarray,
        passages: np.ndarray,
    ) -> Iterator[tuple]:
        """Verify candidates by edit distance, merging nearby windows for the same passage into a single comparison."""
        doc_indices, positions = texts.locate(starts)
        regions = np.unique(
            np.column_stack(
                [doc_indices, positions - positions % shape.width, passages]
            ),
            axis=0,
        )
        regions = np.column_stack(
            [regions[:, :2], self._tables[shape].passages[regions[:, 2]]]
        )
        doc_lengths = np.diff(texts.edges) - 2 * texts.margin
        for length in np.unique(regions[:, -1]).tolist():
            context_offsets = np.arange(
                -2 * shape.budget, shape.width + length + 2 * shape.budget
            )
            same_length_regions = regions[regions[:, -1] == length]
            for batch in chunk_slices(len(same_length_regions), _COMPARISON_BATCH_SIZE):
                doc_idx, region_start, item_idx, start, lengths = same_length_regions[
                    batch
                ].T
                word_indices = region_start[:, None] + context_offsets
                in_bounds = (word_indices >= 0) & (
                    word_indices < doc_lengths[doc_idx, None]
                )
                contexts = (
                    texts.words.take(
                        texts.edges[doc_idx, None] + texts.margin + word_indices,
                        mode="clip",
                    )
                    * in_bounds
                )
                patterns = self._words[
                    (self._edges[item_idx] + start)[:, None] + np.arange(length)
                ]
                edits, end = cgk.fewest_edits(patterns, contexts)
                matches = np.column_stack(
                    [
                        doc_idx,
                        item_idx,
                        start,
                        lengths,
                        edits,
                        region_start + context_offsets[0] + end,
                    ]
                )
                yield from map(tuple, matches[edits <= shape.budget].tolist())
