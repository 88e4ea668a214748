"""Batched scoring and training for the maximum-entropy language model, using a hierarchical softmax.

A symbol's probability is factored into 16-way decisions: first its frequency band, through nested classes, and then
the hexadecimal digits of its index within that band. This takes a few small softmaxes instead of one over all symbols,
and needs no vocabulary table. Each softmax starts from the log unigram priors. Every context feature then adds a row of
16 weights: its hash gives an offset into a shared table, and the rows for the classes are contiguous from that offset.
With all weights zero, this reduces to the unigram model with counts averaged within each band.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from chatsteward.llm.batches import lengths_to_offsets, chunk_slices, concat_ranges

BRANCHES = 16
_BATCH_SIZE = 2048
# Number of most frequent symbols whose band comes from a lookup table instead of a binary search.
_LOOKUP_TABLE_SIZE = 1 << 18
# Odd multipliers of the SplitMix64 generator.
_MIX = np.uint64(0x9E3779B97F4A7C15)
_REMIX = np.uint64(0xBF58476D1CE4E5B9)
_CUMSUM_MATRIX = np.tril(np.ones((BRANCHES, BRANCHES), np.float32))


class Path(NamedTuple):
    """Tree paths for a batch of symbols. Per decision: the symbol's index, class, branch taken and row of priors."""

    places: np.ndarray
    classes: np.ndarray
    taken: np.ndarray
    share_rows: np.ndarray


class ClassTree:
    """Class hierarchy over bands of consecutive symbols, built from each band's size and total mass.

    As in Huffman coding, the 16 rarest nodes are repeatedly merged into a class, minimising the softmaxes needed.
    Classes below a band are implicit: branch priors are uniform, except in the last class of each level.
    """

    def __init__(self, band_sizes: np.ndarray, band_mass: np.ndarray) -> None:
        band_sizes, band_mass = _split_bands_by_first_digit(band_sizes, band_mass)
        self._firsts = lengths_to_offsets(band_sizes)
        self._first_bands = np.uint16(
            np.searchsorted(self._firsts, np.arange(_LOOKUP_TABLE_SIZE), "right") - 1
        )
        self.dtype = np.min_scalar_type(self._firsts[-1] - 1)
        # Each step is (class, branch, prior row, digit shift, last class index). The last two apply only below a band.
        masses = [[1.0] * BRANCHES]
        paths = [[] for _ in band_sizes]
        n_padding = -(len(paths) - 1) % (BRANCHES - 1) if paths[1:] else BRANCHES - 1
        heap = sorted(
            [(0.0, [])] * n_padding
            + [(mass, [band]) for band, mass in enumerate(band_mass.tolist())]
        )
        while len(heap) > 1:
            children = [heapq.heappop(heap) for _ in range(BRANCHES)]
            for branch, (_, bands) in enumerate(children):
                for band in bands:
                    paths[band].append((len(masses), branch, len(masses), 63, 0))
            masses.append([mass for mass, _ in children])
            heapq.heappush(
                heap,
                (sum(masses[-1]), [band for _, bands in children for band in bands]),
            )
        n_classes = len(masses)
        for path, size in zip(paths, band_sizes.tolist(), strict=True):
            for shift in range(0, (size - 1).bit_length(), 4):
                last_idx = (size - 1) >> (shift + 4)
                path.append((n_classes, 0, len(masses), shift, last_idx))
                masses.append(
                    np.clip(
                        size - ((last_idx * BRANCHES + np.arange(BRANCHES)) << shift),
                        0,
                        1 << shift,
                    )
                )
                n_classes += last_idx + 1
        self.shares = (np.array(masses) / np.sum(masses, axis=1, keepdims=True)).astype(
            np.float32
        )
        self._depths = np.array(list(map(len, paths)))
        self._starts = lengths_to_offsets(self._depths)
        self._steps = np.concatenate(paths)

    def path(self, symbols: np.ndarray) -> Path:
        symbols = symbols.astype(np.int64)
        bands = np.int64(self._first_bands.take(symbols, mode="clip"))
        rare_idx = np.flatnonzero(symbols >= _LOOKUP_TABLE_SIZE)
        bands[rare_idx] = (
            np.searchsorted(self._firsts, symbols.take(rare_idx), "right") - 1
        )
        offsets = lengths_to_offsets(self._depths.take(bands))
        symbol_idx = np.bincount(offsets[1:-1], minlength=offsets[-1]).cumsum()
        step_idx = (self._starts.take(bands) - offsets[:-1]).take(
            symbol_idx
        ) + np.arange(offsets[-1])
        first_class, branch, prior_row, shift, last_idx = self._steps.take(
            step_idx, axis=0
        ).T
        digits = (symbols - self._firsts.take(bands)).take(symbol_idx) >> shift
        prefix = digits >> 4
        return Path(
            symbol_idx,
            first_class + prefix,
            branch + (digits & (BRANCHES - 1)),
            prior_row * (prefix == last_idx),
        )


def _split_bands_by_first_digit(
    sizes: np.ndarray, mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each band by its leading hex digit, which saves a softmax over a digit that rarely takes all 16 values."""
    strides = [
        BRANCHES ** max(((size - 1).bit_length() - 1) // 4, 0)
        for size in sizes.tolist()
    ]
    sub_sizes = [
        np.diff([*range(0, size, stride), size])
        for size, stride in zip(sizes, strides, strict=True)
    ]
    return np.concatenate(sub_sizes), np.concatenate(sub_sizes) * np.repeat(
        mass / sizes, list(map(len, sub_sizes))
    )


def inverse_step_size(update_counts: np.ndarray, learning_rate: float) -> np.ndarray:
    """Return the inverse step size of each weight row, given the number of examples it has been updated on."""
    return np.sqrt(update_counts + BRANCHES) / learning_rate


class ClassSoftmax:
    """Hierarchical softmax whose `features` list lags of earlier symbols: (1, 2) is a trigram, (2,) skips one word.

    Weights are stored exponentiated, which turns the softmax's sums and exponentials into plain products.
    """

    def __init__(
        self,
        weights: np.ndarray,
        tree: ClassTree,
        features: Sequence[Sequence[int]],
        seed: int = 0,
    ) -> None:
        self._tree, self._features = tree, features
        # Allocate a new array, because numpy scatters several times slower into one with an unpickled dtype.
        # Align it so that each row fills one cache line instead of straddling two.
        buffer = np.empty(weights.size + BRANCHES, np.float32)
        start = -buffer.ctypes.data % (4 * BRANCHES) // 4
        self._factors = np.exp(
            weights, out=buffer[start : start + weights.size].reshape(weights.shape)
        )
        self._random = np.random.default_rng(seed)

    @property
    def weights(self) -> np.ndarray:
        return np.log(self._factors)

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each symbol given its context."""
        contexts = self._contexts(symbols, offsets)
        log_probs = []
        for batch in chunk_slices(len(symbols), _BATCH_SIZE):
            symbol_idx, targets, _, scores = self._choices(
                symbols[batch], contexts[:, batch]
            )
            target_scores = scores.ravel().take(
                BRANCHES * np.arange(len(targets)) + targets
            )
            log_probs.append(
                np.bincount(
                    symbol_idx, np.log(target_scores / np.einsum("ij->i", scores))
                )
            )
        return np.concatenate(log_probs)

    def learn(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        row_stats: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Take one gradient step per batch, accumulating each row's update count and curvature in `row_stats`.

        The gradient is the target branch minus the model's expectation. One branch sampled from the model is an
        unbiased estimate of the latter, so only two weights per row change. Batches are strided across the texts so
        that no single text dominates an update. A row's step size decays with its update count. Curvature is the
        second derivative of the loss, estimated as p (1 - p) for the sampled branch.
        """
        contexts = self._contexts(symbols, offsets)
        flat_factors = self._factors.reshape(-1)
        # View the two statistics as one complex number so that a single scatter-add updates both.
        packed_stats = row_stats.view(np.complex64).ravel()
        stride = -(-len(symbols) // _BATCH_SIZE)
        for start in range(stride):
            _, targets, rows, scores = self._choices(
                symbols[start::stride], contexts[:, start::stride]
            )
            cumsum = _CUMSUM_MATRIX @ scores.T
            sampled = (
                cumsum < cumsum[-1] * self._random.random(len(scores), np.float32)
            ).sum(axis=0, dtype=np.uint8)
            sampled = sampled.astype(np.int64)
            sampled_probs = (
                scores.ravel().take(BRANCHES * np.arange(len(sampled)) + sampled)
                / cumsum[-1]
            )
            increments = np.empty(rows.shape, np.complex64)
            increments.real, increments.imag = 1, sampled_probs * (1 - sampled_probs)
            old_counts = packed_stats.take(rows).real
            np.add.at(packed_stats, rows.ravel(), increments.ravel())
            new_counts = packed_stats.take(rows).real
            # Cap the update of a row that occurs many times in a batch at the mean of its gradients, not their sum.
            scale = (
                1
                + 1
                / np.maximum(
                    inverse_step_size(new_counts, learning_rate),
                    new_counts - old_counts,
                )
            ).ravel()
            rows *= BRANCHES
            np.multiply.at(flat_factors, (rows + targets).ravel(), scale)
            np.divide.at(flat_factors, (rows + sampled).ravel(), scale)

    def _choices(
        self, symbols: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each decision's symbol index, target branch, weight row per feature and unnormalised probabilities."""
        symbol_idx, classes, targets, prior_rows = self._tree.path(symbols)
        rows = contexts.take(symbol_idx, axis=1)
        rows += classes.astype(np.uint32)
        rows &= len(self._factors) - 1
        rows = rows.astype(np.int64)
        scores = self._tree.shares.take(prior_rows, axis=0)
        for feature_rows in rows:
            scores *= self._factors.take(feature_rows, axis=0)
        return symbol_idx, targets, rows, scores

    def _contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Hash each feature's context for every symbol. Symbols are 1-based here, and 0 pads the start of a text."""
        positions = concat_ranges(
            np.zeros(len(offsets) - 1, np.int64), np.diff(offsets)
        )
        symbols = symbols + np.uint64(1)
        lagged = {
            lag: np.roll(symbols, lag) * (positions >= lag)
            for lag in set().union(*self._features)
        }
        contexts = np.empty((len(self._features), len(symbols)), np.uint32)
        for i, lags in enumerate(self._features):
            hashes = np.array([i + 1], np.uint64)
            for lag in lags:
                hashes = (hashes * _REMIX + lagged[lag]) * _MIX
            contexts[i] = hashes >> np.uint64(65 - len(self._factors).bit_length())
        return contexts
