"""Locality-sensitive hashing for edit distance (Chakraborty, Goldenberg and Koucký, 2016; Zhang and Zhang, 2017).

The CGK embedding is a random walk over a window. Each step emits the current symbol, then stays or advances based
on a random bit derived from the step and symbol. An edit misaligns the walks over two windows, but shared randomness
realigns them, so a small edit distance gives a small Hamming distance. Hashes of sampled steps then often collide.
"""

from __future__ import annotations

from functools import cache

import numpy as np

_TABLES_PER_WALK = 12
_SAMPLED_STEPS = 4
_TRIALS = 1000
_MAX_WALKS = 256


def embed_windows(windows: np.ndarray, walks: range) -> np.ndarray:
    """Return CGK embeddings indexed by (step, walk, window), zero-padded past the end of each window.

    A walk advances every other step on average, so the number of steps is twice the window width.
    """
    n_windows, width = windows.shape
    padded = np.column_stack([windows, np.zeros(n_windows, np.uint64)]).ravel()
    embeddings = np.empty((2 * width, len(walks), n_windows), np.uint64)
    positions = np.tile(np.arange(n_windows) * (width + 1), (len(walks), 1))
    for step, multipliers in enumerate(_generate_hash_params(width, walks)[0].T):
        embeddings[step] = padded.take(positions)
        positions += (embeddings[step] * multipliers[:, None] >> np.uint64(63)).view(
            np.int64
        )
    return embeddings


def signatures(windows: np.ndarray, walks: range) -> np.ndarray:
    """Compute each window's LSH signature: one hash of the sampled steps per walk and hash table."""
    _, steps, multipliers = _generate_hash_params(windows.shape[1], walks)
    sampled = embed_windows(windows, walks)[
        steps, np.arange(len(walks))[:, None, None]
    ] + np.uint64(1)
    return np.einsum("wtsn,wts->wtn", sampled, multipliers).reshape(-1, len(windows)).T


@cache
def walks_needed(width: int, edits: int, recall: float) -> int:
    """Estimate the number of walks needed to reach `recall` on windows with `edits` random edits.

    The embedding's distortion is too heavy-tailed for a useful formula, so this is simulated on random windows.
    Recall is higher with fewer edits, and identical windows always match.
    """
    rng = np.random.default_rng([width, edits])
    originals = _random_odd_integers(rng, _TRIALS, width)
    edited = np.array(
        [_apply_random_edits(window, edits, rng) for window in originals.tolist()],
        np.uint64,
    )
    unmatched = np.arange(_TRIALS)
    for i in range(_MAX_WALKS):
        walk = range(i, i + 1)
        unmatched = unmatched[
            (
                signatures(originals[unmatched], walk)
                != signatures(edited[unmatched], walk)
            ).all(axis=1)
        ]
        if len(unmatched) <= (1 - recall) * _TRIALS:
            return i + 1
    raise ValueError(
        f"a recall of {recall} is out of reach for {edits} edits in {width} words"
    )


def fewest_edits(
    patterns: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact edit distance and end offset of each pattern's best substring match in its region."""
    columns = np.arange(regions.shape[1] + 1, dtype=np.int16)
    distances = np.zeros((len(regions), len(columns)), np.int16)
    for row, symbols in enumerate(patterns.T, start=1):
        distances[:, 1:] = np.minimum(
            distances[:, :-1] + (regions != symbols[:, None]), distances[:, 1:] + 1
        )
        distances[:, 0] = row
        distances = np.minimum.accumulate(distances - columns, axis=1) + columns
    return distances.min(axis=1), distances.argmin(axis=1)


def find_best_substring_match(
    pattern: np.ndarray, region: np.ndarray
) -> tuple[int, int]:
    """Compute `fewest_edits` for one pattern of any length, using the bit-vector algorithm (Myers, 1999)."""
    symbol_masks: dict[int, int] = {}
    for i, symbol in enumerate(pattern.tolist()):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, symbol in enumerate(region.tolist(), start=1):
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & full_mask
        horiz_neg = diag_zero & vert_pos
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        best = min(best, (distance, end))
    return best


def _random_odd_integers(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64) | np.uint64(1)


@cache
def _generate_hash_params(width: int, walks: range) -> tuple[np.ndarray, ...]:
    """Generate each walk's step multipliers, plus the sampled steps and multipliers of its hash tables.

    Seeding is deterministic, so all tasks derive the same parameters.
    """
    params = []
    for walk in walks:
        rng = np.random.default_rng([width, walk, 1])
        steps = rng.integers(2 * width, size=(_TABLES_PER_WALK, _SAMPLED_STEPS))
        params.append(
            (
                _random_odd_integers(rng, 2 * width),
                steps,
                _random_odd_integers(rng, *steps.shape),
            )
        )
    return tuple(map(np.stack, zip(*params, strict=True)))


def _apply_random_edits(
    window: list[int], edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random substitutions, insertions and deletions, then pad or truncate to the original width."""
    width = len(window)
    random_symbols = _random_odd_integers(rng, 2 * edits).tolist()
    positions = np.sort(rng.choice(width, edits, replace=False))[::-1]
    for position, edit_type in zip(
        positions.tolist(), rng.integers(3, size=edits).tolist(), strict=True
    ):
        new_symbol = random_symbols.pop()
        window[position : position + 1] = (
            [new_symbol],
            [window[position], new_symbol],
            [],
        )[edit_type]
    return (window + random_symbols)[:width]
