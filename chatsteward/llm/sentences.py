"""Vectorized sentence boundary detection for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from chatsteward.llm.batches import from_binary

# Terminators must be followed by whitespace, except for CJK ones. Closing quotes or brackets may follow either.
_TERMINATORS = ".!?…؟।"
_CJK_TERMINATORS = "。！？"
_CLOSING_MARKS = "\"')]»”’」』）"
_MAX_CLOSING_MARKS = 3


def sentence_ends(texts: pa.Array) -> np.ndarray:
    """Return the sorted byte offsets of sentence ends in the concatenated `texts`, except each text's last sentence.

    A sentence ends after its terminator and any closing quotes or brackets, or else after the last word of its line.
    """
    data, text_offsets = from_binary(texts)
    is_space = np.append((data == ord(" ")) | (data - np.uint8(9) < 5), True)
    word_ends = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    line_ends = (
        word_ends[
            np.searchsorted(word_ends, np.flatnonzero(data == ord("\n")), "right") - 1
        ]
        if len(word_ends)
        else word_ends
    )
    terminators, cjk_terminators, closing_marks = _find_char_offsets(
        data, _TERMINATORS, _CJK_TERMINATORS, _CLOSING_MARKS
    )
    terminators, cjk_terminators = (
        _skip_closing_marks(spans[1], *closing_marks)
        for spans in (terminators, cjk_terminators)
    )
    ends = np.unique(
        np.concatenate([line_ends, terminators[is_space[terminators]], cjk_terminators])
    )

    # Keep a boundary only if the next word is in the same text.
    word_starts = np.append(
        np.flatnonzero(is_space[:-1] & ~is_space[1:]) + 1, len(data)
    )
    next_starts = np.where(
        is_space[ends], word_starts[np.searchsorted(word_starts, ends)], ends
    )
    return ends[next_starts < text_offsets[np.searchsorted(text_offsets, ends)]]


def _find_char_offsets(data: np.ndarray, *char_sets: str) -> list[np.ndarray]:
    """For each set of characters, return the start and end byte offsets of all occurrences."""
    starts = np.flatnonzero(
        np.isin(np.arange(256), [char.encode()[0] for char in "".join(char_sets)])[data]
    )
    byte_windows = data.take(starts + np.arange(3)[:, None], mode="clip")

    def find_offsets(chars: str) -> np.ndarray:
        lengths = np.zeros(len(starts), np.int64)
        for encoded in map(str.encode, chars):
            lengths[
                (
                    byte_windows[: len(encoded)]
                    == np.frombuffer(encoded, np.uint8)[:, None]
                ).all(axis=0)
            ] = len(encoded)
        return np.stack([starts, starts + lengths])[:, lengths > 0]

    return list(map(find_offsets, char_sets))


def _skip_closing_marks(
    offsets: np.ndarray, mark_starts: np.ndarray, mark_ends: np.ndarray
) -> np.ndarray:
    for _ in range(_MAX_CLOSING_MARKS if len(mark_starts) else 0):
        mark_idx = np.minimum(
            np.searchsorted(mark_starts, offsets), len(mark_starts) - 1
        )
        offsets = np.where(
            mark_starts[mark_idx] == offsets, mark_ends[mark_idx], offsets
        )
    return offsets
