"""Encode texts as token ids using a `tokenizers` file, with caching so that each word is tokenized only once."""

from __future__ import annotations

import os
import string
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chatsteward.llm.batches import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    to_binary,
)
from chatsteward.llm.word_table import WordTable

# A space or newline followed by Latin-1 letters. No normaliser changes their length, so such words can be batched.
_PLAIN_WORD_PATTERN = r"\A[ \n][A-Za-zÀ-ÖØ-öø-ÿ]+\z"
_ENCODE_BATCH_SIZE = 256
_PROBE_TEXT = (
    "It's 3.14, isn't it?  Two  spaces.\n\nNew line;\tcafé: naïve! (x)... end \n"
)


class EncodedBatch(NamedTuple):
    """Concatenated token `ids` of a batch, with the token offsets of the texts (`edges`) and the requested `marks`."""

    ids: np.ndarray
    edges: np.ndarray
    marks: np.ndarray


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition. It is serialized with the job, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """Return this worker's cached encoder, so its word cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    Tokenizers with the standard BPE pre-tokenization pattern never merge a visible character with trailing
    whitespace, or a letter with punctuation. Texts are split at those boundaries and each distinct segment is
    encoded once. If splitting changes the ids of a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        self._word_bytes = _word_bytes(self._tokenizer)
        self._ends_word = _build_letter_ending_mask(self._tokenizer)
        self._known = WordTable(self._ask, self.dtype)
        self._in_pieces = True
        if self.encode(pa.array([_PROBE_TEXT]), 0).ids[:-1].tolist() != self._ids(
            _PROBE_TEXT
        ):
            self._known = WordTable(self._ask_alone, self.dtype)
            self._in_pieces = False

    def encode(
        self, texts: pa.Array, end_id: int, marks: Sequence[int] = ()
    ) -> EncodedBatch:
        """Encode each text and append `end_id`. Null texts are treated as empty.

        `marks` are ascending byte offsets into the concatenated texts, on character boundaries, to convert to token
        offsets. A mark inside a token is moved to the end of that token.
        """
        data, text_offsets = from_binary(texts)
        split_offsets = _find_split_offsets(
            data if self._in_pieces else data[:0], self._ends_word
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_offsets] = is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)

        segments = to_binary(data, segment_offsets).dictionary_encode()
        distinct_ids, distinct_offsets = from_binary(
            self._known.ids_of(segments.dictionary), self.dtype
        )
        dictionary_indices = segments.indices.to_numpy()
        lengths = np.diff(distinct_offsets)[dictionary_indices]
        ids = distinct_ids[concat_ranges(distinct_offsets[dictionary_indices], lengths)]

        segment_token_offsets = lengths_to_offsets(lengths)
        offsets = segment_token_offsets[np.searchsorted(segment_offsets, text_offsets)]
        marks = np.asarray(marks, np.int64)
        mark_segments = np.searchsorted(segment_offsets, marks, "right") - 1
        mark_token_offsets = segment_token_offsets[mark_segments] + np.searchsorted(
            text_offsets[1:], marks, "right"
        )
        for i in np.unique(
            mark_segments[segment_offsets[mark_segments] != marks]
        ).tolist():
            mark_slice, (start, end) = (
                slice(*np.searchsorted(mark_segments, [i, i + 1])),
                segment_offsets[i : i + 2],
            )
            mark_token_offsets[mark_slice] += self._ids_before(
                data[start:end], marks[mark_slice] - start
            )
        return EncodedBatch(
            np.insert(ids, offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
            mark_token_offsets,
        )

    def _ids_before(self, segment: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Count the tokens that start before each mark in a segment, using the tokenizer's character offsets."""
        offsets = self._tokenizer.encode(
            segment.tobytes().decode(), add_special_tokens=False
        ).offsets
        return np.searchsorted(
            [start for start, _ in offsets],
            lengths_to_offsets(segment & 0xC0 != 0x80)[marks],
        )

    def _ask(self, segments: pa.Array) -> pa.Array:
        is_plain_word = pc.match_substring_regex(
            segments.cast(pa.string()), _PLAIN_WORD_PATTERN
        ).to_numpy(False)
        words = segments.filter(is_plain_word)
        batches = [
            self._ask_together(words[i : i + _ENCODE_BATCH_SIZE])
            for i in range(0, len(words), _ENCODE_BATCH_SIZE)
        ]
        encoded = pa.concat_arrays(
            [self._ask_alone(segments.filter(~is_plain_word)), *batches]
        )
        return encoded.take(np.argsort(np.argsort(is_plain_word, kind="stable")))

    def _ask_together(self, words: pa.Array) -> pa.Array:
        """Encode plain words as one text, then split the ids per word using token byte lengths.

        Falls back to encoding each word separately if token and word boundaries do not align.
        """
        data, byte_offsets = from_binary(words)
        ids = np.array(self._ids(data.tobytes().decode()), self.dtype)
        token_bounds = lengths_to_offsets(self._word_bytes[ids])
        word_bounds = byte_offsets - np.arange(len(byte_offsets))
        offsets = np.searchsorted(token_bounds, word_bounds)
        if offsets[-1] != len(ids) or not np.array_equal(
            token_bounds[offsets], word_bounds
        ):
            return self._ask_alone(words)
        return to_binary(ids, offsets)

    def _ask_alone(self, segments: pa.Array) -> pa.Array:
        texts = segments.cast(pa.string()).to_numpy(False)
        return pa.array(
            [np.array(self._ids(text), self.dtype).tobytes() for text in texts],
            pa.binary(),
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _word_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length in a byte-level vocabulary, excluding spaces (Ġ) and newlines (Ċ)."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return np.array([len(token.removesuffix(suffix).strip("ĠĊ")) for token in tokens])


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _build_letter_ending_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Build a mask of UTF-8 byte pairs ending in a one- or two-byte letter that remains a letter after normalisation.

    A normaliser may add a trailing combining mark, as lowercasing does to İ, which would merge with punctuation.
    """
    mask = np.tile(_build_byte_mask(string.ascii_letters), (256, 1))
    normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    for letter in filter(str.isalpha, map(chr, range(0x80, 0x800))):
        mask[tuple(letter.encode())] = normalise(letter)[-1:].isalpha()
    return mask


_DIGIT_OR_PUNCTUATION_MASK = _build_byte_mask(string.digits + string.punctuation)
_WHITESPACE_MASK = _build_byte_mask(" \n")
_DELIMITER_MASK = _build_byte_mask(" \n.,;:!?")


def _find_split_offsets(data: np.ndarray, letter_mask: np.ndarray) -> np.ndarray:
    """Return the byte offsets where UTF-8 text can be split without changing its tokenization."""
    offsets = np.flatnonzero(_DELIMITER_MASK[data[2:]]) + 2
    prev_bytes = data[offsets - 1]
    return offsets[
        letter_mask[data[offsets - 2], prev_bytes]
        | _DIGIT_OR_PUNCTUATION_MASK[prev_bytes] & _WHITESPACE_MASK[data[offsets]]
    ]
