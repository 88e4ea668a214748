"""The two feature views used for co-training: a document's text content and its page metadata."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of hash buckets for each of host and language. Words use `WORD_BUCKETS`.
BUCKETS = 1 << 16
WORD_BUCKETS = 128
_MAX_WORD_LENGTH = 12
# Log-scaled character count thresholds. Each adds a binary feature for whether the declared size is below it.
_SIZE_STEPS = np.log1p(2.0 ** np.arange(5, 19))
_BYTE_CLASSES = (
    *(char.encode() for char in string.punctuation),
    *(
        group.encode()
        for group in (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            string.whitespace,
        )
    ),
    bytes(range(0xC0, 0x100)),
)
_CLASS_OF_BYTE = np.array(
    [[byte in group for group in _BYTE_CLASSES] for byte in range(256)], np.float32
)
CONTENT_WIDTH = len(_BYTE_CLASSES) + _MAX_WORD_LENGTH + 3 + 4 + WORD_BUCKETS


def metadata_columns() -> dict[str, Column]:
    """Return the metadata view's inputs: `source` and `lang` hash buckets, and log1p of `n_chars` (-1 if null or negative)."""
    host, language = (
        F.pmod(F.hash(name), F.lit(BUCKETS)) for name in ("source", "lang")
    )
    log_size = F.when(F.col("n_chars") >= 0, F.log1p("n_chars")).otherwise(-1.0)
    return {"host": host, "language": language, "size": log_size}


@dataclass(frozen=True)
class HostStats:
    """Statistics per host bucket: log page count, and the mean and standard deviation of log page size."""

    figures: np.ndarray

    @classmethod
    def of(cls, records: DataFrame) -> HostStats:
        aggregates = (
            records.groupBy("host")
            .agg(F.log1p(F.count("*")), F.avg("size"), F.stddev_pop("size"))
            .toArrow()
        )
        stats = np.zeros((BUCKETS, 3), np.float32)
        stats[aggregates["host"].to_numpy()] = np.column_stack(
            [column.to_numpy() for column in aggregates.columns[1:]]
        )
        return cls(stats)

    def describe_pages(self, host: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Return the metadata feature matrix, with one row per page."""
        log_count, mean_size, stddev = self.figures[host].T
        outlier_score = np.abs(size - mean_size) / (stddev + 1) * (log_count > 0)
        return np.column_stack(
            [
                size,
                size < 0,
                size[:, None] < _SIZE_STEPS,
                log_count,
                mean_size,
                stddev,
                outlier_score,
            ]
        )


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Return the content feature matrix, with one row per text. Hashed word features come last."""
    compressor = zstandard.ZstdCompressor(level=1)
    return np.array(
        [
            _featurize_text(text or b"", compressor)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        np.float16,
    )


def _featurize_text(text: bytes, compressor: zstandard.ZstdCompressor) -> np.ndarray:
    """Compute layout, character class, word length, repetition and hashed bag-of-words features.

    Relative frequencies are square-root scaled to give small values more weight.
    """
    words = text.split()
    line_lengths = list(map(len, text.split(b"\n")))
    log_size = math.log1p(len(text))
    counts = Counter(words)
    word_lengths = np.minimum(
        np.fromiter(map(len, words), np.int64, len(words)), _MAX_WORD_LENGTH
    )
    repeats = [
        len(words) - len(counts),
        max(counts.values(), default=1) - 1,
        sum(map(eq, words, words[1:])),
    ]
    buckets = np.fromiter(map(crc32, counts), np.int64, len(counts)) % WORD_BUCKETS
    bucket_counts = np.bincount(
        buckets, np.fromiter(counts.values(), np.float64, len(counts)), WORD_BUCKETS
    )
    word_features = np.concatenate(
        [
            np.bincount(word_lengths, minlength=_MAX_WORD_LENGTH + 1)[1:],
            repeats,
            bucket_counts,
        ]
    )
    byte_features = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256).astype(np.float32)
        @ _CLASS_OF_BYTE
    )
    log_compressed_size = math.log1p(len(compressor.compress(text)))
    layout = [
        log_size,
        log_compressed_size - log_size,
        log_size - math.log(len(line_lengths)),
        math.log1p(max(line_lengths)),
    ]
    return np.concatenate(
        [
            layout,
            np.sqrt(byte_features / max(len(text), 1)),
            np.sqrt(word_features / max(len(words), 1)),
        ]
    )
