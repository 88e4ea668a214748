"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsteward.llm.batches import map_batches, slices
from chatsteward.llm.groups import sample_by_quota

UNDETERMINED = "und"
# Zstandard stores barely compressible blocks raw, which would hide the small size differences that classify short texts.
_PADDING = bytes(64)
_PREDICTION_SCHEMA = "lang_pred string, score double, margin double, rejected boolean"


@dataclass(frozen=True)
class CompressionConfig:
    """Settings for up to `max_languages` dictionaries, each filled with sampled text until it reaches `dictionary_bytes`.

    Each sampled text contributes `excerpt_chars` characters from a random offset, so that many texts are represented.
    If None, the whole text is used unless it is longer than a dictionary.

    Texts are compressed in chunks of `chunk_bytes` so that they do not act as their own dictionary. A prediction is
    rejected unless it beats the runner-up by both `min_margin` (a fraction of the runner-up's size) and
    `min_margin_bytes`.
    """

    dictionary_bytes: int = 1 << 17
    excerpt_chars: int | None = 256
    max_languages: int = 256
    chunk_bytes: int = 2048
    min_margin: float = 0.02
    min_margin_bytes: int = 2


def learn_dictionaries(
    labelled_df: DataFrame, config: CompressionConfig = CompressionConfig()
) -> dict[str, bytes]:
    """Build a raw-content dictionary per `lang` from sampled excerpts, with the fullest dictionaries first.

    Duplicate texts count once. Rows with a null `lang` or no letters in `text` are ignored.
    """
    labelled_df = labelled_df.filter(F.col("lang").isNotNull())
    if (
        n_languages := labelled_df.select("lang").distinct().count()
    ) > config.max_languages:
        raise ValueError(
            f"{n_languages} languages are more than max_languages, {config.max_languages}"
        )
    n_chars = config.excerpt_chars or config.dictionary_bytes
    start = (
        F.pmod(F.hash("text"), F.greatest(F.length("text") - n_chars, F.lit(0)) + 1) + 1
    )
    excerpts_df = labelled_df.filter(F.col("text").rlike(r"\p{L}")).select(
        "lang",
        F.xxhash64("text").alias("draw"),
        F.substr(F.col("text"), start, F.lit(n_chars)).alias("excerpt"),
    )
    content_by_lang = defaultdict(lambda: bytearray(_PADDING))
    sample = sample_by_quota(
        excerpts_df, config.dictionary_bytes, F.col("lang"), F.octet_length("excerpt")
    )
    for row in sample.to_pylist():
        content_by_lang[row["lang"]] += _normalise_text(row["excerpt"])
    ranked = sorted(
        content_by_lang,
        key=lambda lang: (
            -min(len(content_by_lang[lang]), config.dictionary_bytes),
            lang,
        ),
    )
    return {lang: bytes(content_by_lang[lang]) for lang in ranked}


def identify_languages(
    docs_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    config: CompressionConfig = CompressionConfig(),
) -> DataFrame:
    """Classify each row by its full `text`, returning doc_id, lang_pred, score, margin, rejected and lang_accepted.

    `lang_pred` is the language with the smallest compressed size. `lang_accepted` is the same, or 'und' if the margin
    is too small. `score` is the predicted language's normalised weight, from 0 to 1, where each extra compressed byte
    halves a language's weight.

    If the text is null or has no letters, or there are no dictionaries, the row is rejected as 'und' with score 0.
    Ties resolve to the earlier dictionary and are rejected. With a single dictionary, the margin check always passes.
    Duplicate rows and null ids are preserved, and empty input returns no rows. Other columns are ignored.
    """
    broadcast_dicts = docs_df.sparkSession.sparkContext.broadcast(dict(dictionaries))

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = {
            lang: _build_compressor(content)
            for lang, content in broadcast_dicts.value.items()
        }
        for batch in batches:
            for row_slice in slices(batch["text"]):
                predictions = [
                    _predict_language(text, compressors, config)
                    for text in batch["text"][row_slice].to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(predictions).add_column(
                    0, "doc_id", batch["doc_id"][row_slice]
                )

    predictions_df = map_batches(
        docs_df.select(F.col("doc_id").cast("long"), "text"),
        predict_batches,
        f"doc_id long, {_PREDICTION_SCHEMA}",
    )
    return predictions_df.withColumn(
        "lang_accepted",
        F.when(F.col("rejected"), UNDETERMINED).otherwise(F.col("lang_pred")),
    )


def _normalise_text(text: str) -> bytes:
    return f" {text.lower()} ".encode()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor tuned to find short, word- or syllable-length matches anywhere in the dictionary."""
    size_log = max(len(content).bit_length(), 12)
    search_params = {
        "strategy": zstandard.STRATEGY_LAZY,
        "search_log": 4,
        "min_match": 4,
    }
    params = zstandard.ZstdCompressionParameters(
        window_log=size_log + 1, hash_log=size_log, chain_log=size_log, **search_params
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _predict_language(
    text: str | None,
    compressors: Mapping[str, zstandard.ZstdCompressor],
    config: CompressionConfig,
) -> dict:
    if not compressors or not any(map(str.isalpha, text or "")):
        return {
            "lang_pred": UNDETERMINED,
            "score": 0.0,
            "margin": 0.0,
            "rejected": True,
        }
    data = _normalise_text(text)
    sizes = np.zeros(len(compressors))
    for start in range(0, len(data), config.chunk_bytes):
        chunk = data[start : start + config.chunk_bytes] + _PADDING
        sizes += [
            len(compressor.compress(chunk)) for compressor in compressors.values()
        ]
    best_size, runner_up_size = np.sort(np.append(sizes, np.inf))[:2]
    margin = 1 - best_size / runner_up_size
    return {
        "lang_pred": list(compressors)[sizes.argmin()],
        "score": float(1 / np.exp2(best_size - sizes).sum()),
        "margin": float(margin),
        "rejected": bool(
            margin < config.min_margin
            or runner_up_size - best_size < config.min_margin_bytes
        ),
    }
