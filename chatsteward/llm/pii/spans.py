"""Detect and mask PII with the span classifier. All operations are row-wise, so no shuffle is needed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.llm.columns import let
from chatsteward.llm.pii.kinds import PII_KINDS
from chatsteward.llm.pii.label_model import SpanClassifier
from chatsteward.llm.pii.labelers import Proposals, as_proposals, holds

THRESHOLD = 0.6


def find_personal_data(
    docs: DataFrame | Proposals,
    classifier: SpanClassifier,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each row's doc_id and the PII `spans` in its full `text`, with kind, start, end, base and probability.

    Offsets are in code points, zero-based and end-exclusive. Well-formed spans of the base kinds are always reported;
    other kinds need a probability of at least `threshold`. Spans of different kinds may overlap. They are sorted by
    start, then in `PII_KINDS` order.

    A null or empty text has no spans. Duplicate rows and null ids are preserved, and empty input returns no rows.
    Other columns are ignored.
    """
    proposals = as_proposals(docs)
    return proposals.rows.select(
        "doc_id",
        _classify_spans(proposals.column, classifier, threshold).alias("spans"),
    )


def mask_personal_data(
    docs: DataFrame | Proposals,
    classifier: SpanClassifier,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a tag such as [EMAIL].

    All rows and columns are kept. Overlapping spans are merged and take the first span's tag. A null text stays null.
    """
    text = F.col("text")
    proposals = as_proposals(docs)
    spans = _classify_spans(proposals.column, classifier, threshold)
    masked = let(
        spans,
        lambda detected: F.when(
            F.size(detected) > 0, _mask_spans(text, detected)
        ).otherwise(text),
    )
    return proposals.rows.withColumn("text", masked).drop(proposals.column)


def _classify_spans(
    candidates_col: str, classifier: SpanClassifier, threshold: float
) -> Column:
    def build_span_if_accepted(candidate: Column, probability: Column) -> Column:
        is_base = F.lit([kind.base for kind in PII_KINDS])[candidate["kind"]]
        fields = {
            "kind": F.lit([kind.name for kind in PII_KINDS])[candidate["kind"]],
            "start": candidate["start"],
            "end": candidate["end"],
            "base": is_base,
            "probability": probability,
        }
        is_accepted = F.when(
            is_base, holds(candidate["signals"], "well_formed")
        ).otherwise(probability >= threshold)
        return F.when(
            is_accepted,
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    sorted_candidates = F.sort_array(candidates_col)
    spans = F.transform(
        sorted_candidates,
        lambda c: let(classifier.probability(c), partial(build_span_if_accepted, c)),
    )
    return F.filter(spans, lambda span: span.isNotNull())


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace the `spans` in `text` with their tags.

    Each UTF-8 substring call scans from the start of the string, so slices are taken from a fixed-width UTF-32 copy.
    """

    def build_masked_text(utf32_text: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Temporarily prepend a space, because the decoder would strip a leading byte order mark.
            padded = F.concat(
                F.lit(" ".encode("utf-32-be")),
                F.substr(utf32_text, 4 * start + 1, 4 * (end - start)),
            )
            return F.substr(F.decode(padded, "UTF-32"), F.lit(2))

        # With starts and ends sorted independently, a new merged interval begins exactly when start[i] >= end[i - 1].
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(ends, i - 1), F.lit(0))
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), tag),
            )

        return F.concat_ws(
            "",
            F.transform(spans, build_segment),
            slice_text(F.element_at(ends, -1), F.length(text)),
        )

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32_text: let(
            F.sort_array(spans["end"]), partial(build_masked_text, utf32_text)
        ),
    )
