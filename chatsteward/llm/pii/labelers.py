"""Extract candidate PII spans from text and compute the labeling functions' votes for each span."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.text import quoted
from chatsteward.llm.columns import (
    let,
    null_to_empty,
    running_totals,
    unique_column_name,
)
from chatsteward.llm.pii.gazetteer import Gazetteer
from chatsteward.llm.pii.kinds import PII_KINDS, PiiKind, whole_word_pattern
from chatsteward.sources.scratch import saved

# The (positive, negative) signals of each labeling function. It abstains when neither or both are set.
LABELERS = {
    "format": ("well_formed", "malformed"),
    "filler": (None, "monotonous"),
    "gazetteer": ("listed", "excluded"),
    "context_before": ("announced", "technical"),
    "context_after": ("claimed", "measured"),
}
# These signals cast no vote. Only the final classifier uses them.
_SHAPE_SIGNALS = ("long", "mixed_case", "opens_sentence", "assigned")
SIGNALS = (
    *(signal for pair in LABELERS.values() for signal in pair if signal),
    *_SHAPE_SIGNALS,
)
# Number of feature hashing buckets for the words in and around a span.
N_FEATURES = 1 << 15

_CONTEXT_CHARS = 40
# Context cues: words that precede a technical identifier, phrases that follow a mention of a person, and units.
_TECHNICAL_CUES = "build checksum commit doi hash invoice isbn md5 model order page release revision serial sha sku version"
_PERSONAL_CUES = r"aged\s[0-9]+ is\smy said says was\sborn writes wrote"
_UNITS = "bytes cm dollars eur euros gb items kg km mb miles ms percent units usd"
_UP_TO_TWO_WORDS = r"(?:[^\p{L}\n]++\p{L}++){0,2}[^\p{L}\n]*+$"


@dataclass(frozen=True)
class Proposals:
    """Document `rows` with their candidate spans in an extra column, whose name is `column`."""

    rows: DataFrame
    column: str


def propose_candidates(
    docs: DataFrame,
    gazetteer: Gazetteer = Gazetteer(),
    columns: Sequence[str] | None = None,
) -> Proposals:
    """Scan each full `text` once and materialize the candidates with the given `columns` (default: all)."""
    proposals = as_proposals(docs, gazetteer)
    return Proposals(
        saved(
            proposals.rows.select(
                *map(quoted, columns or docs.columns), proposals.column
            )
        ),
        proposals.column,
    )


def as_proposals(
    docs: DataFrame | Proposals, gazetteer: Gazetteer = Gazetteer()
) -> Proposals:
    """Return `Proposals` unchanged, or lazily add candidates to a DataFrame. A null text has no candidates."""
    if isinstance(docs, Proposals):
        return docs
    column = unique_column_name(docs, "candidates")
    return Proposals(
        docs.withColumn(column, candidates(null_to_empty("text"), gazetteer)), column
    )


def candidates(text: Column, gazetteer: Gazetteer = Gazetteer()) -> Column:
    """Return all candidates in a non-null text: start, `kind` (index into `PII_KINDS`), end, signals and features.

    Offsets are in code points, zero-based and end-exclusive. Bit n of `signals` is set if `SIGNALS[n]` applies.
    For each kind, the candidates are the leftmost non-overlapping matches.
    """
    prefilters = list(dict.fromkeys(kind.needs for kind in PII_KINDS))

    def extract_all_kinds(passed: Column) -> Column:
        spans_by_kind = [
            F.when(
                passed[prefilters.index(kind.needs)],
                _extract_candidates(kind, text, gazetteer),
            )
            for kind in PII_KINDS
        ]
        return F.flatten(
            F.filter(F.array(*spans_by_kind), lambda spans: spans.isNotNull())
        )

    return F.transform(
        let(
            F.array(*(text.rlike(pattern) for pattern in prefilters)), extract_all_kinds
        ),
        _with_common_features,
    )


def holds(signals: Column, signal: str) -> Column:
    return signals.bitwiseAND(1 << SIGNALS.index(signal)) != 0


def has_votes(signals: Column) -> Column:
    """Return whether at least one labeling function casts a vote."""
    masks = (
        sum(1 << SIGNALS.index(signal) for signal in pair if signal)
        for pair in LABELERS.values()
    )
    return reduce(
        operator.or_, (F.bit_count(signals.bitwiseAND(mask)) == 1 for mask in masks)
    )


def _extract_candidates(kind: PiiKind, text: Column, gazetteer: Gazetteer) -> Column:
    """Extract the matches of one PII kind with their end offsets, context and signals.

    Spark does not return match offsets, so they are derived from the lengths of the matches and the gaps between them.
    """

    def build_candidates(values: Column, gaps: Column) -> Column:
        def build_candidate(ends: Column, value: Column, i: Column) -> Column:
            def build_struct(context: Column) -> Column:
                fields = {
                    "kind": F.lit(PII_KINDS.index(kind)),
                    "end": ends[i],
                    "value": value,
                    "around": context,
                }
                fields["signals"] = _compute_kind_signals(
                    kind, value, context[0], gazetteer
                )
                return F.struct(*(field.alias(name) for name, field in fields.items()))

            context_chars = F.lit(_CONTEXT_CHARS)
            return let(
                F.array(
                    F.right(gaps[i], context_chars), F.left(gaps[i + 1], context_chars)
                ),
                build_struct,
            )

        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            running_totals(offset_deltas),
            lambda ends: F.transform(values, partial(build_candidate, ends)),
        )

    return let(
        F.regexp_extract_all(text, F.lit(kind.pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            let(F.split(text, kind.pattern), partial(build_candidates, values)),
        ),
    )


def _compute_kind_signals(
    kind: PiiKind, value: Column, left_context: Column, gazetteer: Gazetteer
) -> Column:
    signals = {
        "announced": left_context.rlike(
            f"(?iu){whole_word_pattern(kind.cues)}{_UP_TO_TWO_WORDS}"
        )
    }
    if kind.well_formed:
        well_formed = kind.well_formed(value)
        signals |= {"well_formed": well_formed, "malformed": ~well_formed}
    for signal, pattern in (("listed", kind.listed), ("excluded", kind.excluded)):
        conditions = [value.rlike(pattern)] if pattern else []
        if (
            in_gazetteer := gazetteer.lists(kind.name, signal == "listed", value)
        ) is not None:
            conditions.append(in_gazetteer)
        if conditions:
            signals[signal] = reduce(operator.or_, conditions)
    return _packed(signals)


def _with_common_features(span: Column) -> Column:
    """Add the signals and hashed features that are computed the same way for every PII kind.

    The features come in two sets: the words before and after the span, and its own first and last word.
    """
    value = span["value"]
    left_context = span["around"][0]
    right_context = span["around"][1]
    signals = {
        "monotonous": value.rlike(r"^(\p{L}++) \1(?!\p{L})|^\W*+(\w)(?:\W*+\2)++$"),
        "technical": left_context.rlike(
            rf"(?i){whole_word_pattern(_TECHNICAL_CUES)}(?: id| no| number)?[^\p{{L}}\n]*+$"
        ),
        "claimed": right_context.rlike(f"(?i)^,? {whole_word_pattern(_PERSONAL_CUES)}"),
        "measured": right_context.rlike(f"(?i)^ ?(?:%|{whole_word_pattern(_UNITS)})"),
        "long": F.length(value) >= 20,
        "mixed_case": value.rlike(r"\p{Ll}") & value.rlike(r"\p{Lu}"),
        "opens_sentence": left_context.rlike(r"(?:^|\n|[.!?] )\z"),
        "assigned": left_context.rlike(r"""[:=] ?["']?\z"""),
    }
    # The preceding word is extracted reversed: matching from the start is cheaper, and the word is only hashed.
    context_words = [
        F.regexp_extract(context, r"\p{L}++", 0)
        for context in (F.reverse(left_context), right_context)
    ]
    words = [
        *context_words,
        F.substring_index(value, " ", 1),
        F.substring_index(value, " ", -1),
    ]
    feature_ids = [
        F.pmod(F.hash(span["kind"], F.lit(i), F.lower(word)), N_FEATURES)
        for i, word in enumerate(words)
    ]
    return F.struct(
        (span["end"] - F.length(value)).alias("start"),
        span["kind"].alias("kind"),
        span["end"].alias("end"),
        (span["signals"] + _packed(signals)).alias("signals"),
        F.array(F.array(*feature_ids[:2]), F.array(*feature_ids[2:])).alias("features"),
    )


def _packed(signals: dict[str, Column]) -> Column:
    return reduce(
        operator.add,
        (
            F.when(condition, 1 << SIGNALS.index(name)).otherwise(0)
            for name, condition in signals.items()
        ),
    )
