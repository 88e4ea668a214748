"""Train a span classifier from labeler votes alone (Dawid and Skene, 1979; Ratner et al., 2016).

Candidates with the same kind and signals are indistinguishable to the label model. Spark therefore counts those
combinations over the whole corpus, and reliabilities and signal weights are fitted to the counts: at most 2 ** 13 rows
per kind. When all labelers abstain, the classifier falls back to hashed word features from the span and its context.
Their weights are learned from the spans that received votes, using gradients that Spark aggregates over all candidates.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.llm.logistic import fit_logistic, logit, sigmoid
from chatsteward.llm.pii.kinds import PII_KINDS
from chatsteward.llm.pii.labelers import (
    N_FEATURES,
    LABELERS,
    SIGNALS,
    Proposals,
    as_proposals,
    has_votes,
)
from chatsteward.sources.scratch import ScratchStorage

# Prior labeler reliability, and the strength of that prior as a pseudo-count of votes.
_PRESUMED_RELIABILITY, _PRESUMED_VOTES = 0.9, 20
# Clip reliabilities so that no labeler is treated as perfect or worse than random.
_RELIABILITY_RANGE = (0.55, 0.99)
# Prior probability for a candidate on which all labelers abstain.
_UNVOTED_PRIOR = 0.1
# Such candidates are unlabeled rather than negative, so downweight them to limit the penalty on words they share with others.
_UNVOTED_WEIGHT = 0.25
# Sample weight for augmented examples with one labeler masked out, which make the classifier use other signals too.
_SILENCED_WEIGHT = 0.05
_EM_ITERATIONS = 200
_RIDGE = 1.0
# All of a span's feature weights are updated simultaneously, so each Newton step is damped and clipped.
_WORD_STEPS = 6
_STEP_SHARE = 0.35
_LONGEST_STEP = 1.0

# Maps each signal (row) to the vote it implies for each labeler (column).
_VOTE_MATRIX = np.array(
    [
        [(signal == pos) - (signal == neg) for pos, neg in LABELERS.values()]
        for signal in SIGNALS
    ]
)


@dataclass(frozen=True)
class SpanClassifier:
    """Per-kind labeler reliabilities and log-odds weights for `SIGNALS`, with the intercept last.

    `word_weights` holds the log-odds of the hashed features. A span's two feature sets are scored independently and
    the higher score is used.
    """

    reliabilities: Mapping[str, Mapping[str, float]]
    weights: Mapping[str, list[float]]
    word_weights: Sequence[float]

    def probability(self, candidate: Column) -> Column:
        signal_score = _signal_log_odds(
            [self.weights[kind.name] for kind in PII_KINDS], candidate
        )
        word_score = F.array_max(
            F.transform(
                candidate["features"],
                lambda features: _word_log_odds(self.word_weights, features),
            )
        )
        return _sigmoid(
            F.when(has_votes(candidate["signals"]), signal_score).otherwise(word_score)
        )


def train_span_classifier(docs: DataFrame | Proposals) -> SpanClassifier:
    """Train on all candidates in each `text`, without truncation. Kinds with no candidates keep their priors.

    Null texts, empty texts and empty input contribute no examples. Duplicate rows are each counted. Ids and other
    columns are ignored.
    """
    proposals = as_proposals(docs)
    candidates = proposals.rows.select(
        F.explode_outer(proposals.column).alias("span")
    ).filter("span IS NOT NULL")
    with ScratchStorage(candidates.sparkSession) as scratch:
        examples = scratch.save(
            candidates.groupBy("span.kind", "span.signals", "span.features").count()
        )
        reliabilities, weights = _fit_to_signals(
            examples.groupBy("kind", "signals").sum("count").collect()
        )
        return SpanClassifier(
            reliabilities,
            weights,
            _fit_to_words(examples, reliabilities).round(3).tolist(),
        )


def _fit_to_signals(signal_counts: Sequence[tuple[int, int, int]]) -> tuple[dict, dict]:
    histogram = np.array(sorted(signal_counts), np.int64).reshape(-1, 3)
    reliabilities, weights = {}, {}
    for kind_idx, kind in enumerate(PII_KINDS):
        _, bitmasks, counts = histogram[histogram[:, 0] == kind_idx].T
        signals = bitmasks[:, None] >> np.arange(len(SIGNALS)) & 1
        reliability = estimate_reliabilities(signals @ _VOTE_MATRIX, counts)
        reliabilities[kind.name] = dict(
            zip(LABELERS, reliability.tolist(), strict=True)
        )
        weights[kind.name] = _fit_classifier(signals, counts, reliability).tolist()
    return reliabilities, weights


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes 1 or -1, using expectation-maximization over rows of `votes`.

    The class prior is uniform, so rows with a single vote carry no information about accuracy and are excluded.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    reliability = np.full(votes.shape[1], _PRESUMED_RELIABILITY)
    for _ in range(_EM_ITERATIONS):
        posterior = sigmoid(votes @ logit(reliability))[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        accuracy = (expected_correct + _PRESUMED_RELIABILITY * _PRESUMED_VOTES) / (
            counts @ np.abs(votes) + _PRESUMED_VOTES
        )
        reliability = np.clip(accuracy, *_RELIABILITY_RANGE)
    return reliability


def _fit_classifier(
    signals: np.ndarray, counts: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to soft labels derived from the votes. Unseen signals keep their prior vote weight."""
    votes = signals @ _VOTE_MATRIX
    soft_labels = np.where(
        votes.any(axis=1), sigmoid(votes @ logit(reliability)), _UNVOTED_PRIOR
    )
    augmented_signals = np.concatenate(
        [signals, *(signals * (labeler_votes == 0) for labeler_votes in _VOTE_MATRIX.T)]
    )
    sample_weights = np.concatenate(
        [
            counts,
            *(
                _SILENCED_WEIGHT * counts * (labeler_votes != 0)
                for labeler_votes in votes.T
            ),
        ]
    )
    features = np.column_stack([augmented_signals, np.ones(len(augmented_signals))])
    prior_weights = np.append(
        _VOTE_MATRIX @ logit(reliability), logit(_UNVOTED_PRIOR) / 2
    )
    targets = np.tile(soft_labels, 1 + len(LABELERS))
    return prior_weights + fit_logistic(
        features, targets, _RIDGE, features @ prior_weights, sample_weights
    )


def _fit_to_words(
    examples: DataFrame, reliabilities: Mapping[str, Mapping[str, float]]
) -> np.ndarray:
    """Fit a logistic regression to soft labels derived from the votes, with one example per hashed feature set.

    If the sets were fitted jointly, the words that triggered a vote would explain it and the other set would learn nothing.
    """
    vote_weights = [
        [*(_VOTE_MATRIX @ logit(list(reliabilities[kind.name].values()))).tolist(), 0]
        for kind in PII_KINDS
    ]
    is_labeled = has_votes(F.col("signals"))
    soft_label = _sigmoid(_signal_log_odds(vote_weights, F.struct("kind", "signals")))
    training_data = examples.select(
        F.when(is_labeled, soft_label).otherwise(_UNVOTED_PRIOR).alias("target"),
        # Log-scale the count, since duplicates of a span across the corpus add little evidence.
        (
            F.when(is_labeled, 1.0).otherwise(_UNVOTED_WEIGHT) * (1 + F.log("count"))
        ).alias("weight"),
        F.explode("features").alias("features"),
    )
    weights = np.zeros(N_FEATURES)
    for _ in range(_WORD_STEPS):
        gradient_stats = (
            training_data.withColumn(
                "p",
                _sigmoid(_word_log_odds(weights.round(3).tolist(), F.col("features"))),
            )
            .withColumn("feature", F.explode("features"))
            .groupBy("feature")
            .agg(
                F.expr("sum(weight * (target - p))"),
                F.expr("sum(weight * p * (1 - p))"),
            )
        )
        feature_indices, gradient, hessian_diag = (
            column.to_numpy() for column in gradient_stats.toArrow().columns
        )
        step = (
            _STEP_SHARE
            * (gradient - _RIDGE * weights[feature_indices])
            / (hessian_diag + _RIDGE)
        )
        weights[feature_indices] += step.clip(-_LONGEST_STEP, _LONGEST_STEP)
    return weights


def _signal_log_odds(
    weights_by_kind: Sequence[Sequence[float]], candidate: Column
) -> Column:
    """Sum the weights of the candidate's active signals and the trailing intercept."""
    weights = F.from_json(F.lit(json.dumps(weights_by_kind)), "array<array<double>>")[
        candidate["kind"]
    ]
    active_mask = candidate["signals"] + (1 << len(SIGNALS))
    terms = F.transform(weights, lambda weight, i: weight * F.getbit(active_mask, i))
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def _word_log_odds(weights: Sequence[float], features: Column) -> Column:
    weight_lookup = F.from_json(
        F.lit(json.dumps([weight or 0 for weight in weights], separators=",:")),
        "array<double>",
    )
    return F.aggregate(
        features,
        F.lit(float(logit(_UNVOTED_PRIOR))),
        lambda acc, feature: acc + weight_lookup[feature],
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
