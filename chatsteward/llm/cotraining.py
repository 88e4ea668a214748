"""A semi-supervised quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

One logistic model uses a document's content, another its page metadata. In each round both score every unlabelled
document, and each passes some of its high-confidence predictions to the other as pseudo-labels. Both models, and the
blend of their log-odds, are calibrated on held-out ground-truth labels.

Training reads the texts once. All rounds run on a saved table of about two hundred features per document.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.llm.batches import (
    chunk_slices,
    from_binary,
    map_batches,
    sliced_udf,
    slices,
    to_binary,
)
from chatsteward.llm.groups import sample_by_quota
from chatsteward.llm.logistic import fit_logistic, logit, sigmoid
from chatsteward.llm.page_views import (
    BUCKETS,
    CONTENT_WIDTH,
    WORD_BUCKETS,
    HostStats,
    extract_content_features,
    metadata_columns,
)
from chatsteward.sources.scratch import ScratchStorage

log = logging.getLogger(__name__)

VIEWS = ("content", "metadata")
_TEACHER_OF = {"content": "metadata", "metadata": "content"}
_FEATURES_SCHEMA = "draw long, host int, language int, size double, content binary"
_SCORES_SCHEMA = "content_score double, metadata_score double, score double"
_CALIBRATION_INTERVAL = 4
_RIDGE = 1.0
_BUCKET_RIDGE = 10.0
_CALIBRATION_RIDGE = 4.0
_MIN_STD = 0.05
_BATCH_SIZE = 2048
# Hashed word features are numerous and individually weak, so scale them down to regularise them more strongly.
_WORD_SCALE = 0.1


@dataclass(frozen=True)
class CoTrainingConfig:
    """Models are fitted on at most `max_labelled` ground-truth labels, plus `pseudo_labels` per view and round.

    Within those limits every label is used; above them, the documents with the lowest hashes are sampled. `confidence`
    is the minimum calibrated probability for a prediction to become a pseudo-label.
    """

    rounds: int = 3
    confidence: float = 0.95
    max_labelled: int = 50_000
    pseudo_labels: int = 5_000


@dataclass(frozen=True)
class Examples:
    """Document features: a matrix for each view, plus the host and language hash buckets."""

    numbers: Mapping[str, np.ndarray]
    buckets: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, hosts: HostStats) -> Examples:
        host, language, size = (
            rows[name].to_numpy() for name in ("host", "language", "size")
        )
        content = from_binary(pa.table(rows)["content"].combine_chunks(), np.float16)[
            0
        ].reshape(-1, CONTENT_WIDTH)
        features = {"content": content, "metadata": hosts.describe_pages(host, size)}
        return cls(features, np.column_stack([host, language]))


@dataclass(frozen=True)
class ViewModel:
    """Classifier for one view. The metadata model also has a weight for each host bucket and language bucket."""

    view: str
    centre: np.ndarray
    spread: np.ndarray
    base: float
    weights: np.ndarray | None = None
    bucket_weights: tuple[np.ndarray, ...] = ()
    calibration: tuple[float, float] = (1.0, 0.0)

    def design(self, examples: Examples) -> np.ndarray:
        """Build the design matrix (intercept and standardised features), the largest allocation during training."""
        matrix = np.ones((len(examples.buckets), 1 + len(self.centre)), np.float32)
        for rows in chunk_slices(len(matrix), _BATCH_SIZE):
            matrix[rows, 1:] = np.clip(
                (examples.numbers[self.view][rows] - self.centre) / self.spread, -8, 8
            )
        if self.view == "content":
            matrix[:, -WORD_BUCKETS:] *= _WORD_SCALE
        return matrix

    def log_odds(self, examples: Examples) -> np.ndarray:
        bucket_logits = sum(
            weights[examples.buckets[:, i]]
            for i, weights in enumerate(self.bucket_weights)
        )
        slope, intercept = self.calibration
        feature_logits = (
            self.design(examples) @ self.weights.astype(np.float32)
        ).astype(np.float64)
        return slope * (self.base + feature_logits + bucket_logits) + intercept


@dataclass(frozen=True)
class QualityModel:
    """Both view models, the blend weights for their log-odds and an intercept, and the pseudo-label count per view."""

    views: Mapping[str, ViewModel]
    blend: np.ndarray
    pseudo_labels: Mapping[str, int]
    hosts: HostStats


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train on `docs` (doc_id, text, source, lang, n_chars) and `labels` (doc_id, quality 0 or 1).

    Other label values, conflicting labels and labels without a matching document are ignored. Duplicate rows count
    once. With no labels every text scores 0.5, and with labels of only one class, all scores are biased towards it.
    """
    doc_labels = labels.filter(F.col("quality").cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(
        F.avg(F.col("quality").cast("int")).alias("label")
    ).filter(F.col("label").isin(0, 1))
    with ScratchStorage(docs.sparkSession) as scratch:
        features = scratch.save(
            extract_features(docs).join(doc_labels, "doc_id", "left").drop("doc_id")
        )
        hosts = HostStats.of(features)
        labelled = sample_by_quota(
            features.filter(F.col("label").isNotNull()), config.max_labelled
        )
        labelled = labelled.sort_by([("label", "ascending"), ("draw", "ascending")])
        is_holdout = (
            np.arange(len(labelled)) % _CALIBRATION_INTERVAL
            == _CALIBRATION_INTERVAL - 1
        )
        seed_set = labelled.filter(~is_holdout)
        holdout = labelled.filter(is_holdout)
        positive_rate = (labelled["label"].to_numpy().sum() + 1) / (len(labelled) + 2)
        prior_logit = float(logit(positive_rate))

        train_sets = dict.fromkeys(VIEWS, seed_set)
        views = {
            view: fit_view(view, seed_set, holdout, prior_logit, hosts)
            for view in VIEWS
        }
        unlabelled = features.filter(F.col("label").isNull()).drop("label")
        # Pseudo-labels follow the ground-truth class balance, and each round is capped at the size of the seed set.
        class_prior = F.when(F.col("label") == 1, float(positive_rate)).otherwise(
            float(1 - positive_rate)
        )
        quota = F.ceil(class_prior * min(config.pseudo_labels, len(seed_set)))
        for round_idx in range(config.rounds if len(seed_set) else 0):
            candidates = _select_pseudo_labels(
                unlabelled, views, hosts, train_sets, config.confidence
            )
            pseudo_labelled = sample_by_quota(
                candidates, quota, F.concat_ws(" ", "learner", "label")
            )
            for view in VIEWS:
                new_rows = pseudo_labelled.filter(pc.field("learner") == view).select(
                    seed_set.column_names
                )
                train_sets[view] = pa.concat_tables(
                    [train_sets[view], new_rows.cast(seed_set.schema)]
                )
                log.info(
                    "co-training: the %s view is taught %d pseudo-labels",
                    view,
                    len(new_rows),
                )
            views = {
                view: fit_view(view, train_sets[view], holdout, prior_logit, hosts)
                for view in VIEWS
            }

    # Log-odds of independent views would simply add up. Fit a correction for their correlation on the holdout set.
    naive_blend = np.array([1.0, 1.0, -prior_logit])
    logits = _stack_log_odds(views, Examples.of(holdout, hosts))
    blend = naive_blend + fit_logistic(
        logits, holdout["label"].to_numpy(), _CALIBRATION_RIDGE, logits @ naive_blend
    )
    return QualityModel(
        views,
        blend,
        {view: len(rows) - len(seed_set) for view, rows in train_sets.items()},
        hosts,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's doc_id, probability of good quality per view and blended (`score`), and `kept` flag.

    The threshold is inclusive. Null or blank text scores 0, and long text is not truncated. A null source, language or
    `n_chars` is treated as a distinct value. `metadata_score` never depends on the text. Duplicate rows and null ids
    are preserved, and empty input returns no rows. Other columns are ignored.
    """
    scored = docs.select("doc_id", _predict_scores(docs, model).alias("scores")).select(
        "doc_id", "scores.*"
    )
    return scored.withColumn("kept", F.col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that `score_quality` keeps, preserving all columns. Requires no shuffle."""
    return docs.filter(_predict_scores(docs, model)["score"] >= threshold)


def extract_features(docs: DataFrame) -> DataFrame:
    """Return doc_id, a row hash for sampling (`draw`), the `metadata_columns` and the `content` features as bytes."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in slices(batch["text"])):
                yield chunk.drop_columns("text").append_column(
                    "content", _encode_content_features(chunk["text"])
                )

    columns = {
        "draw": F.xxhash64("doc_id", "text", "source", "lang", "n_chars")
    } | metadata_columns()
    pages = docs.select(
        F.col("doc_id").cast("long"),
        *(expr.alias(name) for name, expr in columns.items()),
        "text",
    )
    return map_batches(pages, encode_batches, f"doc_id long, {_FEATURES_SCHEMA}")


def _encode_content_features(texts: pa.Array) -> pa.Array:
    return to_binary(
        extract_content_features(texts).ravel(),
        CONTENT_WIDTH * np.arange(len(texts) + 1),
    )


def fit_view(
    view: str,
    train_set: pa.Table,
    holdout: pa.Table,
    prior_logit: float,
    hosts: HostStats,
) -> ViewModel:
    """Fit a view's model on the labelled features in `train_set` and calibrate it on `holdout`."""
    examples = Examples.of(train_set, hosts)
    labels = train_set["label"].to_numpy()
    features = (
        examples.numbers[view]
        if len(train_set)
        else np.zeros((1, examples.numbers[view].shape[1]))
    )
    mean, std = np.array(
        [
            (column.mean(), column.std())
            for column in (raw.astype(float) for raw in features.T)
        ]
    ).T
    model = ViewModel(view, mean, np.maximum(std, _MIN_STD), prior_logit)
    model = replace(
        model, weights=fit_logistic(model.design(examples), labels, _RIDGE, prior_logit)
    )
    for buckets in examples.buckets.T if view == "metadata" else ():
        # Each document is in exactly one bucket, so each bucket's Newton step is independent of the others.
        predicted = sigmoid(model.log_odds(examples))
        curvature = (
            np.bincount(buckets, predicted * (1 - predicted), BUCKETS) + _BUCKET_RIDGE
        )
        step = np.bincount(buckets, labels - predicted, BUCKETS) / curvature
        model = replace(
            model, bucket_weights=(*model.bucket_weights, step.astype(np.float32))
        )
    raw_logits = model.log_odds(Examples.of(holdout, hosts))
    platt_inputs = np.column_stack([raw_logits, np.ones(len(raw_logits))])
    slope, intercept = fit_logistic(
        platt_inputs, holdout["label"].to_numpy(), _CALIBRATION_RIDGE, raw_logits
    )
    return replace(model, calibration=(1 + slope, intercept))


def _select_pseudo_labels(
    unlabelled: DataFrame,
    views: Mapping[str, ViewModel],
    hosts: HostStats,
    train_sets: Mapping[str, pa.Table],
    confidence: float,
) -> DataFrame:
    """Return each view's confident predictions as a `label` for the other (`learner`), unless it confidently disagrees."""
    min_logit = logit(confidence)
    train_hashes = {view: rows["draw"].to_numpy() for view, rows in train_sets.items()}

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = Examples.of(batch, hosts)
            logits = {view: model.log_odds(examples) for view, model in views.items()}
            for learner, teacher in _TEACHER_OF.items():
                sign = np.sign(logits[teacher])
                is_new = ~np.isin(batch["draw"].to_numpy(), train_hashes[learner])
                candidates = batch.append_column("label", pa.array((sign + 1) / 2))
                candidates = candidates.filter(
                    is_new
                    & (sign * logits[teacher] >= min_logit)
                    & (sign * logits[learner] > -min_logit)
                )
                yield candidates.append_column(
                    "learner", pa.repeat(learner, len(candidates))
                )

    return map_batches(
        unlabelled,
        select_candidates,
        f"{_FEATURES_SCHEMA}, label double, learner string",
    )


def _stack_log_odds(views: Mapping[str, ViewModel], examples: Examples) -> np.ndarray:
    return np.column_stack(
        [
            *(views[view].log_odds(examples) for view in VIEWS),
            np.ones(len(examples.buckets)),
        ]
    )


def _predict_scores(docs: DataFrame, model: QualityModel) -> Column:
    def score_batch(texts: pa.Array, *metadata: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            [*metadata, _encode_content_features(texts)],
            ["host", "language", "size", "content"],
        )
        logits = _stack_log_odds(model.views, Examples.of(batch, model.hosts))
        has_text = (
            pc.match_substring_regex(texts, r"[^\x20\x09-\x0D]")
            .fill_null(False)
            .to_numpy(False)
        )
        scores = [
            sigmoid(logits[:, 0]),
            sigmoid(logits[:, 1]),
            sigmoid(logits @ model.blend) * has_text,
        ]
        return pa.StructArray.from_arrays(
            scores, ["content_score", "metadata_score", "score"]
        )

    return sliced_udf(docs.sparkSession, score_batch, _SCORES_SCHEMA)(
        "text", *metadata_columns().values()
    )
