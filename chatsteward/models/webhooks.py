"""Classify posts as webhook-generated or human-written using only their message text."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.predicates import is_from_webhook
from chatsteward.models.training import (
    fit_and_save,
    positive_probability,
    with_neutral_examples,
)
from chatsteward.sources.scratch import ScratchStorage

# Feature hashing keeps the model size independent of the vocabulary size.
NUM_HASH_FEATURES = 1 << 16
EXAMPLES_PER_CLASS = 250_000
_SAMPLING_BUCKETS = 1 << 48


def examples(posts: DataFrame) -> DataFrame:
    """Build labelled examples from posts with non-null `message`, `props` and `createat`."""
    valid_posts = posts.dropna(subset=["message", "props", "createat"])
    return valid_posts.select(
        "id", "createat", "message", is_from_webhook().alias("is_webhook")
    )


def train(
    examples_df: DataFrame, path: str, examples_per_class: int = EXAMPLES_PER_CLASS
) -> PipelineModel:
    """Fit a bag-of-words logistic regression on full messages. Regularization keeps rare words from dominating.

    The optimiser makes many passes, so each class is downsampled to at most roughly `examples_per_class` posts.
    Posts are sampled by a hash of their id and weighted to restore the original class proportions.
    """
    stages = [
        RegexTokenizer(
            inputCol="message",
            outputCol="words",
            pattern=r"[\p{L}\p{M}\p{N}]+|\S",
            gaps=False,
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            regParam=0.02, elasticNetParam=0.5, maxIter=40, tol=1e-4, weightCol="weight"
        ),
    ]
    class_counts = dict(examples_df.groupBy("is_webhook").count().collect())
    class_weights = {
        label: max(class_counts.get(label, 0) / examples_per_class, 1.0)
        for label in (True, False)
    }
    weight = F.when(F.col("is_webhook"), class_weights[True]).otherwise(
        class_weights[False]
    )
    sampled_df = examples_df.filter(
        F.pmod(F.xxhash64("id"), F.lit(_SAMPLING_BUCKETS)) * weight < _SAMPLING_BUCKETS
    )
    train_df = sampled_df.withColumns(
        {"label": F.col("is_webhook").cast("double"), "weight": weight}
    )
    with ScratchStorage(examples_df.sparkSession) as scratch:
        return fit_and_save(
            stages,
            scratch.save(
                with_neutral_examples(train_df, {"message": "", "weight": 1.0})
            ),
            path,
        )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).select(
        "id", "is_webhook", positive_probability().alias("score")
    )
