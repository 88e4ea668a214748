"""Shared helpers for fitting and saving models and evaluating them on held-out data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.sources.scratch import create_literal_df


def with_neutral_examples(
    train_df: DataFrame, features: Mapping[str, object]
) -> DataFrame:
    """Append two neutral examples, labelled 0 and 1, so that fitting succeeds even on an empty workspace."""
    neutral_df = create_literal_df(
        train_df.sparkSession, [(0.0,), (1.0,)], "label double"
    )
    neutral_df = neutral_df.withColumns(
        {name: F.lit(value) for name, value in features.items()}
    )
    return train_df.select(*neutral_df.columns).unionByName(neutral_df.coalesce(1))


def fit_and_save(
    stages: Sequence[Estimator | Transformer], train_df: DataFrame, path: str
) -> PipelineModel:
    """Fit, save and reload a pipeline, so that scoring uses the same artifact that gets deployed."""
    Pipeline(stages=list(stages)).fit(train_df).save(path)
    return PipelineModel.load(path)


def positive_probability() -> Column:
    return vector_to_array(F.col("probability"))[1]


def compute_ranking_metrics(
    scored: DataFrame, label_col: str, score_col: str
) -> dict[str, float | None]:
    """Return the row count of each class, and the ROC AUC if both classes are present."""
    positives, negatives = scored.agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    ).first()
    auc = None
    if positives and negatives:
        eval_df = scored.select(
            F.col(label_col).cast("double").alias("label"), score_col
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
            eval_df
        )
    return {"positives": positives, "negatives": negatives, "auc": auc}
