"""Predict which users are about to stop posting.

The model uses a user's posting history as of a given day to predict whether they post in the
following period. It is trained on earlier periods only; the period after `as_of` is held out.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.clock import DAY_MS
from chatsteward.models.training import (
    fit_and_save,
    positive_probability,
    with_neutral_examples,
)
from chatsteward.operators.joins import ids

TRAINING_PERIODS = 3
_LOOKBACK_DAYS = (7, 30, 91, 365)


def _features() -> dict[str, Column]:
    """Return feature aggregations over a user's daily post counts. `age` is in days before the prediction date."""
    age = F.col("age")
    past_age = F.when(age >= 0, age)
    return {
        "days_since_last_post": F.min(past_age),
        "days_since_first_post": F.max(past_age),
        "active_days": F.count(past_age),
        **{
            f"posts_in_{days}_days": F.sum(
                F.when(past_age < days, F.col("posts")).otherwise(0)
            )
            for days in _LOOKBACK_DAYS
        },
    }


def examples(
    posts: DataFrame, users: DataFrame, as_of: int, period_days: int
) -> DataFrame:
    """Build one example per user with prior posts at each prediction date, `periods_back` periods before `as_of`."""
    daily_counts = (
        posts.filter(F.col("createat") <= as_of + period_days * DAY_MS)
        .groupBy(
            "userid",
            F.floor((as_of - F.col("createat").cast("double")) / DAY_MS).alias("age"),
        )
        .agg(F.count("*").alias("posts"))
    )
    is_inactive = F.count_if(F.col("age").between(-period_days, -1)) == 0
    return (
        daily_counts.withColumn(
            "periods_back", F.explode(F.sequence(F.lit(0), F.lit(TRAINING_PERIODS)))
        )
        .withColumn("age", F.col("age") - F.col("periods_back") * period_days)
        .groupBy("userid", "periods_back")
        .agg(
            is_inactive.alias("went_silent"),
            *[F.log1p(expr).alias(name) for name, expr in _features().items()],
        )
        .filter(F.col("active_days") > 0)
        .join(ids(users, "userid"), "userid")
    )


def train(examples_df: DataFrame, path: str) -> PipelineModel:
    train_df = examples_df.filter(F.col("periods_back") > 0).withColumn(
        "label", F.col("went_silent").cast("double")
    )
    stages = [
        VectorAssembler(inputCols=list(_features()), outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4),
    ]
    return fit_and_save(
        stages, with_neutral_examples(train_df, dict.fromkeys(_features(), 0.0)), path
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    scored = model.transform(df.filter(F.col("periods_back") == 0))
    return scored.select("userid", "went_silent", positive_probability().alias("risk"))
