"""Forecast next week's post count for each public channel.

A single linear regression for all channels predicts weekly posts from the counts in the previous 1, 4 and 12
weeks. The variance of a count grows with its mean, so examples are weighted by the inverse of their recent
volume; otherwise the busiest channel would dominate the fit.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.clock import WEEK_MS
from chatsteward.functions.predicates import PUBLIC, is_reportable
from chatsteward.models.training import fit_and_save, with_neutral_examples
from chatsteward.operators.joins import ids

TRAINING_WEEKS = 8
_LOOKBACK_WEEKS = {"last_week": 1, "last_4_weeks": 4, "last_12_weeks": 12}


def examples(posts: DataFrame, channels: DataFrame, as_of: int) -> DataFrame:
    """Build one example per public channel and forecast time, `weeks_back` weeks before `as_of`."""
    history_start = as_of - (TRAINING_WEEKS + max(_LOOKBACK_WEEKS.values())) * WEEK_MS
    weekly_counts = (
        posts.filter(
            is_reportable()
            & (F.col("createat") > history_start)
            & (F.col("createat") <= as_of + WEEK_MS)
        )
        .groupBy(
            "channelid", F.floor((as_of - F.col("createat")) / WEEK_MS).alias("age")
        )
        .agg(F.count("*").alias("posts"))
    )
    age = F.col("age") - F.col("weeks_back")
    windows = {
        name: age.between(0, weeks - 1) for name, weeks in _LOOKBACK_WEEKS.items()
    } | {"actual": age == -1}
    return (
        ids(channels.filter(F.col("type") == PUBLIC), "channelid")
        .join(weekly_counts, "channelid", "left")
        .withColumn(
            "weeks_back", F.explode(F.sequence(F.lit(0), F.lit(TRAINING_WEEKS)))
        )
        .groupBy("channelid", "weeks_back")
        .agg(
            *[
                F.sum(F.when(in_window, F.col("posts")).otherwise(0)).alias(name)
                for name, in_window in windows.items()
            ]
        )
    )


def train(examples_df: DataFrame, path: str) -> PipelineModel:
    train_df = examples_df.filter(
        (F.col("weeks_back") > 0) & (F.col("last_12_weeks") > 0)
    ).withColumns(
        {
            "label": F.col("actual").cast("double"),
            "weight": 1 / (1 + F.col("last_4_weeks") / 4),
        }
    )
    neutral_features = {name: weeks / 2 for name, weeks in _LOOKBACK_WEEKS.items()} | {
        "weight": 1.0
    }
    stages = [
        VectorAssembler(inputCols=list(_LOOKBACK_WEEKS), outputCol="features"),
        LinearRegression(
            weightCol="weight",
            fitIntercept=False,
            standardization=False,
            regParam=0.01,
            solver="normal",
        ),
    ]
    return fit_and_save(stages, with_neutral_examples(train_df, neutral_features), path)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    forecast = F.greatest("prediction", F.lit(0.0)).alias("forecast")
    return model.transform(df.filter(F.col("weeks_back") == 0)).select(
        "channelid", "last_week", "actual", forecast
    )


def errors(scored: DataFrame) -> dict[str, float | None]:
    """Compute the RMSE of the forecast and of a naive baseline that repeats last week's count."""
    pred_cols = {"rmse": "forecast", "rmse_of_last_week": "last_week"}
    metrics = [
        F.sqrt(F.avg(F.pow(F.col(pred) - F.col("actual"), 2))).alias(name)
        for name, pred in pred_cols.items()
    ]
    return scored.agg(F.count("*").alias("channels"), *metrics).first().asDict()
