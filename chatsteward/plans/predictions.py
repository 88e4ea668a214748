"""Jobs that train a model on historical data and score a recent holdout period.

Each job saves its model under the target directory and publishes its scores, recording the model path and
evaluation metrics in the commit metadata.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsteward.functions.clock import days_before
from chatsteward.models import forecast, inactivity, webhooks
from chatsteward.models.training import compute_ranking_metrics
from chatsteward.settings import EXAMPLE_SITE, Settings
from chatsteward.sources.scratch import ScratchStorage, resolve_output_dir
from chatsteward.sources.store import Store
from chatsteward.sources.workspace import Source, scan_tables

log = logging.getLogger(__name__)

HOLDOUT_DAYS = 91


def _publish(
    scratch: ScratchStorage,
    target: str | None,
    table: str,
    train_and_score: Callable[[str], DataFrame],
    evaluate: Callable[[DataFrame], Mapping[str, float | None]],
) -> DataFrame:
    store = Store(scratch.spark, resolve_output_dir(scratch.spark, target))
    model_path = f"_models/{table}-{uuid.uuid4().hex[:12]}"
    scored_df = scratch.save(train_and_score(f"{store.path}/{model_path}"))
    metrics = evaluate(scored_df)
    log.info("%s on the held-out period: %s", table, metrics)
    store.commit({table: scored_df}, **{table: {"model": model_path, **metrics}})
    return store.read(table)


def user_inactivity_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Score each author's risk of not posting for a quarter, as of a quarter ago, alongside the actual outcome."""
    posts, users = scan_tables(spark, source, "posts", "users")
    as_of = days_before(settings.now, HOLDOUT_DAYS)
    with ScratchStorage(spark) as scratch:
        dataset = scratch.save(inactivity.examples(posts, users, as_of, HOLDOUT_DAYS))
        return _publish(
            scratch,
            target,
            "inactivity_risk",
            lambda path: inactivity.score(inactivity.train(dataset, path), dataset),
            lambda scored_df: compute_ranking_metrics(scored_df, "went_silent", "risk"),
        )


def channel_activity_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Forecast each public channel's post count for the past week, alongside the actual count."""
    posts, channels = scan_tables(spark, source, "posts", "channels")
    with ScratchStorage(spark) as scratch:
        dataset = scratch.save(
            forecast.examples(posts, channels, days_before(settings.now, 7))
        )
        return _publish(
            scratch,
            target,
            "activity_forecast",
            lambda path: forecast.score(forecast.train(dataset, path), dataset),
            forecast.errors,
        )


def webhook_post_classifier(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
    examples: int = webhooks.EXAMPLES_PER_CLASS,
) -> DataFrame:
    """Score how likely each post from the last quarter is to be machine-generated.

    A high score on a post without the webhook flag is suspicious. Training uses earlier posts, capped at roughly
    `examples` per class. Every recent post is scored in full.
    """
    df = webhooks.examples(*scan_tables(spark, source, "posts"))
    is_train = F.col("createat") <= days_before(settings.now, HOLDOUT_DAYS)
    with ScratchStorage(spark) as scratch:
        return _publish(
            scratch,
            target,
            "webhook_scores",
            lambda path: webhooks.score(
                webhooks.train(df.filter(is_train), path, examples),
                df.filter(~is_train),
            ),
            lambda scored_df: compute_ranking_metrics(scored_df, "is_webhook", "score"),
        )
