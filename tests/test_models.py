"""Evaluate the models on holdout periods and check for data leakage."""

import shutil

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from chatsteward.plans import predictions
from chatsteward.sources.store import Store
from tests.support import NOW, days_ago, to_multiset, job, collect_as_dict, query


def auc(scored_pdf: pd.DataFrame, label_col: str, score_col: str) -> float:
    n_positives = scored_pdf[label_col].sum()
    rank_sum = scored_pdf[score_col].rank()[scored_pdf[label_col]].sum()
    return (rank_sum - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(scored_pdf) - n_positives)
    )


@pytest.fixture(params=["small", "large"])
def source(request):
    return request.getfixturevalue(request.param)


def test_inactive_users_get_higher_risk_scores(spark, source, target):
    scored_df = predictions.user_inactivity_model(spark, source, target=target)
    sql = f"""
        SELECT userid, count(*) FILTER (createat > {days_ago(91)} AND createat <= {NOW}) = 0
        FROM posts WHERE userid IN (SELECT id FROM users) GROUP BY userid HAVING min(createat) <= {days_ago(91)}
    """
    assert to_multiset(scored_df.drop("risk")) == to_multiset(
        query(source, sql).fetchall()
    )
    measured_auc = auc(scored_df.toPandas(), "went_silent", "risk")
    metadata = Store(spark, target).notes["inactivity_risk"]
    assert measured_auc >= 0.8 and metadata["auc"] == pytest.approx(
        measured_auc, abs=0.01
    )
    assert PipelineModel.load(f"{target}/{metadata['model']}").stages


def test_activity_forecast_beats_mean_baseline(spark, source, target):
    scored_df = predictions.channel_activity_forecast(spark, source, target=target)
    sql = f"""
        SELECT c.id, count(*) FILTER (createat > {days_ago(14)} AND createat <= {days_ago(7)}),
               count(*) FILTER (createat > {days_ago(7)} AND createat <= {NOW})
        FROM channels c LEFT JOIN posts p ON channelid = c.id AND p.deleteat = 0 WHERE c.type = 'O' GROUP BY c.id
    """
    assert to_multiset(scored_df.drop("forecast")) == to_multiset(
        query(source, sql).fetchall()
    )
    scored_pdf = scored_df.toPandas()
    rmse, baseline_rmse = (
        np.sqrt(((prediction - scored_pdf.actual) ** 2).mean())
        for prediction in (scored_pdf.forecast, scored_pdf.last_week.mean())
    )
    assert rmse <= 0.8 * baseline_rmse and (scored_pdf.forecast >= 0).all()
    assert Store(spark, target).notes["activity_forecast"]["rmse"] == pytest.approx(
        rmse
    )


def test_webhook_posts_get_higher_scores_from_text_features_only(spark, source):
    scored_pdf = predictions.webhook_post_classifier(spark, source).toPandas()
    sql = f"SELECT id, message FROM posts WHERE createat > {days_ago(91)} AND message IS NOT NULL AND props IS NOT NULL"
    messages = dict(query(source, sql).fetchall())
    assert sorted(scored_pdf.id) == sorted(messages)
    assert auc(scored_pdf, "is_webhook", "score") >= 0.85
    assert scored_pdf.groupby(scored_pdf.id.map(messages)).score.nunique().max() == 1


@pytest.mark.parametrize(
    ("name", "held_out_days", "key", "estimate"),
    [
        ("user_inactivity_model", 91, "userid", "risk"),
        ("channel_activity_forecast", 7, "channelid", "forecast"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, small, tmp_path, name, held_out_days, key, estimate
):
    for table in ("users", "channels"):
        shutil.copyfile(f"{small}/{table}.parquet", tmp_path / f"{table}.parquet")
    historical_posts = pq.read_table(f"{small}/posts.parquet").filter(
        pc.field("createat") <= days_ago(held_out_days)
    )
    pq.write_table(historical_posts, tmp_path / "posts.parquet")
    with_holdout, without_holdout = (
        collect_as_dict(job(name)(spark, source), key, estimate)
        for source in (small, str(tmp_path))
    )
    assert with_holdout == pytest.approx(without_holdout, abs=1e-9)


@pytest.mark.parametrize(
    "name",
    ["user_inactivity_model", "channel_activity_forecast", "webhook_post_classifier"],
)
def test_models_handle_messy_and_missing_history(spark, messy, bare, name):
    assert job(name)(spark, bare).isEmpty()
    estimates = job(name)(spark, messy).toPandas().iloc[:, -1]
    assert len(estimates) and np.isfinite(estimates).all() and (estimates >= 0).all()
