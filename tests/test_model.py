"""The forest, its saved artifact and the scoring jobs, checked by their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnflow.operators import cleaning, features
from churnflow.plans import model as churn_model
from churnflow.plans import usage_queries as uq
from churnflow.sources import tables
from tests.helpers import assert_same, duck_rows


@pytest.fixture(scope="module")
def predictions(spark, sf001):
    return uq.forest_predictions(spark, sf001).collect()


def test_votes_probability_and_prediction_agree(predictions):
    assert predictions
    for r in predictions:
        assert abs(r.votes_0 + r.votes_1 - 50) < 1e-6
        assert 0 <= r.churn_probability <= 1
        assert abs(r.churn_probability - r.votes_1 / 50) < 1e-9
        assert r.prediction == (1.0 if r.votes_1 > r.votes_0 else 0.0)


def test_predictions_cover_exactly_the_test_users(spark, sf001, predictions):
    split = duck_rows(sf001, uq.HASH_SPLIT_SQL)
    test_users = {u for u, s, _ in split if s == "test"}
    assert {r.user_id for r in predictions} == test_users
    labels = {u: l for u, _, l in split}
    assert all(labels[r.user_id] == r.label for r in predictions)


def test_forest_beats_the_majority_class(spark, sf001):
    row = uq.forest_evaluation(spark, sf001).first()
    assert row.auc is not None and row.auc >= 0.70
    assert row.accuracy >= row.majority_rate - 0.02


def test_reloaded_artifact_scores_like_the_fitted_one(spark, sf001, scratch):
    log_rows = tables.usage_events(spark, sf001)
    fitted = churn_model.fit_artifact(log_rows.filter(F.col("user_id") < "USER_102"))
    churn_model.save_artifact(fitted, f"{scratch}/model")
    reloaded = churn_model.load_artifact(f"{scratch}/model")
    a = churn_model.score_log(fitted, log_rows)
    b = churn_model.score_log(reloaded, log_rows)
    assert_same(a, b.collect())


def test_artifact_rollup_matches_user_features(spark, sf001):
    log_rows = tables.usage_events(spark, sf001)
    via_sql = churn_model.rollup_stage().transform(log_rows)
    assert_same(via_sql, uq.user_features(spark, sf001).collect())


def test_artifact_job_keeps_users_splits_and_labels(spark, sf001):
    rows = uq.model_artifact_job(spark, sf001).collect()
    split = {(u, s, l) for u, s, l in duck_rows(sf001, uq.HASH_SPLIT_SQL)}
    assert {(r.user_id, r.split, r.label) for r in rows} == split
    assert all(0 <= r.churn_probability <= 1 for r in rows)
    assert all(r.prediction == (1.0 if r.churn_probability > 0.5 else 0.0) for r in rows)


def test_batch_inference_scores_every_new_user_once(spark, sf001):
    rows = uq.batch_inference_job(spark, sf001).collect()
    keys = [r.user_id for r in rows]
    expected = duck_rows(sf001, "SELECT DISTINCT user_id FROM scoring_events WHERE user_id IS NOT NULL")
    assert len(keys) == len(set(keys)) == len(expected)
    same_features = {}
    for r in rows:
        k = (r.total_call_duration, r.avg_data_usage, r.total_complaints)
        same_features.setdefault(k, set()).add(r.churn_probability)
    assert all(len(v) == 1 for v in same_features.values())


def test_horizon_job_refuses_a_window_past_the_data(spark, sf001):
    late = dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc)
    assert uq.horizon_training_job(spark, sf001, cutoff=late).count() == 0


def test_horizon_job_counts_follow_features_and_split(spark, sf001):
    row = uq.horizon_training_job(spark, sf001).first()
    users = duck_rows(
        sf001,
        f"SELECT split, label FROM ({uq.HORIZON_FEATURES_SQL}) h, "
        "LATERAL (SELECT CASE WHEN CAST('0x' || substr(md5('42:' || h.user_id), 1, 8) AS BIGINT) % 100 >= 80 "
        "THEN 'test' ELSE 'train' END AS split)",
    )
    assert row.train_users == sum(s == "train" for s, _ in users)
    assert row.test_users == sum(s == "test" for s, _ in users)
    assert row.positives == sum(s == "test" and l == 1 for s, l in users)


def test_horizon_features_ignore_rows_after_the_cutoff(spark, sf001):
    cutoff = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
    clean = cleaning.clean_log(tables.usage_events(spark, sf001))
    changed = clean.withColumn(
        "call_duration_mins", F.when(F.col("timestamp") >= F.lit(cutoff), F.lit(999.0).cast("float")).otherwise(F.col("call_duration_mins"))
    )
    a = features.horizon_features(clean, cutoff).drop("label")
    b = features.horizon_features(changed, cutoff).drop("label")
    assert_same(a, b.collect())


def test_high_value_at_risk_laws(spark, sf001):
    rows = uq.high_value_at_risk(spark, sf001).collect()
    assert 0 < len(rows) <= 100
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.total_call_duration >= r.threshold for r in rows)
    order = [(-r.churn_probability, r.user_id.encode()) for r in rows]
    assert order == sorted(order)
