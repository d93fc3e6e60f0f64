"""Reasons for scores against all orders of replacement, and features of recent activity, over small made-up rows."""

import datetime as dt
import math
import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from churnflow.functions.metrics import roc_auc
from churnflow.functions.ordered import lower_median
from churnflow.plans import model as churn_model
from churnflow.plans import reasons, trend, usage_queries
from churnflow.sources.schema import FEATURE_COLUMNS, USAGE_LOG_SCHEMA

USERS = "user_id string, total_call_duration double, avg_data_usage double, total_complaints long, label int"


@pytest.mark.parametrize("values", [[], [5.0], [1.0, 2.0], [3.0, 1.0, 2.0, 2.0, None], [0.0] * 40 + [1.0] * 40, [math.inf, 1.0, math.inf]])
def test_lower_median(spark, values):
    known = sorted(v for v in values if v is not None)
    assert lower_median(spark.createDataFrame([(v,) for v in values], "x double"), "x") == (known[(len(known) - 1) // 2] if known else None)


def test_effects_equal_all_orders(spark):
    draw = random.Random(4)
    rows = []
    for i in range(300):
        calls, usage, complaints = draw.randrange(100), draw.randrange(50), draw.randrange(4)
        rows.append((f"u{i}", float(calls), float(usage), complaints, int(calls < 40 and complaints > 1 or usage < 5)))
    artifact = churn_model.fit_artifact(features=spark.createDataFrame(rows, USERS))
    typical = dict(zip(FEATURE_COLUMNS, (50.0, 25.0, 1.0)))
    some = [*rows[:20], ("same", *rows[0][1:]), ("typical", 50.0, 25.0, 1, 0), ("endless", math.inf, 25.0, 1, 0)]
    got = reasons.score_reasons(artifact, spark.createDataFrame(some, USERS), typical).collect()
    assert len(got) == 3 * len(some)
    found = {(r["user_id"], r["feature"]): r for r in got}

    orders = list(permutations(FEATURE_COLUMNS))
    mixes = {}
    for row in some:
        own = dict(zip(FEATURE_COLUMNS, row[1:4]))
        for order in orders:
            for k in range(4):
                mixes[tuple(float(own[c] if c in order[:k] else typical[c]) for c in FEATURE_COLUMNS)] = None
    keys = list(mixes)
    asked = spark.createDataFrame([(str(i), k[0], k[1], int(k[2]), 0) for i, k in enumerate(keys)], USERS)
    chance = {keys[int(r["user_id"])]: r["churn_probability"] for r in churn_model.score_features(artifact, asked).collect()}
    for row in some:
        own = dict(zip(FEATURE_COLUMNS, row[1:4]))
        mix = lambda names: chance[tuple(float(own[c] if c in names else typical[c]) for c in FEATURE_COLUMNS)]
        for c in FEATURE_COLUMNS:
            r = found[row[0], c]
            want = sum(mix(o[: o.index(c) + 1]) - mix(o[: o.index(c)]) for o in orders) / 6
            assert math.isclose(r["effect"], want, abs_tol=1e-12) and (r["value"], r["typical_value"]) == (own[c], typical[c])
            assert (r["churn_probability"], r["base_probability"]) == (mix(FEATURE_COLUMNS), mix(()))
            assert r["value"] != r["typical_value"] or r["effect"] == 0
    assert all(found["same", c]["effect"] == found["u0", c]["effect"] for c in FEATURE_COLUMNS)


def test_reasons_over_stored_tables(spark, sf001):
    rows = reasons.at_risk_reasons_job(spark, sf001).collect()
    users = {}
    for r in rows:
        users.setdefault(r["user_id"], []).append(r)
    assert users and all(len(u) == 3 for u in users.values())
    for u in users.values():
        assert math.isclose(sum(r["effect"] for r in u), u[0]["churn_probability"] - u[0]["base_probability"], abs_tol=1e-9)


CUTOFF = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)


def _event(user, days, calls=1.0, complaint=0, churn=0):
    at = None if days is None else CUTOFF + dt.timedelta(days=days)
    return (user, at, calls, 2.0, complaint, churn, CUTOFF)


def test_recent_activity_ends_at_the_cutoff(spark):
    before = [_event("a", -10, 5.0, 1), _event("a", -7, 3.0, 1), _event("a", -0.5, None, 2), _event("b", -7.5, float("nan")), _event(None, -1), _event("d", None)]
    after = [_event("a", 0, 100.0, 1, 1), _event("b", 30, 1.0, 0, 1), _event("c", 1, 1.0, 0, 1)]
    stage = trend.trend_stage(CUTOFF)
    rows = {r["user_id"]: r for r in stage.transform(spark.createDataFrame(before + after, USAGE_LOG_SCHEMA)).collect()}
    shown = {u: (r["total_call_duration"], r["total_complaints"], r["days_silent"], r["recent_call_duration"], r["recent_complaints"], r["label"]) for u, r in rows.items()}
    assert shown == {"a": (8.0, 4, 0.5, 3.0, 3, 1), "b": (0.0, 0, 7.5, 0.0, 0, 0)}
    alone = stage.transform(spark.createDataFrame(before, USAGE_LOG_SCHEMA)).drop("label")
    assert sorted(alone.collect()) == sorted(tuple(r)[:-1] for r in rows.values())


def test_trend_model_over_stored_tables(spark, scratch, sf001):
    scored = trend.trend_training_job(spark, sf001, f"{scratch}/model")
    users = {r["user_id"]: r for r in usage_queries.horizon_features(spark, sf001).collect()}
    rows = scored.collect()
    assert {r["user_id"]: r["label"] for r in rows} == {u: r["label"] for u, r in users.items()}
    test = scored.where("split = 'test'")
    assert roc_auc(test, "churn_probability", "label").first()["auc"] >= 0.6
    # The saved model builds its features from raw rows, also for another date.
    log_rows = spark.read.parquet(f"{sf001}/usage_events.parquet")
    artifact = churn_model.load_artifact(f"{scratch}/model")
    again = churn_model.prediction_columns(artifact.transform(log_rows)).select("user_id", "churn_probability").collect()
    want = {r["user_id"]: r["churn_probability"] for r in rows}
    assert len(again) == len(want) and all(math.isclose(r["churn_probability"], want[r["user_id"]], abs_tol=0.05) for r in again)
    later = trend.as_of(artifact, CUTOFF + dt.timedelta(days=20)).transform(log_rows)
    assert later.where(F.col("days_silent") <= 0).count() == 0 and later.count() > len(want)


def test_no_trend_model_before_the_month_is_over(spark, sf001):
    assert trend.trend_training_job(spark, sf001, cutoff=CUTOFF + dt.timedelta(days=20)).count() == 0
