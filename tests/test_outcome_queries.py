"""Backtest, retraining, drift and minutes at risk: plain versions over small rows, and laws over stored tables."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from churnflow.functions.drift import distribution_distances
from churnflow.functions.ordered import with_rank
from churnflow.operators.cleaning import clean_log
from churnflow.plans import outcome_queries as oq
from churnflow.plans import usage_queries
from churnflow.plans.registry import ModelRegistry
from tests.helpers import assert_same, duck_rows

UTC = dt.timezone.utc


def test_ranks_equal_a_sort(spark):
    draw = random.Random(3)
    rows = [(draw.choice([0.1, 0.5, 0.5, 0.9]), draw.choice("abcé") * draw.randrange(1, 4) + str(i)) for i in range(3000)]
    got = with_rank(spark.createDataFrame(rows, "p double, k string").repartition(7), [F.desc("p"), F.asc("k")]).collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1].encode()))
    assert [(r["p"], r["k"]) for r in sorted(got, key=lambda r: r["rank"])] == want
    assert sorted(r["rank"] for r in got) == list(range(1, 3001))


@pytest.mark.parametrize("n", [0, 3, 57])
def test_backtest_equals_a_plain_version(spark, n):
    draw = random.Random(n)
    rows = [(f"{'Uu'[i % 2]}{i}", draw.choice([0.1, 0.4, 0.4, 0.8]), int(draw.random() < 0.3)) for i in range(n)]
    got = {r["tenth"]: r for r in oq.backtest(spark.createDataFrame(rows, "user_id string, churn_probability double, label int")).collect()}
    order, total = sorted(rows, key=lambda r: (-r[1], r[0].encode())), sum(r[2] for r in rows)
    want = {}
    for i, row in enumerate(order):
        want.setdefault(10 * i // n + 1, []).append(row)
    assert {t: (r["users"], r["churners"], r["total_churners"]) for t, r in got.items()} == {t: (len(u), sum(x[2] for x in u), total) for t, u in want.items()}
    for t, users in want.items():
        assert math.isclose(got[t]["mean_probability"], sum(r[1] for r in users) / len(users))
        assert (got[t]["lift"] is None) == (total == 0)
        assert total == 0 or math.isclose(got[t]["lift"], sum(r[2] for r in users) / len(users) / (total / n), abs_tol=1e-12)


def test_outcomes_count_marks_inside_the_window_only(spark):
    at = lambda day, month: dt.datetime(2026, month, day, tzinfo=UTC)
    outcomes = [("a", at(31, 5), 1), ("b", at(30, 5), 1), ("c", at(30, 6), 1), ("d", at(29, 6), 1), ("d", at(29, 6), 1), ("e", None, 1), ("A", at(5, 6), 0), (None, at(5, 6), 1)]
    log = spark.createDataFrame(outcomes, "user_id string, timestamp timestamp, churn_label int")
    users = spark.createDataFrame([(u, 7) for u in "abcdeA"], "user_id string, label int")
    assert {r["user_id"]: r["label"] for r in oq.with_outcomes(users, log).collect()} == {"a": 1, "b": 0, "c": 0, "d": 1, "e": 0, "A": 0}


def test_backtest_over_stored_tables(spark, sf001):
    rows = sorted(oq.score_backtest_job(spark, sf001).collect(), key=lambda r: r["tenth"])
    assert [r["tenth"] for r in rows] == list(range(1, 11))
    assert sum(r["churners"] for r in rows) == rows[0]["total_churners"]
    assert all(a["mean_probability"] >= b["mean_probability"] - 1e-12 for a, b in zip(rows, rows[1:]))
    assert rows[0]["auc"] > 0.5


def test_retraining_keeps_the_better_model(spark, scratch, sf001):
    first = oq.scheduled_retrain_job(spark, sf001, scratch + "/m").collect()
    registry = ModelRegistry(spark, scratch + "/m")
    promoted = registry.promoted()
    assert [r["model"] for r in first] == ["current", "challenger"] and sum(r["promoted"] for r in first) == 1
    assert first[1]["promoted"] == (first[1]["auc"] > first[0]["auc"]) == promoted.startswith("challenger")
    assert first[0]["test_users"] == first[1]["test_users"] > first[0]["positives"]
    # The next run compares with the model promoted before, which a model of the same users cannot beat.
    users = spark.createDataFrame([(f"u{i}", float(i % 7), 1.0, 0, 0) for i in range(200)], "user_id string, total_call_duration double, avg_data_usage double, total_complaints long, label int")
    second = oq.retrain(registry, users).collect()
    assert second[0]["auc"] is None and [r["promoted"] for r in second] == [True, False]
    assert registry.promoted() == promoted and registry.load(promoted).stages


def test_no_retraining_before_the_month_is_over(spark, scratch, monkeypatch, sf001):
    monkeypatch.setattr(oq, "OUTCOME_DAYS", 60)
    assert oq.scheduled_retrain_job(spark, sf001, scratch + "/n").count() == 0
    assert ModelRegistry(spark, scratch + "/n").promoted() is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_equals_its_sql(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    assert_same(oq.feature_drift(spark, tables_dir), duck_rows(tables_dir, oq.FEATURE_DRIFT_SQL))


def test_drift_laws(spark):
    frame = lambda values: spark.createDataFrame([(float(v),) for v in values], "x double")
    distance = lambda a, b: distribution_distances(frame(a), frame(b), ["x"]).first()["distance"]
    assert distance([1, 2, 3], [3, 1, 2, 1, 2, 3]) == 0
    assert distance([1, 2], [5, math.inf]) == 1
    assert distance([1, 1, 2, math.inf], [1, 2, 2, 2]) == 0.25
    assert distance([], [1]) is None


def test_minutes_at_risk(spark):
    at = lambda day: dt.datetime(2026, 5, day, 23, tzinfo=UTC)
    events = [("a", at(1), 10.0), ("a", at(1), 10.0), ("b", at(1), 1.0), ("b", at(2), 2.0), ("c", None, 5.0), ("a", at(2), math.inf)]
    clean = spark.createDataFrame(events, "user_id string, timestamp timestamp, call_duration_mins float")
    scores = spark.createDataFrame([("a", math.inf, 0.0), ("b", 3.0, 0.5), ("c", 5.0, 0.2)], "user_id string, total_call_duration double, churn_probability double")
    got = {r["event_date"]: tuple(r)[1:] for r in oq.minutes_at_risk(clean, scores, quantile=0.5).collect()}
    assert got == {dt.date(2026, 5, 1): (2, 21.0, 0.5, 20.0, 0.0), dt.date(2026, 5, 2): (2, math.inf, 1.0, math.inf, 0.0), None: (1, 5.0, 1.0, 5.0, 1.0)}


def test_all_minutes_at_risk_add_up(spark, sf001):
    scores = usage_queries.next_30_day_churn_scores(spark, sf001)
    rows = oq.minutes_at_risk(clean_log(spark.read.parquet(f"{sf001}/scoring_events.parquet")), scores).collect()
    want = scores.agg(F.sum(F.col("total_call_duration") * F.col("churn_probability"))).first()[0]
    assert math.isclose(sum(r["minutes_at_risk"] for r in rows), want, rel_tol=1e-9)
