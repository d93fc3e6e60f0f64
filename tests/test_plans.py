"""Physical plans: one shuffle per roll-up, pushdown and pruning at the scan, no Python in the hot path,
and results that do not depend on row order or partitioning."""

import pytest
from pyspark.sql import functions as F

from churnflow.operators import cleaning, features
from churnflow.plans import model as churn_model
from churnflow.plans import usage_queries as uq
from churnflow.sources import tables
from tests.helpers import assert_same

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_has_one_shuffle_and_a_pruned_pushed_scan(spark, sf001):
    plan = _plan(uq.user_features(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    assert "received_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_horizon_window_reaches_the_scan(spark, sf001):
    plan = _plan(uq.horizon_features(spark, sf001))
    assert "LessThan(timestamp,2026-04-30" in plan
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "query",
    [uq.clean_log, uq.user_features, uq.feature_vectors, uq.validate_usage_log, uq.horizon_features, uq.hash_split, uq.accuracy],
)
def test_no_python_in_plans(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_rollup_ignores_row_order_and_partitioning(spark, sf001):
    log_rows = tables.usage_events(spark, sf001)
    shuffled = log_rows.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    a = features.user_features(cleaning.clean_log(log_rows))
    b = features.user_features(cleaning.clean_log(shuffled.coalesce(3)))
    assert_same(a, b.collect())


def _users(spark, n, planted):
    import random

    rnd = random.Random(11)
    rows = []
    for i in range(n):
        complaints = rnd.randint(0, 8)
        calls = rnd.uniform(0, 500)
        label = int(complaints >= 4) if planted else rnd.randint(0, 1)
        rows.append((f"u{i}", calls, rnd.uniform(0, 100), complaints, label))
    return spark.createDataFrame(rows, "user_id string, total_call_duration double, avg_data_usage double, total_complaints bigint, label int")


def test_forest_learns_a_planted_signal(spark):
    row = churn_model.train_evaluate(_users(spark, 2000, planted=True)).first()
    assert row.auc >= 0.95 and row.accuracy >= 0.9


def test_forest_finds_nothing_in_random_labels(spark):
    row = churn_model.train_evaluate(_users(spark, 2000, planted=False)).first()
    assert 0.35 <= row.auc <= 0.65
