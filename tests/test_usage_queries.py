"""Queries over the stored usage log against their equivalent SQL in DuckDB."""

import pytest

from churnflow.plans import usage_queries as uq
from tests.helpers import assert_same, duck_rows

CASES = [
    (uq.drop_null_keys, uq.DROP_NULL_KEYS_SQL),
    (uq.fill_measures, uq.FILL_MEASURES_SQL),
    (uq.clean_log, uq.CLEAN_LOG_SQL),
    (uq.user_features, uq.USER_FEATURES_SQL),
    (uq.user_rollup, uq.USER_ROLLUP_SQL),
    (uq.feature_vectors, uq.FEATURE_VECTORS_SQL),
    (uq.validate_usage_log, uq.VALIDATE_LOG_SQL),
    (uq.event_log_schema, uq.EVENT_LOG_SCHEMA_SQL),
    (uq.feature_schema, uq.FEATURE_SCHEMA_SQL),
    (uq.horizon_features, uq.HORIZON_FEATURES_SQL),
    (uq.hash_split, uq.HASH_SPLIT_SQL),
    (uq.label_balance, uq.LABEL_BALANCE_SQL),
    (uq.label_drift, uq.LABEL_DRIFT_SQL),
    (uq.roc_auc, uq.ROC_AUC_SQL),
    (uq.accuracy, uq.ACCURACY_SQL),
    (uq.high_value_users, uq.HIGH_VALUE_USERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_equivalent_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck_rows(sf001, sql))


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_equivalent_sql_on_odd_rows(spark, data_dir, query, sql):
    odd = f"{data_dir}/odd"
    assert_same(query(spark, odd), duck_rows(odd, sql))


def test_random_split_is_complete_and_near_80_20(spark, sf001):
    rows = uq.random_split(spark, sf001).collect()
    users = uq.user_features(spark, sf001).count()
    assert len(rows) == users == len({r.user_id for r in rows})
    test = sum(r.split == "test" for r in rows)
    assert abs(test - 0.2 * users) <= 4 * (0.16 * users) ** 0.5 + 1


def test_clean_preview_rows_come_from_clean_log(spark, sf001):
    preview = uq.clean_preview(spark, sf001).collect()
    assert len(preview) == 5
    clean = set(map(tuple, uq.clean_log(spark, sf001).collect()))
    assert all(tuple(r) in clean for r in preview)


def test_binned_auc_is_close_to_exact(spark, sf001):
    from churnflow.functions import metrics

    users = uq.user_features(spark, sf001)
    exact = metrics.roc_auc(users, "total_call_duration").first()
    binned = uq.roc_auc_binned(spark, sf001).first()
    assert (binned.positives, binned.negatives) == (exact.positives, exact.negatives)
    assert abs(binned.auc - exact.auc) <= 0.002


def test_approx_threshold_rank_is_within_bounds(spark, sf001):
    users = sorted(r.total_call_duration for r in uq.user_features(spark, sf001).collect())
    rows = uq.high_value_users_approx(spark, sf001).collect()
    threshold = rows[0].threshold
    n = len(users)
    ranks = [i + 1 for i, v in enumerate(users) if v == threshold]
    assert any(abs(r - 0.8 * n) <= 0.001 * n + 1 for r in ranks)
    assert len(rows) == sum(v >= threshold for v in users)


def test_csv_round_trip_keeps_every_row(spark, data_dir, scratch):
    odd = f"{data_dir}/odd"
    back = uq.csv_round_trip(spark, odd, f"{scratch}/csv")
    assert_same(back, duck_rows(odd, uq.CSV_ROUND_TRIP_SQL))
