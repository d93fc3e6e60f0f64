"""Hand-computed edge cases and brute-force checks of the operators on small, odd inputs."""

import math
import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnflow.functions import metrics, ordered
from churnflow.operators import cleaning, features, quality, ranking
from churnflow.sources.schema import nullable_event_log_schema

LOG_SCHEMA = nullable_event_log_schema()
NAN = float("nan")


def log_df(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_cleaning_drops_null_keys_and_fills_measures(spark):
    rows = [("USER_1", None, 10.0, None, None, 0), (None, None, 5.0, 100.0, 0, 1)]
    out = cleaning.clean_log(log_df(spark, rows)).collect()
    assert len(out) == 1
    assert out[0].data_usage_mb == 0.0 and out[0].complaint_flag == 0
    assert out[0].call_duration_mins == 10.0 and out[0].churn_label == 0 and out[0].timestamp is None


def test_rollup_edge_cases(spark):
    rows = [
        ("A", None, 10.0, 100.0, 0, 0),
        ("A", None, None, None, 1, 1),
        ("A", None, 2.5, 50.0, None, 0),
        ("B", None, None, None, None, None),
        ("C", None, NAN, 8.0, 0, 0),
        ("C", None, 4.0, 8.0, 2, None),
        ("D", None, 1.0, 2.0, 1, 0),
        ("D", None, 1.0, 2.0, 1, 0),
        (None, None, 5.0, 100.0, 0, 1),
    ]
    got = {r.user_id: tuple(r)[1:] for r in features.user_features(cleaning.clean_log(log_df(spark, rows))).collect()}
    assert got == {
        "A": (12.5, 50.0, 1, 1),
        "B": (0.0, 0.0, 0, 0),
        "C": (4.0, 8.0, 2, 0),
        "D": (2.0, 2.0, 2, 0),
    }
    rollup = {r.user_id: r.label for r in features.user_rollup(cleaning.clean_log(log_df(spark, rows))).collect()}
    assert rollup["B"] is None and rollup["A"] == 1
    vectors = {r.user_id: r.features for r in features.feature_vectors(features.user_features(cleaning.clean_log(log_df(spark, rows)))).collect()}
    assert vectors["B"] == [0.0, 0.0, 0.0]


def test_keys_are_compared_exactly(spark):
    rows = [(k, None, 1.0, 1.0, 0, 0) for k in ["USER_1", "user_1", " USER_1", "USER_1 ", "USER_1​", "", "USER_1"]]
    got = {r.user_id: r.total_call_duration for r in features.user_features(cleaning.clean_log(log_df(spark, rows))).collect()}
    assert got == {"USER_1": 2.0, "user_1": 1.0, " USER_1": 1.0, "USER_1 ": 1.0, "USER_1​": 1.0, "": 1.0}


def test_infinite_usage_gives_infinite_mean(spark):
    rows = [("A", None, -1.0, float("inf"), 2, 0), ("A", None, 1.0, 1.0, -1, 0)]
    r = features.user_features(cleaning.clean_log(log_df(spark, rows))).first()
    assert r.avg_data_usage == float("inf") and r.total_call_duration == 0.0 and r.total_complaints == 1


def test_cleaning_is_idempotent(spark):
    rows = [("A", None, NAN, None, None, None), ("B", None, 1.5, -2.0, 3, 1)]
    once = cleaning.clean_log(log_df(spark, rows))
    assert sorted(map(tuple, cleaning.clean_log(once).collect())) == sorted(map(tuple, once.collect()))


def test_validation_counts(spark):
    rows = [("A", None, NAN, None, 2, None), ("A", None, 1.0, NAN, -1, 1), (None, None, 1.0, 1.0, 0, 3)]
    got = {(r.check, r.column_name): r.violations for r in quality.validate_log(log_df(spark, rows)).collect()}
    assert len(got) == 17
    assert got[("rows", "*")] == 3
    assert got[("null", "user_id")] == 1 and got[("null", "timestamp")] == 3
    assert got[("nan", "call_duration_mins")] == 1 and got[("nan", "data_usage_mb")] == 1
    assert got[("null", "data_usage_mb")] == 1
    assert got[("out_of_domain", "complaint_flag")] == 2 and got[("out_of_domain", "churn_label")] == 1
    assert all(v == 0 for (c, _), v in got.items() if c == "schema")


def test_validation_reports_wrong_types(spark):
    df = spark.createDataFrame([("A", 1.0)], "user_id string, call_duration_mins double")
    got = {(r.check, r.column_name): r.violations for r in quality.validate_log(df).collect()}
    assert got[("schema", "call_duration_mins")] == 1 and got[("schema", "timestamp")] == 1


def test_metrics_with_a_tie(spark):
    df = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.6, 1), (0.6, 0), (0.3, 1), (0.1, 0)], "score double, label int")
    auc = metrics.roc_auc(df).first()
    assert round(auc.auc, 6) == 0.611111 and (auc.positives, auc.negatives) == (3, 3)
    acc = metrics.accuracy(df, F.when(F.col("score") > 0.5, 1).otherwise(0)).first()
    assert acc.accuracy == 0.5 and (acc.correct, acc.users) == (3, 6)


def test_degenerate_metrics(spark):
    only_pos = spark.createDataFrame([(0.2, 1), (0.4, 1)], "score double, label int")
    assert metrics.roc_auc(only_pos).first().auc is None
    empty = spark.createDataFrame([], "score double, label int")
    r = metrics.roc_auc(empty).first()
    assert r.auc is None and (r.positives, r.negatives) == (0, 0)
    assert metrics.accuracy(empty, "score").first().accuracy is None


def _brute_auc(pairs):
    pos = [s for s, l in pairs if l == 1]
    neg = [s for s, l in pairs if l == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 1)), min_size=1, max_size=120))
def test_auc_matches_brute_force(spark, pairs):
    df = spark.createDataFrame([(float(s), l) for s, l in pairs], "score double, label int").repartition(3)
    got = metrics.roc_auc(df).first().auc
    want = _brute_auc(pairs)
    assert (got is None and want is None) or abs(got - want) < 1e-12


def _brute_quantile(values, q):
    v = sorted(values)
    p = q * (len(v) - 1)
    lo, hi = math.floor(p), math.ceil(p)
    return v[lo] + (p - lo) * (v[hi] - v[lo])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(-5, 30), min_size=1, max_size=200), st.sampled_from([0.0, 0.25, 0.8, 1.0]))
def test_exact_quantile_matches_brute_force(spark, values, q):
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(4)
    assert abs(ordered.exact_quantile(df, "x", q) - _brute_quantile(values, q)) < 1e-9


def test_exact_quantile_on_many_values_with_heavy_ties(spark):
    rnd = random.Random(5)
    values = [0.0] * 3000 + [rnd.random() for _ in range(7000)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(8)
    for q in (0.2, 0.3, 0.8):
        assert abs(ordered.exact_quantile(df, "x", q) - _brute_quantile(values, q)) < 1e-12


def test_sums_below_match_a_running_total(spark):
    rnd = random.Random(3)
    rows = [(float(i), rnd.randint(0, 9)) for i in rnd.sample(range(5000), 2000)]
    df = spark.createDataFrame(rows, "k double, w long")
    got = {r.k: r.w_below for r in ordered.add_sums_below(df, "k", ["w"], ranges=16).collect()}
    running = 0
    for k, w in sorted(rows):
        assert got[k] == running
        running += w


def test_kth_smallest_pair_breaks_ties_by_the_second_column(spark):
    rows = [(float(v), i) for i, v in enumerate([3, 1, 1, 2, 1, 5, 2])]
    df = spark.createDataFrame(rows, "v double, t long")
    ordered_pairs = sorted(rows)
    for k in range(1, len(rows) + 1):
        assert ordered.kth_smallest_pair(df, "v", "t", k) == ordered_pairs[k - 1]
    assert ordered.kth_smallest_pair(df, "v", "t", 0) is None


def test_high_value_users_keep_ties_at_the_threshold(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 0), ("b", 2.0, 1), ("c", 3.0, 0), ("d", 3.0, 1), ("e", 3.0, 0)],
        "user_id string, total_call_duration double, label int",
    )
    rows = ranking.high_value_users(df).collect()
    assert {r.user_id for r in rows} == {"c", "d", "e"} and {r.threshold for r in rows} == {3.0}


def test_at_risk_ranking_orders_by_probability_then_key(spark):
    df = spark.createDataFrame(
        [("b", 5.0, 0.9), ("a", 5.0, 0.9), ("c", 5.0, 0.1), ("d", 1.0, 0.99), ("é", 5.0, 0.9), ("Z", 5.0, 0.9)],
        "user_id string, total_call_duration double, churn_probability double",
    )
    rows = ranking.high_value_at_risk(df, k=3).collect()
    assert [(r.rank, r.user_id) for r in rows] == [(1, "Z"), (2, "a"), (3, "b")]
    everyone = ranking.high_value_at_risk(df, k=100).collect()
    assert [r.user_id for r in everyone] == ["Z", "a", "b", "é", "c"]


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    import datetime as dt

    from churnflow.sources.csv_sink import csv_round_trip
    from churnflow.sources.schema import USAGE_LOG_SCHEMA

    t = dt.datetime(2026, 3, 4, 10, 0, 0, 123456)
    # made-up keys: spaces, empty, zero-width space, quotes, commas, a line break, long text
    keys = [" a", "b ", "", "c​", 'd"e', "f,g", "h\ni", "x" * 600, None, "\\N", "NaN"]
    rows = [
        (k, t if i % 3 else None, [1.5, float("nan"), float("inf"), -2.25, None][i % 5], float("-inf") if i == 2 else 3.0, i - 1, None, t)
        for i, k in enumerate(keys)
    ]
    df = spark.createDataFrame(rows, USAGE_LOG_SCHEMA)
    back = csv_round_trip(df, f"{scratch}/rt").collect()

    def norm(rs):
        return sorted((tuple("nan" if isinstance(x, float) and x != x else x for x in r) for r in rs), key=repr)

    assert norm(back) == norm(df.collect())


def test_rollup_fills_like_features_except_the_label(spark):
    inf = float("inf")
    rows = [("A", None, inf, 1.0, 0, None), ("A", None, -inf, 1.0, 0, None), ("B", None, 1.0, 2.0, 1, 1)]
    clean = cleaning.clean_log(log_df(spark, rows))
    rollup = {r.user_id: tuple(r)[1:] for r in features.user_rollup(clean).collect()}
    users = {r.user_id: tuple(r)[1:] for r in features.user_features(clean).collect()}
    assert rollup["A"] == (0.0, 1.0, 0, None) and users["A"] == (0.0, 1.0, 0, 0)
    assert {k: v[:3] + (0 if v[3] is None else v[3],) for k, v in rollup.items()} == users


def test_binned_auc_is_close_to_exact_with_heavy_ties(spark):
    rnd = random.Random(21)
    rows = [(0.0 if rnd.random() < 0.3 else rnd.random(), int(rnd.random() < 0.4)) for _ in range(20000)]
    df = spark.createDataFrame(rows, "score double, label int").repartition(6)
    exact = metrics.roc_auc(df).first()
    binned = metrics.roc_auc_binned(df).first()
    assert (binned.positives, binned.negatives) == (exact.positives, exact.negatives)
    assert abs(binned.auc - exact.auc) <= 0.002
    assert metrics.roc_auc_binned(df.filter("label = 1")).first().auc is None
