"""The synthetic log generator: distributions, reproducibility and exact null counts."""

import math

import pytest
from pyspark.sql import functions as F

from churnflow.operators import cleaning, features
from churnflow.operators.synthetic import generate_log, inject_nulls, synthetic_log
from churnflow.plans.csv_jobs import mock_log_generation_job
from tests.helpers import assert_same

N = 50_000


@pytest.fixture(scope="module")
def generated(spark):
    return generate_log(spark, rows=N, seed=42, keep_id=True).cache()


def _within(observed, expected, se, k=4):
    return abs(observed - expected) <= k * se


def test_shares_and_means(generated):
    s = generated.agg(
        F.avg("complaint_flag").alias("c"),
        F.avg("churn_label").alias("l"),
        F.avg("call_duration_mins").alias("m"),
        F.avg("data_usage_mb").alias("u"),
        F.min("call_duration_mins").alias("mmin"),
        F.max("call_duration_mins").alias("mmax"),
        F.count_if(F.col("user_id").isNull()).alias("nulls"),
        F.countDistinct("user_id").alias("users"),
        F.min(F.expr("cast(substring(user_id, 6) as int)")).alias("ulo"),
        F.max(F.expr("cast(substring(user_id, 6) as int)")).alias("uhi"),
    ).first()
    assert _within(s.c, 0.05, math.sqrt(0.05 * 0.95 / N))
    assert _within(s.l, 0.10, math.sqrt(0.10 * 0.90 / N))
    assert _within(s.m, 60.25, 119.5 / math.sqrt(12 * N))
    assert _within(s.u, 2505.0, 4990 / math.sqrt(12 * N))
    assert 0.5 <= s.mmin and s.mmax <= 120.0
    assert s.nulls == 0 and s.users == 4000 and (s.ulo, s.uhi) == (1000, 4999)


def test_times_are_whole_minutes_within_thirty_days(generated):
    s = generated.agg(
        F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"),
        F.count_if(F.second("timestamp") != 0).alias("odd"),
    ).first()
    assert s.odd == 0
    assert (s.hi - s.lo).total_seconds() <= 43_199 * 60


def test_same_rows_on_any_partitioning(spark):
    a = generate_log(spark, rows=5_000, seed=7, partitions=1)
    b = generate_log(spark, rows=5_000, seed=7, partitions=13)
    assert_same(a, b.collect())


def test_inject_nulls_blanks_exactly_five_percent(generated):
    injected = inject_nulls(generated, 0.05, seed=42).cache()
    s = injected.agg(
        F.count_if(F.col("call_duration_mins").isNull()).alias("c"),
        F.count_if(F.col("data_usage_mb").isNull()).alias("u"),
        F.count_if(F.col("call_duration_mins").isNull() & F.col("data_usage_mb").isNull()).alias("both"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in ("user_id", "timestamp", "complaint_flag", "churn_label")],
    ).first()
    assert s.c == s.u == 2_500
    assert s.user_id == s.timestamp == s.complaint_flag == s.churn_label == 0
    assert _within(s.both, 0.0025 * N, math.sqrt(0.0025 * 0.9975 * N))
    kept = injected.filter(F.col("call_duration_mins").isNotNull()).select("event_id", "call_duration_mins")
    original = generated.select("event_id", "call_duration_mins")
    assert kept.subtract(original).count() == 0


def test_generated_users_and_labels(spark):
    users = features.user_features(cleaning.clean_log(synthetic_log(spark))).cache()
    s = users.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("label").alias("share"),
        F.avg("total_complaints").alias("complaints"),
        F.stddev("total_complaints").alias("sd_c"),
        F.avg("total_call_duration").alias("calls"),
        F.stddev("total_call_duration").alias("sd_t"),
    ).first()
    assert 3_995 <= s.n <= 4_000
    assert abs(s.share - (1 - math.exp(-1.25))) <= 0.03
    assert _within(s.complaints, 0.625, s.sd_c / math.sqrt(s.n))
    assert _within(s.calls, 12.5 * 0.95 * 60.25, s.sd_t / math.sqrt(s.n))


def test_mock_log_job_writes_and_reads_back(spark, scratch):
    out = f"{scratch}/mock"
    first = mock_log_generation_job(spark, out).collect()
    again = mock_log_generation_job(spark, out)
    assert_same(again, synthetic_log(spark).collect())
    assert len(first) == N
    import glob

    first_lines = {open(p).readline().strip() for p in glob.glob(f"{out}/*.csv")}
    assert first_lines == {"user_id,timestamp,call_duration_mins,data_usage_mb,complaint_flag,churn_label"}
