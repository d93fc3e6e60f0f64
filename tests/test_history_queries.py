"""The curated log, feature snapshots and weekly retention: equal SQL, and small rows with odd ones."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnflow.operators import curation, retention, snapshots
from churnflow.operators.features import horizon_features
from churnflow.operators.cleaning import clean_log
from churnflow.plans import history_queries as hq
from churnflow.sources.schema import USAGE_LOG_SCHEMA
from tests.helpers import assert_same, duck_rows, normalized

UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (hq.curated_log_job, hq.CURATED_LOG_SQL),
        (hq.feature_snapshots_job, hq.FEATURE_SNAPSHOTS_SQL),
        (hq.weekly_retention, hq.WEEKLY_RETENTION_SQL),
    ],
)
def test_queries_equal_their_sql(spark, data_dir, folder, query, sql):
    tables_dir = os.path.join(data_dir, folder)
    assert_same(query(spark, tables_dir), duck_rows(tables_dir, sql))


def log_of(spark, rows):
    """Usage-log rows from (user, time, calls, usage, complaint, churn, received); days count from 2026-03-01."""
    day = lambda n: None if n is None else dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(days=n)
    return spark.createDataFrame([(u, day(t), c, d, f, l, day(r)) for u, t, c, d, f, l, r in rows], USAGE_LOG_SCHEMA)


def test_keys_are_repaired_or_rejected(spark):
    # Broken keys made up for the test.
    want = {
        "USER_7": "USER_7", "user_007": "USER_007", " \tUsEr_7​": "USER_7", "　USER_7 \n": "USER_7", "USER_": None, "USER_7x": None,
        "U SER_7": None, "": None, None: None, "USER_٧": None, "\x1fUSER_7": None, "xUSER_7": None, "USER_7 7": None, "uſer_7": None, "g" * 600: None,
    }
    keys = spark.createDataFrame([(k,) for k in want], "user_id string")
    assert {r[0]: r[1] for r in keys.select("user_id", curation.repaired_key()).collect()} == want


def test_curation_keeps_one_row_per_event(spark, scratch):
    nan = float("nan")
    event = ("USER_1", 3, 1.5, nan, None, 0)
    log = log_of(
        spark,
        [
            (*event, 5), (*event, 4), (" user_1", *event[1:], 6), (*event, 4),
            ("USER_1", 3, 1.5, nan, 0, 0, 4), ("USER_1", None, None, None, None, None, 4), ("user_1", None, None, None, None, None, 9),
            (None, 3, 1.0, 1.0, 0, 0, 4), (None, 3, 1.0, 1.0, 0, 0, 4), ("", 3, 1.0, 1.0, 0, 0, 4),
        ],
    )
    curated, rejected = curation.curate(log, f"{scratch}/a", f"{scratch}/b")
    assert normalized(curated.collect()) == normalized(
        log_of(spark, [(*event, 4), ("USER_1", 3, 1.5, nan, 0, 0, 4), ("USER_1", None, None, None, None, None, 4)]).collect()
    )
    assert normalized(rejected.collect()) == normalized(log.where("user_id is null or user_id = ''").collect())
    again, none = curation.curate(curated, f"{scratch}/c", f"{scratch}/d")
    assert normalized(again.collect()) == normalized(curated.collect()) and none.count() == 0
    twice, _ = curation.curate(log.union(log), f"{scratch}/e", f"{scratch}/f")
    assert normalized(twice.collect()) == normalized(curated.collect())


def test_snapshots_equal_one_cutoff_at_a_time(spark, sf001):
    log = spark.read.parquet(f"{sf001}/usage_events.parquet")
    cutoffs = [dt.datetime(2026, 3, 9, tzinfo=UTC), dt.datetime(2026, 3, 30, 12, tzinfo=UTC)]
    made = snapshots.feature_snapshots(log, cutoffs)
    for cutoff in cutoffs:
        own = made.where(F.col("snapshot_date") == F.lit(cutoff.date())).drop("snapshot_date")
        assert normalized(own.collect()) == normalized(horizon_features(clean_log(log), cutoff).collect())


def test_snapshots_ignore_what_comes_later(spark):
    cutoffs = [dt.datetime(2026, 3, d, tzinfo=UTC) for d in (2, 9)]
    early = [("a", 0, 1.0, 4.0, 1, 0, 0), ("a", 2, None, 2.0, None, None, 2), ("b", 1, 5.0, 0.0, 0, 0, 1), (None, 45, 1.0, 1.0, 0, 1, 45)]
    late = [("a", 30.999, 1.0, 1.0, 1, 1, 40), ("b", 31, 9.0, 9.0, 0, 1, 40), ("c", 38, 9.0, 9.0, 0, 1, 40), ("b", None, 9.0, 9.0, 5, 1, 40)]
    rows = {(str(r["snapshot_date"]), r["user_id"]): tuple(r)[2:] for r in snapshots.feature_snapshots(log_of(spark, early + late), cutoffs).collect()}
    assert rows == {
        ("2026-03-02", "a"): (1.0, 4.0, 1, 1), ("2026-03-09", "a"): (1.0, 3.0, 1, 1), ("2026-03-09", "b"): (5.0, 0.0, 0, 1),
    }
    unknown = snapshots.feature_snapshots(log_of(spark, early[:3]), cutoffs).collect()
    assert len(unknown) == 3 and all(r["label"] is None for r in unknown)


def test_a_snapshot_built_again_replaces_only_itself(spark, scratch):
    cutoffs = [dt.datetime(2026, 3, d, tzinfo=UTC) for d in (2, 9)]
    first = log_of(spark, [("a", 0, 1.0, 1.0, 0, 0, 0)])
    snapshots.store_snapshots(snapshots.feature_snapshots(first, cutoffs), scratch + "/s")
    more = log_of(spark, [("a", 0, 1.0, 1.0, 0, 0, 0), ("b", 0, 1.0, 1.0, 0, 0, 0)])
    stored = snapshots.store_snapshots(snapshots.feature_snapshots(more, cutoffs[1:]), scratch + "/s")
    assert sorted((str(r["snapshot_date"]), r["user_id"]) for r in stored.collect()) == [("2026-03-02", "a"), ("2026-03-09", "a"), ("2026-03-09", "b")]


def test_snapshots_read_the_log_once(spark, sf001):
    log = spark.read.parquet(f"{sf001}/usage_events.parquet")
    plan = snapshots.feature_snapshots(log, hq.SNAPSHOTS)._jdf.queryExecution().executedPlan().toString()
    assert "usage_events" not in plan and plan.count("FileScan") == 1


def test_retention_counts_users_once(spark):
    # 2026-03-02 is a Monday: day 1.
    rows = [("a", 0.5), ("a", 0.9), ("a", 1), ("a", 20), ("b", 1), ("b", 7.999), ("b", 8), ("c", None), (None, 3)]
    log = log_of(spark, [(u, t, 1.0, 1.0, 0, 0, 30) for u, t in rows])
    reset = log.limit(1).withColumn("timestamp", F.timestamp_seconds(F.lit(0)))
    got = sorted(tuple(r) for r in retention.weekly_retention(log.unionByName(reset).unionByName(log)).collect())
    sunday, monday = dt.date(2026, 2, 23), dt.date(2026, 3, 2)
    assert got == [(sunday, 0, 1, 1, 1.0), (sunday, 1, 1, 1, 1.0), (sunday, 3, 1, 1, 1.0), (monday, 0, 1, 1, 1.0), (monday, 1, 1, 1, 1.0)]
    assert retention.weekly_retention(log.limit(0)).count() == 0
