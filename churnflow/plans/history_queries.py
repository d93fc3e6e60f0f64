"""Queries over the usage log's history: a curated log, weekly feature snapshots and retention.

Each takes (spark, tables_dir). Tables that a job writes go to a fresh folder
under the session's checkpoint directory unless a path is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnflow.operators import curation, retention, snapshots
from churnflow.plans.storage import work_dir
from churnflow.sources import tables

#: The Mondays on which features are kept.
SNAPSHOTS = [dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(weeks=i) for i in range(9)]


def curated_log_job(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """The curated usage log, written as ``curated`` beside ``quarantine``, the rows that belong to no subscriber."""
    root = output_root or work_dir(spark, "curated-log")
    return curation.curate(tables.usage_events(spark, tables_dir), f"{root}/curated", f"{root}/quarantine")[0]


def feature_snapshots_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Features as of nine Mondays with the churn label of the 30 days after each, in a table partitioned by date."""
    made = snapshots.feature_snapshots(tables.usage_events(spark, tables_dir), SNAPSHOTS)
    return snapshots.store_snapshots(made, path or work_dir(spark, "snapshots"))


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many subscribers of each starting week stay active in later weeks."""
    return retention.weekly_retention(tables.usage_events(spark, tables_dir))


# Equivalent SQL (DuckDB dialect) over the stored tables. The white space class spells out the Unicode property.

CURATED_LOG_SQL = r"""
WITH keyed AS (
  SELECT * REPLACE (regexp_extract(user_id, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200B}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[Uu][Ss][Ee][Rr]_([0-9]+)[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200B}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', 1) AS user_id)
  FROM usage_events)
SELECT 'USER_' || user_id AS user_id, "timestamp", call_duration_mins, data_usage_mb, complaint_flag, churn_label, min(received_at) AS received_at
FROM keyed WHERE user_id <> '' GROUP BY ALL
"""

FEATURE_SNAPSHOTS_SQL = """
WITH cutoffs AS (SELECT TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_days(CAST(7 * i AS INTEGER)) AS cutoff FROM range(9) AS t(i)),
latest AS (SELECT max("timestamp") AS latest FROM usage_events),
log AS (
  SELECT user_id, "timestamp" AS ts, churn_label, COALESCE(complaint_flag, 0) AS complaint_flag,
         CAST(CASE WHEN call_duration_mins IS NULL OR isnan(call_duration_mins) THEN 0 ELSE call_duration_mins END AS DOUBLE) AS calls,
         CAST(CASE WHEN data_usage_mb IS NULL OR isnan(data_usage_mb) THEN 0 ELSE data_usage_mb END AS DOUBLE) AS usage
  FROM usage_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
before AS (
  SELECT cutoff, user_id, sum(calls) AS calls, avg(usage) AS usage, CAST(sum(complaint_flag) AS BIGINT) AS complaints
  FROM log JOIN cutoffs ON ts < cutoff GROUP BY ALL),
churned AS (SELECT DISTINCT cutoff, user_id FROM log JOIN cutoffs ON ts >= cutoff AND ts < cutoff + INTERVAL 30 DAY WHERE churn_label = 1)
SELECT CAST(timezone('UTC', cutoff) AS DATE) AS snapshot_date, user_id,
       CASE WHEN isnan(calls) THEN 0 ELSE calls END AS total_call_duration, CASE WHEN isnan(usage) THEN 0 ELSE usage END AS avg_data_usage,
       complaints AS total_complaints,
       CASE WHEN cutoff + INTERVAL 30 DAY <= latest THEN CAST(churned.user_id IS NOT NULL AS INTEGER) END AS label
FROM before LEFT JOIN churned USING (cutoff, user_id), latest
"""

WEEKLY_RETENTION_SQL = """
WITH weeks AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week
  FROM usage_events WHERE user_id IS NOT NULL AND "timestamp" <> TIMESTAMPTZ '1970-01-01 00:00:00+00'),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY ALL),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY ALL)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_number, cohort_users, count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_users
"""
