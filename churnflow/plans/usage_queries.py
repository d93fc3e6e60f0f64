"""Queries over a folder of stored tables, each taking (spark, tables_dir).

They chain the operators on the labelled usage log and next month's log, and
are what a scheduler or notebook calls. Jobs that write data put it in a
fresh folder under the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.functions import metrics
from churnflow.functions.dates import utc_date
from churnflow.operators import cleaning, features, quality, ranking, splits
from churnflow.plans import incremental
from churnflow.plans import model as churn_model
from churnflow.plans.storage import materialize, work_dir
from churnflow.sources import csv_sink, schema, tables

HORIZON_CUTOFF = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
HORIZON_DAYS = 30


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage-log rows whose key is not null, every column unchanged."""
    return cleaning.drop_null_keys(tables.usage_events(spark, tables_dir))


def fill_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usage log with missing measures and complaint flags zero-filled; all rows kept."""
    return cleaning.fill_measures(tables.usage_events(spark, tables_dir))


def clean_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned usage log."""
    return cleaning.clean_log(tables.usage_events(spark, tables_dir))


def clean_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A quick look: ``n`` rows of the cleaned usage log, whichever come first."""
    return clean_log(spark, tables_dir).limit(n)


def csv_round_trip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the usage log as CSV with a header and read it back with the same schema."""
    log_rows = tables.usage_events(spark, tables_dir)
    return csv_sink.csv_round_trip(log_rows, path or work_dir(spark, "usage-csv"))


def user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature row per subscriber of the usage log."""
    return features.user_features(clean_log(spark, tables_dir))


def user_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-subscriber roll-up before the final fill: unknown labels stay null."""
    return features.user_rollup(clean_log(spark, tables_dir))


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User features plus the three-value feature array."""
    return features.feature_vectors(user_features(spark, tables_dir))


def validate_usage_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation counts over the usage log as stored."""
    return quality.validate_log(tables.usage_events(spark, tables_dir))


def event_log_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared event-log schema, after checking the stored log carries its columns."""
    stored = tables.usage_events(spark, tables_dir)
    missing = [c for c in schema.EVENT_LOG_COLUMNS if c not in stored.columns]
    if missing:
        raise ValueError(f"usage log lacks {missing}")
    return schema.schema_listing(spark, schema.EVENT_LOG_SCHEMA)


def feature_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ML-ready table's columns as the feature job prints them (``vector`` for the ML vector)."""
    ready = features.assemble_features(user_features(spark, tables_dir))
    rows = [
        (i + 1, f.name, "vector" if f.dataType.typeName() == "vector" else f.dataType.simpleString())
        for i, f in enumerate(ready.schema.fields)
    ]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def horizon_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-30-days features and labels with the default cutoff."""
    return features.horizon_features(clean_log(spark, tables_dir), HORIZON_CUTOFF, HORIZON_DAYS)


def hash_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded hash split of the usage log's subscribers."""
    return splits.hash_split(user_features(spark, tables_dir))


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded random 80/20 split of the usage log's subscribers."""
    return splits.random_split(user_features(spark, tables_dir))


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers per churn label and their share."""
    return metrics.label_balance(user_features(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of the complaint total against the churn label."""
    return metrics.roc_auc(user_features(spark, tables_dir), "total_complaints", "label")


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned AUC of the call total against the churn label."""
    return metrics.roc_auc_binned(materialize(user_features(spark, tables_dir)), "total_call_duration", "label")


def label_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and the shares marked as churn or complaint, per UTC date of the raw usage log.

    Shows when labels or collectors change. Events without a time form a row
    with a null date; a share is null when no event of the date has the value.
    """
    known = lambda c: F.count(c).cast("bigint")
    share = lambda c: F.try_divide(F.count_if(F.col(c) == 1), F.count(c)).cast("double")
    log_rows = tables.usage_events(spark, tables_dir)
    return log_rows.groupBy(utc_date(F.col(schema.TIME)).alias("event_date")).agg(
        F.count("*").cast("bigint").alias("events"),
        known(schema.CHURN).alias("known_labels"),
        share(schema.CHURN).alias("churn_share"),
        known(schema.COMPLAINT).alias("known_flags"),
        share(schema.COMPLAINT).alias("complaint_share"),
    )


LABEL_DRIFT_SQL = """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS event_date, count(*) AS events,
       count(churn_label) AS known_labels, count(*) FILTER (churn_label = 1) / nullif(count(churn_label), 0) AS churn_share,
       count(complaint_flag) AS known_flags, count(*) FILTER (complaint_flag = 1) / nullif(count(complaint_flag), 0) AS complaint_share
FROM usage_events GROUP BY ALL
"""


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the rule 'any complaint means churn'."""
    users = user_features(spark, tables_dir)
    rule = F.when(F.col("total_complaints") > 0.5, 1).otherwise(0)
    return metrics.accuracy(users, rule, "label")


def high_value_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers at or above the exact 0.8 quantile of call minutes."""
    return ranking.high_value_users(materialize(user_features(spark, tables_dir)))


def high_value_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers at or above a sketch 0.8 quantile of call minutes."""
    return ranking.high_value_users_approx(materialize(user_features(spark, tables_dir)))


def forest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest scores of the hash split's test subscribers."""
    return churn_model.forest_predictions(user_features(spark, tables_dir))


def forest_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out AUC, accuracy and majority rate of the forest."""
    predictions = materialize(forest_predictions(spark, tables_dir))
    return churn_model.evaluate(predictions).select("test_users", "positives", "auc", "accuracy", "majority_rate")


def model_artifact_job(spark: SparkSession, tables_dir: str, artifact_path: str | None = None) -> DataFrame:
    """Fit and save the artifact on the 'train' subscribers, reload it and score every subscriber."""
    path = artifact_path or f"{work_dir(spark, 'artifact')}/model"
    fit_and_save_artifact(spark, tables_dir, path)
    reloaded = churn_model.load_artifact(path)
    scored = churn_model.score_log(reloaded, tables.usage_events(spark, tables_dir))
    split = F.when(splits.in_test_set(), F.lit("test")).otherwise(F.lit("train"))
    return scored.select(
        schema.KEY, split.alias("split"), F.col("label").cast("int").alias("label"), "churn_probability", "prediction"
    )


def fit_and_save_artifact(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Fit roll-up, assembler and forest on the raw rows of 'train' subscribers and save them as one artifact."""
    log_rows = tables.usage_events(spark, tables_dir).select(*schema.EVENT_LOG_COLUMNS)
    train_rows = log_rows.filter(~splits.in_test_set())
    churn_model.save_artifact(churn_model.fit_artifact(train_rows), path)


def batch_inference_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Score next month's log with a freshly saved artifact and write the scores as Parquet."""
    base = work_dir(spark, "batch-inference")
    fit_and_save_artifact(spark, tables_dir, f"{base}/model")
    return score_and_write(spark, f"{base}/model", tables.scoring_events(spark, tables_dir), output_path or f"{base}/scores")


def score_and_write(spark: SparkSession, artifact_path: str, log_rows: DataFrame, output_path: str) -> DataFrame:
    """Load the artifact, score a log without labels, write one row per subscriber, read it back."""
    artifact = churn_model.load_artifact(artifact_path)
    scored = churn_model.score_log(artifact, log_rows.select(*[c for c in schema.EVENT_LOG_COLUMNS if c in log_rows.columns]))
    scored.drop("label").write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def horizon_window_fits(log_rows: DataFrame, cutoff: dt.datetime, horizon_days: int) -> bool:
    """True when the label window ``[cutoff, cutoff + horizon)`` ends no later than the log's latest event.

    The comparison runs in Spark on instants, so neither the session nor the
    local time zone matters.
    """
    end = F.lit(_utc(cutoff) + dt.timedelta(days=horizon_days))
    row = log_rows.agg(F.max(schema.TIME).alias("t")).select((F.col("t") >= end).alias("fits")).first()
    return bool(row["fits"])


def _utc(t: dt.datetime) -> dt.datetime:
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t


def horizon_training_job(
    spark: SparkSession,
    tables_dir: str,
    cutoff: dt.datetime = HORIZON_CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Train and evaluate next-horizon churn; no rows when the label window runs past the data."""
    log_rows = tables.usage_events(spark, tables_dir)
    clean = cleaning.clean_log(log_rows)
    out_schema = "train_users bigint, test_users bigint, positives bigint, auc double, accuracy double"
    if not horizon_window_fits(log_rows, cutoff, horizon_days):
        return spark.createDataFrame([], out_schema)
    result = churn_model.train_evaluate(features.horizon_features(clean, cutoff, horizon_days))
    return result.select("train_users", "test_users", "positives", "auc", "accuracy")


def fit_horizon_model(
    spark: SparkSession,
    tables_dir: str,
    path: str,
    cutoff: dt.datetime = HORIZON_CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> None:
    """Fit the horizon model on 'train' subscribers and save it with the roll-up as one artifact."""
    log_rows = tables.usage_events(spark, tables_dir)
    if not horizon_window_fits(log_rows, cutoff, horizon_days):
        raise ValueError("the label window runs past the latest event; refusing to train")
    horizon = features.horizon_features(cleaning.clean_log(log_rows), cutoff, horizon_days)
    churn_model.save_artifact(churn_model.fit_artifact(features=horizon.filter(~splits.in_test_set())), path)


def next_30_day_churn_scores(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    cutoff: dt.datetime = HORIZON_CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit the horizon model on 'train' subscribers, save it with the roll-up, score next month's log."""
    base = work_dir(spark, "next-30-days")
    fit_horizon_model(spark, tables_dir, f"{base}/model", cutoff, horizon_days)
    return score_and_write(spark, f"{base}/model", tables.scoring_events(spark, tables_dir), output_path or f"{base}/scores")


def incremental_feature_merge_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge the usage log's deliveries day by day into a stored feature table and return it."""
    root = store_root or work_dir(spark, "feature-store")
    return incremental.merge_deliveries(spark, tables.usage_events(spark, tables_dir), root)


def high_value_at_risk(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The top-k high-value subscribers by next-30-days churn probability."""
    scores = next_30_day_churn_scores(spark, tables_dir)
    return ranking.high_value_at_risk(scores, k)


# Equivalent SQL (DuckDB dialect) over the stored tables registered as views
# under their own names. Tests compare the queries above with these.

CLEAN_LOG_SQL = """
SELECT user_id, "timestamp",
       CAST(CASE WHEN call_duration_mins IS NULL OR isnan(call_duration_mins) THEN 0 ELSE call_duration_mins END AS FLOAT) AS call_duration_mins,
       CAST(CASE WHEN data_usage_mb IS NULL OR isnan(data_usage_mb) THEN 0 ELSE data_usage_mb END AS FLOAT) AS data_usage_mb,
       CAST(COALESCE(complaint_flag, 0) AS INTEGER) AS complaint_flag,
       churn_label, received_at
FROM usage_events
WHERE user_id IS NOT NULL
"""

DROP_NULL_KEYS_SQL = "SELECT * FROM usage_events WHERE user_id IS NOT NULL"

CSV_ROUND_TRIP_SQL = "SELECT * FROM usage_events"

FILL_MEASURES_SQL = """
SELECT user_id, "timestamp",
       CAST(CASE WHEN call_duration_mins IS NULL OR isnan(call_duration_mins) THEN 0 ELSE call_duration_mins END AS FLOAT) AS call_duration_mins,
       CAST(CASE WHEN data_usage_mb IS NULL OR isnan(data_usage_mb) THEN 0 ELSE data_usage_mb END AS FLOAT) AS data_usage_mb,
       CAST(COALESCE(complaint_flag, 0) AS INTEGER) AS complaint_flag,
       churn_label, received_at
FROM usage_events
"""

_SUMS_SQL = f"""
SELECT user_id,
       SUM(CAST(call_duration_mins AS DOUBLE)) AS total_call_duration,
       AVG(CAST(data_usage_mb AS DOUBLE)) AS avg_data_usage,
       CAST(SUM(complaint_flag) AS BIGINT) AS total_complaints,
       MAX(churn_label) AS label
FROM ({CLEAN_LOG_SQL}) AS clean
GROUP BY user_id
"""

USER_ROLLUP_SQL = f"""
SELECT user_id,
       CASE WHEN isnan(total_call_duration) THEN 0 ELSE COALESCE(total_call_duration, 0) END AS total_call_duration,
       CASE WHEN isnan(avg_data_usage) THEN 0 ELSE COALESCE(avg_data_usage, 0) END AS avg_data_usage,
       COALESCE(total_complaints, 0) AS total_complaints,
       label
FROM ({_SUMS_SQL}) AS sums
"""

USER_FEATURES_SQL = f"""
SELECT user_id, total_call_duration, avg_data_usage, total_complaints, CAST(COALESCE(label, 0) AS INTEGER) AS label
FROM ({USER_ROLLUP_SQL}) AS rollup
"""

FEATURE_VECTORS_SQL = f"""
SELECT *, [total_call_duration, avg_data_usage, CAST(total_complaints AS DOUBLE)] AS features
FROM ({USER_FEATURES_SQL}) AS users
"""

VALIDATE_LOG_SQL = """
WITH c AS (
  SELECT COUNT(*) AS n,
         COUNT(*) FILTER (WHERE user_id IS NULL) AS n_user_id,
         COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS n_timestamp,
         COUNT(*) FILTER (WHERE call_duration_mins IS NULL) AS n_calls,
         COUNT(*) FILTER (WHERE data_usage_mb IS NULL) AS n_usage,
         COUNT(*) FILTER (WHERE complaint_flag IS NULL) AS n_complaint,
         COUNT(*) FILTER (WHERE churn_label IS NULL) AS n_churn,
         COUNT(*) FILTER (WHERE isnan(call_duration_mins)) AS nan_calls,
         COUNT(*) FILTER (WHERE isnan(data_usage_mb)) AS nan_usage,
         COUNT(*) FILTER (WHERE complaint_flag NOT IN (0, 1)) AS bad_complaint,
         COUNT(*) FILTER (WHERE churn_label NOT IN (0, 1)) AS bad_churn
  FROM usage_events)
SELECT "check", column_name, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'rows' AS "check", '*' AS column_name, n AS violations FROM c
  UNION ALL SELECT 'schema', 'user_id', 0 FROM c
  UNION ALL SELECT 'schema', 'timestamp', 0 FROM c
  UNION ALL SELECT 'schema', 'call_duration_mins', 0 FROM c
  UNION ALL SELECT 'schema', 'data_usage_mb', 0 FROM c
  UNION ALL SELECT 'schema', 'complaint_flag', 0 FROM c
  UNION ALL SELECT 'schema', 'churn_label', 0 FROM c
  UNION ALL SELECT 'null', 'user_id', n_user_id FROM c
  UNION ALL SELECT 'null', 'timestamp', n_timestamp FROM c
  UNION ALL SELECT 'null', 'call_duration_mins', n_calls FROM c
  UNION ALL SELECT 'null', 'data_usage_mb', n_usage FROM c
  UNION ALL SELECT 'null', 'complaint_flag', n_complaint FROM c
  UNION ALL SELECT 'null', 'churn_label', n_churn FROM c
  UNION ALL SELECT 'nan', 'call_duration_mins', nan_calls FROM c
  UNION ALL SELECT 'nan', 'data_usage_mb', nan_usage FROM c
  UNION ALL SELECT 'out_of_domain', 'complaint_flag', bad_complaint FROM c
  UNION ALL SELECT 'out_of_domain', 'churn_label', bad_churn FROM c)
"""

EVENT_LOG_SCHEMA_SQL = """
SELECT * FROM (VALUES
  (1, 'user_id', 'string', false),
  (2, 'timestamp', 'timestamp', true),
  (3, 'call_duration_mins', 'float', true),
  (4, 'data_usage_mb', 'float', true),
  (5, 'complaint_flag', 'int', true),
  (6, 'churn_label', 'int', true)) AS t(position, column_name, data_type, nullable)
"""

FEATURE_SCHEMA_SQL = """
SELECT * FROM (VALUES
  (1, 'user_id', 'string'),
  (2, 'total_call_duration', 'double'),
  (3, 'avg_data_usage', 'double'),
  (4, 'total_complaints', 'bigint'),
  (5, 'label', 'int'),
  (6, 'features', 'vector')) AS t(position, column_name, data_type)
"""

HORIZON_FEATURES_SQL = f"""
SELECT user_id,
       CASE WHEN isnan(s) THEN 0 ELSE COALESCE(s, 0) END AS total_call_duration,
       CASE WHEN isnan(a) THEN 0 ELSE COALESCE(a, 0) END AS avg_data_usage,
       COALESCE(c, 0) AS total_complaints,
       CAST(COALESCE(l, 0) AS INTEGER) AS label
FROM (
  SELECT user_id,
         SUM(CAST(call_duration_mins AS DOUBLE)) FILTER (WHERE "timestamp" < TIMESTAMPTZ '2026-03-31 00:00:00+00') AS s,
         AVG(CAST(data_usage_mb AS DOUBLE)) FILTER (WHERE "timestamp" < TIMESTAMPTZ '2026-03-31 00:00:00+00') AS a,
         CAST(SUM(complaint_flag) FILTER (WHERE "timestamp" < TIMESTAMPTZ '2026-03-31 00:00:00+00') AS BIGINT) AS c,
         COUNT(*) FILTER (WHERE "timestamp" < TIMESTAMPTZ '2026-03-31 00:00:00+00') AS before_rows,
         MAX(1) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-31 00:00:00+00'
                          AND "timestamp" < TIMESTAMPTZ '2026-04-30 00:00:00+00' AND churn_label = 1) AS l
  FROM ({CLEAN_LOG_SQL}) AS clean
  GROUP BY user_id) AS agg
WHERE before_rows > 0
"""

HASH_SPLIT_SQL = f"""
SELECT user_id,
       CASE WHEN CAST('0x' || substr(md5('42:' || user_id), 1, 8) AS BIGINT) % 100 >= 80 THEN 'test' ELSE 'train' END AS split,
       label
FROM ({USER_FEATURES_SQL}) AS users
"""

LABEL_BALANCE_SQL = f"""
SELECT label, COUNT(*) AS users, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM ({USER_FEATURES_SQL}) AS users
GROUP BY label
"""

ROC_AUC_SQL = f"""
WITH users AS ({USER_FEATURES_SQL}),
s AS (SELECT CAST(total_complaints AS DOUBLE) AS score,
             COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg
      FROM users GROUP BY 1),
r AS (SELECT pos, neg, COALESCE(SUM(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
            THEN SUM(pos * (below + 0.5 * neg)) / (CAST(SUM(pos) AS DOUBLE) * SUM(neg)) END AS auc,
       CAST(COALESCE(SUM(pos), 0) AS BIGINT) AS positives,
       CAST(COALESCE(SUM(neg), 0) AS BIGINT) AS negatives
FROM r
"""

ACCURACY_SQL = f"""
SELECT CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE (CASE WHEN total_complaints > 0.5 THEN 1 ELSE 0 END) = label) / COUNT(*) END AS accuracy,
       CAST(COUNT(*) FILTER (WHERE (CASE WHEN total_complaints > 0.5 THEN 1 ELSE 0 END) = label) AS BIGINT) AS correct,
       CAST(COUNT(*) AS BIGINT) AS users
FROM ({USER_FEATURES_SQL}) AS users
"""

HIGH_VALUE_USERS_SQL = f"""
WITH users AS ({USER_FEATURES_SQL}),
t AS (SELECT quantile_cont(total_call_duration, 0.8) AS threshold FROM users)
SELECT user_id, total_call_duration, label, threshold
FROM users, t
WHERE total_call_duration >= threshold
"""
