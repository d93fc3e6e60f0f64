"""Queries that hold churn scores against what subscribers did next, and that act on the result.

Each takes (spark, tables_dir). ``outcome_events`` is the labelled log of the
month after the scored one.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.functions import metrics
from churnflow.functions.dates import utc_date
from churnflow.functions.drift import distribution_distances
from churnflow.functions.ordered import with_rank
from churnflow.operators import cleaning, features, ranking, splits
from churnflow.operators.label_audit import checked_labels
from churnflow.plans import model as churn_model
from churnflow.plans import usage_queries
from churnflow.plans.calibration import calibrate
from churnflow.plans.registry import ModelRegistry
from churnflow.plans.storage import materialize, work_dir
from churnflow.plans.tuning import TUNING_COLUMNS, tune_forest
from churnflow.sources import tables
from churnflow.sources.schema import CALLS, CHURN, FEATURE_COLUMNS, KEY, LABEL, TIME

log = logging.getLogger(__name__)

#: The 30 days after the scored month.
OUTCOME_START = dt.datetime(2026, 5, 31, tzinfo=dt.timezone.utc)
OUTCOME_DAYS = 30


def with_outcomes(users: DataFrame, outcomes: DataFrame, start: dt.datetime = OUTCOME_START, days: int = OUTCOME_DAYS) -> DataFrame:
    """``users`` with ``label``: 1 if an event marked as churn follows within ``days`` from ``start``, else 0.

    The log becomes one row for each churned subscriber before the join, so
    active subscribers don't skew it.
    """
    marked = (F.col(CHURN) == 1) & (F.col(TIME) >= F.lit(start)) & (F.col(TIME) < F.lit(start + dt.timedelta(days=days)))
    churned = outcomes.where(marked & F.col(KEY).isNotNull()).select(KEY).distinct().withColumn("_churned", F.lit(1))
    return users.drop(LABEL).join(churned, KEY, "left").withColumn(LABEL, F.coalesce("_churned", F.lit(0)).cast("int")).drop("_churned")


def backtest(scored: DataFrame) -> DataFrame:
    """How many churners each tenth of the ranking holds, from the likeliest to churn to the least likely.

    ``scored`` has ``user_id``, ``churn_probability`` and ``label``. Ties in the
    probability go by key in byte order. ``lift`` compares a tenth's share of
    churners with that of all users and is null without churners;
    ``total_churners`` and ``auc`` are the same on every row. Only tenths with
    users are listed.
    """
    stored = materialize(scored.select(KEY, "churn_probability", LABEL), "scored")
    whole = metrics.roc_auc(stored, "churn_probability", LABEL).first()
    users, churners = whole["positives"] + whole["negatives"], whole["positives"]
    ranked = with_rank(stored, [F.desc("churn_probability"), F.asc(KEY)])
    tenth = F.floor(10 * (F.col("rank") - 1) / F.lit(max(users, 1))).cast("int") + 1
    return ranked.groupBy(tenth.alias("tenth")).agg(
        F.count("*").alias("users"),
        F.sum(LABEL).cast("bigint").alias("churners"),
        F.avg("churn_probability").alias("mean_probability"),
        F.try_divide(F.avg(LABEL), F.lit(churners / max(users, 1))).alias("lift"),
        F.lit(churners).cast("bigint").alias("total_churners"),
        F.lit(whole["auc"]).cast("double").alias("auc"),
    )


def score_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next-30-day scores against the month that followed, by tenth of the ranking."""
    scores = usage_queries.next_30_day_churn_scores(spark, tables_dir)
    return backtest(with_outcomes(scores, tables.outcome_events(spark, tables_dir)))


def retrain(registry: ModelRegistry, users: DataFrame) -> DataFrame:
    """Fit a challenger to the promoted model, compare both on held-out subscribers, and promote the better.

    ``users`` has the features and the label of the latest month. The challenger
    learns from the 'train' subscribers; both models score the 'test' ones. It
    is promoted only if its AUC is higher. Both stay in the registry.
    """
    stored = materialize(users.select(KEY, *FEATURE_COLUMNS, LABEL), "users")
    test = stored.where(splits.in_test_set())
    current = registry.promoted()
    if current is None:
        raise ValueError("the registry has no promoted model to compare with")
    challenger = registry.save(churn_model.fit_artifact(features=stored.where(~splits.in_test_set())), "challenger")
    rows = []
    for name, version in (("current", current), ("challenger", challenger)):
        scored = churn_model.score_features(registry.load(version), test).select(KEY, "churn_probability")
        result = metrics.roc_auc(scored.join(test.select(KEY, LABEL), KEY), "churn_probability", LABEL).first()
        rows.append([name, result["positives"] + result["negatives"], result["positives"], result["auc"]])
    better = rows[1][3] is not None and rows[1][3] > rows[0][3]
    if better:
        registry.promote(challenger)
    log.info("Promoted model: %s", registry.promoted())
    return users.sparkSession.createDataFrame([(*rows[0], not better), (*rows[1], better)], RETRAIN_COLUMNS)


def score_calibration_job(spark: SparkSession, tables_dir: str, calibration_path: str | None = None) -> DataFrame:
    """The next-30-day scores with the chance of churn that the following month showed at each score."""
    scores = usage_queries.next_30_day_churn_scores(spark, tables_dir)
    scored = with_outcomes(scores, tables.outcome_events(spark, tables_dir)).select(KEY, "churn_probability", LABEL)
    return calibrate(materialize(scored, "scored"), calibration_path or work_dir(spark, "calibration"))


def churn_label_audit_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Each subscriber's churn label checked against all later events, written as a table."""
    later = [tables.scoring_events(spark, tables_dir), tables.outcome_events(spark, tables_dir)]
    path = path or work_dir(spark, "checked-labels")
    checked_labels(tables.usage_events(spark, tables_dir), later).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def forest_tuning_job(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Nine forests for next-30-day churn compared by cross-validation; no rows when the label window runs past the data."""
    if not usage_queries.horizon_window_fits(tables.usage_events(spark, tables_dir), usage_queries.HORIZON_CUTOFF, usage_queries.HORIZON_DAYS):
        return spark.createDataFrame([], TUNING_COLUMNS)
    return tune_forest(usage_queries.horizon_features(spark, tables_dir), model_path or work_dir(spark, "tuned-model"))


RETRAIN_COLUMNS = "model string, test_users bigint, positives bigint, auc double, promoted boolean"


def scheduled_retrain_job(spark: SparkSession, tables_dir: str, registry_root: str | None = None) -> DataFrame:
    """Retrain on the latest labelled month and keep the better model; no rows while that month isn't over.

    A registry without a promoted model starts with the next-30-day model of
    the month before.
    """
    registry = ModelRegistry(spark, registry_root or work_dir(spark, "models"))
    outcomes = tables.outcome_events(spark, tables_dir)
    if not usage_queries.horizon_window_fits(outcomes, OUTCOME_START, OUTCOME_DAYS):
        log.warning("The label window runs past the latest event; the saved model stays")
        return spark.createDataFrame([], RETRAIN_COLUMNS)
    if registry.promoted() is None:
        version = registry.new_version("next-30-days")
        usage_queries.fit_horizon_model(spark, tables_dir, registry.path(version))
        registry.promote(version)
    clean = cleaning.clean_log(churn_model.with_label_column(tables.scoring_events(spark, tables_dir)))
    return retrain(registry, with_outcomes(features.user_features(clean), outcomes))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far next month's subscriber features have moved from those that the next-30-day model learned from."""
    earlier = usage_queries.horizon_features(spark, tables_dir)
    clean = cleaning.clean_log(churn_model.with_label_column(tables.scoring_events(spark, tables_dir)))
    return distribution_distances(earlier, features.user_features(clean), FEATURE_COLUMNS)


def minutes_at_risk(clean: DataFrame, scores: DataFrame, quantile: float = 0.8) -> DataFrame:
    """Call minutes per UTC date, and those expected to be lost: minutes times the user's churn probability.

    ``high_value_minutes`` and ``high_value_minutes_at_risk`` are the same for
    users whose ``total_call_duration`` reaches the ``quantile`` of all scored
    users. Events without a time form a row with a null date.

    The log is added up to one row for each user and date before scores are
    joined, so a very active user costs a row a day, not one an event.
    """
    daily = clean.groupBy(KEY, utc_date(F.col(TIME)).alias("event_date")).agg(F.sum(F.col(CALLS).cast("double")).alias("minutes"))
    valued = materialize(scores.select(KEY, "total_call_duration", "churn_probability"), "scores")
    threshold = ranking.value_threshold(valued, "total_call_duration", quantile)
    chance, minutes = F.col("churn_probability"), F.col("minutes")
    # Infinite minutes at a probability of 0 add 0, not NaN.
    at_risk = F.when(chance == 0, 0.0).otherwise(minutes * chance)
    high = F.col("total_call_duration") >= F.lit(threshold).cast("double")
    return daily.join(valued, KEY).groupBy("event_date").agg(
        F.count("*").alias("users"),
        F.sum(minutes).alias("minutes"),
        F.sum(at_risk).alias("minutes_at_risk"),
        F.sum(F.when(high, minutes).otherwise(0.0)).alias("high_value_minutes"),
        F.sum(F.when(high, at_risk).otherwise(0.0)).alias("high_value_minutes_at_risk"),
    )


def revenue_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected loss of usage to churn per day of the scored month, for all and for high-value subscribers."""
    scores = usage_queries.next_30_day_churn_scores(spark, tables_dir)
    return minutes_at_risk(cleaning.clean_log(tables.scoring_events(spark, tables_dir)), scores)


# Equivalent SQL (DuckDB dialect) over the stored tables, where the result doesn't depend on a fitted model.

CHURN_LABEL_AUDIT_SQL = """
WITH own AS (SELECT user_id, "timestamp" AS happened, churn_label IS NOT DISTINCT FROM 1 AS mark FROM usage_events),
usable AS (SELECT * FROM own WHERE user_id IS NOT NULL AND happened <> TIMESTAMPTZ '1970-01-01 00:00:00+00'),
ends AS (
  SELECT user_id, max(happened) AS last_event_at
  FROM (SELECT user_id, happened FROM usable UNION ALL SELECT user_id, "timestamp" FROM scoring_events UNION ALL SELECT user_id, "timestamp" FROM outcome_events)
  GROUP BY user_id)
SELECT user_id, count_if(mark) AS marks, count_if(mark AND last_event_at > happened + INTERVAL 720 HOUR) AS wrong_marks, last_event_at,
       CAST(count_if(mark AND last_event_at <= happened + INTERVAL 720 HOUR) > 0 AS INTEGER) AS checked_label
FROM usable JOIN ends USING (user_id) GROUP BY user_id, last_event_at
"""

FEATURE_DRIFT_SQL = f"""
WITH earlier AS ({usage_queries.HORIZON_FEATURES_SQL}),
scored AS ({usage_queries.USER_FEATURES_SQL.replace("usage_events", "(SELECT *, NULL::INTEGER AS churn_label FROM scoring_events) AS log")}),
both_sides AS (
  SELECT 1 AS old, unnest(['total_call_duration', 'avg_data_usage', 'total_complaints']) AS feature,
         unnest([total_call_duration, avg_data_usage, CAST(total_complaints AS DOUBLE)]) AS x FROM earlier
  UNION ALL
  SELECT 0, unnest(['total_call_duration', 'avg_data_usage', 'total_complaints']),
         unnest([total_call_duration, avg_data_usage, CAST(total_complaints AS DOUBLE)]) FROM scored),
shares AS (
  SELECT feature, sum(old) OVER w / sum(old) OVER f - sum(1 - old) OVER w / sum(1 - old) OVER f AS apart
  FROM both_sides WINDOW w AS (PARTITION BY feature ORDER BY x), f AS (PARTITION BY feature))
SELECT feature, (SELECT count(*) FROM earlier) AS earlier_users, (SELECT count(*) FROM scored) AS scored_users, max(abs(apart)) AS distance
FROM shares GROUP BY feature
"""
