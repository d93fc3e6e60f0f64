"""Next-30-day churn learned from recent activity as well as totals, since subscribers go quiet before they leave."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.operators.splits import in_test_set
from churnflow.plans import model as churn_model
from churnflow.plans import usage_queries
from churnflow.plans.storage import materialize, work_dir
from churnflow.sources import tables
from churnflow.sources.schema import FEATURE_COLUMNS, KEY, LABEL

TREND_COLUMNS = ("days_silent", "recent_call_duration", "recent_complaints")

# One row for each subscriber with an event before the cutoff. Only the label looks beyond it.
TREND_SQL = """
SELECT user_id,
       SUM(calls) FILTER (WHERE timestamp < {cutoff}) AS total_call_duration,
       AVG(usage) FILTER (WHERE timestamp < {cutoff}) AS avg_data_usage,
       SUM(complaints) FILTER (WHERE timestamp < {cutoff}) AS total_complaints,
       (UNIX_MICROS({cutoff}) - UNIX_MICROS(MAX(timestamp) FILTER (WHERE timestamp < {cutoff}))) / 8.64E10D AS days_silent,
       COALESCE(SUM(calls) FILTER (WHERE timestamp >= {recent} AND timestamp < {cutoff}), 0D) AS recent_call_duration,
       COALESCE(SUM(complaints) FILTER (WHERE timestamp >= {recent} AND timestamp < {cutoff}), 0L) AS recent_complaints,
       CAST(COALESCE(MAX(1) FILTER (WHERE timestamp >= {cutoff} AND churn_label = 1), 0) AS INT) AS label
FROM (SELECT user_id, timestamp, churn_label,
             CAST(COALESCE(NANVL(call_duration_mins, CAST(NULL AS FLOAT)), 0) AS DOUBLE) AS calls,
             CAST(COALESCE(NANVL(data_usage_mb, CAST(NULL AS FLOAT)), 0) AS DOUBLE) AS usage,
             CAST(COALESCE(complaint_flag, 0) AS BIGINT) AS complaints
      FROM __THIS__ WHERE user_id IS NOT NULL AND timestamp < {end})
GROUP BY user_id
HAVING COUNT(*) FILTER (WHERE timestamp < {cutoff}) > 0
"""


def trend_stage(cutoff: dt.datetime, horizon_days: int = 30, recent_days: int = 7) -> SQLTransformer:
    """Raw log rows to features as of ``cutoff``: totals, days since the last event, and the latest days' calls and complaints.

    ``label`` is 1 if an event marked as churn follows within ``horizon_days``.
    A cutoff without a time zone is taken as UTC.
    """
    cutoff = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=dt.timezone.utc)
    times = {"cutoff": cutoff, "end": cutoff + dt.timedelta(days=horizon_days), "recent": cutoff - dt.timedelta(days=recent_days)}
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = {name: f"TIMESTAMP_MICROS({(t - epoch) // dt.timedelta(microseconds=1)})" for name, t in times.items()}
    return SQLTransformer(statement=TREND_SQL.format(**micros))


def input_stages() -> list:
    """The six features as the forest's vector; it accepts finite numbers only, so they are clipped."""
    names = [*FEATURE_COLUMNS, *TREND_COLUMNS]
    clipped = ", ".join(f"LEAST(GREATEST(NANVL(CAST({c} AS DOUBLE), 0D), -1.0E300D), 1.0E300D) AS input_{c}" for c in names)
    return [SQLTransformer(statement=f"SELECT *, {clipped} FROM __THIS__"), VectorAssembler(inputCols=[f"input_{c}" for c in names], outputCol="features")]


def fit_trend_model(users: DataFrame, cutoff: dt.datetime) -> PipelineModel:
    """An artifact that takes raw log rows: features as of ``cutoff`` and the forest fitted on ``users``."""
    first, assemble = input_stages()
    forest = churn_model.fit_forest(assemble.transform(first.transform(users)))
    return PipelineModel(stages=[trend_stage(cutoff), first, assemble, forest])


def as_of(artifact: PipelineModel, cutoff: dt.datetime) -> PipelineModel:
    """The saved model for another date: the same forest over features as of ``cutoff``."""
    return PipelineModel(stages=[trend_stage(cutoff), *artifact.stages[1:]])


def trend_scores(log_rows: DataFrame, cutoff: dt.datetime, model_path: str) -> DataFrame:
    """Fit on 'train' subscribers, save the model, and score everyone with it and with a forest that knows totals only."""
    users = materialize(trend_stage(cutoff).transform(log_rows), "trend-users")
    train = users.where(~in_test_set())
    churn_model.save_artifact(fit_trend_model(train, cutoff), model_path)
    totals = churn_model.fit_artifact(features=train.select(KEY, *FEATURE_COLUMNS, LABEL))
    scored = churn_model.with_churn_chance(totals.stages[1:], users, "totals_probability")
    scored = churn_model.with_churn_chance(churn_model.load_artifact(model_path).stages[1:], scored, "churn_probability")
    split = F.when(in_test_set(), "test").otherwise("train").alias("split")
    return scored.select(KEY, split, LABEL, *TREND_COLUMNS, "totals_probability", "churn_probability")


def trend_training_job(spark: SparkSession, tables_dir: str, model_path: str | None = None, cutoff: dt.datetime = usage_queries.HORIZON_CUTOFF) -> DataFrame:
    """``trend_scores`` over the usage log; no rows when the label window runs past the data."""
    log_rows = tables.usage_events(spark, tables_dir)
    if not usage_queries.horizon_window_fits(log_rows, cutoff, usage_queries.HORIZON_DAYS):
        return spark.createDataFrame([], TREND_SCORES)
    return trend_scores(log_rows, cutoff, model_path or f"{work_dir(spark, 'trend')}/model")


TREND_SCORES = (
    "user_id string, split string, label int, days_silent double, recent_call_duration double, recent_complaints bigint, "
    "totals_probability double, churn_probability double"
)
