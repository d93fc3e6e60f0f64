"""Subscriber features as they stood at several cutoffs, all from one pass over the log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.functions.columns import zero_if_missing_double
from churnflow.functions.dates import utc_date
from churnflow.operators.cleaning import fill_measures
from churnflow.plans.storage import materialize
from churnflow.sources.schema import CALLS, CHURN, COMPLAINT, KEY, LABEL, TIME, USAGE

SNAPSHOT = "snapshot_date"


def feature_snapshots(log: DataFrame, cutoffs: Sequence[dt.datetime], horizon_days: int = 30) -> DataFrame:
    """One row for each cutoff and each subscriber with an event before it.

    Features cover the events before the cutoff, as ``user_features`` makes
    them. ``label`` tells whether an event marked as churn follows within
    ``horizon_days``; it is null for all subscribers if that time ends after the
    log's latest event. ``cutoffs`` rise and have a time zone. Rows without a
    time count nowhere, those without a key only for the latest event.

    The log is read once, for each subscriber's sums between two cutoffs. Over
    these few rows run totals, which hold from one interval to the next in
    which the subscriber has events. The next churn mark after a cutoff is the
    earliest one of the later intervals.
    """
    filled = fill_measures(log.select(KEY, TIME, CALLS, USAGE, COMPLAINT, CHURN).where(F.col(TIME).isNotNull()))
    # The interval of an event: 0 before the first cutoff, n from the last on.
    interval = sum(((F.col(TIME) >= F.lit(c)).cast("int") for c in cutoffs), F.lit(0))
    measures = {"calls": F.col(CALLS).cast("double"), "usage": F.col(USAGE).cast("double"), "complaints": F.col(COMPLAINT).cast("bigint"), "rows": F.lit(1)}
    sums = [F.sum(value).alias(name) for name, value in measures.items()]
    churn = F.min(F.when(F.col(CHURN) == 1, F.col(TIME))).alias("churn")
    parts = materialize(filled.groupBy(KEY, interval.alias("interval")).agg(*sums, churn, F.max(TIME).alias("latest")), "intervals")

    latest = parts.agg(F.max("latest").alias("latest"))
    horizon = F.make_dt_interval(F.lit(horizon_days))
    complete = latest.select(*[(F.col("latest") >= F.lit(c) + horizon).alias(f"c{i}") for i, c in enumerate(cutoffs)]).first()
    dates = F.array(*[F.struct(F.lit(c).alias("cutoff"), F.lit(bool(known)).alias("known")) for c, known in zip(cutoffs, complete, strict=True)])

    user = Window.partitionBy(KEY).orderBy("interval")
    so_far, later = user.rowsBetween(Window.unboundedPreceding, 0), user.rowsBetween(1, Window.unboundedFollowing)
    until = F.coalesce(F.lead("interval").over(user), F.lit(len(cutoffs)))
    totals = parts.where(F.col(KEY).isNotNull()).select(
        KEY, "interval", until.alias("until"), *[F.sum(name).over(so_far).alias(name) for name in measures], F.min("churn").over(later).alias("churn")
    )
    each = totals.where("interval < until").select("*", F.inline(F.slice(dates, F.col("interval") + 1, F.col("until") - F.col("interval"))))
    churned = F.coalesce(F.col("churn") < F.col("cutoff") + horizon, F.lit(False)).cast("int")
    return each.select(
        utc_date(F.col("cutoff")).alias(SNAPSHOT),
        KEY,
        zero_if_missing_double("calls").alias("total_call_duration"),
        zero_if_missing_double(F.col("usage") / F.col("rows")).alias("avg_data_usage"),
        F.col("complaints").alias("total_complaints"),
        F.when(F.col("known"), churned).alias(LABEL),
    )


def store_snapshots(snapshots: DataFrame, path: str) -> DataFrame:
    """Write snapshots to a table partitioned by date. Those built again are replaced, the others stay."""
    writer = snapshots.hint("rebalance", SNAPSHOT).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(SNAPSHOT).parquet(path)
    return snapshots.sparkSession.read.parquet(path).select(*snapshots.columns)
