"""A synthetic usage log, generated on the cluster.

Every value is drawn from a hash of (seed, column, row id), so the same
parameters give the same rows on any number of partitions, and rows are
generated where they are written rather than on the driver. The
distributions are those of the demo log the product ships with: users
``USER_1000`` to ``USER_4999``, times within 30 days before an end time in
whole minutes, call minutes uniform on [0.5, 120] and data usage on
[10, 5000] (2 decimals), 5% complaints and 10% churn labels, all independent.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.functions.columns import bernoulli
from churnflow.functions.ordered import kth_smallest_pair
from churnflow.sources.schema import CALLS, CHURN, COMPLAINT, EVENT_LOG_COLUMNS, KEY, TIME, USAGE

END_TIME = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
ROW_ID = "event_id"


def generate_log(
    spark: SparkSession,
    rows: int = 50_000,
    seed: int = 42,
    end_time: dt.datetime = END_TIME,
    first_user: int = 1000,
    last_user: int = 4999,
    window_minutes: int = 43_200,
    complaint_rate: float = 0.05,
    churn_rate: float = 0.10,
    partitions: int | None = None,
    keep_id: bool = False,
) -> DataFrame:
    """``rows`` events with the six event-log columns (plus ``event_id`` when ``keep_id``)."""
    ids = spark.range(0, rows, 1, partitions) if partitions else spark.range(rows)
    rid = F.col("id")

    def draw(column: int):
        return bernoulli(seed, F.lit(column), rid)

    span = last_user - first_user + 1
    user = F.lit(first_user) + F.floor(draw(1) * span).cast("bigint")
    minutes_back = F.floor(draw(2) * window_minutes).cast("bigint")
    end_seconds = int(end_time.timestamp())
    generated = ids.select(
        rid.alias(ROW_ID),
        F.concat(F.lit("USER_"), user.cast("string")).alias(KEY),
        F.timestamp_seconds(F.lit(end_seconds) - minutes_back * 60).alias(TIME),
        F.round(F.lit(0.5) + draw(3) * 119.5, 2).cast("float").alias(CALLS),
        F.round(F.lit(10.0) + draw(4) * 4990.0, 2).cast("float").alias(USAGE),
        F.when(draw(5) < complaint_rate, 1).otherwise(0).cast("int").alias(COMPLAINT),
        F.when(draw(6) < churn_rate, 1).otherwise(0).cast("int").alias(CHURN),
    )
    return generated if keep_id else generated.drop(ROW_ID)


def inject_nulls(
    log: DataFrame,
    rate: float = 0.05,
    columns: tuple[str, ...] = (CALLS, USAGE),
    seed: int = 42,
    id_col: str = ROW_ID,
) -> DataFrame:
    """Blank exactly floor(rate * n) values in each column, chosen independently per column.

    Each column ranks rows by its own seeded draw (ties broken by ``id_col``)
    and blanks the first k; the k-th pair is found by a bracketed selection,
    not a global sort. Nothing else changes.
    """
    n = log.count()
    k = math.floor(rate * n)
    out = log
    for i, column in enumerate(columns):
        key = f"_draw_{i}"
        drawn = out.withColumn(key, bernoulli(seed, F.lit(100 + i), F.col(id_col)))
        cut = kth_smallest_pair(drawn, key, id_col, k) if k > 0 else None
        if cut is None:
            blank = F.lit(False)
        else:
            v, t = cut
            blank = (F.col(key) < F.lit(v)) | ((F.col(key) == F.lit(v)) & (F.col(id_col) <= F.lit(t)))
        out = drawn.withColumn(column, F.when(blank, F.lit(None)).otherwise(F.col(column)).cast(log.schema[column].dataType)).drop(key)
    return out


def synthetic_log(spark: SparkSession, rows: int = 50_000, seed: int = 42, null_rate: float = 0.05, **params) -> DataFrame:
    """The generator's output with missing measures injected, on the six event-log columns."""
    generated = generate_log(spark, rows=rows, seed=seed, keep_id=True, **params)
    return inject_nulls(generated, null_rate, seed=seed).select(*EVENT_LOG_COLUMNS)
