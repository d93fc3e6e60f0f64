"""Churn marks held against what subscribers did afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.sources.schema import CHURN, KEY, TIME

#: The time that collectors report after their clock was reset.
CLOCK_RESET = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def checked_labels(log: DataFrame, later_logs: list[DataFrame], days: int = 30, parts: int = 16) -> DataFrame:
    """One row for each subscriber of ``log``: how many churn marks, how many of them wrong, and a label that follows.

    A mark is wrong if the subscriber has an event, in ``log`` or one of
    ``later_logs``, more than ``days`` days after it. ``checked_label`` is 1 if
    a mark is left that isn't wrong. Events without a key or a usable time
    count for nothing.

    The logs are read once for each subscriber's last event. Marks then meet
    those rows in ``parts`` parts for each subscriber, so that a very active one
    is spread over several tasks.
    """

    def events(rows: DataFrame, mark):
        usable = F.col(KEY).isNotNull() & (F.col(TIME) != F.lit(CLOCK_RESET))
        return rows.where(usable).select(KEY, TIME, mark.alias("mark"))

    own = events(log, F.coalesce((F.col(CHURN) == 1).cast("int"), F.lit(0)))
    everything = own
    for later in later_logs:
        everything = everything.unionByName(events(later, F.lit(None).cast("int")))
    # The sum stays null for subscribers that only later logs know.
    users = everything.groupBy(KEY).agg(F.sum("mark").alias("marks"), F.max(TIME).alias("last_event_at")).where("marks IS NOT NULL")
    ends = users.where("marks > 0").select(KEY, "last_event_at", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    marks = own.where("mark = 1").withColumn("part", F.pmod(F.xxhash64(TIME), F.lit(parts)).cast("int"))
    late = F.col("last_event_at") > F.col(TIME) + F.make_dt_interval(hours=F.lit(24 * days))
    wrong = marks.join(ends, [KEY, "part"]).where(late).groupBy(KEY).agg(F.count("*").alias("wrong_marks"))
    counted = users.join(wrong, KEY, "left").withColumn("wrong_marks", F.coalesce("wrong_marks", F.lit(0)).cast("bigint"))
    label = (F.col("marks") > F.col("wrong_marks")).cast("int")
    return counted.select(KEY, F.col("marks").cast("bigint").alias("marks"), "wrong_marks", "last_event_at", label.alias("checked_label"))
