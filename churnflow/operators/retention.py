"""Retention: how many subscribers of each starting week are still active in later weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.functions.dates import utc_date
from churnflow.sources.schema import KEY, TIME

#: 1970-01-05 was a Monday; weeks are numbered from it.
FIRST_MONDAY = 4


def weekly_retention(log: DataFrame) -> DataFrame:
    """For each week in which subscribers were first seen, the share of them active in that and each later week.

    Weeks begin on Monday, 00:00 UTC. Rows without key or time don't count, nor
    do times of exactly 1970-01-01 00:00:00, to which clocks reset. One row for
    each cohort and week with at least one active subscriber.

    Events become one set of distinct weeks for each subscriber before
    anything else, in partial aggregates, so a subscriber with a tenth of all
    events sends a few numbers from each task.
    """
    seen = log.where(F.col(KEY).isNotNull() & (F.unix_micros(TIME) != 0))
    week = F.floor((F.unix_date(utc_date(F.col(TIME))) - FIRST_MONDAY) / 7).cast("int")
    users = seen.select(KEY, week.alias("week")).groupBy(KEY).agg(F.collect_set("week").alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
    counts = active.groupBy("cohort", "week").agg(F.count("*").alias("active_users"))
    # Few rows from here on: one for each pair of weeks.
    by_cohort = counts.groupBy("cohort").agg(
        F.max(F.when(F.col("week") == F.col("cohort"), F.col("active_users"))).alias("cohort_users"),
        F.collect_list(F.struct((F.col("week") - F.col("cohort")).alias("week_number"), "active_users")).alias("weeks"),
    )
    return by_cohort.select("cohort", "cohort_users", F.inline("weeks")).select(
        F.date_from_unix_date(F.col("cohort") * 7 + FIRST_MONDAY).alias("cohort_week"),
        "week_number",
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )
