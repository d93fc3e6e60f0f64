"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.plans.storage import materialize


def stored_rows(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to shared storage with a fixed ``__row_id``, so that a repeated task sees the same ids."""
    return materialize(rows.withColumn("__row_id", F.monotonically_increasing_id()), name)


def number_within(rows: DataFrame, group: str, number: str, parts: int = 256) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in a new column ``number``.

    ``rows`` comes from ``stored_rows``, and ``group`` is never null. Each group is dealt over ``parts``
    parts by ``__row_id``, so a group that holds most of the rows is numbered by
    many tasks; each part starts where the counts of the parts before it end.
    """
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64("__row_id"), F.lit(parts)).cast("int"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "__part")
        .agg(F.count("*").alias("__count"))
        .select(F.col(group).alias("__of"), F.col("__part").alias("__at"), F.coalesce(F.sum("__count").over(before), F.lit(0)).alias("__start"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "__part").orderBy("__row_id"))
    return (
        dealt.withColumn("__inside", inside)
        .join(starts, (F.col(group) == F.col("__of")) & (F.col("__part") == F.col("__at")))
        .withColumn(number, F.col("__start") + F.col("__inside") - 1)
        .drop("__part", "__inside", "__of", "__at", "__start", "__row_id")
    )
