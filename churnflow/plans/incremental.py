"""Scheduled re-runs that merge new deliveries into a stored per-subscriber table.

A delivery is what was received on one UTC day. The store holds, under one
folder on shared storage:

* ``deliveries``: a roll-up for each delivery, partitioned by day. Per
  subscriber it has the row count, the sums of call minutes, usage and
  complaints, and the largest known churn label. These add up over deliveries.
* ``users/<version>``: the same numbers over all merged deliveries, one row for
  each subscriber. Each merge writes a new version.
* ``merged``: a row for each merge, with the day, how many rows it had, and the
  version that it led to. The latest row names the current table.

A merge counts once its row is written. One that stops midway changes nothing
that readers see, and the next run does it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.functions.columns import zero_if_missing_double
from churnflow.functions.dates import utc_date
from churnflow.operators import cleaning
from churnflow.sources.schema import CALLS, CHURN, COMPLAINT, KEY, RECEIVED, USAGE

STATE_SCHEMA = "user_id string, rows bigint, sum_calls double, sum_usage double, sum_complaints bigint, max_label int"
ROLLUP_SCHEMA = f"{STATE_SCHEMA}, delivery_day string"
MERGED_SCHEMA = "number bigint, delivery_day string, received bigint, version string"


def delivery_state_aggregates() -> list:
    """Aggregates of the additive state."""
    return [
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.col(CALLS).cast("double")).alias("sum_calls"),
        F.sum(F.col(USAGE).cast("double")).alias("sum_usage"),
        F.sum(F.col(COMPLAINT).cast("bigint")).alias("sum_complaints"),
        F.max(CHURN).alias("max_label"),
    ]


def added_up(states: DataFrame) -> DataFrame:
    """One state for each subscriber from several."""
    sums = [F.sum(c).alias(c) for c in ("rows", "sum_calls", "sum_usage", "sum_complaints")]
    return states.groupBy(KEY).agg(*sums, F.max("max_label").alias("max_label"))


def state_features(state: DataFrame) -> DataFrame:
    """The user_features columns from the stored state."""
    return state.select(
        KEY,
        zero_if_missing_double("sum_calls").alias("total_call_duration"),
        zero_if_missing_double(F.col("sum_usage") / F.col("rows")).alias("avg_data_usage"),
        F.coalesce("sum_complaints", F.lit(0).cast("bigint")).alias("total_complaints"),
        F.coalesce("max_label", F.lit(0)).cast("int").alias("label"),
    )


class FeatureStore:
    """The stored tables under ``root``. One run at a time may merge."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        # Appending no rows makes the table on first use.
        spark.createDataFrame([], MERGED_SCHEMA).write.mode("append").parquet(f"{self.root}/merged")
        merges = spark.read.schema(MERGED_SCHEMA).parquet(f"{self.root}/merged").orderBy("number").collect()
        self.number = len(merges)
        self.received = {m["delivery_day"]: m["received"] for m in merges}
        self.version = merges[-1]["version"] if merges else None

    def users(self) -> DataFrame:
        """The current state of every subscriber."""
        if self.version is None:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(f"{self.root}/users/{self.version}")

    def rollups(self) -> DataFrame:
        return self.spark.read.schema(ROLLUP_SCHEMA).parquet(f"{self.root}/deliveries")

    def roll_up(self, dated: DataFrame) -> None:
        """Store the roll-ups of all deliveries in ``dated``, in place of earlier ones of the same days."""
        rolled = cleaning.clean_log(dated).groupBy("delivery_day", KEY).agg(*delivery_state_aggregates())
        writer = rolled.hint("rebalance", "delivery_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("delivery_day").parquet(f"{self.root}/deliveries")

    def upsert(self, day: str, received: int) -> None:
        """Merge one delivery into the table: new subscribers are inserted, known ones updated.

        A day that was merged before has grown since. Its old numbers can't be
        taken out again (a sum may be infinite), so the table is then added up
        anew from the roll-ups of the merged days.
        """
        if day in self.received:
            state = self.rollups().where(F.col("delivery_day").isin(list(self.received))).drop("delivery_day")
        else:
            state = self.users().unionByName(self.rollups().where(F.col("delivery_day") == day).drop("delivery_day"))
        version = f"{self.number + 1:06d}-{uuid.uuid4().hex[:8]}"
        added_up(state).write.parquet(f"{self.root}/users/{version}")
        merge = self.spark.createDataFrame([(self.number + 1, day, received, version)], MERGED_SCHEMA)
        merge.coalesce(1).write.mode("append").parquet(f"{self.root}/merged")
        self.number, self.version = self.number + 1, version
        self.received[day] = received


def stored_features(spark: SparkSession, store_root: str) -> DataFrame:
    """The stored table on the columns of user_features."""
    return state_features(FeatureStore(spark, store_root).users())


def merge_deliveries(spark: SparkSession, log_rows: DataFrame, store_root: str) -> DataFrame:
    """Merge the deliveries of ``log_rows`` that are new or have grown, day by day, and return the stored features.

    ``log_rows`` holds whole days so far. So a run before a day is over, a
    repeated run and days in any order all lead to the same table. One pass over
    the received times finds the days to merge; one pass over their rows makes
    the roll-ups, and each day is then merged from its own.
    """
    store = FeatureStore(spark, store_root)
    dated = log_rows.withColumn("delivery_day", utc_date(F.col(RECEIVED)).cast("string"))
    now = dated.where("delivery_day is not null").groupBy("delivery_day").agg(F.count("*").alias("received")).orderBy("delivery_day").collect()
    pending = [r for r in now if r["received"] > store.received.get(r["delivery_day"], 0)]
    if pending:
        store.roll_up(dated.where(F.col("delivery_day").isin([r["delivery_day"] for r in pending])))
    for r in pending:
        store.upsert(r["delivery_day"], r["received"])
    return state_features(store.users())
