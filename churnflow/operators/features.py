"""Per-subscriber features: the roll-up, the vector and the next-horizon variant.

Every feature comes out of one ``groupBy(user_id).agg(...)``, which Spark runs
as a partial aggregate before the shuffle and a final one after it, so a hot
key (a probe line holding a tenth of all rows) sends one partial row per map
task, not its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.functions.columns import zero_if_missing_double
from churnflow.sources.schema import CALLS, CHURN, COMPLAINT, FEATURE_COLUMNS, KEY, LABEL, TIME, USAGE


def _rollup_aggregates(keep: Column | None = None) -> list[Column]:
    """Sum of call minutes (FLOAT widened to DOUBLE), mean usage, complaint total."""

    def only(c: Column) -> Column:
        return c if keep is None else F.when(keep, c)

    return [
        F.sum(only(F.col(CALLS).cast("double"))).alias("total_call_duration"),
        F.avg(only(F.col(USAGE).cast("double"))).alias("avg_data_usage"),
        F.sum(only(F.col(COMPLAINT).cast("bigint"))).alias("total_complaints"),
    ]


def _raw_rollup(clean: DataFrame) -> DataFrame:
    return clean.groupBy(KEY).agg(*_rollup_aggregates(), F.max(CHURN).alias(LABEL))


def fill_rollup(rollup: DataFrame, unknown_label: int | None = 0) -> DataFrame:
    """The final zero fill: null or NaN numbers become 0; an unknown label becomes ``unknown_label``.

    With the default 0, a user without a known label counts as retained.
    """
    label = F.col(LABEL) if unknown_label is None else F.coalesce(LABEL, F.lit(unknown_label))
    return rollup.select(
        KEY,
        zero_if_missing_double("total_call_duration").alias("total_call_duration"),
        zero_if_missing_double("avg_data_usage").alias("avg_data_usage"),
        F.coalesce("total_complaints", F.lit(0).cast("bigint")).alias("total_complaints"),
        label.cast("int").alias(LABEL),
    )


def user_rollup(clean: DataFrame) -> DataFrame:
    """One row per key of a cleaned log; ``label`` is the largest known churn label, or null.

    Filled zeros count in the mean, flags are added (2 adds 2), repeated rows
    count each time. The measures are filled as in ``user_features``; only a
    user whose labels are all null keeps a null label.
    """
    return fill_rollup(_raw_rollup(clean), unknown_label=None)


def user_features(clean: DataFrame) -> DataFrame:
    """Roll a cleaned log up to one feature row per subscriber, labels filled with 0."""
    return fill_rollup(_raw_rollup(clean))


def assemble_features(features: DataFrame, output_col: str = "features") -> DataFrame:
    """Append the unscaled vector (call total, mean usage, complaints), keeping other columns."""
    return VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol=output_col).transform(features)


def feature_vectors(features: DataFrame) -> DataFrame:
    """User features plus ``features`` as ARRAY<DOUBLE>, the vector's values in order."""
    assembled = assemble_features(features, "_vector")
    return assembled.withColumn("features", vector_to_array("_vector")).drop("_vector")


def horizon_features(
    clean: DataFrame,
    cutoff: dt.datetime,
    horizon_days: int = 30,
) -> DataFrame:
    """Features from events before ``cutoff``, label from ``[cutoff, cutoff + horizon)``.

    A cutoff without a time zone is taken as UTC.
    Rows with a null time fall in neither part. The label is 1 when a row in
    the window has churn label 1, else 0. Users without a row before the cutoff
    are dropped. Rows at or after the window's end are filtered before the
    shuffle, and the filter reaches the file scan.
    """
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    end = cutoff + dt.timedelta(days=horizon_days)
    ts = F.col(TIME)
    before = ts < F.lit(cutoff)
    in_window = (ts >= F.lit(cutoff)) & (ts < F.lit(end))
    rows = clean.filter(ts < F.lit(end))
    agg = rows.groupBy(KEY).agg(
        *_rollup_aggregates(before),
        F.count(F.when(before, F.lit(1))).alias("_rows_before"),
        F.max(F.when(in_window & (F.col(CHURN) == 1), F.lit(1))).alias(LABEL),
    )
    return fill_rollup(agg.filter(F.col("_rows_before") > 0).drop("_rows_before"))
