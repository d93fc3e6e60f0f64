"""High-value subscribers and the at-risk ranking among them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.functions.ordered import exact_quantile
from churnflow.sources.schema import KEY


def value_threshold(users: DataFrame, value_col: str = "total_call_duration", quantile: float = 0.8) -> float | None:
    """Exact ``quantile`` of ``value_col`` over all users, by linear interpolation."""
    return exact_quantile(users, value_col, quantile)


def approx_value_threshold(
    users: DataFrame, value_col: str = "total_call_duration", quantile: float = 0.8, accuracy: int = 10000
) -> DataFrame:
    """One-row frame with an approximate quantile from Spark's sketch (rank error about n/accuracy)."""
    return users.agg(F.percentile_approx(value_col, quantile, accuracy).cast("double").alias("threshold"))


def at_or_above(users: DataFrame, threshold: DataFrame | float | None, value_col: str = "total_call_duration") -> DataFrame:
    """Users whose value reaches the threshold, each row carrying it. Ties at the threshold are kept."""
    if isinstance(threshold, DataFrame):
        joined = users.crossJoin(F.broadcast(threshold.select("threshold")))
    else:
        joined = users.withColumn("threshold", F.lit(threshold).cast("double"))
    return joined.filter(F.col(value_col) >= F.col("threshold"))


def high_value_users(users: DataFrame, value_col: str = "total_call_duration", quantile: float = 0.8) -> DataFrame:
    """Rows (user_id, total_call_duration, label, threshold) for users at or above the exact quantile."""
    threshold = value_threshold(users, value_col, quantile)
    return at_or_above(users, threshold, value_col).select(KEY, value_col, "label", "threshold")


def high_value_users_approx(
    users: DataFrame, value_col: str = "total_call_duration", quantile: float = 0.8, accuracy: int = 10000
) -> DataFrame:
    """As ``high_value_users`` with a sketch quantile; no task sees the whole column."""
    threshold = approx_value_threshold(users, value_col, quantile, accuracy)
    return at_or_above(users, threshold, value_col).select(KEY, value_col, "label", "threshold")


def high_value_at_risk(
    scores: DataFrame,
    k: int = 100,
    value_col: str = "total_call_duration",
    quantile: float = 0.8,
    probability_col: str = "churn_probability",
) -> DataFrame:
    """The ``k`` high-value users most likely to churn, ranked.

    Keeps users whose value reaches the exact quantile over all scored users,
    orders them by probability descending, then key ascending (byte order),
    and numbers the first ``k``. The top-k is a distributed take-ordered; the
    final numbering sees only ``k`` rows.
    """
    threshold = value_threshold(scores, value_col, quantile)
    kept = at_or_above(scores, threshold, value_col)
    order = [F.col(probability_col).desc(), F.col(KEY).asc()]
    top = kept.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        KEY,
        value_col,
        probability_col,
        "threshold",
    )
