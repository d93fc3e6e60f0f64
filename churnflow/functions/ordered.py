"""Order statistics that stay distributed: prefix sums and exact quantiles.

A window ordered over a whole table runs in one task. These helpers split the
order into value ranges taken from an approximate quantile sketch, so each
range is summed in its own task and only one small row per range is combined.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnflow.plans.storage import materialize, staged


def _range_bounds(df: DataFrame, order_col: str, ranges: int) -> list[float]:
    """Up to ``ranges - 1`` increasing cut points of ``order_col`` from a quantile sketch."""
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    row = df.agg(F.percentile_approx(order_col, probs, 10 * ranges).alias("b")).first()
    bounds = row["b"] if row is not None and row["b"] is not None else []
    return sorted({float(b) for b in bounds if b is not None and not math.isnan(b)})


def _range_id(order_col: str, bounds: list[float]) -> Column:
    """Index of the value range of ``order_col``: the number of cut points below it."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b).cast("double") for b in bounds])
    return F.size(F.filter(arr, lambda b: b < F.col(order_col).cast("double")))


def add_sums_below(df: DataFrame, order_col: str, value_cols: list[str], ranges: int = 128) -> DataFrame:
    """Add ``<c>_below``: the sum of ``c`` over rows whose ``order_col`` is strictly smaller.

    ``order_col`` must be unique (aggregate to distinct values first). Work is
    split into value ranges; range totals (one row per range) are broadcast.
    """
    bounds = _range_bounds(df, order_col, ranges)
    ranged = df.withColumn("_range", _range_id(order_col, bounds))
    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in value_cols]
    )
    within = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"_l_{c}") for c in value_cols]
    )
    joined = local.join(F.broadcast(offsets), "_range")
    return joined.select(
        *df.columns, *[(F.col(f"_o_{c}") + F.col(f"_l_{c}")).alias(f"{c}_below") for c in value_cols]
    )


def with_rank(rows: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``rows`` with their place from 1 in ``order``, without a task that sees them all.

    Rows are dealt over tasks by ranges of ``order`` and sorted there. A row's
    place is the number of rows in the ranges before its own, plus its place
    within. The sorted rows are written once, so places never change; only one
    small row for each range is added up. Rows that tie in the whole ``order``
    get places next to each other; end it with a unique key to fix which.
    """
    shift = 1 << 33  # row ids count rows within a task from a multiple of this
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = materialize(ranged.withColumn("_row", F.monotonically_increasing_id()), "ranked")
    task = F.floor(F.col("_row") / F.lit(shift)).cast("int")
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy(task.alias("_task")).agg(F.count("*").alias("_n"))
    starts = sizes.select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    placed = stored.withColumn("_task", task).join(F.broadcast(starts), "_task")
    return placed.select(*rows.columns, (F.col("_before") + F.pmod("_row", F.lit(shift)) + 1).alias(name))


def _bracket(values: DataFrame, n: int, first: int, last: int, relative_error: float) -> tuple[float, float, int]:
    """Bounds [a, b] of column ``v`` holding the 0-based ranks ``first`` to ``last - 1``, and the count below a.

    A quantile sketch proposes the bounds and one pass checks them; a failed
    check retries with a ten times finer sketch before taking the whole range.
    """
    eps = relative_error
    for _ in range(3):
        qa = max(0.0, first / n - 3 * eps)
        qb = min(1.0, last / n + 3 * eps)
        row = values.agg(F.percentile_approx("v", [qa, qb], int(math.ceil(1 / eps))).alias("b")).first()
        a, b = row["b"][0], row["b"][1]
        stats = values.agg(
            F.count_if(F.col("v") < a).alias("below"),
            F.count_if((F.col("v") >= a) & (F.col("v") <= b)).alias("inside"),
        ).first()
        below, inside = stats["below"], stats["inside"]
        if below <= first and below + inside >= last:
            return a, b, below
        eps /= 10
    return -math.inf, math.inf, 0


def exact_quantile(df: DataFrame, col: str, q: float, relative_error: float = 1e-4) -> float | None:
    """The ``q`` quantile of ``col`` by linear interpolation over the sorted values.

    With values sorted ascending v[0..n-1] and p = q(n-1), it returns
    v[floor p] + (p - floor p)(v[ceil p] - v[floor p]). A quantile sketch
    brackets the two ranks; only values inside the bracket are grouped and
    ordered, so no task holds the whole column. Nulls are ignored.
    """
    with staged(df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull()), "quantile") as values:
        return _quantile_of(values, q, relative_error)


def _quantile_of(values: DataFrame, q: float, relative_error: float) -> float | None:
    n = values.count()
    if n == 0:
        return None
    p = q * (n - 1)
    lo, hi = math.floor(p), math.ceil(p)
    frac = p - lo
    a, b, below = _bracket(values, n, lo, hi + 1, relative_error)
    band = (
        values.filter((F.col("v") >= a) & (F.col("v") <= b))
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    order = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = band.select("v", (F.sum("k").over(order) + F.lit(below)).alias("upto"))
    picked = ranked.agg(
        F.min_by("v", F.when(F.col("upto") > lo, F.col("upto"))).alias("vlo"),
        F.min_by("v", F.when(F.col("upto") > hi, F.col("upto"))).alias("vhi"),
    ).first()
    vlo, vhi = picked["vlo"], picked["vhi"]
    if frac == 0 or vlo == vhi:
        return vlo
    return vlo + frac * (vhi - vlo)


def lower_median(df: DataFrame, col: str, relative_error: float = 1e-4) -> float | None:
    """The smallest value of ``col`` that at least half of the rows don't exceed. Nulls are ignored.

    As in ``exact_quantile``, only different values near the middle are ordered.
    """
    with staged(df.select(F.col(col).cast("double").alias("v")).where("v IS NOT NULL"), "median") as values:
        n = values.count()
        if n == 0:
            return None
        rank = (n + 1) // 2
        a, b, below = _bracket(values, n, rank - 1, rank, relative_error)
        band = values.where((F.col("v") >= a) & (F.col("v") <= b)).groupBy("v").agg(F.count("*").alias("k"))
        upto = band.select("v", (F.sum("k").over(Window.orderBy("v")) + F.lit(below)).alias("upto"))
        return upto.where(F.col("upto") >= rank).agg(F.min("v")).first()[0]


def kth_smallest_pair(df: DataFrame, value_col: str, tie_col: str, k: int, relative_error: float = 1e-4) -> tuple | None:
    """The ``k``-th smallest (1-based) pair (value, tie) in (value, tie) order, or None when k is out of range.

    Used to pick exactly k rows by a random draw: rows whose pair is at or
    below the result. A sketch brackets the rank; only the bracket is ordered.
    """
    chosen = df.select(F.col(value_col).cast("double").alias("v"), F.col(tie_col).alias("t")).filter(F.col("v").isNotNull())
    with staged(chosen, "kth") as pairs:
        return _kth_of(pairs, k, relative_error)


def _kth_of(pairs: DataFrame, k: int, relative_error: float) -> tuple | None:
    n = pairs.count()
    if k < 1 or k > n:
        return None
    a, b, below = _bracket(pairs, n, k - 1, k, relative_error)
    band = pairs.filter((F.col("v") >= a) & (F.col("v") <= b))
    ranked = band.select("v", "t", F.row_number().over(Window.orderBy("v", "t")).alias("r"))
    hit = ranked.filter(F.col("r") == k - below).first()
    return (hit["v"], hit["t"])
