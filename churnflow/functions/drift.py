"""How far two samples of a number lie apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.functions.ordered import add_sums_below
from churnflow.plans.storage import materialize


def distribution_distances(earlier: DataFrame, later: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each column the largest difference between the two samples' cumulative shares (Kolmogorov-Smirnov).

    Columns: ``feature``, ``earlier_users``, ``scored_users`` (the sample sizes)
    and ``distance``, from 0 to 1; null if a sample is empty. Infinity counts as
    the largest value. No column may be null or NaN.

    Rows become one count for each different value first; the counts below a
    value come from ranges of values, so no task orders a whole column.
    """
    both = earlier.select(*columns, F.lit(1).alias("old")).unionByName(later.select(*columns, F.lit(0).alias("old")))
    stored = materialize(both.select("old", *[F.col(c).cast("double").alias(c) for c in columns]), "samples")
    sizes = stored.agg(F.count_if(F.col("old") == 1).alias("old"), F.count_if(F.col("old") == 0).alias("new")).first()
    found = []
    for column in columns:
        counts = stored.groupBy(F.col(column).alias("value")).agg(F.sum("old").alias("old"), F.sum(1 - F.col("old")).alias("new"))
        upto = add_sums_below(materialize(counts, "value-counts"), "value", ["old", "new"])
        share = lambda name: F.try_divide(F.col(f"{name}_below") + F.col(name), F.lit(sizes[name]))
        found.append(upto.agg(F.max(F.abs(share("old") - share("new"))).alias("distance")).select(F.lit(column).alias("feature"), "distance"))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return rows.select("feature", F.lit(sizes["old"]).cast("bigint").alias("earlier_users"), F.lit(sizes["new"]).cast("bigint").alias("scored_users"), "distance")
