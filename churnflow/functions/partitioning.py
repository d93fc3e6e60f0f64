"""Parallelism for inputs that arrive in too few partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when its scan yields fewer.

    A small table stored as one file or row group is read by one task; work
    that is heavy per row (parsing text) then runs serially. Large inputs
    already scan in many partitions and are returned unchanged, without a
    shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
