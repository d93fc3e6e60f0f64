"""Cleaning of the usage log.

The three steps keep every column and every other row as it is: no trimming,
case folding, deduplication or time filter. Repeated rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.functions.columns import zero_if_missing_float, zero_if_null_int
from churnflow.sources.schema import CALLS, COMPLAINT, KEY, USAGE


def drop_null_keys(log: DataFrame, key: str = KEY) -> DataFrame:
    """Keep the rows whose key is not null.

    Written as ``isNotNull`` rather than ``na.drop`` so that the predicate is
    pushed into the file scan. Empty, blank and malformed keys are kept.
    """
    return log.filter(F.col(key).isNotNull())


def fill_measures(
    log: DataFrame,
    float_columns: tuple[str, ...] = (CALLS, USAGE),
    int_columns: tuple[str, ...] = (COMPLAINT,),
) -> DataFrame:
    """Zero-fill missing measures (null or NaN) and missing complaint flags.

    Keys, times and labels are left alone; column order and types are kept.
    """
    present = set(log.columns)
    exprs = []
    for name in log.columns:
        if name in float_columns:
            exprs.append(zero_if_missing_float(name).alias(name))
        elif name in int_columns:
            exprs.append(zero_if_null_int(name).alias(name))
        else:
            exprs.append(F.col(name))
    missing = [c for c in (*float_columns, *int_columns) if c not in present]
    if missing:
        raise ValueError(f"log lacks columns {missing}")
    return log.select(*exprs)


def clean_log(log: DataFrame) -> DataFrame:
    """Drop rows without a key, then zero-fill measures and complaint flags."""
    return fill_measures(drop_null_keys(log))
