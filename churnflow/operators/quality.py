"""Validation of a usage log against the declared event-log schema.

All counts come from one global aggregate (partial per task, then merged), so
the check is a single scan however large the log is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from churnflow.sources.schema import EVENT_LOG_SCHEMA

CHECK_COLUMNS = ("check", "column_name", "violations")


def _checks(log: DataFrame, schema: StructType, mask: Column | None = None) -> list[tuple[str, str, Column | int]]:
    """The checks as (check, column, aggregate or constant); ``mask`` limits which rows count."""
    fields = {f.name: f.dataType for f in log.schema.fields}

    def counted(cond: Column) -> Column:
        return F.count_if(cond if mask is None else (mask & cond))

    every = F.lit(True)
    checks: list[tuple[str, str, Column | int]] = [("rows", "*", counted(every))]
    for f in schema.fields:
        checks.append(("schema", f.name, int(fields.get(f.name) != f.dataType)))
    for f in schema.fields:
        checks.append(("null", f.name, counted(F.col(f.name).isNull() if f.name in fields else every)))
    for f in schema.fields:
        if isinstance(f.dataType, (FloatType, DoubleType)):
            present = f.name in fields and isinstance(fields[f.name], (FloatType, DoubleType))
            checks.append(("nan", f.name, counted(F.isnan(f.name)) if present else 0))
    for name in ("complaint_flag", "churn_label"):
        if name in {f.name for f in schema.fields}:
            c = F.col(name)
            expr = counted(c.isNotNull() & ~c.isin(0, 1)) if name in fields else 0
            checks.append(("out_of_domain", name, expr))
    return checks


def validate_log(log: DataFrame, schema: StructType = EVENT_LOG_SCHEMA) -> DataFrame:
    """Rows (check, column_name, violations) for a log as stored, before cleaning.

    ``rows``: row count. ``schema``: 1 when a column is missing or has another
    type. ``null``: nulls per column. ``nan``: NaNs in float columns, nulls not
    counted. ``out_of_domain``: flag values other than 0 and 1. Extra columns
    are ignored; a check that finds nothing reports 0.
    """
    aggs, labels = validation_aggregates(log, schema)
    return unpivot_counts(log.agg(*aggs), labels)


def unpivot_counts(counts: DataFrame, labels: list[tuple[str, str]]) -> DataFrame:
    """Turn a one-row frame of counts ``c0, c1, ...`` into (check, column_name, violations) rows."""
    entries = F.array(
        *[
            F.struct(F.lit(check).alias("check"), F.lit(column).alias("column_name"), F.coalesce(F.col(f"c{i}"), F.lit(0).cast("bigint")).alias("violations"))
            for i, (check, column) in enumerate(labels)
        ]
    )
    return counts.select(F.inline(entries))


def validation_aggregates(
    log: DataFrame, schema: StructType = EVENT_LOG_SCHEMA, streaming: bool = False, mask: Column | None = None
) -> tuple[list[Column], list[tuple[str, str]]]:
    """The aggregate expressions of ``validate_log`` and the labels of their results.

    Shared with the streaming validation job, which keeps the same counts as
    running state (constant checks are then wrapped in an aggregate), and with
    jobs that count only the rows a ``mask`` selects within a wider scan.
    """
    checks = _checks(log, schema, mask)

    def as_agg(v):
        if isinstance(v, Column):
            return v
        return F.max(F.lit(v)) if streaming else F.lit(v)

    aggs = [as_agg(v).cast("bigint").alias(f"c{i}") for i, (_, _, v) in enumerate(checks)]
    return aggs, [(check, column) for check, column, _ in checks]
