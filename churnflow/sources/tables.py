"""Readers for the stored Parquet tables: the labelled usage log and next month's log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def usage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled usage log: the six event-log columns plus ``received_at``."""
    return read_table(spark, tables_dir, "usage_events")


def scoring_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's usage log, delivered without churn labels."""
    return read_table(spark, tables_dir, "scoring_events")


def outcome_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled log of the month after ``scoring_events``: what became of the scored subscribers."""
    return read_table(spark, tables_dir, "outcome_events")
