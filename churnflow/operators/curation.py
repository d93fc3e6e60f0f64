"""Curation of the usage log: repaired keys, one row for each event, and rows that belong to no subscriber set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.sources.schema import EVENT_LOG_COLUMNS, KEY, RECEIVED

#: A subscriber key with anything that collectors add around it: Unicode white space and zero-width spaces.
PADDED_KEY = r"^[\p{IsWhite_Space}\x{200B}]*+[Uu][Ss][Ee][Rr]_([0-9]++)[\p{IsWhite_Space}\x{200B}]*+\z"


def repaired_key(key: Column | str = KEY) -> Column:
    """The key as ``USER_`` and its digits, without padding and in upper case; null if it names no subscriber."""
    digits = F.regexp_extract(key, PADDED_KEY, 1)
    return F.when(digits != "", F.concat(F.lit("USER_"), digits))


def curated_events(log: DataFrame) -> DataFrame:
    """One row for each event of a subscriber, with a repaired key and the earliest delivery time.

    Rows are one event if they agree in all columns but ``received_at`` once
    their keys are repaired; a null equals a null and a NaN a NaN. Nothing else
    is changed or filled. The shuffle is on whole events, so the rows of a very
    active subscriber are spread over all tasks. Curating the result again
    changes nothing.
    """
    columns = [c for c in log.columns if c != RECEIVED]
    usable = log.withColumn(KEY, repaired_key()).where(F.col(KEY).isNotNull())
    return usable.groupBy(*columns).agg(F.min(RECEIVED).alias(RECEIVED)).select(*log.columns)


def rows_without_subscriber(log: DataFrame) -> DataFrame:
    """The rows that ``curated_events`` leaves out, unchanged: their key, which may be null, can't be repaired."""
    return log.where(repaired_key().isNull())


def curate(log: DataFrame, curated_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the curated log and the quarantined rows as Parquet tables, replacing earlier ones, and return both.

    Each input row is represented in exactly one of them.
    """
    log = log.select(*EVENT_LOG_COLUMNS, RECEIVED)
    rows_without_subscriber(log).write.mode("overwrite").parquet(quarantine_path)
    curated_events(log).write.mode("overwrite").parquet(curated_path)
    read = log.sparkSession.read
    return read.parquet(curated_path), read.parquet(quarantine_path)
