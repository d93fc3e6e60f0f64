"""Declared schemas of the usage log and the tables derived from it.

Every job that reads the log in its raw form binds columns by position to
``EVENT_LOG_SCHEMA``; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = "user_id"
TIME = "timestamp"
CALLS = "call_duration_mins"
USAGE = "data_usage_mb"
COMPLAINT = "complaint_flag"
CHURN = "churn_label"
RECEIVED = "received_at"

MEASURES = (CALLS, USAGE)
FLAGS = (COMPLAINT, CHURN)

# The event log: six typed columns in this order. The key is declared
# non-null, but file readers do not enforce it, which is why cleaning drops
# null keys.
EVENT_LOG_SCHEMA = StructType(
    [
        StructField(KEY, StringType(), False),
        StructField(TIME, TimestampType(), True),
        StructField(CALLS, FloatType(), True),
        StructField(USAGE, FloatType(), True),
        StructField(COMPLAINT, IntegerType(), True),
        StructField(CHURN, IntegerType(), True),
    ]
)
EVENT_LOG_COLUMNS = tuple(f.name for f in EVENT_LOG_SCHEMA.fields)

# The delivered usage log adds the collector's delivery time.
USAGE_LOG_SCHEMA = StructType(
    [StructField(f.name, f.dataType, True) for f in EVENT_LOG_SCHEMA.fields]
    + [StructField(RECEIVED, TimestampType(), True)]
)

FEATURE_COLUMNS = ("total_call_duration", "avg_data_usage", "total_complaints")
LABEL = "label"


def nullable_event_log_schema() -> StructType:
    """The event-log schema with every column nullable, as files are read."""
    return StructType([StructField(f.name, f.dataType, True) for f in EVENT_LOG_SCHEMA.fields])


def schema_listing(spark: SparkSession, schema: StructType = EVENT_LOG_SCHEMA) -> DataFrame:
    """One row per column of ``schema``: position, name, Spark simple type name, nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
    out = StructType(
        [
            StructField("position", IntegerType(), False),
            StructField("column_name", StringType(), False),
            StructField("data_type", StringType(), False),
            StructField("nullable", BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, out)


def event_log_columns(df: DataFrame) -> DataFrame:
    """Project a log onto the six event-log columns, in declared order."""
    return df.select(*EVENT_LOG_COLUMNS)
