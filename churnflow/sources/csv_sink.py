"""Writing a log as CSV files with a header, and reading such files back.

Spark's CSV defaults lose data on a round trip: the writer trims leading and
trailing spaces, timestamps drop their microseconds, and an empty string
reads back as null. The options here keep every value: spaces and Unicode,
empty strings apart from nulls, NaN and infinities, and six fractional digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
# Marks a null field when reading back; nulls are written as empty unquoted
# fields, which the reader maps to this marker, while empty strings are
# written quoted and stay empty strings.
NULL_MARK = "\u0000"


def write_log_csv(df: DataFrame, path: str, mode: str = "overwrite", max_records_per_file: int = 1_000_000) -> None:
    """Write ``df`` as CSV files under ``path`` with one header line per file and no index column.

    ``mode="overwrite"`` creates or replaces the folder. Files are capped at
    ``max_records_per_file`` rows so each stays a bounded read.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("maxRecordsPerFile", max_records_per_file)
        .csv(path)
    )


def read_log_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_log_csv`` with a fixed schema (no inference)."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NULL_MARK)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV at ``path`` (replacing it) and read it back with ``df``'s schema."""
    write_log_csv(df, path)
    return read_log_csv(df.sparkSession, path, df.schema)
