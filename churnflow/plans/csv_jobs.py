"""Batch jobs over landed CSV log files: ingest, features, training, validation, conversion.

Each job takes the folder the files land in. Reading binds fields by
position to the event-log schema (see ``churnflow.sources.landed_csv``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.functions.dates import utc_date
from churnflow.operators import cleaning, features, quality
from churnflow.plans import model as churn_model
from churnflow.plans.storage import materialize
from churnflow.sources import landed_csv
from churnflow.sources.schema import EVENT_LOG_COLUMNS, TIME

log = logging.getLogger(__name__)


def ingest(spark: SparkSession, landing_root: str) -> DataFrame:
    """Read the landed files with the fixed schema, log the raw row count, clean the rows.

    The typed rows are stored first, so the text is read and parsed once,
    however often a job reads them; their count comes with the stored files.
    """
    try:
        raw = materialize(landed_csv.read_landed_csv(spark, landing_root), "landed-rows")
    except Exception:
        log.exception("Failed to read landed files under %s", landing_root)
        raise
    log.info("Loaded %d raw rows from %s", raw.count(), landing_root)
    return cleaning.clean_log(raw)


def ingest_clean_job(spark: SparkSession, landing_root: str) -> DataFrame:
    """Ingest job: read, count and clean, then print the cleaned schema and five rows."""
    clean = ingest(spark, landing_root)
    clean.printSchema()
    clean.show(5, truncate=False)
    return clean


def feature_table(spark: SparkSession, landing_root: str) -> DataFrame:
    """Cleaned landed rows rolled up to one feature row per subscriber."""
    return features.user_features(ingest(spark, landing_root))


def feature_build_job(spark: SparkSession, landing_root: str) -> DataFrame:
    """Feature job: per-subscriber features and the three-value vector; prints the ML-ready schema."""
    users = feature_table(spark, landing_root)
    features.assemble_features(users).printSchema()
    return features.feature_vectors(users)


def train_evaluate_job(spark: SparkSession, landing_root: str) -> DataFrame:
    """End-to-end job: landed files to features, hash split 80/20, forest, hold-out metrics (logged)."""
    result = churn_model.train_evaluate(feature_table(spark, landing_root))
    return result.select("train_users", "test_users", "auc", "accuracy", "majority_rate")


def csv_to_parquet_job(spark: SparkSession, landing_root: str, output_path: str) -> DataFrame:
    """Write the cleaned landed rows to Parquet partitioned by UTC event date, replacing the table.

    Rows are brought together by date before the write, so each date gets few
    files; dates with many rows are split among tasks.
    """
    dated = ingest(spark, landing_root).select(*EVENT_LOG_COLUMNS, utc_date(F.col(TIME)).alias("event_date"))
    dated.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(output_path)
    return spark.read.parquet(output_path).select(*EVENT_LOG_COLUMNS, "event_date")


def log_validation_job(spark: SparkSession, landing_root: str) -> DataFrame:
    """Files read, mismatched headers, malformed lines, then the log checks over the typed rows, all from one scan."""
    lines = landed_csv.judged_lines(landed_csv.read_landed_lines(spark, landing_root))
    of_files = [c.cast("bigint").alias(f"f{i}") for i, c in enumerate(landed_csv.file_check_aggregates())]
    of_rows, labels = quality.validation_aggregates(lines, mask=F.col("line_no") > 1)
    counts = lines.agg(*of_files, *of_rows)
    renamed = counts.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(counts.columns)])
    return quality.unpivot_counts(renamed, [("files", "*"), ("header_mismatch", "*"), ("malformed", "*"), *labels])


def mock_log_generation_job(spark: SparkSession, output_path: str, rows: int = 50_000, seed: int = 42) -> DataFrame:
    """Generate a synthetic log with 5% missing measures, write it as CSV with a header, read it back."""
    from churnflow.operators.synthetic import synthetic_log
    from churnflow.sources.csv_sink import read_log_csv, write_log_csv
    from churnflow.sources.schema import nullable_event_log_schema

    write_log_csv(synthetic_log(spark, rows=rows, seed=seed), output_path)
    return read_log_csv(spark, output_path, nullable_event_log_schema())


def checked_scan_job(spark: SparkSession, lines: DataFrame, report_path: str) -> DataFrame:
    """Typed rows (plus ``file``) of the files whose header names the six columns in order.

    ``lines`` is the landed text as (file, line_no, line). Files with another
    header give no rows; they are written with their header to
    ``report_path`` (Parquet) and counted in the log, so an operator can fix
    or re-map them.
    """
    landed_csv.rejected_files(lines).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    count = report.count()
    if count:
        log.warning("Rejected %d landed files with unexpected headers, all listed in %s; some of them:", count, report_path)
        for row in report.limit(20).collect():
            log.warning("  %s: %r", row["file"], row["header"])
    return landed_csv.checked_scan(lines)
