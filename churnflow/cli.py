"""Command-line jobs, for ``spark-submit`` or ``python -m churnflow``.

Each subcommand runs one job on the session that ``spark-submit`` provides
(master, memory, checkpoint folder), logs what it does, and fails with an
error when a step fails.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from pyspark.sql import SparkSession

from churnflow.operators import ranking
from churnflow.plans import csv_jobs, history_queries, outcome_queries, usage_queries
from churnflow.plans import model as churn_model
from churnflow.sources import tables
from churnflow.streaming import compaction, jobs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="churnflow", description="Churn analytics jobs on Spark")
    sub = p.add_subparsers(dest="job", required=True)
    for name, help_text in [
        ("ingest", "read landed CSV files, count, clean, print schema and five rows"),
        ("features", "build per-subscriber features from landed CSV files"),
        ("train", "train and evaluate the forest on landed CSV files"),
        ("validate", "validate landed CSV files: headers, malformed lines, nulls, NaNs, flags"),
    ]:
        s = sub.add_parser(name, help=help_text)
        s.add_argument("landing_root")
    s = sub.add_parser("to-parquet", help="convert landed CSV files to Parquet partitioned by event date")
    s.add_argument("landing_root")
    s.add_argument("output")
    s = sub.add_parser("fit", help="fit the scoring artifact on a stored usage log and save it")
    s.add_argument("tables_dir")
    s.add_argument("artifact")
    s = sub.add_parser("score", help="score a stored log without labels with a saved artifact")
    s.add_argument("artifact")
    s.add_argument("tables_dir")
    s.add_argument("output")
    s.add_argument("--table", default="scoring_events")
    s = sub.add_parser("next-30-days", help="train on churn in the 30 days after a cutoff, then score next month's log")
    s.add_argument("tables_dir")
    s.add_argument("output")
    s.add_argument("--cutoff", type=dt.datetime.fromisoformat, default=usage_queries.HORIZON_CUTOFF, help="end of the feature window, in UTC")
    s = sub.add_parser("at-risk", help="rank the high-value subscribers among stored scores by churn probability")
    s.add_argument("scores")
    s.add_argument("output")
    s.add_argument("--top", type=int, default=100)
    s = sub.add_parser("merge", help="merge new deliveries of the usage log into stored features; run it on a schedule")
    s.add_argument("tables_dir")
    s.add_argument("store")
    s = sub.add_parser("curate", help="repair keys, drop repeated events and quarantine rows without a subscriber")
    s.add_argument("tables_dir")
    s.add_argument("output", help="gets the folders curated and quarantine")
    s = sub.add_parser("snapshots", help="store weekly subscriber features with the churn label of the following 30 days")
    s.add_argument("tables_dir")
    s.add_argument("output")
    s = sub.add_parser("retrain", help="fit a model on the latest labelled month and keep the better one")
    s.add_argument("tables_dir")
    s.add_argument("registry")
    s = sub.add_parser("tune", help="choose the next-30-day forest's size and depth by cross-validation and save the best")
    s.add_argument("tables_dir")
    s.add_argument("artifact")
    s = sub.add_parser("calibrate", help="save a calibration of the next-30-day scores, learned from the month that followed")
    s.add_argument("tables_dir")
    s.add_argument("calibration")
    s = sub.add_parser("audit-labels", help="store churn labels checked against all later events")
    s.add_argument("tables_dir")
    s.add_argument("output")
    s = sub.add_parser("compact", help="fold the updates written by stream-features, stream-hourly or stream-score into a snapshot")
    s.add_argument("output")
    s.add_argument("--key", default="user_id", help="hour_start for stream-hourly")
    s = sub.add_parser("compact-log", help="rewrite the small files of a table written by stream-csv into few per date")
    s.add_argument("output")
    for name, help_text in [
        ("stream-ingest", "clean usage-log files as they land and append them to a table"),
        ("stream-csv", "clean landed CSV files as they arrive and append them to a table partitioned by event date"),
        ("stream-features", "keep per-subscriber features current as usage-log files land"),
        ("stream-hourly", "keep usage per hour current as usage-log files land, each event counted once"),
        ("stream-validate", "keep running validation counts as usage-log files land"),
    ]:
        s = sub.add_parser(name, help=help_text)
        s.add_argument("source")
        s.add_argument("output")
        s.add_argument("checkpoint")
        s.add_argument("--every", default=None, help="processing-time trigger such as '1 minute'; default: process what is there and stop")
    s = sub.add_parser("stream-score", help="rescore subscribers with a saved artifact as next month's log lands")
    s.add_argument("artifact")
    s.add_argument("source")
    s.add_argument("output")
    s.add_argument("checkpoint")
    s.add_argument("--every", default=None)
    s = sub.add_parser("generate", help="generate a synthetic usage log and write it as CSV")
    s.add_argument("output")
    s.add_argument("--rows", type=int, default=50_000)
    s.add_argument("--seed", type=int, default=42)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"churnflow-{args.job}").getOrCreate()
    if args.job == "ingest":
        csv_jobs.ingest_clean_job(spark, args.landing_root)
    elif args.job == "features":
        csv_jobs.feature_build_job(spark, args.landing_root).show(20, truncate=False)
    elif args.job == "train":
        csv_jobs.train_evaluate_job(spark, args.landing_root).show(truncate=False)
    elif args.job == "validate":
        csv_jobs.log_validation_job(spark, args.landing_root).show(30, truncate=False)
    elif args.job == "to-parquet":
        csv_jobs.csv_to_parquet_job(spark, args.landing_root, args.output)
    elif args.job == "fit":
        usage_queries.fit_and_save_artifact(spark, args.tables_dir, args.artifact)
    elif args.job == "score":
        rows = tables.read_table(spark, args.tables_dir, args.table)
        usage_queries.score_and_write(spark, args.artifact, rows, args.output)
    elif args.job == "next-30-days":
        usage_queries.next_30_day_churn_scores(spark, args.tables_dir, args.output, args.cutoff)
    elif args.job == "at-risk":
        ranking.high_value_at_risk(spark.read.parquet(args.scores), args.top).write.mode("overwrite").parquet(args.output)
    elif args.job == "merge":
        usage_queries.incremental_feature_merge_job(spark, args.tables_dir, args.store)
    elif args.job == "curate":
        history_queries.curated_log_job(spark, args.tables_dir, args.output)
    elif args.job == "snapshots":
        history_queries.feature_snapshots_job(spark, args.tables_dir, args.output)
    elif args.job == "retrain":
        outcome_queries.scheduled_retrain_job(spark, args.tables_dir, args.registry).show(truncate=False)
    elif args.job == "compact":
        jobs.compact_updates(spark, args.output, args.key)
    elif args.job == "compact-log":
        compaction.compact_log(spark, args.output)
    elif args.job == "tune":
        outcome_queries.forest_tuning_job(spark, args.tables_dir, args.artifact).show(truncate=False)
    elif args.job == "calibrate":
        outcome_queries.score_calibration_job(spark, args.tables_dir, args.calibration).show(20, truncate=False)
    elif args.job == "audit-labels":
        outcome_queries.churn_label_audit_job(spark, args.tables_dir, args.output)
    elif args.job in ("stream-ingest", "stream-csv", "stream-features", "stream-hourly", "stream-validate", "stream-score"):
        _stream(spark, args)
    elif args.job == "generate":
        csv_jobs.mock_log_generation_job(spark, args.output, rows=args.rows, seed=args.seed)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.job == "stream-ingest":
        query = jobs.streaming_ingest(spark, args.source, args.output, args.checkpoint, processing_time=args.every)
    elif args.job == "stream-csv":
        query = jobs.streaming_csv_ingest(spark, args.source, args.output, args.checkpoint, processing_time=args.every)
    elif args.job == "stream-features":
        query = jobs.streaming_user_features(spark, args.source, args.output, args.checkpoint, processing_time=args.every)
    elif args.job == "stream-hourly":
        query = jobs.streaming_hourly_usage(spark, args.source, args.output, args.checkpoint, processing_time=args.every)
    elif args.job == "stream-validate":
        query = jobs.streaming_validation(spark, args.source, args.output, args.checkpoint, processing_time=args.every)
    else:
        artifact = churn_model.load_artifact(args.artifact)
        query = jobs.streaming_scoring(spark, args.source, artifact, args.output, args.checkpoint, processing_time=args.every)
    if args.every:
        query.awaitTermination()


if __name__ == "__main__":
    main()
