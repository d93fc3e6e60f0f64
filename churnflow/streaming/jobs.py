"""Structured Streaming jobs over a usage log that arrives as files.

Each job reads a folder that deliveries land in, keeps its progress (and any
per-subscriber state) in a checkpoint folder, and writes to an output
folder. A stop and restart from the same checkpoint neither loses nor
repeats input: file sinks commit through their own log, and ``foreachBatch``
writers overwrite the folder of their batch id, so a replayed batch
replaces what it wrote before.

Jobs run with ``availableNow`` by default: every file present at start is
processed, in micro-batches of ``max_files_per_trigger`` files (of
``BYTES_PER_BATCH`` for CSV files, which are many and small), and the job stops. A scheduler calls them again as new files land; a long-running
deployment passes ``processing_time`` (for example "1 minute") and gets the
running query back.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from churnflow.functions.dates import utc_date
from churnflow.operators import cleaning, features, quality
from churnflow.plans import model as churn_model
from churnflow.sources import landed_csv
from churnflow.sources.schema import CALLS, CHURN, COMPLAINT, EVENT_LOG_COLUMNS, KEY, TIME, USAGE, USAGE_LOG_SCHEMA

#: Files are read however old they are. By default Spark skips those much older than the newest, and forgets their names.
MAX_FILE_AGE = "36500d"
#: A micro-batch costs about the same however little it reads, so small files are taken together up to this size.
BYTES_PER_BATCH = 1024**3
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Keep per-key state in RocksDB (on local disk, checkpointed) rather than on the JVM heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, ""):
        spark.conf.set(key, ROCKSDB_STATE_STORE)


def _list_files_in_few_tasks(spark: SparkSession) -> None:
    """Look up a batch's files in one task per core. By default each file gets its own, up to 10,000, which takes longer than the lookup."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(key, None) in (None, ""):
        spark.conf.set(key, spark.sparkContext.defaultParallelism)


def read_log_stream(
    spark: SparkSession, source_dir: str, schema: StructType = USAGE_LOG_SCHEMA, max_files_per_trigger: int = 8
) -> DataFrame:
    """Parquet files landing anywhere under ``source_dir`` as a stream with a fixed schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("recursiveFileLookup", True)
        .parquet(source_dir)
    )


def _run(writer, processing_time: str | None = None) -> StreamingQuery:
    """Start the query: with ``processing_time`` (e.g. '1 minute') it keeps running and is
    returned; otherwise it processes the files present now and returns once done."""
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def streaming_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 8,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Clean each arrival and append it to a Parquet table (exactly once through the sink's log)."""
    stream = cleaning.clean_log(read_log_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger))
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return _run(writer.option("path", output_dir), processing_time)


def _batch_writer(output_dir: str, transform=None):
    """foreachBatch function writing each batch's rows to ``<output_dir>/batch_id=<id>``, replacing a replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform is not None else batch
        rows.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    return write


def _newest(rows: DataFrame, key: str) -> DataFrame:
    value_cols = [c for c in rows.columns if c not in (key, "batch_id")]
    newest = rows.groupBy(key).agg(F.max_by(F.struct("batch_id", *value_cols), "batch_id").alias("v"))
    return newest.select(key, F.col("v.batch_id").alias("batch_id"), *[F.col(f"v.{c}").alias(c) for c in value_cols])


def _snapshot(spark: SparkSession, output_dir: str) -> tuple[DataFrame | None, int]:
    """The newest compacted snapshot under ``<output_dir>_snapshots`` and the last batch it covers."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{output_dir.rstrip('/')}_snapshots")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None, -1
    done = [
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(root)
        if st.getPath().getName().startswith("upto=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    ]
    if not done:
        return None, -1
    upto = max(done)
    return spark.read.parquet(f"{root.toString()}/upto={upto}"), upto


def _has_batches(spark: SparkSession, output_dir: str) -> bool:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(output_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(root) and any(st.getPath().getName().startswith("batch_id=") for st in fs.listStatus(root))


def latest_per_key(spark: SparkSession, output_dir: str, key: str = KEY, schema: str | None = None) -> DataFrame:
    """The newest row per key across the batches written by a ``foreachBatch`` job.

    Reads the newest compacted snapshot (see ``compact_updates``) and only the
    batch folders after it; the batch id filter prunes the older folders.
    Before any batch was written it returns no rows, with ``schema`` when given.
    """
    snapshot, upto = _snapshot(spark, output_dir)
    if not _has_batches(spark, output_dir):
        if snapshot is not None:
            return snapshot.drop("batch_id")
        if schema is None:
            raise FileNotFoundError(f"no batches written under {output_dir}")
        return spark.createDataFrame([], schema)
    written = spark.read.parquet(output_dir).filter(F.col("batch_id") > upto)
    rows = written if snapshot is None else snapshot.unionByName(written.select(*snapshot.columns))
    return _newest(rows, key).drop("batch_id")


def compacted_updates(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest snapshot written by ``compact_updates``."""
    snapshot, _ = _snapshot(spark, output_dir)
    if snapshot is None:
        raise FileNotFoundError(f"no snapshot of {output_dir}")
    return snapshot.drop("batch_id")


def compact_updates(spark: SparkSession, output_dir: str, key: str = KEY, rows_per_file: int = 1_000_000) -> int:
    """Fold every batch written so far into a snapshot of the newest row per key; returns its last batch id.

    Readers then skip the folded batch folders, so reading the current rows
    costs the number of keys plus recent updates, not every update ever made.
    Nothing is deleted; a snapshot counts once its ``_SUCCESS`` marker exists.
    It has one file, and one more for every ``rows_per_file`` keys.
    """
    snapshot, upto = _snapshot(spark, output_dir)
    written = spark.read.parquet(output_dir)
    last = written.agg(F.max("batch_id")).first()[0]
    if last is None or last <= upto:
        return upto
    fresh = written.filter((F.col("batch_id") > upto) & (F.col("batch_id") <= last))
    rows = fresh if snapshot is None else snapshot.unionByName(fresh.select(*snapshot.columns))
    files = 1 + rows.select(key).distinct().count() // rows_per_file
    _newest(rows, key).coalesce(files).write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}_snapshots/upto={last}")
    return last


def streaming_user_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 8,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep per-subscriber totals as state and write the updated subscribers after each batch.

    There is no watermark: a row is never dropped for arriving late, and the
    state holds one entry per subscriber.
    """
    _use_rocksdb_state(spark)
    clean = cleaning.clean_log(read_log_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger))
    rollup = features.user_rollup(clean)
    writer = (
        rollup.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_batch_writer(output_dir, features.fill_rollup))
    )
    return _run(writer, processing_time)


def current_user_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest feature row of every subscriber written by ``streaming_user_features``."""
    schema = "user_id string, total_call_duration double, avg_data_usage double, total_complaints bigint, label int"
    return latest_per_key(spark, output_dir, schema=schema).select(
        KEY, "total_call_duration", "avg_data_usage", "total_complaints", "label"
    )


def streaming_hourly_usage(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 8,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep events, call minutes, data volume and complaints per UTC hour, each event counted once however often it is delivered.

    Rows are one event if they agree in all columns of the log but the delivery
    time. There is no watermark, as a file may be delivered again at any time:
    the state holds every event's columns, on disk. Infinite readings add
    nothing. Events without a time form an hour of their own.
    """
    _use_rocksdb_state(spark)
    log = read_log_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    events = cleaning.fill_measures(cleaning.drop_null_keys(log).select(*EVENT_LOG_COLUMNS).dropDuplicates())

    def total(measure: str) -> Column:
        value = F.col(measure).cast("double")
        return F.sum(F.when(F.abs(value) == float("inf"), 0.0).otherwise(value))

    hour = F.timestamp_seconds(F.floor(F.unix_micros(TIME) / 3_600_000_000) * 3600)
    hourly = events.groupBy(hour.alias("hour_start")).agg(
        F.count("*").alias("events"), total(CALLS).alias("call_minutes"), total(USAGE).alias("data_mb"), F.sum(COMPLAINT).alias("complaints")
    )
    writer = hourly.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(_batch_writer(output_dir))
    return _run(writer, processing_time)


def current_hourly_usage(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest totals of every hour written by ``streaming_hourly_usage``."""
    schema = "hour_start timestamp, events bigint, call_minutes double, data_mb double, complaints bigint"
    return latest_per_key(spark, output_dir, "hour_start", schema)


def streaming_validation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 8,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running validation counts over the raw log; each batch writes the counts so far."""
    stream = read_log_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    aggs, _ = quality.validation_aggregates(stream.select(*EVENT_LOG_COLUMNS), streaming=True)
    counts = stream.agg(*aggs)
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_batch_writer(output_dir))
    )
    return _run(writer, processing_time)


def current_validation(spark: SparkSession, output_dir: str, like: DataFrame) -> DataFrame:
    """The 17 validation rows from the latest counts written by ``streaming_validation``."""
    written = spark.read.parquet(output_dir)
    latest = written.filter(F.col("batch_id") == written.agg(F.max("batch_id")).first()[0]).drop("batch_id")
    _, labels = quality.validation_aggregates(like.select(*EVENT_LOG_COLUMNS))
    return quality.unpivot_counts(latest, labels)


def streaming_scoring(
    spark: SparkSession,
    source_dir: str,
    artifact: PipelineModel,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 8,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep per-subscriber totals of next month's log and rescore the updated subscribers each batch.

    Scoring uses the saved artifact's stages after its roll-up, applied to the
    streamed roll-up, so a subscriber's score always reflects all its rows so far.
    """
    _use_rocksdb_state(spark)
    schema = StructType([f for f in USAGE_LOG_SCHEMA.fields if f.name != CHURN])
    stream = read_log_stream(spark, source_dir, schema, max_files_per_trigger)
    clean = cleaning.clean_log(churn_model.with_label_column(stream))
    rollup = features.user_rollup(clean)

    def score(batch: DataFrame) -> DataFrame:
        return churn_model.score_features(artifact, features.fill_rollup(batch))

    writer = (
        rollup.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_batch_writer(output_dir, score))
    )
    return _run(writer, processing_time)


def current_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest score of every subscriber written by ``streaming_scoring``."""
    schema = (
        "user_id string, total_call_duration double, avg_data_usage double, total_complaints bigint, "
        "churn_probability double, prediction double"
    )
    return latest_per_key(spark, output_dir, schema=schema).select(
        KEY, "total_call_duration", "avg_data_usage", "total_complaints", "churn_probability", "prediction"
    )


def streaming_csv_ingest(
    spark: SparkSession,
    landing_root: str,
    output_dir: str,
    checkpoint_dir: str,
    glob: str = "*.csv",
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Pick up landed CSV files, type and clean their rows, append them to a date-partitioned table.

    The file source records every file it has read in the checkpoint, so each
    file is read once, also after a restart or when it lands again. Its lines
    are told apart as in the batch jobs. A micro-batch takes ``BYTES_PER_BATCH``
    of files, or ``max_files_per_trigger`` files if given, and adds one file to
    each date that it has rows for.
    """
    _list_files_in_few_tasks(spark)
    limit = ("maxBytesPerTrigger", BYTES_PER_BATCH) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    files = (
        spark.readStream.option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .option(*limit)
        .option("maxFileAge", MAX_FILE_AGE)
        .text(landing_root, wholetext=True)
    )
    lines = landed_csv.lines_of_files(files.select(F.lit(None).cast("string").alias("file"), "value"))
    typed = landed_csv.data_lines(lines).select(*landed_csv.typed_columns("raw_"))
    clean = cleaning.clean_log(typed)
    dated = clean.select(*EVENT_LOG_COLUMNS, utc_date(F.col(TIME)).alias("event_date"))
    writer = (
        dated.repartition("event_date")
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("event_date")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", output_dir)
    )
    return _run(writer, processing_time)
