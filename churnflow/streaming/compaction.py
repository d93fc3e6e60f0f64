"""Scheduled compaction of streamed tables: few large files instead of many small ones, while the streams go on.

A stream's own files are never touched, as its sink keeps a log of them. The
compacted copy lies beside the table, in ``<table>_compacted``. Each run writes
only the dates for which files arrived since the last one, into a folder of its
own, and then adds one file to the list of what it took in. A run counts from
that moment; one that stops midway changes nothing for readers. One run at a
time may compact a table.

Readers use ``read_streamed_log``: compacted dates, and the files that arrived
since. Files on the list aren't read again, so a retention rule may delete them.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnflow.sources.schema import EVENT_LOG_COLUMNS, USAGE_LOG_SCHEMA
from churnflow.streaming import jobs

#: A date with n rows gets at most 1 + n / ROWS_PER_FILE files.
ROWS_PER_FILE = 1_000_000
LOG_SCHEMA = StructType([f for f in USAGE_LOG_SCHEMA.fields if f.name in EVENT_LOG_COLUMNS]).add("event_date", "date")
#: For every file taken in: the number and name of the run that did, and the file's date.
TAKEN_IN = "number long, run string, event_date date, file string"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _taken_in(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.schema(TAKEN_IN).parquet(f"{table}_compacted/taken_in")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], TAKEN_IN)


def _read(spark: SparkSession, base: str, paths: list[str]) -> DataFrame:
    """The log's rows in these files or folders under ``base``."""
    if not paths:
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).option("basePath", base).parquet(*paths).select(*LOG_SCHEMA.names)


def _arrived(spark: SparkSession, table: str) -> DataFrame:
    """Rows of the files that the stream has committed and no run has taken in."""
    committed = spark.read.schema(LOG_SCHEMA).parquet(table).inputFiles()
    files = spark.createDataFrame([(f,) for f in committed], "file string").join(_taken_in(spark, table), "file", "left_anti")
    return _read(spark, table, [unquote(r["file"]) for r in files.collect()])


def compacted_log(spark: SparkSession, table: str, dates: list | None = None) -> DataFrame:
    """The compacted rows of a streamed log, of all dates or of ``dates``. Each date is read from the last run that wrote it."""
    newest = _taken_in(spark, table).groupBy("event_date").agg(F.max_by("run", "number").alias("run")).collect()
    chosen = [r for r in newest if dates is None or r["event_date"] in dates]
    return _read(spark, f"{table}_compacted/rows", [f"{table}_compacted/rows/run={r['run']}/event_date={r['event_date'] or NO_DATE}" for r in chosen])


def read_streamed_log(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a log written by ``streaming_csv_ingest``, whether compacted or not."""
    return compacted_log(spark, table).unionByName(_arrived(spark, table))


def compact_log(spark: SparkSession, table: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Take the files that arrived since the last run into the compacted dates; returns how many there were.

    A date's rows are dealt over as many files as it needs by a hash of the
    row, so a busy date is written by several tasks.
    """
    arrived = _arrived(spark, table)
    taken = arrived.select("event_date", F.input_file_name().alias("file")).distinct().collect()
    if not taken:
        return 0
    number = (_taken_in(spark, table).agg(F.max("number")).first()[0] or 0) + 1
    run = f"{number}-{uuid.uuid4().hex[:12]}"
    rows = arrived.unionByName(compacted_log(spark, table, list({r["event_date"] for r in taken})))
    files = rows.groupBy(F.col("event_date").alias("_date")).agg((F.floor(F.count("*") / rows_per_file) + 1).alias("_files"))
    dealt = rows.join(F.broadcast(files), F.col("event_date").eqNullSafe(F.col("_date")))  # one small row for each date
    dealt = dealt.repartition("event_date", F.pmod(F.xxhash64(*LOG_SCHEMA.names), "_files")).drop("_date", "_files")
    dealt.write.partitionBy("event_date").parquet(f"{table}_compacted/rows/run={run}")
    listed = spark.createDataFrame([(number, run, r["event_date"], r["file"]) for r in taken], TAKEN_IN)
    listed.coalesce(1).write.mode("append").parquet(f"{table}_compacted/taken_in")  # a single file appears all at once
    return len(taken)


def compact_streamed_tables(spark: SparkSession, usage_log: str, user_updates: str) -> DataFrame:
    """Compact a streamed log and streamed subscriber updates, and count what is stored now.

    One row for each date of ``usage_log`` and one, without a date, for
    ``user_updates``, of which only each subscriber's current row is kept.
    """
    compact_log(spark, usage_log)
    jobs.compact_updates(spark, user_updates)
    tables = {"usage_log": compacted_log(spark, usage_log), "user_updates": jobs.compacted_updates(spark, user_updates).withColumn("event_date", F.lit(None).cast("date"))}
    stored = [rows.select(F.lit(name).alias("table_name"), "event_date", F.input_file_name().alias("file")) for name, rows in tables.items()]
    return stored[0].unionByName(stored[1]).groupBy("table_name", "event_date").agg(F.count("*").alias("rows"), F.count_distinct("file").alias("files"))
