"""Compaction of a streamed log, over small made-up CSV files: no row changes, whatever happens in between."""

import os

import pytest
from pyspark.sql import functions as F

from churnflow.streaming import compaction, jobs
from tests.helpers import normalized

HEADER = "user_id,timestamp,call_duration_mins,data_usage_mb,complaint_flag,churn_label"


def _land(folder, name, days):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.csv", "w") as f:
        f.write("\n".join([HEADER, *[f"U{i % 3},{f'2026-03-{day:02} 10:00:00' if day else ''},{i},2,0,0" for day in days for i in range(5)]]))


def _stream(spark, base):
    jobs.streaming_csv_ingest(spark, f"{base}/landing", f"{base}/log table", f"{base}/ck", max_files_per_trigger=1)


def test_compaction_keeps_all_rows_while_the_stream_goes_on(spark, scratch, monkeypatch):
    table = f"{scratch}/log table"
    for name, days in (("a", [1, 2, 0]), ("b", [1, 2]), ("c", [1, 1, 0])):
        _land(f"{scratch}/landing", name, days)
    _stream(spark, scratch)
    streamed = lambda: normalized(spark.read.schema(compaction.LOG_SCHEMA).parquet(table).select(*compaction.LOG_SCHEMA.names).collect())
    read = lambda: normalized(compaction.read_streamed_log(spark, table).collect())
    files = lambda: {r[0]: r[1] for r in compaction.compacted_log(spark, table).select("event_date", F.input_file_name().alias("file")).groupBy("event_date").agg(F.count_distinct("file")).collect()}
    before = streamed()
    assert sum(before.values()) == 40 and read() == before

    # A run that stops before its last step changes nothing.
    create = type(spark).createDataFrame

    def stop(session, data, schema=None, *args, **kwargs):
        if schema == compaction.TAKEN_IN and data:
            raise KeyboardInterrupt
        return create(session, data, schema, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(type(spark), "createDataFrame", stop)
        compaction.compact_log(spark, table)
    assert read() == before and compaction.compacted_log(spark, table).count() == 0

    assert compaction.compact_log(spark, table) > 3
    assert read() == streamed() == before == normalized(compaction.compacted_log(spark, table).collect())
    assert len(files()) == 3 and set(files().values()) == {1}
    assert compaction.compact_log(spark, table) == 0

    # Files that arrive later are read at once, and only their dates are written again.
    _land(f"{scratch}/landing", "d", [2, 3])
    _stream(spark, scratch)
    assert sum(read().values()) == 50 and read() == streamed()
    assert compaction.compact_log(spark, table, rows_per_file=4) == 2
    assert read() == streamed() == normalized(compaction.compacted_log(spark, table).collect())
    counts = {str(day): n for day, n in files().items()}
    assert counts["None"] == counts["2026-03-01"] == 1 and counts["2026-03-02"] <= 1 + 15 // 4
