"""Streaming jobs on small made-up deliveries: results equal the batch operators,
also across a stop and restart, and compaction keeps the current rows."""

import datetime as dt
import os
import time

from churnflow.operators import cleaning, features, quality
from churnflow.sources.schema import USAGE_LOG_SCHEMA
from churnflow.streaming import jobs

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _rows(day: int):
    t = T0 + dt.timedelta(days=day)
    return [
        ("USER_1", t, 1.5, 10.0, 0, 0, t),
        ("USER_1", t, None, float("nan"), None, 1, t),
        ("USER_999", t, 0.25, 2.0, 1, None, t),
        (None, t, 3.0, 3.0, 0, 0, t),
        (f"USER_{day}", None, 2.0, None, 2, None, t),
        (" USER_1", t, -1.0, float("inf"), -1, 0, t),
    ]


def _deliver(spark, folder, day):
    spark.createDataFrame(_rows(day), USAGE_LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/day={day}")


def _all(spark, days):
    return spark.createDataFrame([r for d in days for r in _rows(d)], USAGE_LOG_SCHEMA)


def _same(a, b):
    def norm(rows):
        return sorted((tuple("nan" if isinstance(x, float) and x != x else x for x in r) for r in rows), key=repr)

    assert norm(a.collect()) == norm(b.collect())


def test_running_rollup_and_validation_survive_restart(spark, scratch):
    src = os.path.join(scratch, "in")
    for day in (0, 1):
        _deliver(spark, src, day)
    jobs.streaming_user_features(spark, src, f"{scratch}/users", f"{scratch}/ck-u", max_files_per_trigger=1)
    jobs.streaming_validation(spark, src, f"{scratch}/counts", f"{scratch}/ck-v", max_files_per_trigger=1)
    jobs.streaming_ingest(spark, src, f"{scratch}/clean", f"{scratch}/ck-i", max_files_per_trigger=1)
    for day in (2, 3, 4):
        _deliver(spark, src, day)
    jobs.streaming_user_features(spark, src, f"{scratch}/users", f"{scratch}/ck-u", max_files_per_trigger=2)
    jobs.streaming_validation(spark, src, f"{scratch}/counts", f"{scratch}/ck-v", max_files_per_trigger=2)
    jobs.streaming_ingest(spark, src, f"{scratch}/clean", f"{scratch}/ck-i", max_files_per_trigger=2)

    everything = _all(spark, range(5))
    _same(jobs.current_user_features(spark, f"{scratch}/users"), features.user_features(cleaning.clean_log(everything)))
    _same(jobs.current_validation(spark, f"{scratch}/counts", everything), quality.validate_log(everything))
    _same(spark.read.parquet(f"{scratch}/clean").select(*USAGE_LOG_SCHEMA.fieldNames()), cleaning.clean_log(everything))


def test_compaction_keeps_the_current_rows(spark, scratch):
    src = os.path.join(scratch, "in")
    for day in (0, 1, 2):
        _deliver(spark, src, day)
    out, ck = f"{scratch}/users", f"{scratch}/ck"
    jobs.streaming_user_features(spark, src, out, ck, max_files_per_trigger=1)
    before = jobs.current_user_features(spark, out).collect()
    assert jobs.compact_updates(spark, out) >= 2
    _same(jobs.current_user_features(spark, out), spark.createDataFrame(before))
    _deliver(spark, src, 3)
    jobs.streaming_user_features(spark, src, out, ck, max_files_per_trigger=1)
    expected = features.user_features(cleaning.clean_log(_all(spark, range(4))))
    _same(jobs.current_user_features(spark, out), expected)
    jobs.compact_updates(spark, out)
    _same(jobs.current_user_features(spark, out), expected)


def test_current_rows_before_any_batch_are_empty(spark, scratch):
    assert jobs.current_user_features(spark, f"{scratch}/nothing").count() == 0
    assert jobs.current_scores(spark, f"{scratch}/nothing").columns[-1] == "prediction"


def _aged(folder, days):
    """Set the files' times back, as when an old backlog lands late."""
    then = time.time() - days * 86400
    for name in os.listdir(folder):
        os.utime(os.path.join(folder, name), (then, then))


def test_late_files_are_read_and_returning_ones_are_not(spark, scratch):
    src = os.path.join(scratch, "in")
    _deliver(spark, src, 0)
    _aged(f"{src}/day=0", 20)
    _deliver(spark, src, 1)
    jobs.streaming_ingest(spark, src, f"{scratch}/clean", f"{scratch}/ck", max_files_per_trigger=1)
    _deliver(spark, src, 2)
    _aged(f"{src}/day=2", 10)
    _aged(f"{src}/day=0", 0)
    jobs.streaming_ingest(spark, src, f"{scratch}/clean", f"{scratch}/ck", max_files_per_trigger=1)
    assert spark.read.parquet(f"{scratch}/clean").count() == cleaning.clean_log(_all(spark, [0, 1, 2])).count()


def test_late_csv_files_are_read(spark, scratch):
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    for name, age in (("a.csv", 0), ("b.csv", 10)):
        with open(f"{src}/{name}", "w") as f:
            f.write("user_id,timestamp,call_duration_mins,data_usage_mb,complaint_flag,churn_label\nUSER_1,2026-03-04 10:00:00,1,2,0,0\n")
        then = time.time() - age * 86400
        os.utime(f"{src}/{name}", (then, then))
        jobs.streaming_csv_ingest(spark, src, f"{scratch}/out", f"{scratch}/ck")
    assert spark.read.parquet(f"{scratch}/out").count() == 2


def test_many_small_csv_files_share_a_batch(spark, scratch):
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    for i in range(40):
        with open(f"{src}/{i}.csv", "w") as f:
            f.write("user_id,timestamp,call_duration_mins,data_usage_mb,complaint_flag,churn_label\n")
            f.writelines(f"USER_{i},2026-03-0{day} 10:00:00,1,2,0,0\n" for day in (1, 2))
    jobs.streaming_csv_ingest(spark, src, f"{scratch}/out", f"{scratch}/ck")
    table = spark.read.parquet(f"{scratch}/out")
    assert table.distinct().count() == table.count() == 80
    assert len(table.inputFiles()) == 2  # one for each date


def test_many_csv_files_are_looked_up_in_few_tasks(spark, scratch):
    files = 4 * spark.sparkContext.defaultParallelism + 40
    os.makedirs(f"{scratch}/in")
    for i in range(files):
        with open(f"{scratch}/in/{i}.csv", "w") as f:
            f.write(f"header\nU{i},2026-03-01 10:00:00,1,2,0,0")
    query = jobs.streaming_csv_ingest(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) < files
    assert spark.read.parquet(f"{scratch}/out").count() == files


def test_hourly_usage_counts_repeated_deliveries_once(spark, scratch):
    src = os.path.join(scratch, "in")
    _deliver(spark, src, 0)
    jobs.streaming_hourly_usage(spark, src, f"{scratch}/hours", f"{scratch}/ck-h", max_files_per_trigger=1)
    _deliver(spark, src, 1)
    _all(spark, [0]).coalesce(1).write.parquet(f"{src}/again")
    jobs.streaming_hourly_usage(spark, src, f"{scratch}/hours", f"{scratch}/ck-h", max_files_per_trigger=1)
    rows = {r["hour_start"] and r["hour_start"].astimezone(dt.timezone.utc): tuple(r)[1:] for r in jobs.current_hourly_usage(spark, f"{scratch}/hours").collect()}
    hour = (4, 0.75, 12.0, 0)
    assert rows == {T0: hour, T0 + dt.timedelta(days=1): hour, None: (2, 4.0, 0.0, 4)}
