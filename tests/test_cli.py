"""The command-line jobs run on the active session."""

import os

from churnflow.cli import main


def test_generate_then_fit_and_score(spark, scratch, data_dir):
    main(["generate", f"{scratch}/mock", "--rows", "3000", "--seed", "3"])
    assert spark.read.option("header", True).csv(f"{scratch}/mock").count() == 3000
    sf = f"{data_dir}/sf0.001"
    main(["fit", sf, f"{scratch}/model"])
    main(["score", f"{scratch}/model", sf, f"{scratch}/scores"])
    scores = spark.read.parquet(f"{scratch}/scores")
    assert scores.count() == scores.select("user_id").distinct().count() > 0


def test_next_30_days_scores_and_ranking(spark, scratch, data_dir):
    import pytest
    from pyspark.sql import functions as F

    sf = f"{data_dir}/sf0.001"
    main(["next-30-days", sf, f"{scratch}/scores"])
    main(["at-risk", f"{scratch}/scores", f"{scratch}/ranked", "--top", "5"])
    scores, ranked = spark.read.parquet(f"{scratch}/scores"), spark.read.parquet(f"{scratch}/ranked")
    users = spark.read.parquet(f"{sf}/scoring_events.parquet").where("user_id is not null").select("user_id").distinct()
    assert scores.count() == users.count() == scores.join(users, "user_id").count()
    assert scores.where(F.col("churn_probability").between(0, 1)).count() == scores.count()
    assert 0 < ranked.count() <= 5
    with pytest.raises(ValueError, match="label window"):
        main(["next-30-days", sf, f"{scratch}/never", "--cutoff", "2100-01-01"])
    assert not os.path.exists(f"{scratch}/never")


def test_checked_labels_and_hourly_usage(spark, scratch, data_dir):
    from churnflow.streaming.jobs import current_hourly_usage

    log = spark.read.parquet(f"{data_dir}/sf0.001/usage_events.parquet")
    main(["audit-labels", f"{data_dir}/sf0.001", f"{scratch}/labels"])
    assert spark.read.parquet(f"{scratch}/labels").count() > 0
    log.repartition(1).write.parquet(f"{scratch}/in/d1")
    main(["stream-hourly", f"{scratch}/in", f"{scratch}/hours", f"{scratch}/ck"])
    main(["compact", f"{scratch}/hours", "--key", "hour_start"])
    events = log.drop("received_at").where("user_id is not null").distinct().count()
    assert sum(r["events"] for r in current_hourly_usage(spark, f"{scratch}/hours").collect()) == events


def test_merge_again_leaves_the_stored_features_as_they_are(spark, scratch, data_dir):
    from churnflow.plans.incremental import stored_features
    from churnflow.plans.usage_queries import user_features
    from tests.helpers import assert_same

    sf = f"{data_dir}/sf0.001"
    for _ in range(2):
        main(["merge", sf, f"{scratch}/store"])
        assert_same(stored_features(spark, f"{scratch}/store"), user_features(spark, sf).collect())


def test_validate_landed_files(spark, scratch, capsys):
    os.makedirs(f"{scratch}/landing/d", exist_ok=True)
    with open(f"{scratch}/landing/d/f.csv", "w", encoding="utf-8") as fh:
        fh.write("user_id,timestamp,call_duration_mins,data_usage_mb,complaint_flag,churn_label\nU1,,1,2,0,0\nU2,x\n")
    main(["validate", scratch])
    out = capsys.readouterr().out
    assert "malformed" in out and "header_mismatch" in out


def test_a_missing_landing_folder_stops_the_job(spark, scratch):
    import pytest

    with pytest.raises(Exception):
        main(["ingest", f"{scratch}/nothing-here"])


def test_stream_features_processes_landed_files(spark, scratch):
    import datetime as dt

    from churnflow.sources.schema import USAGE_LOG_SCHEMA

    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [("U1", t, 1.0, 2.0, 0, 1, t), ("U1", t, 3.0, None, 1, 0, t), ("U2", t, None, 4.0, None, None, t)]
    spark.createDataFrame(rows, USAGE_LOG_SCHEMA).write.parquet(f"{scratch}/in/d1")
    main(["stream-features", f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"])
    from churnflow.streaming.jobs import current_user_features

    main(["compact", f"{scratch}/out"])
    got = {r.user_id: tuple(r)[1:] for r in current_user_features(spark, f"{scratch}/out").collect()}
    assert got == {"U1": (4.0, 1.0, 1, 1), "U2": (0.0, 4.0, 0, 0)}
