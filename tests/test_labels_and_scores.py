"""Checked churn labels, calibrated scores and tuned forests against plain versions over small made-up rows."""

import datetime as dt
import math
import random

from churnflow.operators.label_audit import checked_labels
from churnflow.plans import model as churn_model
from churnflow.plans import outcome_queries as oq
from churnflow.plans.calibration import apply_calibration, calibrate
from churnflow.plans.tuning import tune_forest
from tests.helpers import assert_same, duck_rows

UTC = dt.timezone.utc
MARCH = dt.datetime(2026, 3, 1, tzinfo=UTC)
LOG = "user_id string, timestamp timestamp, churn_label int"


def test_marks_are_wrong_only_after_more_than_thirty_days(spark):
    def after(days, seconds=0):
        return MARCH + dt.timedelta(days=days, seconds=seconds)

    log = [("exact", after(0), 1), ("late", after(0), 1), ("late", after(1), 1), ("late", after(1), 1), ("quiet", after(5), None), ("reset", dt.datetime(1970, 1, 1, tzinfo=UTC), 1), (None, after(0), 1), ("none", None, 1)]
    later = [("exact", after(30), 0), ("late", after(30, 1), 0), ("new", after(40), 0), ("quiet", None, 0)]
    rows = checked_labels(spark.createDataFrame(log, LOG), [spark.createDataFrame(later, LOG)]).collect()
    got = {r["user_id"]: (r["marks"], r["wrong_marks"], r["checked_label"]) for r in rows}
    assert got == {"exact": (1, 0, 1), "late": (3, 1, 1), "quiet": (0, 0, 0)}


def test_checked_labels_equal_sql(spark, sf001):
    assert_same(oq.churn_label_audit_job(spark, sf001), duck_rows(sf001, oq.CHURN_LABEL_AUDIT_SQL))


def _never_falling(points):
    """Least squares by pooling neighbours: {score: value}."""
    blocks = []
    for score in sorted({s for s, _ in points}):
        labels = [y for s, y in points if s == score]
        blocks.append([[score], sum(labels), len(labels)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            scores, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + scores, blocks[-1][1] + total, blocks[-1][2] + n]
    return {s: total / n for scores, total, n in blocks for s in scores}


def test_calibration_equals_a_plain_version(spark, scratch):
    draw = random.Random(5)
    points = [(s, int(draw.random() < s * s)) for s in (draw.randrange(0, 60) / 60 for _ in range(900))]
    scored = spark.createDataFrame([(f"u{i}", s, y) for i, (s, y) in enumerate(points)], "user_id string, churn_probability double, label int").repartition(5)
    rows, want = calibrate(scored, f"{scratch}/calibration").collect(), _never_falling(points)
    assert len(rows) == 900
    assert all(math.isclose(r["calibrated_probability"], want[r["churn_probability"]], abs_tol=1e-9) for r in rows)
    assert math.isclose(sum(r["calibrated_probability"] for r in rows), sum(y for _, y in points), abs_tol=1e-6)
    assert apply_calibration(scored.select("churn_probability"), f"{scratch}/calibration").count() == 900
    assert calibrate(scored.limit(0), f"{scratch}/none").count() == 0


def test_tuning_chooses_the_best_mean_once(spark, scratch):
    draw = random.Random(9)
    users = [(f"u{i}", draw.random() * 100, draw.random(), draw.randrange(3)) for i in range(400)]
    rows = [(*u, int(u[1] > 60)) for u in users]
    schema = "user_id string, total_call_duration double, avg_data_usage double, total_complaints bigint, label int"
    got = tune_forest(spark.createDataFrame(rows, schema), f"{scratch}/model", trees=(3, 5), depths=(2,)).collect()
    assert [(r["num_trees"], r["max_depth"]) for r in got] == [(3, 2), (5, 2)]
    chosen = [r for r in got if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["mean_auc"] == max(r["mean_auc"] for r in got) and chosen[0]["test_auc"] > 0.9
    one_label = [(*u, 0) for u in users]
    assert [r["chosen"] for r in tune_forest(spark.createDataFrame(one_label, schema), f"{scratch}/other", trees=(3, 5), depths=(2,)).collect()] == [True, False]


def test_keeping_nodes_between_levels_gives_the_same_trees(spark):
    draw = random.Random(3)
    users = [(f"u{i}", draw.random() * 100, draw.random(), draw.randrange(3), int(draw.random() < 0.4)) for i in range(500)]
    schema = "user_id string, total_call_duration double, avg_data_usage double, total_complaints bigint, label int"
    vectors = churn_model.with_binary_label(churn_model.model_vectors(spark.createDataFrame(users, schema)))
    forest = churn_model.forest(num_trees=5, max_depth=6)
    assert forest.getCacheNodeIds()
    trees = [f.fit(vectors).toDebugString.split("\n", 1)[1] for f in (forest, forest.copy().setCacheNodeIds(False))]
    assert trees[0] == trees[1]
