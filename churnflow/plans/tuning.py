"""The forest's size and depth chosen by cross-validation."""

from __future__ import annotations

from itertools import product
from multiprocessing.pool import ThreadPool
from statistics import fmean

from pyspark import inheritable_thread_target
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.functions.columns import seeded_hash_bucket
from churnflow.operators.splits import in_test_set
from churnflow.plans import model as churn_model
from churnflow.plans.storage import materialize
from churnflow.sources.schema import KEY, LABEL

TUNING_COLUMNS = "num_trees int, max_depth int, mean_auc double, chosen boolean, test_auc double"
#: Seed of the cut into parts; the split into training and test users has its own.
PARTS_SEED = 7


def _auc(model, vectors: DataFrame) -> float | None:
    """The exact area under the ROC curve, null unless both labels occur."""
    if vectors.select(LABEL).distinct().count() < 2:
        return None
    # Without bins, every different score is a point of the curve.
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=LABEL, numBins=0).evaluate(model.transform(vectors))


def tune_forest(users: DataFrame, model_path: str, trees: tuple[int, ...] = (20, 50, 100), depths: tuple[int, ...] = (3, 5, 8), parts: int = 3, at_once: int = 4) -> DataFrame:
    """One row for each forest: its mean AUC over the parts of the training users, and the winner's AUC on test users.

    All candidates share the parts. The highest mean wins, ties go to fewer
    trees and then to less depth. The winner is fitted again on all training
    users and saved at ``model_path``. ``at_once`` fits share the cluster. A
    part whose training or scoring side lacks a label is left out.
    """
    assigned = churn_model.model_vectors(users).withColumns({"part": seeded_hash_bucket(KEY, PARTS_SEED, parts), "in_test": in_test_set()})
    vectors = materialize(assigned, "tuning")
    train, test = vectors.where("NOT in_test"), vectors.where("in_test")
    grid = list(product(trees, depths))

    def score(job: tuple[tuple[int, int], int]) -> float | None:
        (num_trees, max_depth), part = job
        learned, held = train.where(F.col("part") != part), train.where(F.col("part") == part)
        if learned.isEmpty():
            return None
        return _auc(churn_model.fit_forest(learned, num_trees=num_trees, max_depth=max_depth), held)

    with ThreadPool(at_once) as pool:
        scores = pool.map(inheritable_thread_target(users.sparkSession)(score), product(grid, range(parts)), chunksize=1)
    means = []
    for i in range(len(grid)):
        known = [auc for auc in scores[i * parts : (i + 1) * parts] if auc is not None]
        means.append(fmean(known) if known else None)
    best = min(range(len(grid)), key=lambda i: (means[i] is None, -(means[i] or 0.0), grid[i]))
    test_auc = None
    if not train.isEmpty():
        winner = churn_model.fit_artifact(features=train.drop("features", "part", "in_test", *churn_model.MODEL_INPUTS), num_trees=grid[best][0], max_depth=grid[best][1])
        churn_model.save_artifact(winner, model_path)
        test_auc = _auc(winner.stages[-1], test)
    rows = [(*grid[i], means[i], i == best, test_auc if i == best else None) for i in range(len(grid))]
    return users.sparkSession.createDataFrame(rows, TUNING_COLUMNS)
