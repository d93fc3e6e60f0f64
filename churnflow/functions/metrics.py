"""Classification metrics computed as Spark aggregates.

The exact area under the ROC curve is the tie-aware rank statistic: for each
distinct score, positives at that score beat every negative below it and tie
with the negatives at it. Scores are first grouped (one row per distinct
score), then the negatives below each score come from a range-split prefix
sum, so no step orders the whole table in one task.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnflow.functions.ordered import add_sums_below
from churnflow.plans.storage import materialize


def score_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    """One row per distinct score with the number of positive and negative rows."""
    return scored.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).cast("bigint").alias("pos"),
        F.count_if(F.col(label) == 0).cast("bigint").alias("neg"),
    )


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row: exact tie-aware AUC, positives P and negatives N; AUC is null when P or N is 0."""
    distinct_scores = materialize(score_counts(scored, score, label), "score-counts")
    return _area(add_sums_below(distinct_scores, "score", ["neg"]))


def _area(counts: DataFrame) -> DataFrame:
    """The AUC from the positives and negatives at each score and the negatives below it."""
    wins = F.sum(F.col("pos").cast("double") * (F.col("neg_below").cast("double") + 0.5 * F.col("neg")))
    agg = counts.agg(
        wins.alias("wins"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(
        F.when(pairs > 0, F.col("wins") / pairs).alias("auc"),
        "positives",
        "negatives",
    )


def roc_auc_binned(scored: DataFrame, score: str = "score", label: str = "label", bins: int = 1000) -> DataFrame:
    """AUC from the ROC curve through at most ``bins`` points, by the trapezoid rule.

    Cut points come from a quantile sketch of the score; each bin merges a
    run of consecutive sorted scores (equal scores always share a bin). The
    trapezoid area through the bins' cumulative counts is the tie-aware rank
    statistic over the bins, of which there are few enough for one task. The
    counts are exact; the AUC is null when one class is absent.
    """
    rows = scored.select(F.col(score).cast("double").alias("_score"), F.col(label).alias("_label"))
    cuts = rows.agg(F.percentile_approx("_score", [i / bins for i in range(1, bins)], 10 * bins)).first()[0] or []
    bounds = sorted({c for c in cuts if math.isfinite(c)})
    if bounds:
        splits = [-math.inf, *bounds, math.inf]
        rows = Bucketizer(splits=splits, inputCol="_score", outputCol="_bin", handleInvalid="keep").transform(rows)
    else:
        rows = rows.withColumn("_bin", F.lit(0.0))
    below = F.sum("neg").over(Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1))
    return _area(score_counts(rows, "_bin", "_label").withColumn("neg_below", F.coalesce(below, F.lit(0))))


def accuracy(predicted: DataFrame, prediction: Column | str = "prediction", label: str = "label") -> DataFrame:
    """One row: accuracy = correct / users (null when there are none), correct, users."""
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    agg = predicted.agg(
        F.count_if(pred.cast("double") == F.col(label).cast("double")).cast("bigint").alias("correct"),
        F.count(F.lit(1)).cast("bigint").alias("users"),
    )
    return agg.select(
        F.when(F.col("users") > 0, F.col("correct") / F.col("users")).cast("double").alias("accuracy"),
        "correct",
        "users",
    )


def label_balance(features: DataFrame, label: str = "label") -> DataFrame:
    """One row per label that occurs: label, users, share of all users."""
    per_label = features.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("users"))
    everyone = F.sum("users").over(Window.partitionBy(F.lit(0)))  # over the few result rows
    return per_label.select(F.col(label).cast("int").alias("label"), "users", (F.col("users") / everyone).cast("double").alias("share"))


def majority_rate(labels: DataFrame, label: str = "label") -> Column:
    """Aggregate expression: the larger label share, null for no rows."""
    ones = F.count_if(F.col(label) == 1)
    total = F.count(F.lit(1))
    return F.when(total > 0, F.greatest(ones, total - ones) / total).cast("double")
