"""Churn scores turned into chances that hold, by what scored subscribers did next."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.sources.schema import LABEL

SCORE, CALIBRATED = "churn_probability", "calibrated_probability"


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """The never falling function of the score with the least squared distance to the labels.

    Users with equal scores enter as one weighted point, so the fit costs the
    number of different scores.
    """
    points = scored.groupBy(SCORE).agg(F.avg(LABEL).alias("share"), F.count("*").cast("double").alias("users"))
    return IsotonicRegression(featuresCol=SCORE, labelCol="share", weightCol="users", predictionCol=CALIBRATED).fit(points)


def calibrate(scored: DataFrame, path: str) -> DataFrame:
    """Fit a calibration, save it at ``path`` for later scoring runs, and add ``calibrated_probability``.

    Without users there is nothing to fit or save, and the result is empty.
    """
    if scored.isEmpty():
        return scored.withColumn(CALIBRATED, F.lit(None).cast("double"))
    fit_calibration(scored).write().save(path)
    return apply_calibration(scored, path)


def apply_calibration(scores: DataFrame, path: str) -> DataFrame:
    """``scores`` with ``calibrated_probability`` from a saved calibration; between known scores it is interpolated."""
    return IsotonicRegressionModel.load(path).transform(scores)
