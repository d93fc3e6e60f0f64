"""Why a subscriber's churn score is what it is: each feature's share in it."""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.functions.ordered import lower_median
from churnflow.operators import ranking
from churnflow.plans import model as churn_model
from churnflow.plans import usage_queries
from churnflow.plans.storage import work_dir
from churnflow.sources import tables
from churnflow.sources.schema import FEATURE_COLUMNS, KEY


def score_reasons(artifact: PipelineModel, users: DataFrame, typical: dict[str, float]) -> DataFrame:
    """One row for each user and feature, with the feature's ``effect`` on the user's churn probability.

    ``users`` has the model's features, ``typical`` the value of each that
    counts as unremarkable. ``base_probability`` is the model's answer when all
    features are typical. An effect is how much the answer changes when the
    user's own value replaces the typical one, averaged over all orders in
    which the features can be replaced. So a user's effects add up to
    ``churn_probability - base_probability``, and a typical value has none.

    The model answers for every subset of own values, side by side on the same
    row, so nothing is shuffled.
    """
    names = list(typical)
    own = users.select(KEY, F.struct(*[F.col(c).cast("double").alias(c) for c in names]).alias("own"))
    subsets = [frozenset(s) for size in range(len(names) + 1) for s in combinations(names, size)]
    answer = {s: "with_" + "_".join(str(i) for i, c in enumerate(names) if c in s) for s in subsets}
    for subset in subsets:
        mixed = own.withColumns({c: F.col(f"own.{c}") if c in subset else F.lit(typical[c]).cast("double") for c in names})
        own = churn_model.with_churn_chance(artifact.stages[1:], mixed, answer[subset]).drop(*names)

    def effect(name: str):
        """Of all orders, a share of 1 / (n * C(n - 1, k)) puts exactly a given set of k features before this one."""
        others = [s for s in subsets if name not in s]
        return sum((F.col(answer[s | {name}]) - F.col(answer[s])) / (len(names) * comb(len(names) - 1, len(s))) for s in others)

    reasons = F.explode(
        F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"own.{c}").alias("value"), F.lit(typical[c]).cast("double").alias("typical_value"), effect(c).alias("effect")) for c in names])
    )
    probabilities = F.col(answer[frozenset(names)]).alias("churn_probability"), F.col(answer[frozenset()]).alias("base_probability")
    return own.select(KEY, reasons.alias("reason"), *probabilities).select(KEY, "reason.*", "churn_probability", "base_probability")


def at_risk_reasons(artifact: PipelineModel, scores: DataFrame, quantile: float = 0.8) -> DataFrame:
    """``score_reasons`` for users whose call minutes reach the ``quantile``; a typical value is the median of all scored users."""
    typical = {c: lower_median(scores, c) for c in FEATURE_COLUMNS}
    valued = ranking.at_or_above(scores, ranking.value_threshold(scores, quantile=quantile))
    return score_reasons(artifact, valued, typical)


def at_risk_reasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the next-30-day model, score next month's log, and explain the scores of high-value subscribers."""
    base = work_dir(spark, "reasons")
    usage_queries.fit_horizon_model(spark, tables_dir, f"{base}/model")
    scores = usage_queries.score_and_write(spark, f"{base}/model", tables.scoring_events(spark, tables_dir), f"{base}/scores")
    return at_risk_reasons(churn_model.load_artifact(f"{base}/model"), scores)
