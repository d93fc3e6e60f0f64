"""The churn model: a 50-tree random forest over three per-subscriber features.

Fitting, scoring and evaluation are MLlib stages on DataFrames. The saved
artifact is one ``PipelineModel`` that takes raw log rows and does cleaning,
the per-subscriber roll-up (a ``SQLTransformer``), vector assembly and the
forest, so batch and streaming scoring reuse exactly the training logic.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.functions.metrics import majority_rate, roc_auc
from churnflow.operators.splits import in_test_set
from churnflow.plans.storage import materialize, staged
from churnflow.sources.schema import CHURN, FEATURE_COLUMNS, KEY, LABEL

log = logging.getLogger(__name__)

NUM_TREES = 50
MAX_DEPTH = 5
SEED = 42

# Cleaning and the per-subscriber roll-up as one SQL statement, the form a
# saved pipeline can carry. It matches clean_log followed by user_features:
# null keys dropped, null or NaN measures and null flags zero-filled before
# aggregating, then null or NaN results set to 0 and an unknown label to 0.
ROLLUP_SQL = """
SELECT user_id,
       COALESCE(NANVL(SUM(CAST(COALESCE(NANVL(call_duration_mins, CAST(NULL AS FLOAT)), CAST(0 AS FLOAT)) AS DOUBLE)), CAST(NULL AS DOUBLE)), 0D) AS total_call_duration,
       COALESCE(NANVL(AVG(CAST(COALESCE(NANVL(data_usage_mb, CAST(NULL AS FLOAT)), CAST(0 AS FLOAT)) AS DOUBLE)), CAST(NULL AS DOUBLE)), 0D) AS avg_data_usage,
       COALESCE(SUM(CAST(COALESCE(complaint_flag, 0) AS BIGINT)), 0L) AS total_complaints,
       CAST(COALESCE(MAX(churn_label), 0) AS INT) AS label
FROM __THIS__
WHERE user_id IS NOT NULL
GROUP BY user_id
"""


# The forest accepts only finite inputs, while an infinite usage reading gives
# an infinite mean. The model therefore reads copies of the three features
# clipped to +-1e300; the features themselves are reported unchanged.
MODEL_INPUTS = ("model_call_duration", "model_data_usage", "model_complaints")
MODEL_INPUTS_SQL = """
SELECT *,
       LEAST(GREATEST(CAST(total_call_duration AS DOUBLE), -1.0E300D), 1.0E300D) AS model_call_duration,
       LEAST(GREATEST(CAST(avg_data_usage AS DOUBLE), -1.0E300D), 1.0E300D) AS model_data_usage,
       CAST(total_complaints AS DOUBLE) AS model_complaints
FROM __THIS__
"""


def model_inputs_stage() -> SQLTransformer:
    """Finite copies of the three features, the forest's inputs."""
    return SQLTransformer(statement=MODEL_INPUTS_SQL)


def vector_stage() -> VectorAssembler:
    """The forest's input vector, in the order call total, mean usage, complaints."""
    return VectorAssembler(inputCols=list(MODEL_INPUTS), outputCol="features")


def model_vectors(features: DataFrame) -> DataFrame:
    """User features plus the forest's input vector."""
    return vector_stage().transform(model_inputs_stage().transform(features))


def with_binary_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Mark the label as nominal with two values, so the forest is always a two-class model."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": label}}
    return df.withColumn(label, F.col(label).cast("double").alias(label, metadata=meta))


def forest(num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED) -> RandomForestClassifier:
    """The classifier: Gini impurity, defaults otherwise.

    Each user's node in every tree is kept between levels, which gives the same
    trees without walking them again from the root for every level.
    """
    return RandomForestClassifier(
        featuresCol="features",
        labelCol=LABEL,
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        impurity="gini",
        cacheNodeIds=True,
    )


def fit_forest(vectors: DataFrame, **params) -> RandomForestClassificationModel:
    """Fit the forest on assembled user rows (``features`` vector and ``label``)."""
    return forest(**params).fit(with_binary_label(vectors))


def prediction_columns(predicted: DataFrame) -> DataFrame:
    """Add votes_0, votes_1, churn_probability and a 0/1 prediction from a forest's output."""
    votes = vector_to_array("rawPrediction")
    probability = vector_to_array("probability")
    return (
        predicted.withColumn("votes_0", votes[0])
        .withColumn("votes_1", votes[1])
        .withColumn("churn_probability", probability[1])
        .withColumn("prediction", F.when(F.col("churn_probability") > 0.5, 1.0).otherwise(0.0))
    )


def with_churn_chance(stages: list, users: DataFrame, name: str) -> DataFrame:
    """``users`` with the churn probability that fitted ``stages`` give as column ``name``, and nothing else they add."""
    return PipelineModel(stages=stages).transform(users).select(*users.columns, vector_to_array("probability")[1].alias(name))


def forest_predictions(features: DataFrame, seed: int = SEED, test_percent: int = 20) -> DataFrame:
    """Fit on the hash split's 'train' users and score its 'test' users.

    Rows (user_id, label, votes_0, votes_1, churn_probability, prediction).
    """
    vectors = materialize(model_vectors(features))
    test = in_test_set(KEY, seed, test_percent)
    model = fit_forest(vectors.filter(~test), seed=seed)
    scored = prediction_columns(model.transform(vectors.filter(test)))
    return scored.select(
        KEY,
        F.col(LABEL).cast("int").alias(LABEL),
        "votes_0",
        "votes_1",
        "churn_probability",
        "prediction",
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """One row: test_users, positives, auc (tie-aware, null unless both labels occur), accuracy, majority_rate."""
    auc = roc_auc(predictions, "churn_probability", LABEL).select("auc")
    counts = predictions.agg(
        F.count(F.lit(1)).cast("bigint").alias("test_users"),
        F.count_if(F.col(LABEL) == 1).cast("bigint").alias("positives"),
        F.when(F.count(F.lit(1)) > 0, F.avg((F.col("prediction") == F.col(LABEL).cast("double")).cast("double"))).alias("accuracy"),
        majority_rate(predictions).alias("majority_rate"),
    )
    return counts.crossJoin(auc).select("test_users", "positives", "auc", "accuracy", "majority_rate")


def train_evaluate(features: DataFrame, seed: int = SEED, test_percent: int = 20) -> DataFrame:
    """Split, fit, score and evaluate; one row with train_users, test_users, positives, auc, accuracy, majority_rate.

    The metrics are also logged to 4 decimals.
    """
    with staged(features, "users") as users:
        with staged(forest_predictions(users, seed, test_percent), "predictions") as predictions:
            metrics = evaluate(predictions).first()
        n_users = users.count()
    log.info("Area under ROC: %s", "n/a" if metrics["auc"] is None else f"{metrics['auc']:.4f}")
    log.info("Accuracy: %s", "n/a" if metrics["accuracy"] is None else f"{metrics['accuracy']:.4f}")
    spark = features.sparkSession
    row = (
        n_users - metrics["test_users"],
        metrics["test_users"],
        metrics["positives"],
        metrics["auc"],
        metrics["accuracy"],
        metrics["majority_rate"],
    )
    schema = "train_users bigint, test_users bigint, positives bigint, auc double, accuracy double, majority_rate double"
    return spark.createDataFrame([row], schema)


def rollup_stage() -> SQLTransformer:
    """Cleaning plus the per-subscriber roll-up as a pipeline stage."""
    return SQLTransformer(statement=ROLLUP_SQL)


def fit_artifact(train_log: DataFrame | None = None, features: DataFrame | None = None, **params) -> PipelineModel:
    """Fit the whole artifact: roll-up, assembler and forest, taking raw log rows.

    ``features`` overrides the training table (for instance next-horizon
    features); by default the roll-up of ``train_log`` is used. The saved
    stages always roll up all rows given at scoring time.
    """
    sql = rollup_stage()
    if features is None and train_log is None:
        raise ValueError("give the training log rows or a feature table")
    table = features if features is not None else sql.transform(with_label_column(train_log))
    with staged(model_vectors(table), "train-vectors") as vectors:
        model = fit_forest(vectors, **params)
    return PipelineModel(stages=[sql, model_inputs_stage(), vector_stage(), model])


def with_label_column(log_rows: DataFrame) -> DataFrame:
    """Add an all-null churn label to a log that arrives without one (labels count as unknown)."""
    if CHURN in log_rows.columns:
        return log_rows
    return log_rows.withColumn(CHURN, F.lit(None).cast("int"))


def save_artifact(model: PipelineModel, path: str) -> None:
    """Write the fitted pipeline, replacing what is at ``path``."""
    model.write().overwrite().save(path)


def load_artifact(path: str) -> PipelineModel:
    """Read a pipeline written by ``save_artifact``."""
    return PipelineModel.load(path)


def score_log(model: PipelineModel, log_rows: DataFrame) -> DataFrame:
    """Score raw log rows: one row per subscriber with features, churn_probability and prediction."""
    scored = prediction_columns(model.transform(with_label_column(log_rows)))
    return scored.select(KEY, *FEATURE_COLUMNS, LABEL, "churn_probability", "prediction")


def score_features(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Score already rolled-up users with the artifact's stages after the roll-up."""
    scored = prediction_columns(PipelineModel(stages=model.stages[1:]).transform(features))
    return scored.select(KEY, *FEATURE_COLUMNS, "churn_probability", "prediction")
