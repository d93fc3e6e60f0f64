"""A registry of saved models: every version stays in its folder, and one of them is the promoted one."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from churnflow.plans import model as churn_model

PROMOTIONS = "number long, version string"


class ModelRegistry:
    """Saved artifacts under ``root``, a folder on shared storage.

    ``versions/<name>`` holds one artifact each and is never written again.
    ``promotions`` is a table that only grows: its latest row names the version
    that scoring runs use. A job that stops midway leaves the promoted version
    as it was. One job at a time may promote.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def new_version(self, name: str) -> str:
        """A name for a version that isn't saved yet."""
        return f"{name}-{uuid.uuid4().hex[:12]}"

    def save(self, model: PipelineModel, name: str) -> str:
        """Save a model as a new version, without promoting it, and return the version."""
        version = self.new_version(name)
        model.write().save(self.path(version))
        return version

    def load(self, version: str) -> PipelineModel:
        return churn_model.load_artifact(self.path(version))

    def _latest(self) -> tuple[int, str | None]:
        # Appending no rows makes the table on first use.
        self.spark.createDataFrame([], PROMOTIONS).write.mode("append").parquet(f"{self.root}/promotions")
        rows = self.spark.read.schema(PROMOTIONS).parquet(f"{self.root}/promotions")
        latest = rows.agg(F.max(F.struct("number", "version")).alias("latest")).first()["latest"]
        return (latest["number"], latest["version"]) if latest else (0, None)

    def promoted(self) -> str | None:
        """The version that scoring runs use, if any was promoted."""
        return self._latest()[1]

    def promote(self, version: str) -> None:
        """Make a saved version the one that later scoring runs use."""
        number, current = self._latest()
        if version != current:
            self.spark.createDataFrame([(number + 1, version)], PROMOTIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/promotions")
