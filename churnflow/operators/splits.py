"""Train/test assignment of subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.functions.columns import seeded_hash_bucket
from churnflow.sources.schema import KEY, LABEL


def in_test_set(key: str = KEY, seed: int = 42, test_percent: int = 20):
    """Predicate: the key's seeded MD5 bucket in [0, 100) falls in the top ``test_percent``.

    It reads only the key, so it can filter raw log rows before any roll-up.
    """
    return seeded_hash_bucket(key, seed, 100) >= 100 - test_percent


def hash_split(features: DataFrame, seed: int = 42, test_percent: int = 20) -> DataFrame:
    """Rows (user_id, split, label): 'test' when the key's hash bucket is in the top share.

    Reproducible anywhere: the set depends only on the key and the seed.
    """
    split = F.when(in_test_set(KEY, seed, test_percent), F.lit("test")).otherwise(F.lit("train"))
    return features.select(KEY, split.alias("split"), LABEL)


def random_split(features: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42) -> DataFrame:
    """Rows (user_id, split, label) from one seeded uniform draw per row, as ``randomSplit`` samples.

    Both sets come from the same draw in a single projection, so every user
    is in exactly one set; which one may change with partitioning.
    """
    train_share = weights[0] / (weights[0] + weights[1])
    split = F.when(F.rand(seed) < train_share, F.lit("train")).otherwise(F.lit("test"))
    return features.select(KEY, split.alias("split"), LABEL)
