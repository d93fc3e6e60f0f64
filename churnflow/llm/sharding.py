"""Weighted rendezvous hashing: every record goes to the shard that scores best for its key.

A shard's score depends on the key and the shard alone, so adding a shard
moves only the records that the new shard wins, and removing one moves only
its own. A shard's share of the keys is in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.llm.numbering import number_within, stored_rows


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, with the highest weighted score for ``key``.

    The score is ``-weight / ln(u)`` with ``u`` uniform in (0, 1) from a 64-bit
    hash of key and shard; ties go to the lower shard. A null key is a key like
    any other. Shards of weight 0 get nothing while another has a weight.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must be non-negative and at least one must be positive")
    shares = F.array(*[F.lit(float(w)) for w in weights])

    def score(weight: Column, shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-weight / F.log(uniform)).alias("score"), (-shard).alias("shard"))

    return -F.array_max(F.transform(shares, score))["shard"]


def shard_records(rows: DataFrame, key: str, weights: Sequence[float], next_weight: float = 1.0) -> DataFrame:
    """``rows`` with ``shard``, its place ``slot`` in that shard and ``grown_shard``, the shard once one more is added.

    Slots run from 0 without gaps. Repeated rows and repeated keys each get a
    slot of their own; an empty table stays empty. Columns named ``shard``,
    ``slot`` or ``grown_shard`` are replaced. Pass only the columns to carry:
    they are written to shared storage once.
    """
    placed = rows.drop("slot").withColumns(
        {"shard": rendezvous_shard(F.col(key), weights), "grown_shard": rendezvous_shard(F.col(key), [*weights, next_weight])}
    )
    return number_within(stored_rows(placed, "shards"), "shard", "slot")
