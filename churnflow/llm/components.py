"""Connected components of a graph held as an edge table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.plans.storage import materialize


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, as columns ``node`` and ``component``.

    ``edges`` has two node columns of type long, ``a`` and ``b``; direction,
    repeats and self-links don't matter. Nodes that are their own component's
    smallest, or have no edge, are left out.

    Each round links every node's larger neighbours, and then its smaller
    ones, to the smallest neighbour. The number of edges never grows beyond
    the first, and a few rounds turn each component into a star around its
    smallest node. Every round is written to shared storage.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = materialize(links, "links")
    last, now = None, _summary(stars)
    while now != last:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        stars = materialize(
            hung.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(),
            "links",
        )
        last, now = now, _summary(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
