"""Near-duplicate embeddings, found in low-dimensional blocks of the rotated vectors."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.buckets import Forest, whole_pieces
from churnflow.llm.components import connected_components
from churnflow.plans.storage import materialize

#: Vectors are dealt into so many parts at least, and into more where a part would exceed ``PART_ROWS``.
PARTS, PART_ROWS = 16, 16_384
#: Pairs looked at in one step: distances in a block, and cosines.
DISTANCES, COSINES = 2_000_000, 16_384


@functools.lru_cache(maxsize=4)
def _rotation(dimension: int) -> np.ndarray:
    """A random rotation, which spreads the vectors' differences evenly over the blocks."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((dimension, dimension)))[0].astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors in double precision, scaled to length one."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def near_pairs(left: np.ndarray, right: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs of unit vectors with a cosine of at least ``similarity``, some at a time.

    The squared distance of such a pair is at most 2 - 2 * similarity, so in at
    least one block it is within that block's share. A range join of each block
    finds these pairs, and then their cosines decide.
    """
    dimension = left.shape[1]
    rotated = [unit.astype(np.float32) @ _rotation(dimension) for unit in (left, right)]
    joins = []
    for own in np.array_split(np.arange(dimension), max(1, min(4, dimension // 32))):
        a, b = (side[:, own] for side in rotated)
        half_a, half_b = ((side**2).sum(axis=1, keepdims=True) / 2 for side in (a, b))
        # The product of these rows is minus half the squared distance. Single precision gets some room.
        a, b = np.hstack([a, -half_a, np.ones_like(half_a)]), np.hstack([b, np.ones_like(half_b), -half_b])
        joins.append((a, b.T, (similarity - 1) * len(own) / dimension - 1e-5))
    step = max(1, DISTANCES // max(1, len(right)))
    for start in range(0, len(left), step):
        within = functools.reduce(np.logical_or, (a[start : start + step] @ b >= least for a, b, least in joins))
        rows, others = np.divmod(np.flatnonzero(within), len(right))
        for i in range(0, len(rows), COSINES):
            row, other = rows[i : i + COSINES] + start, others[i : i + COSINES]
            near = np.einsum("ij,ij->i", left[row], right[other]) >= similarity
            yield row[near], other[near]


def near_vector_groups(vectors: DataFrame, similarity: float = 0.95) -> DataFrame:
    """One row for each vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their cosine in double precision is at least
    ``similarity``. ``n_links`` counts the others linked directly,
    ``component_id`` is the smallest ``vec_id`` reachable, and ``kept`` marks
    one vector of each group. Vectors that are null, empty or zero, or that hold
    null or non-finite components link with nothing, and vectors of different
    lengths don't link. Other columns are ignored; an empty table gives an empty
    result.

    Equal vectors are one node. Nodes are dealt into parts, and every two parts
    meet in one piece, where ``near_pairs`` finds all links between them. No
    link is missed. The work grows with the square of the number of different
    vectors; a piece's memory doesn't grow.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    nodes = materialize(rows.where(good).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    number = nodes.count()

    parts = max(PARTS, -(-number // PART_ROWS))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in whole_pieces(frames):
            for _, piece in whole.groupby("piece"):
                yield _links(piece, similarity)

    met = (
        nodes.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        .withColumn("piece", (F.size("embedding") * F.lit(parts).cast("long") + F.least("part", "other")) * parts + F.greatest("part", "other"))
    )
    pairs = met.select("piece", "part", "other", "id", "copies", "embedding").repartition("piece").sortWithinPartitions("piece")
    found = materialize(pairs.mapInPandas(compare, "a long, b long, links long"), "links")
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    reached = connected_components(found)
    groups = (
        nodes.join(counts, F.col("id") == F.col("a"), "left")
        .join(reached, F.col("id") == F.col("node"), "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return (
        rows.join(groups, "embedding", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _links(piece: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """For each vector with links in a piece their number, and a vector of its group."""
    ids, copies, part = (piece[c].to_numpy() for c in ("id", "copies", "part"))
    unit = _unit(np.stack(piece["embedding"]).astype(np.float64))
    itself = part[0] == piece["other"].iat[0]
    left = np.flatnonzero(part == part.min())
    right = left if itself else np.flatnonzero(part != part.min())
    forest, links = Forest(len(piece)), np.zeros(len(piece), np.int64)
    for a, b in near_pairs(unit[left], unit[right], similarity):
        a, b = left[a], right[b]
        if itself:
            a, b = a[a < b], b[a < b]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        forest.join(a, b)
    has = np.flatnonzero(links)
    return pd.DataFrame({"a": ids[has], "b": ids[forest.root[has]], "links": links[has]})
