"""Importance resampling: documents drawn in proportion to how much more likely they are in a target than in the corpus.

Both sides are bags of hashed words. A document's counts per bucket are kept as
bit planes: plane k holds bit k of every bucket's count. The buckets' gains are
cut into planes too, one set for each sign. A document's weight, the sum of
count times gain over its buckets, is then the sum of 2^(i+j) times the number
of bits that its plane i and gain plane j share, which is exact.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.functions.ordered import with_rank
from churnflow.llm.words import lower_words
from churnflow.plans.storage import materialize

BUCKETS = 10_000
#: Bytes of a plane: one bit for each bucket, filled up to whole 64-bit words.
PLANE = -(-BUCKETS // 64) * 8


def count_planes(text: bytes | None) -> tuple[int, bytes]:
    """The number of the text's words, and its bucket counts as planes from the lowest bit on."""
    words = lower_words(text)
    buckets, counts = np.unique(np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS, return_counts=True)
    planes = np.zeros((int(counts.max(initial=0)).bit_length(), 8 * PLANE), np.uint8)
    for bit, plane in enumerate(planes):
        plane[buckets] = counts >> bit & 1
    return len(words), np.packbits(planes, axis=1, bitorder="little").tobytes()


def bucket_planes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_features`` and ``planes`` of each row."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counted = [count_planes(text) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "n_features": [n for n, _ in counted], "planes": [p for _, p in counted]})

    return docs.select("doc_id", F.col("text").cast("binary")).mapInPandas(run, "doc_id long, n_features long, planes binary")


def _matrix(planes: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All planes as rows of 64-bit words, the row that each comes from, and its bit."""
    sizes = planes.str.len().to_numpy(np.int64) // PLANE
    owner = np.repeat(np.arange(len(sizes)), sizes)
    bit = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.frombuffer(b"".join(planes), np.uint64).reshape(len(owner), PLANE // 8), owner, bit


def bucket_totals(counted: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all documents of ``bucket_planes``. Each task sends one row for a bucket."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(8 * PLANE, np.int64)
        for frame in frames:
            for planes in frame["planes"]:
                bits = np.unpackbits(np.frombuffer(planes, np.uint8).reshape(-1, PLANE), axis=1, bitorder="little")
                for bit, plane in enumerate(bits):
                    totals += plane.astype(np.int64) << bit
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": used, "n": totals[used]})

    totals = np.zeros(BUCKETS, np.int64)
    for row in counted.select("planes").mapInPandas(add, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log likelihood ratio of target to corpus in thousandths, rounded down, with one more of every bucket on both sides."""
    s, t, n = [int(v) for v in corpus], [int(v) for v in target], len(corpus)
    all_s, all_t = sum(s), sum(t)
    return np.array([math.floor(1000 * math.log((b + 1) * (all_s + n) / ((a + 1) * (all_t + n)))) for a, b in zip(s, t, strict=True)])


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The gains' signed powers of two, each with the buckets that have it."""
    found = []
    for sign in (1, -1):
        sizes = np.zeros(8 * PLANE, np.int64)
        sizes[: len(gains)] = np.maximum(sign * gains, 0)
        for bit in range(int(sizes.max()).bit_length()):
            found.append((sign << bit, np.packbits((sizes >> bit & 1).astype(np.uint8), bitorder="little").view(np.uint64)))
    return found


def weigh(counted: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_features`` and ``weight``, the sum of the gains over the document's features."""
    planes_of_gains = gain_planes(gains)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in frames:
            for at in range(0, len(whole), 1000):
                frame = whole.iloc[at : at + 1000]
                planes, owner, bit = _matrix(frame["planes"])
                sums = np.zeros(len(planes), np.int64)
                for power, gain in planes_of_gains:
                    sums += power * np.bitwise_count(planes & gain).sum(axis=1, dtype=np.int64)
                weights = np.zeros(len(frame), np.int64)
                np.add.at(weights, owner, sums << bit)
                yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "n_features": frame["n_features"], "weight": weights})

    return counted.mapInPandas(run, "doc_id long, n_features long, weight long")


def gumbel_score(weight: Column, doc_id: Column, seed: int) -> Column:
    """The weight plus Gumbel noise in thousandths. The highest scores are a draw without replacement by the weights."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return weight + F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for each row of ``docs``.

    ``target`` has a column ``text``. Of the documents with ``least_words``
    words or more, ``percent`` in a hundred are drawn, rounded down; ``rank``
    numbers them from 1, from the highest score and with ties to the smaller
    ``doc_id``. It is null for all others.

    Null and empty texts have no features and weigh 0. Repeated rows count, and
    may be drawn, each on their own. An empty target makes rare words weigh
    more than usual ones; an empty table gives an empty result. Other columns
    are ignored. Two vectors with a number for each bucket are all that comes
    to the driver.
    """
    counted = materialize(bucket_planes(docs), "bucket-planes")
    aimed = bucket_planes(target.select(F.lit(0).alias("doc_id"), "text"))
    weighed = materialize(weigh(counted, bucket_gains(bucket_totals(counted), bucket_totals(aimed))), "weights")
    can = F.col("n_features") >= least_words
    scored = weighed.withColumn("score", gumbel_score(F.col("weight"), F.col("doc_id"), seed)).withColumn("can", can)
    ranked = with_rank(scored, [F.desc("can"), F.desc("score"), F.asc("doc_id")], "rank")
    drawn = percent * counted.where(can).count() // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
