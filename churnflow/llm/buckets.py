"""Rows that share a bucket, brought together in bounded pieces for pair comparisons inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meet_in_buckets(rows: DataFrame, bucket: str, member: str, most: int = 2048) -> DataFrame:
    """Bring the rows of each ``bucket`` (a long) together, sorted by a new column ``piece``.

    Buckets of one row are left out: nothing meets there. A bucket of over
    ``most`` rows is dealt into parts by ``member``, and every two of its parts
    meet in a piece of their own, so any two rows of a bucket meet while no
    piece grows with its bucket. ``part`` is a row's own part and ``other`` the
    one that it meets.
    """
    counts = rows.groupBy(bucket).agg(F.count("*").alias("count"))
    sizes = counts.where("count > 1").select(F.col(bucket).alias("of"), F.ceil(F.col("count") / most).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64(member), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (
        rows.join(sizes, F.col(bucket) == F.col("of"))
        .withColumn("part", part)
        .withColumn("other", other)
        .withColumn("piece", F.xxhash64(bucket, F.least("part", "other"), F.greatest("part", "other")))
        .drop("of", "parts")
        .repartition(F.col("piece"))
        .sortWithinPartitions("piece")
    )


def whole_pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroups sorted frames so that none ends in the middle of a piece."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = frame["piece"].to_numpy()
        start = int(np.argmax(last == last[-1]))
        if start or (held and held[-1]["piece"].iat[-1] != last[-1]):
            yield pd.concat([*held, frame.iloc[:start]], ignore_index=True)
            held = [frame.iloc[start:]]
        else:
            held.append(frame)
    if held:
        yield pd.concat(held, ignore_index=True)


def pairs_in_pieces(piece: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows in the same piece, each once: first neighbours, then rows two apart, and so on."""
    left, apart = np.arange(len(piece) - 1), 1
    while len(left):
        left = left[left + apart < len(piece)]
        left = left[piece[left] == piece[left + apart]]
        if len(left):
            yield left, left + apart
        apart += 1


class Forest:
    """Joins row numbers into trees, keeping only the links that connect something new."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which pairs aren't connected yet."""
        return self.root[left] != self.root[right]

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            a, b = self.root[left], self.root[right]
            low, high = np.minimum(a, b), np.maximum(a, b)
            self.root[high] = low  # of several links from one root, one wins; the rest follow in the next turn
            while not np.array_equal(flat := self.root[self.root], self.root):
                self.root = flat
            open_ = self.root[left] != self.root[right]
            left, right = left[open_], right[open_]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Each row that isn't its tree's first, with that first row."""
        rows = np.flatnonzero(self.root != np.arange(len(self.root)))
        return rows, self.root[rows]
