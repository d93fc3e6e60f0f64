"""Document fingerprints that add up: a homomorphic hash of the multiset of a text's paragraphs.

Every paragraph is hashed to a wide vector of +1 and -1, and a fingerprint is
the sum of its paragraphs' vectors modulo 2**32 in each lane. The order of the
paragraphs doesn't matter, adding or deleting one changes the fingerprint by
its vector alone, and the angle between two fingerprints estimates how many
paragraphs their texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANES = 256
FINGERPRINTS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def paragraphs(text: str) -> list[str]:
    """The text's non-empty lines, cut after each full stop, so that texts of one long line compare too."""
    return [part for part in text.replace(". ", ".\n").split("\n") if part]


def fingerprint(parts: Iterable[str]) -> np.ndarray:
    """The sum of the paragraphs' vectors as 32-bit lanes; all zero for no paragraphs."""
    total = np.zeros(LANES, np.int64)
    digests = [hashlib.blake2b(part.encode("utf-8", "surrogatepass"), digest_size=LANES // 8).digest() for part in parts]
    for at in range(0, len(digests), 65536):
        some = digests[at : at + 65536]
        bits = np.unpackbits(np.frombuffer(b"".join(some), np.uint8).reshape(len(some), -1), axis=1)
        total += 2 * bits.sum(axis=0, dtype=np.int64) - len(some)
    return total.astype(np.int32)


def insert(print_: np.ndarray, part: str) -> np.ndarray:
    """The fingerprint after one more paragraph."""
    return print_ + fingerprint([part])


def delete(print_: np.ndarray, part: str) -> np.ndarray:
    """The fingerprint after one paragraph less."""
    return print_ - fingerprint([part])


def as_text(print_: np.ndarray) -> str:
    """The lanes as hexadecimal digits, each low byte first."""
    return print_.astype("<i4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal fingerprints, else the cosine between them, 0 at least."""
    if np.array_equal(a, b):
        return 1.0
    x, y = a.astype(np.float64), b.astype(np.float64)
    norms = np.sqrt((x @ x) * (y @ y))
    return float(min(1.0, max(0.0, x @ y / norms))) if norms else 0.0


def _compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reads a block's documents in order; each row meets the one after it. The guest at the end only serves its neighbour."""
    held = None
    for frame in frames:
        out = []
        for doc_id, text, guest in zip(frame["doc_id"], frame["text"], frame["guest"], strict=True):
            own = fingerprint(paragraphs(text))
            if held:
                before_id, before, before_print = held
                cut = len(before) // 3
                edited = before[: len(before) - cut] + text[:cut]
                new = fingerprint(paragraphs(edited))
                digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                out.append((before_id, len(before), digest, as_text(before_print), as_text(new), likeness(before_print, new), likeness(before_print, own)))
            held = None if guest else (doc_id, text, own)
        yield pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, its edited text and the next document, and say how alike they are.

    The next document is the one with the next smaller ``doc_id``; after the
    smallest comes the largest. The edited text replaces the last third of the
    characters by as many from the start of the next document. A null text is
    an empty one, and an empty table gives an empty result. ``doc_id`` is
    unique. Columns other than ``doc_id`` and ``text`` are ignored.

    Documents are dealt into ranges of ``doc_id`` in one shuffle; each range
    also gets the first document of the range after it.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select("doc_id").approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 1 / (4 * blocks))
    splits = [float("-inf"), *sorted(set(cuts or [0.0])), float("inf")]
    ranges = Bucketizer(splits=splits, inputCol="doc_id", outputCol="range")
    # One row for each range.
    tops = sorted((r["top"], int(r["range"])) for r in ranges.transform(docs.select("doc_id")).groupBy("range").agg(F.max("doc_id").alias("top")).collect())
    guests = [(tops[i - 1][0], tops[i][1]) for i in range(len(tops))]
    visits = spark.createDataFrame(guests, "doc_id long, visits int")
    dealt = (
        ranges.transform(texts)
        .join(F.broadcast(visits), "doc_id", "left")
        .select("doc_id", "text", F.explode(F.array_compact(F.array(
            F.struct(F.col("range").cast("int").alias("block"), F.lit(False).alias("guest")),
            F.when(F.col("visits").isNotNull(), F.struct(F.col("visits").alias("block"), F.lit(True).alias("guest"))),
        ))).alias("to"))
        .select("doc_id", "text", "to.*")
    )
    return (
        dealt.repartitionById(len(splits) - 1, F.col("block"))
        .sortWithinPartitions(F.col("guest"), F.desc("doc_id"))
        .select("doc_id", "text", "guest")
        .mapInPandas(_compare, FINGERPRINTS)
    )
