"""Near-duplicate documents by SimHash fingerprints, compared through pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from churnflow.llm.buckets import Forest, meet_in_buckets, pairs_in_pieces, whole_pieces
from churnflow.llm.components import connected_components
from churnflow.plans.storage import materialize

BITS = 64
#: Reference fingerprints: hashes of 0, 1, 2 and so on.
PIVOTS = np.array([xxh64_intdigest(str(i), 0) for i in range(16)], np.uint64)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's word shingles; 0 for a text without words."""
    words = text.lower().split() if text else []  # bytes: A-Z alone change, and only ASCII white space separates
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends]
    ends = ends[shingle - 1 :] or ends[-1:]
    ones, n = np.zeros(BITS, np.int64), len(ends)
    for at in range(0, n, 65536):
        hashes = [xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(starts[at : at + 65536], ends[at : at + 65536])]
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long, for every row; a null text counts as empty."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in texts:
            yield pd.Series([fingerprint(text, shingle) for text in some], dtype="int64")

    return docs.select("doc_id", simhash(F.coalesce("text", F.lit("")).cast("binary")).alias("fp"))


def shared_keys(fp: Column, distance: int, blocks: int) -> Column:
    """One key for each way to choose ``blocks - distance`` of the fingerprint's blocks.

    Two fingerprints that differ in at most ``distance`` bits agree on at least
    that many blocks, so they share a key. A block's bits are its distances to
    the reference fingerprints with a single bit there, relative to zero's.
    """
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, blocks - distance)):
        mask = sum(chosen)
        keys.append(F.xxhash64(F.lit(i), fp.bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask))))
    return F.array(*keys)


def _near(distance: int):
    """Compares the fingerprints of each piece and returns links that connect those within ``distance`` bits."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_pieces(frames):
            fp = rows["fp"].to_numpy(np.int64).view(np.uint64)
            table = np.bitwise_count(fp[:, None] ^ PIVOTS[None, :]).astype(np.int8)
            forest = Forest(len(rows))
            for left, right in pairs_in_pieces(rows["piece"].to_numpy()):
                open_ = forest.apart(left, right)
                left, right = left[open_], right[open_]
                # By the triangle inequality, near fingerprints are about as far from every pivot.
                alike = np.abs(table[left] - table[right]).max(axis=1, initial=0) <= distance
                left, right = left[alike], right[alike]
                near = np.bitwise_count(fp[left] ^ fp[right]) <= distance
                forest.join(left[near], right[near])
            a, b = forest.links()
            ids = rows["id"].to_numpy()
            yield pd.DataFrame({"a": ids[a], "b": ids[b]})

    return compare


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4, blocks: int = 6) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``: the smallest ``doc_id`` reachable over near fingerprints.

    Fingerprints that differ in at most ``distance`` bits are linked. Texts
    without words, null ones included, have fingerprint 0 and are linked like
    any others. Other columns are ignored; an empty table gives an empty result.

    Documents with the same fingerprint are one node. Nodes meet where they
    share a key (``shared_keys``); more ``blocks`` make more and rarer keys,
    for larger corpora. There, pairs whose distances to the pivots differ too
    much are discarded and the others are verified bit by bit.
    """
    marked = materialize(fingerprints(docs, shingle), "fingerprints")
    nodes = marked.groupBy("fp").agg(F.min("doc_id").alias("id"))
    keyed = nodes.select("id", "fp", F.explode(shared_keys(F.col("fp"), distance, blocks)).alias("key"))
    links = meet_in_buckets(keyed, "key", "id").select("piece", "id", "fp").mapInPandas(_near(distance), "a long, b long")
    reached = connected_components(links)
    named = nodes.join(reached, F.col("id") == F.col("node"), "left").select(F.col("fp").alias("of"), F.coalesce("component", "id").alias("component_id"))
    return marked.join(named, F.col("fp") == F.col("of")).select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents without those that reach one of a smaller ``doc_id`` over near fingerprints."""
    kept = near_duplicate_groups(docs, shingle, distance).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
