"""Importance resampling against a plain version that counts features one by one."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from churnflow.llm.importance import BUCKETS, bucket_planes, resample, weigh

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return Counter(zlib.crc32(w.encode()) % BUCKETS for w in words)


def plain_version(docs, target, percent, least_words, seed):
    s, t = sum((features(text) for _, text in docs), Counter()), sum(map(features, target), Counter())
    all_s, all_t = s.total(), t.total()
    rows = []
    for doc_id, text in docs:
        own = features(text)
        weight = sum(n * math.floor(1000 * math.log((t[b] + 1) * (all_s + BUCKETS) / ((s[b] + 1) * (all_t + BUCKETS)))) for b, n in own.items())
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, own.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    can = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(can[: percent * len(can) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


def test_weights_and_ranks_equal_a_plain_version(spark):
    # Texts made up for the test; the last ones are null, empty, very long, repeated and beyond ASCII.
    docs = [(i, " ".join(f"{'goal' if i % 5 == 0 else 'Other'}{(i * j) % 37}" for j in range(i % 60))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "... --- !"), (403, "same word " * 40000), (404, "Ça Va naïve ÀB 漢字 x9"), (405, docs[59][1]), (406, docs[59][1])]
    target = ["goal1 goal2 goal3", None, "Goal1 goal1"] * 20
    rows = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, rank string").repartition(5)
    got = resample(rows, spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    assert sorted(map(tuple, got.collect())) == plain_version(docs, target, 30, 20, 2024)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert resample(empty, some).count() == 0
    assert sorted(r["n_features"] for r in resample(some, empty).collect()) == [0, 2, 2]


def test_largest_and_smallest_gains_are_exact(spark):
    gains = np.zeros(BUCKETS, np.int64)
    b = zlib.crc32(b"a") % BUCKETS
    counted = bucket_planes(spark.createDataFrame([(1, "a " * 77)], "doc_id long, text string"))
    for gain in (2**30, -(2**30) - 1, 0):
        gains[b] = gain
        assert weigh(counted, gains).first()["weight"] == 77 * gain
