"""Removal of repeated passages against a plain version over random lines, and what happens when hashes collide."""

import random
import re

import pytest
from pyspark.sql import functions as F

from churnflow.llm import line_chunks


def plain_version(docs):
    """Texts by id, with the same rule written line by line."""
    lines = {i: re.split(line_chunks.LINE_END, text or "") for i, text in docs}
    plain = {i: [line.strip(" \t\r\n") for line in own] for i, own in lines.items()}
    is_long = lambda line: len(line) > 100 and len(re.split(r"\s+", line)) > 50
    first, result = {}, {}
    for i in sorted(lines):
        own, gone = plain[i], set()
        windows = [(tuple(own[k : k + 2]), k) for k in range(len(own) - 1)] + [((line,), k) for k, line in enumerate(own) if is_long(line)]
        for window, k in sorted(windows, key=lambda w: w[1]):
            doc, start = first.setdefault(window, (i, k))
            if (doc, start) != (i, k):
                gone |= set(range(max(k, start + len(window)) if doc == i else k, k + len(window)))
        weigh = lambda line: 0 if not line else 60 if is_long(line) else min(len(line) + 1, 59)
        runs = [[]]
        for k in sorted(gone):
            if runs[-1] and runs[-1][-1] != k - 1:
                runs.append([])
            runs[-1].append(k)
        heavy = {k for run in runs if sum(weigh(own[k]) for k in run) >= 60 for k in run}
        result[i] = "".join(line for k, line in enumerate(lines[i]) if k not in heavy)
    return result


def random_docs():
    # Lines made up for the test: few different ones, so that runs of all lengths repeat; blank, short and very long ones too.
    draw = random.Random(5)
    lines = [f"Line {i} has {'more ' * (i % 9)}words.\n" for i in range(25)] + ["\n", "  \n", "No. ", "Yes! ", "word " * 60 + "\n", "é" * 40 + ". "]
    docs = [(i, "".join(draw.choice(lines) for _ in range(draw.randrange(25)))) for i in range(60)]
    return docs + [(60 + i, docs[i][1][20:] + "end") for i in range(20)]


def test_random_texts_equal_a_plain_version(spark):
    docs = random_docs()
    got = line_chunks.remove_repeated_chunks(spark.createDataFrame(docs, "doc_id long, text string").repartition(6))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == plain_version(docs)


def test_dealing_frequent_windows_changes_nothing(spark, monkeypatch):
    docs = random_docs()
    none = line_chunks.frequent_windows(spark.createDataFrame(docs, "doc_id long, text string")).where("false")
    monkeypatch.setattr(line_chunks, "frequent_windows", lambda docs: none)
    got = line_chunks.remove_repeated_chunks(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == plain_version(docs)


def test_unlike_windows_with_one_hash_stay(spark, monkeypatch):
    # A hash that tells nothing apart: only the comparison of bytes is left.
    one_hash = line_chunks.rolling_hashes
    monkeypatch.setattr(line_chunks, "rolling_hashes", lambda docs: one_hash(docs).withColumn("hash", F.lit(7).cast("long")))
    docs = [(1, "The first line of one text.\nThe second line of that text.\n"), (2, "Another line of some text.\nOnce more another line there.\n")]
    got = line_chunks.remove_repeated_chunks(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == dict(docs)


@pytest.mark.parametrize("columns", ["doc_id long, text string", "doc_id long, text string, windows int, begin string, chunks string, hash long"])
def test_odd_rows_and_clashing_names(spark, columns):
    text = "A line that stands in two texts.\nAnd one more that follows it there.\n"
    rest = (1, "b", "c", 2)[: columns.count(",") - 1]
    docs = spark.createDataFrame([(i, t, *rest) for i, t in [(None, text), (1, text), (1, text), (2, text), (3, None)]], columns)
    got = line_chunks.remove_repeated_chunks(docs)
    assert got.columns == docs.columns
    assert sorted(((r["doc_id"] or 0, r["text"], *tuple(r)[2:]) for r in got.collect()), key=str) == sorted(
        [(0, text, *rest), (1, text, *rest), (1, text, *rest), (2, "", *rest), (3, None, *rest)], key=str
    )


def test_long_lines_have_over_fifty_words_whatever_parts_them(spark):
    lines = [part.join(["w" * size] * n) for part in (" ", "\t", "  ", " \f", "\r\n") for n in (1, 49, 50, 51, 52) for size in (1, 3, 40)]
    got = spark.createDataFrame([(line,) for line in lines], "line string").select("line", line_chunks._is_long(F.col("line")).alias("long")).collect()
    assert all(r["long"] == (len(r["line"].split()) > 50) for r in got) and len(got) == len(lines)
