"""Language identification: segmentation sums against a plain recursion, and accuracy on held-out documents."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnflow.llm.language import SCALE, Lattice, learn_languages, read_vocabulary
from churnflow.llm.queries import document_languages


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_all_segmentations_are_summed(vocabulary_path):
    vocabulary = read_vocabulary(vocabulary_path)
    chances = np.random.default_rng(1).dirichlet(np.ones(len(vocabulary)), 2).T
    number = {int(v).to_bytes(8, "big").lstrip(b"\0") or b"\0": i for i, v in enumerate(vocabulary)}
    words = [" the", " a", " naïve", " 漢字", " Ünïcode", " wordwordwordword"]
    counts = np.arange(12.0).reshape(6, 2)

    def segmentations(word):
        if not word:
            yield []
        for length in range(1, min(8, len(word)) + 1):
            if word[:length] in number:
                for rest in segmentations(word[length:]):
                    yield [number[word[:length]], *rest]

    logs, expected = np.zeros((6, 2)), np.zeros_like(chances)
    for w, word in enumerate(words):
        ways = [(way, np.prod(chances[way], axis=0)) for way in segmentations(word.encode())]
        total = sum(p for _, p in ways)
        logs[w] = np.log(total)
        for way, p in ways:
            for piece in way:
                expected[piece] += counts[w] * p / total
    lattice = Lattice(vocabulary, chances)
    assert np.allclose(lattice.log_chances(pa.array(words, pa.large_string())), logs)
    assert np.allclose(lattice.expected_counts(pa.array(words, pa.large_string()), counts), expected)
    assert SCALE > 1


def test_odd_texts(spark, vocabulary_path):
    # Sentences made up for the test.
    known = [(i, ("the cat and the dog are in the house " if i % 2 else "die Katze und der Hund sind in dem Haus ") * (1 + i % 3), "en" if i % 2 else "de") for i in range(60)]
    docs = spark.createDataFrame([*known, (60, None, "en"), (61, "dog", None), (62, "", "de")], "doc_id long, text string, lang string")
    model = learn_languages(docs, vocabulary_path)
    odd = [None, "", "12 -- !", "Der Hund", "THE DOG", "the " * 50000, "d" * 100000, "漢字", "́", "the dog", "the dog"]
    rows = model.predict(spark.createDataFrame([(i, t, i) for i, t in enumerate(odd)], "doc_id long, text string, score int")).collect()
    got = {r["doc_id"]: r["language"] for r in rows}
    assert [got[i] for i in (0, 1, 2, 8)] == ["und"] * 4
    assert [got[i] for i in (3, 4, 5, 9, 10)] == ["de", "en", "en", "en", "en"]
    assert got[6] in ("de", "en") and got[7] in ("de", "en") and len(rows) == len(odd)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_without_labels_or_documents(spark, vocabulary_path):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = learn_languages(docs, vocabulary_path)
    assert [tuple(r) for r in model.predict(docs).collect()] == [(1, "und", 0.0)]
    assert model.predict(docs.limit(0)).count() == 0


def test_held_out_documents(spark, sf001):
    found = document_languages(spark, sf001).where("held_out")
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right >= 0.97
