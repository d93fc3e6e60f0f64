"""Learned and vector operators: gradients, held-out accuracy and brute force."""

import numpy as np

from churnflow.llm.embeddings import near_vector_groups
from churnflow.llm.recurrent import Network, word_rows
from churnflow.llm.toxicity import Scorer, train_toxicity, window_places
from churnflow.llm.words import short_words


def test_windows_cover_the_text():
    for n in (0, 1, 31, 32, 33, 56, 57, 500):
        assert set(window_places(n).ravel()) - {-1} == set(range(n))


def test_long_words_are_read_to_their_end():
    # Texts made up for the test.
    text = "今天天气很好我们一起去公园散步吧。然后回家\u00a0Überraschungsgeschenkpapier—end"
    words = short_words(text.encode(), 16)
    assert b"".join(words).decode() == "今天天气很好我们一起去公园散步吧然后回家Überraschungsgeschenkpapierend"
    assert max(map(len, words)) <= 16 and "然后回家".encode() in words and words[-1] == b"end"
    same, other = Scorer(Network(3)).highest([text.encode(), text.replace("散步", "打架").encode()])
    assert same != other


def test_gradients_equal_differences():
    network, labels = Network(3), np.array([1, 0, 1], np.float32)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    network.weights["attend"] += 0.3
    own, pairs, counted = word_rows([b"some", b"words", b"here", b"and", b"more", b"there"])
    rows = [x.reshape(2, 3, *x.shape[1:]) for x in (own, pairs, counted)]
    real = np.ones((2, 3), np.float32)

    def loss():
        keep, w = [], network.weights
        x = w["word"][rows[0]] + (w["pair"][rows[1]] * rows[2][..., None]).sum(axis=2) / np.sqrt(1 + rows[2].sum(axis=2))[..., None]
        logits = network.forward(x @ w["in"] + w["bias"], real, keep)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    grads = network.gradients(*rows, real, labels)
    for name in ("in", "ahead", "back", "attend", "out", "base", "bias"):
        at = np.unravel_index(np.abs(grads[name]).argmax(), grads[name].shape)
        before = network.weights[name][at]
        network.weights[name][at] = before + 1e-2
        high = loss()
        network.weights[name][at] = before - 1e-2
        assert abs((high - loss()) / 2e-2 - grads[name][at]) < 0.05 * abs(grads[name][at]) + 1e-4, name
        network.weights[name][at] = before


def test_toxicity_on_held_out_documents(spark):
    rng = np.random.default_rng(1)
    usual, bad = [f"word{i}" for i in range(300)], ["nasty", "vile", "awful"]  # made up for the test
    rows = []
    for i in range(400):
        words = list(rng.choice(usual, rng.integers(5, 150)))
        for at in rng.integers(0, len(words), 4 * (i % 2)):
            words[at] = str(rng.choice(bad))
        rows.append((i, " ".join(words), i % 2))
    table = spark.createDataFrame([*rows, (400, None, None), (401, "", None)], "doc_id long, text string, toxic int")
    model = train_toxicity(table, table.where("doc_id < 300").select("doc_id", "toxic"), turns=150)
    scores = {r["doc_id"]: r["score"] for r in model.score(table).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values()) and scores[400] == scores[401]
    assert np.mean([(scores[i] >= 0.3) == (i % 2) for i in range(300, 400)]) > 0.9
    none = train_toxicity(table.limit(0), table.select("doc_id", "toxic").limit(0))
    assert none.score(table.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 32))
    vectors = [c + rng.standard_normal(32) * 0.1 for c in centres for _ in range(4)] + [centres[0]] * 3
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.array(vectors, np.float32))]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0]]
    got = near_vector_groups(spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<float>")).collect()
    links = {r["vec_id"]: r["n_links"] for r in got}
    unit = np.array([v for _, v in rows]) / np.linalg.norm([v for _, v in rows], axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert all(links[i] <= n for i, n in enumerate(want)) and sum(links.values()) >= 0.9 * want.sum() > 0
    assert all(links[1000 + i] == 0 for i in range(len(odd))) and sum(r["kept"] for r in got) >= 60 + len(odd)
    assert near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
