"""Toxic documents, found by a recurrent network that reads every window of every text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.recurrent import WIDTH, Adam, Network, word_rows
from churnflow.llm.words import short_words

WINDOW, STEP = 32, 24  # words of a window, and from one window's start to the next
MOST_WORDS = 100_000  # distinct words remembered in a task


def window_places(n_words: int) -> np.ndarray:
    """Word numbers of each window, -1 beyond the text. Windows overlap and cover it whole; an empty text has one."""
    starts = np.arange(0, max(1, n_words - WINDOW + STEP), STEP)
    places = starts[:, None] + np.arange(WINDOW)
    return np.where(places < n_words, places, -1)


class _Numbers(dict):
    """Numbers words from 1 in the order in which they are first looked up; 0 stands for no word."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self) + 1
        return number


class Scorer:
    """Highest window score of whole texts, batch by batch. The gates of words seen before are remembered."""

    def __init__(self, network: Network):
        self.network = network
        self._forget()

    def _forget(self) -> None:
        self.ids = _Numbers()
        self.gates = self.network.gates([b""])

    def highest(self, texts: list[bytes | None]) -> np.ndarray:
        if len(self.ids) > MOST_WORDS:
            self._forget()
        ids, known = self.ids, len(self.ids)
        rows, owners = [], []
        for i, text in enumerate(texts):
            words = short_words(text, WIDTH)
            numbers = np.fromiter(map(ids.__getitem__, words), np.int32, len(words))
            places = window_places(len(words))
            rows.append(np.where(places >= 0, np.append(numbers, 0)[places], 0).astype(np.int32))
            owners.append(np.full(len(places), i))
        if len(ids) > known:
            new = list(ids)[known:]
            self.gates = np.concatenate([self.gates, *(self.network.gates(new[at : at + 20_000]) for at in range(0, len(new), 20_000))])
        windows, owner = np.concatenate(rows), np.concatenate(owners)
        best = np.full(len(texts), -np.inf)
        for at in range(0, len(windows), 2048):
            some = np.ascontiguousarray(windows[at : at + 2048].T)
            np.maximum.at(best, owner[at : at + 2048], self.network.forward(self.gates[some], (some > 0).astype(np.float32)))
        return best


def _batches(texts: list, most_bytes: int = 2_000_000) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= most_bytes:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


class ToxicityModel:
    """A trained network, and the line that turns a text's highest window score into a probability."""

    def __init__(self, network: Network, slope: float, base: float):
        self.network, self.slope, self.base = network, slope, base

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` (0 to 1) for each row, from its whole text. Null and empty texts get the score of no words."""
        network, slope, base = self.network, self.slope, self.base

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            scorer = Scorer(network)
            for frame in frames:
                texts = list(frame["text"])
                logits = np.concatenate([scorer.highest(texts[some]) for some in _batches(texts)]) if texts else np.zeros(0)
                yield pd.DataFrame({"doc_id": frame["doc_id"], "score": 1 / (1 + np.exp(-np.clip(slope * logits + base, -50, 50)))})

        return docs.select("doc_id", F.col("text").cast("binary")).mapInPandas(run, "doc_id long, score double")


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> tuple[list[bytes], np.ndarray]:
    """Texts and labels of up to ``most`` documents of either label, the same ones each time."""
    order = F.xxhash64("doc_id")
    marked = labels.where("toxic is not null").select("doc_id", "toxic")
    chosen = marked.where("toxic = 1").orderBy(order).limit(most).unionByName(marked.where("toxic = 0").orderBy(order).limit(most))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), "toxic").collect()
    rows.sort(key=lambda r: r["doc_id"])
    return [bytes(r["text"]) for r in rows], np.array([r["toxic"] for r in rows], np.float32)


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = 1200, turns: int = 360, seed: int = 7) -> ToxicityModel:
    """Train on a sample of labelled documents: ``most`` of either label, at most.

    Labels hold for documents, not windows. So each turn takes from every
    document in its batch one window, at first any, later the one that the
    network finds most toxic. Without both labels in the sample, every text
    scores the share of toxic ones.
    """
    texts, toxic = labelled_sample(docs, labels, most)
    network, rng = Network(seed), np.random.default_rng(seed)
    if len(set(toxic)) < 2:
        share = float(toxic.mean()) if len(toxic) else 0.0
        return ToxicityModel(network, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    words = [short_words(text, WIDTH) for text in texts]
    places = [window_places(len(w)) for w in words]
    optimizer, groups = Adam(network.weights, 0.01), [np.flatnonzero(toxic == 1), np.flatnonzero(toxic == 0)]
    chosen = None
    for turn in range(turns):
        if turn == turns // 2:
            chosen = _likeliest(network, words, places)
        batch = np.concatenate([rng.choice(g, 64) for g in groups])
        windows = []
        for i in batch:
            at = rng.integers(len(places[i])) if chosen is None or (not toxic[i] and rng.random() < 0.5) else chosen[i]
            windows.append([words[i][p] if p >= 0 else b"" for p in places[i][at]])
        own, pairs, counted = word_rows([word for window in windows for word in window])
        shape = (len(batch), WINDOW)
        turned = lambda rows: np.swapaxes(rows.reshape(*shape, *rows.shape[1:]), 0, 1)
        real = turned(np.array([word != b"" for window in windows for word in window], np.float32))
        optimizer.step(network.gradients(turned(own), turned(pairs), turned(counted), real, toxic[batch]))
    scorer = Scorer(network)
    logits = np.concatenate([scorer.highest(texts[some]) for some in _batches(texts)])
    return ToxicityModel(network, *_calibrated(logits, toxic, labels))


def _likeliest(network: Network, words: list[list[bytes]], places: list[np.ndarray]) -> np.ndarray:
    """For each document the number of the window that scores highest."""
    parts = [b" ".join(own[max(0, w[0]) : w[0] + WINDOW]) for own, windows in zip(words, places, strict=True) for w in windows]
    scorer = Scorer(network)
    logits = np.concatenate([scorer.highest(parts[some]) for some in _batches(parts)])
    return np.array([some.argmax() for some in np.split(logits, np.cumsum([len(p) for p in places])[:-1])])


def _calibrated(logits: np.ndarray, toxic: np.ndarray, labels: DataFrame) -> tuple[float, float]:
    """Slope and base of a logistic fit, weighted so that toxic documents have their share among all labels."""
    share = labels.agg(F.avg("toxic")).first()[0]
    weight = np.where(toxic == 1, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    x, fit = np.stack([logits, np.ones_like(logits)]), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(fit @ x, -30, 30)))
        slope = (x * weight * (p - toxic)).sum(axis=1) + 1e-3 * fit
        fit = fit - np.linalg.solve((x * weight * p * (1 - p)) @ x.T + 1e-2 * np.eye(2), slope)
    return float(fit[0]), float(fit[1])
