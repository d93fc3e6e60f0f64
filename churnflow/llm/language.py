"""Language identification by pieces of words, summed over all ways to cut a word into pieces.

Every language has its own probabilities for the pieces of one public
vocabulary. A word's probability in a language is the sum, over all its
segmentations, of the product of their pieces' probabilities. A forward pass
over the word's bytes gives that sum. Expected piece counts, from forward and
backward passes over sample words, teach the probabilities.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.functions.partitioning import spread
from churnflow.plans.storage import materialize

#: Pieces have 8 bytes at most, so that a piece fits a 64-bit number.
LONGEST = 8
#: Words of more bytes are scored in parts of this size, one after the other.
PART = 32
#: Keeps products of probabilities within the range of doubles; taken out again at the end.
SCALE = 64.0
UNKNOWN = "und"


def read_vocabulary(path: str) -> np.ndarray:
    """The pieces of up to ``LONGEST`` bytes in a rank file (a base64 piece and its rank on each line), as big-endian numbers.

    Single bytes are always pieces, so every word has a segmentation.
    """
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    pieces |= {bytes([b]) for b in range(256)}
    return np.array(sorted({int.from_bytes(p, "big") for p in pieces if len(p) <= LONGEST and p[0]} | {0}), np.uint64)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words, each after a space, and for each place the word's number and the text it stands in.

    Words are runs of letters and their marks, in lower case.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.large_string())), r"[^\pL\pM]+", " ")
    lists = pc.utf8_split_whitespace(pc.utf8_trim(plain, " "))
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(words), 0)
    coded = pc.filter(words, real).dictionary_encode()
    space, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    return pc.binary_join_element_wise(space, coded.dictionary, none), coded.indices.to_numpy(False), pc.filter(owner, real).to_numpy(False)


class Lattice:
    """Forward and backward passes over many words at once, for all languages."""

    def __init__(self, vocabulary: np.ndarray, chances: np.ndarray):
        sizes = np.maximum(1, -(-np.array([int(v).bit_length() for v in vocabulary]) // 8))
        self.index = pd.Index(vocabulary)
        # The last row is for strings that are no piece.
        self.chances = np.vstack([chances * SCALE ** sizes[:, None], np.zeros((1, chances.shape[1]))])

    def _parts(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The words' bytes in parts of equal length, and the word that each part belongs to."""
        words = words.cast(pa.large_binary())
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        lengths = np.diff(offsets)
        counts = -(-lengths // PART)
        owner = np.repeat(np.arange(len(lengths)), counts)
        begin = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * PART
        size = np.minimum(lengths[owner] - begin, PART)
        order = np.argsort(size, kind="stable")
        for some in np.split(order, np.flatnonzero(np.diff(size[order])) + 1):
            for at in range(0, len(some), 20_000):
                rows = some[at : at + 20_000]
                yield data[(offsets[owner[rows]] + begin[rows])[:, None] + np.arange(size[rows[0]])], owner[rows]

    def _pieces(self, text: np.ndarray) -> list[np.ndarray]:
        """For each piece length the numbers of the pieces that start at each byte, by byte and word; -1 for none."""
        columns = text.T.astype(np.uint64)
        keys, found = columns, [self.index.get_indexer(columns.ravel()).reshape(columns.shape)]
        for length in range(2, min(LONGEST, len(columns)) + 1):
            keys = keys[:-1] << np.uint64(8) | columns[length - 1 :]
            found.append(self.index.get_indexer(keys.ravel()).reshape(keys.shape))
        return found

    def _forward(self, pieces: list[np.ndarray]) -> np.ndarray:
        n, m = pieces[0].shape
        reached = np.zeros((n + 1, m, self.chances.shape[1]))
        reached[0] = 1
        for end in range(1, n + 1):
            for length in range(1, min(len(pieces), end) + 1):
                ids = pieces[length - 1][end - length]
                some = np.flatnonzero(ids >= 0)
                reached[end, some] += reached[end - length, some] * self.chances[ids[some]]
        return reached

    def log_chances(self, words: pa.Array) -> np.ndarray:
        """Each word's log probability in each language, summed over its segmentations."""
        logs = np.zeros((len(words), self.chances.shape[1]))
        for text, owner in self._parts(words):
            total = self._forward(self._pieces(text))[-1]
            np.add.at(logs, owner, np.log(total) - text.shape[1] * np.log(SCALE))
        return logs

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in each language's words, which occur ``counts`` times there."""
        expected = np.zeros_like(self.chances)
        for text, owner in self._parts(words):
            pieces = self._pieces(text)
            n, forward = text.shape[1], self._forward(pieces)
            backward = np.zeros_like(forward)
            backward[n] = counts[owner] / forward[n]
            for start in reversed(range(n)):
                for length in range(1, min(len(pieces), n - start) + 1):
                    ids = pieces[length - 1][start]
                    some = np.flatnonzero(ids >= 0)
                    on = backward[start + length, some] * self.chances[ids[some]]
                    backward[start, some] += on
                    for language, used in enumerate((forward[start, some] * on).T):
                        expected[:, language] += np.bincount(ids[some], used, len(expected))
        return expected[:-1]


class LanguageModel:
    """Piece probabilities of each language, and the languages' shares among the labelled documents."""

    def __init__(self, languages: list[str], shares: np.ndarray, vocabulary: np.ndarray, chances: np.ndarray):
        self.languages, self.shares, self.vocabulary, self.chances = languages, shares, vocabulary, chances

    def predict(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``language`` and ``score``, the language's probability, for the whole text of each row.

        Texts that are null or have no letter are ``und`` with a score of 0, as is
        every text if no language was learned. Repeated rows are scored one by
        one; other columns are ignored.
        """
        names, shares, vocabulary, chances = np.array([*self.languages, UNKNOWN], object), self.shares, self.vocabulary, self.chances

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice = Lattice(vocabulary, chances)
            for batch in batches:
                best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
                lettered = pc.fill_null(pc.match_substring_regex(batch["text"], r"\pL"), False).to_numpy(False)
                if len(names) > 1 and lettered.any():
                    words, word, owner = words_of(batch["text"])
                    logs = lattice.log_chances(words)
                    sums = np.stack([np.bincount(owner, of_language[word], len(batch)) for of_language in logs.T], axis=1) + np.log(shares)
                    odds = np.exp(sums - sums.max(axis=1, keepdims=True))
                    best = np.where(lettered, odds.argmax(axis=1), best)
                    score = np.where(lettered, 1 / odds.sum(axis=1), score)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "language", "score"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, language string, score double")


def _word_counts(sample: DataFrame) -> DataFrame:
    """``language``, ``word`` and ``n`` for the words of a sample."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, word, owner = words_of(batch["text"])
            languages = batch["language"].to_numpy()
            pairs, n = np.unique(languages[owner] * np.int64(max(1, len(words))) + word, return_counts=True)
            language, word = np.divmod(pairs, max(1, len(words)))
            yield pa.RecordBatch.from_arrays([pa.array(language.astype(np.int32)), words.take(pa.array(word)).cast(pa.string()), pa.array(n)], names=["language", "word", "n"])

    counts = sample.mapInArrow(count, "language int, word string, n long")
    return counts.groupBy("language", "word").agg(F.sum("n").alias("n"))


def learn_languages(docs: DataFrame, vocabulary_path: str, most: int = 1000, rounds: int = 4, floor: float = 0.01) -> LanguageModel:
    """Learn the languages in column ``lang`` from about ``most`` documents of each, chosen by a hash of ``doc_id``.

    ``vocabulary_path`` is a public rank file such as ``byte_bpe_multi_50k.tiktoken``.
    Piece probabilities start equal; each of the ``rounds`` sets them to the
    expected counts over all segmentations. A share of ``floor`` is spread over
    all pieces, so that no word is impossible.

    Rows with a null ``lang`` or ``text`` teach nothing. Each language has one
    vector in the driver's memory, whatever the number of documents.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages, vocabulary = sorted(sizes), read_vocabulary(vocabulary_path)
    chances = np.full((len(vocabulary), len(languages)), 1 / len(vocabulary))
    total = np.array([sizes[name] for name in languages], float)
    if languages:
        limits = docs.sparkSession.createDataFrame([(name, i, most / sizes[name]) for i, name in enumerate(languages)], "lang string, language int, share double")
        chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
        sample = labelled.join(F.broadcast(limits), "lang").where(chance < F.col("share")).select("language", "text")
        words = spread(materialize(_word_counts(sample), "words"))
        for _ in range(rounds):
            used = _expected(words, vocabulary, chances)
            chances = (1 - floor) * used / np.maximum(used.sum(axis=0), 1e-300) + floor / len(vocabulary)
    return LanguageModel(languages, total / max(1.0, total.sum()), vocabulary, chances)


def _expected(words: DataFrame, vocabulary: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Expected counts of all pieces in all languages: one row for each from every task, then their sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, expected = Lattice(vocabulary, chances), np.zeros_like(chances)
        for batch in batches:
            counts = np.zeros((len(batch), chances.shape[1]))
            counts[np.arange(len(batch)), batch["language"].to_numpy()] = batch["n"].to_numpy()
            expected += lattice.expected_counts(batch["word"].cast(pa.large_string()), counts)
        piece, language = np.nonzero(expected)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(expected[piece, language])], names=["piece", "language", "n"])

    total = np.zeros_like(chances)
    sums = words.mapInArrow(run, "piece long, language long, n double").groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
    total[sums["piece"], sums["language"]] = sums["n"]
    return total
