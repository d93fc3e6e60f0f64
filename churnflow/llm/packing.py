"""Packing tokenized documents into sequences of fixed length, by shortest-pack-first over the length histogram."""

from __future__ import annotations

import heapq
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from churnflow.llm.numbering import number_within, stored_rows

#: The split pattern of the lower-case word tokenizer (word_bpe_49k.json).
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
PIECE_TABLE = "doc_id long, start long, length int, ids_crc32 long, doc_tokens long"


class _Remembered(dict):
    """A dictionary that makes what it lacks. ``trim`` empties it once it holds over ``most`` entries."""

    def __init__(self, make, most: int = 300_000):
        self.make, self.most = make, most

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value

    def trim(self) -> None:
        if len(self) > self.most:
            self.clear()


class WordIds:
    """Token ids of whole texts, as little-endian 32-bit numbers, remembering words seen before.

    The tokenizer drops white space, never joins characters across it and
    lower-cases, so a text's ids are those of its words in a row.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.specials = [t.content.encode() for t in self.whole.get_added_tokens_decoder().values()]
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.pieces = _Remembered(lambda piece: _packed(self.plain.encode(piece, add_special_tokens=False).ids))
        self.words = _Remembered(self._word)

    def _word(self, word: bytes) -> bytes:
        # A capital sigma becomes the plain small one: the tokenizer lower-cases by character.
        text = unicodedata.normalize("NFC", word.decode()).replace("Σ", "σ").lower()
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def __call__(self, text: bytes) -> bytes:
        if any(special in text for special in self.specials):
            return _packed(self.whole.encode(text.decode(), add_special_tokens=False).ids)
        ids = b"".join(map(self.words.__getitem__, text.lower().split()))
        self.words.trim()
        self.pieces.trim()
        return ids


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def token_pieces(docs: DataFrame, tokenizer: str, longest: int, end_id: int) -> DataFrame:
    """The documents' token ids with ``end_id`` after each, cut into pieces of ``longest`` ids and a rest."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of, end = WordIds(tokenizer), _packed([end_id])
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                ids = ids_of(text) + end
                total = len(ids) // 4
                for start in range(0, total, longest):
                    piece = ids[4 * start : 4 * (start + longest)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInPandas(cut, PIECE_TABLE)


def shortest_pack_first(histogram: dict[int, int], longest: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns and how many sequences follow each, for a histogram of piece lengths.

    Lengths are placed from the longest to the shortest. Each goes to the
    packs that hold the least so far, if it fits there, else it opens new
    ones. Packs with the same pattern move together, so the work depends on
    the number of lengths, not of pieces.
    """
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    fills: list[int] = []
    done: list[tuple[tuple[int, ...], int]] = []

    def put(fill: int, pattern: tuple[int, ...], count: int) -> None:
        if fill == longest:
            done.append((pattern, count))
            return
        if not packs[fill]:
            heapq.heappush(fills, fill)
        packs[fill].append((pattern, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not fills or fills[0] + length > longest:
                put(length, (length,), left)
                break
            fill = fills[0]
            pattern, count = packs[fill].pop()
            if not packs[fill]:
                heapq.heappop(fills)
            taken = min(left, count)
            if taken < count:
                put(fill, pattern, count - taken)
            put(fill + length, (*pattern, length), taken)
            left -= taken
    return done + [pack for fill in packs.values() for pack in fill]


def pack_documents(docs: DataFrame, tokenizer: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """One row for each piece of a document, with the sequence it goes to and its place there.

    ``tokenizer`` is the path of ``word_bpe_49k.json``. Columns: ``doc_id``,
    ``start`` (the document's ids before the piece), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset``. A null or empty text is its
    end token alone; repeated rows are packed one by one; an empty table gives
    an empty result. Other columns are ignored.

    Only the histogram, ``longest`` numbers at most, comes to the driver. Its
    patterns say which ranks among the pieces of a length go where.
    """
    spark = docs.sparkSession
    pieces = stored_rows(token_pieces(docs, tokenizer, longest, end_id), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, taken, first = [], defaultdict(int), 0
    for pattern, count in shortest_pack_first(histogram, longest):
        offset = 0
        for length in pattern:
            places.append((length, taken[length], taken[length] + count, first, offset))
            taken[length] += count
            offset += length
        first += count
    table = spark.createDataFrame(places, "of int, low long, high long, first long, offset long")
    ranked = number_within(pieces, "length", "rank")
    inside = (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    return ranked.join(F.broadcast(table), inside).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens", (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset"
    )
