"""Licence notices in texts: an exact set-similarity join of word windows with notice templates."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.words import lower_words

#: Phrases whose every place counts, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Wording of common licence notices and paragraphs of the licences' own texts, with labels of their own.
NOTICES = {
    "all-rights-reserved": "all rights reserved",
    "apache-conditions": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "apache-grant": "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative works of publicly display publicly perform sublicense and distribute the work",
    "apache-notice": "licensed under the apache license version 2 0",
    "bsd-notice": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-warranty": "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed",
    "cc-by-nc-notice": "licensed under cc by nc 4 0",
    "gpl-copying": "everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed",
    "gpl-notice": "this work is licensed under the gnu general public license version 3",
    "isc-permission": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "mit-conditions": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-notice": "released under the mit license",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense-notice": "this is free and unencumbered software released into the public domain",
}
#: Words that name the licence. A notice that lacks one of them is another licence's.
NAMING = {"apache-notice": "apache", "cc-by-nc-notice": "cc nc", "gpl-notice": "gnu general", "mit-notice": "mit", "mpl-notice": "mozilla"}
MATCHES = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def word_counts(docs: DataFrame, words: Sequence[bytes]) -> Counter:
    """How often each of the given words stands in all texts. One row a word comes to the driver."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, found = set(words), Counter()
        for frame in frames:
            for text in frame["text"]:
                found.update(filter(wanted.__contains__, lower_words(text)))
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    totals = docs.select(F.col("text").cast("binary")).mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return Counter({bytes(r["word"]): r["n"] for r in totals.collect()})


class Templates:
    """Word sets to find, indexed by the rare words that a window cannot lack.

    A window holds a template if it has at least ``threshold`` of its distinct
    words, and all of those that ``naming`` gives for it. Words are ordered from rare to frequent over the corpus. A window
    that holds a template of ``n`` words, ``k`` of them needed, has one of its
    first ``n - k + 1``; only those are looked up.
    """

    def __init__(self, texts: Mapping[str, str], threshold: float, counts: Counter, naming: Mapping[str, str] | None = None):
        self.index: dict[bytes, list[tuple[str, int]]] = {}
        self.words: dict[str, list[bytes]] = {}
        self.naming = {name: set(lower_words(words.encode())) for name, words in (naming or {}).items()}
        self.needed: dict[str, int] = {}
        self.spans: dict[str, int] = {}
        for name, text in texts.items():
            all_words = lower_words(text.encode())
            self.words[name] = sorted(set(all_words), key=lambda word: (counts[word], word))
            n = len(self.words[name])
            self.needed[name] = ceil(threshold * n - 1e-9)
            self.spans[name] = len(all_words)
            for at, word in enumerate(self.words[name][: n - self.needed[name] + 1]):
                self.index.setdefault(word, []).append((name, at))

    def windows(self, words: list[bytes], hits: list[int]) -> Iterator[tuple[str, int, float]]:
        """Template, place of its rare word and share of its words, for each window that holds one.

        A template's windows have its own length. Those around a place of a rare
        word are compared, and only if enough words can still match: the window
        must be long enough, and words ordered before this one don't count, as
        windows with those are found there.
        """
        for at in hits:
            for name, order in self.index.get(words[at], ()):
                own, span, needed = self.words[name], self.spans[name], self.needed[name]
                if len(own) - order < needed or len(words) < needed:
                    continue
                later, best, naming = set(own[order:]), 0, self.naming.get(name, set())
                near = words[max(0, at - span + 1) : at + span]
                if len(later.intersection(near)) < needed or not naming <= later.intersection(near):
                    continue
                for start in range(max(1, len(near) - span + 1)):
                    held = later.intersection(near[start : start + span])
                    if naming <= held:
                        best = max(best, len(held))
                if best >= needed:
                    yield name, at, best / len(own)


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES, threshold: float = 0.8, naming: Mapping[str, str] = NAMING) -> DataFrame:
    """One row for each document: where the phrases stand, and which notices its windows hold.

    ``n_base`` counts the places where a phrase's words stand consecutively,
    ``first_word`` and ``last_word`` are the smallest and largest start (null
    without any). ``labels`` also has those of notices of which a window holds
    at least ``threshold`` of the words and all its ``naming`` ones; ``score`` is the largest share found,
    1 for a phrase and 0 for nothing. A null text is an empty one, an empty
    table gives an empty result, and other columns are ignored.

    The templates' words are counted over all texts first, to look for the
    rarest ones.
    """
    vocabulary = sorted({word for text in (*phrases, *notices.values()) for word in lower_words(text.encode())})
    counts = word_counts(docs, vocabulary)

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        exact = Templates({phrase: phrase for phrase in phrases}, 1.0, counts)
        loose = Templates(notices, threshold, counts, naming)
        rare = {*exact.index, *loose.index}
        split = {phrase: lower_words(phrase.encode()) for phrase in phrases}
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                words = lower_words(text)
                hits = [at for at, word in enumerate(words) if word in rare] if not rare.isdisjoint(words) else []
                places, base, labels, score = set(), set(), set(), 0.0
                for phrase, at, _ in exact.windows(words, hits):
                    own = split[phrase]
                    for start in range(max(0, at - len(own) + 1), at + 1):
                        if words[start : start + len(own)] == own:
                            places.add((start, phrase))
                            base.add(phrases[phrase])
                            score = 1.0
                for name, _, share in loose.windows(words, hits):
                    labels.add(name)
                    score = max(score, share)
                starts = [start for start, _ in places]
                rows.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(base | labels)), score))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in MATCHES.split(", ")]).astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", F.col("text").cast("binary")).mapInPandas(scan, MATCHES)
