"""Operators on whole documents, against plain versions over small rows with odd ones among them."""

import hashlib
import os
import re
import zlib
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnflow.llm import license_scan, line_chunks, mixing, multiset_hash, packing, sharding, simhash, surrogates

SCHEMA = "doc_id long, text string, start string, part int"
PASSAGE = "The first sentence of the passage is here. The second one follows it closely. A third adds some more words. Now comes a fourth one. The fifth is the last but two. The sixth is longer than the fifth. The seventh ends it all. "
# Texts made up for these tests.
TEXTS = [
    None, "", "Word", "Ça va, naïve ΣίσυφοΣ? It's 12 o'clock…!", "one two three four five six", "one two three four five six",
    "Released under the MIT\nLicense. The mit license!", "x " * 5000, PASSAGE + "Own ending.", "Own start of it. Another own one. " + PASSAGE,
    "word<|endoftext|> and more\x1c\x00text",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_stable_and_slots_gapless(spark, docs, empty):
    rows = sharding.shard_records(spark.range(3000).selectExpr("id % 2900 as key", "'x' as part"), "key", [1.0, 1.0, 2.0]).collect()
    by_shard = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(3)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert 1300 < len(by_shard[2]) < 1700
    assert {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} == {3}
    assert sharding.shard_records(empty, "doc_id", [1.0]).count() == 0
    assert "row_id" in sharding.shard_records(spark.range(3).selectExpr("id", "id as row_id"), "id", [1.0]).columns


def test_multiset_hash_adds_up():
    parts = ["a", "b", "b", "c"]
    whole = multiset_hash.fingerprint(parts)
    assert np.array_equal(whole, multiset_hash.fingerprint(reversed(parts)))
    assert np.array_equal(multiset_hash.delete(whole, "b"), multiset_hash.fingerprint("abc"))
    assert np.array_equal(multiset_hash.insert(multiset_hash.fingerprint("abc"), "b"), whole)
    assert not np.array_equal(whole, multiset_hash.fingerprint("abc"))


def test_many_equal_paragraphs_count():
    assert np.any(multiset_hash.fingerprint(["a"] * 65536))
    assert not np.array_equal(multiset_hash.fingerprint(["a"] * 32768), multiset_hash.fingerprint(["b"] * 32768))


def test_edited_texts(docs, empty):
    rows = {r["doc_id"]: r for r in multiset_hash.compare_with_edits(docs).collect()}
    order = [t or "" for t in reversed(TEXTS)]
    for i, (text, after) in enumerate(pairwise([*order, order[0]])):
        cut = len(text) // 3
        row = rows[len(TEXTS) - 1 - i]
        assert row["edited_sha256"] == hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()
        assert row["n_chars"] == len(text)
    assert rows[4]["fingerprint"] == rows[5]["fingerprint"]
    assert multiset_hash.compare_with_edits(empty).count() == 0


def test_simhash_groups_equal_brute_force(spark, empty):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [None, "", " ", base, base + " end", base + " other end", "short text", "SHORT  text", base.replace("w7 ", "x ")]
    rows = simhash.near_duplicate_groups(spark.createDataFrame([(10 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    prints = {r["doc_id"]: r["fp"] & (2**64 - 1) for r in rows}
    want = {i: i for i in prints}
    for _ in prints:
        want = {i: min(want[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {r["doc_id"]: r["component_id"] for r in rows} == want
    assert prints[10] == prints[11] == 0
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_packing_round_trip(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, longest=64).collect()
    plain, sequences = Tokenizer.from_file(path), {}
    for i, text in enumerate(TEXTS):
        ids, own = [*plain.encode(text or "", add_special_tokens=False).ids, 1], sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert sum(r["length"] for r in own) == len(ids) == own[0]["doc_tokens"]
        for r in own:
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"] : r["start"] + r["length"]], "<u4").tobytes())
            sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in pairwise(places)) and places[0][0] == 0 and sum(places[-1]) <= 64
    assert packing.pack_documents(empty, path).count() == 0


def test_license_places_equal_a_plain_search(docs, empty):
    rows = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [k for phrase in license_scan.PHRASES for k in range(len(words)) if words[k : k + phrase.count(" ") + 1] == phrase.split()]
        assert (rows[i]["n_words"], rows[i]["n_base"], rows[i]["first_word"]) == (len(words), len(places), min(places, default=None))
    assert rows[6]["labels"] == "mit,mit-notice" and rows[6]["score"] == 1
    assert license_scan.scan_licenses(empty).count() == 0


def test_notices_of_other_licenses_are_told_apart(spark):
    want = {
        "Released under the BSD License": "",
        "Released under the Apache License": "apache",
        "Licensed under CC BY-SA 4.0": "",
        "Licensed under CC BY 4.0": "",
        "Licensed under CC BY-NC 4.0": "cc-by-nc-notice",
        "It is released under the MIT licence": "mit-notice",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc-permission",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.": "mit-conditions",
    }
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")).collect()
    assert [r["labels"] for r in sorted(rows, key=lambda r: r["doc_id"])] == list(want.values())


def test_repeated_passages_stay_once(docs, empty):
    rows = {r["doc_id"]: r for r in line_chunks.remove_repeated_chunks(docs).collect()}
    assert len(rows) == len(TEXTS) and rows[0]["start"] == "clash"
    assert all(rows[i]["text"] == TEXTS[i] for i in range(9))
    assert len(rows[9]["text"]) < len(TEXTS[9]) - 60 and rows[9]["text"].startswith("Own start of it.")
    assert line_chunks.remove_repeated_chunks(empty).count() == 0


def test_passages_of_51_words_go_whole(spark):
    # Sentences made up for the test; each passage stands between other ones in both texts.
    texts, want = [], []
    for n in range(1, 7):
        words = [f"w{n}x{i}" for i in range(51)]
        cuts = [51 * i // n for i in range(n + 1)]
        passage = "".join(" ".join(words[a:b]) + ". " for a, b in pairwise(cuts))
        for copy, end in enumerate(("Then it ends.", "\nOther end.")):
            own = f"Start {copy} of {n}. "
            texts.append(own + (passage if copy == 0 else passage.rstrip()) + end)
            want.append(texts[-1] if copy == 0 else own + "Other end.")
    rows = line_chunks.remove_repeated_chunks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["text"] for r in sorted(rows, key=lambda r: r["doc_id"])] == want


def test_repeats_within_a_text_and_short_lines(spark):
    # Lines made up for the test.
    line, short = "This line has some forty characters in it.\n", "".join(f"{i}. " for i in range(30))
    texts = [line * 5, "Own. " + short + "Middle one.\n" + short + "End.", "Yes. No. " + line + "\n" + "Yes. No. "]
    rows = line_chunks.remove_repeated_chunks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["text"] for r in sorted(rows, key=lambda r: r["doc_id"])] == [line * 2, "Own. " + short + "Middle one.\nEnd.", texts[2]]


def test_chunks_add_up_to_the_text(docs):
    assert all("".join(r["chunks"]) == (r["text"] or "") for r in line_chunks.with_chunks(docs).collect())


def test_surrogates_keep_identity_and_format(spark, empty):
    # All names, numbers and keys are made up for the test.
    texts = ["Mr. Jon Doe, +1 (017) 555-7713, jon@mail.example.com", "mail JON@mail.example.com or 1 017 555 7713", "Frau Eva Muster 10.1.2.3", None, "clean text"]
    rows = {r["doc_id"]: r for r in surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()}
    assert [rows[i]["replaced"] for i in range(5)] == [4, 2, 3, 0, 0]
    assert rows[3]["text"] is None and rows[4]["text"] == "clean text"
    first, second = rows[0]["text"], rows[1]["text"]
    assert not re.search("Jon|Doe|7713|jon@|Eva|Muster|10.1.2.3", first + second + rows[2]["text"])
    assert re.fullmatch(r"Mr\. \w+ \w+, \+\d \(\d{3}\) \d{3}-\d{4}, \w{3}@\w+\.example", first)
    assert re.search(r"\w+@\w+\.example", first)[0] == re.search(r"\w+@\w+\.example", second)[0]
    assert re.sub(r"\D", "", first) == re.sub(r"\D", "", second)
    assert surrogates.replace_personal_data(empty, "key").count() == 0


# Made-up texts, and what their surrogates look like. A group that recurs is the same person or number.
PEOPLE = {
    "Mr John Smith wrote. Smith said so.": r"Mr \w+ (\w+) wrote\. \1 said so\.",
    "Mr Smith; Mr John Smith; John Smith": r"Mr (\w+); Mr (\w+) \1; \2 \1",
    "Mr John Paul Smith's car": r"Mr [\w-]+ [\w-]+ \w+'s car",
    "Mrs Anna-Maria Weber": r"Mrs [\w-]+ \w+",
    "Mr O'Brien met Dr. Jane Roe and Mrs Jane Roe": r"Mr \w+ met Dr\. ([\w-]+) (\w+) and Mrs \1 \2",
    "Herr Ludwig van Buren": r"Herr \w+ van \w+",
    "Call 030.555.7712": r"Call \d{3}\.\d{3}\.\d{4}",
    "Call (030) 555-7712 or 0305557712": r"Call \((\d{3})\) (\d{3})-(\d{4}) or \1\2\3",
}
PLAIN = ["born 1980-02-03", "on 03.02.1980 12:30", "1980-02-03 12:30", "in 1990-2000", "12 000 000 people", "1000000 rows", "1.234.567 units", "Smith said", "555 000 of 2019"]


def test_people_stay_one_person_and_dates_stay(spark):
    texts = [*PEOPLE, *PLAIN]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] * 2, "doc_id long, text string")
    rows = surrogates.replace_personal_data(docs, "key").collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        old = texts[row["doc_id"]]
        if old in PLAIN:
            assert row["text"] == old
        else:
            assert re.fullmatch(PEOPLE[old], row["text"]), (old, row["text"])
            assert not re.search("John|Smith|Anna-Maria|Weber|Brien|Jane|Roe|Ludwig|Buren|7712", row["text"])


def test_colliding_surrogates_get_another_turn(spark):
    entities = spark.range(300).selectExpr("'ip' as kind", "concat('1.2.', id div 250, '.', id % 250) as same").union(spark.range(60).selectExpr("'number' as kind", "cast(10 + id as string) as same"))
    rows = surrogates.distinct_surrogates(entities.where("kind = 'ip' or same < '40'"), "key").collect()
    assert len({(r["kind"], r["surrogate"]) for r in rows}) == len(rows) == 330
    assert not {r["surrogate"] for r in rows} & {r["same"] for r in rows}


def test_rates_reach_the_targets(spark, empty):
    rows = [(i, ("%%% junk | " if i % 3 == 0 else "plain good words ") * (5 + i % 7)) for i in range(300)] + [(300, None), (301, "")]
    labelled = spark.createDataFrame([(i, "poor" if i % 3 == 0 else "good") for i in range(0, 300, 2)], "doc_id long, domain string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = mixing.mix(docs, labelled, {"good": 0.9, "poor": 0.1}, "good").collect()
    totals = np.sum([np.array(r["posterior"]) * r["tokens"] * r["rate"] for r in got], axis=0)
    assert len(got) == 302 and min(r["rate"] for r in got) >= 0
    assert np.allclose(totals / totals.sum(), [0.9, 0.1], atol=0.01)
    twice = mixing.mixed_documents(docs.where("doc_id < 20").union(docs.where("doc_id < 20")), labelled, {"good": 1.0}, "good")
    assert twice.count() == 40
    assert mixing.mix(empty, labelled, {"good": 0.9, "poor": 0.1}, "good").count() == 0
