"""Fill-in-the-middle samples against a plain version, text by text."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from churnflow.llm.fill_in_middle import fill_in_middle, restored_text

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Texts made up for the test: odd spaces, marks beyond ASCII, sentinels and parts of them.
TEXTS = [
    None, "", " ", "word", "two words", " \n leading and trailing \t\n", "no-break space stays inside", "a <P> sentinel", "almost <P and <S and M>",
    "漢字とかな 混じり 😀 文", "nul\x00 and \x1c unit \x7f", "line one\r\nline two\r\n\r\n", "x " * 30000, "ends in <", "> starts",
]


def plain_sample(doc_id, text, rate=50, suffix_first=80, seed=42):
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return text, n, "plain", None, None
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < suffix_first:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", n, "spm", len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", n, "psm", len(prefix), len(middle)


@pytest.mark.parametrize("rate", [50, 100])
def test_samples_equal_a_plain_version(spark, rate):
    rows = [(i, t, "clash", i * 2) for i, t in enumerate(TEXTS * 8)] + [(3, "two words", None, None), (3, "two words", None, None), (None, "no id here", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, extra int")
    got = fill_in_middle(docs, rate=rate).select("*", restored_text(F.col("text"), F.col("form")).alias("restored")).collect()
    key = lambda r: tuple((v is None, v or 0) if not isinstance(v, str) else (False, v) for v in r)
    want = [(doc_id, extra, *plain_sample(doc_id, text, rate), text or "") for doc_id, text, _, extra in rows]
    have = [(r["doc_id"], r["extra"], r["text"], r["units"], r["form"], r["prefix_chars"], r["middle_chars"], r["restored"]) for r in got]
    assert sorted(have, key=key) == sorted(want, key=key)
    assert {r["form"] for r in got} == {"plain", "spm", "psm"}


def test_empty_table_and_bad_sentinels(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle(empty).columns == ["doc_id", "text", "units", "form", "prefix_chars", "middle_chars"]
    assert fill_in_middle(empty).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle(empty, sentinels=("<", "<S>", "<M>"))
