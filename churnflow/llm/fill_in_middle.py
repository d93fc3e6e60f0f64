"""Fill-in-the-middle samples: texts with their middle moved to the end, so that a model learns to fill gaps.

A text is cut into prefix, middle and suffix between its units: words, each with
the white space before it. Sentinels mark the parts in their new order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: White space and the word after it; white space at the text's end is a unit of its own.
UNIT = r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)"
#: Stands between units while a text is cut. No UTF-8 text holds this byte.
CUT = b"\xff"
SENTINELS = ("<P>", "<S>", "<M>")
ADDED = ("units", "form", "prefix_chars", "middle_chars")
MOST_BYTES = 8_000_000


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _remainder(draws: pa.Array, n: pa.Array) -> pa.Array:
    return pc.subtract(draws, pc.multiply(pc.divide(draws, n), n))


def _joined(values: pa.Array, chosen: pa.Array, counts: pa.Array) -> pa.Array:
    """The chosen units joined to one value a text, which has ``counts`` of them."""
    ends = pc.cumulative_sum(counts)
    offsets = pa.concat_arrays([pa.array([0], pa.int64()), ends.cast(pa.int64())])
    lists = pa.LargeListArray.from_arrays(offsets, pc.filter(values, chosen))
    return pc.binary_join(lists, pa.scalar(b"", pa.large_binary()))


def cut_texts(texts: pa.Array, first: pa.Array, second: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array, pa.Array]:
    """The number of units of each text, and its prefix, middle and suffix as bytes.

    The prefix ends after as many units as the smaller remainder of the draws
    ``first`` and ``second`` by that number plus one, the middle after the larger.
    """
    marked = pc.replace_substring_regex(texts.cast(pa.large_binary()), UNIT, rb"\1" + CUT)
    lists = pc.split_pattern(marked, CUT)
    # What follows the last cut is empty. It adds nothing to the suffix.
    lengths = pc.list_value_length(lists).cast(pa.int64())
    n = pc.subtract(lengths, 1)
    places = pc.add(n, 1)
    a, b = _remainder(first, places), _remainder(second, places)
    low, high = pc.min_element_wise(a, b), pc.max_element_wise(a, b)

    values, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    starts = pc.subtract(pc.cumulative_sum(lengths), lengths)
    ordinals = pc.subtract(pa.array(np.arange(len(values))), pc.take(starts, parents))
    in_prefix = pc.less(ordinals, pc.take(low, parents))
    in_suffix = pc.greater_equal(ordinals, pc.take(high, parents))
    in_middle = pc.invert(pc.or_(in_prefix, in_suffix))
    return (
        n,
        _joined(values, in_prefix, low),
        _joined(values, in_middle, pc.subtract(high, low)),
        _joined(values, in_suffix, pc.subtract(lengths, high)),
    )


def _slices(sizes: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Start and length of runs of rows with about ``MOST_BYTES`` of text; a longer text is a run of its own."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > MOST_BYTES:
            yield start, i - start
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes) - start


def fill_in_middle(
    docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42, sentinels: tuple[str, str, str] = SENTINELS
) -> DataFrame:
    """``docs`` with ``text`` rearranged, and ``units``, ``form``, ``prefix_chars`` and ``middle_chars``.

    ``rate`` percent of the texts are rearranged, of these ``suffix_first``
    percent in the form ``spm`` (suffix, prefix, middle), the others in ``psm``
    (prefix, suffix, middle). The rest is ``plain``, unchanged, without counts
    of characters. ``sentinels`` stand before prefix, suffix and middle; none
    may hold another. All choices depend on ``seed`` and ``doc_id`` alone.

    Null texts count as empty. Empty texts and those that hold a sentinel stay
    plain. Repeated rows get the same result, a null ``doc_id`` is an id like
    any other, and an empty table stays empty. Other columns stay; those named
    like the new ones are replaced.
    """
    marks = [s.encode() for s in sentinels]
    if any(a in b for i, a in enumerate(marks) for j, b in enumerate(marks) if i != j) or b"" in marks:
        raise ValueError("sentinels must not be empty or hold one another")
    kept = [c for c in docs.columns if c not in ADDED]
    text = F.coalesce("text", F.lit(""))
    draws = _draws(F.col("doc_id"), seed)
    plain = (text == "") | (draws[2] % 100 >= rate)
    for sentinel in sentinels:
        plain = plain | text.contains(sentinel)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    chosen = docs.select(*[text.alias(c) if c == "text" else c for c in kept], form.alias("form"), draws[0].alias("units"), draws[1].alias("prefix_chars"))

    fields = [f for f in docs.schema.fields if f.name in kept]
    added = [StructField("units", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()), StructField("middle_chars", LongType())]

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start, length in _slices(pc.binary_length(whole["text"]).to_pylist()):
                batch = whole.slice(start, length)
                n, prefix, middle, suffix = cut_texts(batch["text"], batch["units"], batch["prefix_chars"])
                p, s, m = (pa.scalar(mark, pa.large_binary()) for mark in marks)
                none = pa.scalar(b"", pa.large_binary())
                spm, psm = (pc.equal(batch["form"], name) for name in ("spm", "psm"))
                moved = pc.if_else(
                    spm, pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, none), pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, none)
                )
                cut = pc.or_(spm, psm)
                new = {
                    "text": pc.if_else(cut, moved, batch["text"].cast(pa.large_binary())).cast(batch["text"].type),
                    "units": n,
                    "form": batch["form"],
                    "prefix_chars": pc.if_else(cut, _chars(prefix), pa.scalar(None, pa.int64())),
                    "middle_chars": pc.if_else(cut, _chars(middle), pa.scalar(None, pa.int64())),
                }
                names = [f.name for f in [*fields, *added]]
                yield pa.RecordBatch.from_arrays([new.get(name, batch[name] if name in batch.schema.names else None) for name in names], names=names)

    return chosen.mapInArrow(arrange, StructType([*fields, *added]))


def _chars(texts: pa.Array) -> pa.Array:
    return pc.utf8_length(texts.cast(pa.large_string())).cast(pa.int64())


def restored_text(text: Column, form: Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The original text of a sample, from its rearranged ``text`` and its ``form``."""
    parts = F.split(text, "|".join(re.sub(r"([^\w\s])", r"\\\1", s) for s in sentinels), -1)
    # Each part follows its sentinel, so the first of the four is empty.
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(text)
