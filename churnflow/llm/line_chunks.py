"""Removal of passages that repeat across documents, found as content-defined chunks of lines.

A hash rolls over each two neighbouring lines. Where such a window stands in an
earlier place too, its lines belong to a repeated chunk; the chunk's boundaries
are where that begins and ends. So they depend on the lines alone and don't
shift with what stands before them. Chunks go once the bytes were compared.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnflow.plans.storage import materialize

#: Lines end after a line break or a sentence, so that prose stored as one long line has several. Blank lines belong to the one before.
#: The first look behind is for speed alone.
LINE_END = r"(?<=[\n ])(?:(?<=\n)(?![ \t\r]*\n)|(?<=[.!?] ))"
#: A single line of more words than this is a passage of its own.
LONG_LINE = 50
#: A window with more than one in so many of all places is dealt over as many tasks by document.
FREQUENT = 500


def with_chunks(docs: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, ``text``, the ``others`` and ``chunks``: the text's lines, which add up to it."""
    return docs.select("doc_id", "text", *others, F.split(F.coalesce("text", F.lit("")), LINE_END).alias("chunks"))


def _plain(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.trim(line, F.lit(" \t\r\n")))


def _is_long(line: Column) -> Column:
    """Whether a line has more than ``LONG_LINE`` words. They are counted only where there is white space enough for them."""
    spaces = F.octet_length(F.substring_index(line, " ", LONG_LINE)) < F.octet_length(line)
    others = functools.reduce(operator.or_, [line.contains(c) for c in "\t\r\n\f\v"])
    return (F.octet_length(line) > 2 * LONG_LINE) & (spaces | others) & (F.size(F.split(line, r"\s+", LONG_LINE + 1)) > LONG_LINE)


def rolling_hashes(docs: DataFrame) -> DataFrame:
    """``hash``, ``doc_id``, ``start`` and ``size`` of each window: two neighbouring lines, or a long one."""
    plain = with_chunks(docs).select("doc_id", _plain(F.col("chunks")).alias("plain"))
    after = F.slice("plain", F.lit(2), F.greatest(F.size("plain") - 1, F.lit(0)))
    two = F.zip_with("plain", after, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    hashed = plain.select("doc_id", two.alias("two"), F.transform("plain", lambda a: F.when(_is_long(a), F.xxhash64(a))).alias("one"))

    def windows(hashes: str, size: int) -> Column:
        return F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"), F.lit(size).alias("size")))

    long_lines = F.filter(windows("one", 1), lambda w: w["hash"].isNotNull())
    # A plain explode would make the arrays anew for each row, so this one is outer.
    return hashed.select("doc_id", F.explode_outer(F.concat(windows("two", 2), long_lines)).alias("w")).where("w.hash is not null").select("w.hash", "doc_id", "w.start", "w.size")


def frequent_windows(docs: DataFrame, sampled: int = 5_000) -> DataFrame:
    """Hashes that hold over one in ``FREQUENT`` of the places in a sample of the texts, so never more than that many.

    They only tell how to deal work over tasks; results don't depend on them.
    """
    places = rolling_hashes(docs.sample(min(1.0, sampled / max(1, docs.count())), seed=1))
    counts = materialize(places.groupBy("hash").agg(F.count("*").alias("places")), "sampled-windows")
    total = counts.agg(F.sum("places")).first()[0] or 0
    return counts.where(F.col("places") > total / FREQUENT).select("hash", F.lit(True).alias("frequent"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """All places of windows that stand in several, with ``begin``: the first line to go there, null where it stands first.

    First is the smallest ``doc_id``, and there the smallest ``start``. Where a
    window overlaps its own first place, that one stays whole.

    Places of one hash meet in one task, except for frequent hashes: those are
    dealt over many by document, and their first places are compared at the end.
    """
    seen = rolling_hashes(docs).where("doc_id is not null").join(F.broadcast(frequent_windows(docs)), "hash", "left")
    part = F.when(F.col("frequent"), F.pmod(F.xxhash64("doc_id"), F.lit(FREQUENT)).cast("int"))
    together = Window.partitionBy("hash", "part")
    placed = seen.select("hash", part.alias("part"), "doc_id", "start", "size").select(
        "*", F.count("*").over(together).alias("places"), F.min(F.struct("doc_id", "start")).over(together).alias("first")
    )
    found = materialize(placed.where("places > 1 or part is not null").drop("places"), "repeated-windows")
    # One row for each frequent hash.
    firsts = found.where("part is not null").groupBy("hash").agg(F.min("first").alias("first_of_all"))
    first = F.coalesce("first_of_all", "first")
    begin = (
        F.when(F.struct("doc_id", "start") == first, None)
        .when(F.col("doc_id") == first["doc_id"], F.greatest(F.col("start"), first["start"] + F.col("size")))
        .otherwise(F.col("start"))
    )
    return found.join(F.broadcast(firsts), "hash", "left").select("hash", "doc_id", "start", "size", begin.alias("begin"))


def _with_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Stored ``docs`` with the places of repeated windows in each text."""
    told = windows.groupBy("doc_id").agg(F.collect_set(F.struct("hash", "start", "size", "begin")).alias("windows"))
    return materialize(docs.join(told, "doc_id", "left"), "windows", codec="zstd")


def _unlike(marked: DataFrame) -> DataFrame:
    """Hashes of windows whose bytes aren't the same in all places."""
    lines = with_chunks(marked.where("windows is not null"), "windows").select("windows", _plain(F.col("chunks")).alias("plain"))
    line = lambda i: F.get(F.col("plain"), i)
    window = lambda w: F.struct(w["hash"].alias("hash"), F.concat_ws("\n", line(w["start"]), F.when(w["size"] > 1, line(w["start"] + 1))).alias("bytes"))
    places = lines.select(F.explode_outer(F.transform("windows", window)).alias("w")).select("w.*")
    return places.distinct().groupBy("hash").count().where("count > 1").select("hash")


def remove_repeated_chunks(docs: DataFrame, least_chars: int = 60) -> DataFrame:
    """``docs`` with each passage kept only where it stands first, by ``doc_id`` and place.

    A passage is a run of lines of which each two neighbours stood together
    before: two lines or more with ``least_chars`` characters together, or one
    of over 50 words. It goes from its first line to its last. Shorter runs
    stay everywhere, as those repeat by chance.

    All columns stay; only ``text`` changes. Documents never go: a copy of
    another text keeps an empty one. White space around lines doesn't count.
    Null texts and rows without ``doc_id`` stay as they are, an empty table stays empty. Rows that repeat a
    ``doc_id`` with the same text are treated alike.
    """
    columns = [c for c in docs.columns if c not in ("doc_id", "text")]
    held = docs.select("doc_id", "text", F.struct(*columns).alias("others") if columns else F.lit(None).cast("string").alias("others"))
    windows = repeated_windows(docs)
    marked = _with_windows(held, windows)
    unlike = materialize(_unlike(marked), "unlike")
    if not unlike.isEmpty():
        # Two different windows share a hash: both stay.
        marked = _with_windows(held, windows.join(unlike, "hash", "left_anti"))

    goes = F.coalesce(F.exists("windows", lambda w: w["begin"] < w["start"] + w["size"]), F.lit(False))
    gone = F.transform(F.filter("windows", lambda w: w["begin"] < w["start"] + w["size"]), lambda w: F.sequence(w["begin"], w["start"] + w["size"] - 1))
    numbers = marked.where(goes).select("doc_id", "text", "others", F.sort_array(F.array_distinct(F.flatten(gone))).alias("gone"))

    def weight(line: Column) -> Column:
        """A line weighs its characters, but less than a passage needs, so that it takes a second one."""
        return F.when(line == "", 0).when(_is_long(line), least_chars).otherwise(F.least(F.length(line) + 1, F.lit(least_chars - 1)))

    def edges(step: int) -> Column:
        return F.filter("gone", lambda x, i: F.coalesce(F.get(F.col("gone"), i + step) != x + step, F.lit(True)))

    runs = with_chunks(numbers.withColumn("runs", F.arrays_zip(edges(-1).alias("a"), edges(1).alias("b"))), "others", "runs")
    own = lambda r: _plain(F.slice("chunks", r["a"] + 1, r["b"] - r["a"] + 1))
    heavy = F.filter("runs", lambda r: F.aggregate(own(r), F.lit(0), lambda n, line: n + weight(line)) >= least_chars)
    # What stays lies between one run and the next, or the text's end.
    last = F.size("chunks")
    stays = runs.withColumn("heavy", F.concat(heavy, F.array(F.struct(last.alias("a"), last.alias("b"))))).drop("runs")

    def kept(run: Column, i: Column) -> Column:
        start = F.when(i > 0, F.get(F.col("heavy"), i - 1)["b"] + 1).otherwise(0)
        return F.array_join(F.slice("chunks", start + 1, run["a"] - start), "")

    changed = stays.withColumn("text", F.array_join(F.transform("heavy", kept), "")).select("doc_id", "text", "others")
    rows = marked.where(~goes).select("doc_id", "text", "others").unionByName(changed)
    return rows.select(*[c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in docs.columns])
