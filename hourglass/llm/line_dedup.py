"""Remove passages that repeat across a corpus, whatever the length of their lines.

A passage is a run of lines.  For every line, the shortest runs of at least
``min_words`` words that begin and that end with it are looked up among those of
the whole corpus by a 128-bit digest.  Any repeated run of so many words consists
of such runs, whatever stands before and after it, so it is found from its first
to its last line.  Repeats are cut out everywhere but where they occurred first.
Blank lines do not count; they go with the line before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.session import materialize

# Words from which a repeated passage is removed.
MIN_WORDS = 50


# Line feeds but those before a blank line.
_LINE_END = r"\n(?![^\S\n]*+(?:\n|\z))"


def _lines(text: str) -> Column:
    """The text's lines, each with the blank lines that follow it."""
    return F.split(text, _LINE_END, -1)


def _words(line: Column) -> Column:
    """Words between any ASCII blanks."""
    return F.length(F.regexp_replace(F.btrim(line, F.lit(" \t\n\x0b\f\r")), r"\S++\s*+", "x"))


def passage_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The shortest runs of lines with ``min_words`` words that begin or end with a line.

    One row per run: ``doc_id``, its lines from ``a`` to before ``b``, and ``digest``.
    """
    # ``at`` has the line of each word; more than ``min_words`` words of a line make no difference.
    placed = docs.select("doc_id", _lines("text").alias("lines")).select(
        "doc_id",
        F.transform("lines", lambda x: F.md5(F.substring_index(x, "\n", 1).cast("binary"))).alias("digests"),
        F.flatten(F.transform("lines", lambda x, i: F.array_repeat(i.cast("long"), F.least(_words(x), F.lit(min_words))))).alias("at"),
    )
    at = lambda k: F.get("at", k)
    end = F.size("at") - min_words
    places = F.filter(F.sequence(F.lit(0), F.greatest(end, F.lit(0))), lambda k: (
        (k <= end) & ((k == 0) | (k == end) | (at(k - 1) != at(k)) | (at(k + min_words - 1) != at(k + min_words)))
    ))
    # First and last line in one number, which is quick to compare.
    pairs = F.array_distinct(F.transform(places, lambda k: F.shiftleft(at(k), 32) + at(k + min_words - 1)))

    def run(digests: Column, pair: Column) -> Column:
        a, b = F.shiftright(pair, 32).cast("int"), pair.bitwiseAND(F.lit((1 << 32) - 1)).cast("int") + 1
        digest = F.unhex(F.md5(F.array_join(F.slice(digests, a + 1, b - a), "").cast("binary")))
        return F.struct(a.alias("a"), b.alias("b"), digest.alias("digest"))

    # As a lambda's argument the digests are computed once, not for each run.
    runs = F.flatten(F.transform(F.array("digests"), lambda d: F.transform(pairs, lambda p: run(d, p))))
    # The outer form keeps the planner from testing the array's size below, where it would be made anew.
    return placed.select("doc_id", F.explode_outer(runs).alias("r")).select("doc_id", "r.a", "r.b", "r.digest").filter("digest is not null")


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Cut repeated passages out of ``text``; their first occurrence (smallest ``doc_id``, then place) stays.

    Returns the input's columns and ``removed_words``.  A document that repeats
    others entirely ends up with an empty text.  Null and empty texts stay as
    they are; ``doc_id`` must be unique, and rows without one are not changed.
    """
    runs = materialize(passage_runs(docs.select("doc_id", "text").dropna(), min_words), "passage-runs")
    firsts = runs.groupBy("digest").agg(F.min(F.struct("doc_id", "a", "b")).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    same = F.col("doc_id") == F.col("first.doc_id")
    # A repeat that begins within its first occurrence leaves that whole.
    surplus = runs.join(firsts, "digest").filter(~(same & (F.col("a") == F.col("first.a")))).select(
        "doc_id", F.when(same, F.greatest("a", "first.b")).otherwise(F.col("a")).alias("a"), "b").filter("a < b")
    # Overlapping and neighbouring repeats make one gap.
    in_order = Window.partitionBy("doc_id").orderBy("a", "b")
    reached = F.max("b").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = surplus.distinct().withColumn("opens", F.coalesce(F.col("a") > reached, F.lit(True)).cast("int"))
    gaps = opened.withColumn("gap", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("doc_id", "gap").agg(
        F.min("a").alias("a"), F.max("b").alias("b"))
    removed = gaps.groupBy("doc_id").agg(F.collect_list(F.struct("a", "b")).alias("_gone"))
    inside = lambda i: F.exists("_gone", lambda g: (i >= g["a"]) & (i < g["b"]))
    lines = _lines("text")
    kept = F.array_join(F.filter(lines, lambda x, i: ~inside(i)), "\n")
    kept = F.when(F.trim(F.replace(kept, F.lit("\n"))) == "", "").otherwise(kept)
    cut = F.aggregate(F.filter(lines, lambda x, i: inside(i)), F.lit(0).cast("long"), lambda n, x: n + _words(x))
    whole = F.col("_gone").isNull()
    own = [F.when(whole, F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "removed_words"]
    return docs.join(removed, "doc_id", "left").select(*own, F.when(whole, F.lit(0).cast("long")).otherwise(cut).alias("removed_words"))
