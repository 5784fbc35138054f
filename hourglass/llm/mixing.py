"""Mix sources to target weights: how many words of which documents make up a training mix.

A source's target may exceed what it has: then all its documents are taken in
complete epochs first.  What is still missing comes from some of them, drawn by
Efraimidis and Spirakis: every document gets an exponential key, divided by its
quality, and documents are taken from the smallest key on until their words reach
the target.  The last one is cut there.

No source is sorted in one task.  Word counts are summed up by source and narrow
range of the keys; only the range in which a source's target is reached needs its
documents in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.session import materialize

# Relative weights of the sources in order, repeated.
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3

_BLANKS = " \t\n\x0b\x0c\r"
# Ranges of keys by their logarithm, which spreads as a Gumbel variable does whatever the qualities are:
# no range holds more than a part in e times this of a source's documents.
_RANGES = 4096
_LEAST = 1e-6


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII blanks; none for null."""
    marked = F.regexp_replace(F.btrim(text, F.lit(_BLANKS)), r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")
    return F.coalesce(F.length(marked), F.lit(0)).cast("long")


def log_key(unit: Column, quality: Column) -> Column:
    """The logarithm of the exponential key -ln(u) / quality."""
    return F.log(-F.log(unit)) - F.log(quality)


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Share all words among ``sources`` (``source``, ``source_size``) by weight; adds ``target``.

    Sources are weighed in their order, null last.  None gets more than
    ``max_epochs`` times its size: what is left over goes to the others by weight.
    """
    # One row per source.  Sources reach their limit in the order of limit by weight.
    everything = Window.partitionBy(F.lit(0))
    in_order = everything.orderBy(F.col("source").asc_nulls_last())
    limited = everything.orderBy("_reach", "_place")
    weighed = sources.withColumn("_place", F.row_number().over(in_order) - 1).withColumn(
        "_weight", F.get(F.array(*map(F.lit, weights)), F.col("_place") % len(weights)).cast("double")
    ).withColumn("_limit", F.col("source_size") * F.lit(float(max_epochs))).withColumn("_reach", F.col("_limit") / F.col("_weight"))
    before = limited.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    share = left / F.sum("_weight").over(limited.rowsBetween(0, Window.unboundedFollowing))
    # The first source that stays below its limit fixes what a unit of weight is worth for all that do.
    unit = F.min(F.when(F.col("_share") < F.col("_reach"), F.struct("_reach", "_place", "_share"))).over(everything)["_share"]
    return weighed.withColumn("_share", share).withColumn("_unit", unit).select(
        "source", "source_size", F.least("_limit", F.coalesce(F.col("_unit") * F.col("_weight"), F.col("_limit"))).alias("target"))


def mix_sources(docs: DataFrame, qualities: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 11) -> DataFrame:
    """Decide how much of every document of ``docs`` (``doc_id``, ``source``, ``text``) the mix takes.

    ``qualities`` (``doc_id``, ``quality`` above 0) make documents likelier to be
    drawn; one without a quality, or with none above 0, counts as the least, and
    the highest of several counts.  Returns one row per input row: ``doc_id``,
    ``source``, ``size`` (words), ``source_size``, ``target`` (its source's words
    in the mix) and ``taken``: ``taken div size`` whole copies and the first
    ``taken % size`` words once more.  The words taken of a source are its target,
    rounded.

    The draw depends on ids, sizes and qualities alone, so it is the same in every
    run.  Null and empty texts have no words and none are taken.  Repeated rows are
    rows of their own.  A null source is a source.
    """
    # Documents without an id are told apart by their text.
    name = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    unit = (F.shiftrightunsigned(name, 12) + 0.5) / float(1 << 52)
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size"), unit.alias("unit"))
    best = qualities.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"))
    quality = F.when(F.col("quality").between(_LEAST, 1 / _LEAST), F.col("quality")).otherwise(_LEAST)
    rows = sizes.join(best, "doc_id", "left").select("doc_id", "source", "size", log_key(F.col("unit"), quality).alias("key"))
    rows = materialize(rows.withColumn("range", F.floor(F.col("key") * _RANGES)), "mix-documents")

    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("n"))
    ranges = materialize(ranges, "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("n").alias("source_size")), weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))
    # The range of keys in which the rest is reached, and the words before it.
    reached = F.sum("n").over(Window.partitionBy("source").orderBy("range"))
    edges = ranges.withColumn("reached", reached).withColumnRenamed("source", "_source").join(
        targets, F.col("_source").eqNullSafe(F.col("source")) & (F.col("reached") >= F.col("rest")) & (F.col("reached") - F.col("n") < F.col("rest")), "right")
    plan = materialize(edges.select(
        F.col("source").alias("_source"), "source_size", "target", "epochs", "rest",
        F.col("range").alias("edge"), (F.col("rest") - F.col("reached") + F.col("n")).alias("room")), "mix-plan")  # one row per source

    planned = rows.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    at_edge = F.coalesce(F.col("range") == F.col("edge"), F.lit(False))
    in_turn = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(in_turn), F.lit(0))
    cut = planned.filter(at_edge).withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), F.col("room") - before)))
    whole = planned.filter(~at_edge).withColumn("part", F.when(F.col("range") < F.col("edge"), F.col("size")).otherwise(0))
    return whole.union(cut).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("part")).cast("long").alias("taken"))


def mixed_texts(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mix itself: ``doc_id`` and ``text``, one row per copy; a part copy has its words joined by blanks.

    ``doc_id`` must be unique.
    """
    part = F.col("taken") % F.col("size")
    words = F.split(F.btrim("text", F.lit(_BLANKS)), r"[\x20\x09-\x0D]++", -1)
    copies = F.array_repeat(F.col("text"), F.floor(F.col("taken") / F.col("size")).cast("int"))
    more = F.when(part > 0, F.array(F.array_join(F.slice(words, F.lit(1), part.cast("int")), " "))).otherwise(F.array().cast("array<string>"))
    return docs.join(mix.filter("taken > 0").select("doc_id", "size", "taken"), "doc_id").select("doc_id", F.explode(F.concat(copies, more)).alias("text"))
