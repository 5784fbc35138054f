"""Find licence notices in documents: MinHash bands over overlapping windows retrieve them, exact shingles verify them.

Texts and notices are runs of five words, across line ends.  A window takes
``WINDOW`` consecutive runs, and one begins at every second of them.  In each band,
hashed with a seed of its own, a window is known by its smallest hash.  A document
window inside a copied notice equals one of the notice's windows, so all bands
meet.  A notice of a single run shares one in ``WINDOW`` runs with two windows; at
least one of ``BANDS`` bands meets in 99.7% of cases, and almost surely for longer
ones.  Whatever is retrieved is then compared by all its runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.license_texts import NOTICES

SHINGLE = 5
WINDOW = 4
BANDS = 12
CONTAINMENT = 0.75


def words(text: Column) -> Column:
    """Lower-case words; punctuation separates them."""
    return F.filter(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: w != "")


def shingle_hashes(tokens: Column) -> Column:
    """Hashes of the runs of five words; of the whole, if it is shorter; none without words."""
    last = F.greatest(F.size(tokens) - SHINGLE + 1, F.lit(1))
    return F.when(F.size(tokens) > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(tokens, i, SHINGLE))))


def window_minima(hashes: str, band: int, step: int = 2) -> str:
    """SQL for the smallest hash of every window in a band; the last windows may be shorter."""
    members = ", ".join(f"get(band, i + {k})" for k in range(WINDOW))
    # As a lambda's argument the band's hashes are computed once, not for each window.
    return (f"flatten(transform(array(transform({hashes}, h -> xxhash64(h, {band}))), band -> "
            f"transform(sequence(0, size(band) - 1, {step}), i -> least({members}))))")


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """Per notice: ``license``, its shingles (``known``), and those that no other licence's notice has (``own``)."""
    table = spark.createDataFrame(list(notices), "license string, notice string").select(
        F.monotonically_increasing_id().alias("number"), "license", F.array_distinct(shingle_hashes(words(F.col("notice")))).alias("known"),
        shingle_hashes(words(F.col("notice"))).alias("ordered")).dropna()
    licenses = table.select("license", F.explode("known").alias("h")).groupBy("h").agg(F.count_distinct("license").alias("n"))
    own = table.select("number", F.explode("known").alias("h")).join(licenses.filter("n = 1"), "h").groupBy("number").agg(F.collect_set("h").alias("own"))
    return table.join(own, "number", "left").withColumn("own", F.coalesce("own", F.array().cast("array<bigint>")))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """Licences whose notices stand in ``docs`` (``doc_id``, ``text``).

    Returns one row per document and licence: ``doc_id``, ``license`` and
    ``contained``, the share of a notice's shingles that the document has (of
    several notices, the highest).  Licences that share wording are told apart by
    what only one of them says: of that, too, ``containment`` must be there.

    Null and empty texts have none; rows without an id count as one document.
    ``notices`` lists licences and texts and must be short, as it becomes part of
    the plan.
    """
    spark = docs.sparkSession
    known = notice_table(spark, NOTICES if notices is None else notices).collect()  # one row per given notice
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna(subset=["text"])
    if not known:
        return texts.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("contained")).limit(0)
    table = spark.createDataFrame(known)
    minima = table.select("number", F.inline(F.array(*[
        F.struct(F.lit(band).alias("band"), F.expr(window_minima("ordered", band, step=1)).alias("values")) for band in range(BANDS)
    ]))).select("number", "band", F.explode("values").alias("value")).distinct()
    by_band: dict[int, set[int]] = {}
    for _, band, value in (places := minima.collect()):  # fewer than BANDS per word of the notices
        by_band.setdefault(band, set()).add(value)

    # Steps by column and the outer form keep the planner from repeating a step for every use of its result.
    hashed = texts.select("doc_id", words(F.col("text")).alias("tokens")).select("doc_id", shingle_hashes(F.col("tokens")).alias("hashes"))
    met = [f"filter({window_minima('hashes', band)}, m -> m IN ({', '.join(map(str, values))}))" for band, values in sorted(by_band.items())]
    retrieved = hashed.filter("hashes IS NOT NULL").select("doc_id", "hashes", F.explode_outer(F.array(F.array_distinct(F.expr(f"concat({', '.join(met)})")))).alias("met"))
    # All sizes of what is broadcast follow from the given notices.
    numbers = spark.createDataFrame([(value, number) for number, _, value in places], "value long, number long").distinct()
    candidates = retrieved.filter("size(met) > 0").select("doc_id", "hashes", F.explode("met").alias("value")).join(F.broadcast(numbers), "value")
    share = lambda part: F.size(F.array_intersect(part, "hashes")) / F.size(part)
    verified = candidates.join(F.broadcast(table), "number").withColumn("contained", share("known")).filter(
        (F.col("contained") >= containment) & ((F.size("own") == 0) | (share("own") >= containment)))
    return verified.groupBy("doc_id", "license").agg(F.max("contained").alias("contained"))
