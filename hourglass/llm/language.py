"""Language of web pages from several kinds of evidence, fused by Bayes' rule.

* **Text.**  Word frequencies per language, counted over labelled documents,
  give every page the likelihood of its text under each language.
* **Declared language.**  How often pages of a language declare it, or another
  one, in their markup.
* **Address suffix.**  How pages of each language spread over top-level domains.
* **Host.**  The share of each language on the page's host, drawn towards the
  share on its domain, which is drawn towards that of all pages.

The tables for the last three are grouped sums, over all pages, of what the text
alone says; a page's own part is taken out before they judge it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.words import ALPHANUMERIC_WORDS, word_blocks
from hourglass.session import materialize

# Labelled documents whose words are counted at most, and words kept per language.
FIT_ROWS = 20_000
MODEL_WORDS = 5_000
# Pages' worth of trust in the wider level when a host or domain is judged.
PRIOR_PAGES = 5.0
# The text's evidence is worth at most so many independent words.
TEXT_WORDS = 30

_NOT_TEXT = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[a-z#0-9]+;"


def word_model(documents: DataFrame, fit_rows: int = FIT_ROWS, top: int = MODEL_WORDS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, word hashes (ascending) and log frequencies (words x languages) of labelled documents."""
    labelled = documents.select("doc_id", "lang", "text").dropna()
    share = fit_rows / max(1, labelled.select("doc_id", "lang").count())
    picked = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    words = picked.select("lang", F.explode(F.split(F.lower("text"), r"[\s\p{Punct}]+")).alias("word")).filter("word != ''")
    counts = words.groupBy("lang", "word").agg(F.count("*").alias("n"))
    frequent = counts.withColumn("r", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))).filter(F.col("r") <= top)
    totals = dict(counts.groupBy("lang").agg(F.sum("n")).collect())  # one row per language
    languages = sorted(totals)
    rows = frequent.join(counts.withColumnRenamed("n", "m").withColumnRenamed("lang", "other"), "word").select("word", "other", "m").distinct().collect()
    vocabulary = sorted({r[0] for r in rows})
    if not vocabulary:
        return languages, np.empty(0, np.uint64), np.empty((0, len(languages)))
    table = np.full((len(vocabulary), len(languages)), 0.5)
    at = {w: i for i, w in enumerate(vocabulary)}
    for word, language, n in rows:
        table[at[word], languages.index(language)] += n
    table = np.log(table / np.array([totals[x] for x in languages]))
    hashes = np.zeros(len(vocabulary), dtype=np.uint64)
    for block in word_blocks(pa.array(vocabulary), ALPHANUMERIC_WORDS):
        one = np.flatnonzero(np.diff(block.bounds) == 1)
        hashes[block.first + one] = block.hashes[block.bounds[:-1][one]]
    known, first = np.unique(hashes, return_index=True)
    return languages, known, table[first]


def _text_evidence(model: tuple[list[str], np.ndarray, np.ndarray]):
    languages, known, table = model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros((batch.num_rows, len(languages)))
            for block in word_blocks(batch.column(batch.num_columns - 1), ALPHANUMERIC_WORDS):
                if not len(known) or not len(block.hashes):
                    continue
                spot = np.minimum(np.searchsorted(known, block.hashes), len(known) - 1)
                found = known[spot] == block.hashes
                owners, n = block.owners[found], len(block.bounds) - 1
                weight = np.minimum(1, TEXT_WORDS / np.maximum(np.bincount(owners, minlength=n), 1))
                for k in range(len(languages)):
                    total[block.first : block.first + n, k] = weight * np.bincount(owners, weights=table[spot[found], k], minlength=n)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(list(total), pa.list_(pa.float64()))], names=[*batch.schema.names[:-1], "text"])

    return score


def _normal(logs: Column) -> Column:
    """Log values as shares that add up to 1."""
    raised = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def identify_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """The language of every page (``page_id``, ``url``, ``html``), among those that label ``documents``.

    Returns ``page_id``, ``lang``, ``probability`` and ``text_lang``, what the
    text alone says.  Missing evidence (null or empty html, no declared language,
    an unreadable address) says nothing; without labelled documents ``lang`` is
    null.
    """
    model = word_model(documents)
    languages = model[0]
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    evidence = pages.select(
        "page_id",
        host.alias("host"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", 1)).alias("declared"),
        F.regexp_replace(F.coalesce("html", F.lit("")), _NOT_TEXT, " ").alias("text"),
    )
    if not languages:
        return evidence.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("text_lang"))
    read = evidence.mapInArrow(_text_evidence(model), f"page_id {pages.schema['page_id'].dataType.simpleString()}, host string, declared string, text array<double>")
    read = read.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)).withColumn("suffix", F.regexp_extract("host", r"([^.]+)$", 1))
    read = materialize(read.withColumn("own", _normal(F.col("text"))), "page-evidence")

    size = range(len(languages))
    sums = lambda name: F.array(*[F.sum(F.col("own")[k]) for k in size]).alias(name)
    every = read.agg(sums("all")).first()[0] or [0.0] * len(languages)  # one number per language
    every = F.array(*[F.lit(float(x or 0)) for x in every])
    grouped = read
    for key in ("host", "domain", "suffix", "declared"):
        grouped = grouped.join(read.groupBy(key).agg(sums(f"by_{key}")), key)

    def others(name: str, k: int) -> Column:
        """Pages of language k in the group, without the page itself."""
        column = every if name == "all" else F.col(f"by_{name}")
        return F.greatest(column[k] - F.col("own")[k], F.lit(0.0))

    total = lambda name: sum((others(name, k) for k in size[1:]), others(name, 0))
    overall = lambda k: (others("all", k) + 1) / (total("all") + len(languages))
    within = lambda name, k, wider: (others(name, k) + PRIOR_PAGES * wider) / (total(name) + PRIOR_PAGES)
    # The share of a language's pages that have this suffix or declaration.
    given = lambda name, k: (others(name, k) + 1) / (others("all", k) + 10)
    fused = [
        F.col("text")[k]
        + F.log(within("host", k, within("domain", k, overall(k))))
        + F.when(F.col("suffix") == "", 0.0).otherwise(F.log(given("suffix", k)))
        + F.when(F.col("declared") == "", 0.0).otherwise(F.log(given("declared", k)))
        for k in size
    ]
    names = F.array(*[F.lit(x) for x in languages])
    best = lambda shares: names[F.array_position(shares, F.array_max(shares)).cast("int") - 1]
    judged = grouped.select("page_id", "text", F.array(*fused).alias("fused")).withColumn("shares", _normal(F.col("fused")))
    text_lang = F.when(F.array_max("text") != 0, best(F.col("text")))
    return judged.select("page_id", best(F.col("shares")).alias("lang"), F.array_max("shares").alias("probability"), text_lang.alias("text_lang"))
