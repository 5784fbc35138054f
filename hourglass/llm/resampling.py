"""Draw documents that resemble a target set, by importance weights over hashed word n-grams.

Every run of one to three words falls into a bucket by its checksum.  A bucket's
gain is how much likelier it is in the target texts than in the corpus; a
document's weight is the sum of its n-grams' gains.  Documents are drawn without
replacement, in proportion to the exponential of their weight, by adding
reproducible Gumbel noise to it and taking the highest scores.

Texts are read twice, once to count and once to weigh; only numbers are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.ngram_checksums import ngram_checksums
from hourglass.llm.ordering import with_places

BUCKETS = 10_000
LONGEST = 3
SEED = 42
# Documents with fewer words are weighed but never drawn.
MIN_WORDS = 20
PERCENT = 5


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """N-grams in each bucket over all of ``text``; one row per task and bucket is summed up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, sums in ngram_checksums(batch.column(0), LONGEST):
                total += np.bincount(sums % buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in rows.collect():  # at most one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its share in the target over that in the corpus, each count being one higher."""
    width = len(corpus)
    own, wanted = float(corpus.sum() + width), float(target.sum() + width)
    return np.array([math.floor(1000 * math.log((t + 1) * own / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """1000 times a Gumbel variable, by the id's hash: the same in every run.  A null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Weigh every document of ``docs`` (``doc_id``, ``text``) by ``target`` (``text``) and draw some.

    Returns one row per input row: ``doc_id``, ``n_features`` (its n-grams,
    repeats included), ``weight``, ``score`` (weight and noise) and ``rank``.
    ``percent`` of the documents with at least ``min_words`` words, rounded down,
    are drawn: those with the highest scores, ties going to the smaller id.
    They are ranked from 1; the others have no rank.

    Null and empty texts have no n-grams and weight 0.  Without target texts
    all gains follow from the corpus alone.  Repeated rows are weighed and drawn
    each on their own.  Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, weights = (np.zeros(batch.num_rows, dtype=np.int64) for _ in range(2))
            for owners, sums in ngram_checksums(batch.column(1), LONGEST):
                if len(owners):
                    first = owners[0]
                    n = np.bincount(owners - first)
                    features[first : first + len(n)] += n
                    # Sums of whole numbers below 2^53, so exact.
                    weights[first : first + len(n)] += np.bincount(owners - first, weights=gains[sums % BUCKETS]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features), pa.array(weights)], names=["doc_id", "n_features", "weight"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    weighed = texts.mapInArrow(weigh, "doc_id long, n_features long, weight long")
    # A text of w words has w + (w - 1) + (w - 2) n-grams.
    least = sum(max(min_words - k, 0) for k in range(LONGEST))
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).withColumn(
        "drawable", (F.col("n_features") >= least).cast("string"))
    placed = with_places(scored, "drawable", F.col("score").desc(), "doc_id")
    drawn = placed.filter("drawable = 'true'").count() * percent // 100
    rank = F.when((F.col("drawable") == "true") & (F.col("place") < drawn), F.col("place") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
