"""A text quality score learned from preferences between labelled documents.

Every pair of a good and a bad document is a preference.  The Bradley-Terry
model gives a document the score w . x of its text features x and the good one
wins with probability sigmoid(w . (x_good - x_bad)); w minimises the logistic
loss on those feature differences over all pairs of all labelled documents.
The cut is a quantile of the same documents' scores: as many lie below it as are
labelled bad.  The score is then moved and squeezed to 0..1 so that the cut lies
at ``CUT``.

A pair's loss depends on its two scores only.  So each step of the fit sums the
features of good and of bad documents by score, in narrow bins, and pairs the
bins: the work grows with the documents, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.words import SPACED_WORDS, text_bytes, word_blocks
from hourglass.session import materialize

CUT = 0.3
# Scores are summed in bins of this width while fitting; those beyond the outermost bins share them.
BIN_WIDTH = 1 / 16
BINS = 512
RIDGE = 1e-3

FEATURES = ["log_words", "word_length", "upper", "digits", "marks", "symbols", "lines", "repeated_next", "distinct", "beyond_ascii"]

_CLASSES = {
    "upper": bytes(range(65, 91)),
    "digits": bytes(range(48, 58)),
    "marks": b".,;:'\"?-()",
    "symbols": bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in b".,;:'\"?-()"),
    "lines": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; a null or empty text has zeros."""
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    found = {}
    for name, members in _CLASSES.items():
        table = np.zeros(256, dtype=bool)
        table[list(members)] = True
        total = np.append(0, np.cumsum(table[data], dtype=np.int32))
        found[name] = (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(size, 1)
    words, letters, repeated, distinct = (np.zeros(len(size)) for _ in range(4))
    for block in word_blocks(texts, SPACED_WORDS):
        rows = slice(block.first, block.first + len(block.bounds) - 1)
        owners, n = block.owners, len(block.bounds) - 1
        words[rows] = np.diff(block.bounds)
        letters[rows] = np.bincount(owners, weights=block.ends - block.starts, minlength=n)
        again = (block.hashes[1:] == block.hashes[:-1]) & (owners[1:] == owners[:-1])
        repeated[rows] = np.bincount(owners[1:][again], minlength=n)
        order = np.lexsort((block.hashes, owners))
        fresh = np.ones(len(order), dtype=bool)
        fresh[1:] = (np.diff(owners[order]) != 0) | (block.hashes[order][1:] != block.hashes[order][:-1])
        distinct[rows] = np.bincount(owners[order][fresh], minlength=n)
    count = np.maximum(words, 1)
    found |= {
        "log_words": np.log1p(words),
        "word_length": np.minimum(letters / count, 50) / 10,
        "repeated_next": repeated / count,
        "distinct": distinct / count,
    }
    return np.stack([found[name] for name in FEATURES], axis=1)


@dataclass(frozen=True)
class QualityModel:
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """0 to 1; at least ``CUT`` from the cut on."""
        latent = expand((features - self.center) / self.scale) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(latent + np.log(CUT / (1 - CUT)), -30, 30)))


def _rows(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def expand(x: np.ndarray) -> np.ndarray:
    """Features and their sizes, so that a feature can count against a text at either end of its range."""
    x = np.clip(x, -6, 6)
    return np.concatenate([x, np.abs(x)], axis=1)


def _moments(labelled: DataFrame, center: np.ndarray, scale: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Per label and score bin the sum of z z' over its documents, where z is 1 and the expanded features."""
    width = len(w) + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 * BINS, width, width))
        for batch in batches:
            x = expand((_rows(batch.column(0)) - center) / scale)
            z = np.concatenate([np.ones((len(x), 1)), x], axis=1)
            place = np.clip(np.floor(x @ w / BIN_WIDTH) + BINS // 2, 0, BINS - 1).astype(np.int64)
            place += BINS * (batch.column(1).to_numpy() == 1)
            order = np.argsort(place, kind="stable")
            bins, starts = np.unique(place[order], return_index=True)
            for at, rows in zip(bins, np.split(z[order], starts[1:])):
                total[at] += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    parts = labelled.select("features", "quality").mapInArrow(sums, "sums binary").rdd.map(lambda row: np.frombuffer(row[0]))
    return parts.treeAggregate(np.zeros(2 * BINS * width * width), np.add, np.add).reshape(2, BINS, width, width)


def _newton_step(moments: np.ndarray, w: np.ndarray) -> np.ndarray:
    """The step of ``w`` that lowers the logistic loss over all pairs of a good and a bad document, with a small ridge."""
    (n_bad, n_good), (x_bad, x_good), (xx_bad, xx_good) = moments[:, :, 0, 0], moments[:, :, 0, 1:], moments[:, :, 1:, 1:]
    pairs = n_good.sum() * n_bad.sum()
    mean_score = lambda x, n: x @ w / np.maximum(n, 1)
    lost = 1 / (1 + np.exp(np.clip(mean_score(x_good, n_good)[:, None] - mean_score(x_bad, n_bad), -30, 30)))
    slope = (lost @ n_bad @ x_good - n_good @ lost @ x_bad) / pairs - RIDGE * w
    bend = lost * (1 - lost)
    cross = x_good.T @ bend @ x_bad
    curve = np.tensordot(bend @ n_bad, xx_good, 1) + np.tensordot(n_good @ bend, xx_bad, 1) - cross - cross.T
    return np.linalg.solve(curve / pairs + RIDGE * np.eye(len(w)), slope)


def fit(labelled: DataFrame) -> QualityModel:
    """Fit on all rows of ``features`` and ``quality``; without both labels everything scores the same, above the cut."""
    width = len(FEATURES)
    each = lambda measure: F.array(*[measure(F.col("features")[i]) for i in range(width)])
    found = labelled.agg(
        F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"),
        each(lambda c: F.percentile_approx(c, 0.5)).alias("center"), each(F.stddev_pop).alias("scale"),
    ).first()
    if found.good in (0, found.n):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(2 * width), -1.0)
    center, scale, w = np.array(found.center), np.array(found.scale) + 1e-6, np.zeros(2 * width)
    for _ in range(30):
        step = _newton_step(_moments(labelled, center, scale, w), w)
        w += step
        if np.abs(step).max() < 1e-3:
            break

    def latent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(expand((_rows(batch.column(0)) - center) / scale) @ w)], names=["latent"])

    scores = labelled.select("features").mapInArrow(latent, "latent double")
    # Every score counts; the quantile's rank is right to a hundred-thousandth of the documents.
    cut = scores.agg(F.percentile_approx("latent", 1 - found.good / found.n, 100_000)).first()[0]
    # That is the best score to be rejected, so the cut lies between it and the next.
    above = F.col("latent") > cut
    following = scores.agg(F.min(F.when(above, F.col("latent"))).alias("score"), F.count_if(above).alias("n")).first()
    if following.n >= found.good:
        cut += (following.score - cut) * found.good / found.n
    return QualityModel(center, scale, w, cut)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by id; their labels are never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) by ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``CUT``
    on).  Null and empty texts are scored like a text without words.  Rows of
    ``labels`` without an id or label are ignored.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            parts = [text_features(texts.slice(at, 500)) for at in range(0, len(texts), 500)]
            rows = np.concatenate([np.empty((0, len(FEATURES))), *parts])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(rows), pa.list_(pa.float64()))], names=["doc_id", "features"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    table = materialize(texts.mapInArrow(features, "doc_id long, features array<double>"), "quality-features")
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna().filter(~held_out(F.col("doc_id")))
    model = fit(materialize(table.join(known, "doc_id").select("features", "quality"), "quality-labelled"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(_rows(batch.column(1))))], names=["doc_id", "score"])

    return table.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted")
    )
