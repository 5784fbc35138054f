"""Exact top-k search by inner product, accumulated term at a time.

The queries are sent to the tasks that hold the candidates, at most
``QUERY_VALUES`` vector components at a time; more queries take several passes.
A task turns a block of candidates into postings, one list of weights per vector
component.  Each component of the queries scatters its weighted postings into
dense arrays of scores; zero components are skipped.  The best k of a block are
selected and merged with those of the task's earlier blocks, and in the end those
of all tasks are merged per query.  The candidates themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.session import materialize

# Query components per pass, at eight bytes each.
QUERY_VALUES = 4_000_000
# Queries and candidates whose scores are held at once: few enough for the processor's cache.
QUERY_BLOCK = 64
CANDIDATE_BLOCK = 1_024

_LONG = np.iinfo(np.int64)
_FOUND = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector) with every component x as floor(scale * x); vectors that are null or have null, NaN or infinite components are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    v = F.col(vector_col).cast("array<double>")
    usable = vectors.filter(F.col(id_col).isNotNull() & v.isNotNull() & F.forall(v, finite))
    return usable.select(F.col(id_col).cast("long").alias("id"), F.transform(v, lambda x: F.floor(x * scale)).alias("vector"))


def matrix(vectors: pa.Array) -> np.ndarray:
    """A column of integer lists as rows that are filled up with zeros."""
    sizes = np.asarray(vectors.value_lengths()).astype(np.int64)
    rows = np.zeros((len(vectors), max(sizes.max(initial=0), 1)), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = np.asarray(vectors.flatten())
    return rows


def scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of integer rows, one component after another; those beyond a long become the nearest long."""
    width = min(queries.shape[1], candidates.shape[1])
    largest = lambda rows: float(np.abs(rows.astype(np.float64)).max(initial=0))
    exact = width * largest(queries) * largest(candidates) < 2**53
    kind = np.float64 if exact else np.longdouble  # the latter has room for all longs
    total = np.zeros((len(queries), len(candidates)), kind)
    postings = np.ascontiguousarray(candidates[:, :width].T, dtype=kind)
    for term, weights in zip(postings, queries[:, :width].T.astype(kind)):
        rows = np.flatnonzero(weights)
        if len(rows) == len(weights):
            total += weights[:, None] * term
        elif len(rows):
            total[rows] += weights[rows, None] * term
    if exact:
        return total.astype(np.int64)
    beyond = total >= 2.0**63, total <= -(2.0**63)
    return np.select(beyond, (_LONG.max, _LONG.min), np.where(beyond[0] | beyond[1], 0, total).astype(np.int64))


class Best:
    """The best ``k`` candidates found so far for each query."""

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.query, self.vec, self.score = (np.empty(0, np.int64) for _ in range(3))  # by query, then from the best on
        self.least = np.full(len(ids), _LONG.min)  # what a further candidate must reach

    def add(self, vec: np.ndarray, total: np.ndarray) -> None:
        """Merge the scores of more candidates, one row for each query."""
        k = self.k
        least = self.least
        if total.shape[1] > k + 1:  # one more than k, as the query itself may be among them
            least = np.maximum(least, np.partition(total, -k - 1, axis=1)[:, -k - 1])
        query, at = np.nonzero(total >= least[:, None])
        other = self.ids[query] != vec[at]
        query, at = query[other], at[other]
        query, vec, score = (np.concatenate(x) for x in ((self.query, query), (self.vec, vec[at]), (self.score, total[query, at])))
        order = np.lexsort((vec, ~score, query))  # ~x falls as x rises, for every long
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order = order[rank < k]
        self.query, self.vec, self.score = query[rank < k], vec[order], score[order]
        full = rank == k - 1
        self.least[query[full]] = self.score[rank[rank < k] == k - 1]


def search_top_k(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query, the query's own id excluded.

    Both tables hold (``id``, ``vector`` of integers).  Vectors of different
    lengths are compared as if the shorter one ended in zeros.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id; a query with fewer candidates has fewer rows.  Scores beyond a
    long count as the nearest long.  A candidate row that is repeated can take
    several ranks; a repeated query row is asked once.
    """
    queries = materialize(queries.select("id", "vector").dropDuplicates(["id"]), "queries")
    values = queries.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    passes = 1 + values // QUERY_VALUES
    candidates = candidates.select("id", "vector")
    found = None
    for n in range(passes):
        asked = queries.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == n).toArrow()  # about QUERY_VALUES components
        own = asked.column("id").to_numpy(), matrix(asked.column("vector").combine_chunks())
        one = candidates.mapInArrow(_searcher(queries.sparkSession.sparkContext.broadcast(own), k), _FOUND)
        found = one if found is None else found.union(one)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(queries, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = queries.value
        blocks = [slice(a, a + QUERY_BLOCK) for a in range(0, len(ids), QUERY_BLOCK)]
        best = [Best(ids[b], k) for b in blocks]
        for batch in batches:
            for a in range(0, batch.num_rows, CANDIDATE_BLOCK):
                part = batch.slice(a, CANDIDATE_BLOCK)
                vec, rows = part.column(0).to_numpy(), matrix(part.column(1))
                for block, found in zip(blocks, best):
                    found.add(vec, scores(vectors[block], rows))
        for found in best:
            yield pa.RecordBatch.from_arrays([pa.array(found.ids[found.query]), pa.array(found.vec), pa.array(found.score)], names=["query_id", "vec_id", "score"])

    return search
