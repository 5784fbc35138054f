"""Find benchmark passages in documents with Wu-Manber search over words.

A benchmark item is cut into windows of ten consecutive words; an item of
fewer words is one window.  For every window length there is a shift table over
blocks of two words: how far the nearest window end can be when the text shows
that block.  Only every ninth block of a document is looked up; where the table
says that no window can end nearby, the text up to the next lookup is skipped.
At the ends that remain, the last block selects a bucket of windows, and the
words themselves are compared.

The benchmark's tables are sent to every task.  They are built from at most
``PATTERN_BYTES`` of benchmark text; a larger benchmark is searched in several
passes of that size over a numbered copy of the documents, whose findings are
then merged per row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.words import ALPHANUMERIC_WORDS, WordBlock, joined, word_blocks
from hourglass.session import materialize

WINDOW_WORDS = 10
PATTERN_BYTES = 16_000_000

_FOUND = "row long, doc_id long, n_words long, hits array<int>, items array<string>"


@dataclass
class Passages:
    """The words of benchmark items as arrays over one buffer, item after item."""

    ids: list[str]
    data: np.ndarray  # bytes of all items
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    hashes: np.ndarray  # one per word
    bounds: np.ndarray  # item i has the words bounds[i]:bounds[i + 1]

    @classmethod
    def of(cls, items: list[tuple[str, str | None]]) -> Passages:
        column = pa.array([t for _, t in items], pa.string())
        parts: list[list[np.ndarray]] = [[np.empty(0, np.uint8)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]]
        size = count = 0
        for block in word_blocks(column, ALPHANUMERIC_WORDS):
            for part, found in zip(parts, (block.data, block.starts + size, block.ends + size, block.hashes, block.bounds[1:] + count)):
                part.append(found)
            size, count = size + len(block.data), count + len(block.hashes)
        data, starts, ends, hashes, bounds = map(np.concatenate, parts)
        return cls([i for i, _ in items], data, starts.astype(np.uint32), ends.astype(np.uint32), hashes, bounds)

    def words(self, first: int, length: int) -> list[bytes]:
        return [self.data[a:b].tobytes().lower() for a, b in zip(self.starts[first : first + length], self.ends[first : first + length])]


class WindowSet:
    """The windows of one length with their shift table and suffix buckets, all as sorted arrays."""

    def __init__(self, length: int, passages: Passages, items: np.ndarray):
        """``items`` are the numbers of the items that have windows of this length."""
        self.length, self.block = length, min(2, length)
        self.stride = length - self.block + 1
        sizes = np.diff(passages.bounds)[items]
        owner = np.repeat(items, sizes)
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)  # of each word in its item
        word = passages.bounds[owner] + place

        # A block is as far from the nearest window end as the first window's end is behind it.
        inner = place >= self.block - 1
        blocks = _ending(passages.hashes, word[inner], self.block)
        shifts = np.maximum(length - 1 - place[inner], 0).astype(np.uint8)
        order = np.lexsort((shifts, blocks))
        blocks, shifts = blocks[order], shifts[order]
        nearest = _changes(blocks)
        self.blocks, self.shifts = blocks[nearest], shifts[nearest]

        # Windows stand by their key, and items with the same window next to each other.
        last = place >= length - 1
        keys = _keys(passages.hashes, word[last], self.block, length)
        order = np.lexsort((owner[last], keys))
        keys, first, owner = keys[order], word[last][order] - length + 1, owner[last][order]
        new = _changes(keys)
        for k in range(length):  # the same window has the same words, not just the same key
            words = passages.hashes[first + k]
            new[1:] |= words[1:] != words[:-1]
        self.keys, self.first = keys[new], first[new].astype(np.uint32)
        self.items, self.bounds = owner.astype(np.uint32), np.append(np.flatnonzero(new), len(new)).astype(np.uint32)

    def search(self, block: WordBlock, passages: Passages) -> Iterator[tuple[int, int]]:
        """The first word of each occurrence in ``block``, with the number of the window that occurs."""
        count = len(block.hashes)
        at = np.arange(self.length - 1, count + self.stride - 1, self.stride)
        at = np.minimum(at, count - 1)[: 0 if count < self.length else None]
        if not len(at):
            return
        shift = self._shift(_ending(block.hashes, at, self.block))
        near = shift < self.stride
        reach = self.stride - shift[near]
        ends = np.repeat(at[near] + shift[near], reach) + np.arange(reach.sum()) - np.repeat(np.cumsum(reach) - reach, reach)
        ends = np.unique(ends[ends < count])
        ends = ends[self._shift(_ending(block.hashes, ends, self.block)) == 0]
        starts = ends - self.length + 1
        ends = ends[(starts >= 0) & (np.searchsorted(block.bounds, starts, side="right") == np.searchsorted(block.bounds, ends, side="right"))]
        keys = _keys(block.hashes, ends, self.block, self.length)
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        for k in np.flatnonzero(low < high).tolist():
            start = int(ends[k]) - self.length + 1
            text = [block.word(i).lower() for i in range(start, start + self.length)]
            for window in range(low[k], high[k]):
                if passages.words(int(self.first[window]), self.length) == text:
                    yield start, window

    def items_of(self, windows: set[int]) -> np.ndarray:
        """The numbers of the items that hold any of these windows."""
        return np.unique(np.concatenate([self.items[self.bounds[w] : self.bounds[w + 1]] for w in windows]))

    def _shift(self, values: np.ndarray) -> np.ndarray:
        spot = np.minimum(np.searchsorted(self.blocks, values), len(self.blocks) - 1)
        return np.where(self.blocks[spot] == values, self.shifts[spot].astype(np.int64), self.stride)


def _ending(hashes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """One hash for the ``length`` words that end at each place."""
    return joined([hashes[np.maximum(ends - back, 0)] for back in range(length - 1, -1, -1)])


def _keys(hashes: np.ndarray, ends: np.ndarray, block: int, length: int) -> np.ndarray:
    """A window's key: the hash of its last block, which is its bucket, in the upper half and that of all its words in the lower."""
    half = np.uint64(32)
    return (_ending(hashes, ends, block) >> half << half) | (_ending(hashes, ends, length) >> half)


def _changes(values: np.ndarray) -> np.ndarray:
    """Which of the sorted values differ from the one before."""
    return np.append(np.ones(min(len(values), 1), dtype=bool), values[1:] != values[:-1])


def window_sets(items: list[tuple[str, str | None]], window: int = WINDOW_WORDS) -> tuple[Passages, list[WindowSet]]:
    """Search tables for (item id, text) pairs; items without words have none."""
    passages = Passages.of(items)
    lengths = np.minimum(np.diff(passages.bounds), window)
    sets = [WindowSet(int(n), passages, np.flatnonzero(lengths == n)) for n in np.unique(lengths[lengths > 0])]
    return replace(passages, hashes=passages.hashes[:0]), sets  # the search compares the words themselves


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where benchmark items occur in documents.

    Words are runs of ASCII letters, digits and characters beyond ASCII, A-Z
    folded.  Returns per row of ``docs`` its ``doc_id``, ``n_words``, ``hits`` (ascending
    positions of words inside an occurrence) and ``items`` (the occurring items'
    ids as sorted strings).  Null and empty texts have no words; items without
    words or id occur nowhere.  Extra columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // PATTERN_BYTES
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    if passes > 1:  # computed anew, rows could have other numbers
        docs = materialize(docs, "numbered-documents")
    share = F.pmod(F.xxhash64("text"), F.lit(passes))
    found = None
    for k in range(passes):
        rows = [tuple(r) for r in items.filter(share == k).collect()]  # at most about PATTERN_BYTES
        one = docs.mapInArrow(_searcher(docs.sparkSession.sparkContext.broadcast(window_sets(rows, window))), _FOUND)
        found = one if found is None else found.union(one)
    if passes == 1:
        return found.drop("row")
    together = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    return found.groupBy("row", "doc_id").agg(F.max("n_words").alias("n_words"), together("hits"), together("items")).drop("row")


def _searcher(tables):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages, sets = tables.value
        for batch in batches:
            n = batch.num_rows
            counts = np.zeros(n, dtype=np.int64)
            hits: list[np.ndarray] = [np.empty(0, np.int32)] * n
            items: list[list[str]] = [[]] * n
            for block in word_blocks(batch.column(2), ALPHANUMERIC_WORDS):
                counts[block.first : block.first + len(block.bounds) - 1] = np.diff(block.bounds)
                found: dict[int, set[int]] = defaultdict(set)  # items by text
                covered = np.zeros(len(block.hashes), dtype=bool)
                for table in sets:
                    windows: dict[int, set[int]] = defaultdict(set)
                    for start, window in table.search(block, passages):
                        covered[start : start + table.length] = True
                        windows[int(np.searchsorted(block.bounds, start, side="right")) - 1].add(window)
                    for i, of_text in windows.items():
                        found[i].update(table.items_of(of_text).tolist())
                for i, numbers in found.items():
                    a, b = block.bounds[i], block.bounds[i + 1]
                    hits[block.first + i] = np.flatnonzero(covered[a:b]).astype(np.int32)
                    items[block.first + i] = sorted({passages.ids[n] for n in numbers})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                names=["row", "doc_id", "n_words", "hits", "items"],
            )

    return search
