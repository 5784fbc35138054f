"""N-gram Jaccard self-join of a document table, by inverted lists and overlap counts.

Two documents link when the Jaccard similarity of their word-shingle sets
reaches a threshold.  A set of n shingles can only link to a set that shares
T = ceil(threshold * n) of them, which is used three times:

1. **Shared shingles.**  Every task turns its documents into shingle sets and
   sends each distinct shingle hash once to the bucket that owns it, packed in
   arrays.  The bucket answers which of them other documents also hold, and in
   how many places.  Sets with fewer than T shared shingles drop out here; in a
   corpus of mostly distinct texts that is nearly all of them.
2. **Candidate groups.**  Of the remaining sets only the rarest shingles are
   needed to bring possible partners together, since all others cannot make up
   T alone.  Sets that share one of those fall into one group.
3. **T-occurrence search.**  Each group's sets meet in a task with their
   inverted lists.  The short lists of a set are merged in order and counted;
   its long lists are skipped and only probed by binary search for the sets
   that still can reach T.  The overlap found this way is exact, and so is the
   similarity test.

Documents with equal sets are searched once.  Groups too large for a task are
split into blocks.  Two blocks are compared by a task of their own, which gets
only those of their sets that share one of the rarest shingles across them.
Shingles are compared by hashes of at least 40 bits within a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.words import SPACED_WORDS, mix, shingles, word_blocks
from hourglass.operators.graph import connected_components
from hourglass.session import materialize

# Shingles that a task gathers before it sends them off (about 70 MB of arrays).
CHUNK_SHINGLES = 2_000_000
# Distinct shingles for which one bucket answers, as a target.
BUCKET_SHINGLES = 250_000
# Shingles and sets that meet in one search task.
CELL_SHINGLES = 1_000_000
CELL_SETS = 1_024
# Cells of small groups are this much smaller, so that there are enough of them to spread.
BINS_PER_CELL = 8
# A list is skipped and probed if it is so many times longer than the longest list that must be merged.
LONG_LIST = 8

_SEVERAL = 65_535  # owner number of a shingle that several sets of a chunk hold
_POSTINGS = "chunk long, bucket long, hashes binary, owners binary, counts binary"
_PROFILE = "doc_id long, n_shingles long, key1 double, key2 double, key3 double, shingles binary, n_rare long"


def ngram_join(docs: DataFrame, threshold: float = 0.75, length: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Returns one row per document: its id, ``n_shingles``, ``n_links`` (documents
    it links to) and ``component_id``, the smallest id it reaches through links.
    A text without words, or null, has no shingles and no links.  Copies link
    to each other, and a row repeated whole counts as a copy.  Rows without an
    id are left out; other columns are ignored.
    """
    percent = round(threshold * 100)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).dropna(subset=["doc_id"])
    profiles = materialize(_profiles(docs, length, percent), "shingle-profiles")
    key = ["n_shingles", "key1", "key2", "key3"]
    sets = profiles.filter("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    members = profiles.select("doc_id", *key).join(sets, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node"), F.coalesce("copies", F.lit(1)).alias("copies")
    )
    members = materialize(members, "shingle-members")
    searched = profiles.filter("shingles is not null").select("doc_id", "shingles", "n_rare").join(
        members.filter("doc_id = node"), "doc_id"
    ).select("node", "n_shingles", "copies", "n_rare", "shingles").dropDuplicates(["node"])
    found = _search(materialize(searched, "shingle-sets"), percent)
    return members.join(found, "node", "left").select(
        "doc_id",
        "n_shingles",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )


def _profiles(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Each document's set size and identity, with its shared shingles if it may have a partner."""
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(256, characters // 6 // BUCKET_SHINGLES)

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, sets, size, base = TaskContext.get().partitionId() << 24, [], 0, 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in word_blocks(batch.column(1), SPACED_WORDS):
                n = len(block.bounds) - 1
                hashes, owners = shingles(block, length)
                sets.append((ids[block.first : block.first + n], hashes, owners + base))
                size, base = size + len(hashes), base + n
                if size >= CHUNK_SHINGLES or base >= _SEVERAL // 2:
                    yield _pack(chunk, sets, buckets)
                    chunk, sets, size, base = chunk + 1, [], 0, 0
        if base:
            yield _pack(chunk, sets, buckets)

    def answer(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        if key[0] < 0:  # what a chunk keeps for itself
            return rows
        hashes = [np.frombuffer(x, np.uint32) for x in rows["hashes"]]
        counts = np.concatenate([np.frombuffer(x, np.uint16) for x in rows["counts"]])
        _, place = np.unique(np.concatenate(hashes), return_inverse=True)
        held = np.bincount(place, weights=counts)[place]
        held = np.minimum(held, _SEVERAL).astype(np.uint16)
        at, out = 0, []
        for chunk, own, owners in zip(rows["chunk"], hashes, rows["owners"]):
            count = held[at : at + len(own)]
            at += len(own)
            shared = count > 1
            if shared.any():
                out.append((chunk, key[0], own[shared].tobytes(), np.frombuffer(owners, np.uint16)[shared].tobytes(), count[shared].tobytes()))
        return pd.DataFrame(out, columns=list(rows.columns))

    packed = docs.mapInArrow(postings, _POSTINGS)
    answered = packed.groupBy("bucket").applyInPandas(answer, _POSTINGS)
    return answered.groupBy("chunk").applyInPandas(lambda rows: _assemble(rows, percent), _PROFILE)


def _pack(chunk: int, sets: list, buckets: int) -> pa.RecordBatch:
    """The rows of one chunk: its distinct shingles by bucket, and the facts on its documents."""
    ids = np.concatenate([x[0] for x in sets])
    hashes = np.concatenate([x[1] for x in sets])
    by_id = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[by_id] = np.arange(len(ids))
    ids, owners = ids[by_id], rank[np.concatenate([x[2] for x in sets]).astype(np.int64)]
    by_owner = np.argsort(owners, kind="stable")
    hashes, owners = hashes[by_owner], owners[by_owner]
    order = np.argsort(hashes, kind="stable")  # owners of one shingle stay in order
    hashes, owners = hashes[order], owners[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[fresh], owners[fresh]
    sizes = np.bincount(owners, minlength=len(ids))
    other = mix(hashes)
    keys = [
        np.bincount(owners, weights=part.astype(np.float64), minlength=len(ids))
        for part in (other & np.uint64(0xFFFFFFFF), other >> np.uint64(32), (other * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32))
    ]
    _, first, same = np.unique(np.stack([sizes, *keys]), axis=1, return_index=True, return_inverse=True)
    kept = first[same.ravel()] == np.arange(len(ids))  # equal sets of the chunk are sent once
    mine = kept[owners]
    hashes, owners = hashes[mine], owners[mine]
    heads = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.empty(0, np.int64)
    times = np.diff(np.append(heads, len(hashes)))
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    several = np.repeat(times > 1, times)
    rows = [(
        chunk, -1 - chunk,
        _bytes(ids.astype(np.int64), sizes.astype(np.int64), *keys, kept.astype(np.int64)),
        _bytes(owners[several].astype(np.uint16)),
        _bytes(bucket[several] << np.uint64(32) | hashes[several] & np.uint64(0xFFFFFFFF)),
    )]
    one = hashes[heads]
    holder = np.where(times > 1, _SEVERAL, owners[heads]).astype(np.uint16)
    low, of = (one & np.uint64(0xFFFFFFFF)).astype(np.uint32), bucket[heads].astype(np.int64)
    times = np.minimum(times, _SEVERAL).astype(np.uint16)
    cuts = np.flatnonzero(np.diff(of)) + 1
    for a, b in zip(np.append(0, cuts), np.append(cuts, len(of))):
        if b > a:
            rows.append((chunk, int(of[a]), low[a:b].tobytes(), holder[a:b].tobytes(), times[a:b].tobytes()))
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=["chunk", "bucket", "hashes", "owners", "counts"])


def _bytes(*arrays: np.ndarray) -> bytes:
    return b"".join(x.tobytes() for x in arrays)


def _assemble(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """A chunk's documents again, with the shared shingles of those that have enough, rarest first."""
    own = rows[rows["bucket"] < 0].iloc[0]
    facts = np.frombuffer(own["hashes"], np.int64).reshape(6, -1)
    ids, sizes, keys, kept = facts[0], facts[1], facts[2:5].view(np.float64), facts[5].astype(bool)
    local_owner, local = np.frombuffer(own["owners"], np.uint16), np.frombuffer(own["counts"], np.uint64)
    answers = rows[rows["bucket"] >= 0]
    full = [np.uint64(b) << np.uint64(32) | np.frombuffer(h, np.uint32).astype(np.uint64) for b, h in zip(answers["bucket"], answers["hashes"])]
    full = np.concatenate([*full, np.empty(0, np.uint64)])
    owner = np.concatenate([*(np.frombuffer(x, np.uint16) for x in answers["owners"]), np.empty(0, np.uint16)])
    held = np.concatenate([*(np.frombuffer(x, np.uint16) for x in answers["counts"]), np.empty(0, np.uint16)])
    several = owner == _SEVERAL
    if several.any():
        order = np.argsort(full[several])
        known, times = full[several][order], held[several][order]
        at = np.searchsorted(known, local)
        full, owner, held = (np.concatenate(x) for x in ((full[~several], local), (owner[~several], local_owner), (held[~several], times[at])))
    order = np.lexsort((full, held, owner))
    full, owner = full[order], owner[order].astype(np.int64)
    shared = np.bincount(owner, minlength=len(ids))
    ends = np.cumsum(shared)
    needed = -(-percent * sizes // 100)
    # With T shingles in common, two sets share one of either's n - T + 1 rarest; those that nobody else holds come first.
    rare = np.maximum(sizes - needed + 1 - (sizes - shared), 0)
    alive = kept & (sizes > 0) & (shared >= needed)
    sets = [full[e - n : e].tobytes() if ok else None for ok, e, n in zip(alive, ends, shared)]
    return pd.DataFrame({"doc_id": ids, "n_shingles": sizes, "key1": keys[0], "key2": keys[1], "key3": keys[2], "shingles": sets, "n_rare": rare})


def _rarest(sets: DataFrame) -> DataFrame:
    """(node, key): the rarest shingles of every set, of which partners share at least one."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, rare = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            lists = [np.frombuffer(x.as_buffer(), np.int64)[:n] for x, n in zip(batch.column(2), rare)]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(nodes, rare)), pa.array(np.concatenate([*lists, np.empty(0, np.int64)]))], names=["node", "key"])

    return sets.select("node", "n_rare", "shingles").mapInArrow(spread, "node long, key long")


def _cells(sets: DataFrame) -> DataFrame:
    """Which sets meet in which search task: (node, block, i, j), where task (i, j) compares block i with block j."""
    postings = _rarest(sets)
    hubs = postings.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    groups = connected_components(postings.join(hubs, "key").select("node", "hub").distinct(), "node", "hub")
    grouped = materialize(groups.join(sets.select("node", "n_shingles"), "node"), "shingle-groups")
    load = F.greatest(F.count("*") / CELL_SETS, F.sum("n_shingles") / CELL_SHINGLES)
    placed = grouped.join(grouped.groupBy("component").agg(F.ceil(load).alias("blocks")), "component")
    total = grouped.agg(load).first()[0] or 0
    bins = 1 + int(BINS_PER_CELL * total)
    small = placed.filter("blocks = 1").select("node", (-1 - F.pmod(F.xxhash64("component"), F.lit(bins))).alias("block"))
    large = materialize(placed.filter("blocks > 1"), "large-shingle-groups")
    return small.select("node", "block", F.col("block").alias("i"), F.col("block").alias("j")).union(_split(sets, large, load))


def _split(sets: DataFrame, large: DataFrame, load: Column) -> DataFrame:
    """Cells of groups too large for one task.

    Sets around the same widely held shingle share a block.  A set goes to
    another block only if that holds one of its rarest shingles, so a large group
    whose sets have little in common costs little more than its sets.
    """
    held = materialize(_rarest(sets.join(large, "node", "left_semi")), "large-group-shingles")
    lists = held.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who")).filter("n > 1")
    lists = lists.groupBy("n", "who").agg(F.min("key").alias("key"))  # shingles of the same sets bring the same sets together
    held = held.join(lists.select("key", "n"), "key")
    homes = held.groupBy("node").agg(F.max(F.struct("n", "key"))["key"].alias("home")).join(large, "node")
    homes = materialize(homes, "shingle-homes")
    homes = homes.join(homes.groupBy("home").agg(load.alias("load")), "home")
    own = F.xxhash64("home", F.pmod(F.xxhash64("node"), F.ceil("load")))
    block = F.when(F.col("load") > 0.5, own).otherwise(F.pmod(F.xxhash64("home"), F.col("blocks")))
    blocks = homes.select("node", F.shiftrightunsigned(F.xxhash64("component", block), 1).alias("block"))
    at = materialize(held.join(blocks, "node").select("node", "key", "block"), "shingle-blocks")
    others = at.select("key", F.col("block").alias("other")).distinct()
    return at.join(others, "key").select("node", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).distinct()


def _search(sets: DataFrame, percent: int) -> DataFrame:
    """Links of the sets that may have partners: (node, links, component)."""
    links = (
        _cells(sets)
        .join(sets, "node")
        .groupBy("i", "j")
        .applyInPandas(lambda key, rows: _linked(rows, percent, key[0] != key[1]), "node long, links long, label long")
    )
    links = materialize(links, "shingle-links")
    labels = connected_components(links.select("node", "label"), "node", "label")
    return links.groupBy("node").agg(F.sum("links").alias("links")).join(labels, "node")


def _linked(rows: pd.DataFrame, percent: int, across: bool) -> pd.DataFrame:
    """T-occurrence search among the sets of one cell; ``across``: only between its two blocks.

    Returns links (copies counted) per set and (node, label) pairs that connect
    all linked sets.
    """
    rows = rows.sort_values("node", ignore_index=True)
    nodes, sizes, copies = (rows[c].to_numpy() for c in ("node", "n_shingles", "copies"))
    side = rows["block"].to_numpy()
    held = [np.frombuffer(x, np.int64) for x in rows["shingles"]]
    owner = np.repeat(np.arange(len(held)), [len(x) for x in held])
    keys, place = np.unique(np.concatenate(held), return_inverse=True)
    order = np.argsort(place, kind="stable")
    postings = owner[order]  # the inverted lists one after another, each in order
    lengths = np.bincount(place, minlength=len(keys))
    begins = np.cumsum(lengths) - lengths
    ranked = place[order] * len(held) + postings  # sorted: for binary probes
    bounds = np.append(0, np.cumsum([len(x) for x in held]))
    label, links = np.arange(len(held)), np.zeros(len(held), dtype=np.int64)
    for x in range(len(held)):
        own = place[bounds[x] : bounds[x + 1]]
        own = own[lengths[own] > 1]
        needed = -(-percent * sizes[x] // 100)
        if len(own) < needed:
            continue
        own = own[np.argsort(lengths[own], kind="stable")]
        must = len(own) - needed + 1  # these short lists name every possible partner
        long = must + int(np.searchsorted(lengths[own[must:]], LONG_LIST * lengths[own[must - 1]], side="right"))
        merged = own[:long]
        n = lengths[merged]
        at = np.repeat(begins[merged] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        count = np.bincount(postings[at], minlength=len(held))
        count[x] = 0
        least = np.maximum(needed, -(-percent * sizes // 100))
        near = np.flatnonzero(count + len(own) - long >= least)
        if across:
            near = near[side[near] != side[x]]
        overlap = count[near]
        for k in own[long:]:
            if not len(near):
                break
            want = k * len(held) + near
            spot = np.minimum(np.searchsorted(ranked, want), len(ranked) - 1)
            overlap = overlap + (ranked[spot] == want)
        near = near[100 * overlap >= percent * (sizes[x] + sizes[near] - overlap)]
        links[x] = copies[near].sum()
        joined = np.unique(label[np.append(near, x)])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    return pd.DataFrame({"node": nodes, "links": links, "label": nodes[label]})
