"""A Merkle manifest of a dataset: one digest for all of it, and for every row a proof of belonging to it.

The rows of a group are the leaves of a tree.  Every ``FANOUT`` consecutive nodes
have a parent, whose digest is that of their concatenated digests.  Conditional
aggregates spread a parent's children into one column per slot; the parent's
digest is that of all slot columns, and a child's siblings are all but its own.
The groups' roots are the leaves of one more tree.

Every level is written before the next one is built, so a lost executor costs its
own tasks only.  Each level has a sixteenth of the rows below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.ordering import with_places
from hourglass.session import materialize

FANOUT = 16

_SLOTS = [f"slot{i}" for i in range(FANOUT)]
# A group of nodes that is the only node of its tree: that tree's root.
_IS_ROOT = "parent = 0 AND slot1 IS NULL"
_NO_STEPS = "CAST(array() AS array<struct<left: string, right: string>>)"


def digest(*parts: Column) -> Column:
    """SHA-256 in lower-case hex of the texts put together; nulls are left out."""
    return F.sha2(F.concat_ws("", *parts).cast("binary"), 256)


def record_digest(*columns: str | Column) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and the value, or ``-`` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def proof(steps: Column) -> Column:
    """All siblings' digests on the way from a leaf to the root, put together."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), "")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings; it is the manifest's only for a leaf that belongs there."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]).cast("binary"), 256))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Nodes (``tree``, ``place``, ``digest`` and others) by parent, and their parents by theirs, up to the roots."""
    levels = []
    while not levels or not nodes.isEmpty():
        slot, node = F.col("place") % FANOUT, F.struct(*[c for c in nodes.columns if c not in ("tree", "place")])
        spread = [F.any_value(F.when(slot == i, node), F.lit(True)).alias(name) for i, name in enumerate(_SLOTS)]
        groups = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("parent")).agg(*spread)
        levels.append(materialize(groups, "manifest-level"))
        parents = levels[-1].filter(f"NOT ({_IS_ROOT})")
        nodes = parents.select("tree", F.col("parent").alias("place"), digest(*[F.col(s)["digest"] for s in _SLOTS]).alias("digest"))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    found = [level.filter(_IS_ROOT).select("tree", "slot0.digest") for level in levels]
    roots = found[0]
    for more in found[1:]:
        roots = roots.union(more)
    return roots


def _with_steps(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their steps up to the root; ``tops`` has the steps above each tree's own root."""
    known = None
    for at in range(len(levels) - 1, -1, -1):
        level, carried = levels[at], [c for c in tops.columns if c not in ("tree", "steps")]
        roots = level.filter(_IS_ROOT).select("tree", "parent").join(tops, "tree")
        known = roots if known is None else known.withColumnRenamed("place", "parent").select(roots.columns).union(roots)
        nodes = level.join(known, ["tree", "parent"]).select(
            "tree", "parent", F.expr(_IS_ROOT).alias("_top"), "steps", *carried,
            F.transform(F.array(*_SLOTS), lambda n: n["digest"]).alias("_own"), F.posexplode(F.array(*_SLOTS)).alias("_slot", "_node"),
        ).filter("_node IS NOT NULL")
        beside = F.struct(
            F.array_join(F.slice("_own", F.lit(1), F.col("_slot")), "").alias("left"),
            F.array_join(F.slice("_own", F.col("_slot") + 2, F.lit(FANOUT)), "").alias("right"),
        )
        steps = F.when(F.col("_top"), F.col("steps")).otherwise(F.concat(F.array(beside), "steps"))
        place = (F.col("parent") * FANOUT + F.col("_slot")).alias("place")
        known = nodes.select("tree", place, steps.alias("steps"), *carried, *(["_node.*"] if at == 0 else []))
        if at:
            known = materialize(known, "manifest-steps")
    return known


def with_proofs(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Build the manifest of ``rows``, which hold their ``digest``, and give every row its proof.

    Rows with an equal ``group`` (text or null) make a tree, sorted by ``order``
    and then by digest, nulls first; the trees' roots, sorted by group, make the
    last one.  Returns the rows with ``subroot`` (their group's), ``root`` (the
    dataset's) and ``steps``, the digests to the left and right of their own at
    each level, from the lowest to the root.

    Equal rows are leaves of their own.  A tree of one leaf has its digest as root.
    Without rows there is no root and the result is empty.  ``rows`` must not have
    columns named ``tree``, ``place`` or like those added.
    """
    # Text sorts bytewise in UTF-8; the null group comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    placed = with_places(rows.withColumn("tree", tree), "tree", *dict.fromkeys([*order, "digest"]))
    levels = _levels(placed)
    trees = _roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    above = _levels(with_places(trees, "tree", "group"))
    root = _roots(above).select("tree", F.col("digest").alias("root"), F.expr(_NO_STEPS).alias("steps"))
    tops = materialize(_with_steps(above, root).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "steps"), "manifest-roots")
    return _with_steps(levels, tops).drop("tree", "place")
