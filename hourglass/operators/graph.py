"""Connected components of a link table, by alternating star contractions.

Every round rewires the links towards smaller neighbours: first each node's
larger neighbours are attached to its smallest neighbour, then its smaller
ones.  The links end as stars around the smallest node of each component, and
the loop runs until a round changes nothing.  Chains shrink by a factor each
round, so their length adds few rounds.  Minima are combined map-side and
joined back, so a node with very many links is never gathered in one task.
Each round is checkpointed to the shared work folder, which cuts lineage and
lets a lost executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.session import work_root


def _attach_to_smallest(links: DataFrame) -> DataFrame:
    """Links (u, v): each v joined to the smallest of u and its neighbours."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(smallest, "u")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label the nodes of ``links`` with the smallest node of their component.

    Returns (node, component) for every node that has a link to another or to
    itself.  Null ends are ignored.
    """
    work_root(links.sparkSession)
    given = links.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna()
    nodes = given.select("u").union(given.select("v")).distinct()
    current = (
        given.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    )
    nodes = nodes.checkpoint()
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _attach_to_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.filter("u != v").distinct()
        small = _attach_to_smallest(large)
        current = (
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(small.select("u", F.col("m").alias("v")))
            .filter("u != v")
            .distinct()
            .checkpoint()
        )
    roots = current.groupBy("u").agg(F.min("v").alias("root"))
    return nodes.join(roots, "u", "left").select(
        F.col("u").alias("node"), F.coalesce("root", "u").alias("component")
    )


def components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Label each node with the smallest node it reaches through shared keys.

    ``edges`` holds (node, key) pairs; nodes sharing a key are linked.
    Returns (node, component).  Nodes without any edge are not present.
    """
    pairs = edges.select(F.col(node).alias("node"), F.col(key).alias("key"))
    hubs = pairs.groupBy("key").agg(F.min("node").alias("hub"))
    return connected_components(pairs.join(hubs, "key").select("node", "hub").distinct(), "node", "hub")
