"""The manifest and its proofs against a plain recomputation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hourglass.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and per leaf its siblings level by level."""
    steps = [[] for _ in leaves]
    members, nodes = [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        parents, over = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for i in range(len(run)):
                for leaf in members[at + i]:
                    steps[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
            parents.append(sha(*run))
            over.append([leaf for m in members[at : at + 16] for leaf in m])
        nodes, members = parents, over
    return nodes[0], steps


def expected(rows):
    groups = defaultdict(list)
    for doc, source, text in rows:
        fields = [None if doc is None else str(doc), source, text]
        leaf = sha(*("-" if f is None else f"{len(f.encode())}:{f}" for f in fields))
        groups[source].append((doc is not None, doc or 0, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort()
        trees[name] = tree([g[2] for g in groups[name]])
    root, above = tree([trees[n][0] for n in names])
    return sorted(
        (repr(doc if has else None), leaf, trees[n][0], root, own + above[i])
        for i, n in enumerate(names)
        for (has, doc, leaf), own in zip(groups[n], trees[n][1])
    )


def found(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    leaves = docs.select("*", manifest.record_digest("doc_id", "source", "text").alias("digest"))
    return manifest.with_proofs(leaves, "source", "doc_id")


def test_proofs(spark):
    rows = [(i * 7 % 601, "big", f"text {i}") for i in range(600)] + [(i, "full", "é") for i in range(16)] + [(i, "one more", None) for i in range(17)]
    rows += [(5, "", ""), (9, None, "no source"), (8, None, None), (None, "big", "no id"), (1, "Ω", "x"), (1, "Z", "x"), (1, "Z", "x"), (1, "\U0001f600", "x")]
    proofs = found(spark, rows)
    got = sorted((repr(r.doc_id), r.digest, r.subroot, r.root, [tuple(s) for s in r.steps]) for r in proofs.collect())
    assert got == expected(rows)
    steps = F.col("steps")
    checked = proofs.select("root", manifest.folded(F.col("digest"), steps).alias("own"), manifest.folded(F.lit("0" * 64), steps).alias("other"))
    assert all(r.own == r.root != r.other for r in checked.collect())


@pytest.mark.parametrize("count", [0, 1, 2])
def test_few_rows(spark, count):
    rows = [(i, "s", "t") for i in range(count)]
    got = [(repr(r.doc_id), r.digest, r.subroot, r.root, [tuple(s) for s in r.steps]) for r in found(spark, rows).collect()]
    assert sorted(got) == (expected(rows) if rows else [])
