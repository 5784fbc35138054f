"""Targets against the resharing rule, and the draw against its laws."""

import random
import re
from collections import defaultdict

import pytest

from hourglass.llm.mixing import mix_sources, mixed_texts

SCHEMA = "doc_id long, source string, text string"


def targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight; while a source is above its limit, reshare the excess among the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    held = {}
    while True:
        free = [n for n in names if n not in held]
        left = sum(sizes.values()) - sum(held.values())
        shares = {n: left * weight[n] / sum(weight[f] for f in free) for n in free}
        above = [n for n in free if shares[n] > most * sizes[n]]
        if not above:
            return held | shares
        held |= {n: most * sizes[n] for n in above}


def corpus(seed):
    rng, rows = random.Random(seed), []
    for source, count in [("a", 5), ("b", 300), ("c", 40), ("D", 3), (None, 25), ("hot", 600), ("none", 2)]:
        for _ in range(count):
            size = 0 if source == "none" else rng.choice([1, 5, 30, 30, 400])
            rows.append((len(rows), source, rng.choice([" ", "\n\t "]).join(["w"] * size)))
    return rows + [(None, "b", "no id"), (None, "b", "none either"), (7, "b", None), (7, "b", " \n"), (3, "c", "two rows"), (3, "c", "two rows")]


@pytest.mark.parametrize("seed", [1, 2])
def test_mix(spark, seed):
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, SCHEMA)
    qualities = spark.createDataFrame([(i, random.Random(i).random()) for i in range(900)] + [(1, 2.0), (2, None), (3, -1.0), (4, float("nan"))], "doc_id long, quality double")
    mix = mix_sources(docs, qualities)
    got = mix.collect()
    assert sorted((repr(r.doc_id), r.size) for r in got) == sorted((repr(d), len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for d, _, t in rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
        assert r.source_size > 0 or r.taken == 0
    assert all(r.source_size == sizes[r.source] for r in got)
    wanted = targets(dict(sizes))
    for source, words in taken.items():
        assert target[source] == pytest.approx(wanted[source])
        assert abs(words - target[source]) <= 0.5001
        epochs = {r.taken // r.size for r in got if r.source == source and r.size}
        assert len(epochs) <= 2 and (not epochs or max(epochs) - min(epochs) <= 1)  # whole epochs come first
        assert sum(r.taken % r.size > 0 for r in got if r.source == source and r.size) <= 1
    again = mix_sources(docs.repartition(7), qualities).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))


def test_good_documents_are_drawn_more_often(spark):
    docs = spark.createDataFrame([(i, "a" if i < 2000 else "b", "x y z") for i in range(3000)], SCHEMA)
    qualities = docs.selectExpr("doc_id", "if(doc_id % 2 = 0, 0.9, 0.1) AS quality")
    taken = [0, 0]
    for r in mix_sources(docs, qualities, weights=(1, 2)).filter("source = 'a'").collect():
        taken[r.doc_id % 2] += r.taken
    assert sum(taken) == 3000 and taken[0] > 2.5 * taken[1]


def test_texts_of_a_mix(spark):
    docs = spark.createDataFrame([(1, "a", "one two  three"), (2, "b", "x " * 60), (3, "c", "")], SCHEMA)
    mix = mix_sources(docs, docs.selectExpr("doc_id", "1.0D AS quality"))
    copies = mixed_texts(docs, mix).collect()
    words = {d: sum(len(r.text.split()) for r in copies if r.doc_id == d) for d in (1, 2, 3)}
    assert words == {r.doc_id: r.taken for r in mix.collect()}
    assert words == {1: 9, 2: 54, 3: 0}


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_sources(docs, docs.selectExpr("doc_id", "1.0D AS quality")).collect() == []
