"""Top-k search against scoring every pair."""

import math
import random

from hourglass.llm import vector_search as vs


def test_matches_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(vs, "QUERY_BLOCK", 7)
    monkeypatch.setattr(vs, "CANDIDATE_BLOCK", 40)
    monkeypatch.setattr(vs, "QUERY_VALUES", 60)  # several passes
    rng = random.Random(8)
    rows = [(i, [rng.choice([0.0, rng.uniform(-1, 1)]) for _ in range(6)]) for i in range(150)]
    rows += [(i, rows[0][1]) for i in range(150, 170)] + [(200, None), (201, [1.0, None]), (202, [float("nan")]), (203, [float("inf")]), (250, [])]
    vectors = vs.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    import numpy as np

    usable = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in (i for i in usable if i % 10 == 0):
        ranked = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:5]
        expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(ranked)]
    got = vs.search_top_k(vectors, vectors.filter("id % 10 = 0"))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert vs.search_top_k(vectors.filter("id = 0"), vectors.filter("id = 0")).collect() == []
    assert vs.search_top_k(vectors, vectors.limit(0)).collect() == []
    assert vs.search_top_k(vectors.limit(0), vectors).collect() == []


def test_blocks_of_workers_are_merged_with_ties():
    import numpy as np

    rng = np.random.default_rng(3)
    ids = np.array([4, 900, 7])
    total = rng.integers(-3, 4, (3, 400))
    vec = rng.permutation(400)
    best = vs.Best(ids, 5)
    for a in range(0, 400, 30):
        best.add(vec[a : a + 30], total[:, a : a + 30])
    got = list(zip(best.query.tolist(), best.vec.tolist(), best.score.tolist()))
    assert got == [(q, v, -s) for q in range(3) for s, v in sorted((-total[q, i], vec[i]) for i in range(400) if vec[i] != ids[q])[:5]]


def test_large_components_and_repeated_rows(spark):
    big = 2**31 + 1
    rows = [(1, [big, 1]), (2, [big, 0]), (3, [big, 2]), (3, [big, 2]), (4, [2**62, 2**62]), (5, [-(2**62), 0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    got = [tuple(r) for r in vs.search_top_k(vectors, vectors.filter("id in (1, 3)")).orderBy("query_id", "rank").collect()]
    top = 2**63 - 1
    assert got == [
        (1, 1, 4, top), (1, 2, 3, big * big + 2), (1, 3, 3, big * big + 2), (1, 4, 2, big * big), (1, 5, 5, -top - 1),
        (3, 1, 4, top), (3, 2, 1, big * big + 2), (3, 3, 2, big * big), (3, 4, 5, -top - 1),
    ]
