"""The n-gram Jaccard join against comparing every pair."""

import pytest

from hourglass.llm import ngram_join
from tests.llm.samples import near_copies


def brute_force(rows, length=5):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    links = {i: {j for j in sets if j != i and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])} for i in sets}
    component = {}
    for i in sorted(sets):
        todo = [i]
        while todo:
            if (x := todo.pop()) not in component:
                component[x] = i
                todo += links[x]
    return sorted((i, len(sets[i]), len(links[i]), component[i]) for i in sets)


@pytest.mark.parametrize("cell", [1024, 4])
def test_links_and_components_match_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(ngram_join, "CELL_SETS", cell)  # 4: groups are split into blocks
    rows = near_copies()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_shingles int").repartition(3)
    assert sorted(map(tuple, ngram_join.ngram_join(docs).collect())) == brute_force(rows)


def test_empty_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert ngram_join.ngram_join(spark.createDataFrame([], schema)).collect() == []
    twice = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "c")], schema)
    assert sorted(map(tuple, ngram_join.ngram_join(twice).collect())) == [(1, 1, 1, 1), (1, 1, 1, 1), (2, 1, 0, 2)]


def test_a_large_loose_group_costs_little_more_than_its_sets(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "CELL_SETS", 4)
    searched = []
    cells = ngram_join._cells
    monkeypatch.setattr(ngram_join, "_cells", lambda sets: searched.append(cells(sets)) or searched[-1])
    passage = lambda n: " ".join(f"w{n}x{k}" for k in range(40))
    # Every document shares a passage with the one before and one with the next, but none is similar to another.
    rows = [(i, f"{passage(i)} {passage(i + 1)}") for i in range(300)] + [(300, passage(0)), (301, passage(300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, ngram_join.ngram_join(docs).collect())) == brute_force(rows)
    assert 290 <= searched[0].select("node").distinct().count() and searched[0].count() < 4 * len(rows)
