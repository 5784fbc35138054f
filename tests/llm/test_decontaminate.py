"""Benchmark search against looking for every window at every place."""

import random
import re

from hourglass.llm import decontaminate
from tests.llm.samples import words


def brute_force(docs, items, size=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = []
    for i, text in docs:
        w, hit, found = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            n = min(size, len(p))
            for window in {tuple(p[k : k + n]) for k in range(len(p) - n + 1)} if n and item is not None else ():
                for k in range(len(w) - n + 1):
                    if tuple(w[k : k + n]) == window:
                        hit |= set(range(k, k + n))
                        found.add(str(item))
        out.append((i, len(w), sorted(hit), sorted(found)))
    return sorted(out)


def test_matches_every_window_at_every_place(spark, monkeypatch):
    rng = random.Random(5)
    items = [(i, " ".join(words(rng, n, 30))) for i, n in enumerate([1, 2, 3, 5, 9, 10, 11, 25, 40, 40])]
    items += [(20, None), (21, " .. "), (None, "w1 w2"), (7, items[8][1]), (22, "Élan vital, w3")]
    docs = []
    for i in range(60):
        text = words(rng, rng.choice([0, 1, 8, 10, 50, 300]), 60)
        if i % 3 == 0:
            item = items[rng.randrange(10)][1].split()
            a = rng.randrange(len(item))
            text[len(text) // 2 : len(text) // 2] = item[a : a + rng.choice([9, 10, 30])]
        docs.append((i, ", ".join(text).upper() if i % 2 else "\n".join(text)))
    docs += [(100, None), (101, ""), (102, "an ÉLAN Vital w3"), (103, "an élan vital W3!")]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    expected = brute_force(docs, items)
    assert any(x[2] for x in expected)
    assert sorted(map(tuple, decontaminate.find_benchmark_text(*tables).collect())) == expected
    monkeypatch.setattr(decontaminate, "PATTERN_BYTES", 300)  # several passes
    assert sorted(map(tuple, decontaminate.find_benchmark_text(*tables).collect())) == expected


def test_one_row_per_input_row_however_large_the_benchmark(spark, monkeypatch):
    items = [(i, " ".join(words(random.Random(i), 20))) for i in range(8)]
    docs = [(1, items[0][1]), (1, items[0][1]), (1, items[1][1]), (None, items[2][1]), (None, "a b"), (None, None)]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = lambda: sorted((tuple(r) for r in decontaminate.find_benchmark_text(*tables).collect()), key=str)
    hits = list(range(20))
    expected = [(1, 20, hits, ["0"]), (1, 20, hits, ["0"]), (1, 20, hits, ["1"]), (None, 20, hits, ["2"]), (None, 2, [], []), (None, 0, [], [])]
    assert found() == sorted(expected, key=str)
    monkeypatch.setattr(decontaminate, "PATTERN_BYTES", 100)  # several passes
    assert found() == sorted(expected, key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.find_benchmark_text(docs, nothing).collect()] == [(1, 2, [], [])]
    assert decontaminate.find_benchmark_text(docs.limit(0), nothing).collect() == []


def test_passages_shared_by_many_items(spark):
    rng = random.Random(11)
    shared = words(rng, 12)
    items = [(i, " ".join(words(rng, 5) + shared + words(rng, 5))) for i in range(30)]
    docs = [(1, " ".join(words(rng, 500) + shared + words(rng, 500))), (2, " ".join(shared[1:11])), (3, "x" * 9000 + " " + items[4][1])]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, decontaminate.find_benchmark_text(*tables).collect())) == brute_force(docs, items)


def test_long_texts_are_hashed_in_parts(monkeypatch):
    import pyarrow as pa

    from hourglass.llm import words as w

    texts = pa.array(["a b", " ".join(words(random.Random(2), 900)) + "é" * 5000 + " end ", None, "c"])
    whole = list(w.word_blocks(texts, w.SPACED_WORDS))
    monkeypatch.setattr(w, "BLOCK_BYTES", 50)
    parts = list(w.word_blocks(texts, w.SPACED_WORDS))
    assert len(whole) == 1 and len(parts) > 1
    for field in ("hashes", "word"):
        read = lambda blocks: [b.word(i) if field == "word" else int(b.hashes[i]) for b in blocks for i in range(len(b.hashes))]
        assert read(whole) == read(parts)
    assert [int(n) for b in parts for n in b.bounds[1:] - b.bounds[:-1]] == [2, 901, 0, 1]
