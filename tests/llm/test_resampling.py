"""Checksums, weights and draws against a plain recomputation."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hourglass.llm import ngram_checksums as checksums
from hourglass.llm.resampling import resample
from tests.llm.samples import near_copies

ODD = ["Hello, World 12 é", None, "", "a", "a b", " x" * 50 + "y" * 300 + " z", "日本語 " * 9, "ÀB c\n\nd", "\x00", "q" * 5000 + " w e"]


def ngrams(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode()
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(b" ".join(words[i : i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("block", [1 << 20, 1000, 64, 7])
def test_checksums_whatever_the_block(block, monkeypatch):
    monkeypatch.setattr(checksums, "BLOCK_BYTES", block)
    found = [[] for _ in ODD]
    for owners, sums in checksums.ngram_checksums(pa.array(ODD)):
        for owner, value in zip(owners.tolist(), sums.tolist()):
            found[owner].append(value)
    assert [sorted(f) for f in found] == [sorted(ngrams(t)) for t in ODD]


def expected(docs, target):
    s, t = (Counter(c % 10000 for text in texts for c in ngrams(text)) for texts in ([d[1] for d in docs], target))
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    rows = []
    for doc, text in docs:
        own = ngrams(text)
        weight = sum(gain(c % 10000) for c in own)
        h = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    long = sorted((r for r in rows if r[1] >= 57), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(long[: 5 * len(long) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=repr)


def test_draws(spark):
    docs = near_copies(groups=40) + [(5000 + i, t) for i, t in enumerate(ODD)] + [(3, "again " * 30), (3, "again " * 30), (None, "no id " * 20)]
    target = ["w1 w2 w3 w4 w5 x9", None, "again again"]
    frame = spark.createDataFrame([(*d, "extra", 1) for d in docs], "doc_id long, text string, score string, place int")
    found = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected(docs, target)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).collect() == []
    few = resample(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), empty).collect()
    assert [tuple(r)[:2] for r in few] == [(1, 3)] and few[0]["rank"] is None


def test_move_on_over_long_stretches():
    data = np.frombuffer(b"abc" + bytes(5000), np.uint8)
    running = checksums.running_checksums(data, 0)
    assert checksums.move_on(running[3:4], np.array([5000]))[0] == running[-1]
