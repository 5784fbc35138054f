"""The token archive: queries against plain lists, and a round trip through files."""

import os
import random
import zlib

import numpy as np
import pytest

from hourglass.llm import wavelet
from hourglass.llm.token_ids import encoder
from tests.llm.samples import words

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("size,top", [(0, 1), (1, 1), (7, 3), (3000, 40), (1500, 70000)])
def test_access_rank_select(size, top):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, top, size).astype("<u4")
    _, _, m = wavelet.from_shard(wavelet.to_shard([1], [size], ids) + b"\n")
    assert m.unpack().tolist() == ids.tolist()
    for at in range(0, size, 97):
        assert m[at] == ids[at]
    for value in {0, 1, top - 1, top + 5, *ids[:5].tolist()}:
        places = np.flatnonzero(ids == value).tolist()
        assert m.count(value) == len(places)
        assert m.rank(value, size // 2) == sum(p < size // 2 for p in places)
        assert [m.select(value, k) for k in (0, len(places) - 1, len(places))] == [places[0] if places else -1, places[-1] if places else -1, -1]


def test_archive_round_trip(spark):
    rng = random.Random(2)
    docs = [(i * 3, " ".join(words(rng, rng.choice([0, 5, 80])))) for i in range(70)] + [(1000, None), (-5, "")]
    rng.shuffle(docs)
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, start string")
    got = sorted(map(tuple, wavelet.archive_tokens(df, VOCABULARY, shard_tokens=500).collect()))
    expected, at = [], 0
    for doc, text in sorted(docs, key=lambda d: d[0]):
        ids = encoder(VOCABULARY).encode(text) + b"\x02\0\0\0"
        expected.append((doc, at, len(ids) // 4, zlib.crc32(ids)))
        at += len(ids) // 4
    assert got == expected


def test_empty_table(spark):
    assert wavelet.archive_tokens(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).collect() == []
