"""Packed sequences read back to the documents they came from."""

import os
import random

import numpy as np

from hourglass.llm.packing import pack
from hourglass.llm.token_ids import encoder
from tests.llm.samples import words

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_every_token_lies_in_one_piece(spark):
    rng = random.Random(3)
    docs = [(i, " ".join(words(rng, rng.choice([0, 3, 50, 300, 2000])))) for i in range(120)] + [(500, None), (501, "")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, length int").repartition(4)
    sequences = pack(df, VOCABULARY, 256).collect()
    assert len({s["sequence_id"] for s in sequences}) == len(sequences)
    found = {}
    for s in sequences:
        ids, at = np.frombuffer(s["tokens"], "<u4"), 0
        assert len(ids) == 256 and not ids[s["n_tokens"] :].any()
        for p in s["pieces"]:
            assert p["offset"] == at
            at += p["length"]
            found.setdefault(p["doc_id"], []).append((p["start"], ids[p["offset"] : at].tolist(), p["doc_tokens"]))
        assert at == s["n_tokens"]
    for doc, text in docs:
        expected = np.frombuffer(encoder(VOCABULARY).encode(text), "<u4").tolist() + [0]
        pieces = sorted(found[doc])
        assert [t for _, ids, _ in pieces for t in ids] == expected
        assert [p[0] for p in pieces] == np.cumsum([0] + [len(p[1]) for p in pieces])[:-1].tolist()
        assert {p[2] for p in pieces} == {len(expected)}
    padding = sum(256 - s["n_tokens"] for s in sequences)
    assert padding < 4 * 256


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).collect() == []
