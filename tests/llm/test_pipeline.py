"""Every stage of the corpus pipeline on made-up documents with odd rows among them."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents by what should become of them, and the folder with the other tables."""
    rng, folder = random.Random(12), str(tmp_path_factory.mktemp("tables"))
    text = lambda n: " ".join(words(rng, n, 100_000))
    passage, item, base = "\n".join(text(20) for _ in range(4)), text(30), text(80).split()
    docs = {"good": [text(rng.randrange(40, 90)) for _ in range(120)], "junk": ["!! ".join(words(rng, 40, 9)).upper() for _ in range(60)]}
    docs["repeats"] = [f"{text(30)}\n{passage}\n{text(30)}" for _ in range(3)]
    docs["near"] = [" ".join(base[:k] + ["other"] + base[k:]) for k in (10, 40, 70)]
    docs["leaked"] = [f"{text(20)} {item} {text(20)}"]
    rows, kinds = [], {}
    for kind, texts in docs.items():
        for t in texts:
            kinds[len(rows)] = kind
            rows.append((len(rows), t, "en", "s", len(t)))
    rows += [(900, text(3000), "en", None, None), (900,) + rows[0][1:], (None, text(50), None, "s", 5)]
    rows.append(rows[5])
    spark.createDataFrame([(i, int(kind != "junk")) for i, kind in kinds.items()], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("i", item), ("none", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return rows, kinds, folder


def stage(spark, name, rows, folder):
    found = dict(corpus_pipeline.STAGES)[name](spark, spark.createDataFrame(rows, SCHEMA), folder)
    return found, None if name == "packing" else sorted(map(tuple, found.collect()), key=repr)


def test_quality_rejects_junk_alone(spark, corpus):
    rows, kinds, folder = corpus
    _, kept = stage(spark, "quality", rows, folder)
    assert kept == sorted((r for r in rows if kinds.get(r[0]) != "junk"), key=repr)


def test_passages_and_copies_and_leaks_go(spark, corpus):
    rows, kinds, folder = corpus
    unique = [r for r in rows if r[0] != 900]
    _, cut = stage(spark, "line_dedup", list(dict.fromkeys(unique)), folder)
    lines = {r[0]: r[1].count("\n") for r in cut if kinds.get(r[0]) == "repeats"}
    assert sorted(lines.values()) == [1, 1, 5] and lines[min(lines)] == 5
    assert all(r[4] == len(r[1]) for r in cut if r[0] is not None)
    near = [i for i, kind in kinds.items() if kind == "near"]
    _, single = stage(spark, "near_duplicates", unique, folder)
    assert single == sorted((r for r in set(unique) if r[0] not in near[1:]), key=repr)
    _, clean = stage(spark, "decontamination", unique, folder)
    assert clean == sorted((r for r in unique if kinds.get(r[0]) != "leaked"), key=repr)


def test_packing_holds_every_token(spark, corpus):
    rows, _, folder = corpus
    sequences, _ = stage(spark, "packing", [*rows, (901, None, None, None, None)], folder)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = sequences.collect()
    ids = sum(p["length"] for s in packed for p in s["pieces"])
    assert ids == sum(len(plain.encode(r[1], add_special_tokens=False).ids) + 1 for r in rows) + 1
    assert all(len(np.frombuffer(s["tokens"], "<u4")) == 1024 for s in packed)


def test_whole_run(spark, corpus, tmp_path):
    rows, kinds, folder = corpus
    documents = f"{folder}/documents.parquet"
    spark.createDataFrame(rows, SCHEMA).write.parquet(documents)
    packed = {p["doc_id"] for s in corpus_pipeline.run(spark, folder).collect() for p in s["pieces"]}
    near = [i for i, kind in kinds.items() if kind == "near"]
    # One of the two rows with id 900 copies document 0, so both go.
    assert packed == {i for i, kind in kinds.items() if kind in ("good", "repeats")} | {near[0], None}


def test_no_documents(spark, corpus):
    for name, _ in corpus_pipeline.STAGES:
        found, _ = stage(spark, name, [], corpus[2])
        assert found.count() == 0
