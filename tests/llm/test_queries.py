"""The corpus jobs over whole tables, recomputed plainly from the same rows."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hourglass.llm import queries
from tests.support import data_dir

TABLES = "odd"  # nulls, repeated rows and repeated keys among the usual ones


def rows(name, *columns):
    table = pq.read_table(os.path.join(data_dir(TABLES), f"{name}.parquet"), columns=list(columns))
    return list(zip(*(table[c].to_pylist() for c in columns)))


def encoded(name, end):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    plain.encode_special_tokens = True
    return [(doc, np.array([*plain.encode(text or "", add_special_tokens=False).ids, end], "<u4")) for doc, text in rows("documents", "doc_id", "text")]


def test_contaminated_documents(spark):
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    windows, expected = defaultdict(set), []
    for item, text in rows("benchmark", "item_id", "text"):
        found = cut(text)
        for i in range(max(len(found) - 9, 1) if found else 0):
            windows[tuple(found[i : i + 10])].add(item)
    sizes = {len(w) for w in windows}
    for doc, text in rows("documents", "doc_id", "text"):
        found, hit, items = cut(text), set(), set()
        for size in sizes:
            for i in range(len(found) - size + 1):
                if tuple(found[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    items |= windows[tuple(found[i : i + size])]
        digest = hashlib.sha256(",".join(sorted(str(i) for i in items if i is not None)).encode()).hexdigest()
        expected.append((doc, len(found), len(hit), digest, bool(hit)))
    got = [(r.doc_id, r.n_words, r.n_hit, r.items_sha256, r.contaminated) for r in queries.contaminated_documents(spark, data_dir(TABLES)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_packed_pieces(spark):
    ids = defaultdict(list)
    for doc, tokens in encoded("byte_bpe_50k.json", 0):
        ids[doc].append(tokens)
    places, lengths = defaultdict(list), Counter()
    for r in queries.packed_pieces(spark, data_dir(TABLES)).collect():
        assert any(len(t) == r.doc_tokens and zlib.crc32(t[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for t in ids[r.doc_id])
        places[r.sequence_id].append((r.offset, r.length))
        lengths[r.doc_id] += r.length
    assert lengths == {doc: sum(map(len, copies)) for doc, copies in ids.items()}
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024


def test_token_archive(spark):
    got = queries.token_archive(spark, data_dir(TABLES)).orderBy("start").collect()
    expected = Counter((doc, len(t), zlib.crc32(t.tobytes())) for doc, t in encoded("word_bpe_49k.json", 2))
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == expected
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in got)
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got]])[:-1].tolist()


def test_archived_captures(spark):
    pages = dict(sorted(rows("pages", "page_id", "html"), key=repr))  # ids are unique
    keeper = {}
    for page, html in pages.items():
        keeper[html or ""] = max(page, keeper.get(html or "", page))
    expected = []
    for page, html in pages.items():
        payload, last = (html or "").encode(), keeper[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page, len(payload), digest, "response" if last == page else "revisit", None if last == page else last))
    assert sorted(map(tuple, queries.archived_captures(spark, data_dir(TABLES)).collect())) == sorted(expected)


def test_nearest_vectors(spark):
    vectors = {i: v for i, v in rows("embeddings", *pq.read_schema(os.path.join(data_dir(TABLES), "embeddings.parquet")).names[:2])
               if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    whole = {i: np.floor(256 * np.array(v, np.float64)).astype(np.int64) for i, v in vectors.items()}
    expected = []
    for query in (i for i in whole if i % 50 == 0):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    got = queries.nearest_vectors(spark, data_dir(TABLES)).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


@pytest.mark.parametrize("job", [queries.near_duplicate_documents, queries.document_quality, queries.documents_without_repeats,
                                 queries.mixed_sources, queries.document_manifest, queries.resampled_documents])
def test_one_row_per_document(spark, job):
    assert sorted(r.doc_id for r in job(spark, data_dir(TABLES)).select("doc_id").collect()) == sorted(d for d, in rows("documents", "doc_id"))
