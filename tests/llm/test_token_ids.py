"""Cached encoding against the tokenizer itself."""

import os
from functools import lru_cache
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourglass.llm.token_ids import TokenEncoder, encoder
from tests.support import data_dir

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@lru_cache
def plain(path):
    t = Tokenizer.from_file(path)
    t.encode_special_tokens = True
    return lambda text: t.encode(text, add_special_tokens=False).ids


def check(name, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    expected, own = plain(path), encoder(path)
    for text, together in zip(texts, own.encode_all(texts), strict=True):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == expected(text), repr(text[:200])
        assert np.frombuffer(together, "<u4").tolist() == expected(text), repr(text[:200])


@pytest.mark.parametrize("name", FILES)
def test_corpus_texts(name):
    import pyarrow.parquet as pq

    texts = pq.read_table(os.path.join(data_dir("sf0.001"), "documents.parquet"))["text"].to_pylist()
    check(name, [t for t in texts if t])


@pytest.mark.parametrize("name", FILES)
def test_odd_texts(name):
    check(name, [
        "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a\n\nb", "a \n b", "a\tb", "it's we'll 'S", "x.\nY", "<|endoftext|> end", "ÉLAN İstanbul ΣΑΣ ςσ",
        "é äb", "日本 語", "😀 ok😀", "1234 5a6", "a b  c", "\x00 a\x01", "A,b;c. d!?", "ß ẞ ſ ŉ ǰ", "--- | ***", "\r\n a\r b",
        "\xa0", "\xa0 \xa0 a", "a:\n\n    b\n\t\tc  \n", "a \x1c\x1d\x1e.", "(a), \"b\".\nC;", "   ",
    ])


@pytest.mark.parametrize("name", FILES)
def test_any_text(name):
    @settings(max_examples=150, deadline=None)
    @given(st.text(st.sampled_from(" \n\t.,'sStTéÉİß1á |"), max_size=25))
    def run(text):
        check(name, [text])

    run()


def test_new_words_are_merged_together():
    """Made-up words that no other text holds take one call of the merge model for many, not one each."""
    own = TokenEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    merge, calls = own.merge, []
    own.merge = lambda text: calls.append(text) or merge(text)
    words = ["".join(w) for w in product("bdfg", "aeio", "klmn", "aeio", "rst")]
    texts = [" ".join(words[i:] + words[:i]) + "." for i in range(0, len(words), 64)] + [None]
    assert [len(ids) > 0 for ids in own.encode_all(texts)] == [True] * (len(texts) - 1) + [False]
    assert len(calls) <= len(words) / 50
