"""Words of many texts as 64-bit hashes, computed with numpy on the UTF-8 bytes of an Arrow column.

A word is a longest run of word bytes; which bytes count is a 256-entry table.
Letters A-Z are folded to lower case.  Equal words have equal hashes wherever
they stand, so a text becomes an array of integers without a Python object per
word.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once.  A longer text is one block too, but hashed in parts that end between words.
BLOCK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


def word_table(separators: bytes) -> np.ndarray:
    """The table in which every byte but ``separators`` belongs to words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


# Everything but blank, tab, line feed, vertical tab, form feed and carriage return.
SPACED_WORDS = word_table(b" \t\n\x0b\x0c\r")
# ASCII letters and digits and every character beyond ASCII.
ALPHANUMERIC_WORDS = word_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            factors = np.full(n, _BASE, dtype=np.uint64)
            factors[0] = 1
            cls.up = np.multiply.accumulate(factors)
            factors[1:] = _BASE_INVERSE
            cls.down = np.multiply.accumulate(factors)
        return cls.up, cls.down


@dataclass
class WordBlock:
    """Words of texts ``first`` to ``first + len(bounds) - 2`` of a batch."""

    first: int
    hashes: np.ndarray  # one per word
    bounds: np.ndarray  # text i has the words bounds[i]:bounds[i + 1]
    data: np.ndarray  # the block's bytes
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()

    @property
    def owners(self) -> np.ndarray:
        """The text (from 0 within the block) of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def word_blocks(texts: pa.Array | pa.ChunkedArray, table: np.ndarray) -> Iterator[WordBlock]:
    """Hash the words of a string column, in blocks of whole texts."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        yield _hashed(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], table)
        first = last


def _hashed(first: int, data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> WordBlock:
    if len(data) <= BLOCK_BYTES:
        return _hashed_at_once(first, data, offsets, table)
    parts, at = [], 0
    while at < len(data):
        end = _word_end(data, at + BLOCK_BYTES, table)
        part = _hashed_at_once(first, data[at:end], np.array([0, end - at]), table)
        parts.append((part.hashes, part.starts + at, part.ends + at))
        at = end
    hashes, starts, ends = map(np.concatenate, zip(*parts))
    return WordBlock(first, hashes, np.searchsorted(starts, offsets), data, starts, ends)


def _word_end(data: np.ndarray, at: int, table: np.ndarray) -> int:
    """The first place from ``at`` on that no word spans."""
    while at < len(data):
        gaps = np.flatnonzero(~table[data[at : at + 4096]])
        if len(gaps):
            return at + int(gaps[0])
        at += 4096
    return len(data)


def _hashed_at_once(first: int, data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> WordBlock:
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = table[data]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    begins[edges] = inside[1:-1][edges]
    finishes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    up, down = _Powers.of(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return WordBlock(first, hashes, np.searchsorted(starts, offsets), data, starts, ends)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, whatever text they stand in."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    return joined([hashes[k : k + count] for k in range(length)])


def joined(words: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of a table whose columns are word hashes."""
    total = np.full(len(words[0]), len(words), dtype=np.uint64)
    for column in words:
        total = total * np.uint64(_BASE) + column
    return mix(total)


def shingles(block: WordBlock, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and owning texts of all shingles, repeats included.

    A text with fewer words than ``length``, but at least one, has its whole
    word sequence as its only shingle.
    """
    sizes = np.diff(block.bounds)
    owners = block.owners
    all_runs = runs(block.hashes, length)
    whole = np.arange(len(all_runs)) + length <= block.bounds[1:][owners[: len(all_runs)]]
    found, of = [all_runs[whole]], [owners[: len(all_runs)][whole]]
    for size in range(1, length):
        short = np.flatnonzero(sizes == size)
        if len(short):
            found.append(runs(block.hashes, size)[block.bounds[:-1][short]])
            of.append(short)
    return np.concatenate(found), np.concatenate(of)
