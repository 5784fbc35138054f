"""CRC-32 checksums of all word n-grams of many texts, each text's bytes being scanned once.

Texts are reduced to lower-case words joined by single blanks.  One scan stores
the running checksum after every byte.  The checksum of any n-gram then follows
from two of those, before its first and after its last byte: the earlier one,
moved on over as many zero bytes as the n-gram is long, cancels out of the later
one.  Moving on is linear over GF(2), so it is a table lookup per byte of state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from hourglass.llm.words import ALPHANUMERIC_WORDS, text_bytes

# Bytes scanned at once, whatever the length of a text.
BLOCK_BYTES = 1 << 20
# Strands of a block that are scanned side by side.
_STRANDS = 4096

_ONES = np.uint32(0xFFFFFFFF)
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_STEP = _byte_table()


def _moved(tables: np.ndarray, state: np.ndarray) -> np.ndarray:
    """States moved on over zero bytes by one operator (a table for each byte of the state)."""
    moved = tables[0].take(state & 255)
    for k in (1, 2, 3):
        moved ^= tables[k].take((state >> np.uint32(8 * k)) & 255)
    return moved


def _operators() -> tuple[np.ndarray, list[np.ndarray]]:
    """Operators for 0 to 63 zero bytes as one array, and for 64, 128, 256... bytes."""
    tables = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(64):
        tables.append(_STEP[tables[-1] & 255] ^ (tables[-1] >> np.uint32(8)))
    doubled = [tables.pop()]
    for _ in range(40):
        doubled.append(_moved(doubled[-1], doubled[-1]))
    return np.stack(tables).ravel(), doubled


_SHORT, _LONG = _operators()


def move_on(state: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Running checksums moved on over ``count`` zero bytes each."""
    base = (count & 63) << 10
    moved = _SHORT.take(base + (state & 255))
    for k in (1, 2, 3):
        moved ^= _SHORT.take(base + ((k << 8) + ((state >> np.uint32(8 * k)) & 255)))
    for k in range(int(count.max(initial=0) >> 6).bit_length()):
        rows = np.flatnonzero(count >> (6 + k) & 1)
        moved[rows] = _moved(_LONG[k], moved[rows])
    return moved


def running_checksums(data: np.ndarray, state: int) -> np.ndarray:
    """The register before the first and after each byte of ``data``, from ``state`` on."""
    width = len(data) // _STRANDS + 1
    strands = len(data) // width + 1
    columns = np.zeros(strands * width, dtype=np.uint8)
    columns[: len(data)] = data
    columns = np.ascontiguousarray(columns.reshape(strands, width).T)

    def scan(register: np.ndarray) -> Iterator[np.ndarray]:
        for column in columns:
            yield register
            register = _STEP.take((register ^ column) & 255) ^ (register >> np.uint32(8))
        yield register

    # Every strand is scanned from an empty register first.  The registers at its end add up, each moved
    # on over the strands that follow: first over one, then over two, four...
    *_, total = scan(np.append(np.uint32(state), np.zeros(strands - 1, np.uint32)))
    reach = 1
    while reach < strands:
        total[reach:] ^= move_on(total[:-reach], np.full(strands - reach, reach * width))
        reach *= 2
    found = np.empty((strands, width), dtype=np.uint32)
    for k, register in zip(range(width), scan(np.append(np.uint32(state), total[:-1]))):
        found[:, k] = register
    return found.ravel()[: len(data) + 1]


def ngram_checksums(texts: pa.Array | pa.ChunkedArray, longest: int = 3) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' n-grams of 1 to ``longest`` words: (number of the text, CRC-32), block by block, repeats included.

    Null texts have none.  Memory is bounded by the block, not by the length of a text.
    """
    data, offsets = text_bytes(texts)
    if len(data) == 0:
        return
    # A separator ends every text.
    stream = np.insert(data, offsets[1:], 0)
    ends = offsets[1:] + np.arange(1, len(offsets))
    within = False  # a word goes on from the block before
    # Words whose n-grams may reach into the next block: register and place before them, and their text.
    registers, places, owners = (np.zeros(longest - 1, t) for t in (np.uint32, np.int64, np.int64))
    owners -= 1
    state, done = 0, 0
    for low in range(0, len(stream), BLOCK_BYTES):
        block = stream[low : low + BLOCK_BYTES]
        inside = ALPHANUMERIC_WORDS[block]
        before = np.append(within, inside[:-1])
        closes = before & ~inside
        kept = np.flatnonzero(inside | closes)
        if len(kept) == 0:
            continue
        letters = np.where(inside, _FOLDED[block], np.uint8(32))[kept]
        running = running_checksums(letters, state)
        starts, stops = np.flatnonzero((inside & ~before)[kept]), np.flatnonzero(closes[kept])
        registers = np.append(registers, running[starts])
        places = np.append(places, done + starts)
        owners = np.append(owners, np.searchsorted(ends, low + kept[starts], side="right"))
        count = len(stops)
        last, own = running[stops], owners[longest - 1 : longest - 1 + count]
        for words in range(longest):
            first = slice(longest - 1 - words, longest - 1 - words + count)
            whole = owners[first] == own
            length = (done + stops - places[first])[whole]
            yield own[whole], ~(last[whole] ^ move_on(registers[first][whole] ^ _ONES, length))
        registers, places, owners = registers[count:], places[count:], owners[count:]
        within, state, done = bool(inside[-1]), int(running[-1]), done + len(letters)
