"""Token ids of whole texts from a ``tokenizers`` vocabulary file, as little-endian unsigned 32-bit integers.

Both supported kinds of byte-pair vocabulary (byte-level with leading blanks,
and lower-cased with word ends) never merge across a blank before a word.  So a
text is cut there, and the ids of its pieces are remembered per worker: frequent
words cost a dictionary lookup.  A new plain word goes straight to the
vocabulary's merge model; anything else goes through the tokenizer as a whole.
Of many texts together, each distinct piece is looked at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Pieces remembered per worker (about 200 bytes each).  When there are so many, they become the
# older half, which is forgotten at the next turn but for the pieces met again.
REMEMBERED_PIECES = 350_000

# Texts are encoded together up to so many characters, and their new words merged so many a call.
TOGETHER_CHARACTERS = 1 << 24
MERGED_WORDS = 100

_TOKEN_ID = attrgetter("id")
# White space as the vocabularies know it.  Byte-level ones take a run of it before a word as one unit but for its
# last character, and a run at the end of a text as one unit.
_SPACE = r"[ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
# So such a run is a part of its own, as is a hard blank at the start of a text.
_LONG_GAP = re.compile(rf"({_SPACE}{_SPACE}+(?={_SPACE}(?!{_SPACE}|\Z))|{_SPACE}{_SPACE}+\Z|\A\xa0)")
# For Arrow: whether a text has such parts, a word of Latin letters, and what stands before the marks after it.
_ARROW_SPACE = r"[\t-\r\x{85}\p{Z}]"
_GAP = rf"{_ARROW_SPACE}{_ARROW_SPACE}(?:{_ARROW_SPACE}|\z)|\A\x{{A0}}"
_PLAIN_WORD = r"\A\n?[A-Za-z\x{AA}\x{B5}\x{BA}\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}]+\z"
_BEFORE_MARK = r"\A\n?\pL+"
_NOTHING = pa.scalar(b"", pa.large_binary())
_IRREGULAR = re.compile(r" (?:\s|\Z)")
_BLANK_RUN = re.compile(r"\s\s|\A\s|\s\Z")
_BEYOND_LATIN = "\u0250"
# Characters that blank-separated lower-case pieces cannot stand for: beyond Latin, separators of data that are
# white space to Python alone, and a capital that becomes two characters.
_UNUSUAL = re.compile("[^\x00-\x1b\x20-\u012f\u0131-\u024f]")
_PUNCTUATION = ".,;:!?|*#%&$-()[]\"/"


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


class TokenEncoder(dict):
    """Encodes texts; as a dictionary it maps a piece that follows a blank to its ids."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # such strings in a text are ordinary text
        self.merge = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        # A vocabulary with word ends ignores blanks and case.
        self.blanks = getattr(self.tokenizer.model, "end_of_word_suffix", None) is None
        self.blank = self.letters[32] if self.blanks else ""
        self.ids = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.older: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}  # runs of punctuation and white space
        self.line_end = self._whole("\n")
        # Whether a token starts with a blank or a line end.
        self.starts = np.zeros(len(self.ids), bool)
        self.starts[[i for t, i in self.tokenizer.get_vocab().items() if t[0] in (self.letters[32], self.letters[10])]] = True

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; none for null."""
        if not self.blanks:
            yield from map(self.encode, texts)
            return
        together, size = [], 0
        for text in texts:
            together.append(text or "")
            size += len(together[-1])
            if size >= TOGETHER_CHARACTERS:
                yield from self._together(together)
                together, size = [], 0
        yield from self._together(together)

    def _together(self, texts: list[str]) -> Iterator[bytes]:
        gaps = pc.match_substring_regex(pa.array(texts, pa.large_string()), _GAP).to_pylist()
        parts = [_LONG_GAP.split(text) if gap else [text] for text, gap in zip(texts, gaps)]
        # Every part gets a line end in front, which is no part of any longer token there and is left out again.
        spaced = pa.array(["\n" + part.replace("\n", " \n") for own in parts for part in own[::2]], pa.large_string())
        pieces = pc.split_pattern(spaced, " ")
        distinct = pieces.flatten().dictionary_encode()
        ids = self._pieces(distinct.dictionary).take(distinct.indices)
        joined = iter(pc.binary_join(pa.ListArray.from_arrays(pieces.offsets, ids), _NOTHING))
        for own in parts:
            yield b"".join([self._mark(part) if i % 2 else next(joined).as_py()[4:] for i, part in enumerate(own)])

    def _pieces(self, pieces: pa.Array) -> pa.Array:
        """Ids of distinct pieces that follow a blank or start with a line end."""
        cores = pc.utf8_rtrim(pieces, _PUNCTUATION)
        plain = pc.match_substring_regex(cores, _PLAIN_WORD)
        words = cores.filter(plain).dictionary_encode()
        marks = pc.replace_substring_regex(pieces.filter(plain), _BEFORE_MARK, "").dictionary_encode()
        mark_ids = pa.array([self._mark(mark) if mark else b"" for mark in marks.dictionary.to_pylist()], pa.large_binary())
        ids = pc.binary_join_element_wise(
            self._merged(words.dictionary.to_pylist()).take(words.indices), mark_ids.take(marks.indices), _NOTHING
        )
        other = [
            self._mark(piece) if piece[:1] == "\n" else self[piece] for piece in pieces.filter(pc.invert(plain)).to_pylist()
        ]
        first = plain.to_numpy(zero_copy_only=False)  # plain words stand first in what follows
        place = np.where(first, np.cumsum(first), len(ids) + np.cumsum(~first)) - 1
        return pa.concat_arrays([ids, pa.array(other, pa.large_binary())]).take(pa.array(place))

    def _merged(self, words: list[str]) -> pa.Array:
        """Ids of plain words, many merged in one call: no token reaches over the start of a word."""
        found = [np.empty(0, "<u4")]
        for at in range(0, len(words), MERGED_WORDS):
            text = (" " + " ".join(words[at : at + MERGED_WORDS])).replace(" \n", "\n")
            text = text.encode().decode("latin-1").translate(self.letters)
            found.append(np.fromiter(map(_TOKEN_ID, self.merge(text)), "<u4"))
        ids = np.concatenate(found)
        ends = np.append(np.flatnonzero(self.starts[ids]), len(ids)) * 4
        if len(ends) != len(words) + 1:
            raise ValueError("the vocabulary has tokens that reach over the start of a word")
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(ids)])

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for null."""
        if not text:
            return b""
        if not self.blanks and not _UNUSUAL.search(text):  # white space and case make no difference
            return b"".join(map(self.__getitem__, text.lower().split()))
        first, *pieces = text.split(" ")
        if _IRREGULAR.search(text):
            joined: list[str] = []
            for piece in pieces:
                if piece and not piece[0].isspace():
                    joined.append(piece)
                elif joined:
                    joined[-1] += " " + piece
                else:
                    first += " " + piece
            pieces = joined
        return self._whole(first) + b"".join(map(self.__getitem__, pieces))

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids, keep = self._new(piece)
            if not keep:
                return ids
        if len(self) >= REMEMBERED_PIECES:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def _new(self, piece: str) -> tuple[bytes, bool]:
        """Ids of a piece not met lately, and whether to remember them."""
        core = piece.rstrip(_PUNCTUATION)
        if core.isalpha() and (core.isascii() or max(core) < _BEYOND_LATIN and (self.blanks or len(core.lower()) == len(core))):
            if len(core) == len(piece):
                return self._word(core, self.blank), True
            known = core in self  # a rare word is remembered once, not with every mark after it
            return self[core] + self._mark(piece[len(core) :]), known
        if "\n" in piece and not _BLANK_RUN.search(piece):
            first, *rest = piece.split("\n")
            return self.line_end.join([self[first], *map(self._start, rest)]), False
        return self._whole(" " + piece), True

    def _word(self, word: str, blank: str = "") -> bytes:
        if not self.blanks:
            word = word.lower()
        if not word.isascii():  # ASCII letters stand for themselves
            word = word.encode().decode("latin-1").translate(self.letters)
        ids = self.ids
        return b"".join([ids[t.id] for t in self.merge(blank + word)])

    def _start(self, piece: str) -> bytes:
        """Ids of a piece at the start of a line."""
        if not self.blanks:
            return self[piece]
        core = piece.rstrip(_PUNCTUATION)
        if not core.isalpha() or max(core) >= _BEYOND_LATIN:
            return self._whole(piece)
        return self._word(core) + (self._mark(piece[len(core) :]) if len(core) < len(piece) else b"")

    def _mark(self, mark: str) -> bytes:
        if mark not in self.marks:
            if len(self.marks) > 10_000:
                self.marks.clear()
            self.marks[mark] = self._whole(mark)
        return self.marks[mark]

    def _whole(self, text: str) -> bytes:
        """Ids of a piece that follows no blank, or of anything unusual."""
        if not self.blanks and text.isascii() and text.isalpha():
            return self[text]
        return b"".join([self.ids[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    return TokenEncoder(path)
