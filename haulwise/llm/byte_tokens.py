"""Token ids of a byte-level BPE tokenizer, encoding every distinct word once.

The tokenizer splits a text into words before it merges bytes, so the ids of a
word can be kept. A word takes the single space before it with it. Texts of
Latin letters are split here in numpy by the tokenizer's own rule: the endings
's 't 're 've 'm 'll 'd, runs of letters, of digits, of other signs and of white
space. A text with any other letter, or with an added token, goes through the
tokenizer whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

from haulwise.llm.shingles import SLICE_BYTES, span_hashes

_END = 0x17F  # stands between texts that are split together
_OTHER = re.compile("[^\x00-ž]")
_SPACE, _LETTER, _DIGIT, _REST, _EDGE = range(5)
_KIND = np.array([*[
    _SPACE if c in "\t\n\v\f\r \x85\xa0" else _LETTER if c.isalpha() else _DIGIT if c.isnumeric() else _REST
    for c in map(chr, range(_END))], _EDGE], np.uint8)
_VALUE = np.random.default_rng(6).integers(1, 2**63, _END + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Words whose ids a Python worker remembers; beyond that its memory starts anew.
REMEMBERED = 2_000_000


def word_starts(code: np.ndarray) -> np.ndarray:
    """True where a word begins; `code` holds the characters' numbers, with _END after each text."""
    kind = _KIND[code]
    before, after = np.roll(kind, 1), np.roll(kind, -1)
    begins = (kind != before) & (np.roll(code, 1) != ord(" "))
    space = kind == _SPACE
    begins[space] = ((before != _SPACE) | ((after != _SPACE) & (after != _EDGE)))[space]
    begins |= kind == _EDGE
    begins[0] = True
    quote = np.flatnonzero((code == ord("'")) & begins)
    one, two = code[quote + 1], code[np.minimum(quote + 2, len(code) - 1)]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    begins[quote[short | long] + 1] = False
    begins[quote[short] + 2] = True
    begins[quote[long] + 3] = True
    return begins


class ByteBpe:
    """Ids of a byte-level `tokenizers` file; an added token named in a text gives its own id."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(file)
        self.added = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self.whole.encode_batch_fast(words, add_special_tokens=False)]
        count = np.array([len(ids) for ids in found], np.int64)
        at = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, at, hashes)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.ids = np.concatenate((self.ids, np.array([i for ids in found for i in ids], np.uint32)))

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.words, hashes)
        known = at < len(self.words)
        known[known] = self.words[at[known]] == hashes[known]
        return known

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts of known letters, which are split together."""
        text = chr(_END).join([*texts, ""])
        code = np.frombuffer(text.encode("utf-16-le"), np.uint16)
        edges = np.append(np.flatnonzero(word_starts(code)), len(code))
        inside = code[edges[:-1]] != _END
        starts, ends = edges[:-1][inside], edges[1:][inside]
        hashes, place, which = np.unique(span_hashes(_VALUE[code], starts, ends), return_index=True, return_inverse=True)
        if len(self.words) + len(hashes) > REMEMBERED:
            self._forget()
        new = np.flatnonzero(~self._known(hashes))
        if len(new):
            spans = zip(starts[place[new]].tolist(), ends[place[new]].tolist(), strict=True)
            self._learn(hashes[new], [text[a:b] for a, b in spans])
        at = np.searchsorted(self.words, hashes)
        first, count = self.first[at][which], self.count[at][which]
        before = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.repeat(first - before[:-1], count) + np.arange(before[-1])]
        return np.split(ids, before[np.searchsorted(starts, np.flatnonzero(code == _END)[:-1])])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text without special tokens, as unsigned 32-bit numbers."""
        out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
        plain: list[int] = []
        size = 0
        for row, text in enumerate(texts):
            if (not text.isascii() and _OTHER.search(text)) or any(token in text for token in self.added):
                out[row] = np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
            else:
                plain.append(row)
                size += len(text)
            if plain and (size > SLICE_BYTES or row == len(texts) - 1):
                for r, ids in zip(plain, self._plain([texts[r] for r in plain]), strict=True):
                    out[r] = ids
                plain, size = [], 0
        return out


@lru_cache(maxsize=1)
def byte_bpe(file: str) -> ByteBpe:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return ByteBpe(file)
