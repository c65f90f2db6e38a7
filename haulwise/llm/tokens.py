"""Token ids of many texts, encoding every distinct word once.

The tokenizer lower-cases a text, splits it into words and encodes each word on
its own, so the ids of a word can be kept. Texts of Latin letters are split
here in numpy by the tokenizer's own rule: the endings 's 't 're 've 'm 'll 'd,
runs of letters, single digits, and runs of anything else but white space.
A text with any other letter, or with an added token that is to be recognised,
goes through the tokenizer whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

from haulwise.llm.shingles import SLICE_BYTES, span_hashes

# Characters up to U+017E, without the two letters whose lower case is longer than one character.
_OTHER = re.compile("[^\x00-įı-ňŊ-ž]")
_SPACE, _LETTER, _DIGIT, _REST = range(4)
_KIND = np.array([
    _SPACE if c in "\t\n\v\f\r \x85\xa0" else _LETTER if c.isalpha() else _DIGIT if c.isnumeric() else _REST
    for c in map(chr, range(0x17F))], np.uint8)
_VALUE = np.random.default_rng(5).integers(1, 2**63, 0x180, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUE = _VALUE[[ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in map(chr, range(0x17F))]]
# Words whose ids a Python worker remembers; beyond that its memory starts anew.
REMEMBERED = 2_000_000


def _starts(code: np.ndarray) -> np.ndarray:
    """True where a word or a gap between words begins; `code` holds the characters' numbers."""
    kind = _KIND[code]
    begins = np.ones(len(code) + 3, bool)
    begins[1:len(code)] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    quote = np.flatnonzero((code == ord("'")) & begins[:len(code)])
    if len(quote):
        low = np.concatenate((code, np.zeros(3, code.dtype))) | 32
        one, two = low[quote + 1], low[quote + 2]
        letter = np.concatenate((kind, np.zeros(3, np.uint8)))
        short = np.isin(one, [ord(c) for c in "stmd"]) & (letter[quote + 1] == _LETTER)
        long = np.isin(one.astype(int) * 1000 + two, [ord(a) * 1000 + ord(b) for a, b in ("re", "ve", "ll")]) & (
            letter[quote + 1] == _LETTER) & (letter[quote + 2] == _LETTER)
        begins[quote[short | long] + 1] = False
        begins[quote[short] + 2] = True
        begins[quote[long] + 3] = True
    return begins[:len(code)]


class WordBpe:
    """Ids of a `tokenizers` file whose words are lower-cased and encoded apart from each other.

    The name of an added token such as <|endoftext|> in a text is ordinary text,
    or with `added` that token, which is the tokenizer's own default.
    """

    def __init__(self, file: str, added: bool = False):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(file)
        self.whole.encode_special_tokens = not added
        self.added = [t.content for t in self.whole.get_added_tokens_decoder().values()] if added else []
        suffix = self.whole.model.end_of_word_suffix
        self.ends_word = np.zeros(self.whole.get_vocab_size() + 1, bool)
        for token, number in self.whole.get_vocab().items():
            self.ends_word[number] = token.endswith(suffix)
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words, many in one text, and keep their ids."""
        lines = [" ".join(words[at:at + 200]) for at in range(0, len(words), 200)]
        ids = np.array([i for e in self.whole.encode_batch_fast(lines, add_special_tokens=False) for i in e.ids],
                       np.uint32)
        after = np.flatnonzero(self.ends_word[ids]) + 1
        if len(after) != len(words):
            raise ValueError("the tokenizer doesn't encode words apart from each other")
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros(len(self.ids), np.uint32)))
        self.ids[self.used:self.used + len(ids)] = ids
        first = np.concatenate(([0], after[:-1]))
        at = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, at, hashes)
        self.first = np.insert(self.first, at, first + self.used)
        self.count = np.insert(self.count, at, after - first)
        self.used += len(ids)

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts of known letters, one after the other, and the number of ids of each."""
        text = "\n".join(texts)
        code = np.frombuffer(text.encode("utf-16-le"), np.uint16)
        if not len(code):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        edges = np.append(np.flatnonzero(_starts(code)), len(code))
        word = _KIND[code[edges[:-1]]] != _SPACE
        starts, ends = edges[:-1][word], edges[1:][word]
        hashes, place, which = np.unique(span_hashes(_VALUE[code], starts, ends), return_index=True,
                                         return_inverse=True)
        if len(self.words) + len(hashes) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.words, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.words)
        new[inside] = self.words[at[inside]] != hashes[inside]
        if new.any():
            spans = zip(starts[place[new]].tolist(), ends[place[new]].tolist(), strict=True)
            self._learn(hashes[new], [text[a:b] for a, b in spans])
            at = np.searchsorted(self.words, hashes)
        first, count = self.first[at][which], self.count[at][which]
        before = np.cumsum(count) - count
        ids = self.ids[np.repeat(first - before, count) + np.arange(count.sum())]
        bounds = np.cumsum([0, *[len(t) + 1 for t in texts]])
        total = np.append(before, count.sum())
        return ids, np.diff(total[np.searchsorted(starts, bounds)])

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
                ids, counts = self._plain([texts[r] for r in plain])
                for r, part in zip(plain, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
                    out[r] = part
                plain, size = [], 0
        return out


@lru_cache(maxsize=2)
def word_bpe(file: str, added: bool = False) -> WordBpe:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return WordBpe(file, added)
