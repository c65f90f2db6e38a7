"""Word and shingle hashes of many texts at once, in numpy over Arrow buffers.

Words are maximal runs of bytes other than space, tab, newline, vertical tab,
form feed and carriage return; A-Z count as a-z. A shingle is `size` words in
a row; a text with fewer words has one shingle, the whole sequence, and a text
without words has none. Hashes are 64 bits and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)
_PLACE = np.random.default_rng(77).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Bytes of text hashed at once; a longer text is hashed alone.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 up to base ** (n - 1), modulo 2 ** 64; kept for the next call."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * SLICE_BYTES:
            _POWERS[base] = known
    return known[:n]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string array into runs of about SLICE_BYTES.

    Yields (first row, end row, bytes of the run, offset of each row and the end). Nulls are empty texts.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = _SPACE,
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its first word (and the end).

    `gap` tells for each of the 256 bytes whether it separates words.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~gap[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    after_gap = np.concatenate(([True], ~inside[:-1])) | edge[:-1]
    before_gap = np.concatenate((~inside[1:], [True])) | edge[1:]
    starts = np.flatnonzero(inside & after_gap)
    ends = np.flatnonzero(inside & before_gap) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of `letters` (one random 64-bit number per letter), equal wherever the span stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    total = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(letters * _powers(_BASE, len(letters)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_UNBASE, len(letters))[starts])


def letter_values(data: np.ndarray) -> np.ndarray:
    """The random number of each byte, the same for A-Z as for a-z."""
    return _BYTE[data]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the index of its first word (and the end)."""
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(letter_values(data), starts, ends), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of each text, and for each text the index of its first shingle (and the end)."""
    counts = np.diff(first)
    if not len(words):
        return words, np.zeros(len(first), np.int64)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    sums = np.zeros(len(words), np.uint64)
    for place in range(size):
        sums += padded[place:place + len(words)] * _PLACE[place]
    text = np.repeat(np.arange(len(counts)), counts)
    room = first[1:][text] - np.arange(len(words))
    keep = room >= size
    short = np.flatnonzero((counts > 0) & (counts < size))
    for row in short:
        own = words[first[row]:first[row + 1]]
        sums[first[row]] = (own * _PLACE[:len(own)]).sum(dtype=np.uint64)
        keep[first[row]] = True
    kept = np.concatenate(([0], np.cumsum(keep)))
    return mix(sums[keep]), kept[first]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for _, _, data, offsets in text_slices(texts):
        hashes, bounds = shingle_hashes(*word_hashes(data, offsets), size)
        for row in range(len(offsets) - 1):
            yield np.unique(hashes[bounds[row]:bounds[row + 1]])
