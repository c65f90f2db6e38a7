"""Pack documents into training sequences of several context sizes.

Context sizes are powers of two. A document longer than the largest size fills
whole windows of its own; what is left of it, and every other document, is
routed to the smallest size that holds it. Windows are packed from the largest
size down: each takes the longest document of its size, fills the gap with the
longest pieces that fit, which come from the shorter sizes, and closes the last
gap by cutting one piece. So only the last window of a task has padding.

Windows of a size are grouped into training steps of equal token counts; what
remains of the sizes is combined, longest first, into mixed steps of the same
count.

Tokenizing and packing happen in one pass inside the task that reads the
documents. Nothing is shuffled, and a lost task gives the same rows again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.llm.tokens import word_bpe

SIZES = (256, 512, 1024, 2048)
END_ID = 1
# Tokens gathered before they are packed, which bounds a task's memory.
POOL_TOKENS = 4_000_000
STEP_TOKENS = 64 * 2048
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "context_size int, step_id long")


class Packer:
    """Packs pieces (document, start, length) into windows; windows are lists of (piece, offset)."""

    def __init__(self, sizes: tuple[int, ...]):
        self.sizes = sizes
        self.by_length: list[list[tuple[int, int, int]]] = [[] for _ in range(sizes[-1] + 1)]
        self.names: dict[int, int | None] = {}  # doc_id of each document; copies share one
        self.lengths = 0  # bit n is set when there is a piece of length n
        self.total = 0

    def add(self, doc: int, start: int, length: int) -> None:
        self.by_length[length].append((doc, start, length))
        self.lengths |= 1 << length
        self.total += length

    def _take(self, at_most: int) -> tuple[int, int, int] | None:
        """The longest piece of at most so many tokens."""
        length = (self.lengths & ((2 << at_most) - 1)).bit_length() - 1
        if length <= 0:
            return None
        pieces = self.by_length[length]
        piece = pieces.pop()
        if not pieces:
            self.lengths ^= 1 << length
        self.total -= length
        return piece

    def window(self, size: int) -> list[tuple[int, int, int]]:
        """The next window of `size` tokens, full unless the pieces run out; it never holds a document and its copy."""
        taken, room = [], size
        inside: dict[int | None, int] = {}
        aside = []
        while room:
            piece = self._take(room)
            if piece is None:
                piece = self._take(self.sizes[-1])  # longer than the gap: its first tokens close it
                if piece is None:
                    break
            doc, start, length = piece
            name = self.names.get(doc)
            if name is not None and inside.setdefault(name, doc) != doc:
                aside.append(piece)
                continue
            if length > room:
                self.add(doc, start + room, length - room)
                piece = (doc, start, room)
            taken.append(piece)
            room -= piece[2]
        for piece in aside:
            self.add(*piece)
        return taken

    def windows(self, last: bool) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Full windows from the largest size down; with `last`, also one window of the rest."""
        for size, shorter in zip(self.sizes[::-1], [*self.sizes[-2::-1], 0], strict=True):
            while self.lengths >> (shorter + 1) and self.total >= size:
                yield size, self.window(size)
        while self.total >= self.sizes[0]:
            yield self.sizes[0], self.window(self.sizes[0])
        while last and self.total:
            yield self.sizes[-1], self.window(self.sizes[-1])


class Steps:
    """Gathers windows into training steps of `tokens` tokens each."""

    def __init__(self, tokens: int):
        self.tokens = tokens
        self.waiting: dict[int, list] = {}

    def add(self, size: int, window: list) -> list | None:
        """The windows of a step of one size, once there are enough."""
        group = self.waiting.setdefault(size, [])
        group.append(window)
        return self.waiting.pop(size) if len(group) * size >= self.tokens else None

    def rest(self) -> Iterator[list]:
        """Mixed steps of the remaining windows, longest first; as sizes are powers of two, only the last is short."""
        step, used = [], 0
        for size in sorted(self.waiting, reverse=True):
            for window in self.waiting[size]:
                if used + size > self.tokens:
                    yield step
                    step, used = [], 0
                step.append(window)
                used += size
        if step:
            yield step


def pack(docs: DataFrame, tokenizer: str, sizes: tuple[int, ...] = SIZES) -> DataFrame:
    """One row per piece of a document in a sequence.

    `docs` has `doc_id` and `text`; other columns are ignored. A document is its
    token ids and one end id; a null text counts as empty. The name of an added
    token in a text gives that token, as the tokenizer does by default. `ids` holds the
    piece's ids as little-endian unsigned 32-bit numbers, `start` its place in
    the document, `offset` its place in the sequence. Repeated rows and rows
    without a doc_id are packed like all others, but rows with one doc_id never
    share a sequence. `tokenizer` is a path that all
    executors can read.
    """
    sizes = tuple(sorted(sizes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, steps = word_bpe(tokenizer, added=True), Packer(sizes), Steps(STEP_TOKENS)
        task = TaskContext.get().partitionId() << 40
        held: dict[int, tuple[int | None, np.ndarray]] = {}
        known = sequence = step = 0

        def rows(last: bool) -> pa.RecordBatch:
            nonlocal sequence, step
            groups = []
            for size, pieces in packer.windows(last):
                window, offset = [], 0
                for doc, start, length in pieces:
                    doc_id, ids = held[doc]
                    window.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids),
                                   task + sequence, offset, size))
                    offset += length
                sequence += 1
                if group := steps.add(size, window):
                    groups.append(group)
            left = {piece[0] for pieces in packer.by_length for piece in pieces}
            for doc in held.keys() - left:
                del held[doc], packer.names[doc]
            if last:
                groups += steps.rest()
            out = [(*row, task + step + k) for k, group in enumerate(groups) for window in group for row in window]
            step += len(groups)
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            columns = zip(*out, strict=True) if out else [[]] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, types, strict=True)],
                                              names=[c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts), strict=True):
                    held[known] = (doc_id, np.append(ids, np.uint32(END_ID)).astype("<u4"))
                    packer.names[known] = doc_id
                    for start in range(0, len(ids) + 1, sizes[-1]):
                        packer.add(known, start, min(sizes[-1], len(ids) + 1 - start))
                    known += 1
                if packer.total > POOL_TOKENS:
                    yield rows(False)
        yield rows(True)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def packed_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces of `pack` with a checksum in place of their ids."""
    pieces = pack(docs, tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "context_size", "step_id")
