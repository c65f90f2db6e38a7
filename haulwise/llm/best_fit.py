"""Pack documents into as few sequences of one size as possible, by best fit from the longest down.

Each document goes to the sequence with the smallest gap that still holds it,
and to a new one if there is none. Documents of one length are all the same to
the packing, and so are gaps of one size. So both are sorted by length, and a
sweep from the longest down matches whole runs of equal documents with runs of
equal gaps: within a run, the document of rank k takes the gap of rank k. The
gaps that remain are sorted in again before the next run. There are at most as
many runs as a sequence has tokens, whatever the size of the corpus, so the
sweeps take no time; ranking the documents and looking up their places is spread
over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulwise.llm.byte_tokens import byte_bpe
from haulwise.llm.workspace import Workspace

SIZE = 1024
END_ID = 2
PIECES = "doc_id long, piece int, start long, length long, ids binary"


class Run(NamedTuple):
    """Documents of one length, from a rank on, that go to sequences in a row, `each` to a sequence."""

    length: int
    rank: int
    sequence: int
    each: int
    offset: int


def sweep(documents: dict[int, int], size: int) -> list[Run]:
    """Best fit for `documents`, the number of documents of each length, sorted by length and rank."""
    runs: list[Run] = []
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # of each size: first sequence, how many
    sizes = following = 0  # bit n of `sizes` is set when there is a gap of size n

    def leave(gap: int, first: int, number: int) -> None:
        nonlocal sizes
        if gap and number:
            gaps[gap].append((first, number))
            sizes |= 1 << gap

    for length in sorted(documents, reverse=True):
        rank, left = 0, documents[length]
        while left:
            fitting = sizes >> length
            if fitting:
                gap = length + (fitting & -fitting).bit_length() - 1
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    sizes ^= 1 << gap
            else:
                gap, first, number = size, following, -(-left // (size // length))
                following += number
            each = gap // length
            full = min(number, left // each)
            for sequences, taken in ((full, each), (1 if full < number else 0, left - full * each)):
                if sequences and taken:
                    runs.append(Run(length, rank, first, taken, size - gap))
                    leave(gap - taken * length, first, sequences)
                    first, number = first + sequences, number - sequences
                    rank, left = rank + sequences * taken, left - sequences * taken
            leave(gap, first, number)
    return sorted(runs)


def best_fit(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """`pieces` with the columns sequence_id and offset, where `length` is a piece's length from 1 to `size`.

    Rows that are the same are packed one by one. `pieces` may have any other
    columns but `sequence_id`, `offset` and those that start with `_`.
    """
    work = Workspace(pieces.sparkSession, "best-fit")
    names = pieces.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give each piece its number among those of its length in this task."""
        seen = np.zeros(size + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column("length").to_numpy()
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=size + 1)
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(length), task)), pa.array(nth + seen[length])],
                names=[*names, "_task", "_nth"])
            seen += counts

    def schema(columns: DataFrame, more: str) -> str:
        return ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema], more])

    numbered = work.store(pieces.mapInArrow(number, schema(pieces, "_task long, _nth long")), "pieces")
    counts = numbered.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    counts = work.store(counts.withColumn("_before", F.coalesce(before, F.lit(0))), "counts")
    documents = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = np.array(sweep(documents, size), np.int64).reshape(-1, len(Run._fields))
    table = pieces.sparkSession.sparkContext.broadcast(runs)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, each, offsets = table.value.T
        starts = lengths << 48 | ranks
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            at = np.searchsorted(starts, length << 48 | rank, "right") - 1
            sequence, nth = np.divmod(rank - ranks[at], each[at])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], pa.array(sequences[at] + sequence),
                 pa.array(offsets[at] + nth * length)], names=[*names, "sequence_id", "offset"])

    ranked = numbered.join(counts.drop("_n"), ["length", "_task"]).select(
        *[f"`{n}`" for n in names], (F.col("_before") + F.col("_nth")).alias("_rank"))
    return ranked.mapInArrow(place, schema(pieces, "sequence_id long, offset long"))


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SIZE) -> DataFrame:
    """Every document's token ids and one end id, cut into pieces of `size` from the end if it is longer.

    Returns doc_id, piece, start, length and ids, as little-endian unsigned
    32-bit numbers. A null text counts as empty; repeated rows and rows without a
    doc_id are kept as they are; other columns are ignored. `tokenizer` is the
    path of a byte-level tokenizer that all executors can read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                out = []
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts), strict=True):
                    ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                    cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                    out += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(zip(*out, strict=True), types, strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def packed_documents(docs: DataFrame, tokenizer: str, size: int = SIZE) -> DataFrame:
    """The pieces of all documents with their ids and their places in sequences of at most `size` tokens."""
    return best_fit(token_pieces(docs, tokenizer, size), size)


def packed_places(docs: DataFrame, tokenizer: str, size: int = SIZE) -> DataFrame:
    """As `packed_documents`, with a checksum in place of the ids, which then are not stored."""
    pieces = token_pieces(docs, tokenizer, size)
    return best_fit(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), size)
