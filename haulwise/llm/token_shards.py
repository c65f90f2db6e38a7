"""Write token sequences to disk in training order.

Documents are tokenized and cut into sequences of equal length. A keyed Feistel
permutation with cycle-walking gives every sequence a position in one global
random order, without any table of positions. Ranges of positions are written
as shards in which every sequence takes the same number of bytes, so a trainer
reads shards from front to back and resumes at any slot by one multiplication.

The number of sequences is known only after tokenizing, so positions are drawn
from a fixed domain that is larger than any corpus. A sequence's slot is its
rank among the positions: the shards before it, plus its place in the shard.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulwise.llm.shingles import mix
from haulwise.llm.tokens import word_bpe
from haulwise.llm.workspace import Workspace

LENGTH = 2048
END_ID, PAD_ID = 1, 0
DOMAIN = 10**18
SHARD_BYTES = 128 << 20
# A token takes at least about so many bytes of text; only the number of shards depends on it.
TEXT_BYTES_PER_TOKEN = 2.5


def permute(index: np.ndarray, domain: int, key: int, rounds: int = 4) -> np.ndarray:
    """A keyed permutation of 0 .. domain - 1, applied to each number.

    A Feistel network permutes the next even power of two; a result outside the
    domain goes through it again until it falls inside.
    """
    half = np.uint64(max(1, ((domain - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(key % 2**63))
    out = index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> half, out[todo] & mask
        for turn in keys:
            left, right = right, left ^ (mix(right + turn) & mask)
        out[todo] = (left << half) | right
        todo = out >= np.uint64(domain)
    return out.astype(np.int64)


def sequences(docs: DataFrame, tokenizer: str, length: int, key: int) -> DataFrame:
    """Sequences of `length` ids as unsigned 16-bit numbers, each with its position in the global order.

    The column `length` tells how many ids come from documents; the others are padding.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, rest = word_bpe(tokenizer, added=True), np.zeros(0, np.uint16)
        following = TaskContext.get().partitionId() << 36

        def cut(ids: np.ndarray, real: int = length) -> pa.RecordBatch:
            nonlocal following
            rows = ids.reshape(-1, length)
            position = permute(np.arange(following, following + len(rows)), DOMAIN, key)
            following += len(rows)
            return pa.RecordBatch.from_arrays([pa.array(position), pa.array([r.tobytes() for r in rows], pa.binary()),
                                               pa.array(np.full(len(rows), real))], names=["position", "ids", "length"])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                parts = [rest]
                for ids in encoder.encode([t or "" for t in batch.column(0).slice(at, 500).to_pylist()]):
                    parts += [ids.astype("<u2"), np.array([END_ID], "<u2")]
                ids = np.concatenate(parts)
                full = len(ids) // length * length
                rest = ids[full:]
                yield cut(ids[:full])
        if len(rest):
            yield cut(np.concatenate((rest, np.full(length - len(rest), PAD_ID, "<u2"))), len(rest))

    return docs.select("text").mapInArrow(run, "position long, ids binary, length long")


def write_shards(rows: DataFrame, root: str) -> DataFrame:
    """Write each task's rows, sorted by shard and position, and return where each sequence went.

    A file's name is new for every attempt, so a task that runs again never
    touches a file that a reader may have open; only returned files count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(root)
        files.create_dir(base, recursive=True)
        shard, out, name, place = None, None, "", 0
        for batch in batches:
            found: list[tuple] = []
            for number, ids, real in zip(*[batch.column(k).to_pylist() for k in (0, 2, 3)], strict=True):
                if number != shard:
                    if out:
                        out.close()
                    shard, place, name = number, 0, f"shard-{number:06d}-{uuid.uuid4().hex}.bin"
                    out = files.open_output_stream(f"{base}/{name}")
                out.write(ids)
                found.append((shard, name, place, crc32(ids), real))
                place += 1
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*found, strict=True)],
                                                 names=["shard", "file", "place", "ids_crc32", "length"])
        if out:
            out.close()

    return rows.select("shard", "position", "ids", "length").mapInArrow(
        run, "shard long, file string, place long, ids_crc32 long, length long")


def token_shards(docs: DataFrame, tokenizer: str, length: int = LENGTH, key: int = 20240229) -> DataFrame:
    """Write the shards of a corpus; one row per sequence: slot, folder, file, place, ids_crc32, length.

    `docs` has `text`; other columns are ignored. A null text counts as empty and
    gives its end id alone. Repeated rows are written as often as they come. Ids
    are unsigned 16-bit numbers, so the vocabulary must have at most 65,536. The
    last sequence of each reading task is padded with zeros; `length` is its
    number of ids without them.
    """
    work = Workspace(docs.sparkSession, "token-shards")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(8, int(size / TEXT_BYTES_PER_TOKEN * 2 / SHARD_BYTES))
    rows = sequences(docs, tokenizer, length, key)
    rows = rows.withColumn("shard", F.floor(F.col("position") / F.lit(-(-DOMAIN // shards))).cast("long"))
    dealt = rows.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "position")
    placed = work.store(write_shards(dealt, work.path("shards")), "placed")
    counts = placed.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    first = counts.select("shard", F.coalesce(before, F.lit(0)).alias("first_slot"))
    return placed.join(F.broadcast(first), "shard").select(
        (F.col("first_slot") + F.col("place")).alias("slot"), F.lit(work.path("shards")).alias("folder"), "file",
        "place", "ids_crc32", "length")


def read_sequences(index: DataFrame, length: int = LENGTH, first_slot: int = 0) -> DataFrame:
    """Columns slot and ids of all sequences from `first_slot` on, read front to back within each shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, found = [], []
            for row in batch.to_pylist():
                files, base = FileSystem.from_uri(row["folder"])
                with files.open_input_file(f"{base}/{row['file']}") as shard:
                    shard.seek(row["place"] * length * 2)
                    for slot in range(row["slot"], row["last"] + 1):
                        slots.append(slot)
                        found.append(np.frombuffer(shard.read(length * 2), "<u2").astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(found, pa.list_(pa.int32()))],
                                             names=["slot", "ids"])

    # runs of 256 sequences are read by one task each time, in one go
    runs = (index.filter(F.col("slot") >= first_slot).groupBy("folder", "file", F.floor(F.col("place") / 256))
            .agg(F.min("slot").alias("slot"), F.min("place").alias("place"), F.max("slot").alias("last")))
    return runs.select("folder", "file", "slot", "place", "last").mapInArrow(run, "slot long, ids array<int>")
