"""Group spelling variants: words that differ by one letter, led by the most frequent of them.

Comparing every word with every other is out of the question, so each word's
neighbours are generated: all words that one deletion or one replaced letter
makes of it. Nearly all of them exist nowhere. Blocked Bloom filters of the
vocabulary, one for each word length, sort those out within the task; only
what passes them is joined with the vocabulary, which removes the filters'
false positives. Insertions need no candidates: they are the deletions of the
longer word.

The filters' total size is bounded. A vocabulary too large for it lets more false
candidates through to the join and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.llm.line_dedup import LOWER, UPPER
from haulwise.llm.shingles import mix
from haulwise.llm.workspace import Workspace

# Words are runs of these letters; A-Z are lower-cased before.
LETTERS = LOWER + "".join(map(chr, range(0xC0, 0x100)))
_LETTER = np.frombuffer(LETTERS.encode("latin-1"), np.uint8)
_VALUE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_UNBASE = np.uint64(pow(_BASE, -1, 2**64))

# Blocks of 64 bits for each word, and bits set for a word in its block.
BLOCKS_PER_WORD, BITS = 0.4, 4
# Most blocks of all filters together, 32 MB.
MOST_BLOCKS = 4_000_000


def words(docs: DataFrame) -> DataFrame:
    """One row (doc_id, word) per word occurrence: runs of LETTERS, A-Z as a-z. A null text has no words."""
    text = F.translate("text", UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.array([1, *[_BASE] * (n - 1)], np.uint64), dtype=np.uint64)


def _by_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The words of an Arrow array as matrices of their letters, one for each length."""
    found = np.array([w.encode("latin-1") for w in column.to_pylist()])
    sizes = np.char.str_len(found)
    for n in np.unique(sizes):
        own = found[sizes == n].astype(f"S{n}")
        yield int(n), np.frombuffer(own.tobytes(), np.uint8).reshape(-1, n)


def _hashes(letters: np.ndarray) -> np.ndarray:
    return (_VALUE[letters] * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)


def _place(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash in a filter and the bits it sets there."""
    mixed = mix(hashes)
    bits = np.zeros(mixed.shape, np.uint64)
    for k in range(BITS):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * k)) & np.uint64(63))
    return ((mixed >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), bits


def bloom_filters(vocabulary: DataFrame) -> dict[int, np.ndarray]:
    """A filter for each length of the words in `vocabulary`, as 64-bit blocks.

    Every task turns its words into blocks; equal blocks are combined before they are fetched.
    """
    sizes = {r["size"]: r["n"] for r in vocabulary.groupBy(F.length("word").alias("size")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    share = min(BLOCKS_PER_WORD, MOST_BLOCKS / max(1, sum(sizes.values())))
    blocks = {size: int(n * share) + 1 for size, n in sizes.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, letters in _by_length(batch.column(0)):
                block, bits = _place(_hashes(letters), blocks[size])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(block), size, np.int32)),
                                                  pa.array(block.astype(np.int64)), pa.array(bits.view(np.int64))],
                                                 names=["size", "block", "bits"])

    found = vocabulary.select("word").mapInArrow(run, "size int, block long, bits long").groupBy("size", "block").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    filters = {size: np.zeros(n, np.uint64) for size, n in blocks.items()}
    size, block, bits = (found[c].to_numpy() for c in ("size", "block", "bits"))
    for n, bloom in filters.items():
        bloom[block[size == n]] = bits[size == n].view(np.uint64)
    return filters


def _contains(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    block, bits = _place(hashes, len(bloom))
    return bloom[block.astype(np.int64)] & bits == bits


def _edits(letters: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of `letters` and an edited word for each, where the filters may hold the edited word."""
    size = letters.shape[1]
    values, powers = _VALUE[letters], _powers(size)
    whole = values * powers
    total = whole.sum(axis=1, dtype=np.uint64)
    before = np.zeros(len(letters), np.uint64)
    for at in range(size):
        # a letter replaced by a later one of LETTERS; the other word of the pair would find the reverse
        changed = (total - whole[:, at])[:, None] + (_VALUE[_LETTER] * powers[at])[None, :]
        row, letter = np.nonzero(_contains(filters[size], changed) & (_LETTER[None, :] > letters[:, at, None]))
        edited = letters[row]
        edited[:, at] = _LETTER[letter]
        yield row, edited
        if size - 1 in filters:
            shorter = before + (total - before - whole[:, at]) * _UNBASE
            row = np.flatnonzero(_contains(filters[size - 1], shorter))
            # in a run of equal letters every deletion gives the same word; the run's last one counts
            if at + 1 < size:
                row = row[letters[row, at] != letters[row, at + 1]]
            yield row, np.delete(letters[row], at, axis=1)
        before += whole[:, at]


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Every pair of `vocabulary` (word, n) that is one inserted, deleted or replaced letter apart, in both directions.

    Returns word, near and near_n, the count of `near`.
    """
    session = vocabulary.sparkSession
    filters = session.sparkContext.broadcast(bloom_filters(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                own = batch.slice(at, 1000)
                counts = dict(zip(own.column(0).to_pylist(), own.column(1).to_pylist(), strict=True))
                for size, letters in _by_length(own.column(0)):
                    names = [row.tobytes().decode("latin-1") for row in letters]
                    for row, edited in _edits(letters, filters.value):
                        source = [names[r] for r in row.tolist()]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(source, pa.string()), pa.array([counts[w] for w in source], pa.int64()),
                             pa.array([e.tobytes().decode("latin-1") for e in edited], pa.string())],
                            names=["source", "source_n", "word"])

    found = vocabulary.select("word", "n").mapInArrow(run, "source string, source_n long, word string")
    pairs = found.join(vocabulary.select("word", "n"), "word")
    both = F.explode(F.array(
        F.struct("word", F.col("source").alias("near"), F.col("source_n").alias("near_n")),
        F.struct(F.col("source").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def variants(occurrences: DataFrame, letters: int = 5, times: int = 3, lead: int = 2) -> DataFrame:
    """One row per distinct word: word, form, root, n, n_near, form_n.

    `occurrences` has a column `word` of LETTERS, one row for each time a word
    is used. Words of fewer than `letters` letters or used fewer than `times`
    times are left out, null words too. `n` is how often a word is used and
    `n_near` how many words are one letter away. `form` is the most used of
    those (of equals the first in code-point order), if it is used at least
    `lead` times as often, and `root` the end of the chain of forms. No words
    give an empty table; other columns are ignored.
    """
    work = Workspace(occurrences.sparkSession, "spelling")
    counted = occurrences.filter(F.length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = work.store(counted.filter(F.col("n") >= times), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_pairs(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    leads = -F.col("best.less") >= lead * F.col("n")
    led = work.store(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n")), "led")
    return led.join(_roots(led.filter("form is not null").select("word", "form"), work), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame, work: Workspace) -> DataFrame:
    """The end of each word's chain of forms.

    Each step doubles how far a word looks ahead. A form is used at least twice as often as its
    word, so chains have no circles and few steps suffice.
    """
    reached = forms.withColumnRenamed("form", "root")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = work.store(reached.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if step.filter("moved").isEmpty():
            return step.select("word", "root")
        reached = step.drop("moved")
