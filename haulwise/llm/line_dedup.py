"""Drop lines that many documents repeat, from levelled runs of line hashes.

A run is a table of line hashes in sorted order, with the number of documents
that hold each line and the largest of their ids. Every batch of documents adds
one small run; when a level has gathered enough runs they are merged into one
run of the next level. So a line is rewritten once per level, however many
batches follow, and a new batch meets few runs.

All work is done by DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.llm.workspace import Workspace
from haulwise.operators.skew import join_spread

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = "\t\n\v\f\r "
HASH = ["hash_a", "hash_b"]
# Runs of one level that are merged into a run of the next.
FAN_OUT = 4


class LineRuns:
    """Levelled sorted runs of line hashes in a workspace."""

    def __init__(self, work: Workspace, fan_out: int = FAN_OUT):
        self.work, self.fan_out = work, fan_out
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*HASH).agg(
            F.sum("documents").alias("documents"), F.max("last_id").alias("last_id"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines (hash_a, hash_b, row, doc_id) as a run, then merge full levels."""
        once = lines.select(*HASH, "row", "doc_id").distinct()
        run = once.groupBy(*HASH).agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last_id"))
        level = 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(self.work.store(run.sortWithinPartitions(*HASH), f"run-level{level}"))
            if len(self.levels[level]) < self.fan_out:
                return
            run, self.levels[level] = self._merged(self.levels[level]), []
            level += 1

    def lines(self) -> DataFrame:
        """Every line hash seen so far, with its number of documents and largest doc_id."""
        runs = [run for level in self.levels for run in level]
        return runs[0] if len(runs) == 1 else self._merged(runs)


def _row() -> Column:
    """Tells rows apart by id and text, so that rows that repeat only an id keep their own lines."""
    return F.xxhash64("doc_id", "text")


def long_lines(docs: DataFrame, least: int) -> DataFrame:
    """Hash and place of every line whose stripped text has at least `least` characters."""
    lines = docs.select("doc_id", _row().alias("row"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    key = F.btrim("line", F.lit(BLANKS))
    lines = lines.withColumn("line", key).filter(F.length("line") >= least)
    folded = lines.withColumn("line", F.translate("line", UPPER, LOWER))
    return folded.select("doc_id", "row", "place", F.xxhash64("line").alias("hash_a"),
                         F.xxhash64(F.lit(1), "line").alias("hash_b"))


def without_lines(text: Column, drop: Column) -> Column:
    """`text` without the lines at the sorted places in `drop`, by copying the stretches between them."""
    lines = F.split(text, "\n")
    bounds = F.struct(lines.alias("lines"), F.concat(F.array(F.lit(-1)), drop, F.array(F.size(lines))).alias("cuts"))

    def stretches(x: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(1), F.size(x.cuts) - 1), lambda k: F.slice(
            x.lines, F.element_at(x.cuts, k) + 2, F.element_at(x.cuts, k + 1) - F.element_at(x.cuts, k) - 1)))

    # the one-element array binds the split lines to a name, so that they are split once
    return F.array_join(F.element_at(F.transform(F.array(bounds), stretches), 1), "\n")


def drop_repeated_lines(docs: DataFrame, documents: int = 5, least: int = 40, batches: int = 4) -> DataFrame:
    """One row per input row: doc_id, n_lines, n_dropped, kept_text.

    A line of at least `least` characters, compared without outer white space
    and with A-Z as a-z, that stands in at least `documents` documents stays only
    in the one with the largest doc_id. A null text is one empty line. Rows that
    repeat doc_id and text count as one document, those that repeat only the id
    as several. Rows without a doc_id lose such lines unless no row has one.
    """
    work = Workspace(docs.sparkSession, "line-dedup")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = work.store(long_lines(docs, least), "lines")
    runs = LineRuns(work)
    for batch in range(batches):
        runs.add(lines.filter(F.pmod("row", F.lit(batches)) == batch))
    repeated = work.store(runs.lines().filter(F.col("documents") >= documents), "repeated")
    drop = (join_spread(lines, repeated, HASH, "documents", "row")
            .filter(~F.col("doc_id").eqNullSafe(F.col("last_id")))
            .groupBy(F.col("row").alias("cut_row"), F.col("doc_id").alias("cut_id"))
            .agg(F.sort_array(F.collect_set("place")).alias("drop")))
    # by id too, as the hashes of two among billions of rows may be equal
    same = (F.col("row") == F.col("cut_row")) & F.col("doc_id").eqNullSafe(F.col("cut_id"))
    marked = docs.withColumn("row", _row()).join(drop, same, "left")
    return marked.select(
        "doc_id", F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("drop"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("drop").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("drop"))).alias(
            "kept_text"))


def line_dedup_report(docs: DataFrame) -> DataFrame:
    """The result of `drop_repeated_lines` with a SHA-256 in place of each kept text."""
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                            F.sha2("kept_text", 256).alias("kept_sha256"))
