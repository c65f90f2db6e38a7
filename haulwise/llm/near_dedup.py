"""Near-duplicate documents: MinHash bands propose links, full shingle sets confirm them.

Two documents are linked when their sets of word shingles overlap by at least
`threshold` (Jaccard similarity); groups are the connected components of links.

1. Each text becomes a set of 64-bit shingle hashes and a signature: the minima
   of `bands * rows` universal hashes. Documents with equal sets form a class
   that goes on as its smallest id.
2. Documents that agree on all minima of a band share a bucket. Everyone in a
   bucket is compared with its most central member, the one that shares the
   largest buckets. That joins nearly all near copies of a text at the cost of
   one comparison each.
3. Where a bucket still holds several groups, members of different groups are
   compared if they share a shingle that the central member lacks, or are short
   enough to do without. All others provably can't be linked, so no link between
   groups is lost, and within a group nothing more is compared.
4. A comparison first estimates the similarity from the signatures and drops
   pairs far below the threshold, then counts the intersection of the full sets.
5. Components come from alternating large-star and small-star.

At a similarity of exactly 0.8 the default 32 bands of 6 minima miss a pair
with a probability of 0.00006, and less above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.llm.components import connected_components
from haulwise.llm.shingles import mix, shingle_sets
from haulwise.llm.workspace import Workspace
from haulwise.operators.skew import join_spread

SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, buckets array<long>"
# Standard deviations below the threshold at which an estimate rules a pair out.
ESTIMATE_MARGIN = 4.5


def minima(hashes: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash `factor * x + shift` (mod 2^32) over a set of hashes."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 512):
        hashed = factors * values[at:at + 512]
        hashed += shifts
        np.minimum(low, hashed.min(axis=1), out=low)
    return low


def sign(docs: DataFrame, shingle: int, bands: int, rows: int, seed: int = 1) -> DataFrame:
    """Per document: size and 128-bit fingerprint of its shingle set, its signature and its band buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(seed)
        factors = random.integers(0, 2**32, (bands * rows, 1), dtype=np.uint32) | np.uint32(1)
        shifts = random.integers(0, 2**32, (bands * rows, 1), dtype=np.uint32)
        places = mix(np.arange(1, rows + 1, dtype=np.uint64))
        band = mix(np.arange(1000, 1000 + bands, dtype=np.uint64))
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            for hashes in shingle_sets(batch.column(1), shingle):
                low = minima(hashes, factors, shifts)
                keys = mix((low.astype(np.uint64).reshape(bands, rows) * places).sum(axis=1, dtype=np.uint64) + band)
                for column, value in zip(out, (
                        len(hashes), mix(hashes).sum(dtype=np.uint64).view(np.int64),
                        mix(~hashes).sum(dtype=np.uint64).view(np.int64), low.tobytes(),
                        keys.view(np.int64) if len(hashes) else None), strict=True):
                    column.append(value)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(v, t) for v, t in zip(out, types, strict=True)]],
                names=["doc_id", "n_shingles", "set_a", "set_b", "signature", "buckets"])

    return docs.mapInArrow(run, SIGNED)


def full_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """Per document: its distinct shingle hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1), shingle)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["doc_id", "hashes"])

    return docs.mapInArrow(run, "doc_id long, hashes array<long>")


def confirmed(pairs: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose signatures allow it and whose full sets overlap by at least `percent` of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.stack([np.frombuffer(x, np.uint32) for x in batch.column(k).to_pylist()])
                               for k in (2, 3))
                threshold = percent / 100
                floor = threshold - ESTIMATE_MARGIN * (threshold * (1 - threshold) / left.shape[1]) ** 0.5
                keep = pa.array((left == right).mean(axis=1) >= floor)
                yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)],
                                                 names=["a", "b"])

    signed = candidates.select("doc_id", "signature")
    likely = (pairs.join(signed.toDF("a", "signature_a"), "a").join(signed.toDF("b", "signature_b"), "b")
              .select("a", "b", "signature_a", "signature_b").mapInArrow(run, "a long, b long"))
    sets = candidates.select("doc_id", "hashes")
    both = likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (both.select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
            .filter(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * percent).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, bands: int = 32, rows: int = 6) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id, kept.

    `docs` has `doc_id` and `text`; other columns are ignored. `component_id` is
    the smallest doc_id reachable over links of at least `percent` similarity,
    and `kept` marks the document with that id. Texts without words (null, empty,
    white space) have no shingles and are linked with nothing. Rows that repeat a
    doc_id count as one document: they share a component and are kept or dropped
    together. Rows without a doc_id are never linked and always kept.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = work.store(sign(docs, shingle, bands, rows), "signed")
    usable = signed.filter("doc_id is not null and n_shingles > 0")
    same = ["set_a", "set_b", "n_shingles"]
    classes = work.store(usable.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")),
                         "classes")
    copies = join_spread(usable.select("doc_id", *same), classes.filter("n > 1"), same, "n", "doc_id").filter(
        "doc_id != first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    copies = work.store(copies, "copies")
    heads = usable.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")
    heads = heads.select("doc_id", "n_shingles", "signature", "buckets")
    links = _links(docs, heads, shingle, percent, work)
    found = connected_components(links.unionByName(copies), work)
    by_id = signed.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return by_id.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _links(docs: DataFrame, heads: DataFrame, shingle: int, percent: int, work: Workspace) -> DataFrame:
    """Links (a, b) that join the same groups as all links between the documents `heads` would."""
    exploded = heads.select(F.explode("buckets").alias("bucket"), "doc_id")
    shared = work.store(exploded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "shared")
    members = work.store(join_spread(exploded, shared.withColumn("size", F.col("n")), ["bucket"], "n", "doc_id"),
                         "members")
    central = members.groupBy("doc_id").agg(F.sum("size").alias("rank"))
    sets = full_sets(docs.join(central.select("doc_id"), "doc_id", "left_semi"), shingle)
    candidates = work.store(heads.join(central, "doc_id").join(sets, "doc_id"), "candidates")

    ranked = members.join(candidates.select("doc_id", "rank"), "doc_id")
    pivots = work.store(ranked.groupBy("bucket").agg(
        F.max_by("doc_id", F.struct("rank", -F.col("doc_id"))).alias("pivot"), F.count(F.lit(1)).alias("n")), "pivots")
    pairs = (join_spread(members, pivots, ["bucket"], "n", "doc_id").filter("doc_id != pivot")
             .select(F.least("pivot", "doc_id").alias("a"), F.greatest("pivot", "doc_id").alias("b")).distinct())
    links = work.store(confirmed(pairs, candidates, percent), "links-to-pivots")

    groups = connected_components(links, work).withColumnRenamed("node", "doc_id")
    grouped = work.store(members.select("bucket", "doc_id").join(groups, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")), "grouped")
    still_open = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                               F.count(F.lit(1)).alias("n")).filter("low != high and n > 2")
    around = (join_spread(grouped, still_open.join(pivots.drop("n"), "bucket").drop("low", "high"), ["bucket"], "n",
                          "doc_id").filter("doc_id != pivot").select("pivot", "doc_id", "component").distinct())
    more = work.store(confirmed(_between_groups(around, candidates, percent, work), candidates, percent),
                      "links-between-groups")
    return groups.toDF("a", "b").unionByName(more)


def _between_groups(around: DataFrame, candidates: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Pairs (a, b) of documents around one pivot that may be linked though their groups differ.

    At least one of the two isn't linked with the pivot. So what it has in common
    with the pivot isn't enough, and both must also share a shingle that the
    pivot lacks, unless the other document is so short that less is enough.
    """
    sets = candidates.select("doc_id", "hashes")
    around = (around.join(sets, "doc_id").join(sets.toDF("pivot", "pivot_hashes"), "pivot")
              .select("pivot", "doc_id", "component", F.size("hashes").alias("size"),
                      F.array_except("hashes", "pivot_hashes").alias("own")))
    around = work.store(around.withColumn("common", F.col("size") - F.size("own")), "around")

    def pairs(rows: DataFrame, key: list[str], condition: Column) -> DataFrame:
        left, right = (rows.toDF(*[c if c in key else f"{c}_{side}" for c in rows.columns]) for side in "ab")
        same = [left[c] == right[c] for c in key]
        return left.join(right, reduce(Column.__and__, [*same, condition])).select(
            F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))

    needed = (F.col("size_a") + F.col("size_b")) * percent
    apart = ((F.col("doc_id_a") < F.col("doc_id_b")) & (F.col("component_a") != F.col("component_b"))
             & (F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent))
    rows = around.drop("own")
    shared = pairs(around.select(*rows.columns, F.explode("own").alias("shingle")), ["pivot", "shingle"], apart)
    short = pairs(rows, ["pivot"], apart & (F.least("common_a", "common_b") * (100 + percent) >= needed))
    return shared.unionByName(short).distinct()


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that `near_duplicates` keeps with its default parameters, with all their columns."""
    drop = near_duplicates(docs.select("doc_id", "text")).filter("not kept").select(
        F.col("doc_id").alias("dropped")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    found = rows.join(drop, F.col("row.doc_id") == F.col("dropped"), "left")
    return found.filter("dropped is null").select("row.*")
