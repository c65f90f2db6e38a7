"""Exact duplicates: group by a 128-bit content hash, then compare the texts inside each group.

The first pass moves only hashes and ids. Groups of several rows are then
checked byte for byte: a group holds one text exactly when its smallest and its
largest text are equal, and both are combined within each task before the
shuffle, so a group with a third of all rows costs no more than any other.
Where different texts share a hash, the text itself becomes the key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.llm.workspace import Workspace
from haulwise.operators.skew import join_spread


def _groups(rows: DataFrame, key: list[str], keep: str) -> DataFrame:
    choose = F.max if keep == "largest" else F.min
    return rows.groupBy(*key).agg(choose("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def exact_duplicates(docs: DataFrame, keep: str = "smallest", digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when all their bytes are; a null text counts as empty. Of
    equal texts the row with the smallest (or `largest`) doc_id stays, rows
    without a doc_id only when no row of the group has one. Rows that repeat
    both doc_id and text are all marked kept; `distinct_documents` leaves one.
    `digest` maps a text column to the grouping hash.
    """
    work = Workspace(docs.sparkSession, "exact-duplicates")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hashed = work.store(texts.select("doc_id", digest("text").alias("hash"), F.sha2("text", 256).alias("text_sha256")),
                        "hashed")
    groups = work.store(_groups(hashed, ["hash"], keep), "groups")
    repeated = groups.filter("group_size > 1").select("hash", "group_size")
    ends = (join_spread(texts.withColumn("hash", digest("text")), repeated, ["hash"], "group_size", "doc_id")
            .groupBy("hash").agg(F.min("text").alias("low"), F.max("text").alias("high")))
    clashing = work.store(ends.filter("low != high").select("hash"), "clashing")
    rows = join_spread(hashed, groups.join(clashing, "hash", "left_anti").withColumn("n", F.col("group_size")),
                       ["hash"], "n", "doc_id")
    found = rows.select("doc_id", "keep_id", "group_size", "text_sha256")
    if not clashing.isEmpty():
        apart = texts.withColumn("hash", digest("text")).join(clashing, "hash", "left_semi")
        by_text = _groups(apart, ["text"], keep).withColumn("n", F.col("group_size"))
        found = found.unionByName(join_spread(apart, by_text, ["text"], "n", "doc_id").select(
            "doc_id", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256")))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256")


def distinct_documents(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The rows of `docs` that stay, one per distinct text, with all their columns.

    Among rows that repeat the kept doc_id and text, one of them stays.
    """
    marks = exact_duplicates(docs.select("doc_id", "text"), keep)
    stay = marks.filter("kept").groupBy("text_sha256", F.col("doc_id").alias("_id")).agg(
        F.count(F.lit(1)).alias("_times"), F.max("group_size").alias("_size"))
    rows = docs.select(F.struct("*").alias("row"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha"))
    kept = F.col("_id").eqNullSafe(F.col("row.doc_id")) & (F.col("sha") == F.col("text_sha256"))
    once = rows.join(stay.filter("_times = 1"), kept, "left_semi")
    several = rows.join(stay.filter("_times > 1"), kept, "left_semi").dropDuplicates(["sha"])
    return once.unionByName(several).select("row.*")
