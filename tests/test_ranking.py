"""Ranks computed from partition offsets and per-group cutoffs agree with plain sorting."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from haulwise.operators.ranking import arrival, global_rank, group_cutoffs


def test_global_rank_equals_sorted_position(spark):
    rnd = random.Random(5)
    rows = [(rnd.randrange(50), f"k{i:04d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "a int, k string").repartition(7)
    got = {r.k: r.rank for r in global_rank(df, [F.col("a").desc(), "k"]).collect()}
    want = {k: i + 1 for i, (a, k) in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])))}
    assert got == want


def test_group_cutoffs_mark_the_first_rows_of_each_group(spark):
    rnd = random.Random(6)
    rows = [(rnd.choice("ABCD"), f"e{i:03d}") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, e string")
    limits = spark.createDataFrame([("A", 0), ("B", 3), ("C", 500), ("D", 1)], "g string, cap long")
    cuts = group_cutoffs(df, "g", ["g", "e"], limits, "cap", 500)
    inside = {r.e for r in df.join(cuts, "g").filter(arrival(["g", "e"]) <= F.col("_cut")).collect()}
    want = set()
    for g, cap in [("A", 0), ("B", 3), ("C", 500), ("D", 1)]:
        want |= set(sorted(e for gg, e in rows if gg == g)[:cap])
    assert inside == want
