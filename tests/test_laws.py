"""Laws of the merge jobs: idempotence, batch-split and batch-order independence, exactly-once streams."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from haulwise.operators.codes import assign_codes
from haulwise.plans.rules import rule_trip_payload
from haulwise.sources.store import TableStore
from haulwise.sources.tables import Tables

from conftest import data_dir


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _split_into_files(spark, src, table, order_col, parts, folder):
    df = spark.read.parquet(f"{src}/{table}.parquet")
    by = F.col(order_col) if isinstance(order_col, str) else order_col
    bounds = df.select(F.percentile_approx(by, [i / parts for i in range(1, parts)], 1000)).first()[0]
    edges = [None] + list(bounds) + [None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.filter(by > F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.filter(by <= F.lit(edges[i + 1]))
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
        name = [f for f in os.listdir(f"{folder}/part{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/part{i}/{name}", f"{folder}/{table}-{i:02d}.parquet")


@pytest.mark.parametrize("shape, pattern", [("contract", r"^[A-Z]{3}[0-9]{7}$"), ("tracking", r"^[0-9]{10}$"),
                                            ("waybill", r"^[A-Z]{4}[0-9]{6}$")])
def test_assigned_codes_are_unique_unused_and_repeatable(spark, shape, pattern):
    keys = spark.range(3000).select(F.col("id").cast("string").alias("k"))
    first = assign_codes(keys, ["k"], shape, keys.limit(0).select(F.lit("x").alias("c")), "code")
    taken = first.limit(500).select("code")
    again = assign_codes(keys, ["k"], shape, taken, "code")
    rows = again.collect()
    codes = [r.code for r in rows]
    assert len(set(codes)) == len(codes) == 3000
    assert all(__import__("re").match(pattern, c) for c in codes)
    taken_set = {r.code for r in taken.collect()}
    assert not (taken_set & set(codes))
    assert sorted(codes) == sorted(r.code for r in assign_codes(keys, ["k"], shape, taken, "code").collect())


@pytest.mark.parametrize("table, fraction", [("employee", 0.5), ("vehicle", 0.5), ("office", 1.0)])
def test_cascade_delete_leaves_no_new_orphans(spark, odd, table, fraction):
    from haulwise.plans.changes import cascade_delete
    from haulwise.plans.integrity import foreign_key_violations
    from haulwise.schema import PRIMARY_KEYS, REFERENCES, TABLE_ORDER

    tables = Tables(spark, odd).as_dict(TABLE_ORDER)
    keys = tables[table].select(*PRIMARY_KEYS[table]).distinct().sample(fraction=fraction, seed=3)
    left = {**tables, **cascade_delete(tables, table, keys)}
    for ref in REFERENCES:
        before = {r.row_key for r in foreign_key_violations(tables[ref.child], ref, tables[ref.parent]).collect()}
        after = {r.row_key for r in foreign_key_violations(left[ref.child], ref, left[ref.parent]).collect()}
        assert after <= before, (ref.rule, sorted(after - before)[:5])
    assert left[table].join(keys, PRIMARY_KEYS[table], "left_semi").count() == 0


def test_part_appends_are_idempotent_per_batch(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="parts-"))
    one = spark.createDataFrame([(1,), (2,)], "x int")
    two = spark.createDataFrame([(3,)], "x int")
    store.add_part("t", one, "b1")
    store.add_part("t", one, "b1")
    store.add_part("t", two, "b2")
    store.add_part("t", two)
    assert sorted(r.x for r in store.read_parts("t").collect()) == [1, 2, 3, 3]
    os.makedirs(os.path.join(store.root, "t", "part=b3"))
    store.add_part("t", two, "b3")
    assert sorted(r.x for r in store.read_parts("t").collect()) == [1, 2, 3, 3, 3]


def test_run_all_jobs_resumes_with_the_unfinished_steps(spark, small):
    from haulwise import jobs

    names = [n for n, *_ in jobs.RUN_STEPS]
    first = {r.step: r.status for r in jobs.run_all_jobs(spark, small, steps=names[:3]).collect()}
    assert set(first.values()) <= {"ran", "done_before"}
    second = {r.step: (r.status, r.row_count) for r in jobs.run_all_jobs(spark, small).collect()}
    assert [n for n in names if n in second] == names
    assert all(second[n][0] == "done_before" for n in names[:3])
    third = {r.step: (r.status, r.row_count) for r in jobs.run_all_jobs(spark, small).collect()}
    assert all(status == "done_before" for status, _ in third.values())
    assert {n: c for n, (_, c) in third.items()} == {n: c for n, (_, c) in second.items()}
