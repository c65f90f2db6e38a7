"""Changes of violations after a delivery equal the difference of two full checks."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise import jobs
from haulwise.plans import integrity
from haulwise.plans.intake_audit import after_changes, audit_intake, split_by_date
from haulwise.schema import TABLE_ORDER
from haulwise.sources.tables import Tables

CHECKS = [integrity.check_primary_key, integrity.check_unique, integrity.check_foreign_key]


def violations(tables: dict[str, DataFrame]) -> set[tuple]:
    return {tuple(r) for r in reduce(DataFrame.unionByName, [check(tables) for check in CHECKS]).collect()}


@pytest.mark.parametrize("since", ["2022-12-01", "2022-05-17"])
def test_changes_by_date(spark, odd, since):
    tables = Tables(spark, odd).as_dict(TABLE_ORDER)
    old, _ = split_by_date(tables, since)
    before, after = violations(old), violations(tables)
    found = {tuple(r) for r in jobs.audit_intake(spark, odd, since).collect()}
    assert found == {(*v, "new") for v in after - before} | {(*v, "cured") for v in before - after}
    assert {tuple(r) for r in jobs.job_store(spark, "audit_intake", odd).read("violations").collect()} == after


def test_changes_when_any_row_may_be_new(spark, odd):
    tables = {n: t.withColumn("_r", F.xxhash64(*t.columns)) for n, t in Tables(spark, odd).as_dict(TABLE_ORDER).items()}
    old = {n: t.filter("_r % 5 != 0").drop("_r") for n, t in tables.items()}
    new = {n: t.filter("_r % 5 = 0").drop("_r") for n, t in tables.items()}
    before, after = violations(old), violations({n: t.drop("_r") for n, t in tables.items()})
    changes = audit_intake(old, new).cache()
    assert {tuple(r) for r in changes.collect()} == {(*v, "new") for v in after - before} | {
        (*v, "cured") for v in before - after}
    full = reduce(DataFrame.unionByName, [check(old) for check in CHECKS])
    assert {tuple(r) for r in after_changes(full, changes).collect()} == after
