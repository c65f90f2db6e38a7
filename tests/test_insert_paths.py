"""Insert paths: rows that come in several deliveries get the verdicts of one delivery and are stored once."""

from __future__ import annotations

import os
import shutil
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from haulwise import jobs
from haulwise.plans.rules import LEAVE_ORDER


def deliver(spark, rows, folder: str, table: str, name: str) -> None:
    """Put `rows` in the place of the folder's table, as one file with a new name."""
    rows.coalesce(1).write.parquet(f"{folder}/{name}")
    target = f"{folder}/{table}.parquet"
    os.rename(target, f"{folder}/before-{name}")
    os.rename(f"{folder}/{name}", target)


def days(start, end):
    return {start + timedelta(days=k) for k in range((end - start).days + 1)}


def test_leave_and_stays_are_judged_as_one_after_another(spark, odd):
    table = {t: spark.read.parquet(f"{odd}/{t}.parquet") for t in ("clerk", "employee", "vehicle")}
    people = {r.employee_id for r in table["employee"].collect()}
    desks = {r.employee_id: r.office_id for r in table["clerk"].orderBy(F.desc("office_id")).collect()}
    away, keys = defaultdict(set), set()
    for r in sorted(jobs.admit_absences(spark, odd).collect(),
                    key=lambda r: [(r[c] is not None, r[c] or 0) for c in LEAVE_ORDER if r[c] != ""]):
        office, period, reason = desks.get(r.employee_id), days(r.start_date, r.end_date), None
        if r.leave_type and len(r.leave_type) > 30:
            reason = "width:leave_type"
        elif r.employee_id not in people:
            reason = "foreign_key:employee_id"
        elif office is None:
            reason = "not_a_clerk"
        elif any(len(away[office, d] - {r.employee_id}) >= 2 for d in period):
            reason = "office_uncovered"
        elif (r.start_date, r.employee_id) in keys:
            reason = "duplicate_key"
        else:
            keys.add((r.start_date, r.employee_id))
            for d in period:
                away[office, d].add(r.employee_id)
        assert r.reason == reason and r.accepted == (reason is None), r
    plates = {r.plate for r in table["vehicle"].collect()}
    inside, invoices = Counter(), set()
    for r in sorted(jobs.admit_maintenance(spark, odd).collect(), key=lambda r: (r.start_date, r.invoice_id)):
        if r.reason in ("width:invoice_id", "width:workshop_id", "pattern:plate"):
            continue
        reason = None
        if r.plate not in plates:
            reason = "foreign_key:plate"
        elif inside[r.workshop_id, r.start_date] > 2:
            reason = "workshop_full"
        elif r.invoice_id in invoices:
            reason = "duplicate_key"
        else:
            invoices.add(r.invoice_id)
            inside.update((r.workshop_id, d) for d in days(r.start_date, r.end_date))
        assert r.reason == reason and r.accepted == (reason is None), r
