"""Loading the whole company, and requests for named people, against plain row-by-row models."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from haulwise import jobs
from haulwise.operators.ranking import latest_before
from haulwise.plans import requests
from haulwise.schema import  SCHEMAS
from haulwise.sources.tables import Tables


def text(value) -> str:
    if isinstance(value, datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    return "" if value is None else str(value)


def order(row: dict, cols: list[str]) -> tuple:
    return tuple((row[c] is not None, row[c] if row[c] is not None else 0) for c in cols)


def one_by_one(asked: list[tuple], employees: set, clerks: dict, contracts: list[tuple]) -> tuple[dict, dict, list]:
    """Work through `asked` one after another; returns each status, the clerks and the contracts left."""
    status = {}
    employees, clerks, contracts = set(employees), dict(clerks), list(contracts)
    for request_id, _, action, person, kind, _ in sorted(asked, key=lambda r: (r[1], r[0])):
        own = [t for p, _, t in contracts if p == person]
        if person not in employees or (action != "dismiss" and (person not in clerks or not own)):
            status[request_id] = "not_found"
            continue
        done = False
        if action == "renew" and own[-1] != "permanent" and kind:
            contracts.append((person, request_id, kind))
            done = True
        elif action == "promote" and clerks[person] == "secretary" and own[-1] in ("permanent", "fixed_term"):
            clerks[person] = "manager"
            done = True
        elif action == "elect" and clerks[person] not in ("director", "secretary") and "permanent" in own:
            clerks = {p: "manager" if r == "director" else r for p, r in clerks.items()} | {person: "director"}
            done = True
        elif action == "dismiss" and clerks.get(person) != "director":
            employees.discard(person)
            clerks.pop(person, None)
            contracts = [c for c in contracts if c[0] != person]
            done = True
        status[request_id] = "done" if done else "refused"
    return status, clerks, contracts


@pytest.mark.parametrize("seed", range(4))
def test_requests_take_effect_one_after_another(spark, seed):
    rng = random.Random(seed)
    people = [f"P{k}" for k in range(9)]
    kinds = ["permanent", "fixed_term", "part_time"]
    clerks = {p: rng.choice(["secretary", "manager", "analyst", "director"]) for p in people[:7]}
    contracts = [(p, f"C{p}{k}", rng.choice(kinds)) for p in people[:8] if p != "P5" for k in range(rng.randint(1, 2))]
    start = datetime(2022, 12, 1)
    asked = []
    for k in range(150):
        action = rng.choice(["renew", "promote", "elect", "elect", "elect", "dismiss"] if k > 40 else ["elect", "promote"])
        kind = rng.choice([*kinds, None]) if action == "renew" else None
        asked.append((f"R{k:03d}", start + timedelta(minutes=rng.randint(0, 90) + k), action,
                      rng.choice([*people, "nobody"]), kind, None))
    frames = {
        "employee": spark.createDataFrame([(p, "a", "b", None) for p in people], SCHEMAS["employee"]),
        "clerk": spark.createDataFrame([(p, "1A", p, r.upper() + " ") for p, r in clerks.items()], SCHEMAS["clerk"]),
        "contract": spark.createDataFrame([(c, p, None, t, date(2020, 1, 1 + i)) for i, (p, c, t) in enumerate(contracts)],
                                          SCHEMAS["contract"])}
    schema = ("request_id string, received_at timestamp_ntz, action string, employee_id string, contract_type string, "
              "term_years decimal(10,2)")
    judged = requests.staff_requests(spark.createDataFrame(asked, schema).repartition(5), frames["employee"],
                                     frames["clerk"], frames["contract"], lambda d: d.checkpoint())
    status, left, hired = one_by_one(asked, set(people), clerks, contracts)
    assert {r.request_id: r.status for r in judged.collect()} == status
    after = requests.after_requests(frames, judged, lambda d: d.checkpoint())
    assert {r.employee_id: r.role.strip().lower() for r in after["clerk"].collect()} == left
    found = after["contract"].collect()
    assert Counter((r.employee_id, r.contract_type) for r in found) == Counter((p, t) for p, _, t in hired)
    assert len({r.contract_id for r in found}) == len(found)


def test_requests_leave_whole_tables(spark, small):
    judged = {r.request_id: r for r in jobs.staff_requests(spark, small).collect()}
    assert len(judged) == spark.read.parquet(f"{small}/staff_request.parquet").count()
    gone = {r.employee_id for r in judged.values() if (r.action, r.status) == ("dismiss", "done")}
    store = jobs.job_store(spark, "staff_requests", small)
    for name in ("employee", "clerk", "contract", "driver", "absence", "attendance"):
        assert store.read(name).filter(F.col("employee_id").isin(list(gone))).isEmpty()
    old = {r.contract_id for r in spark.read.parquet(f"{small}/contract.parquet").collect()}
    new = [r for r in store.read("contract").collect() if r.contract_id not in old]
    assert all(re.fullmatch("[A-Z]{3}[0-9]{7}", r.contract_id) for r in new)


def test_latest_before_looks_back_over_all_partitions(spark):
    rng = random.Random(5)
    rows = [(k, rng.choice([None, None, None, f"v{k}"])) for k in range(200)]
    found = latest_before(spark.createDataFrame(rows, "n int, v string").repartition(7), ["n"], "v", "last").collect()
    expected = {k: next((v for _, v in rows[:k][::-1] if v), None) for k, _ in rows}
    assert {r.n: r["last"] for r in found} == expected
