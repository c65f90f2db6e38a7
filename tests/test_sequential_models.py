"""Batch admission must equal a plain row-by-row model of the insert path.

Each test draws small random tables (made up for the test, with many clashes
so that order matters), runs the Spark job, and replays the same rows one at a
time in arrival order with ordinary Python.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from haulwise.plans import rules
from haulwise.schema import SCHEMAS
from haulwise.sources.typed_load import typed_lots

SEEDS = [1, 2, 3]


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


@pytest.mark.parametrize("seed", SEEDS)
def test_trip_payload_equals_sequential_model(spark, seed):
    rnd = random.Random(seed)
    trips = [(dt.datetime(2022, 1, 1 + i), f"E{i}") for i in range(4)]
    shipment = [(f"T{i}", d, e, d, "9") for i, (d, e) in enumerate(trips)]
    driver = [(e, "CE", "AB1234567C", f"P{i}") for i, (_, e) in enumerate(trips[:3])]
    vehicle = [(f"P{i}", 1, Decimal(p), "van", "Iveco") for i, p in enumerate([100, 50, 70])]
    lots = []
    for k in range(60):
        waybill = f"W{rnd.randrange(25)}"
        weight = rnd.choice(["10", "25", "40", "-5", "0", "x", "", "12.5"])
        lots.append((waybill, f"T{rnd.randrange(5)}", weight, None,
                     dt.datetime(2022, 1, 1) + dt.timedelta(minutes=rnd.randrange(40))))
    lots += lots[:5]
    got = rules.rule_trip_payload(typed_lots(frame(spark, "lot", lots)), frame(spark, "shipment", shipment),
                                  frame(spark, "driver", driver), frame(spark, "vehicle", vehicle)).collect()
    got = Counter((r.waybill, r.tracking_id, r.weight, r.received_at, r.load_before, r.payload, r.accepted, r.reason)
                  for r in got)

    typed = {(r.waybill, r.tracking_id, r.weight, r.goods, r.received_at, r.status)
             for r in typed_lots(frame(spark, "lot", lots)).collect()}
    trip_of = {s[0]: (s[1], s[2]) for s in shipment}
    plate_of = {d[0]: d[3] for d in driver}
    payload_of = {v[0]: int(v[2]) for v in vehicle}
    state: dict = {}
    want = []
    for w, t, weight, goods, at, status in sorted(typed, key=lambda r: (r[4], r[0], r[2] if r[2] is not None else -10**30, r[1], r[3] or "")):
        if status != "ok":
            want.append((w, t, weight, at, None, None, False, status))
            continue
        trip = trip_of.get(t)
        payload = payload_of.get(plate_of.get(trip[1])) if trip else None
        if payload is None:
            want.append((w, t, weight, at, None, None, False, "no_vehicle"))
            continue
        before = sum(x for v, (on, x) in state.items() if on == trip and v != w)
        if before + weight < payload:
            state[w] = (trip, weight)
            want.append((w, t, weight, at, before, payload, True, None))
        else:
            want.append((w, t, weight, at, before, payload, False, "overweight"))
    assert got == Counter(want)


@pytest.mark.parametrize("seed", SEEDS)
def test_leave_cover_overlap_equals_sequential_model(spark, seed):
    rnd = random.Random(seed)
    clerk = [(f"E{i}", rnd.choice(["1A", "2B"]), f"B{i}", "analyst") for i in range(8)]
    periods = {}
    for _ in range(25):
        start = dt.date(2022, 6, 1) + dt.timedelta(days=rnd.randrange(10))
        key = (start, f"E{rnd.randrange(10)}", start + dt.timedelta(days=rnd.randrange(-1, 4)))
        periods[key] = key + (rnd.choice([None, 100]), None)
    absences = set(periods.values())
    got = {(r.start_date, r.employee_id, r.end_date): (r.accepted, r.busy_max)
           for r in rules.rule_leave_cover_overlap(frame(spark, "absence", list(absences)),
                                                   frame(spark, "clerk", clerk), 2).collect()}
    office = {c[0]: c[1] for c in clerk}
    on_leave: dict = {}
    want = {}
    for s, e, end, pay, kind in sorted(absences, key=lambda r: (r[0], r[1], r[2], r[3] if r[3] is not None else -1)):
        if e not in office:
            want[(s, e, end)] = (False, None)
            continue
        if end < s:
            want[(s, e, end)] = (True, 0)
            continue
        days = [s + dt.timedelta(days=i) for i in range((end - s).days + 1)]
        worst = max(len(on_leave.get((office[e], d), set()) - {e}) for d in days)
        if worst >= 2:
            want[(s, e, end)] = (False, worst)
        else:
            for d in days:
                on_leave.setdefault((office[e], d), set()).add(e)
            want[(s, e, end)] = (True, worst)
    assert got == want
