"""Thresholds and boundary decisions of every rule, on small tables built here.

All names, codes and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from haulwise.plans import changes, integrity, reports, rules, workforce
from haulwise.schema import SCHEMAS
from haulwise.sources.typed_load import typed_attendance, typed_lots

D = dt.date
T = dt.datetime


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def verdicts(df, key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: (r["accepted"], r["reason"])
            for r in df.collect()}


# ---------------------------------------------------------------- typed loads

def test_clock_text_reads_unpadded_hours_and_rejects_malformed(spark):
    rows = [
        (D(2022, 4, 4), "A", "2022-04-04 8:00", "2022-4-4 17:30", T(2022, 4, 4, 18)),
        (D(2022, 4, 4), "B", "8.30", "2022-04-04 17:00", T(2022, 4, 4, 18)),
        (D(2022, 4, 4), "C", "2022-13-04 8:00", None, T(2022, 4, 4, 18)),
        (D(2022, 4, 4), "D", "  ", "2022-04-04 24:00", T(2022, 4, 4, 18)),
        (D(2022, 4, 4), "E", None, " 2022-02-28 23:59 ", T(2022, 4, 4, 18)),
        (D(2022, 4, 4), "F", "2022-02-30 10:00", "x", T(2022, 4, 4, 18)),
    ]
    out = {r.employee_id: r for r in typed_attendance(frame(spark, "attendance", rows)).collect()}
    assert out["A"].clock_in == T(2022, 4, 4, 8) and out["A"].clock_out == T(2022, 4, 4, 17, 30)
    assert out["A"].status == "ok"
    assert out["B"].status == "bad_clock_in" and out["B"].clock_in is None
    assert out["B"].clock_out == T(2022, 4, 4, 17)
    assert out["C"].status == "bad_clock_in"
    assert out["D"].status == "bad_clock_out" and out["D"].clock_in is None
    assert out["E"].status == "ok" and out["E"].clock_out == T(2022, 2, 28, 23, 59)
    assert out["F"].status == "bad_clock_in"


@pytest.mark.parametrize("text, weight, status", [
    ("035", 35, "ok"), ("12.5", 13, "ok"), (".5", 1, "ok"), ("-5", -5, "ok"), ("-12.5", -13, "ok"),
    (" 7 ", 7, "ok"), ("0.49", 0, "ok"), ("n/a", None, "bad_weight"), ("", None, "missing_weight"),
    (None, None, "missing_weight"), ("12.", None, "bad_weight"), ("-", None, "bad_weight"),
    ("99999999999999999999", None, "bad_weight"), ("9223372036854775807", 9223372036854775807, "ok"),
])
def test_weight_text(spark, text, weight, status):
    row = typed_lots(frame(spark, "lot", [("ABCD123456", "0000000001", text, None, T(2022, 1, 1))])).first()
    assert (row.weight, row.status) == (weight, status)


# ---------------------------------------------------------------- integrity

def test_date_floor_is_strictly_after_the_first_of_january_1990(spark):
    contracts = frame(spark, "contract", [
        ("AAA0000001", "X", None, "permanent", D(1990, 1, 1)),
        ("AAA0000002", "X", None, "permanent", D(1990, 1, 2)),
    ])
    out = integrity.check_date_floor({"contract": contracts}).collect()
    assert [(r.row_key, r.rule) for r in out] == [("AAA0000001", "date_floor:start_date")]


def test_cascade_delete_of_a_vehicle_removes_its_freight_but_not_the_employee(spark):
    tables = {
        "employee": frame(spark, "employee", [("E1", "Ada", "Bo", D(1980, 1, 1))]),
        "vehicle": frame(spark, "vehicle", [("AB123CD", 1, Decimal(100), "van", "Iveco"),
                                            ("AB123CE", 1, Decimal(100), "van", "Iveco")]),
        "driver": frame(spark, "driver", [("E1", "C", "AB1234567C", "AB123CD")]),
        "trip": frame(spark, "trip", [(T(2022, 1, 1, 8), "E1", "1", Decimal(100), 0, 1)]),
        "shipment": frame(spark, "shipment", [("0000000001", T(2022, 1, 1, 8), "E1", T(2022, 1, 2), "9")]),
        "lot": frame(spark, "lot", [("ABCD000001", "0000000001", "5", None, T(2022, 1, 1))]),
    }
    left = changes.cascade_delete(tables, "vehicle", tables["vehicle"].filter(F.col("plate") == "AB123CD"))
    assert [r.plate for r in left["vehicle"].collect()] == ["AB123CE"]
    for t in ["driver", "trip", "shipment", "lot"]:
        assert left[t].count() == 0, t
    assert "employee" not in left


# ---------------------------------------------------------------- rules

def test_hiring_age_boundaries(spark):
    as_of = D(2023, 1, 1)
    ages = {6569: False, 6570: True, 22264: True, 22265: False}
    rows = [(f"E{d}", "A", "B", as_of - dt.timedelta(days=d)) for d in ages]
    out = verdicts(rules.rule_hiring_age(frame(spark, "employee", rows), "2023-01-01"), ["employee_id"])
    assert {int(k[1:]): v[0] for k, v in out.items()} == ages
    assert out["E6569"][1] == "too_young" and out["E22265"][1] == "too_old"


def test_trip_payload_rejected_lots_use_no_capacity(spark):
    lots = frame(spark, "lot", [(f"ABCD00000{i}", "0000000001", str(w), None, T(2022, 1, 1, 8, i))
                                for i, w in enumerate([60, 50, 30, 10])])
    shipment = frame(spark, "shipment", [("0000000001", T(2022, 1, 2), "E1", T(2022, 1, 3), "9")])
    driver = frame(spark, "driver", [("E1", "C", "AB1234567C", "AB123CD")])
    vehicle = frame(spark, "vehicle", [("AB123CD", 1, Decimal(100), "van", "Iveco")])
    out = rules.rule_trip_payload(typed_lots(lots), shipment, driver, vehicle).orderBy("received_at").collect()
    assert [r.accepted for r in out] == [True, False, True, False]
    assert [r.load_before for r in out] == [0, 60, 60, 90]
    assert out[1].reason == "overweight"


def test_trip_payload_replaces_an_earlier_version_of_the_waybill(spark):
    lots = frame(spark, "lot", [("ABCD000001", "0000000001", "60", None, T(2022, 1, 1, 8)),
                                ("ABCD000001", "0000000001", "90", None, T(2022, 1, 1, 9)),
                                ("ABCD000002", "0000000001", "20", None, T(2022, 1, 1, 10)),
                                ("ABCD000003", "0000000009", "1", None, T(2022, 1, 1, 10)),
                                ("ABCD000004", "0000000001", "x", None, T(2022, 1, 1, 11))])
    shipment = frame(spark, "shipment", [("0000000001", T(2022, 1, 2), "E1", T(2022, 1, 3), "9")])
    driver = frame(spark, "driver", [("E1", "C", "AB1234567C", "AB123CD")])
    vehicle = frame(spark, "vehicle", [("AB123CD", 1, Decimal(100), "van", "Iveco")])
    out = rules.rule_trip_payload(typed_lots(lots), shipment, driver, vehicle).orderBy("received_at", "waybill")
    got = [(r.waybill, r.load_before, r.accepted, r.reason) for r in out.collect()]
    assert got == [("ABCD000001", 0, True, None), ("ABCD000001", 0, True, None),
                   ("ABCD000002", 90, False, "overweight"), ("ABCD000003", None, False, "no_vehicle"),
                   ("ABCD000004", None, False, "bad_weight")]


def test_workshop_refuses_only_the_fourth_stay_starting_on_one_day(spark):
    stays = spark.createDataFrame(
        [(f"S{i}", "AB123CD", "W1", D(2022, 3, 1), D(2022, 3, 3)) for i in range(4)],
        "stay_id string, plate string, workshop_id string, start_date date, end_date date")
    out = rules.rule_workshop_capacity(stays).orderBy("stay_id").collect()
    assert [r.accepted for r in out] == [True, True, True, False]


@pytest.mark.parametrize("role, floor", [("director", 3000), ("counsel", 2300), ("analyst", 1950),
                                         ("manager", 1300), ("secretary", 1200), (None, 1200)])
def test_salary_floor_at_and_below(spark, role, floor):
    clerks = [("E1", "1A", "B0001", f" {role.upper()} ")] if role else []
    clerk = frame(spark, "clerk", clerks)
    contract = frame(spark, "contract", [("AAA0000001", "E1", None, "permanent", D(2020, 1, 1))])
    slips = frame(spark, "payslip", [(D(2022, 1, 27), "AAA0000001", Decimal(floor), Decimal(0)),
                                     (D(2022, 2, 27), "AAA0000001", Decimal(floor) - Decimal("0.51"), Decimal(0))])
    out = {r.pay_date.month: (r.accepted, r.pay_floor) for r in rules.rule_salary_floor(slips, contract, clerk).collect()}
    assert out == {1: (True, floor), 2: (False, floor)}


def test_sixteen_class_and_licence_pairs_accept_ten(spark):
    classes = ["van", "rigid", "semi", "road_train"]
    vehicle = frame(spark, "vehicle", [(f"AB{i}00CD", 1, Decimal(100), c, "Iveco") for i, c in enumerate(classes)])
    driver = frame(spark, "driver", [(f"E{i}{lic}", lic.lower(), "AB1234567C", f"AB{i}00CD")
                                     for i in range(4) for lic in ["B1", "C1", "C", "CE"]])
    out = rules.rule_licence_class(driver, vehicle).collect()
    assert sum(r.accepted for r in out) == 10
    refused = {(r.vehicle_class, r.licence.upper()) for r in out if not r.accepted}
    assert refused == {("rigid", "B1"), ("semi", "B1"), ("semi", "C1"),
                       ("road_train", "B1"), ("road_train", "C1"), ("road_train", "C")}


def test_attendance_on_the_first_and_last_day_of_leave_is_refused(spark):
    absence = frame(spark, "absence", [(D(2022, 5, 2), "E1", D(2022, 5, 4), None, None),
                                       (D(2022, 5, 10), "E1", D(2022, 5, 8), None, None)])
    days = [D(2022, 5, 2), D(2022, 5, 4), D(2022, 5, 5), D(2022, 5, 9)]
    att = frame(spark, "attendance", [(d, "E1", None, None, T(2022, 5, 5)) for d in days])
    out = {r.work_date: r.accepted for r in rules.rule_attendance_on_leave(att, absence).collect()}
    assert out == {D(2022, 5, 2): False, D(2022, 5, 4): False, D(2022, 5, 5): True, D(2022, 5, 9): True}


def test_fourth_shipment_of_a_trip_is_warned_not_refused(spark):
    ship = frame(spark, "shipment", [(f"000000000{i}", T(2022, 1, 1), "E1", T(2022, 1, 2), "9") for i in range(4)])
    out = rules.rule_shipments_per_trip(ship).orderBy("tracking_id").collect()
    assert [r.arrival_rank for r in out] == [1, 2, 3, 4]
    assert [r.warning for r in out] == [False, False, False, True]


def test_headcount_cap_takes_the_first_ids(spark):
    emp = frame(spark, "employee", [(f"E{i:02d}", "A", "B", None) for i in range(45)])
    out = verdicts(rules.rule_headcount_cap(emp, 40), ["employee_id"])
    assert sum(v[0] for v in out.values()) == 40 and out["E39"][0] and not out["E40"][0]


def test_leave_cover_overlap_counts_only_accepted_colleagues(spark):
    clerk = frame(spark, "clerk", [(f"E{i}", "1A", f"B000{i}", "analyst") for i in range(4)])
    absence = frame(spark, "absence", [
        (D(2022, 6, 1), "E0", D(2022, 6, 5), None, None),
        (D(2022, 6, 2), "E1", D(2022, 6, 3), None, None),
        (D(2022, 6, 3), "E2", D(2022, 6, 3), None, None),
        (D(2022, 6, 4), "E3", D(2022, 6, 6), None, None),
        (D(2022, 6, 9), "E9", D(2022, 6, 9), None, None),
    ])
    out = {r.employee_id: (r.accepted, r.busy_max) for r in rules.rule_leave_cover_overlap(absence, clerk).collect()}
    assert out == {"E0": (True, 0), "E1": (True, 1), "E2": (False, 2), "E3": (True, 1), "E9": (False, None)}


# ---------------------------------------------------------------- operations


def test_seasonal_bonus_rounding_and_overflow(spark):
    slips = frame(spark, "payslip", [(D(2022, 6, 27), f"AAA000000{i}", Decimal(a), Decimal(0))
                                     for i, a in enumerate(["1225", "7691", "7692", "1224.50"])]
                  + [(D(2022, 7, 27), "AAA0000009", Decimal(1000), Decimal(0))])
    out = {r.old_amount: (r.new_amount, r.status) for r in workforce.seasonal_bonus(slips, 2022).collect()}
    assert out == {1225: (1593, "raised"), 7691: (9998, "raised"), 7692: (None, "overflow")}


def test_busy_windows_merge_touching_trips(spark):
    trip = frame(spark, "trip", [(T(2022, 3, 1, 0), "E1", "1", Decimal(90), 0, 1),
                                 (T(2022, 3, 1, 9), "E1", "1", Decimal(90), 0, 1),
                                 (T(2022, 3, 1, 19), "E1", "1", Decimal(90), 0, 1)])
    out = reports.driver_busy_windows(trip).orderBy("window_start").collect()
    assert [(r.window_start, r.window_end, r.trips) for r in out] == [
        (T(2022, 3, 1, 0), T(2022, 3, 1, 18), 2), (T(2022, 3, 1, 19), T(2022, 3, 2, 4), 1)]


def test_keyed_update_replaces_only_matched_rows(spark):
    clerk = frame(spark, "clerk", [("E1", "1A", "B0001", "secretary"), ("E2", "1A", "B0002", "analyst"),
                                   ("E2", "2B", "B0003", "analyst")])
    changes_df = spark.createDataFrame([("E2", "manager"), ("E9", "director")], "employee_id string, role string")
    out = sorted(tuple(r) for r in changes.apply_updates(clerk, changes_df, ["employee_id"]).collect())
    assert out == [("E1", "1A", "B0001", "secretary"), ("E2", "1A", "B0002", "manager"),
                   ("E2", "2B", "B0003", "manager")]
