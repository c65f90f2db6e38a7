"""New hires and vehicle assignments against plain row-by-row models, on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from haulwise import jobs
from haulwise.plans import rules, staffing
from haulwise.schema import SCHEMAS


def plain_verdicts(hires, stored, born, capacity):
    """Hires (day, id, office, role) taken one at a time."""
    seats = {o: n - sum(s[2] == o for s in stored) for o, n in capacity.items()}
    director, found = any(s[3] == "director" for s in stored), {}
    for day, who, office, role in sorted(hires):
        age = (day - born[who]).days // 365 if who in born else 30
        wants = role.strip().lower() == "director"
        found[who] = ("too_young" if age < 18 else "too_old" if age > 60 else "unknown_office" if office not in seats
                      else "director_exists" if wants and director else "office_full" if seats[office] <= 0 else None)
        if found[who] is None:
            seats[office] -= 1
            director |= wants
    return found


@pytest.mark.parametrize("seed", range(4))
def test_hires_equal_the_sequential_model_also_in_two_calls(spark, seed):
    rng = random.Random(seed)
    capacity = {"A": 3, "B": 5, "C": 0, "D": 1}
    people = [(dt.date(2021, 1, rng.randint(1, 9)), f"E{k:02d}", rng.choice("AABBBCDX"),
               rng.choice([" Director", "secretary", "manager"])) for k in range(24)]
    stored = [(dt.date(2019, 1, 1), "S1", "A", "director" if seed == 3 else "manager"),
              (dt.date(2019, 1, 1), "S2", "D" if seed % 2 else "B", "manager")]
    born = {who: dt.date(rng.choice([1950, 1980, 1990, 2010]), 1, 1) for _, who, _, _ in people if rng.random() < 0.8}
    columns = "hire_date date, employee_id string, office_id string, role string"
    employee = spark.createDataFrame(list(born.items()), "employee_id string, birth_date date")
    office = spark.createDataFrame(list(capacity.items()), "office_id string, capacity long")

    def judge(hires, before):
        return staffing.judge_hires(spark.createDataFrame(hires, columns), spark.createDataFrame(before, columns),
                                    employee, office).collect()

    want = plain_verdicts(people, stored, born, capacity)
    assert {r.employee_id: r.reason for r in judge(people, stored)} == want
    people.sort()
    early = judge(people[:11], stored)
    after = stored + [(r.hire_date, r.employee_id, r.office_id, r.role.strip().lower()) for r in early if r.accepted]
    assert {r.employee_id: r.reason for r in early + judge(people[11:], after)} == want


def most_served(licences, classes, allowed):
    """Size of a largest matching, by augmenting paths."""
    holder = {}

    def place(who, seen):
        for k, c in enumerate(classes):
            if k not in seen and (licences[who], c) in allowed:
                seen.add(k)
                if k not in holder or place(holder[k], seen):
                    holder[k] = who
                    return True
        return False

    return sum(place(who, set()) for who in range(len(licences)))


@pytest.mark.parametrize("seed", range(3))
def test_as_many_drivers_as_possible_get_a_vehicle_they_may_drive(spark, seed):
    rng = random.Random(seed)
    kinds, licences = ["van", "rigid", "semi", "road_train", "odd"], ["B1", "C1", "C", "CE", "?"]
    allowed = {(r.licence, r.vehicle_class) for r in spark.createDataFrame(
        [(a, b) for a in licences for b in kinds], "licence string, vehicle_class string").filter(
        ~rules.licence_too_low(F.col("licence"), F.col("vehicle_class"))).collect()}
    free = [rng.choice(kinds[seed:]) for _ in range(9)]
    needy = [rng.choice(licences) for _ in range(12)]
    vehicle = spark.createDataFrame([(f"F{k}", c) for k, c in enumerate(free)], "plate string, vehicle_class string")
    driver = spark.createDataFrame([(f"E{k:02d}", x, str(k), f"gone{k % 5}") for k, x in enumerate(needy)],
                                   SCHEMAS["driver"])
    found = staffing.reassign_vehicles(driver, vehicle).collect()
    given = [r.new_plate for r in found if r.new_plate]
    assert len(found) == 12 and len(given) == len(set(given)) == most_served(needy, free, allowed)
    assert all((needy[int(r.employee_id[1:])], free[int(r.new_plate[1:])]) in allowed for r in found if r.new_plate)


def test_updated_drivers_are_refused_only_where_no_vehicle_was_left(spark, small):
    changes = jobs.reassign_vehicles(spark, small)
    drivers = jobs.job_store(spark, "reassign_vehicles", small).read("driver")
    refused = rules.rule_licence_class(drivers, jobs.Tables(spark, small).vehicle).filter("not accepted")
    assert {r.employee_id for r in refused.collect()} == {
        r.employee_id for r in changes.filter("new_plate is null").collect()}
    assert drivers.count() == jobs.Tables(spark, small).driver.count()


def test_staff_in_place_is_stored_with_the_accepted_hires(spark, small):
    judged = jobs.onboard_hires(spark, small)
    stored = jobs.job_store(spark, "onboard_hires", small).read("clerk")
    clerks = jobs.Tables(spark, small).clerk
    assert stored.columns == clerks.columns
    assert stored.count() == clerks.distinct().count() - judged.filter("not accepted").count()
