"""Jobs that write tables: new files in a known folder, row counts, and tables stored as folders."""

from __future__ import annotations

import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from haulwise import jobs
from haulwise.plans import rules, workforce
from haulwise.sources.typed_load import typed_lots


@pytest.fixture
def folder(small, tmp_path) -> str:
    for name in os.listdir(small):
        shutil.copy(os.path.join(small, name), tmp_path / name)
    return str(tmp_path)


def test_new_files_in_a_known_folder_are_a_new_batch(spark, folder):
    first = jobs.admit_employees(spark, folder)
    store = jobs.job_store(spark, "admit_employees", folder)
    count = store.read_parts("employee").count()
    assert count == first.filter("accepted").count()
    assert jobs.admit_employees(spark, folder).count() == first.count()
    assert store.read_parts("employee").count() == count
    people = spark.read.parquet(f"{folder}/employee.parquet")
    new = people.filter(F.col("first_name").isNotNull()).limit(1).withColumn("employee_id", F.lit("ZZZZZZ11Z11Z111Z"))
    new = new.withColumn("birth_date", F.lit("1990-01-01").cast("date"))
    people.unionByName(new).write.parquet(f"{folder}/more")
    os.rename(f"{folder}/employee.parquet", f"{folder}/old")
    os.rename(f"{folder}/more", f"{folder}/employee.parquet")
    jobs.admit_employees(spark, folder)
    stored = store.read_parts("employee")
    assert stored.count() == count + 1 and stored.columns == people.columns


def test_first_verdicts_are_not_looked_up_again(spark, folder, capsys):
    judged = jobs.admit_lots(spark, folder)
    judged.explain()
    assert "Join" not in capsys.readouterr().out
    again = jobs.admit_lots(spark, folder)
    assert judged.exceptAll(again).isEmpty() and again.exceptAll(judged).isEmpty()


def test_bonus_keeps_every_payslip_once(spark):
    rows = spark.sql("select date'2022-06-27' pay_date, 'AAA0000001' contract_id, cast(a as decimal(8,2)) amount, "
                     "cast(1 as decimal(7,2)) deductions from values (1000.1), (1000.2), (9000) as t(a)")
    amounts = sorted(float(r.amount) for r in workforce.with_bonus(rows).collect())
    assert amounts == [1300.0, 1300.0, 9000.0]


def test_streams_read_tables_stored_as_folders(spark, folder):
    expected = jobs.attendance_stream_hours(spark, folder).count()
    table = spark.read.parquet(f"{folder}/attendance.parquet")
    os.mkdir(f"{folder}/other")
    table.repartition(2).write.parquet(f"{folder}/other/attendance.parquet")
    assert jobs.attendance_stream_hours(spark, f"{folder}/other").count() == expected > 0


def _micro_batches(spark, job: str, table: str, folder: str) -> int:
    """Run a stream job over a table of five files; the number of micro-batches that it took."""
    rows = spark.read.parquet(f"{folder}/{table}.parquet")
    os.rename(f"{folder}/{table}.parquet", f"{folder}/old")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/old")
    rows.repartition(5).write.parquet(f"{folder}/{table}.parquet")
    assert getattr(jobs, job)(spark, folder).count() > 0
    commits = jobs.job_store(spark, job, folder).root.removeprefix("file:") + "/_checkpoint/commits"
    return sum(name.isdigit() for name in os.listdir(commits))


def test_lots_that_wait_are_admitted_in_one_micro_batch(spark, folder):
    assert _micro_batches(spark, "lot_stream_admission", "lot", folder) == 1


def test_attendance_that_waits_is_counted_in_one_micro_batch(spark, folder):
    assert _micro_batches(spark, "attendance_stream_hours", "attendance", folder) == 1


def test_weights_never_abort_a_load(spark):
    texts = ["12\n", "9" * 38 + ".5", "12.5", "-3"]
    rows = spark.createDataFrame([(str(k), t) for k, t in enumerate(texts)], "waybill string, weight string")
    raw = rows.select("*", F.lit("1").alias("tracking_id"), F.lit("x").alias("goods"),
                      F.lit("2022-01-01").cast("timestamp_ntz").alias("received_at"))
    found = {r.waybill: (r.weight, r.status) for r in typed_lots(raw).collect()}
    assert found == {"0": (None, "bad_weight"), "1": (None, "bad_weight"), "2": (13, "ok"), "3": (-3, "ok")}


def test_nobody_is_renewed_twice(spark, folder):
    first = jobs.renew_contracts(spark, folder, "2023-01-01").filter("status = 'renewed'").count()
    assert first > 0 == jobs.renew_contracts(spark, folder, "2023-06-01").filter("status = 'renewed'").count()
    stored = jobs.job_store(spark, "renew_contracts", folder).read_parts("contract")
    assert stored.count() == stored.select("contract_id").distinct().count() == first


def test_scheduled_requests_keep_their_trips(spark, folder):
    asked = spark.read.parquet(f"{folder}/trip_request.parquet")
    number = asked.count()
    first = {r.request_id: r for r in jobs.dispatch_trips(spark, folder, 1).collect() if r.status == "scheduled"}
    more = asked.limit(1).withColumn("request_id", F.lit("ZZ00000001")).withColumn("weight", F.lit(1).cast("long"))
    asked.unionByName(more).write.parquet(f"{folder}/more")
    os.rename(f"{folder}/trip_request.parquet", f"{folder}/old")
    os.rename(f"{folder}/more", f"{folder}/trip_request.parquet")
    second = {r.request_id: r for r in jobs.dispatch_trips(spark, folder, 1).collect()}
    assert len(second) == number + 1 and all(second[k] == r for k, r in first.items())
    done = sum(r.status == "scheduled" for r in second.values())
    store = jobs.job_store(spark, "dispatch_trips", folder)
    for table, key in (("trip", ["departs_at", "driver_id"]), ("shipment", ["tracking_id"]), ("lot", ["waybill"])):
        rows = store.read_parts(table).select(*key)
        assert rows.count() == rows.distinct().count() == done


def test_lots_are_moved_once_to_meet_their_trips(spark):
    # made-up rows; the shipment came twice, and so did the first lot
    lots = spark.sql("select waybill, tracking_id, cast(weight as bigint) weight, 'tiles' goods, timestamp_ntz'2022-01-03 08:00' "
                     "received_at, 'ok' status from values ('W1', 'T1', 60), ('W1', 'T1', 60), ('W2', 'T1', 50), ('W3', 'T9', 1) "
                     "as t(waybill, tracking_id, weight)")
    shipment = spark.sql("select 'T1' tracking_id, timestamp_ntz'2022-01-03 06:00' departs_at, 'D1' driver_id from range(2)")
    driver = spark.createDataFrame([("D1", "P1")], "employee_id string, plate string")
    vehicle = spark.createDataFrame([("P1", 100)], "plate string, payload int")
    plan = rules.lot_trips(lots, shipment, driver, vehicle)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join LeftOuter, \((\w+)#", plan)[1] == "tracking_id"
    found = rules.rule_trip_payload(lots, shipment, driver, vehicle).collect()
    assert sorted((r.waybill, r.accepted, r.reason) for r in found) == [
        ("W1", True, None), ("W2", False, "overweight"), ("W3", False, "no_vehicle")]
