"""Runnable jobs: each takes a SparkSession and the folder holding the company's
tables (`{folder}/{table}.parquet`) and returns the job's result DataFrame.

Jobs that write tables write them under the shared folder named by the session's
`spark.checkpoint.dir`, in a subfolder per job and input folder, and return the
rows read back from what they wrote.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.plans import (
    admission,
    current,
    estimates,
    fleet,
    intake_audit,
    integrity,
    population,
    reports,
    rules,
    staffing,
    workforce,
)
from haulwise.plans import changes as changes_plan
from haulwise.plans import requests as requests_plan
from haulwise.schema import SCHEMAS, TABLE_ORDER
from haulwise.session import output_root
from haulwise.sources.store import TableStore, committed, content_label, is_folder
from haulwise.sources.tables import Tables
from haulwise.sources.typed_load import typed_attendance, typed_lots
from haulwise.streaming import admission as admission_stream


def job_store(spark: SparkSession, job: str, path: str) -> TableStore:
    """The table store of one job over one input folder."""
    token = hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{output_root(spark)}/haulwise/{job}/{token}")


# ---------------------------------------------------------------- views and reports

def office_roster(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.office_roster(t.clerk, t.office)


def driver_vehicles(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.driver_vehicles(t.driver, t.vehicle)


def available_vehicles(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.available_vehicles(t.vehicle, t.driver)


def office_occupancy(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.office_occupancy(t.clerk, t.office)


def trip_history(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.trip_history(t.trip, t.shipment)


def latest_contract(spark: SparkSession, path: str) -> DataFrame:
    return reports.latest_contract(Tables(spark, path).contract)


def contract_history_intervals(spark: SparkSession, path: str) -> DataFrame:
    return reports.contract_history_intervals(Tables(spark, path).contract)


def payroll_by_role_month(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.payroll_by_role_month(t.payslip, t.contract, t.clerk)


def superseded_contract_pay(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.superseded_contract_pay(t.payslip, t.contract)


def trip_estimates(spark: SparkSession, path: str) -> DataFrame:
    return reports.trip_estimates(Tables(spark, path).trip)


def driver_monthly_km(spark: SparkSession, path: str) -> DataFrame:
    return reports.driver_monthly_km(Tables(spark, path).trip)


def vehicle_utilisation(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.vehicle_utilisation(t.vehicle, t.driver, t.trip)


def consignee_delivery_stats(spark: SparkSession, path: str) -> DataFrame:
    return reports.consignee_delivery_stats(Tables(spark, path).shipment)


def early_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return reports.early_deliveries(Tables(spark, path).shipment)


def driver_busy_windows(spark: SparkSession, path: str) -> DataFrame:
    return reports.driver_busy_windows(Tables(spark, path).trip)


def driver_double_bookings(spark: SparkSession, path: str) -> DataFrame:
    return reports.driver_double_bookings(Tables(spark, path).trip)


def absence_days_by_employee(spark: SparkSession, path: str) -> DataFrame:
    return reports.absence_days_by_employee(Tables(spark, path).absence)


def late_attendance_report(spark: SparkSession, path: str) -> DataFrame:
    return reports.late_attendance_report(Tables(spark, path).attendance)


def office_daily_absence(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.office_daily_absence(t.absence, t.clerk)


def namesakes(spark: SparkSession, path: str) -> DataFrame:
    return reports.namesakes(Tables(spark, path).employee)


def attendance_anomalies(spark: SparkSession, path: str) -> DataFrame:
    return reports.attendance_anomalies(current.current_attendance(Tables(spark, path).attendance))


def hours_worked(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.hours_worked(t.employee, t.clerk, current.current_attendance(t.attendance, counted=False))


def trip_loads(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.trip_loads(current.current_lots(t.lot, counted=False), t.shipment, t.trip, t.driver, t.vehicle)


def overloaded_trips(spark: SparkSession, path: str) -> DataFrame:
    return reports.overloaded_trips(trip_loads(spark, path))


def goods_by_supplier(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.goods_by_supplier(current.current_lots(t.lot, counted=False), t.shipment, t.trip)


def trip_maintenance_due(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.trip_maintenance_due(t.vehicle, t.driver, t.trip, t.maintenance)


def trips_during_stays(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.trips_during_stays(t.trip, t.driver, t.maintenance)


def monthly_statement(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.monthly_statement(t.trip, t.shipment, trip_loads(spark, path), t.payslip, t.maintenance)


# ---------------------------------------------------------------- integrity

def _all_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return Tables(spark, path).as_dict(TABLE_ORDER)


def check_required(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_required(_all_tables(spark, path))


def check_width(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_width(_all_tables(spark, path))


def check_pattern(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_pattern(_all_tables(spark, path))


def check_domain(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_domain(_all_tables(spark, path))


def check_class_payload(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_class_payload(Tables(spark, path).vehicle)


def check_contract_term(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_contract_term(Tables(spark, path).contract)


def check_date_floor(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_date_floor(_all_tables(spark, path))


def check_primary_key(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_primary_key(_all_tables(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_unique(_all_tables(spark, path))


def check_foreign_key(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_foreign_key(_all_tables(spark, path))


def integrity_audit(spark: SparkSession, path: str) -> DataFrame:
    """All checks over all tables; writes the violations and per-table counts."""
    tables = _all_tables(spark, path)
    store = job_store(spark, "integrity_audit", path)
    violations = store.write("violations", integrity.integrity_audit(tables))
    store.write("violation_counts", integrity.violation_counts(tables, violations))
    return violations


def audit_intake(spark: SparkSession, path: str, since: str = "2022-12-01") -> DataFrame:
    """Key and reference violations that rows dated `since` or later cause or cure.

    Writes the violations of the tables without those rows, and with them.
    """
    old, new = intake_audit.split_by_date(_all_tables(spark, path), since)
    store = job_store(spark, "audit_intake", path)
    label = content_label(spark, path, since)
    before = store.read_part("violations_before", label)
    if before is None:
        before = store.add_part("violations_before", integrity.check_primary_key(old).unionByName(
            integrity.check_unique(old)).unionByName(integrity.check_foreign_key(old)), label)
    changes = store.write("changes", intake_audit.audit_intake(old, new))
    store.write("violations", intake_audit.after_changes(before, changes))
    return changes


def populate_company(spark: SparkSession, path: str) -> DataFrame:
    """Load every table under its declared constraints, parents first.

    Writes the stored tables and, for each, a quarantine of refused rows with their reasons.
    Returns for every key whether it is stored, and why not.
    """
    return load_company(job_store(spark, "populate_company", path), _all_tables(spark, path))


def load_company(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Load `tables` into `store` as `populate_company` does, and return its report."""
    versions = {name: tables[name] for name in ("attendance", "lot")}
    tables = tables | {"attendance": current.current_attendance(tables["attendance"], counted=False),
                       "lot": current.current_lots(tables["lot"], counted=False)}
    stored: dict[str, DataFrame] = {}
    reports_by_table = []
    for name in TABLE_ORDER:
        judged = store.write(f"{name}_judged", population.judge_table(
            name, tables[name], stored, _checkpoint, versions.get(name)))
        stored[name] = store.write(name, judged.filter("reason is null").drop("reason"))
        store.write(f"{name}_quarantine", judged.filter("reason is not null"))
        reports_by_table.append(population.key_report(name, judged))
    return reduce(DataFrame.unionByName, reports_by_table)


def admit_intake(company: TableStore, texts: dict[str, DataFrame], batch: str) -> DataFrame:
    """Take rows that arrive as text into a company that `load_company` stored, parents first.

    `texts` holds rows of any tables, every column as text, as `read_text_table`
    returns them. New rows may refer to stored rows and to those accepted before
    them in the same delivery. Accepted rows are added to `{table}_added` and
    refused ones to `{table}_refused`; a delivery sent again under its `batch`
    label adds nothing. Returns every distinct row as JSON, whether it is stored
    and why not.
    """
    stored: dict[str, DataFrame] = {}
    verdicts = []
    for name in TABLE_ORDER:
        added, judged = f"{name}_added", None
        stored[name] = company.read(name)
        if company.has_parts(added):
            stored[name] = stored[name].unionByName(company.read_parts(added))
        if name in texts:
            judged = company.read_part(f"{name}_verdicts", batch)
            if judged is None:
                judged = company.add_part(f"{name}_verdicts", population.judge_text(name, texts[name], stored, _checkpoint), batch)
            new = company.add_part(added, judged.filter("reason is null").drop("reason", "line"), batch)
            company.add_part(f"{name}_refused", judged.filter("reason is not null").select("line", "reason"), batch)
            stored[name] = stored[name].unionByName(new)
            verdicts.append(judged.select(F.lit(name).alias("tbl"), "line", F.col("reason").isNull().alias("stored"), "reason"))
    return reduce(DataFrame.unionByName, verdicts)


# ---------------------------------------------------------------- typed loads and current rows

def load_attendance(spark: SparkSession, path: str) -> DataFrame:
    """Typed attendance; ok rows and the quarantine are written as separate tables."""
    typed = typed_attendance(Tables(spark, path).attendance)
    return _split_write(spark, "load_attendance", path, typed)


def load_lots(spark: SparkSession, path: str) -> DataFrame:
    """Typed lots; ok rows and the quarantine are written as separate tables."""
    typed = typed_lots(Tables(spark, path).lot)
    return _split_write(spark, "load_lots", path, typed)


def _split_write(spark: SparkSession, job: str, path: str, typed: DataFrame) -> DataFrame:
    store = job_store(spark, job, path)
    ok = store.write("typed", typed.filter(F.col("status") == "ok"))
    bad = store.write("quarantine", typed.filter(F.col("status") != "ok"))
    return ok.unionByName(bad)


def dedupe_attendance(spark: SparkSession, path: str) -> DataFrame:
    """Current attendance, written as the next whole version of the current-attendance table."""
    rows = current.current_attendance(Tables(spark, path).attendance)
    return job_store(spark, "dedupe_attendance", path).write("attendance", rows)


def upsert_lots(spark: SparkSession, path: str) -> DataFrame:
    """Current lots, merged by waybill into the stored lot table."""
    from haulwise.plans.changes import LotUpserter

    upserter = LotUpserter(job_store(spark, "upsert_lots", path))
    upserter.merge(typed_lots(Tables(spark, path).lot), batch_id=content_label(spark, f"{path}/lot.parquet"))
    return upserter.materialize()


# ---------------------------------------------------------------- admission rules

def rule_hiring_age(spark: SparkSession, path: str, as_of: str = "2023-01-01") -> DataFrame:
    return rules.rule_hiring_age(Tables(spark, path).employee, as_of)


def rule_single_director(spark: SparkSession, path: str) -> DataFrame:
    return rules.rule_single_director(Tables(spark, path).clerk)


def rule_office_capacity(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return rules.rule_office_capacity(t.clerk, t.office)


def rule_salary_floor(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return rules.rule_salary_floor(t.payslip, t.contract, t.clerk)


def rule_headcount_cap(spark: SparkSession, path: str, cap: int = 40) -> DataFrame:
    return rules.rule_headcount_cap(Tables(spark, path).employee, cap)


def rule_licence_class(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return rules.rule_licence_class(t.driver, t.vehicle)


def rule_leave_cover(spark: SparkSession, path: str, limit: int = 2) -> DataFrame:
    t = Tables(spark, path)
    return rules.rule_leave_cover(t.absence, t.clerk, limit)


def rule_leave_cover_overlap(spark: SparkSession, path: str, limit: int = 2) -> DataFrame:
    t = Tables(spark, path)
    return rules.rule_leave_cover_overlap(t.absence, t.clerk, limit)


def rule_attendance_on_leave(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return rules.rule_attendance_on_leave(t.attendance, t.absence)


def rule_office_delete(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return rules.rule_office_delete(t.office, t.clerk)


def rule_shipments_per_trip(spark: SparkSession, path: str, limit: int = 3) -> DataFrame:
    return rules.rule_shipments_per_trip(Tables(spark, path).shipment, limit)


def rule_trip_payload(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return rules.rule_trip_payload(typed_lots(t.lot), t.shipment, t.driver, t.vehicle, _checkpoint)


# ---------------------------------------------------------------- insert paths

def _admit(spark: SparkSession, job: str, path: str, table: str, rows: DataFrame,
           judge: Callable[[DataFrame, DataFrame | None], DataFrame], *settings: object,
           stored_as: str | None = None) -> DataFrame:
    """Judge new `rows` beside the stored ones; store those accepted and quarantine the others.

    Rows judged by an earlier call keep their verdict and are not stored again.
    `judge` gets the new rows and those accepted before (None at first), and
    returns the new rows' columns with `accepted` and `reason`. Verdicts are
    written first, as one part labelled by the incoming files and the job's
    settings, so a call that was stopped half-way goes on with the same ones.
    Returns the verdict on every distinct row.
    """
    store = job_store(spark, job, path)
    batch = content_label(spark, f"{path}/{table}.parquet", *settings)
    verdicts, rows, first = f"{table}_verdicts", rows.distinct(), False
    judged = store.read_part(verdicts, batch)
    if judged is None:
        known = store.read_parts(verdicts) if store.has_parts(verdicts) else None
        new = rows if known is None else rows.subtract(known.select(*rows.columns))
        judged = store.add_part(verdicts, judge(new, None if known is None else known.filter("accepted")), batch)
        first = known is None
    accepted = judged.filter("accepted").select(*[c for c in SCHEMAS[table].fieldNames() if c in judged.columns])
    if table == "payslip":
        accepted = accepted.withColumns({c: F.round(c, 0) for c in ("amount", "deductions")})
    store.add_part(stored_as or table, accepted, batch)
    store.add_part(f"{table}_quarantine", judged.filter("not accepted"), batch)
    if first:  # no other rows were ever judged
        return judged
    row = F.struct(*rows.columns)
    return store.read_parts(verdicts).withColumn("_row", row).join(rows.select(row.alias("_row")), "_row", "left_semi").drop(
        "_row")


def admit_attendance(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return _admit(spark, "admit_attendance", path, "attendance", typed_attendance(t.attendance), lambda new, stored:
                  admission.admit_attendance(new, t.clerk, t.absence, stored)).drop("status")


def admit_clerks(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return _admit(spark, "admit_clerks", path, "clerk", t.clerk, lambda new, stored:
                  admission.admit_clerks(new, t.office, stored))


def admit_payslips(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return _admit(spark, "admit_payslips", path, "payslip", t.payslip, lambda new, stored:
                  admission.admit_payslips(new, t.contract, t.clerk, stored))


def admit_employees(spark: SparkSession, path: str, as_of: str = "2023-01-01") -> DataFrame:
    return _admit(spark, "admit_employees", path, "employee", Tables(spark, path).employee, lambda new, stored:
                  admission.admit_employees(new, None if stored is None else {"employee": stored}, as_of), as_of)


def admit_shipments(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return _admit(spark, "admit_shipments", path, "shipment", t.shipment, lambda new, stored:
                  admission.admit_shipments(new, t.trip, stored=stored))


def admit_consignees(spark: SparkSession, path: str) -> DataFrame:
    return _admit(spark, "admit_consignees", path, "consignee", Tables(spark, path).consignee, admission.admit_consignees)


def admit_drivers(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return _admit(spark, "admit_drivers", path, "driver", t.driver, lambda new, stored:
                  admission.admit_drivers(new, t.employee, t.vehicle, _checkpoint, stored))


def admit_contracts(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return _admit(spark, "admit_contracts", path, "contract", t.contract, lambda new, stored:
                  admission.admit_contracts(new, t.employee, stored))


def admit_vehicles(spark: SparkSession, path: str) -> DataFrame:
    return _admit(spark, "admit_vehicles", path, "vehicle", Tables(spark, path).vehicle, admission.admit_vehicles)


def admit_trips(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return _admit(spark, "admit_trips", path, "trip", t.trip, lambda new, stored:
                  admission.admit_trips(new, t.driver, stored))


def admit_absences(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return _admit(spark, "admit_absences", path, "absence", t.absence, lambda new, stored:
                  admission.admit_absences(new, t.employee, t.clerk, stored))


def admit_maintenance(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return _admit(spark, "admit_maintenance", path, "maintenance", t.maintenance, lambda new, stored:
                  admission.admit_maintenance(new, t.vehicle, stored)).drop("cost")


def admit_lots(spark: SparkSession, path: str) -> DataFrame:
    """Admit lots; accepted ones replace the stored version of their waybill, of which the table `lot` has the last."""
    t = Tables(spark, path)
    judged = _admit(spark, "admit_lots", path, "lot", typed_lots(t.lot), lambda new, stored:
                    admission.admit_lots(new, t.shipment, t.driver, t.vehicle, stored, _checkpoint), stored_as="lot_versions")
    store = job_store(spark, "admit_lots", path)
    store.write("lot", admission.current_versions(store.read_parts("lot_versions")))
    return judged.select("waybill", "tracking_id", "weight", "goods", "received_at", "accepted", "reason")


# ---------------------------------------------------------------- staff operations

def _checkpoint(d: DataFrame) -> DataFrame:
    """Cut lineage between rounds of an iterative job by writing to the checkpoint folder."""
    return d.checkpoint(eager=True)


def _write_tables(store: TableStore, tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        store.write(name, df)


def elect_director(spark: SparkSession, path: str) -> DataFrame:
    """Elect the director; writes the updated clerk table."""
    t = Tables(spark, path)
    store = job_store(spark, "elect_director", path)
    changes = store.write("changes", workforce.elect_director(t.clerk, t.contract))
    store.write("clerk", workforce.with_roles(t.clerk, changes))
    return changes


def promote_secretaries(spark: SparkSession, path: str) -> DataFrame:
    """Promote eligible secretaries; writes the updated clerk table."""
    t = Tables(spark, path)
    store = job_store(spark, "promote_secretaries", path)
    judged = store.write("requests", workforce.promote_secretaries(t.employee, t.clerk, t.contract))
    promoted = judged.filter(F.col("status") == "promoted").select(
        "employee_id", F.lit("manager").alias("new_role"))
    store.write("clerk", workforce.with_roles(t.clerk, promoted))
    return judged


def dismiss_employees(spark: SparkSession, path: str) -> DataFrame:
    """Judge a dismissal of every employee; writes the tables remaining after all allowed dismissals."""
    tables = _all_tables(spark, path)
    store = job_store(spark, "dismiss_employees", path)
    judged = store.write("requests", workforce.dismiss_employees(tables))
    _write_tables(store, workforce.remaining_after_dismissal(tables, judged))
    return judged


def cascade_delete_vehicles(spark: SparkSession, path: str) -> DataFrame:
    """Judge the deletion of every vehicle; writes the tables remaining after deleting them."""
    tables = _all_tables(spark, path)
    store = job_store(spark, "cascade_delete_vehicles", path)
    judged = store.write("requests", fleet.cascade_delete_vehicles(
        tables["vehicle"], tables["driver"], tables["trip"], tables["shipment"], tables["lot"]))
    _write_tables(store, fleet.remaining_after_vehicle_deletion(tables, judged.select("plate")))
    return judged


def seasonal_bonus(spark: SparkSession, path: str, year: int = 2022) -> DataFrame:
    """Raise June and December pay of `year`; writes a new payslip table."""
    payslip = Tables(spark, path).payslip
    store = job_store(spark, "seasonal_bonus", path)
    bonus = store.write("bonus", workforce.seasonal_bonus(payslip, year))
    store.write("payslip", workforce.with_bonus(payslip, year))
    return bonus


def renew_contracts(spark: SparkSession, path: str, as_of: str = "2023-01-01") -> DataFrame:
    """Renew clerks' non-permanent contracts; appends the new contracts as a new part of the contract table.

    Contracts that earlier calls added count as well, so nobody is renewed twice and no code is given twice.
    """
    t = Tables(spark, path)
    store = job_store(spark, "renew_contracts", path)
    batch = content_label(spark, f"{path}/contract.parquet", as_of)
    renewals = store.read_part("renewals", batch)
    if renewals is None:
        contracts = t.contract.unionByName(store.read_parts("contract")) if store.has_parts("contract") else t.contract
        renewals = store.add_part("renewals", workforce.renew_contracts(t.clerk, contracts, as_of, _checkpoint), batch)
    store.add_part("contract", workforce.new_contract_rows(renewals), batch)
    return renewals


def onboard_hires(spark: SparkSession, path: str, since: str = "2020-01-01") -> DataFrame:
    """Judge clerks hired on or after `since` beside all others; writes the staff in place and the refused hires."""
    t = Tables(spark, path)
    store = job_store(spark, "onboard_hires", path)
    clerks = staffing.with_hire_date(t.clerk, t.contract)
    new = F.coalesce(F.col("hire_date") >= F.lit(since).cast("date"), F.lit(False))
    stored = clerks.filter(~new)
    judged = store.write("hires", staffing.judge_hires(clerks.filter(new), stored, t.employee, t.office, _checkpoint))
    store.write("clerk", stored.unionByName(judged.filter("accepted").select(*clerks.columns)).select(*t.clerk.columns))
    store.write("clerk_quarantine", judged.filter("not accepted"))
    return judged.select("employee_id", "hire_date", "office_id", "role", "accepted", "reason")


def reassign_vehicles(spark: SparkSession, path: str) -> DataFrame:
    """Give drivers who may not drive their vehicle a free one; writes the updated driver table."""
    t = Tables(spark, path)
    store = job_store(spark, "reassign_vehicles", path)
    changes = store.write("changes", staffing.reassign_vehicles(t.driver, t.vehicle, _checkpoint))
    store.write("driver", staffing.with_new_plates(t.driver, changes))
    return changes


def staff_requests(spark: SparkSession, path: str) -> DataFrame:
    """Work through the requests for named people; writes the tables as they are afterwards."""
    names = [t for t in TABLE_ORDER if t not in ("office", "vehicle")]
    tables = Tables(spark, path).as_dict(names)
    requests = spark.read.parquet(f"{path}/staff_request.parquet")
    store = job_store(spark, "staff_requests", path)
    judged = store.write("requests", requests_plan.staff_requests(
        requests, tables["employee"], tables["clerk"], tables["contract"], _checkpoint))
    _write_tables(store, requests_plan.after_requests(tables, judged, _checkpoint))
    return judged.select("request_id", "action", "employee_id", "status")


def normalize_vocabularies(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite vocabulary columns to canonical spelling; writes each updated table."""
    t = Tables(spark, path)
    tables = t.as_dict(["clerk", "vehicle", "driver", "contract"])
    store = job_store(spark, "normalize_vocabularies", path)
    changes = store.write("changes", changes_plan.vocabulary_changes(tables))
    _write_tables(store, {name: changes_plan.normalize_table(name, df) for name, df in tables.items()})
    return changes


# ---------------------------------------------------------------- fleet and dispatch

def driver_availability(spark: SparkSession, path: str, year: int = 2022) -> DataFrame:
    t = Tables(spark, path)
    return fleet.driver_availability(t.driver, t.trip, year)


def next_free_slot(spark: SparkSession, path: str, year: int = 2022) -> DataFrame:
    t = Tables(spark, path)
    return fleet.next_free_slot(fleet.monthly_requests(t.driver, year), t.trip)


def assign_tracking_ids(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return fleet.assign_tracking_ids(t.trip, t.shipment, _checkpoint)


# ---------------------------------------------------------------- estimates

def approx_consignees_per_driver(spark: SparkSession, path: str) -> DataFrame:
    return estimates.approx_consignees_per_driver(Tables(spark, path).shipment)


def approx_daily_active_drivers(spark: SparkSession, path: str) -> DataFrame:
    return estimates.approx_daily_active_drivers(Tables(spark, path).trip)


def approx_lot_weight_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return estimates.approx_lot_weight_quantiles(current.current_lots(Tables(spark, path).lot))


def heavy_consignees(spark: SparkSession, path: str) -> DataFrame:
    return estimates.heavy_consignees(Tables(spark, path).shipment)


def learn_trip_hours(spark: SparkSession, path: str) -> DataFrame:
    return estimates.learn_trip_hours(Tables(spark, path).trip)


def learn_delivery_lead(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return estimates.learn_delivery_lead(t.trip, t.shipment)


# ---------------------------------------------------------------- streams

def _table_stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A table's files as a stream, whether it is stored as one file or as a folder of files.

    All files that have arrived since the last call make up one micro-batch:
    each batch goes through the whole state, so one for each file would cost
    the square of their number.
    """
    if is_folder(spark, f"{path}/{table}.parquet"):
        return admission_stream.read_stream(spark, f"{path}/{table}.parquet", table)
    return admission_stream.read_stream(spark, path, table, file_glob=f"{table}.parquet")


def lot_stream_admission(spark: SparkSession, path: str) -> DataFrame:
    """Admit the lot table read as a stream; writes accepted lots and the quarantine."""
    t = Tables(spark, path)
    store = job_store(spark, "lot_stream_admission", path)
    lots = _table_stream(spark, path, "lot")
    verdicts = admission_stream.lot_stream_admission(lots, t.shipment, t.driver, t.vehicle,
                                                     f"{store.root}/verdicts", f"{store.root}/_checkpoint")
    accepted = store.write("lot", verdicts.filter(F.col("accepted")))
    return accepted.unionByName(store.write("lot_quarantine", verdicts.filter(~F.col("accepted"))))


def attendance_stream_hours(spark: SparkSession, path: str) -> DataFrame:
    """Worked hours per clerk and day, kept current from the attendance table read as a stream."""
    store = job_store(spark, "attendance_stream_hours", path)
    rows = _table_stream(spark, path, "attendance")
    return admission_stream.attendance_stream_hours(rows, f"{store.root}/current", f"{store.root}/_checkpoint")


# ---------------------------------------------------------------- everything, resumable

# Each step with the tables it runs over: the folder's own, or the company as loaded from them.
RUN_STEPS = [
    ("load_attendance", load_attendance, "folder"),
    ("load_lots", load_lots, "folder"),
    ("integrity_audit", integrity_audit, "folder"),
    ("populate_company", populate_company, "folder"),
    ("admit_clerks", admit_clerks, "company"),
    ("admit_drivers", admit_drivers, "company"),
    ("admit_payslips", admit_payslips, "company"),
    ("admit_attendance", admit_attendance, "company"),
    ("rule_trip_payload", rule_trip_payload, "company"),
    ("hours_worked", hours_worked, "company"),
    ("payroll_by_role_month", payroll_by_role_month, "company"),
    ("trip_loads", trip_loads, "company"),
    ("vehicle_utilisation", vehicle_utilisation, "company"),
    ("office_occupancy", office_occupancy, "company"),
    ("driver_availability", driver_availability, "company"),
]


def _company_folder(spark: SparkSession, path: str, target: str) -> str:
    """The tables that `populate_company` stored for `path`, as a folder that other jobs can run over."""
    store = job_store(spark, "populate_company", path)
    for name in TABLE_ORDER:
        if not committed(spark, f"{target}/{name}.parquet"):
            rows = store.read(name)
            if name == "attendance":
                rows = rows.withColumns({c: F.date_format(c, "yyyy-MM-dd H:mm") for c in ("clock_in", "clock_out")})
            rows.write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    return target


def run_all_jobs(spark: SparkSession, path: str, steps: list[str] | None = None) -> DataFrame:
    """Load, validate, admit and report over all tables in dependency order.

    The tables are loaded under their declared constraints first; admission
    rules and reports then run over what was stored. Each step's result is
    written under a label of the folder's files. A step with a result for these
    files is skipped, so after a stop the same call goes on with the first
    unfinished step, and new or changed files are worked through anew. Returns
    one row per step: its name, whether it ran now or was already done, its row
    count and where its results lie. `steps` limits the run to those steps (in
    dependency order).
    """
    store = job_store(spark, "run_all_jobs", path)
    label = content_label(spark, path)
    report = []
    for name, step, over in RUN_STEPS:
        if steps is not None and name not in steps:
            continue
        result, status = store.read_part(name, label), "done_before"
        if result is None:
            if over == "company" and not job_store(spark, "populate_company", path).exists(TABLE_ORDER[-1]):
                populate_company(spark, path)
            source = path if over == "folder" else _company_folder(spark, path, f"{store.root}/company-{label}")
            result, status = store.add_part(name, step(spark, source), label), "ran"
        report.append((name, status, result.count(), f"{store.root}/{name}"))
    return spark.createDataFrame(report, "step string, status string, row_count long, location string")


def rule_workshop_capacity(spark: SparkSession, path: str) -> DataFrame:
    """Judge every workshop stay by the stays that its workshop already has on its start day."""
    stays = spark.read.parquet(f"{path}/maintenance.parquet").withColumnRenamed("invoice_id", "stay_id")
    return rules.rule_workshop_capacity(stays)


def dispatch_trips(spark: SparkSession, path: str, horizon_days: int = 7) -> DataFrame:
    """Schedule the requested trips; appends the new trip, shipment and lot rows as new parts."""
    t = Tables(spark, path)
    store = job_store(spark, "dispatch_trips", path)
    requests = spark.read.parquet(f"{path}/trip_request.parquet").withColumnRenamed("departs_at", "wanted_at")
    batch = content_label(spark, f"{path}/trip_request.parquet", horizon_days)
    schedule = store.read_part("schedule", batch)
    if schedule is None:
        before = store.read_parts("schedule").filter("status = 'scheduled'") if store.has_parts("schedule") else None
        trips, asked = t.trip, requests
        if before is not None:  # requests that earlier calls scheduled keep their trips
            trips = trips.unionByName(store.read_parts("trip"))
            asked = requests.join(before.select("request_id"), "request_id", "left_anti")
        schedule = store.add_part("schedule", fleet.dispatch_trips(asked, t.driver, t.vehicle, trips, horizon_days), batch)
    shipments, lots = (stored.unionByName(store.read_parts(n)) if store.has_parts(n) else stored
                       for n, stored in (("shipment", t.shipment), ("lot", t.lot)))
    if not store.has_part("lot", batch):
        new = fleet.dispatch_outputs(requests, schedule, shipments, lots, checkpoint=_checkpoint)
        for name in ["trip", "shipment", "lot"]:
            store.add_part(name, new[name], batch)
    scheduled = store.read_parts("schedule").join(requests.select("request_id"), "request_id", "left_semi")
    order = F.struct((F.col("status") == "scheduled").alias("done"), *[F.col(c) for c in schedule.columns[1:]])
    last = scheduled.groupBy("request_id").agg(F.max(order).alias("last"))
    return last.select("request_id", *[F.col(f"last.{c}").alias(c) for c in schedule.columns[1:]])
