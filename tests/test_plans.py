"""Plan checks: no job forms a Cartesian product or a nested-loop join, and scans read only the
columns a job uses."""

from __future__ import annotations

import pytest

from haulwise import jobs

from conftest import data_dir

READ_ONLY_JOBS = [
    "office_roster", "driver_vehicles", "available_vehicles", "office_occupancy", "trip_history",
    "latest_contract", "contract_history_intervals", "payroll_by_role_month", "superseded_contract_pay",
    "trip_estimates", "driver_monthly_km", "vehicle_utilisation", "consignee_delivery_stats", "early_deliveries",
    "driver_busy_windows", "driver_double_bookings", "absence_days_by_employee", "late_attendance_report",
    "office_daily_absence", "namesakes", "attendance_anomalies", "hours_worked", "trip_loads", "overloaded_trips",
    "goods_by_supplier", "check_required", "check_width", "check_pattern", "check_domain", "check_class_payload",
    "check_contract_term", "check_date_floor", "check_primary_key", "check_unique", "check_foreign_key",
    "rule_hiring_age", "rule_office_capacity", "rule_salary_floor", "rule_licence_class", "rule_leave_cover",
    "rule_leave_cover_overlap", "rule_attendance_on_leave", "rule_office_delete", "rule_shipments_per_trip",
    "rule_trip_payload", "driver_availability", "next_free_slot", "approx_consignees_per_driver",
    "approx_daily_active_drivers", "approx_lot_weight_quantiles",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cartesian_or_nested_loop_join(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.driver_monthly_km(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<departs_at:timestamp_ntz,driver_id:string,km:decimal(4,0),hours:bigint>" in plan


def test_filters_reach_the_scan(spark):
    plan = _plan(jobs.early_deliveries(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(delivers_at), IsNotNull(departs_at)" in plan
