"""Read-only reports over the company's tables.

Each function takes DataFrames and returns a DataFrame plan; nothing runs until
the caller acts on it. Fact tables (trip, shipment, lot, attendance, payslip) are
pre-aggregated on their own keys before any join, so hot keys (one shipment
carries a tenth of all lots) are combined map-side instead of being shuffled row
by row into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwise.functions.columns import (
    blocked_until,
    day_hours,
    hours_fraction,
    month_start,
    norm_contract_type,
    norm_goods,
    norm_lower,
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    micros_between,
    whole_units,
)
from haulwise.operators.intervals import explode_days, merge_intervals

TRIP_KEY = ["departs_at", "driver_id"]


# ---------------------------------------------------------------- the five views

def office_roster(clerk: DataFrame, office: DataFrame) -> DataFrame:
    """Each clerk with their office and its capacity; clerks of unknown offices are absent."""
    return (clerk.select("employee_id", "office_id").distinct()
            .join(office.select("office_id", "capacity"), "office_id")
            .select("employee_id", "office_id", "capacity"))


def driver_vehicles(driver: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Each driver with licence number and the plate of an existing vehicle."""
    plates = vehicle.select("plate").distinct()
    return (driver.select("employee_id", "licence_no", "plate").distinct()
            .join(plates, "plate", "left_semi")
            .select("employee_id", "licence_no", "plate"))


def available_vehicles(vehicle: DataFrame, driver: DataFrame) -> DataFrame:
    """Vehicles no driver holds (a set difference on plate, written as an anti join)."""
    return (vehicle.select("plate", "vehicle_class", "make").distinct()
            .join(driver.select("plate"), "plate", "left_anti"))


def office_occupancy(clerk: DataFrame, office: DataFrame) -> DataFrame:
    """Distinct clerks per known office; empty offices are absent."""
    return (clerk.select("office_id", "employee_id").distinct()
            .join(office.select("office_id"), "office_id", "left_semi")
            .groupBy("office_id").agg(F.count(F.lit(1)).alias("headcount")))


def trip_history(trip: DataFrame, shipment: DataFrame) -> DataFrame:
    """One row per distinct shipment of a known trip, holding the trip's key."""
    return (shipment.distinct()
            .join(trip.select(*TRIP_KEY), TRIP_KEY, "left_semi")
            .select(*TRIP_KEY))


# ---------------------------------------------------------------- contracts and pay

def latest_contract(contract: DataFrame) -> DataFrame:
    """Each employee's current contract: newest start date, then greatest contract id."""
    pick = F.max(F.struct("start_date", "contract_id", "term_years", "contract_type"))
    return (contract.groupBy("employee_id").agg(pick.alias("c"))
            .select("employee_id", F.col("c.contract_id").alias("contract_id"),
                    norm_contract_type("c.contract_type").alias("contract_type"),
                    F.col("c.term_years").alias("term_years"), F.col("c.start_date").alias("start_date")))


def contract_history_intervals(contract: DataFrame) -> DataFrame:
    """Contracts as validity intervals per employee; the newest is open-ended."""
    pairs = (contract.distinct().groupBy("employee_id", "contract_id")
             .agg(F.min(F.struct("start_date", norm_contract_type("contract_type").alias("t"))).alias("c"))
             .select("employee_id", "contract_id", F.col("c.start_date").alias("valid_from"),
                     F.col("c.t").alias("contract_type")))
    w = Window.partitionBy("employee_id").orderBy("valid_from", "contract_id")
    nxt = F.lead("valid_from").over(w)
    return pairs.select(
        "employee_id", "contract_id", "contract_type", "valid_from",
        F.date_sub(nxt, 1).alias("valid_to"), nxt.isNull().alias("is_current"))


def clerk_roles(clerk: DataFrame) -> DataFrame:
    """Each clerk's role, trimmed and lower-cased; with several roles the smallest."""
    return clerk.groupBy("employee_id").agg(F.min(norm_lower("role")).alias("role"))


def payroll_by_role_month(payslip: DataFrame, contract: DataFrame, clerk: DataFrame) -> DataFrame:
    """Pay and deductions per pay month and staff role ('none' for non-clerks)."""
    owners = contract.select("contract_id", "employee_id").distinct()
    slips = (payslip.distinct()
             .groupBy(month_start("pay_date").alias("pay_month"), "contract_id")
             .agg(F.count(F.lit(1)).alias("slips"), F.sum("amount").alias("amount"),
                  F.sum("deductions").alias("deductions")))
    joined = (slips.join(owners, "contract_id", "left")
              .join(clerk_roles(clerk), "employee_id", "left")
              .withColumn("role", F.coalesce("role", F.lit("none"))))
    return (joined.groupBy("pay_month", "role")
            .agg(F.sum("slips").alias("slips"),
                 F.sum("amount").cast("decimal(20,2)").alias("amount"),
                 F.sum("deductions").cast("decimal(20,2)").alias("deductions")))


def contract_validity(contract: DataFrame) -> DataFrame:
    """Per employee and distinct start day, the contract current from that day until the next start."""
    starts = (contract.select("employee_id", "start_date", "contract_id").distinct()
              .groupBy("employee_id", "start_date").agg(F.max("contract_id").alias("current_contract_id")))
    w = Window.partitionBy("employee_id").orderBy("start_date")
    return starts.withColumn("until", F.date_sub(F.lead("start_date").over(w), 1))


def superseded_contract_pay(payslip: DataFrame, contract: DataFrame) -> DataFrame:
    """Pay booked on a contract that a newer contract had already replaced by the pay date."""
    booked = (payslip.select("pay_date", "contract_id").distinct()
              .join(contract.select("contract_id", "employee_id", F.col("start_date").alias("booked_start"))
                    .distinct(), "contract_id"))
    validity = contract_validity(contract).select(
        "employee_id", F.col("start_date").alias("current_start"), "until", "current_contract_id")
    in_force = (F.col("current_start") <= F.col("pay_date")) & \
        (F.col("until").isNull() | (F.col("pay_date") <= F.col("until")))
    current = booked.join(validity, "employee_id").filter(in_force)
    return (current.filter(F.col("current_start") > F.col("booked_start"))
            .select("pay_date", "contract_id", "employee_id", "current_contract_id").distinct())


# ---------------------------------------------------------------- trips and loads

def trip_vehicle_payload(driver: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Per driver id: the payload of the vehicle their driver row holds (smallest when several)."""
    return (driver.select(F.col("employee_id").alias("driver_id"), "plate").distinct()
            .join(vehicle.select("plate", "payload"), "plate")
            .groupBy("driver_id").agg(F.min("payload").cast("long").alias("payload")))


def lot_totals_by_trip(lots: DataFrame, shipment: DataFrame, trip: DataFrame,
                       extra: list | None = None) -> DataFrame:
    """Lot count and weight per trip (and `extra` lot columns), lots pre-aggregated per shipment first."""
    extra = extra or []
    per_shipment = (lots.groupBy("tracking_id", *extra)
                    .agg(F.count(F.lit(1)).alias("lots"), F.sum("weight").alias("total_weight")))
    # copies are dropped where the two tables meet
    ship_trips = (shipment.select("tracking_id", *TRIP_KEY).repartition(*TRIP_KEY).distinct()
                  .join(trip.select(*TRIP_KEY, "supplier_id").repartition(*TRIP_KEY).distinct(), TRIP_KEY))
    return per_shipment.join(ship_trips, "tracking_id")


def trip_loads(lots: DataFrame, shipment: DataFrame, trip: DataFrame, driver: DataFrame,
               vehicle: DataFrame) -> DataFrame:
    """Total lot weight on each loaded trip against the payload of the driver's vehicle."""
    totals = (lot_totals_by_trip(lots, shipment, trip)
              .groupBy(*TRIP_KEY).agg(F.sum("lots").alias("lots"),
                                      F.sum("total_weight").cast("long").alias("total_weight")))
    out = totals.join(trip_vehicle_payload(driver, vehicle), "driver_id", "left")
    ratio = F.when(F.col("payload") != 0, F.col("total_weight") / F.col("payload"))
    return out.select(*TRIP_KEY, "lots", "total_weight", "payload", ratio.alias("load_ratio"))


def overloaded_trips(loads: DataFrame) -> DataFrame:
    """Trips whose load reaches or exceeds the payload (a full load is refused by admission)."""
    return (loads.filter(F.col("payload").isNotNull() & (F.col("total_weight") >= F.col("payload")))
            .select(*TRIP_KEY, "payload", "total_weight",
                    (F.col("total_weight") - F.col("payload")).alias("excess")))


def goods_by_supplier(lots: DataFrame, shipment: DataFrame, trip: DataFrame) -> DataFrame:
    """Lots and weight per supplier and kind of goods."""
    lots = lots.withColumn("goods", norm_goods("goods"))
    per = lot_totals_by_trip(lots, shipment, trip, extra=["goods"])
    return (per.groupBy("supplier_id", "goods")
            .agg(F.sum("lots").alias("lots"), F.sum("total_weight").cast("long").alias("total_weight")))


def driver_monthly_km(trip: DataFrame) -> DataFrame:
    return (trip.groupBy("driver_id", month_start("departs_at").alias("trip_month"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("km").cast("long").alias("km"),
                 F.sum("hours").cast("long").alias("hours")))


def vehicle_utilisation(vehicle: DataFrame, driver: DataFrame, trip: DataFrame) -> DataFrame:
    """Per vehicle: drivers holding it, their trips, distance and distinct days on the road."""
    holders = driver.select("plate", F.col("employee_id").alias("driver_id")).distinct()
    daily = (trip.groupBy("driver_id", F.to_date("departs_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("trips"), F.sum("km").alias("km")))
    per_plate_day = (daily.join(holders, "driver_id")
                     .groupBy("plate", "day").agg(F.sum("trips").alias("trips"), F.sum("km").alias("km")))
    usage = per_plate_day.groupBy("plate").agg(
        F.sum("trips").alias("trips"), F.sum("km").cast("long").alias("km"),
        F.count(F.lit(1)).alias("active_days"))
    drivers = holders.groupBy("plate").agg(F.count(F.lit(1)).alias("drivers"))
    plates = vehicle.select("plate").distinct()
    return (plates.join(drivers, "plate", "left").join(usage, "plate", "left")
            .select("plate", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                               for c in ["drivers", "trips", "km", "active_days"]]))


def last_stays(maintenance: DataFrame) -> DataFrame:
    """Per plate, the last day of its latest workshop stay; stays that end before they start don't count."""
    return (maintenance.filter(F.col("end_date") >= F.col("start_date"))
            .groupBy("plate").agg(F.max("end_date").alias("last_stay_end")))


def trip_maintenance_due(vehicle: DataFrame, driver: DataFrame, trip: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Per vehicle: trips and distance on days after its last workshop stay, or all of them without a stay."""
    holders = driver.select("plate", F.col("employee_id").alias("driver_id")).distinct()
    daily = (trip.groupBy("driver_id", F.to_date("departs_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("trips"), F.sum("km").alias("km")))
    stays = last_stays(maintenance)
    usage = (daily.join(holders, "driver_id").join(stays, "plate", "left")
             .filter(F.col("last_stay_end").isNull() | (F.col("day") > F.col("last_stay_end")))
             .groupBy("plate").agg(F.sum("trips").alias("trips"), F.sum("km").alias("km")))
    return (vehicle.select("plate").distinct().join(stays, "plate", "left").join(usage, "plate", "left")
            .select("plate", "last_stay_end", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["trips", "km"]]))


def trips_during_stays(trip: DataFrame, driver: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Trips and workshop stays of the driver's vehicle that share days, and how many days they share."""
    holders = driver.select("plate", F.col("employee_id").alias("driver_id")).distinct()
    trips = trip.select(*TRIP_KEY, F.to_date("departs_at").alias("first_day"),
                        F.to_date(F.timestamp_add("HOUR", F.col("hours"), F.col("departs_at"))).alias("last_day"))
    stays = (maintenance.filter(F.col("end_date") >= F.col("start_date"))
             .select("invoice_id", "plate", "start_date", "end_date").distinct())
    # vehicle and day meet, so a vehicle's trips are not compared with all its stays
    held = explode_days(trips.join(holders, "driver_id"), "first_day", "last_day")
    shut = explode_days(stays, "start_date", "end_date")
    return held.join(shut, ["plate", "day"]).groupBy(*TRIP_KEY, "invoice_id", "plate", "start_date", "end_date").agg(
        F.count(F.lit(1)).alias("clash_days")).select(*TRIP_KEY, "invoice_id", "plate", "clash_days")


def monthly_statement(trip: DataFrame, shipment: DataFrame, loads: DataFrame, payslip: DataFrame,
                      maintenance: DataFrame) -> DataFrame:
    """Per month: trips, distance, shipments and weight by departure, pay by pay date, workshop costs by start.

    `loads` is the result of `trip_loads`. Each source is reduced to its months
    before they are put together.
    """
    def monthly(rows: DataFrame, day: str, **figures: Column) -> DataFrame:
        return rows.groupBy(month_start(day).alias("month")).agg(*[v.alias(k) for k, v in figures.items()])

    known = shipment.distinct().join(trip.select(*TRIP_KEY), TRIP_KEY, "left_semi")
    parts = [
        monthly(trip, "departs_at", trips=F.count(F.lit(1)), km=F.sum("km")),
        monthly(known, "departs_at", shipments=F.count(F.lit(1))),
        monthly(loads, "departs_at", weight=F.sum("total_weight")),
        monthly(payslip.distinct(), "pay_date", pay=F.sum("amount")),
        monthly(maintenance.distinct(), "start_date", upkeep=F.sum("cost")),
    ]
    months = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("month")
    types = {"trips": "long", "km": "long", "shipments": "long", "weight": "long", "pay": "decimal(20,2)",
             "upkeep": "long"}
    return months.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in types.items()])


def trip_estimates(trip: DataFrame) -> DataFrame:
    """Stops and hours estimated from distance, against what was planned."""
    est_stops = F.floor(F.col("km") / 300).cast("long")
    est_hours = F.floor(F.col("km") / 90).cast("long")
    return trip.select(*TRIP_KEY, "km", est_stops.alias("est_stops"), est_hours.alias("est_hours"),
                       (F.col("stops") == est_stops).alias("stops_match"),
                       (F.col("hours") == est_hours).alias("hours_match"))


def consignee_delivery_stats(shipment: DataFrame) -> DataFrame:
    lead = micros_between("departs_at", "delivers_at").cast("decimal(38,0)")
    agg = (shipment.distinct().groupBy("consignee_id")
           .agg(F.count(F.lit(1)).alias("shipments"), F.sum(lead).alias("_micros"),
                F.sum(F.when(F.col("delivers_at") < F.col("departs_at"), 1).otherwise(0)).cast("long")
                .alias("early")))
    avg = F.col("_micros").cast("double") / (F.col("shipments") * F.lit(float(MICROS_PER_HOUR)))
    return agg.select("consignee_id", "shipments", avg.alias("avg_lead_hours"), "early")


def early_deliveries(shipment: DataFrame) -> DataFrame:
    return (shipment.filter(F.col("delivers_at") < F.col("departs_at"))
            .select("tracking_id", *TRIP_KEY, "delivers_at").distinct()
            .withColumn("hours_early", hours_fraction("delivers_at", "departs_at")))


def driver_busy_windows(trip: DataFrame) -> DataFrame:
    """Each driver's trip-plus-rest windows merged into maximal busy periods."""
    windows = trip.select("driver_id", F.col("departs_at").alias("window_start"),
                          blocked_until("departs_at", "hours").alias("window_end"))
    return merge_intervals(windows, ["driver_id"], "window_start", "window_end", count_as="trips") \
        .select("driver_id", "window_start", "window_end", "trips")


def driver_double_bookings(trip: DataFrame) -> DataFrame:
    """Pairs of one driver's trips whose blocked windows share an instant.

    The first trip's window is exploded into the days it covers; the second trip
    is keyed by its departure day. A pair overlaps exactly when the second
    departure lies inside the first window, so each pair meets in one bucket
    only and no pairs outside the overlap are ever formed.
    """
    first = explode_days(
        trip.select("driver_id", F.col("departs_at").alias("first_departs"),
                    blocked_until("departs_at", "hours").alias("first_end")),
        "first_departs", "first_end")
    second = trip.select("driver_id", F.col("departs_at").alias("second_departs"),
                         blocked_until("departs_at", "hours").alias("second_end"),
                         F.to_date("departs_at").alias("day"))
    pairs = first.join(second, ["driver_id", "day"]).filter(
        (F.col("second_departs") > F.col("first_departs")) & (F.col("second_departs") <= F.col("first_end")))
    end = F.least("first_end", "second_end")
    minutes = whole_units("second_departs", end, MICROS_PER_MINUTE)
    return pairs.select("driver_id", "first_departs", "second_departs", minutes.alias("overlap_minutes"))


# ---------------------------------------------------------------- staff time

def absence_days_by_employee(absence: DataFrame) -> DataFrame:
    """Leave periods, reversed periods, distinct days on leave and leave pay per employee."""
    rows = absence.distinct()
    counts = rows.groupBy("employee_id").agg(
        F.sum(F.when(F.col("end_date") >= F.col("start_date"), 1).otherwise(0)).cast("long").alias("periods"),
        F.sum(F.when(F.col("end_date") < F.col("start_date"), 1).otherwise(0)).cast("long").alias("reversed"),
        F.sum("pay").cast("long").alias("paid"))
    days = (explode_days(rows.filter(F.col("end_date") >= F.col("start_date")), "start_date", "end_date")
            .select("employee_id", "day").distinct().groupBy("employee_id").agg(F.count(F.lit(1)).alias("days")))
    return (counts.join(days, "employee_id", "left")
            .select("employee_id", "periods", "reversed", F.coalesce("days", F.lit(0)).alias("days"), "paid"))


def attendance_anomalies(current: DataFrame) -> DataFrame:
    """Attendance days with a missing, reversed, very short or misdated clock time."""
    cin, cout = F.col("clock_in"), F.col("clock_out")
    micros = micros_between(cin, cout)
    flags = {
        "missing_in": cin.isNull(),
        "missing_out": cout.isNull(),
        "out_before_in": F.coalesce(cout < cin, F.lit(False)),
        "short_stay": F.coalesce((micros >= 0) & (micros < MICROS_PER_HOUR), F.lit(False)),
        "wrong_day": F.coalesce(F.to_date(cin) != F.col("work_date"), F.lit(False)),
    }
    out = current.select("work_date", "employee_id", *[v.alias(k) for k, v in flags.items()])
    any_flag = F.lit(False)
    for k in flags:
        any_flag = any_flag | F.col(k)
    return out.filter(any_flag)


def late_attendance_report(attendance: DataFrame) -> DataFrame:
    """Per work day: rows received, rows two or more days late, and the longest delay in days."""
    day_start = F.col("work_date").cast("timestamp_ntz")
    late = F.col("received_at") >= F.date_add("work_date", 2).cast("timestamp_ntz")
    delay = whole_units(day_start, "received_at", MICROS_PER_DAY)
    return (attendance.distinct().groupBy("work_date")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_rows"),
                 F.max(delay).alias("max_delay_days")))


def clerk_offices(clerk: DataFrame) -> DataFrame:
    """Each clerk's office: the smallest office id among their clerk rows."""
    return clerk.groupBy("employee_id").agg(F.min("office_id").alias("office_id"))


def office_daily_absence(absence: DataFrame, clerk: DataFrame) -> DataFrame:
    """Per office and day: clerks of the office on leave, against clerks seated there."""
    offices = clerk_offices(clerk)
    seated = offices.groupBy("office_id").agg(F.count(F.lit(1)).alias("seated"))
    leave_days = (explode_days(absence.select("employee_id", "start_date", "end_date").distinct(),
                               "start_date", "end_date", "leave_day")
                  .select("employee_id", "leave_day").distinct())
    on_leave = (leave_days.join(offices, "employee_id")
                .groupBy("office_id", "leave_day").agg(F.count(F.lit(1)).alias("on_leave")))
    return on_leave.join(seated, "office_id").select("office_id", "leave_day", "on_leave", "seated")


def hours_worked(employee: DataFrame, clerk: DataFrame, current: DataFrame) -> DataFrame:
    """Hours on site per clerk name, one hour deducted and the rest floored per day.

    Names are trimmed and lower-cased, so namesakes merge into one row.
    """
    clerks = clerk.select("employee_id").distinct()
    people = (employee.select("employee_id", norm_lower("first_name").alias("first_name"),
                              norm_lower("last_name").alias("last_name"))
              .join(clerks, "employee_id", "left_semi").distinct())
    days = current.join(clerks, "employee_id", "left_semi").select(
        "employee_id", day_hours("clock_in", "clock_out").alias("day_hours"))
    per_person = days.groupBy("employee_id").agg(F.sum("day_hours").alias("hours"),
                                                 F.count(F.lit(1)).alias("days"))
    return (people.join(per_person, "employee_id")
            .groupBy("first_name", "last_name")
            .agg(F.sum("hours").cast("long").alias("hours"), F.sum("days").cast("long").alias("days")))


def namesakes(employee: DataFrame) -> DataFrame:
    """Names held by two or more distinct employee ids, with those ids sorted."""
    names = employee.select(norm_lower("first_name").alias("first_name"),
                            norm_lower("last_name").alias("last_name"), "employee_id").distinct()
    return (names.groupBy("first_name", "last_name")
            .agg(F.count(F.lit(1)).alias("people"), F.array_sort(F.collect_list("employee_id")).alias("ids"))
            .filter(F.col("people") >= 2))
