"""Admission rules: each judges incoming rows against the stored tables and
returns them with `accepted` and `reason`.

Order-independent rules are joins and row-local expressions. Pure count limits
(seats, one director, headcount, shipments per trip) are exact with ranks and
cutoffs. Limits on accumulated quantities, where a refused row must not use
capacity, are ordered folds per group (see operators.folds).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from haulwise.functions.columns import norm_lower
from haulwise.operators.folds import LeaveCoverFold, PayloadFold, WorkshopFold, fold_groups, overlap_runs
from haulwise.operators.ranking import arrival, group_cutoffs
from haulwise.plans.reports import clerk_offices, trip_vehicle_payload
from haulwise.schema import CLASS_MIN_LICENCE, LICENCE_RANK, NON_CLERK_FLOOR, ROLE_PAY_FLOOR
from haulwise.sources.store import stored_copy

CLERK_ORDER = ["employee_id", "office_id", "badge", "role"]


def _verdict(df: DataFrame, reason) -> DataFrame:
    return df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


# ---------------------------------------------------------------- hiring

def rule_hiring_age(employee: DataFrame, as_of: str = "2023-01-01") -> DataFrame:
    """Age in whole 365-day years at `as_of`; under 18 or over 60 is refused."""
    age = F.floor(F.datediff(F.lit(as_of).cast("date"), F.col("birth_date")) / 365).cast("long")
    rows = employee.select("employee_id", "birth_date").distinct().withColumn("age_years", age)
    reason = F.when(F.col("age_years") < 18, "too_young").when(F.col("age_years") > 60, "too_old")
    return _verdict(rows, reason).select("employee_id", "birth_date", "age_years", "accepted", "reason")


def rule_headcount_cap(employee: DataFrame, cap: int = 40) -> DataFrame:
    """The first `cap` distinct employee ids in ascending order are hired, later ones refused.

    The cap-th id is found with a top-k (each partition keeps its k smallest,
    then one merge), and every id is compared with it.
    """
    ids = employee.select("employee_id").filter(F.col("employee_id").isNotNull()).distinct()
    last = ids.orderBy("employee_id").limit(cap).agg(F.max("employee_id")).first()[0] if cap > 0 else None
    inside = F.lit(False) if last is None else F.col("employee_id") <= F.lit(last)
    return _verdict(ids, F.when(~inside, "headcount_cap")).select("employee_id", "accepted", "reason")


# ---------------------------------------------------------------- clerks and offices

def is_director():
    return norm_lower("role") == "director"


def rule_single_director(clerk: DataFrame) -> DataFrame:
    """The first director in arrival order is accepted; later directors are refused."""
    rows = clerk.select(*CLERK_ORDER).distinct()
    first = rows.filter(is_director()).agg(F.min(arrival(CLERK_ORDER)).alias("f")).first()["f"]
    if first is None:
        reason = F.lit(None).cast("string")
    else:
        first_lit = F.struct(*[F.lit(first[c]).alias(c) for c in CLERK_ORDER])
        reason = F.when(is_director() & (arrival(CLERK_ORDER) > first_lit), "director_exists")
    return _verdict(rows, reason).select(*CLERK_ORDER, "accepted", "reason")


def office_limits(office: DataFrame) -> tuple[DataFrame, int]:
    limits = office.select("office_id", "capacity").distinct()
    top = limits.agg(F.max("capacity")).first()[0]
    return limits, int(top or 0)


def rule_office_capacity(clerk: DataFrame, office: DataFrame) -> DataFrame:
    """Per office, the first `capacity` clerks in arrival order get a seat; unknown offices are refused."""
    rows = clerk.select(*CLERK_ORDER).distinct()
    limits, top = office_limits(office)
    known = rows.join(F.broadcast(limits.select("office_id")), "office_id", "left_semi")
    cuts = group_cutoffs(known, "office_id", CLERK_ORDER, limits, "capacity", top)
    judged = (rows.join(F.broadcast(limits.select("office_id", F.lit(True).alias("_known"))), "office_id", "left")
              .join(F.broadcast(cuts), "office_id", "left"))
    seated = F.coalesce(arrival(CLERK_ORDER) <= F.col("_cut"), F.lit(False))
    reason = F.when(F.col("_known").isNull(), "unknown_office").when(~seated, "office_full")
    return _verdict(judged, reason).select(*CLERK_ORDER, "accepted", "reason")


def rule_office_delete(office: DataFrame, clerk: DataFrame) -> DataFrame:
    """An office may be deleted only when no clerk sits in it."""
    counts = clerk.select("office_id", "employee_id").distinct().groupBy("office_id").agg(
        F.count(F.lit(1)).alias("clerks"))
    rows = (office.select("office_id").distinct().join(counts, "office_id", "left")
            .withColumn("clerks", F.coalesce("clerks", F.lit(0)).cast("long")))
    return _verdict(rows, F.when(F.col("clerks") > 0, "has_clerks")).select(
        "office_id", "clerks", "accepted", "reason")


# ---------------------------------------------------------------- pay

def _floors() -> F.Column:
    return F.create_map(*[x for k, v in ROLE_PAY_FLOOR.items() for x in (F.lit(k), F.lit(v))])


def employee_pay_floor(contract: DataFrame, clerk: DataFrame) -> DataFrame:
    """Per contract id: the payee's role and minimum pay (highest floor among their clerk roles)."""
    roles = (clerk.select("employee_id", norm_lower("role").alias("role")).distinct()
             .withColumn("floor", _floors()[F.col("role")])
             .groupBy("employee_id")
             .agg(F.max(F.struct(F.coalesce("floor", F.lit(-1)).alias("f"), F.col("role"))).alias("r"))
             .select("employee_id", F.col("r.role").alias("role"),
                     F.when(F.col("r.f") >= 0, F.col("r.f")).alias("floor"), F.lit(True).alias("_clerk")))
    owners = contract.select("contract_id", "employee_id").distinct()
    per_contract = (owners.join(roles, "employee_id", "left")
                    .groupBy("contract_id")
                    .agg(F.max(F.struct(F.coalesce("floor", F.lit(-1)).alias("f"), "role", "_clerk")).alias("r")))
    return per_contract.select(
        "contract_id", F.col("r.role").alias("role"),
        F.when(F.col("r._clerk").isNull(), F.lit(NON_CLERK_FLOOR))
        .when(F.col("r.f") >= 0, F.col("r.f")).cast("long").alias("pay_floor"))


def rule_salary_floor(payslip: DataFrame, contract: DataFrame, clerk: DataFrame) -> DataFrame:
    """Refuse pay below the role's floor, or below the non-clerk floor when the payee is not a clerk."""
    rows = payslip.distinct()
    floors = employee_pay_floor(contract, clerk)
    judged = rows.join(floors, "contract_id", "left").withColumn(
        "pay_floor", F.coalesce("pay_floor", F.when(F.col("role").isNull(), F.lit(NON_CLERK_FLOOR)))
        .cast("long"))
    whole = F.round("amount", 0)
    reason = F.when(whole < F.col("pay_floor"), "below_floor")
    return _verdict(judged, reason).select(
        "pay_date", "contract_id", "amount", "deductions", "role", "pay_floor", "accepted", "reason")


# ---------------------------------------------------------------- drivers

def vehicle_classes(vehicle: DataFrame) -> DataFrame:
    """Per plate: its class, trimmed and lower-cased (the smallest when several)."""
    return vehicle.groupBy("plate").agg(F.min(norm_lower("vehicle_class")).alias("vehicle_class"))


def licence_too_low(licence, vehicle_class) -> F.Column:
    """True when the licence may not drive the class: below the class's minimum licence.

    A rigid needs C1 or more, a semi C or more, a road train CE; a van or an
    unknown class takes any licence. An unknown licence is refused only where
    a specific top licence is required.
    """
    lic = F.upper(F.trim(licence))
    rank = F.create_map(*[x for k, v in LICENCE_RANK.items() for x in (F.lit(k), F.lit(v))])[lic]
    need = F.create_map(*[x for k, v in CLASS_MIN_LICENCE.items() if v for x in (F.lit(k), F.lit(LICENCE_RANK[v]))])
    needed = need[vehicle_class]
    top = max(LICENCE_RANK.values())
    return (F.when(needed.isNull(), F.lit(False))
            .when(needed == top, F.coalesce(rank, F.lit(0)) < top)
            .otherwise(F.coalesce(rank < needed, F.lit(False))))


def rule_licence_class(driver: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Refuse drivers whose licence is too low for their vehicle's class, or whose plate has no vehicle."""
    rows = driver.select("employee_id", "licence", "licence_no", "plate").distinct()
    judged = rows.join(vehicle_classes(vehicle).withColumn("_found", F.lit(True)), "plate", "left")
    reason = (F.when(F.col("_found").isNull(), "unknown_plate")
              .when(licence_too_low(F.col("licence"), F.col("vehicle_class")), "licence_class"))
    return _verdict(judged, reason).select(
        "employee_id", "licence", "licence_no", "plate", "vehicle_class", "accepted", "reason")


# ---------------------------------------------------------------- leave and attendance

def rule_leave_cover(absence: DataFrame, clerk: DataFrame, limit: int = 2) -> DataFrame:
    """Refuse leave when the requester's office has more than `limit` other clerks."""
    rows = absence.distinct()
    offices = clerk_offices(clerk)
    sizes = (clerk.select("office_id", "employee_id").distinct().groupBy("office_id")
             .agg(F.count(F.lit(1)).alias("_size")))
    judged = (rows.join(offices, "employee_id", "left").join(sizes, "office_id", "left")
              .withColumn("mates", (F.col("_size") - 1).cast("long")))
    reason = F.when(F.col("office_id").isNull(), "not_a_clerk").when(F.col("mates") > limit, "office_uncovered")
    return _verdict(judged, reason).select(
        "start_date", "employee_id", "end_date", "office_id", "mates", "accepted", "reason")


LEAVE_ORDER = ["start_date", "employee_id", "end_date", "pay", "leave_type"]


def rule_leave_cover_overlap(absence: DataFrame, clerk: DataFrame, limit: int = 2) -> DataFrame:
    """Refuse leave when, on some day of it, `limit` office colleagues are already on accepted leave.

    Requests are folded in arrival order, each unbroken run of an office's leave days
    on its own; refused requests cover nothing.
    """
    rows = absence.distinct().join(clerk_offices(clerk), "employee_id", "left")
    schema = StructType([
        StructField("start_date", rows.schema["start_date"].dataType), StructField("employee_id", StringType()),
        StructField("end_date", rows.schema["end_date"].dataType), StructField("office_id", StringType()),
        StructField("busy_max", LongType()), StructField("accepted", BooleanType()),
        StructField("reason", StringType()),
    ])

    clerks = rows.filter(F.col("office_id").isNotNull()).select(*LEAVE_ORDER, "office_id")
    clerks = clerks.join(overlap_runs(clerks, "office_id"), ["office_id", "start_date"], "left")
    folded = fold_groups(clerks, ["office_id", "run"], LEAVE_ORDER, lambda: LeaveCoverFold(limit),
                         ["employee_id", "start_date", "end_date"], ["busy_max", "accepted", "reason"], schema)
    strangers = rows.filter(F.col("office_id").isNull()).select(
        "start_date", "employee_id", "end_date", "office_id", F.lit(None).cast("long").alias("busy_max"),
        F.lit(False).alias("accepted"), F.lit("not_a_clerk").alias("reason"))
    return folded.unionByName(strangers)


def on_leave_keys(keys: DataFrame, absence: DataFrame) -> DataFrame:
    """The (work_date, employee_id) keys lying inside one of that employee's leave periods."""
    periods = absence.select("employee_id", "start_date", "end_date").filter(
        F.col("end_date") >= F.col("start_date")).distinct()
    cond = ((keys.employee_id == periods.employee_id) & (keys.work_date >= periods.start_date)
            & (keys.work_date <= periods.end_date))
    return keys.join(periods, cond, "left_semi")


def rule_attendance_on_leave(attendance: DataFrame, absence: DataFrame) -> DataFrame:
    """Refuse attendance on a day inside the employee's own leave, ends inclusive."""
    keys = attendance.select("work_date", "employee_id").distinct()
    leave = on_leave_keys(keys, absence).withColumn("_leave", F.lit(True))
    judged = keys.join(leave, ["work_date", "employee_id"], "left")
    return _verdict(judged, F.when(F.col("_leave"), "on_leave")).select(
        "work_date", "employee_id", "accepted", "reason")


# ---------------------------------------------------------------- trips and freight

def rule_shipments_per_trip(shipment: DataFrame, limit: int = 3) -> DataFrame:
    """Rank each trip's shipments by tracking id; those past `limit` get a warning, none is refused."""
    rows = shipment.select("tracking_id", "departs_at", "driver_id").distinct()
    w = Window.partitionBy("departs_at", "driver_id").orderBy("tracking_id")
    rank = F.row_number().over(w).cast("long")
    return rows.select("tracking_id", "departs_at", "driver_id", rank.alias("arrival_rank")) \
        .withColumn("warning", F.col("arrival_rank") > limit)


LOT_ORDER = ["received_at", "waybill", "weight", "tracking_id", "goods"]
TRIP = ["departs_at", "driver_id"]
PAYLOAD_OUT = ["waybill", "tracking_id", "weight", "received_at", "load_before", "payload", "accepted", "reason"]


def lot_trips(lots: DataFrame, shipment: DataFrame, driver: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Each lot's trip and that trip's payload (null when a link is missing), and `shipped`: true if it has a shipment.

    Trips and payloads are put together first, one row for each tracking id, so
    the lots (and their hot tracking id) are moved once, to meet unique keys.
    """
    trips = (shipment.groupBy("tracking_id").agg(F.min(F.struct("departs_at", "driver_id")).alias("t"))
             .select("tracking_id", F.col("t.departs_at").alias("departs_at"), F.col("t.driver_id").alias("driver_id"),
                    F.lit(True).alias("shipped")))
    return lots.join(trips.join(trip_vehicle_payload(driver, vehicle), "driver_id", "left"), "tracking_id", "left")


def payload_schema(lots: DataFrame) -> StructType:
    return StructType([
        StructField("waybill", StringType()), StructField("tracking_id", StringType()),
        StructField("weight", LongType()), StructField("received_at", lots.schema["received_at"].dataType),
        StructField("load_before", LongType()), StructField("payload", LongType()),
        StructField("accepted", BooleanType()), StructField("reason", StringType()),
    ])


def _moves(judged: DataFrame) -> DataFrame:
    """A row to take a waybill's accepted lot off its trip, for each time that another trip gets a later version."""
    versions = Window.partitionBy("waybill").orderBy("_new", *[F.col(c).asc_nulls_first() for c in LOT_ORDER])
    last = judged.withColumn("_last", F.lag(F.struct(*TRIP)).over(versions))
    return last.filter("_last is not null").filter(F.col("_last") != F.struct(*TRIP)).select(
        *LOT_ORDER, *[F.col(f"_last.{c}").alias(c) for c in TRIP], F.lit(0).cast("long").alias("payload"),
        F.lit(True).alias("leaves"))


def load_trips(lots: DataFrame, stored: DataFrame | None = None, checkpoint: Callable | None = None) -> DataFrame:
    """Judge `lots` (LOT_ORDER, TRIP and payload) in arrival order: `lots` with load_before, accepted and reason.

    An accepted lot replaces the accepted version of its waybill. Trips are
    folded apart from each other. Where a waybill comes again for another trip,
    the trip it leaves has room from then on: trips are folded once more with
    those moves in their places, until the moves stay as they are. A verdict
    depends on earlier lots only, so that ends with what one lot after another
    gives. `stored` holds the version in force of each waybill accepted before.
    """
    cut = checkpoint or (lambda d: d.checkpoint(eager=True))
    schema = StructType([*lots.schema.fields, StructField("leaves", BooleanType()), StructField("load_before", LongType()),
                         StructField("accepted", BooleanType()), StructField("reason", StringType())])
    before = None if stored is None else stored.select(*lots.columns).withColumn("leaves", F.lit(False))

    def folded(moves: DataFrame | None) -> DataFrame:
        rows = lots.withColumn("leaves", F.lit(False))
        return fold_groups(rows if moves is None else rows.unionByName(moves), TRIP, LOT_ORDER, PayloadFold,
                           ["waybill", "weight", "payload", "leaves"], ["load_before", "accepted", "reason"], schema,
                           before).filter("not leaves").drop("leaves")

    every = lots if stored is None else lots.unionByName(stored.select(*lots.columns))
    # a lot only moves to another trip with another shipment
    moving = cut(every.groupBy("waybill").agg(F.min("tracking_id").alias("a"), F.max("tracking_id").alias("b")).filter(
        "a != b").select("waybill"))
    if moving.isEmpty():
        return folded(None)
    moves = None
    while True:
        judged = cut(folded(moves))
        versions = judged.filter("accepted").select(*lots.columns).withColumn("_new", F.lit(True))
        if stored is not None:
            versions = versions.unionByName(stored.select(*lots.columns).withColumn("_new", F.lit(False)))
        found = cut(_moves(versions.join(moving, "waybill", "left_semi")))
        same = found.isEmpty() if moves is None else (
            found.exceptAll(moves).isEmpty() and moves.exceptAll(found).isEmpty())
        if same:
            return judged
        moves = found


def rule_trip_payload(typed_lots: DataFrame, shipment: DataFrame, driver: DataFrame, vehicle: DataFrame,
                      checkpoint: Callable | None = None) -> DataFrame:
    """Admit lots in arrival order while the trip's accepted weight plus the lot stays below the payload.

    A waybill sent again for another trip no longer loads the first one once it is accepted there.
    """
    rows = typed_lots.repartition("tracking_id").distinct()  # lots meet their shipments where copies meet
    linked = lot_trips(rows.filter(F.col("status") == "ok"), shipment, driver, vehicle)
    linked = stored_copy(linked.select(*LOT_ORDER, *TRIP, "payload"))  # read three times from here on
    schema = payload_schema(rows)

    loaded = linked.filter(F.col("payload").isNotNull()).select(*LOT_ORDER, *TRIP, "payload")
    folded = load_trips(loaded, checkpoint=checkpoint).select(*schema.fieldNames())
    no_vehicle = linked.filter(F.col("payload").isNull()).select(
        "waybill", "tracking_id", "weight", "received_at", F.lit(None).cast("long").alias("load_before"),
        F.lit(None).cast("long").alias("payload"), F.lit(False).alias("accepted"),
        F.lit("no_vehicle").alias("reason"))
    unread = rows.filter(F.col("status") != "ok").select(
        "waybill", "tracking_id", "weight", "received_at", F.lit(None).cast("long").alias("load_before"),
        F.lit(None).cast("long").alias("payload"), F.lit(False).alias("accepted"), F.col("status").alias("reason"))
    return folded.unionByName(no_vehicle).unionByName(unread)


STAY_ORDER = ["start_date", "stay_id"]


def rule_workshop_capacity(stays: DataFrame, max_concurrent: int = 3) -> DataFrame:
    """Refuse a workshop stay whose start day is already inside `max_concurrent` accepted stays there.

    `stays` has stay_id, plate, workshop_id, start_date and end_date; stays
    arrive in order of start day, then stay id. Each unbroken run of a workshop's
    days with stays is folded on its own.
    """
    rows = stays.select("stay_id", "plate", "workshop_id", "start_date", "end_date").distinct()
    schema = StructType([
        StructField("stay_id", StringType()), StructField("plate", StringType()),
        StructField("workshop_id", StringType()), StructField("start_date", rows.schema["start_date"].dataType),
        StructField("end_date", rows.schema["end_date"].dataType), StructField("stays_on_start", LongType()),
        StructField("accepted", BooleanType()), StructField("reason", StringType()),
    ])

    rows = rows.join(overlap_runs(rows, "workshop_id"), ["workshop_id", "start_date"], "left")
    return fold_groups(rows, ["workshop_id", "run"], STAY_ORDER, lambda: WorkshopFold(max_concurrent),
                       ["start_date", "end_date"], ["stays_on_start", "accepted", "reason"], schema)
