"""Staff operations over batches of requests: electing a director, promoting
secretaries, dismissing employees, seasonal bonuses and contract renewals.

Each takes a DataFrame of requests (or derives one per person) and returns one
status row per request; `with_roles`, `with_bonus` and `remaining_after_dismissal`
give the changed tables, which the jobs write as new versions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.functions.columns import norm_contract_type, norm_lower, round_whole
from haulwise.operators.codes import assign_codes
from haulwise.plans.changes import apply_updates, cascade_delete
from haulwise.plans.reports import clerk_roles, latest_contract


# ---------------------------------------------------------------- director

def elect_director(clerk: DataFrame, contract: DataFrame) -> DataFrame:
    """Every clerk asks, in ascending id order, to become director; the last eligible one wins.

    Eligible: role neither director nor secretary, and any permanent contract.
    Returns the changed clerks: the winner becomes director, every other
    director becomes manager. Empty when nobody is eligible.
    """
    roles = clerk_roles(clerk)
    permanent = contract.filter(norm_lower("contract_type") == "permanent").select("employee_id").distinct()
    eligible = (roles.filter(~F.col("role").isin("director", "secretary") | F.col("role").isNull())
                .join(permanent, "employee_id", "left_semi"))
    winner = eligible.agg(F.max("employee_id")).first()[0]
    if winner is None:
        return clerk.sparkSession.createDataFrame([], "employee_id string, old_role string, new_role string")
    stored = clerk.select("employee_id", F.col("role").alias("old_role")).distinct()
    incumbents = roles.filter((F.col("role") == "director") & (F.col("employee_id") != F.lit(winner)))
    changes = (stored.filter(F.col("employee_id") == F.lit(winner)).withColumn("new_role", F.lit("director"))
               .unionByName(stored.join(incumbents.select("employee_id"), "employee_id", "left_semi")
                            .withColumn("new_role", F.lit("manager"))))
    return changes.select("employee_id", "old_role", "new_role")


def with_roles(clerk: DataFrame, changes: DataFrame) -> DataFrame:
    """The clerk table with each changed clerk's role replaced (a keyed update on employee_id)."""
    new = changes.select("employee_id", F.col("new_role").alias("role")).distinct()
    return apply_updates(clerk, new, ["employee_id"])


# ---------------------------------------------------------------- promotions

def promote_secretaries(employee: DataFrame, clerk: DataFrame, contract: DataFrame) -> DataFrame:
    """Every distinct name asks to promote that secretary to manager.

    Among the name's clerks that hold a contract, the person with the newest
    contract (start date, then contract id, then employee id) is chosen; they
    are promoted when their role is secretary and that contract is permanent or
    fixed-term.
    """
    names = employee.select("employee_id", norm_lower("first_name").alias("first_name"),
                            norm_lower("last_name").alias("last_name"))
    requests = names.select("first_name", "last_name").distinct()
    clerks = clerk.select("employee_id").distinct()
    people = names.join(clerks, "employee_id", "left_semi").distinct()
    contracts = contract.select("employee_id", "start_date", "contract_id", "contract_type")
    picks = (people.join(contracts, "employee_id")
             .groupBy("first_name", "last_name")
             .agg(F.max(F.struct("start_date", "contract_id", "employee_id", "contract_type")).alias("p"))
             .select(F.col("first_name").alias("_fn"), F.col("last_name").alias("_ln"),
                     F.col("p.employee_id").alias("employee_id"),
                     norm_contract_type("p.contract_type").alias("_type")))
    cond = requests.first_name.eqNullSafe(picks._fn) & requests.last_name.eqNullSafe(picks._ln)
    judged = requests.join(picks, cond, "left").join(clerk_roles(clerk), "employee_id", "left")
    status = (F.when(F.col("employee_id").isNull(), "not_found")
              .when((F.col("role") == "secretary") & F.col("_type").isin("permanent", "fixed_term"), "promoted")
              .otherwise("not_eligible"))
    return judged.select("first_name", "last_name", "employee_id", status.alias("status"))


# ---------------------------------------------------------------- dismissals

def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.distinct().groupBy(key).agg(F.count(F.lit(1)).alias(name))


def freight_counts_by_driver(trip: DataFrame, shipment: DataFrame, lot: DataFrame) -> DataFrame:
    """Per driver id: distinct trips, the distinct shipments of those trips and the distinct lots of
    those shipments. Lots are counted per tracking id before any join (the hot shipment collapses
    to one row)."""
    trips = _count_by(trip, "driver_id", "trips")
    trip_keys = trip.select("departs_at", "driver_id").distinct()
    ships = shipment.distinct().join(trip_keys, ["departs_at", "driver_id"], "left_semi")
    shipments = ships.groupBy("driver_id").agg(F.count(F.lit(1)).alias("shipments"))
    lots_per_tracking = _count_by(lot, "tracking_id", "lots")
    lots = (ships.select("driver_id", "tracking_id").distinct()
            .join(lots_per_tracking, "tracking_id")
            .groupBy("driver_id").agg(F.sum("lots").alias("lots")))
    return trips.join(shipments, "driver_id", "left").join(lots, "driver_id", "left")


def dismiss_employees(tables: dict[str, DataFrame]) -> DataFrame:
    """Every employee is judged alone: the director is refused; others report the rows a dismissal removes."""
    t = tables
    requests = t["employee"].select("employee_id").distinct()
    directors = (t["clerk"].filter(norm_lower("role") == "director").select("employee_id").distinct()
                 .withColumn("_director", F.lit(True)))
    contracts = _count_by(t["contract"], "employee_id", "contracts")
    owners = t["contract"].select("contract_id", "employee_id").distinct()
    payslips = (_count_by(t["payslip"], "contract_id", "n").join(owners, "contract_id")
                .groupBy("employee_id").agg(F.sum("n").alias("payslips")))
    clerks = _count_by(t["clerk"], "employee_id", "clerks")
    drivers = _count_by(t["driver"], "employee_id", "drivers")
    absences = _count_by(t["absence"], "employee_id", "absences")
    attendance = _count_by(t["attendance"], "employee_id", "attendance")
    freight = freight_counts_by_driver(t["trip"], t["shipment"], t["lot"]).withColumnRenamed(
        "driver_id", "employee_id")
    judged = reduce(lambda a, b: a.join(b, "employee_id", "left"),
                    [requests, directors, contracts, payslips, clerks, drivers, absences, attendance, freight])
    refused = F.col("_director").isNotNull()

    def count(c: str, needs: str | None = None):
        value = F.coalesce(F.col(c), F.lit(0))
        if needs:
            value = F.when(F.coalesce(F.col(needs), F.lit(0)) > 0, value).otherwise(F.lit(0))
        return F.when(refused, F.lit(0)).otherwise(value).cast("long").alias(c)

    return judged.select(
        "employee_id", F.when(refused, "refused_director").otherwise("dismissed").alias("status"),
        count("contracts"), count("payslips"), count("clerks"), count("drivers"), count("absences"),
        count("attendance", "clerks"), count("trips", "drivers"), count("shipments", "drivers"),
        count("lots", "drivers"))


def remaining_after_dismissal(tables: dict[str, DataFrame], judged: DataFrame) -> dict[str, DataFrame]:
    gone = judged.filter(F.col("status") == "dismissed").select("employee_id")
    return cascade_delete(tables, "employee", gone)


# ---------------------------------------------------------------- pay

def _bonus_months(year: int) -> Column:
    """June and December of `year`, as ranges that the scan can use."""
    return (F.col("pay_date").between(F.lit(f"{year}-06-01").cast("date"), F.lit(f"{year}-06-30").cast("date"))
            | F.col("pay_date").between(F.lit(f"{year}-12-01").cast("date"), F.lit(f"{year}-12-31").cast("date")))


def _raised_pay() -> Column:
    return F.round(round_whole("amount").cast("decimal(20,0)") * F.lit(1.3).cast("decimal(2,1)"), 0).cast("long")


def seasonal_bonus(payslip: DataFrame, year: int = 2022) -> DataFrame:
    """June and December pay of `year` raised by 30 percent; amounts past four digits are reported."""
    rows = payslip.filter(_bonus_months(year)).distinct()
    out = rows.select("pay_date", "contract_id", round_whole("amount").alias("old_amount"),
                      _raised_pay().alias("_raised"))
    over = F.col("_raised") > 9999
    return out.select("pay_date", "contract_id", "old_amount",
                      F.when(~over, F.col("_raised")).alias("new_amount"),
                      F.when(over, "overflow").otherwise("raised").alias("status"))


def with_bonus(payslip: DataFrame, year: int = 2022) -> DataFrame:
    """Every payslip once, with the raised amount where `seasonal_bonus` raises it (overflowing pay unchanged)."""
    raised = F.when(_bonus_months(year) & (_raised_pay() <= 9999), _raised_pay().cast("decimal(8,2)"))
    return payslip.withColumn("amount", F.coalesce(raised, F.col("amount")))


# ---------------------------------------------------------------- renewals

def renew_contracts(clerk: DataFrame, contract: DataFrame, as_of: str = "2023-01-01",
                    checkpoint=None) -> DataFrame:
    """Clerks whose newest contract is not permanent get a permanent contract from `as_of`."""
    requests = clerk.select("employee_id").distinct()
    newest = latest_contract(contract).select("employee_id", F.col("contract_type").alias("_type"),
                                              F.lit(True).alias("_found"))
    judged = requests.join(newest, "employee_id", "left")
    status = (F.when(F.col("_found").isNull(), "not_found")
              .when(F.col("_type") == "permanent", "refused_permanent").otherwise("renewed"))
    judged = judged.withColumn("status", status)
    renewed = judged.filter(F.col("status") == "renewed").select("employee_id")
    coded = assign_codes(renewed, ["employee_id"], "contract", contract.select("contract_id"),
                         "new_contract_id", checkpoint=checkpoint)
    out = judged.join(coded, "employee_id", "left")
    is_new = F.col("status") == "renewed"
    return out.select("employee_id", "status", "new_contract_id",
                      F.when(is_new, F.lit("permanent")).alias("new_type"),
                      F.when(is_new, F.lit(as_of).cast("date")).alias("new_start"))


def new_contract_rows(renewals: DataFrame) -> DataFrame:
    return renewals.filter(F.col("status") == "renewed").select(
        F.col("new_contract_id").alias("contract_id"), "employee_id",
        F.lit(None).cast("decimal(10,2)").alias("term_years"), F.col("new_type").alias("contract_type"),
        F.col("new_start").alias("start_date"))
