"""Staffing against what is already in place: new clerks are judged beside the
stored staff, and drivers who may not drive their vehicle get a free one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulwise.operators.ranking import global_rank
from haulwise.plans.rules import is_director, rule_licence_class, vehicle_classes
from haulwise.schema import CLASS_MIN_LICENCE, LICENCE_RANK


# ---------------------------------------------------------------- hires

def with_hire_date(clerk: DataFrame, contract: DataFrame) -> DataFrame:
    """Distinct clerks with `hire_date`, the start of their first contract (null without one)."""
    started = contract.groupBy("employee_id").agg(F.min("start_date").alias("hire_date"))
    return clerk.distinct().join(started, "employee_id", "left")


def _filled(rows: DataFrame, most: int) -> DataFrame:
    """Per office whose free seats `rows` use up, `filled`: the arrival of the one who takes the last seat."""
    turn = F.row_number().over(Window.partitionBy("office_id").orderBy("hire_date", "employee_id"))
    return (rows.select("office_id", "hire_date", "employee_id", "arrival", "free").withColumn("turn", turn)
            .filter((F.col("turn") <= F.lit(most)) & (F.col("turn") == F.col("free")))
            .select("office_id", F.col("arrival").alias("filled")))


def judge_hires(hires: DataFrame, stored: DataFrame, employee: DataFrame, office: DataFrame,
                checkpoint=None) -> DataFrame:
    """Judge `hires` (clerk columns and `hire_date`) in order of hire date and id beside the `stored` clerks.

    A hire must be of hiring age on the first day, find a free seat in a known
    office, and may be director only while the company has none; refused hires
    take no seat. The one hire who can become director is found first, as the
    earliest candidate with a seat left by the other hires. After that seats
    are plain ranks within each office. Judging hires in several calls, each
    with the earlier accepted ones among `stored`, gives the same verdicts.
    """
    cut = checkpoint or (lambda d: d.checkpoint(eager=True))
    born = employee.groupBy("employee_id").agg(F.min("birth_date").alias("birth_date"))
    taken = stored.select("office_id", "employee_id").distinct().groupBy("office_id").agg(F.count(F.lit(1)).alias("taken"))
    seats = office.select("office_id", "capacity").distinct().join(taken, "office_id", "left").select(
        "office_id", F.greatest(F.col("capacity") - F.coalesce("taken", F.lit(0)), F.lit(0)).alias("free"))
    age = F.floor(F.datediff("hire_date", "birth_date") / 365)
    own = (F.when(age < 18, "too_young").when(age > 60, "too_old").when(F.col("free").isNull(), "unknown_office"))
    rows = cut(hires.join(born, "employee_id", "left").join(seats, "office_id", "left").select(
        *hires.columns, "free", own.alias("own_reason"), F.coalesce(is_director(), F.lit(False)).alias("director"),
        F.struct("hire_date", "employee_id").alias("arrival")))
    able = rows.filter("own_reason is null")
    most = int(able.agg(F.max("free")).first()[0] or 0)

    late = F.lit(True)  # whether a would-be director finds the post taken
    chosen = F.lit(False)
    if stored.filter(is_director()).isEmpty():
        candidates = able.filter("director and free > 0").join(_filled(able.filter("not director"), most), "office_id", "left")
        first = candidates.filter("filled is null or arrival < filled").agg(F.min("arrival").alias("a")).first()["a"]
        late = F.lit(False)
        if first is not None:
            first = F.struct(F.lit(first.hire_date).alias("hire_date"), F.lit(first.employee_id).alias("employee_id"))
            late, chosen = F.col("arrival") > first, F.col("arrival") == first
    filled = _filled(able.filter(~F.col("director") | chosen), most)
    reason = F.coalesce("own_reason", F.when(F.col("director") & late, "director_exists"),
                        F.when((F.col("free") == 0) | (F.col("arrival") > F.col("filled")), "office_full"))
    return rows.join(filled, "office_id", "left").withColumn("reason", reason).select(
        *hires.columns, F.col("reason").isNull().alias("accepted"), "reason")


# ---------------------------------------------------------------- vehicles

def reassign_vehicles(driver: DataFrame, vehicle: DataFrame, checkpoint=None) -> DataFrame:
    """Free vehicles for drivers who may not drive theirs, serving as many drivers as possible.

    Licences form a ladder: whoever may drive a class may drive all below it. So
    drivers are served from the lowest licence up, each with the least demanding
    vehicle left, and nobody takes a vehicle that would have served one driver
    more. Both sides are ranked, and one number per licence and class tells
    which ranks meet. Returns employee_id, old_plate and new_plate (null for
    those who go without).
    """
    top = max(LICENCE_RANK.values())
    ranks = F.create_map(*[F.lit(x) for pair in LICENCE_RANK.items() for x in pair])
    needs = F.create_map(*[F.lit(x) for c, v in CLASS_MIN_LICENCE.items() if v for x in (c, LICENCE_RANK[v])])
    # An unknown licence is refused only where the highest one is required.
    level = F.coalesce(ranks[F.upper(F.trim("licence"))], F.lit(top - 1))
    waiting = (rule_licence_class(driver, vehicle).filter("not accepted").groupBy("employee_id")
               .agg(F.min("plate").alias("old_plate"), F.min(level).alias("level")))
    free = vehicle_classes(vehicle).join(driver.select("plate"), "plate", "left_anti").select(
        F.col("plate").alias("new_plate"), F.coalesce(needs[F.col("vehicle_class")], F.lit(0)).alias("need"))
    waiting = global_rank(waiting, ["level", "employee_id"], "place", checkpoint)
    free = global_rank(free, ["need", "new_plate"], "turn", checkpoint)
    drivers = dict(waiting.groupBy("level").count().collect())
    vehicles = dict(free.groupBy("need").count().collect())

    turn, before, served = F.lit(None).cast("long"), 0, 0
    for rung in sorted(drivers):
        gets = min(drivers[rung], sum(n for need, n in vehicles.items() if need <= rung) - served)
        place = F.col("place") - before
        turn = F.when((F.col("level") == rung) & (place <= gets), place + served).otherwise(turn)
        before, served = before + drivers[rung], served + gets
    return waiting.withColumn("turn", turn).join(free, "turn", "left").select("employee_id", "old_plate", "new_plate")


def with_new_plates(driver: DataFrame, changes: DataFrame) -> DataFrame:
    """The driver table after `reassign_vehicles`."""
    new = changes.filter("new_plate is not null").withColumnRenamed("old_plate", "plate")
    return driver.join(new, ["employee_id", "plate"], "left").withColumn(
        "plate", F.coalesce("new_plate", "plate")).select(*driver.columns)
