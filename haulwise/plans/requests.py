"""The personnel office's requests for named people, worked through one after another.

Requests for different people do not touch each other, except through the
director's post: a new director makes the old one a manager, who may then be
dismissed or elected again. So every person's requests are followed in order,
all people at once, for a given succession of directors. That gives the
elections that people were fit for, and with them a new succession. Both are
repeated until the succession stays as it is. Each request depends on earlier
ones only, so this ends with what one request after another gives, after as
many turns as dismissals and elections hang on each other, which is few.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from haulwise.functions.columns import norm_contract_type
from haulwise.operators.codes import assign_codes
from haulwise.operators.folds import fold_groups
from haulwise.operators.ranking import latest_before
from haulwise.plans.changes import cascade_delete
from haulwise.plans.reports import clerk_roles, latest_contract
from haulwise.plans.workforce import with_roles

ORDER = ["received_at", "request_id"]


class PersonFold:
    """One person's requests in order; `directs` tells whether the person is director when a request is made."""

    def __init__(self) -> None:
        self.reset()

    def reset(self) -> None:
        self.role: str | None = None
        self.newest: str | None = None
        self.permanent = self.gone = self.begun = False

    def step(self, action: str, new_type: str | None, directs: bool, employed: bool, seated: bool, role: str | None,
             newest: str | None, permanent: bool) -> tuple[str, bool]:
        """The request's status, and whether it asks for the director's post on behalf of someone fit for it."""
        if not self.begun:
            self.role, self.newest, self.permanent, self.begun = role, newest, permanent, True
        if self.gone or not employed:
            return "not_found", False
        if action == "dismiss":
            self.gone = not directs
            return ("refused" if directs else "done"), False
        if not seated or self.newest is None:
            return "not_found", False
        if action == "renew" and self.newest != "permanent" and new_type is not None:
            self.newest, self.permanent = new_type, self.permanent or new_type == "permanent"
            return "done", False
        if action == "promote" and self.role == "secretary" and self.newest in ("permanent", "fixed_term"):
            self.role = "manager"
            return "done", False
        if action == "elect" and self.role != "secretary" and self.permanent:
            return ("refused" if directs else "done"), True
        return "refused", False


def staff_requests(requests: DataFrame, employee: DataFrame, clerk: DataFrame, contract: DataFrame,
                   checkpoint: Callable) -> DataFrame:
    """`requests` with `status`, 'done', 'refused' or 'not_found', and `initial`, the person's role before."""
    people = employee.select("employee_id").distinct().withColumn("employed", F.lit(True))
    permanent = contract.filter(norm_contract_type("contract_type") == "permanent").select("employee_id").distinct()
    newest = latest_contract(contract).select("employee_id", F.coalesce("contract_type", F.lit("")).alias("newest"))
    rows = (requests.join(people, "employee_id", "left").join(
        clerk_roles(clerk).select("employee_id", F.col("role").alias("initial"), F.lit(True).alias("seated")),
        "employee_id", "left").join(newest, "employee_id", "left")
        .join(permanent.withColumn("permanent", F.lit(True)), "employee_id", "left"))
    flags = ["employed", "seated", "permanent"]
    rows = checkpoint(rows.withColumns({
        **{c: F.coalesce(c, F.lit(False)) for c in flags}, "new_type": norm_contract_type("contract_type"),
        "directed": F.coalesce(F.col("initial") == "director", F.lit(False))}))
    given = StructType([*rows.schema.fields, StructField("was_fit", BooleanType()), StructField("status", StringType()),
                        StructField("fit", BooleanType())])
    judged = rows.withColumn("fit", F.lit(False))
    while True:
        before = _director_before(judged, checkpoint)
        directs = F.when(F.col("director").isNull(), F.col("directed")).otherwise(F.col("director") == F.col("employee_id"))
        known = before.withColumn("directs", directs).withColumnRenamed("fit", "was_fit")
        judged = checkpoint(fold_groups(
            known, ["employee_id"], ORDER, PersonFold,
            ["action", "new_type", "directs", "employed", "seated", "initial", "newest", "permanent"], ["status", "fit"], given))
        if judged.filter("fit != was_fit").isEmpty():
            return judged.select(*requests.columns, "initial", "status", "fit")
        judged = judged.drop("was_fit", "status")


def _succession(rows: DataFrame) -> Column:
    """The person a request makes, or leaves, director; null where it changes nothing.

    Directors in office before all requests stay until somebody else is elected.
    """
    first = rows.filter("fit and not directed").agg(F.min(F.struct(*ORDER)).alias("first")).first()["first"]
    if first is None:
        return F.lit(None).cast("string")
    begun = F.struct(*ORDER) >= F.struct(*[F.lit(first[c]).alias(c) for c in ORDER])
    return F.when(F.col("fit") & begun, F.col("employee_id"))


def _director_before(rows: DataFrame, checkpoint: Callable) -> DataFrame:
    """Adds `director`: who was elected last before each request, null when nobody was."""
    return latest_before(rows.withColumn("_elected", _succession(rows)), ORDER, "_elected", "director",
                         checkpoint).drop("_elected")


def changed_roles(judged: DataFrame, clerk: DataFrame) -> DataFrame:
    """The new role of every clerk whom the requests promoted, elected or replaced as director."""
    promoted = judged.filter("status = 'done' and action = 'promote'").select("employee_id", F.lit("manager").alias("new_role"))
    elected = judged.filter("status = 'done' and action = 'elect'")
    last = elected.agg(F.max(F.struct(*ORDER, "employee_id")).alias("last")).first()["last"]
    if last is None:
        return promoted.distinct()
    directors = clerk_roles(clerk).filter("role = 'director'").select("employee_id")
    role = F.when(F.col("employee_id") == F.lit(last.employee_id), "director").otherwise("manager")
    return promoted.select("employee_id").union(elected.select("employee_id")).union(directors).distinct().withColumn(
        "new_role", role)


def after_requests(tables: dict[str, DataFrame], judged: DataFrame, checkpoint: Callable) -> dict[str, DataFrame]:
    """The tables that the requests change: new roles and contracts, and no trace of dismissed people."""
    done = judged.filter("status = 'done'")
    renewed = assign_codes(done.filter("action = 'renew'"), ["request_id"], "contract", tables["contract"].select(
        "contract_id"), "contract_id", checkpoint=checkpoint)
    new = renewed.select("contract_id", "employee_id", "term_years", "contract_type",
                         F.to_date("received_at").alias("start_date"))
    changed = {**tables, "contract": tables["contract"].unionByName(new),
               "clerk": with_roles(tables["clerk"], changed_roles(judged, tables["clerk"]))}
    gone = done.filter("action = 'dismiss'").select("employee_id")
    return {**changed, **cascade_delete(changed, "employee", gone, checkpoint)}
