"""Keep the list of key and reference violations current while tables grow.

A delivery can only change violations that have to do with its own keys: a key
sent again, a new row without a parent, or a parent that arrives after its
children. So only the keys of new rows are looked up in the stored tables,
which are not checked again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.functions.columns import row_key
from haulwise.plans.integrity import missing_parents
from haulwise.schema import PRIMARY_KEYS, REFERENCES, UNIQUE_COLUMNS, Reference

# The column that dates a row of each table that receives deliveries.
DATED_BY = {"contract": "start_date", "absence": "start_date", "payslip": "pay_date", "attendance": "received_at",
            "lot": "received_at", "trip": "departs_at", "shipment": "departs_at"}
VIOLATION = ["tbl", "row_key", "rule"]


def split_by_date(tables: dict[str, DataFrame], since: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The tables without the rows dated `since` or later, and those rows."""
    old, new = dict(tables), {}
    for name, column in DATED_BY.items():
        late = F.coalesce(F.col(column) >= F.lit(since).cast("date"), F.lit(False))
        old[name], new[name] = tables[name].filter(~late), tables[name].filter(late)
    return old, new


def _named(rows: DataFrame, table: str, rule: str) -> DataFrame:
    return rows.select(F.lit(table).alias("tbl"), row_key(table).alias("row_key"), F.lit(rule).alias("rule")).distinct()


def _key_changes(table: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys that are held more than once only since the new rows came."""
    key = PRIMARY_KEYS[table]
    came = new.dropna(subset=key).groupBy(*key).agg(F.count(F.lit(1)).alias("came"))
    held = old.select(*key).join(came.select(*key), key, "left_semi").groupBy(*key).agg(F.count(F.lit(1)).alias("held"))
    both = came.join(held, key, "left").withColumn("held", F.coalesce("held", F.lit(0)))
    return _named(both.filter("held < 2 and held + came > 1"), table, "primary_key").withColumn("change", F.lit("new"))


def _unique_changes(table: str, column: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows whose value another key has had only since the new rows came."""
    key = PRIMARY_KEYS[table][0]
    came = new.select(column, key).dropna().distinct()
    pairs = old.select(column, key).dropna().distinct().join(came.select(column).distinct(), column, "left_semi")
    both = pairs.withColumn("old", F.lit(1)).unionByName(came.withColumn("old", F.lit(0))).groupBy(column, key).agg(
        F.max("old").alias("old"))
    clash = both.groupBy(column).agg(F.count(F.lit(1)).alias("n"), F.sum("old").alias("n_old")).filter("n > 1")
    # a key with two values may have clashed before by the other one
    found = both.join(clash, column).filter("n_old < 2 or old = 0").select(F.col(key).alias(key))
    before = old.select(column, key).dropna().distinct()
    shared = before.groupBy(column).count().filter("count > 1").select(column)
    clashed = before.join(found.distinct(), key, "left_semi").join(shared, column, "left_semi").select(key)
    return _named(found.join(clashed, key, "left_anti"), table, f"unique:{column}").withColumn("change", F.lit("new"))


def _reference_changes(ref: Reference, old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Rows that lack a parent only since the new rows came, and rows that lacked one only before."""
    child, parent, key = old[ref.child], old[ref.parent], PRIMARY_KEYS[ref.child]
    cols = list(dict.fromkeys([*key, *ref.child_cols]))
    came = new[ref.child].select(*cols) if ref.child in new else child.select(*cols).limit(0)
    arrived = new.get(ref.parent)
    parents = parent if arrived is None else parent.select(*ref.parent_cols).union(arrived.select(*ref.parent_cols))

    def lacking(rows: DataFrame, among: DataFrame) -> DataFrame:
        return _named(rows.join(missing_parents(rows, ref, among), ref.child_cols, "left_semi"), ref.child, ref.rule)

    touched = came
    if arrived is not None:
        late = arrived.select(*[F.col(p).alias(c) for p, c in zip(ref.parent_cols, ref.child_cols)]).distinct()
        touched = touched.unionByName(child.select(*cols).join(late, ref.child_cols, "left_semi"))
    # all rows with the key of a row that is new or has a new parent; no other key changes
    keys = touched.select(row_key(ref.child).alias("_key")).distinct()
    stored = child.select(*cols).withColumn("_key", row_key(ref.child)).join(keys, "_key", "left_semi").drop("_key")
    before, after = lacking(stored, parent), lacking(stored.unionByName(came), parents)
    return after.join(before, VIOLATION, "left_anti").withColumn("change", F.lit("new")).unionByName(
        before.join(after, VIOLATION, "left_anti").withColumn("change", F.lit("cured")))


def audit_intake(old: dict[str, DataFrame], new: dict[str, DataFrame], checkpoint: Callable | None = None) -> DataFrame:
    """Violations of keys, unique columns and references that rows `new` cause or cure in tables `old`.

    The changes of one rule are few rows and are materialized one rule at a time, which keeps plans small.
    """
    cut = checkpoint or (lambda d: d.checkpoint(eager=True))
    changes = [_key_changes(t, old[t], rows) for t, rows in new.items()]
    changes += [_unique_changes(t, c, old[t], new[t]) for t, c in UNIQUE_COLUMNS if t in new]
    changes += [_reference_changes(r, old, new) for r in REFERENCES if r.child in new or r.parent in new]
    return reduce(DataFrame.unionByName, map(cut, changes))


def after_changes(violations: DataFrame, changes: DataFrame) -> DataFrame:
    """The violations of the grown tables."""
    return violations.join(changes.filter("change = 'cured'"), VIOLATION, "left_anti").select(*VIOLATION).unionByName(
        changes.filter("change = 'new'").select(*VIOLATION))
