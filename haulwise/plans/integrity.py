"""Integrity checks: every declared constraint as a Spark job that lists violations.

All checks return rows `(tbl, row_key, rule)`. Row-local rules (required
columns, widths, code shapes, vocabularies, class payload, contract term, date
floor) are compiled, per table, into one projection that builds an array of
failed rule names and explodes it, so a table is scanned once for all of its
row-local rules. Key, unique and reference checks are aggregations and anti
joins.

A CHECK-style rule fails only when it is false: null passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.functions.columns import missing, round_whole, row_key
from haulwise.schema import (
    CLASS_PAYLOAD,
    CONTRACT_TYPES,
    DATE_FLOOR,
    DATE_FLOOR_COLUMNS,
    LICENCES,
    MAKES,
    NUMBER_DIGITS,
    OPTIONAL_COLUMNS,
    PATTERNS,
    PRIMARY_KEYS,
    REFERENCES,
    ROLES,
    SCHEMAS,
    TABLE_ORDER,
    TEXT_WIDTHS,
    UNIQUE_COLUMNS,
    VEHICLE_CLASSES,
    WIDTH_TABLES,
    Reference,
)

ROW_RULE_KINDS = ["required", "width", "pattern", "domain", "class_payload", "contract_term", "date_floor"]


def _is_string(table: str, c: str) -> bool:
    return SCHEMAS[table][c].dataType.typeName() == "string"


def _fails(check: Column) -> Column:
    """A rule that fails only when its check is false (null passes)."""
    return F.coalesce(~check, F.lit(False))


def row_rules(table: str, kinds: list[str]) -> list[tuple[str, Column]]:
    """The row-local rules of `table` of the given kinds, as (rule name, failing condition)."""
    rules: list[tuple[str, Column]] = []
    cols = SCHEMAS[table].fieldNames()
    if "required" in kinds:
        optional = OPTIONAL_COLUMNS.get(table, set())
        rules += [("required:" + c, missing(c, _is_string(table, c))) for c in cols if c not in optional]
    if "width" in kinds and table in WIDTH_TABLES:
        rules += [("width:" + c, _fails(F.length(c) <= TEXT_WIDTHS[c]))
                  for c in cols if c in TEXT_WIDTHS and _is_string(table, c)]
        rules += [("width:" + c, _fails(F.abs(round_whole(c)) <= 10 ** digits - 1))
                  for (t, c), digits in NUMBER_DIGITS.items() if t == table]
    if "pattern" in kinds:
        rules += [("pattern:" + c, _fails(F.col(c).rlike(r"\A" + shape + r"\z")))
                  for (t, c), shape in PATTERNS.items() if t == table]
    if "domain" in kinds:
        domains = {
            ("vehicle", "vehicle_class"): F.lower("vehicle_class").isin(VEHICLE_CLASSES),
            ("vehicle", "make"): F.initcap("make").isin(MAKES),
            ("clerk", "role"): F.lower("role").isin(ROLES),
            ("driver", "licence"): F.upper("licence").isin(LICENCES),
        }
        rules += [("domain:" + c, _fails(check)) for (t, c), check in domains.items() if t == table]
    if "class_payload" in kinds and table == "vehicle":
        fixed = F.create_map(*[x for k, v in CLASS_PAYLOAD.items() for x in (F.lit(k), F.lit(v))])
        expected = F.coalesce(fixed[F.lower("vehicle_class")], F.lit(-1))
        check = F.when(F.col("vehicle_class").isNull() | F.col("payload").isNull(), F.lit(True)) \
            .otherwise(F.col("payload") == expected)
        rules.append(("class_payload", _fails(check)))
    if "contract_term" in kinds and table == "contract":
        t = F.lower("contract_type")
        check = F.when(t == "permanent", F.col("term_years").isNull()) \
            .when(t.isin(CONTRACT_TYPES[1:]), F.col("term_years").isNotNull()) \
            .when(t.isNotNull(), F.lit(False))
        rules.append(("contract_term", _fails(check)))
    if "date_floor" in kinds:
        rules += [("date_floor:" + c, _fails(F.to_date(c) > F.lit(DATE_FLOOR).cast("date")))
                  for (t, c) in DATE_FLOOR_COLUMNS if t == table]
    return rules


def row_rule_violations(table: str, df: DataFrame, kinds: list[str]) -> DataFrame | None:
    """Violations of the row-local rules of `kinds` in one scan of `df`."""
    rules = row_rules(table, kinds)
    if not rules:
        return None
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return (df.select(F.lit(table).alias("tbl"), row_key(table).alias("row_key"), F.explode(failed).alias("rule"))
            .distinct())


def _union(frames: list[DataFrame | None]) -> DataFrame:
    frames = [f for f in frames if f is not None]
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_rows(tables: dict[str, DataFrame], kinds: list[str]) -> DataFrame:
    """Row-local violations of `kinds` over every table present."""
    return _union([row_rule_violations(t, tables[t], kinds) for t in TABLE_ORDER if t in tables]).distinct()


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    return check_rows(tables, ["required"])


def check_width(tables: dict[str, DataFrame]) -> DataFrame:
    return check_rows(tables, ["width"])


def check_pattern(tables: dict[str, DataFrame]) -> DataFrame:
    return check_rows(tables, ["pattern"])


def check_domain(tables: dict[str, DataFrame]) -> DataFrame:
    return check_rows(tables, ["domain"])


def check_class_payload(vehicle: DataFrame) -> DataFrame:
    return check_rows({"vehicle": vehicle}, ["class_payload"])


def check_contract_term(contract: DataFrame) -> DataFrame:
    return check_rows({"contract": contract}, ["contract_term"])


def check_date_floor(tables: dict[str, DataFrame]) -> DataFrame:
    return check_rows(tables, ["date_floor"])


def primary_key_violations(table: str, df: DataFrame) -> DataFrame:
    """Key values held by two or more rows (exact repeats included); null key parts never violate."""
    key = PRIMARY_KEYS[table]
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    return (df.filter(present).groupBy(*key).count().filter(F.col("count") >= 2)
            .select(F.lit(table).alias("tbl"), row_key(table).alias("row_key"), F.lit("primary_key").alias("rule")))


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([primary_key_violations(t, tables[t]) for t in TABLE_ORDER if t in tables])


def unique_violations(table: str, df: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` value is also held by a row with a different primary key.

    Distinct (value, key) pairs are counted per value (a partial aggregate), and
    only values held by two or more keys are joined back to their pairs.
    """
    key = PRIMARY_KEYS[table][0]
    pairs = df.select(column, key).filter(F.col(column).isNotNull() & F.col(key).isNotNull()).distinct()
    shared = pairs.groupBy(column).count().filter(F.col("count") >= 2).select(column)
    return (pairs.join(shared, column, "left_semi")
            .select(F.lit(table).alias("tbl"), F.col(key).alias("row_key"),
                    F.lit("unique:" + column).alias("rule")))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([unique_violations(t, tables[t], c) for t, c in UNIQUE_COLUMNS if t in tables]).distinct()


def missing_parents(child: DataFrame, ref: Reference, parent: DataFrame) -> DataFrame:
    """The distinct references in `child` that match no row of `parent`; references with a null part pass.

    A key that many child rows hold is reduced to one row before the tables meet.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ref.child_cols])
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(ref.parent_cols, ref.child_cols)])
    return child.filter(present).select(*ref.child_cols).distinct().join(keys, ref.child_cols, "left_anti")


def foreign_key_violations(child: DataFrame, ref: Reference, parent: DataFrame) -> DataFrame:
    """Child rows whose reference matches no parent row; a null reference part passes."""
    return (child.join(missing_parents(child, ref, parent), ref.child_cols, "left_semi")
            .select(F.lit(ref.child).alias("tbl"), row_key(ref.child).alias("row_key"),
                    F.lit(ref.rule).alias("rule")).distinct())


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([foreign_key_violations(tables[r.child], r, tables[r.parent])
                   for r in REFERENCES if r.child in tables and r.parent in tables])


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Every check over every table, as one table of distinct violations."""
    return _union([
        check_rows(tables, ROW_RULE_KINDS),
        check_primary_key(tables),
        check_unique(tables),
        check_foreign_key(tables),
    ]).distinct()


def violation_counts(tables: dict[str, DataFrame], violations: DataFrame) -> DataFrame:
    """Rows and violations per table."""
    rows = _union([df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("tbl"), "rows")
                   for t, df in tables.items()])
    found = violations.groupBy("tbl").agg(F.count(F.lit(1)).alias("violations"))
    return rows.join(found, "tbl", "left").select("tbl", "rows", F.coalesce("violations", F.lit(0))
                                                  .alias("violations"))

