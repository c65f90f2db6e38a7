"""Typed load of raw text columns: every input row comes out once, typed, with a
status that is 'ok' or names the first column that did not read.

These are row-local projections (no shuffle); the quarantine is the rows whose
status is not 'ok'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.functions.columns import parse_clock_text
from haulwise.schema import SCHEMAS

# Shape of the text of each type; a decimal may have further zeros after its declared digits.
_SHAPES = {
    "date": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?\z",
    "long": r"^-?[0-9]+\z",
    "decimal": r"^-?[0-9]+(\.[0-9]{0,%d}0*)?\z",
}


def typed_text(table: str, raw: DataFrame) -> DataFrame:
    """Rows of any table whose columns are all text, read as the table declares them, with `status`.

    Text columns stay as they are. Others are trimmed, and blank text is null;
    text that is no value of the declared type, or doesn't fit it exactly, makes
    the status 'unreadable:<column>' for the first such column. Clock and weight
    text is read too, with the statuses of `typed_attendance` and `typed_lots`.
    """
    fields, status = SCHEMAS[table].fields, F.lit("ok")
    columns = []
    for f in reversed(fields):
        kind = f.dataType.typeName()
        if kind == "string":
            columns.insert(0, F.col(f.name))
            continue
        text = F.btrim(f.name, F.lit(" \t\r\n"))
        shape = _SHAPES[kind] % f.dataType.scale if kind == "decimal" else _SHAPES[kind]
        value = F.when(text.rlike(shape), text.try_cast(f.dataType))
        columns.insert(0, value.alias(f.name))
        status = F.when((text != "") & value.isNull(), f"unreadable:{f.name}").otherwise(status)
    rows = raw.select(*columns, status.alias("_status"), F.struct(*[f.name for f in fields]).alias("_text"))
    special = {"attendance": typed_attendance, "lot": typed_lots}.get(table)
    if special is None:
        return rows.withColumnRenamed("_status", "status")
    return special(rows, "_status", "_text").withColumn("status", F.when(F.col("_status") != "ok", F.col("_status")).otherwise(
        F.col("status"))).drop("_status")


def typed_attendance(raw: DataFrame, *more: str) -> DataFrame:
    """Attendance with clock text read as timestamps, and a load status; the columns `more` are kept.

    Blank or null clock text is a missing time and is fine; any other text must
    read as `yyyy-M-d H:mm` on a real calendar day, else the row is quarantined
    as 'bad_clock_in' or 'bad_clock_out' (clock-in checked first). The parse is
    staged in successive projections so each text is trimmed and parsed once.
    """
    trimmed = raw.select("work_date", "employee_id", "received_at", *more,
                         F.trim("clock_in").alias("_in"), F.trim("clock_out").alias("_out"))
    parsed = trimmed.select("*", parse_clock_text("_in").alias("clock_in"), parse_clock_text("_out").alias("clock_out"))
    bad_in = F.coalesce(F.col("_in") != "", F.lit(False)) & F.col("clock_in").isNull()
    bad_out = F.coalesce(F.col("_out") != "", F.lit(False)) & F.col("clock_out").isNull()
    status = F.when(bad_in, "bad_clock_in").when(bad_out, "bad_clock_out").otherwise("ok")
    return parsed.select("work_date", "employee_id", "clock_in", "clock_out", "received_at", *more,
                         status.alias("status"))


_NUMBER = r"^-?[0-9]*(\.[0-9]+)?\z"
_LONG_MIN, _LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def whole_number(text: Column) -> Column:
    """Decimal text (already trimmed) rounded half away from zero to a long; null when it does not
    read or does not fit 64 bits.

    Rounding works on the digits themselves (whole part plus one when the first
    fraction digit is 5 or more), so long fractions round exactly. Every
    sub-expression is referenced once: when Catalyst inlines this expression
    into a pushed-down filter, nothing is evaluated twice.
    """
    reads = text.rlike(_NUMBER) & text.rlike("[0-9]")
    sign = F.when(text.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    whole = F.concat(F.lit("0"), F.regexp_extract(text, r"^-?([0-9]*)", 1)).try_cast("decimal(30,0)")
    bump = (F.regexp_extract(text, r"\.([5-9])[0-9]*\z", 1) != F.lit("")).cast("int")
    return F.when(reads, ((whole + bump) * sign).try_cast("long"))


def typed_lots(raw: DataFrame, *more: str) -> DataFrame:
    """Lots with weight text read as a whole number, and a load status; the columns `more` are kept.

    'missing_weight' for null or blank text, 'bad_weight' for text that is not a
    decimal number or does not fit a 64-bit integer, else 'ok'.
    """
    trimmed = raw.select("waybill", "tracking_id", "goods", "received_at", *more, F.trim("weight").alias("_weight"))
    parsed = trimmed.withColumn("weight", whole_number(F.col("_weight")))
    blank = F.coalesce(F.col("_weight") == "", F.lit(True))
    status = F.when(blank, "missing_weight").when(F.col("weight").isNull(), "bad_weight").otherwise("ok")
    return parsed.select("waybill", "tracking_id", "weight", "goods", "received_at", *more, status.alias("status"))
