"""Column expressions shared by the jobs. All are built-in Spark functions, so
they run inside whole-stage code generation with no Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulwise.schema import PRIMARY_KEYS, REST_HOURS, SCHEMAS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_lower(c: str | Column) -> Column:
    """Trimmed and lower-cased text: how roles, classes and names are compared."""
    return F.lower(F.trim(col(c)))


def norm_contract_type(c: str | Column) -> Column:
    """Contract type trimmed, lower-cased, with '-' read as '_'."""
    return F.regexp_replace(norm_lower(c), "-", "_")


def norm_goods(c: str | Column) -> Column:
    """Kind of goods trimmed and lower-cased, missing goods as 'unknown'."""
    return F.coalesce(norm_lower(c), F.lit("unknown"))


def capitalized(c: str | Column) -> Column:
    """First letter upper-case, the rest lower-case."""
    c = col(c)
    return F.concat(F.upper(c.substr(1, 1)), F.lower(c.substr(F.lit(2), F.length(c))))


def round_whole(c: str | Column) -> Column:
    """Decimal rounded half away from zero to a whole number, as a long."""
    return F.round(col(c), 0).cast("long")


def missing(c: str | Column, dtype_is_string: bool) -> Column:
    """Null, or the empty string for text (text of spaces is present)."""
    c = col(c)
    return (c.isNull() | (c == F.lit(""))) if dtype_is_string else c.isNull()


def render_value(c: str | Column, dtype: str) -> Column:
    """A key part as text: dates yyyy-MM-dd, timestamps yyyy-MM-dd HH:mm:ss, null as empty."""
    c = col(c)
    if dtype == "date":
        text = F.date_format(c, "yyyy-MM-dd")
    elif dtype.startswith("timestamp"):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def row_key(table: str) -> Column:
    """The table's primary key values joined by '|' in key order."""
    types = {f.name: f.dataType.typeName() for f in SCHEMAS[table].fields}
    parts = [render_value(k, types[k]) for k in PRIMARY_KEYS[table]]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


CLOCK_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}\z"


def parse_clock_text(text: str | Column) -> Column:
    """Trimmed clock text of shape `yyyy-M-d H:mm` as a timestamp; null when it is not a real time.

    The shape is checked with a regular expression; text of that shape is cast
    to `timestamp_ntz`, which reads one- or two-digit fields and yields null for
    impossible dates, hours or minutes, independent of the session time zone.
    """
    text = col(text)
    return F.when(text.rlike(CLOCK_SHAPE), text.try_cast("timestamp_ntz"))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Exact microseconds from `start` to `end` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def hours_fraction(start: str | Column, end: str | Column) -> Column:
    """Hours from `start` to `end`, as a fraction."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def whole_units(start: str | Column, end: str | Column, unit_micros: int) -> Column:
    """Whole units from `start` to `end`, floored (so a negative span rounds down)."""
    return F.floor(micros_between(start, end) / F.lit(float(unit_micros))).cast("long")


def day_hours(clock_in: str | Column, clock_out: str | Column) -> Column:
    """Hours worked on one day: whole hours on site, floored, minus one hour."""
    return whole_units(clock_in, clock_out, MICROS_PER_HOUR) - F.lit(1)


def blocked_until(departs_at: str | Column, hours: str | Column) -> Column:
    """End of a trip's blocked window: departure plus planned hours plus the rest period."""
    return F.timestamp_add("HOUR", col(hours) + F.lit(REST_HOURS), col(departs_at))


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")
