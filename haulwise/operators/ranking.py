"""Rank-based admission: first-come limits that are exact without a sequential fold.

* `first_per_key` keeps, per key, the earliest row in arrival order.
* `group_cutoffs` finds, per group, the arrival order of the k-th row, where k
  comes from a small per-group table (office capacity). Rows are compared with
  the cutoff instead of being ranked one by one, and the ranking uses a
  `row_number() <= literal` filter, which Spark plans as a partial window group
  limit before the shuffle, so a crowded group sends at most k rows per input
  partition through the exchange.
* `greedy_unique` admits rows in arrival order when several columns must each
  be unique among accepted rows (rejected rows block nothing). It runs in
  rounds: a row is accepted once no undecided earlier row shares any of its
  values, and rows sharing a value with an earlier accepted row are rejected.
  Rows with no shared value are decided before the first round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def arrival(order: list[str]) -> Column:
    """A comparable arrival position: the struct of the order columns (nulls first)."""
    return F.struct(*[F.col(c) for c in order])


def first_per_key(df: DataFrame, key: list[str], order: list[str]) -> Column:
    """True for the earliest row of each key in `order` (ties broken by the rest of the row)."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return F.row_number().over(w) == 1


def group_cutoffs(rows: DataFrame, group: str, order: list[str], limits: DataFrame, limit_col: str,
                  max_limit: int) -> DataFrame:
    """Per group, `_cut`: the arrival position of the last of the first `limit` rows.

    Groups with no rows inside their limit (limit 0) are absent. `max_limit` is
    an upper bound of the limits and is used as the literal of the partial
    window limit.
    """
    w = Window.partitionBy(group).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    ranked = rows.select(group, *[c for c in order if c != group]).withColumn("_rn", F.row_number().over(w))
    top = ranked.filter(F.col("_rn") <= F.lit(max(int(max_limit), 0)))
    top = top.join(F.broadcast(limits.select(group, limit_col)), group).filter(F.col("_rn") <= F.col(limit_col))
    return top.groupBy(group).agg(F.max(arrival(order)).alias("_cut"))


def greedy_unique(rows: DataFrame, order: list[str], keys: list[tuple[str, str]],
                  checkpoint=None) -> DataFrame:
    """Admit `rows` (distinct) in arrival `order` so that each key column is unique among accepted rows.

    `keys` lists (column, reason) in the order reasons are reported. Adds
    `accepted` and `reason`; a rejected row's reason names the first key for
    which an earlier accepted row holds the same value. Null values never clash.
    `checkpoint` (a function of a DataFrame) cuts lineage between rounds; by
    default rounds are checkpointed to the session's checkpoint folder, since
    every round joins the previous round's rows with aggregates of themselves.
    """
    cut = checkpoint or (lambda d: d.checkpoint(eager=True))
    rows = rows.withColumn("_ord", arrival(order))
    shared = None
    for c, _ in keys:
        dup_values = (rows.filter(F.col(c).isNotNull()).groupBy(c).count()
                      .filter(F.col("count") >= 2).select(c))
        flag = rows.join(dup_values, c, "left_semi").select("_ord")
        shared = flag if shared is None else shared.unionByName(flag)
    shared = shared.distinct().withColumn("_shared", F.lit(True))
    rows = rows.join(shared, "_ord", "left").withColumn(
        "_state", F.when(F.col("_shared").isNull(), F.lit("accepted")).otherwise(F.lit("undecided"))).drop("_shared")
    rows = cut(rows)
    while True:
        undecided = rows.filter(F.col("_state") == "undecided")
        if undecided.isEmpty():
            break
        blocked = None
        for c, _ in keys:
            values = undecided.filter(F.col(c).isNotNull())
            first = values.groupBy(c).agg(F.min("_ord").alias("_first"))
            later = values.join(first, c).filter(F.col("_ord") > F.col("_first")).select("_ord")
            blocked = later if blocked is None else blocked.unionByName(later)
        blocked = blocked.distinct().withColumn("_blocked", F.lit(True))
        step = rows.join(blocked, "_ord", "left").withColumn(
            "_state", F.when((F.col("_state") == "undecided") & F.col("_blocked").isNull(), F.lit("accepted"))
            .otherwise(F.col("_state"))).drop("_blocked")
        step = _reject_behind_accepted(step, keys)
        rows = cut(step)
    return _label(rows, keys).drop("_ord", "_state")


def _earliest_accepted(rows: DataFrame, c: str) -> DataFrame:
    return (rows.filter((F.col("_state") == "accepted") & F.col(c).isNotNull())
            .groupBy(c).agg(F.min("_ord").alias("_acc_" + c)))


def _reject_behind_accepted(rows: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    behind = F.lit(False)
    for c, _ in keys:
        rows = rows.join(_earliest_accepted(rows, c), c, "left")
        behind = behind | F.coalesce(F.col("_ord") > F.col("_acc_" + c), F.lit(False))
    rows = rows.withColumn("_state", F.when((F.col("_state") == "undecided") & behind, F.lit("rejected"))
                           .otherwise(F.col("_state")))
    return rows.drop(*["_acc_" + c for c, _ in keys])


def _label(rows: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    reasons = []
    for c, reason in keys:
        rows = rows.join(_earliest_accepted(rows, c), c, "left")
        reasons.append(F.when(F.col("_ord") > F.col("_acc_" + c), F.lit(reason)))
    rejected = F.col("_state") == "rejected"
    rows = rows.withColumn("accepted", ~rejected).withColumn(
        "reason", F.when(rejected, F.coalesce(*reasons)))
    return rows.drop(*["_acc_" + c for c, _ in keys])


def global_rank(df: DataFrame, order: list, name: str = "rank", checkpoint=None) -> DataFrame:
    """Add `name`: the 1-based position of each row in `order` over the whole DataFrame.

    No unpartitioned window: rows are range-partitioned and sorted by `order`,
    materialized (`checkpoint`), each partition numbers its own rows, and the
    row counts of the partitions (one number per partition) give the offsets.
    Ties in `order` are broken arbitrarily, so pass a total order.
    """
    cut = checkpoint or (lambda d: d.checkpoint(eager=True))
    ordered = cut(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()))
    counts = {r["_pid"]: r["n"] for r in ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = {}, 0
    for pid in sorted(counts):
        offsets[pid], total = total, total + counts[pid]
    if not offsets:
        return ordered.withColumn(name, F.lit(None).cast("long")).drop("_pid")
    offset = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))])[F.col("_pid")]
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    return ordered.withColumn(name, (offset + local).cast("long")).drop("_pid")


def latest_before(df: DataFrame, order: list[str], value: str, name: str, checkpoint=None) -> DataFrame:
    """Add `name`: the `value` of the last earlier row in `order` that has one, over the whole DataFrame.

    Rows are range-partitioned by `order` and materialized. Each partition looks
    back within itself, and the last value of the partitions before it (one
    value per partition) serves the rows that find none there.
    """
    cut = checkpoint or (lambda d: d.checkpoint(eager=True))
    ordered = cut(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()))
    last = F.max(F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_value"))))
    ends = {r["_pid"]: r["_last"] for r in ordered.groupBy("_pid").agg(last.alias("_last")).collect()}
    before, latest = [], F.lit(None)
    for pid in sorted(ends):
        before += [F.lit(pid), latest]
        latest = latest if ends[pid] is None else F.lit(ends[pid]["_value"])
    first = (F.create_map(*before)[F.col("_pid")] if before else F.lit(None)).cast(df.schema[value].dataType)
    own = F.last(value, ignorenulls=True).over(Window.partitionBy("_pid").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1))
    return ordered.withColumn(name, F.coalesce(own, first)).drop("_pid")
