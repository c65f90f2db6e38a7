"""New codes for new rows: contract codes, tracking numbers and waybills.

A code is derived from a hash of the row's key and a salt, so the same tables
always give the same codes and no driver-side random state is needed. Codes
that collide with a stored code, or with a code given to another new row, are
re-drawn with the next salt; the earliest key keeps a contested code. Each
round is a semi join against the stored codes plus a count per new code, and
rounds repeat only for the (rare) colliding rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Code shapes: name -> (capital letters, digits), capitals first.
SHAPES = {
    "contract": (3, 7),
    "tracking": (0, 10),
    "waybill": (4, 6),
}


def code_for(key: list[str], salt: Column, shape: str) -> Column:
    """A code of `shape` drawn from the hash of the key columns and the salt."""
    letters, digits = SHAPES[shape]
    parts = []
    if letters:
        h = F.abs(F.xxhash64(*[F.col(k) for k in key], salt, F.lit("letters")))
        for i in range(letters):
            parts.append(F.char(F.lit(65) + F.pmod(F.shiftright(h, 5 * i), F.lit(26))))
    h = F.xxhash64(*[F.col(k) for k in key], salt, F.lit("digits"))
    parts.append(F.lpad(F.pmod(h, F.lit(10 ** digits)).cast("string"), digits, "0"))
    return F.concat(*parts)


def assign_codes(requests: DataFrame, key: list[str], shape: str, existing: DataFrame, code_col: str,
                 checkpoint=None, max_rounds: int = 64) -> DataFrame:
    """Add `code_col`: a fresh code per distinct key, unique and absent from `existing` (one column)."""
    cut = checkpoint or (lambda d: d.checkpoint(eager=True))
    taken = existing.select(F.col(existing.columns[0]).alias(code_col)).filter(F.col(code_col).isNotNull()) \
        .distinct()
    rows = requests.withColumn("_salt", F.lit(0)).withColumn(code_col, code_for(key, F.col("_salt"), shape))
    rows = cut(rows)
    for _ in range(max_rounds):
        stored = rows.join(taken, code_col, "left_semi").select(*key)
        w = Window.partitionBy(code_col).orderBy(*key)
        shared = rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") > 1).select(*key)
        bad = stored.unionByName(shared).distinct().withColumn("_bad", F.lit(True))
        if bad.isEmpty():
            return rows.drop("_salt")
        rows = (rows.join(bad, key, "left")
                .withColumn("_salt", F.when(F.col("_bad"), F.col("_salt") + 1).otherwise(F.col("_salt")))
                .withColumn(code_col, F.when(F.col("_bad"), code_for(key, F.col("_salt"), shape))
                            .otherwise(F.col(code_col)))
                .drop("_bad"))
        rows = cut(rows)
    raise RuntimeError("could not draw collision-free codes")
