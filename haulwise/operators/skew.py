"""Joins that stay even when one key holds a large share of the rows.

Adaptive execution splits a skewed join partition only when both sides are
shuffled for the join itself; a side that was aggregated on the join key keeps
its own partitioning and leaves the hot key in one task. `join_spread` deals
the rows of the few hottest keys over many tasks instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than 1 / HOT_SHARE of all rows, so there are fewer than HOT_SHARE hot keys.
HOT_SHARE = 500


def join_spread(rows: DataFrame, per_key: DataFrame, key: list[str], count: str, spread_by: str,
                how: str = "inner", copies: int = 32) -> DataFrame:
    """Join `rows` with `per_key`, which holds one row per key and in `count` the key's number of rows.

    `count` is used for the split and is not returned. `per_key` is read three
    times, so pass a stored or cheap table. Rows of a hot key are dealt over
    `copies` tasks by the hash of `spread_by`. Hot keys are recognised by their
    hashes, of which there are at most `HOT_SHARE`; another key with the same
    hash is dealt out as well, which changes no result.
    """
    total = per_key.agg(F.sum(count)).first()[0] or 0
    key_hash = F.xxhash64(*key)
    hashes = [r[0] for r in per_key.filter(F.col(count) * HOT_SHARE > total).select(key_hash).distinct().collect()]
    if not hashes:
        return rows.join(per_key.drop(count), key, how)
    hot = key_hash.isin(hashes)
    left = rows.withColumn("_salt", F.when(hot, F.pmod(F.xxhash64(spread_by), F.lit(copies)).cast("int")).otherwise(0))
    right = per_key.drop(count).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.when(hot, copies - 1).otherwise(0))))
    return left.join(right, [*key, "_salt"], how).drop("_salt")
