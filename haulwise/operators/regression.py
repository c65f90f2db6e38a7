"""Model fitting as Spark aggregations.

Training never collects rows: a fit is one aggregation pass that produces a
handful of sums (the normal-equation matrices, or the error of every candidate
parameter), and only those sums reach the driver, where a tiny solve picks the
parameters. Prediction is then a Column expression.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_least_squares(df: DataFrame, features: list[str], label: str, ridge: float = 1e-9) -> list[float]:
    """Ordinary least squares with an intercept: [b0, b1, ...] from X'X and X'y summed in one pass.

    Values are summed as decimals, so the order in which tasks end changes nothing.
    """
    xs = [F.lit(1).cast("decimal(18,6)")] + [F.col(c).cast("decimal(18,6)") for c in features]
    y = F.col(label).cast("decimal(18,6)")
    n = len(xs)
    sums = [F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}") for i in range(n) for j in range(i, n)]
    sums += [F.sum(xs[i] * y).alias(f"xy_{i}") for i in range(n)]
    row = df.select(*sums).first()
    xtx = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            xtx[i, j] = xtx[j, i] = float(row[f"xx_{i}_{j}"] or 0)
    xty = np.array([float(row[f"xy_{i}"] or 0) for i in range(n)])
    scale = max(float(np.trace(xtx)), 1.0)
    coef = np.linalg.solve(xtx + ridge * scale * np.eye(n), xty)
    return [float(c) for c in coef]


def linear_prediction(coef: list[float], features: list[str]) -> Column:
    pred = F.lit(coef[0])
    for c, b in zip(features, coef[1:]):
        pred = pred + F.lit(b) * F.col(c).cast("double")
    return pred


def step_rate(distance: Column, rate: float, offset: float) -> Column:
    """Whole units from a distance at a fixed rate: floor(distance / rate + offset), at least 0."""
    return F.greatest(F.floor(distance.cast("double") / F.lit(rate) + F.lit(offset)), F.lit(0)).cast("double")


def fit_step_rates(hist: DataFrame, distance: str, label: str, weight: str, segments: dict[str, Column],
                   rates: dict[str, list[float]], offsets: list[float]) -> dict[str, tuple[float, float]]:
    """Per segment, the (rate, offset) whose step prediction has the least absolute error.

    `hist` is a histogram of the training rows: distinct (distance, label, ...)
    values with their row count in `weight`. Its size is bounded by the value
    domain, not by the number of rows, so trying every candidate on it is
    cheap at any scale: the candidates are exploded from a literal array and
    the errors summed per (segment, candidate). Ties go to the earliest candidate.
    """
    seg = F.lit(None).cast("string")
    for name, where in reversed(list(segments.items())):
        seg = F.when(where, F.lit(name)).otherwise(seg)
    cands = [(name, i, r, o) for name in segments for i, (r, o) in enumerate((r, o) for r in rates[name] for o in offsets)]
    grid = F.array(*[F.struct(F.lit(n).alias("seg"), F.lit(i).alias("i"), F.lit(r).alias("rate"), F.lit(o).alias("offset"))
                     for n, i, r, o in cands])
    rows = hist.withColumn("_seg", seg).withColumn("_c", F.explode(grid)).filter(F.col("_c.seg") == F.col("_seg"))
    step = F.greatest(F.floor(F.col(distance).cast("double") / F.col("_c.rate") + F.col("_c.offset")), F.lit(0))
    err = F.abs(F.col(label).cast("double") - step) * F.col(weight)
    sums = rows.groupBy("_c").agg(F.sum(err).alias("e")).collect()
    best: dict[str, tuple[float, int, float, float]] = {}
    for r in sums:
        c = r["_c"]
        score = (r["e"], c["i"])
        if c["seg"] not in best or score < best[c["seg"]][:2]:
            best[c["seg"]] = (r["e"], c["i"], c["rate"], c["offset"])
    return {name: (v[2], v[3]) for name, v in best.items()}


def best_divisor(hist: DataFrame, distance: str, count: str, weight: str, divisors: list[float]) -> float:
    """The divisor d for which `count == floor(distance / d)` holds on the most rows of a histogram."""
    grid = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(d).alias("d")) for i, d in enumerate(divisors)])
    rows = hist.withColumn("_c", F.explode(grid))
    hit = F.when(F.col(count) == F.floor(F.col(distance) / F.col("_c.d")), F.col(weight)).otherwise(0)
    sums = rows.groupBy("_c").agg(F.sum(hit).alias("h")).collect()
    return max(sums, key=lambda r: (r["h"] or 0, -r["_c"]["i"]))["_c"]["d"]
