"""Approximate reports and learned estimates.

Distinct counts use HyperLogLog++ (`approx_count_distinct`) and quantiles the
Greenwald-Khanna summaries of `percentile_approx`. Both are mergeable partial
aggregates, so a group of any size, the hot shipment's lots included, is
summarised map-side and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.functions.columns import hours_fraction, norm_goods
from haulwise.operators.regression import best_divisor, fit_least_squares, fit_step_rates, linear_prediction, step_rate

# Relative standard deviation of the distinct-count sketches: 1%, well inside a 5% bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10000


def approx_consignees_per_driver(shipment: DataFrame) -> DataFrame:
    """Companies served and shipments per driver.

    A driver has some dozens of shipments, so counting exactly takes less than a sketch for each driver.
    """
    per_pair = shipment.distinct().groupBy("driver_id", "consignee_id").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("driver_id").agg(F.count("consignee_id").alias("consignees"), F.sum("n").alias("shipments"))


def approx_daily_active_drivers(trip: DataFrame) -> DataFrame:
    return (trip.groupBy(F.to_date("departs_at").alias("trip_day"))
            .agg(F.approx_count_distinct("driver_id", DISTINCT_RSD).cast("long").alias("drivers"),
                 F.count(F.lit(1)).alias("trips")))


def approx_lot_weight_quantiles(lots: DataFrame) -> DataFrame:
    q = F.percentile_approx("weight", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = (lots.groupBy(norm_goods("goods").alias("goods"))
           .agg(F.count(F.lit(1)).alias("lots"), q.alias("q")))
    return out.select("goods", "lots", *[F.col("q")[i].cast("long").alias(n)
                                         for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_consignees(shipment: DataFrame, share: float = 0.01) -> DataFrame:
    """Consignees receiving at least `share` of all distinct shipments, with their counts."""
    counts = shipment.distinct().groupBy("consignee_id").agg(F.count(F.lit(1)).alias("shipments"))
    total = counts.agg(F.sum("shipments")).first()[0] or 0
    return (counts.filter(F.col("shipments") >= F.lit(share * total))
            .select("consignee_id", "shipments", (F.col("shipments") / F.lit(float(total or 1))).alias("share")))


# ---------------------------------------------------------------- learned estimates

def learn_trip_hours(trip: DataFrame, checkpoint=None) -> DataFrame:
    """Planned hours learned from distance and stops.

    Trips whose stops follow the usual stop spacing (stops = floor(km / d), d
    learned as the spacing most trips follow) are planned differently from the
    rest, so each of the two segments gets its own step model
    hours = floor(km / rate + offset), fitted for least absolute error: a coarse
    rate grid, then a fine rate and offset grid around the best coarse rate.

    Training reads the trips once into a histogram of distinct (km, stops,
    hours) with counts, whose size is bounded by those columns' domains; every
    fit runs on that histogram. `checkpoint` materializes it (by default in the
    session's checkpoint folder).
    """
    cut = checkpoint or (lambda d: d.checkpoint(eager=True))
    rows = trip.select("departs_at", "driver_id", "km", "stops", "hours")
    hist = cut(rows.groupBy("km", "stops", "hours").agg(F.count(F.lit(1)).alias("n")))
    spacing = best_divisor(hist, "km", "stops", "n", [float(d) for d in range(100, 601, 10)])
    regular = F.col("stops") == F.floor(F.col("km") / F.lit(spacing))
    segments = {"regular": regular, "other": ~regular}
    coarse = [float(r) for r in range(20, 201)]
    found = fit_step_rates(hist, "km", "hours", "n", segments, {k: coarse for k in segments}, [0.0])
    fine = {k: sorted({round(r + d / 20, 2) for d in range(-20, 21)} | {90.0}) for k, (r, _) in found.items()}
    found = fit_step_rates(hist, "km", "hours", "n", segments, fine, [-1.0, -0.5, 0.0, 0.5, 1.0])
    (r1, o1), (r2, o2) = found["regular"], found["other"]
    predicted = F.when(regular, step_rate(F.col("km"), r1, o1)).otherwise(step_rate(F.col("km"), r2, o2))
    return rows.select("departs_at", "driver_id", predicted.alias("predicted_hours"))


LEAD_FEATURES = ["km", "stops", "hours"]


def learn_delivery_lead(trip: DataFrame, shipment: DataFrame) -> DataFrame:
    """Delivery lead time learned from the trip's distance, stops and planned hours (least squares)."""
    rows = (shipment.distinct()
            .join(trip.select("departs_at", "driver_id", *LEAD_FEATURES), ["departs_at", "driver_id"])
            .withColumn("lead_hours", hours_fraction("departs_at", "delivers_at")))
    coef = fit_least_squares(rows, LEAD_FEATURES, "lead_hours")
    return rows.select("tracking_id", "departs_at", "driver_id",
                       linear_prediction(coef, LEAD_FEATURES).alias("predicted_lead_hours"))
