"""Sketch-based reports stay within their stated error; learned models meet their quality bars."""

from __future__ import annotations

from pyspark.sql import functions as F

from haulwise import jobs
from haulwise.functions.columns import hours_fraction
from haulwise.sources.tables import Tables

from conftest import data_dir


def test_distinct_estimates_within_bounds(spark):
    path = data_dir("sf0.01")
    t = Tables(spark, path)
    exact = {r.driver_id: r.n for r in t.shipment.groupBy("driver_id").agg(F.countDistinct("consignee_id").alias("n")).collect()}
    for r in jobs.approx_consignees_per_driver(spark, path).collect():
        e = exact[r.driver_id]
        assert abs(r.consignees - e) <= (1 if e < 20 else 0.05 * e)
    exact = {r.d: r.n for r in t.trip.groupBy(F.to_date("departs_at").alias("d")).agg(F.countDistinct("driver_id").alias("n")).collect()}
    for r in jobs.approx_daily_active_drivers(spark, path).collect():
        e = exact[r.trip_day]
        assert abs(r.drivers - e) <= (1 if e < 20 else 0.05 * e)


def test_learned_trip_hours_beat_the_fixed_rule(spark):
    path = data_dir("sf0.01")
    trip = Tables(spark, path).trip
    pred = jobs.learn_trip_hours(spark, path).join(trip, ["departs_at", "driver_id"])
    row = pred.agg(F.avg(F.abs(F.col("predicted_hours") - F.col("hours"))).alias("m"),
                   F.avg(F.abs(F.floor(F.col("km") / 90) - F.col("hours")).cast("double")).alias("base"),
                   F.min("predicted_hours").alias("low")).first()
    assert row.m <= row.base and row.low >= 0


def test_learned_lead_beats_the_median(spark):
    path = data_dir("sf0.01")
    t = Tables(spark, path)
    rows = (t.shipment.distinct().join(t.trip, ["departs_at", "driver_id"])
            .withColumn("lead", hours_fraction("departs_at", "delivers_at")))
    median = rows.agg(F.median("lead")).first()[0]
    pred = jobs.learn_delivery_lead(spark, path).join(rows.select("tracking_id", "departs_at", "driver_id", "lead"),
                                                      ["tracking_id", "departs_at", "driver_id"])
    m = pred.agg(F.avg(F.abs(F.col("predicted_lead_hours") - F.col("lead")))).first()[0]
    base = rows.agg(F.avg(F.abs(F.col("lead") - F.lit(median)))).first()[0]
    assert m < base


def test_heavy_consignees_threshold(spark):
    path = data_dir("sf0.01")
    s = Tables(spark, path).shipment.distinct()
    n = s.count()
    counts = {r.consignee_id: r["count"] for r in s.groupBy("consignee_id").count().collect()}
    got = {r.consignee_id: r.shipments for r in jobs.heavy_consignees(spark, path).collect()}
    for c, k in counts.items():
        if k >= 0.01 * n:
            assert c in got
        if k < 0.009 * n:
            assert c not in got
    for c, k in got.items():
        assert abs(k - counts[c]) <= 0.001 * n
