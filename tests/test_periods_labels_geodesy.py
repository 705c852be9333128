"""Local days across clock changes, French labels and geodesic distances."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from panier.functions import geodesy
from panier.functions.geodesy import vincenty_distance
from panier.functions.periods import local_date, local_day_bounds, local_month
from panier.plans.sales import french_number, french_report_labels


def test_local_day_bounds_on_clock_changes():
    lo, hi = local_day_bounds("2025-03-30")
    assert lo == dt.datetime(2025, 3, 29, 23, tzinfo=dt.timezone.utc)
    assert hi - lo == dt.timedelta(hours=23)
    lo, hi = local_day_bounds("2025-10-26")
    assert hi - lo == dt.timedelta(hours=25)
    lo, hi = local_day_bounds("2025-01-01", "2025-01-31")
    assert hi - lo == dt.timedelta(days=31)


def test_local_date_and_month(spark):
    rows = [(dt.datetime(2025, 3, 29, 23, 30, tzinfo=dt.timezone.utc),),
            (dt.datetime(2025, 1, 31, 23, 30, tzinfo=dt.timezone.utc),)]
    df = spark.createDataFrame(rows, "t timestamp")
    got = df.select(local_date(F.col("t")).alias("d"), local_month(F.col("t")).alias("m")).collect()
    assert got[0].d == dt.date(2025, 3, 30)
    assert got[1].d == dt.date(2025, 2, 1) and got[1].m == dt.date(2025, 2, 1)


def test_french_labels(spark):
    rows = [(dt.date(2025, 3, 3), 12345.6, 12.5, 1.1), (dt.date(2025, 8, 17), -1234.5, None, None)]
    df = spark.createDataFrame(rows, "day date, revenue double, basket double, revenue_ratio double")
    got = french_report_labels(df).collect()
    assert got[0].day_label == "lundi 3 mars 2025"
    assert got[0].revenue_label == "12 345,60 €"
    assert got[0].basket_label == "12,50 €"
    assert got[0].revenue_ratio_label == "110 %"
    assert got[1].day_label == "dimanche 17 août 2025"
    assert got[1].revenue_label == "-1 234,50 €"
    assert got[1].basket_label is None and got[1].revenue_ratio_label is None
    one = spark.range(1).select(french_number(F.lit(2.5), 0).alias("x")).first().x
    assert one == "2"


def test_vincenty_reference_distances(spark):
    rows = [(-37.95103341666667, 144.42486788888888, -37.65282113888889, 143.92649552777777, 54972.271),
            (0.0, 0.0, 0.0, 1.0, 111319.491), (43.5, -1.46, 43.5, -1.46, 0.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, want double")
    for r in df.select("want", vincenty_distance(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m")).collect():
        assert abs(r.m - r.want) < 1e-3
    none = spark.createDataFrame([(None, 1.0)], "a double, b double").select(
        vincenty_distance(F.col("a"), F.col("b"), F.lit(0.0), F.lit(0.0)).alias("m")).first().m
    assert none is None


def test_distances_of_nearly_antipodal_points(spark):
    """Published geodesic distances, which a plain Vincenty iteration does not reach."""
    known = [(0.0, 0.0, 0.5, 179.5, 19936288.579), (0.0, 0.0, 0.5, 179.7, 19944127.421),
             (-30.0, 0.0, 29.9, 179.8, 19989832.8276), (29.9, -170.0, -30.0, 10.2, 19989832.8276),
             (0.0, 0.0, 0.0, 180.0, 20003931.4586), (90.0, 0.0, -90.0, 77.0, 20003931.4586),
             (0.0, 0.0, 0.0, 179.0, math.radians(179) * 6378137), (0.00001, 0.0, 0.0, -179.0, math.radians(179) * 6378137)]
    df = spark.createDataFrame(known, "lat1 double, lon1 double, lat2 double, lon2 double, metres double")
    for r in df.select("*", vincenty_distance(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")).alias("got")).collect():
        assert abs(r.got - r.metres) < 0.01, r


def test_both_solvers_agree_where_both_apply(spark, monkeypatch):
    points = spark.range(40).select(*[(F.rand(seed) * span - span / 2).alias(name) for seed, (name, span) in enumerate(
        [("lat1", 170), ("lon1", 360), ("lat2", 170), ("lon2", 360)])]).collect()
    df = spark.createDataFrame(points)
    distance = lambda: vincenty_distance(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")).alias("d")
    plain = [r.d for r in df.select(distance()).collect()]
    monkeypatch.setattr(geodesy, "NEARLY_ANTIPODAL", math.pi)
    assert all(abs(a - r.d) < 0.01 for a, r in zip(plain, df.select(distance()).collect()))
