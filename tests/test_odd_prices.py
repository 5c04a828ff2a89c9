"""Correlation and date handling on values that are easy to get wrong."""

import numpy as np

from gridsite import jobs
from gridsite.operators.correlation import basis_correlation
from gridsite.operators.normalize import normalize_prices


def cells(spark, series):
    rows = [(f"2025-01-01 {h:02d}:00:00", name, float(v)) for name, points in series.items() for h, v in points]
    return spark.createDataFrame(rows, "ts string, location string, basis double").selectExpr(
        "cast(ts as timestamp_ntz) ts", "location", "basis"
    )


def test_series_that_differ_by_rounding_do_not_stop_the_job(spark):
    a = [0.0, 20.3 - 10.1, 30.3 - 20.1, 40.3 - 30.1, 50.3 - 40.1, 60.3 - 50.1]
    found = basis_correlation(cells(spark, {"A": enumerate(a), "B": enumerate([0, 1, 4, 9, 16], 1)})).collect()
    assert [(r.location_a, r.location_b, r.n) for r in found] == [("A", "B", 5)]


def test_an_extreme_value_outside_the_shared_hours_keeps_the_digits(spark):
    draw = np.random.default_rng(4)
    a, b = draw.normal(size=20), draw.normal(size=20)
    made = cells(spark, {"A": [*enumerate(a), (22, -5000)], "B": enumerate(b)})
    assert abs(basis_correlation(made).first().rho - np.corrcoef(a, b)[0, 1]) < 1e-9


def test_span_skips_unreadable_dates(spark):
    days = spark.createDataFrame([("2024-11-02",), ("10/28/2024",), ("2024-11-05",), (None,)], "deliveryDate string")
    assert tuple(jobs._span(days)) == ("2024-11-02", "2024-11-05")


def test_text_times_have_no_time_zone(spark):
    rows = spark.createDataFrame([("2024-03-10 02:30:00", "N1", "5")], "timestamp string, settlementPoint string, price string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert str(normalize_prices(rows).selectExpr("cast(ts as string)").first()[0]) == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_each_text_is_scanned_once(spark):
    columns = "deliveryDate string, deliveryHour int, deliveryInterval int, settlementPoint string, settlementPointPrice string"
    rows = spark.createDataFrame([("2025-01-01", 1, 1, "N1", " 5 "), ("2025-01-01", 1, 1, "N1", "NaN")], columns)
    prices = normalize_prices(rows)
    assert [r.price for r in prices.collect()] == [5.0]
    plan = prices._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(settlementPointPrice") == plan.count("regexp_extract(deliveryDate") == 1
