"""What the two price feeds deliver, and what is still to be downloaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsite.functions.prices import parse_delivery_date
from gridsite.operators.normalize import normalize_prices

DAY_INTERVALS = 96
SPRING_CHANGE_INTERVALS = 92


def feed_coverage(payload_rows: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Per location and delivery date, rows and distinct intervals of each feed, and intervals in both.

    ``payload_rows`` are cleaned payload prices with their delivery date,
    ``report_rows`` raw report rows.  A feed without the location and date
    counts 0.
    """
    reports = normalize_prices(report_rows, carry=("deliveryDate",)).withColumn(
        "delivery_date", parse_delivery_date("deliveryDate")
    )
    key = ("location", "delivery_date", "ts")
    both = payload_rows.select(*key, F.lit(1).alias("_p"), F.lit(0).alias("_r")).unionByName(
        reports.select(*key, F.lit(0).alias("_p"), F.lit(1).alias("_r"))
    )
    intervals = both.groupBy(*key).agg(F.sum("_p").alias("_p"), F.sum("_r").alias("_r"))
    p, r = F.col("_p") > 0, F.col("_r") > 0
    return intervals.groupBy("location", "delivery_date").agg(
        F.sum("_p").alias("payload_rows"),
        F.sum("_r").alias("report_rows"),
        F.count_if(p).alias("payload_intervals"),
        F.count_if(r).alias("report_intervals"),
        F.count_if(p & r).alias("shared_intervals"),
    )


def download_plan(wanted: DataFrame, scenarios: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per wanted location, the unbroken runs of dates with missing prices.

    ``wanted`` has a column ``location``.  The dates run from the earliest start
    to the latest end of the scenarios.  A day has 96 intervals, the spring clock
    change (second Sunday of March) 92.
    """
    span = scenarios.agg(F.min("start_date").alias("_lo"), F.max("end_date").alias("_hi")).where("_lo <= _hi")
    days = wanted.select("location").distinct().crossJoin(F.broadcast(span)).select(
        "location", F.explode(F.sequence("_lo", "_hi")).alias("delivery_date")
    )
    d = F.col("delivery_date")
    spring = (F.month(d) == 3) & (F.dayofweek(d) == 1) & F.dayofmonth(d).between(8, 14)
    expected = F.when(spring, SPRING_CHANGE_INTERVALS).otherwise(DAY_INTERVALS)
    have = F.col("payload_intervals") + F.col("report_intervals") - F.col("shared_intervals")
    present = coverage.select("location", "delivery_date", have.alias("_have"))
    missing = days.join(present, ["location", "delivery_date"], "left").select(
        "location", d, F.coalesce("_have", F.lit(0)).alias("_have"), expected.alias("_expected")
    ).where("_have < _expected")
    # dates of one run are equally far from their place among the open dates
    place = F.row_number().over(Window.partitionBy("location").orderBy("delivery_date"))
    return (
        missing.withColumn("_run", F.date_sub(d, place))
        .groupBy("location", "_run")
        .agg(
            F.min(d).alias("date_from"),
            F.max(d).alias("date_to"),
            F.count(F.lit(1)).alias("n_days"),
            F.count_if(F.col("_have") == 0).alias("n_empty_days"),
            F.sum(F.col("_expected") - F.col("_have")).alias("missing_intervals"),
        )
        .drop("_run")
    )
