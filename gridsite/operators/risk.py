"""Monthly revenue proxy, training label, hurdle and downside risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CVAR_QUANTILE = 0.95
HURDLE_QUANTILE = 0.25


def monthly_spread(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue proxy R: mean daily spread per location and calendar month ('yyyy-MM')."""
    return daily.groupBy(*by, "location", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.avg("daily_spread").alias("monthly_spread")
    )


def location_label(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Training label y: the mean of a location's monthly proxies (each month weighs the same)."""
    return monthly.groupBy(*by, "location").agg(F.avg("monthly_spread").alias("y"))


def revenue_hurdle(monthly: DataFrame, hurdle: float | None = None, by: Sequence[str] = ()) -> DataFrame:
    """The given hurdle (0 included), else the exact P25 of all monthly proxies; one row per group."""
    if hurdle is not None:
        if by:
            return monthly.select(*by).distinct().withColumn("hurdle", F.lit(float(hurdle)))
        return monthly.sparkSession.range(1).select(F.lit(float(hurdle)).alias("hurdle"))
    return monthly.groupBy(*by).agg(F.percentile("monthly_spread", HURDLE_QUANTILE).alias("hurdle"))


def monthly_shortfall(monthly: DataFrame, hurdle: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """max(0, hurdle - R) per location and month.

    ``hurdle`` has one row per group (a single row without ``by``), so joining
    it is a broadcast of a table whose size is fixed by the number of groups.
    """
    h = F.broadcast(hurdle.select(*by, "hurdle"))
    x = monthly.join(h, on=list(by), how="inner") if by else monthly.crossJoin(h)
    return x.select(
        *by,
        "location",
        "month",
        F.greatest(F.col("hurdle") - F.col("monthly_spread"), F.lit(0.0)).alias("shortfall"),
    )


def cvar_downside(shortfall: DataFrame, by: Sequence[str] = (), q: float = CVAR_QUANTILE) -> DataFrame:
    """Mean of a location's shortfalls at or above their own exact P95 (zeros included)."""
    keys = [*by, "location"]
    tail = shortfall.groupBy(*keys).agg(F.percentile("shortfall", q).alias("_q"))
    return (
        shortfall.join(tail, on=keys, how="inner")
        .groupBy(*keys)
        .agg(F.avg(F.when(F.col("shortfall") >= F.col("_q"), F.col("shortfall"))).alias("downside"))
    )
