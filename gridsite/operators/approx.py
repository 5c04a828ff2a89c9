"""Approximate quantiles and distinct counts for long histories.

All use mergeable sketches whose size does not grow with the group:
``percentile_approx`` at accuracy 10,000, i.e. rank error 1e-4, and
HyperLogLog++ at 1% relative standard error.  Quantiles are interpolated
between the two neighbouring values, as exact ones are.  The sketch is asked
for ``GRID`` evenly spaced ranks, so the neighbours are found exactly in groups
of up to that many values and within a rank error of 1 / ``GRID`` beyond.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000
GRID = 1000


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per group, each quantile of ``value`` by linear interpolation, in one pass over the rows."""
    grid = [(k + 0.5) / GRID for k in range(GRID)]
    out = df.groupBy(*keys).agg(
        F.count(value).alias("_n"), F.percentile_approx(value, grid, ACCURACY).alias("_grid")
    )

    def ranked(rank: Column) -> Column:
        """The value at a rank from 0, read at the middle of its share of the grid."""
        return F.try_element_at("_grid", F.floor((rank + 0.5) * GRID / F.col("_n")).cast("int") + 1)

    def quantile(q: float) -> Column:
        place = (F.col("_n") - 1) * F.lit(float(q))
        low = F.floor(place)
        below, above = ranked(low), ranked(F.least(low + 1, F.col("_n") - 1))
        return below + (above - below) * (place - low)

    return out.select(*keys, *[quantile(q).alias(name) for q, name in zip(quantiles, names)])


def approx_spread_quantiles(daily: DataFrame) -> DataFrame:
    """Approximate P90 and P95 of daily spread per location."""
    return approx_quantiles(daily, ["location"], "daily_spread", [0.9, 0.95], ["spread_p90", "spread_p95"])


def approx_basis_tail(basis: DataFrame) -> DataFrame:
    """Approximate P95 and P99 of |basis| per location."""
    x = basis.select("location", F.abs("basis").alias("_abs"))
    return approx_quantiles(x, ["location"], "_abs", [0.95, 0.99], ["basis_abs_p95", "basis_abs_p99"])


def approx_distinct_locations(rows: DataFrame) -> DataFrame:
    """Approximate distinct non-null locations per stored delivery date."""
    return rows.groupBy("deliveryDate").agg(
        F.approx_count_distinct("settlementPoint", 0.01).alias("n_locations")
    )
