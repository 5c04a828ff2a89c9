"""Per-location time-series features of the price panel.

Ordered steps (gaps, rolling mean, spike runs) go through
:func:`gridsite.operators.sequence.lookback_window`, which keeps each task to
one (location, day) bucket.  Aggregates are plain ``groupBy`` with map-side
partial aggregation.

Every operator takes ``by``: extra key columns that split the panel into
independent problems (a calendar month, a parameter scenario).  With the
default ``()`` a location is one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsite.functions.prices import ARRIVAL_ORDER
from gridsite.operators.sequence import lookback_window, placed, previous_value

SERIES_ORDER = ("ts", *ARRIVAL_ORDER)
ARRANGED_ORDER = ("ts", "arrival")
WINDOW_MINUTES = 180
SPIKE_THRESHOLDS = (500, 1000)


class CadenceError(ValueError):
    """The reporting cadence cannot give a rolling window."""


def _keys(by: Sequence[str]) -> list[str]:
    return [*by, "location"]


def series_order(panel: DataFrame) -> tuple[str, ...]:
    """The columns that order a location's rows; an arranged panel has their rank in a week instead."""
    return ARRANGED_ORDER if placed(panel) else SERIES_ORDER


def interval_gaps(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Seconds from each location's previous row to this one (first rows drop out)."""

    def compute(frame):
        return {"_prev_ts": previous_value(frame, "ts")}

    x = lookback_window(panel, _keys(by), series_order(panel), 1, compute)
    gap = (F.col("ts") - F.col("_prev_ts")).cast("interval second").cast("bigint")
    return x.where(F.col("_prev_ts").isNotNull()).select(*by, "location", "ts", gap.alias("gap_seconds"))


def infer_cadence(panel: DataFrame, by: Sequence[str] = (), strict: bool = True) -> DataFrame:
    """Median gap in minutes (half to even; 15 without gaps) and the 3-hour window in rows.

    A median that rounds to 0 makes ``window_rows`` fail the job, or gives NULL
    when not ``strict``.
    """
    gaps = interval_gaps(panel, by)
    # Without ``by`` this is a global aggregate: one row even when there are no gaps.
    med = gaps.groupBy(*by).agg(F.median(F.col("gap_seconds") / 60.0).alias("_m"))
    minutes = F.coalesce(F.bround(F.col("_m"), 0), F.lit(15.0)).cast("int")
    no_window = F.raise_error(F.lit("median gap rounds to 0 minutes; no rolling window")) if strict else F.lit(None)
    rows = F.when(minutes == 0, no_window).otherwise(F.greatest(F.lit(1), F.bround(F.lit(float(WINDOW_MINUTES)) / minutes, 0).cast("int")))
    return med.select(*by, minutes.alias("median_gap_minutes"), rows.alias("window_rows"))


def window_rows(panel: DataFrame) -> int:
    """The rolling-window length in rows, as a Python int (one small action)."""
    return int(infer_cadence(panel).first()["window_rows"])


def rolling_mean(panel: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Mean of each row and the n - 1 rows before it, per location; NULL until n rows exist."""
    if n < 1:
        raise CadenceError(f"window of {n} rows")

    def compute(frame):
        return {
            "rolling_mean": F.when(F.count(F.lit(1)).over(frame) == n, F.avg("price").over(frame))
        }

    return lookback_window(panel, _keys(by), series_order(panel), n - 1, compute)


def daily_spread(rolling: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Max minus min of the day's rolling means, per location and date of ts."""
    return (
        rolling.where(F.col("rolling_mean").isNotNull())
        .groupBy(*by, "location", F.to_date("ts").alias("date"))
        .agg((F.max("rolling_mean") - F.min("rolling_mean")).alias("daily_spread"))
    )


def spread_stats(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact P90, P95 (linear interpolation) and mean of each location's daily spreads."""
    return (
        daily.groupBy(*by, "location")
        .agg(
            F.percentile("daily_spread", F.array(F.lit(0.9), F.lit(0.95))).alias("_p"),
            F.avg("daily_spread").alias("spread_mean"),
        )
        .select(
            *by,
            "location",
            F.col("_p")[0].alias("spread_p90"),
            F.col("_p")[1].alias("spread_p95"),
            "spread_mean",
        )
    )


def negative_price_share(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of each location's rows priced strictly below zero."""
    return panel.groupBy(*by, "location").agg(
        (F.count_if(F.col("price") < 0) / F.count(F.lit(1))).alias("cheap_freq_lt0")
    )


def run_starts(flagged: DataFrame, keys: Sequence[str], order: Sequence[str], flags: Sequence[str]) -> DataFrame:
    """Add ``<flag>_start``: the row is flagged and the row before it (if any) is not."""

    def compute(frame):
        return {
            f"{f}_start": F.col(f) & ~F.coalesce(previous_value(frame, f), F.lit(False)) for f in flags
        }

    return lookback_window(flagged, keys, order, 1, compute)


def spike_stats(
    panel: DataFrame, by: Sequence[str] = (), thresholds: Sequence[int] = SPIKE_THRESHOLDS
) -> DataFrame:
    """Share of rows above each threshold and mean length of consecutive runs above it."""
    flags = {f"_gt{t}": F.col("price") > t for t in thresholds}
    x = run_starts(panel.withColumns(flags), _keys(by), series_order(panel), list(flags))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for t in thresholds:
        aggs += [F.count_if(F.col(f"_gt{t}")).alias(f"_f{t}"), F.count_if(F.col(f"_gt{t}_start")).alias(f"_s{t}")]
    out = x.groupBy(*by, "location").agg(*aggs)
    cols = []
    for t in thresholds:
        cols += [
            (F.col(f"_f{t}") / F.col("_n")).alias(f"spike_freq_gt{t}"),
            F.coalesce(F.try_divide(F.col(f"_f{t}"), F.col(f"_s{t}")), F.lit(0.0)).alias(f"spike_runlen_gt{t}"),
        ]
    return out.select(*by, "location", *cols)
