"""The twelve per-location features of the value model."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsite.operators import basis as B
from gridsite.operators import series as S

# Model feature order.
FEATURES = (
    "spread_p90",
    "spread_p95",
    "spread_mean",
    "cheap_freq_lt0",
    "spike_freq_gt500",
    "spike_runlen_gt500",
    "spike_freq_gt1000",
    "spike_runlen_gt1000",
    "basis_abs_p95",
    "basis_abs_p99",
    "basis_sign_flip_rate",
    "basis_extreme_avg_runlen",
)


@dataclass
class FeatureSet:
    """Features plus the intermediate tables later steps reuse."""

    features: DataFrame
    daily: DataFrame
    basis: DataFrame


def location_features(
    panel: DataFrame,
    hub: str | Column,
    window: int | None = None,
    by: Sequence[str] = (),
    check_hub: bool = True,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> FeatureSet:
    """Spread, negative-price, spike and basis features per location.

    One row per location with at least one daily spread.  The four basis
    features are NULL for a location that never shares a timestamp with the
    hub; the hub's own are 0.  ``window`` defaults to the inferred cadence.
    ``keep`` (for example a checkpoint) is applied to the daily spread table
    before the features are built on it, so callers that also reuse the
    daily table compute the rolling windows once.
    """
    keys = [*by, "location"]
    n = S.window_rows(panel) if window is None else window
    daily = S.daily_spread(S.rolling_mean(panel, n, by), by)
    if keep is not None:
        daily = keep(daily)
    hub_rows = B.hub_series(panel, hub, by, check=check_hub)
    basis = B.basis_vs_hub(panel, hub_rows, by)
    levels = B.basis_levels(basis, by)
    feats = (
        S.spread_stats(daily, by)
        .join(S.negative_price_share(panel, by), on=keys, how="left")
        .join(S.spike_stats(panel, by), on=keys, how="left")
        .join(B.basis_tail(basis, by, levels), on=keys, how="left")
        .join(B.basis_sign_flip_rate(basis, by), on=keys, how="left")
        .join(B.basis_extreme_episodes(basis, by, levels), on=keys, how="left")
        .select(*keys, *FEATURES)
    )
    return FeatureSet(features=feats, daily=daily, basis=basis)


def monthly_location_features(panel: DataFrame, hub: str, window: int | None = None) -> DataFrame:
    """The twelve features recomputed within each calendar month of ts.

    Rolling windows, runs and percentiles never reach into another month; the
    window length comes from the cadence of the whole panel.
    """
    n = S.window_rows(panel) if window is None else window
    monthly = panel.withColumn("month", F.date_format("ts", "yyyy-MM"))
    fs = location_features(monthly, hub, window=n, by=["month"])
    return fs.features.select("location", "month", *FEATURES)
