"""Basis to the benchmark hub and the features built on it.

Basis is a location's price minus the hub's price at exactly the same
timestamp.  The hub series is an ordinary equi-join input on ``ts``: it is
shuffled by timestamp like the panel (or broadcast by adaptive execution when
its measured size is small), so no fixed broadcast of a side that grows with
the date range is ever requested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsite.functions.prices import ARRIVAL_ORDER
from gridsite.operators.sequence import GROUP, GROUPS, PLACE, WEEK, deal_out, lookback_window, placed, previous_value
from gridsite.operators.series import run_starts

HUB_ARRIVAL = ("hub_posted_at", "hub_request_id", "hub_row_no")
BASIS_ORDER = ("ts", *ARRIVAL_ORDER, *HUB_ARRIVAL)
ARRANGED_ORDER = ("ts", "arrival", "hub_arrival")
DEAD_BAND = 1e-6
EPISODE_QUANTILE = 0.9


class HubMissingError(ValueError):
    """The benchmark hub has no rows in the panel."""


def hub_series(panel: DataFrame, hub: str | Column, by: Sequence[str] = (), check: bool = True) -> DataFrame:
    """The hub's panel rows as (ts, hub_price, arrival columns); fails if there are none.

    ``hub`` may be a column (one hub per group of ``by``); then the emptiness
    check is left to the caller.
    """
    is_col = isinstance(hub, Column)
    rows = panel.where(F.col("location") == (hub if is_col else F.lit(hub)))
    if check and not is_col and rows.limit(1).count() == 0:
        raise HubMissingError(f"hub {hub!r} has no price rows")
    return rows.select(
        *by,
        "ts",
        F.col("price").alias("hub_price"),
        *[c for c in (*ARRIVAL_ORDER, "arrival", WEEK) if c in panel.columns],
    )


def basis_vs_hub(panel: DataFrame, hub_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every panel row paired with every hub row at the same ts; basis = price - hub_price.

    Rows without a hub row at their ts drop out; repeated rows multiply.  The
    rows of an arranged panel stay where they are: each group of locations gets
    the hub's rows of its weeks.
    """
    if placed(panel):
        paired = _paired_by_week(panel, hub_rows, by)
    else:
        hub = hub_rows.select(
            *by,
            "ts",
            "hub_price",
            *[F.col(c).alias(f"hub_{c}") for c in ARRIVAL_ORDER if c in hub_rows.columns],
        )
        paired = panel.join(hub, on=[*by, "ts"], how="inner")
    return paired.withColumn("basis", F.col("price") - F.col("hub_price"))


def _paired_by_week(panel: DataFrame, hub_rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """An arranged panel's rows with the hub rows at their ts, found by day and time in a map of the hub's week.

    Spark joins tables where they lie only on the very columns that dealt them
    out, hence one row per week and group of locations.
    """
    at_ts = hub_rows.groupBy(*by, WEEK, "ts").agg(
        F.sort_array(F.collect_list(F.struct(F.col("arrival").alias("hub_arrival"), "hub_price"))).alias("_hubs")
    )
    times = F.map_from_entries(F.collect_list(F.struct("ts", "_hubs")))
    days = at_ts.groupBy(*by, WEEK, F.to_date("ts").alias("_date")).agg(times.alias("_times"))
    weeks = days.groupBy(*by, WEEK).agg(F.map_from_entries(F.collect_list(F.struct("_date", "_times"))).alias("_hub_week"))
    found = F.col("_hub_week")
    if by:
        weeks = weeks.groupBy(WEEK).agg(F.map_from_entries(F.collect_list(F.struct(F.struct(*by), found))).alias("_hub_week"))
        found = F.try_element_at(found, F.struct(*[panel[c] for c in by]))
    weeks = deal_out(weeks.withColumn(GROUP, F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1)))))
    weeks = weeks.persist(StorageLevel.MEMORY_AND_DISK)
    weeks.count()
    met = panel.join(weeks.hint("shuffle_hash"), on=list(PLACE)).select(
        *panel.columns, F.explode(F.try_element_at(F.try_element_at(found, F.to_date("ts")), F.col("ts"))).alias("_hub")
    )
    return met.select(*panel.columns, "_hub.hub_price", "_hub.hub_arrival")


def basis_order(basis: DataFrame) -> tuple[str, ...]:
    """The columns that order a location's basis rows."""
    return ARRANGED_ORDER if placed(basis) else BASIS_ORDER


def basis_levels(basis: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact P90, P95 and P99 of |basis| per location, repeats included (``_levels``).

    Exact percentiles move every distinct value.  These only depend on the
    highest values, so the others first become one value: a rough P80, which
    lies between the P75 and the P85.  The result is kept for all steps that read it.
    """
    keys, size = [*by, "location"], F.abs("basis")
    rough = F.when(F.count(F.lit(1)) >= 100, F.percentile_approx(size, 0.8, 20)).otherwise(0.0)
    floors = basis.groupBy(*keys).agg(rough.alias("_floor"))
    levels = F.percentile(F.greatest(size, F.col("_floor")), F.array(*[F.lit(q) for q in (EPISODE_QUANTILE, 0.95, 0.99)]))
    out = basis.join(F.broadcast(floors), on=keys).groupBy(*keys).agg(levels.alias("_levels"))
    return out.persist(StorageLevel.MEMORY_AND_DISK)


def basis_tail(basis: DataFrame, by: Sequence[str] = (), levels: DataFrame | None = None) -> DataFrame:
    """P95 and P99 of |basis| per location, from its :func:`basis_levels`."""
    levels = basis_levels(basis, by) if levels is None else levels
    return levels.select(
        *by, "location", F.col("_levels")[1].alias("basis_abs_p95"), F.col("_levels")[2].alias("basis_abs_p99")
    )


def basis_sign_flip_rate(basis: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sign changes between consecutive rows outside the dead band, over max(1, rows - 1).

    Dead-band rows (|basis| < 1e-6) are skipped before signs are compared, so
    +, 0, - is one flip.  A location whose rows all fall in the dead band gets 0.
    """
    keys = [*by, "location"]
    signed = basis.where(F.abs("basis") >= DEAD_BAND).withColumn("_sign", F.signum("basis"))

    def compute(frame):
        return {"_prev_sign": previous_value(frame, "_sign")}

    flips = (
        lookback_window(signed, keys, basis_order(basis), 1, compute)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(F.col("_prev_sign").isNotNull() & (F.col("_prev_sign") != F.col("_sign"))).alias("_f"),
        )
    )
    located = basis.select(*keys).distinct()
    return located.join(flips, on=keys, how="left").select(
        *keys,
        F.coalesce(F.col("_f") / F.greatest(F.lit(1), F.col("_n") - 1), F.lit(0.0)).alias(
            "basis_sign_flip_rate"
        ),
    )


def basis_extreme_episodes(basis: DataFrame, by: Sequence[str] = (), levels: DataFrame | None = None) -> DataFrame:
    """Mean run length of rows with |basis| strictly above the location's own P90, from its :func:`basis_levels`."""
    keys = [*by, "location"]
    levels = basis_levels(basis, by) if levels is None else levels
    # one number per location, brought to the rows
    q = levels.select(*keys, F.col("_levels")[0].alias("_q"))
    flagged = basis.join(F.broadcast(q), on=keys, how="inner").withColumn("_x", F.abs("basis") > F.col("_q"))
    x = run_starts(flagged, keys, basis_order(basis), ["_x"])
    return x.groupBy(*keys).agg(
        F.coalesce(
            F.try_divide(F.count_if("_x"), F.count_if("_x_start")), F.lit(0.0)
        ).alias("basis_extreme_avg_runlen")
    )


def hub_match_coverage(panel: DataFrame, hub_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per location: rows, rows whose ts has a hub row, and the matched share."""
    hub_ts = hub_rows.select(*by, "ts").distinct().withColumn("_hit", F.lit(True))
    x = panel.join(hub_ts, on=[*by, "ts"], how="left")
    return x.groupBy(*by, "location").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_hit").isNotNull()).alias("n_matched"),
    ).withColumn("share", F.col("n_matched") / F.col("n_rows"))
