"""What batteries could earn, and when the whole market spikes, at the latest prices.

Both work on the current-price table: one price per location and delivery
interval (see :func:`gridsite.plans.ingest.current_prices`).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a charge or discharge block, and the hours that they last.
BLOCK_ROWS, BLOCK_HOURS = 12, 3.0


def battery_trading_revenue(current: DataFrame) -> DataFrame:
    """Best revenue of one charge and one later discharge a day, summed by location and month.

    A block is twelve consecutive rows of a day.  For each discharge block the
    cheapest charge block that ends before it is a running minimum, so a day is
    read once in order.  A day on which no pair gains anything earns 0.
    """
    day = Window.partitionBy("location", "delivery_date").orderBy("delivery_hour", "dst_flag", "delivery_interval")
    block = day.rowsBetween(1 - BLOCK_ROWS, 0)
    whole = F.count(F.lit(1)).over(block) == BLOCK_ROWS
    blocks = current.select(
        "location", "delivery_date", "delivery_hour", "dst_flag", "delivery_interval", F.when(whole, F.avg("price").over(block)).alias("_mean")
    )
    charge = F.min("_mean").over(day.rowsBetween(Window.unboundedPreceding, -BLOCK_ROWS))
    days = (
        blocks.select("location", "delivery_date", (F.col("_mean") - charge).alias("_gain"))
        .groupBy("location", "delivery_date")
        .agg((BLOCK_HOURS * F.greatest(F.max("_gain"), F.lit(0.0))).alias("_value"))
    )
    return days.groupBy("location", F.date_format("delivery_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("_value").alias("revenue")
    )


def _event_starts(times: DataFrame, gap_minutes: int) -> DataFrame:
    """The start of the event that each distinct ts belongs to.

    Each day is ordered on its own, together with the last minutes of the day
    before it, which show whether its first event began earlier.  Only one row a
    day is needed to carry an event's start over midnight.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes), F.lit(0))
    here, next_day = F.to_date("ts"), F.to_date(F.col("ts") + gap)
    seen_in = F.array_distinct(F.array(here, next_day))
    rows = times.select("ts", here.alias("_own"), F.explode(seen_in).alias("_day"))
    day = Window.partitionBy("_day").orderBy("ts")
    before = F.lag("ts").over(day)
    starts = F.when(before.isNull() | (F.col("ts") > before + gap), F.col("ts"))
    rows = rows.withColumn("_start", starts).where(F.col("_own") == F.col("_day"))
    rows = rows.withColumn("_start", F.last("_start", ignorenulls=True).over(day))
    days = rows.groupBy("_day").agg(F.max("_start").alias("_last"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_day", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    return rows.join(carried, "_day").select("ts", F.coalesce("_start", "_carried").alias("event_start"))


def price_spike_events(current: DataFrame, threshold: float = 500.0, gap_minutes: int = 15) -> DataFrame:
    """Market-wide spikes: when they began and ended, how many locations they reached and how high prices went.

    Prices above ``threshold`` at any location belong to one event as long as no
    more than ``gap_minutes`` pass between them.
    """
    # only the spikes are read again, so only they are kept
    spikes = current.where(F.col("price") > threshold).select("ts", "location", "price").persist(StorageLevel.MEMORY_AND_DISK)
    events = _event_starts(spikes.select("ts").distinct(), gap_minutes)
    # one row for each location and event before the locations of an event meet
    reached = (
        spikes.join(events, "ts")
        .groupBy("event_start", "location")
        .agg(F.max("price").alias("price"))
        .groupBy("event_start")
        .agg(
            F.count(F.lit(1)).alias("n_locations"),
            F.max("price").alias("peak_price"),
            F.min_by("location", F.struct(-F.col("price"), "location")).alias("peak_location"),
        )
    )
    spans = events.groupBy("event_start").agg(F.max("ts").alias("event_end"), F.count(F.lit(1)).alias("n_intervals"))
    return spans.join(reached, "event_start").select(
        "event_start", "event_end", "n_intervals", "n_locations", "peak_price", "peak_location"
    )
