"""Ordered per-key window frames that do not put a whole key in one task.

Several features look back a fixed number of rows along each location's
ordered series (previous row for gaps and runs, the last n rows for a rolling
mean).  A plain ``Window.partitionBy('location')`` sends every row of a
location to one task; a location that holds a large share of the data would
then dominate the job.  ``lookback_window`` gives exactly the same result but
partitions by (key, bucket), where the bucket (by default the calendar date of
the leading order column) only moves forward along the order:

1. A small summary counts rows per (key, bucket) and gives each bucket its
   starting position in the key's series.
2. One window pass over (key, bucket) computes every row whose frame lies
   inside its bucket.
3. Only the first ``lookback`` rows of each bucket need rows from earlier
   buckets.  They are recomputed in a second, small pass together with copies
   of the last ``lookback`` rows of the preceding buckets (a halo).

The second pass touches about 2 * lookback rows per bucket, so the work is one
shuffle of the data plus a small fix-up, and no task holds more than one
bucket of one key.

A price panel that several ordered steps read is dealt out once by
:func:`arrange_by_day`.  Its rows then lie by week and group of locations, in
order of day and time, and every later window over (location, week) runs where
they are.  Few rows lie near the edge of a week, so little is left to move for
the second pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridsite.functions.prices import ARRIVAL_ORDER

#: Where an arranged row lies: its week (the Monday), and the group of its location.
WEEK, GROUP = "_week", "_group"
PLACE = (GROUP, WEEK)
#: Groups that a week's locations are dealt into, so that a week is not one task's work.
GROUPS = 8

_B = "_seq_bucket"
_RN = "_seq_rn"
_CNT = "_seq_cnt"
_START = "_seq_start"
_NEXT = "_seq_next"
_HALO = "_seq_halo"


def placed(df: DataFrame) -> list[str]:
    """The placing columns of an arranged table, none for any other."""
    return list(PLACE) if set(PLACE) <= set(df.columns) else []


def deal_out(df: DataFrame) -> DataFrame:
    """Bring together the rows of each week and group of locations.

    The fixed number of partitions makes two tables dealt out like this meet
    in a join without moving again.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *PLACE)


def arrange_by_day(panel: DataFrame) -> DataFrame:
    """The panel dealt out by week, each location's rows in order.

    ``arrival`` takes the place of the arrival columns: the rank of a row in
    its location's week by time and arrival, the same for copies.  The result is
    persisted, and filled at once: Spark only knows how a persisted table is
    dealt out and sorted when it exists.
    """
    group = F.pmod(F.xxhash64("location"), F.lit(GROUPS)).cast("int")
    rows = deal_out(panel.withColumns({WEEK: F.trunc("ts", "week"), GROUP: group}))
    series = [*PLACE, "location"]
    rank = F.rank().over(Window.partitionBy(*series).orderBy("ts", *ARRIVAL_ORDER))
    others = [c for c in panel.columns if c not in ARRIVAL_ORDER]
    ordered = rows.select(*others, rank.alias("arrival"), *PLACE).sortWithinPartitions(*series, "ts", "arrival")
    ordered = ordered.persist(StorageLevel.MEMORY_AND_DISK)
    ordered.count()
    return ordered


def lookback_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int,
    compute: Callable[[WindowSpec], dict[str, Column]],
    bucket: Column | None = None,
) -> DataFrame:
    """Add columns computed over ``rowsBetween(-lookback, 0)`` along each key.

    ``compute(frame)`` returns {name: column} using window functions over
    ``frame``, which behaves as ``Window.partitionBy(*keys).orderBy(*order)
    .rowsBetween(-lookback, 0)``.  ``bucket`` must never decrease along
    ``order`` within a key (default: the date of the first order column).
    Returns the input columns plus the computed ones.
    """
    if lookback < 0:
        raise ValueError("lookback must be >= 0")
    keys = list(keys)
    order = list(order)
    out_cols = list(df.columns)
    if bucket is None and placed(df):
        # an arranged table has its week already, and stays where it is
        x, at, part = df, WEEK, [*PLACE, *keys]
    else:
        x, at = df.withColumn(_B, F.to_date(F.col(order[0])) if bucket is None else bucket), _B
        part = [*keys, _B]
    frame = Window.partitionBy(*part).orderBy(*order).rowsBetween(-lookback, 0)
    if lookback == 0:
        return x.withColumns(compute(frame)).select(*out_cols, *compute(frame).keys())

    names = list(compute(frame).keys())

    # 1. Row count and starting position of each bucket, plus the later
    #    buckets that may need this bucket's last rows.
    summary = x.groupBy(*part).agg(F.count(F.lit(1)).alias(_CNT))
    along = Window.partitionBy(*keys).orderBy(at)
    summary = summary.withColumn(
        _START,
        F.coalesce(F.sum(_CNT).over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    summary = summary.withColumn(
        _NEXT,
        F.collect_list(F.struct(F.col(at).alias("b"), F.col(_START).alias("s"))).over(
            along.rowsBetween(1, lookback)
        ),
    )

    # 2. One pass over (key, bucket): row numbers, bucket sizes and the
    #    frame columns of every row.
    ordered = Window.partitionBy(*part).orderBy(*order)
    whole = Window.partitionBy(*part)
    x = x.withColumns({_RN: F.row_number().over(ordered), _CNT: F.count(F.lit(1)).over(whole)}).withColumns(
        compute(frame)
    )
    inside = x.where(F.col(_RN) > lookback).select(*out_cols, *names)

    # 3. Rows near bucket edges (at most 2 * lookback per bucket): heads are
    #    recomputed, tails are copied into the later buckets whose frames
    #    reach back to them.  Only these rows meet the bucket summary.
    edge = x.where((F.col(_RN) <= lookback) | (F.col(_RN) > F.col(_CNT) - lookback)).select(
        *dict.fromkeys([*out_cols, at]), _RN, _CNT
    )
    edge = edge.join(summary.drop(_CNT), on=part, how="inner")
    pos = F.col(_START) + F.col(_RN) - 1
    own_dest = F.array(F.struct(F.col(at).alias("b"), F.lit(False).alias("halo")))
    own = F.when(F.col(_RN) <= lookback, own_dest).otherwise(F.filter(own_dest, lambda t: F.lit(False)))
    targets = F.transform(
        F.filter(F.col(_NEXT), lambda t: t["s"] - lookback <= pos),
        lambda t: F.struct(t["b"].alias("b"), F.lit(True).alias("halo")),
    )
    dest = F.when(F.col(_RN) > F.col(_CNT) - lookback, F.concat(own, targets)).otherwise(own)
    edge = (
        edge.select(*out_cols, F.explode(dest).alias("_dest"))
        .withColumn(at, F.col("_dest.b"))
        .withColumn(_HALO, F.col("_dest.halo"))
        .drop("_dest")
    )
    fixed = edge.withColumns(compute(frame)).where(~F.col(_HALO)).select(*out_cols, *names)
    return inside.unionByName(fixed)


def previous_value(frame: WindowSpec, c: str | Column) -> Column:
    """Value of the previous row in a ``rowsBetween(-1, 0)`` frame (NULL on the first row)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(F.lit(1)).over(frame) == 2, F.first(col).over(frame))
