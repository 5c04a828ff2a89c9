"""Pairwise Pearson correlation of basis between locations.

Each pair's correlation uses only the timestamps where both locations have a
cell, with means and variances over those joint timestamps.  Locations are
dealt into tiles and time into blocks.  A task gets the cells of two tiles in
one block and reduces them with matrix products to centred moments for each
pair: the joint count, both means, and the sums of squares and products around
them.  The moments of a pair's blocks are then merged.  So neither the number
of locations nor the length of the history decides how much a task holds.

Centred moments keep their digits when a series moves between distant levels,
and those of a constant series are exactly 0.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsite.operators.sequence import PLACE, placed

# The tile reducer below runs in Python workers.  Shipping this module's
# functions by value lets executors run them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Locations in a tile, and days in a block.
TILE, BLOCK_DAYS = 512, 32
#: Share of a sum of squares below which the part around the mean has lost digits.
CANCELLED = 1e-4

_MOMENTS = "n long, ma double, mb double, saa double, sbb double, sab double"


def basis_pivot_cells(basis: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One value per (ts, location): the mean basis of all its rows."""
    # the place follows from ts and location; with it among the keys, an arranged table is not moved
    cells = basis.groupBy(*by, *placed(basis), "ts", "location").agg(F.avg("basis").alias("basis"))
    return cells.drop(*PLACE)


def _matrix(strips: pd.DataFrame, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values (0 where absent) around a centre for each location, where they are present, and the centres."""
    x = np.zeros((len(times), len(strips)))
    present = np.zeros(x.shape, dtype=bool)
    centre = np.zeros(len(strips))
    for i, (at, values) in enumerate(zip(strips["at"], strips["v"])):
        if len(at):
            rows = np.searchsorted(times, at)
            centre[i] = np.median(values)
            x[rows, i] = np.asarray(values) - centre[i]
            present[rows, i] = True
    return x, present, centre


def _exact_moments(x: np.ndarray, y: np.ndarray, joint: np.ndarray) -> tuple[np.ndarray, ...]:
    """Means and centred sums of one series with several others, in two passes from their first joint value."""
    first, n, k = joint.argmax(axis=0), joint.sum(axis=0), np.arange(y.shape[1])
    a = np.where(joint, x[:, None] - x[first], 0.0)
    b = np.where(joint, y - y[first, k], 0.0)
    ma, mb = a.sum(axis=0) / n, b.sum(axis=0) / n
    a, b = np.where(joint, a - ma, 0.0), np.where(joint, b - mb, 0.0)
    return ma + x[first], mb + y[first, k], (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)


def pair_moments(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Joint count, means and centred sums of every series of ``a`` with every one of ``b``, each as a matrix.

    Both have a row per location with its sorted times (``at``) and values (``v``).
    """
    times = np.unique(np.concatenate([np.asarray(t, dtype=np.int64) for t in [*a["at"], *b["at"]]]))
    (x, in_x, cx), (y, in_y, cy) = _matrix(a, times), _matrix(b, times)
    wx, wy = in_x.astype(float), in_y.astype(float)
    n = wx.T @ wy
    some = np.maximum(n, 1)
    sa, sb, qa, qb = x.T @ wy, wx.T @ y, (x * x).T @ wy, wx.T @ (y * y)
    ma, mb = sa / some, sb / some
    saa, sbb, sab = qa - sa * ma, qb - sb * mb, x.T @ y - sa * mb
    doubtful = (n > 0) & ((saa < CANCELLED * qa) | (sbb < CANCELLED * qb))
    for i in np.flatnonzero(doubtful.any(axis=1)):
        # in slices, so that a long tile is never copied whole
        for js in np.array_split(np.flatnonzero(doubtful[i]), -(-int(doubtful[i].sum()) // 64)):
            joint = in_x[:, i, None] & in_y[:, js]
            ma[i, js], mb[i, js], saa[i, js], sbb[i, js], sab[i, js] = _exact_moments(x[:, i], y[:, js], joint)
    return n, ma + cx[:, None], mb + cy[None, :], saa, sbb, sab


def _tile_moments(strips: pd.DataFrame) -> pd.DataFrame:
    """Moments of every pair with one location in each of two tiles, which may be the same, in one block."""
    low, high = strips["_low"].iat[0], strips["_high"].iat[0]
    a, b = (strips[strips["_tile"] == tile].reset_index(drop=True) for tile in (low, high))
    names_a, names_b = (x["location"].to_numpy(dtype=object) for x in (a, b))
    moments = pair_moments(a, b) if len(a) and len(b) else [np.zeros((len(a), len(b)))] * 6
    listed = bool(strips["_listing"].iat[0])
    wanted = np.ones(moments[0].shape, dtype=bool) if listed else moments[0] > 0
    if low == high:
        wanted &= names_a[:, None] < names_b[None, :]
    i, j = np.nonzero(wanted)
    n, ma, mb, saa, sbb, sab = (m[i, j] for m in moments)
    swap = names_a[i] > names_b[j]
    sides = (names_a[i], names_b[j]), (ma, mb), (saa, sbb)
    (first, second), (ma, mb), (saa, sbb) = ((np.where(swap, q, p), np.where(swap, p, q)) for p, q in sides)
    return pd.DataFrame(
        {"location_a": first, "location_b": second, "n": n.astype("int64"), "ma": ma, "mb": mb, "saa": saa, "sbb": sbb, "sab": sab}
    )


def _merged(one: Column, other: Column) -> Column:
    """Moments of two disjoint sets of joint timestamps together."""
    n = one["n"] + other["n"]
    da, db = other["ma"] - one["ma"], other["mb"] - one["mb"]
    share = F.try_divide(other["n"].cast("double"), n)
    weight = one["n"] * share
    both = F.struct(
        n.alias("n"),
        (one["ma"] + da * share).alias("ma"),
        (one["mb"] + db * share).alias("mb"),
        (one["saa"] + other["saa"] + da * da * weight).alias("saa"),
        (one["sbb"] + other["sbb"] + db * db * weight).alias("sbb"),
        (one["sab"] + other["sab"] + da * db * weight).alias("sab"),
    )
    return F.when(one["n"] == 0, other).when(other["n"] == 0, one).otherwise(both)


def basis_correlation(cells: DataFrame, by: Sequence[str] = (), block: Column | None = None) -> DataFrame:
    """Pearson correlation of basis for every pair of locations over shared timestamps.

    ``rho`` is NULL when fewer than two shared timestamps exist or either
    series is constant over them.  ``block`` groups timestamps into the units
    reduced in one task (default: 32 days).
    """
    by = list(by)
    days = F.call_function("div", F.unix_date(F.to_date("ts")), F.lit(BLOCK_DAYS))
    block = days if block is None else block
    cell = F.struct(F.unix_micros(F.col("ts").cast("timestamp")).alias("at"), F.col("basis").alias("v"))
    # means are kept as distances from each location's lowest value, which an offset can't blur
    names = cells.where(F.col("location").isNotNull()).groupBy(*by, "location").agg(F.min("basis").alias("_base"))
    names = names.persist(StorageLevel.MEMORY_AND_DISK)
    strips = (
        cells.where(F.col("basis").isNotNull())
        .groupBy(*by, "location", block.alias("_block"))
        .agg(F.sort_array(F.collect_list(cell)).alias("_cells"))
        .join(F.broadcast(names), [*by, "location"])
        .select(
            *by, "location", "_block", F.lit(False).alias("_listing"), F.col("_cells.at").alias("at"),
            F.transform("_cells.v", lambda v: v - F.col("_base")).alias("v"),
        )
    )
    # one block without cells lists every pair, those that never meet too
    listing = names.select(
        *by, "location", F.lit(None).cast(strips.schema["_block"].dataType).alias("_block"), F.lit(True).alias("_listing"),
        F.array().cast("array<bigint>").alias("at"), F.array().cast("array<double>").alias("v"),
    )
    tiles = max(1, -(-names.select("location").distinct().count() // TILE))
    tile = F.pmod(F.xxhash64("location"), F.lit(tiles)).cast("int")
    dealt = strips.unionByName(listing).select(
        "*", tile.alias("_tile"), F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("_other")
    )
    dealt = dealt.withColumn("_low", F.least("_tile", "_other")).withColumn("_high", F.greatest("_tile", "_other")).drop("_other")
    keys = "".join(f"{c} {t}, " for c, t in cells.select(*by).dtypes)
    moments = dealt.groupBy(*by, "_listing", "_block", "_low", "_high").applyInPandas(
        _with_keys(by), schema=f"{keys}location_a string, location_b string, {_MOMENTS}"
    )
    part = F.struct(*(c.split()[0] for c in _MOMENTS.split(", ")))
    zero = F.struct(*(F.lit(0).cast(c.split()[1]).alias(c.split()[0]) for c in _MOMENTS.split(", ")))
    pairs = moments.groupBy(*by, "location_a", "location_b").agg(F.sort_array(F.collect_list(part)).alias("_parts"))
    whole = pairs.select(*by, "location_a", "location_b", F.aggregate("_parts", zero, _merged).alias("_m")).select(
        *by, "location_a", "location_b", "_m.*"
    )
    rho = F.try_divide(F.col("sab"), F.sqrt("saa") * F.sqrt("sbb"))
    defined = (F.col("n") >= 2) & (F.col("saa") > 0) & (F.col("sbb") > 0)
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), rho))
    return whole.select(*by, "location_a", "location_b", "n", F.when(defined, bounded).alias("rho"))


def _with_keys(names: list[str]):
    """Wrap the tile reducer so the leading grouping values are returned too."""

    def run(key: tuple, strips: pd.DataFrame) -> pd.DataFrame:
        out = _tile_moments(strips)
        for i, name in enumerate(names):
            out.insert(i, name, key[i])
        return out

    return run
