"""A panel dealt out by day gives the same features, and its rows stay where they are."""

from __future__ import annotations

import datetime as dt
import random
import re

import numpy as np
from pyspark.sql import functions as F

from gridsite.operators import basis as B
from gridsite.operators import correlation as C
from gridsite.operators import series as S
from gridsite.operators.features import location_features
from gridsite.operators.sequence import arrange_by_day, placed

HUB = "HUB"
SCHEMA = "ts timestamp_ntz, location string, price double, request_id string, row_no int, posted_at timestamp_ntz"


def _panel(spark):
    """Invented prices with spikes, copies, corrections and hub prices that differ at one time."""
    rng, rows = random.Random(5), []
    for location in (HUB, "A", "B", "C"):
        for k in range(3 * 24):
            ts = dt.datetime(2024, 3, 9) + dt.timedelta(hours=k)
            for n in range(rng.choice([1, 1, 1, 2, 3])):
                row = (ts, location, rng.choice([-5.0, 20.0, 600.0, 1200.0]), f"r{n}", k, ts + dt.timedelta(days=n))
                rows += [row] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_arranged_panel_gives_the_same_features(spark):
    panel = _panel(spark)
    plain, arranged = (location_features(p, HUB, window=3) for p in (panel, arrange_by_day(panel)))
    assert _rows(arranged.features) == _rows(plain.features)
    assert _rows(arranged.daily) == _rows(plain.daily)
    columns = ["location", "ts", "price", "hub_price", "basis"]
    assert _rows(arranged.basis.select(columns)) == _rows(plain.basis.select(columns))


def test_rows_of_an_arranged_panel_are_not_moved_again(spark):
    panel = arrange_by_day(_panel(spark))
    basis = B.basis_vs_hub(panel, B.hub_series(panel, HUB))
    flagged = panel.withColumn("_high", F.col("price") > 500)
    inside = S.lookback_window(flagged, ["location"], S.series_order(flagged), 0, lambda frame: {"n": F.count("*").over(frame)})
    for moved in (basis, C.basis_pivot_cells(basis), inside):
        plan = moved._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan.split("InMemoryRelation")[0]


def test_the_level_of_extreme_basis_is_found_once(spark):
    panel = arrange_by_day(_panel(spark))
    episodes = B.basis_extreme_episodes(B.basis_vs_hub(panel, B.hub_series(panel, HUB)))
    plan = episodes._jdf.queryExecution().withCachedData().toString()
    assert not re.search(r"Aggregate \[.*percentile", plan)


def test_few_rows_lie_near_the_edge_of_a_bucket(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(start + dt.timedelta(hours=k), "A", 1.0, "r", k, start) for k in range(28 * 24)]
    arranged = arrange_by_day(spark.createDataFrame(rows, SCHEMA))
    # only rows near the first and last one of a bucket are moved for a look back
    assert arranged.select(*placed(arranged)).distinct().count() <= 4


def test_basis_levels_are_exact(spark):
    rng = random.Random(3)
    values = {"MANY": [rng.gauss(0, 30) for _ in range(5000)], "COPIES": [1.0] * 400 + [-2.0] * 60, "FEW": [3.0, -7.5], "ONE": [4.0]}
    rows = [(location, v) for location, some in values.items() for v in some]
    basis = spark.createDataFrame(rows, "location string, basis double").repartition(7)
    got = {r["location"]: r["_levels"] for r in B.basis_levels(basis).collect()}
    for location, some in values.items():
        assert np.allclose(got[location], np.percentile(np.abs(some), [90, 95, 99]), rtol=1e-12)
