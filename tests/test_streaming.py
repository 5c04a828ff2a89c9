"""Streaming jobs equal their batch counterparts, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from gridsite.operators import series as S
from gridsite.operators.normalize import normalize_prices
from gridsite.sources.reports import read_table
from gridsite.streaming import jobs as SJ
from tests.conftest import data_dir


def _land(rows, folder, lo, hi):
    """Copy the rows posted in [lo, hi) into the landing folder as new files."""
    part = rows.where((F.col("posted_at") >= F.lit(lo)) & (F.col("posted_at") < F.lit(hi)))
    part.repartitionByRange(3, "posted_at").write.mode("append").parquet(folder)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restart(spark, scratch_dir):
    rows = read_table(spark, data_dir("sf0.001"), "spp_rows")
    times = sorted(r[0] for r in rows.select("posted_at").distinct().collect())
    mid, end = times[len(times) // 2], times[-1]
    landing = os.path.join(scratch_dir, "landing")
    _land(rows, landing, times[0], mid)
    ingest = os.path.join(scratch_dir, "ingest")
    spread = os.path.join(scratch_dir, "spread")
    spikes = os.path.join(scratch_dir, "spikes")
    # First run over the first half, stop, land the rest, run again.
    SJ.run_price_ingest(spark, landing, rows.schema, f"{ingest}/panel", f"{ingest}/bad", f"{ingest}/ckpt", 2)
    SJ.run_daily_spread_stream(spark, landing, rows.schema, spread, 12, 2)
    SJ.run_spike_stream(spark, landing, rows.schema, spikes, max_files_per_trigger=2)
    _land(rows, landing, mid, end + dt.timedelta(seconds=1))
    SJ.run_price_ingest(spark, landing, rows.schema, f"{ingest}/panel", f"{ingest}/bad", f"{ingest}/ckpt", 2)
    SJ.run_daily_spread_stream(spark, landing, rows.schema, spread, 12, 2)
    SJ.run_spike_stream(spark, landing, rows.schema, spikes, max_files_per_trigger=2)

    landed = spark.read.parquet(landing)
    panel = normalize_prices(landed)
    _same(spark.read.parquet(f"{ingest}/panel").select(*panel.columns), panel)
    _same(SJ.read_feature_table(spark, spread), S.daily_spread(S.rolling_mean(panel, 12)))
    _same(SJ.read_spike_stats(spark, spikes), S.spike_stats(panel))


def test_late_row_revises_only_the_days_within_its_reach(spark):
    day = lambda k: dt.date(2024, 5, k)
    sizes = [("A", day(k), 96) for k in range(1, 31)] + [("SPARSE", day(k), 4) for k in range(1, 31)]
    sizes = spark.createDataFrame(sizes, "location string, date date, n long")
    touched = spark.createDataFrame([("A", day(10)), ("SPARSE", day(10))], "location string, date date")
    days = sorted((r.location, r.date.day, r.revised) for r in SJ.days_to_read(sizes, touched, 12).collect())
    assert days == [("A", 9, False), ("A", 10, True), ("A", 11, True)] + [
        ("SPARSE", k, k >= 10) for k in range(7, 14)
    ]
