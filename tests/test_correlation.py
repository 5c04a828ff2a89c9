"""Pairwise correlation against NumPy, with locations dealt into several tiles."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridsite import jobs
from gridsite.operators import correlation as C

T0 = dt.datetime(2024, 1, 1)


def series():
    """Made-up basis series with gaps, distant levels, constants and a huge offset."""
    draw = np.random.default_rng(4)
    n = 4000
    made = {f"N{i}": draw.standard_normal(n) * 10 for i in range(6)}
    made["LEVELS"] = made["N0"] + np.where(np.arange(n) < n // 2, 0.0, 1e7)
    made["LATE"] = np.where(np.arange(n) >= n // 2, made["N1"] + made["N0"], np.nan)
    made["OFFSET"] = made["N2"] * 1e-3 + 1e6
    made["FLAT"] = np.full(n, 0.1)
    made["STEP"] = np.where(np.arange(n) < 100, 0.1, 0.3)
    made["NEVER"] = np.where(np.arange(n) == 5, 1.0, np.nan)
    for i in range(3):
        made[f"N{i}"][draw.random(n) < 0.3] = np.nan
    return made


def expected(made):
    found = {}
    for a in made:
        for b in made:
            if a < b:
                both = ~np.isnan(made[a]) & ~np.isnan(made[b])
                x, y = made[a][both], made[b][both]
                varies = len(x) > 1 and x.min() < x.max() and y.min() < y.max()
                found[a, b] = int(both.sum()), float(np.corrcoef(x, y)[0, 1]) if varies else None
    return found


@pytest.mark.parametrize("tile", [512, 4])
def test_correlation_equals_numpy(spark, monkeypatch, tile):
    monkeypatch.setattr(C, "TILE", tile)
    made = series()
    rows = [(T0 + dt.timedelta(minutes=30 * int(i)), name, float(v[i])) for name, v in made.items() for i in np.flatnonzero(~np.isnan(v))]
    cells = spark.createDataFrame(rows, "ts timestamp_ntz, location string, basis double")
    found = {(r.location_a, r.location_b): (r.n, r.rho) for r in C.basis_correlation(cells).collect()}
    wanted = expected(made)
    assert found.keys() == wanted.keys()
    for pair, (n, rho) in wanted.items():
        assert found[pair][0] == n
        assert found[pair][1] == (None if rho is None else pytest.approx(rho, abs=1e-9)), pair


def test_matrix_export_correlates_each_pair_once(spark, monkeypatch, scratch_dir):
    read, correlate = spark.sparkContext.accumulator(0), C.basis_correlation

    def counted(rho):
        read.add(1)
        return rho

    count = F.udf(counted, "double").asNondeterministic()
    monkeypatch.setattr(C, "basis_correlation", lambda cells: correlate(cells).withColumn("rho", count("rho")))
    # made-up prices of the hub and two other locations
    rows = [
        (f"r{k}", 1, "2025-01-01", k, 1, name, str(k * k % 7 * slope), T0)
        for name, slope in ((jobs.HUB, 1), ("A", 2), ("B", -3)) for k in range(1, 13)
    ]
    columns = "request_id string, row_no int, deliveryDate string, deliveryHour int, deliveryInterval int, settlementPoint string, "
    spark.createDataFrame(rows, columns + "settlementPointPrice string, posted_at timestamp_ntz").write.parquet(f"{scratch_dir}/spp_rows.parquet")
    matrix = {r["location"]: r for r in jobs.correlation_matrix_export_job(spark, scratch_dir).collect()}
    assert matrix["A"]["B"] == pytest.approx(-1)
    assert read.value == 3
