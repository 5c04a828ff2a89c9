"""Approximate quantiles and distinct counts stay within their stated error."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridsite import jobs
from gridsite.operators.approx import approx_quantiles
from tests.conftest import data_dir


def test_spread_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    daily = jobs.daily_spread_job(spark, folder)
    bounds = daily.groupBy("location").agg(
        F.percentile("daily_spread", F.array(*[F.lit(q) for q in (0.89, 0.91, 0.94, 0.96)])).alias("b")
    )
    got = jobs.approx_spread_quantiles_job(spark, folder).join(bounds, "location").collect()
    assert got
    for r in got:
        assert r["b"][0] <= r["spread_p90"] <= r["b"][1]
        assert r["b"][2] <= r["spread_p95"] <= r["b"][3]


def test_basis_tail_within_rank_error(spark):
    folder = data_dir("sf0.01")
    basis = jobs.basis_vs_hub_job(spark, folder)
    bounds = basis.groupBy("location").agg(
        F.percentile(F.abs("basis"), F.array(*[F.lit(q) for q in (0.945, 0.955, 0.985, 0.995)])).alias("b")
    )
    got = jobs.approx_basis_tail_job(spark, folder).join(bounds, "location").collect()
    for r in got:
        assert r["b"][0] <= r["basis_abs_p95"] <= r["b"][1]
        assert r["b"][2] <= r["basis_abs_p99"] <= r["b"][3]


def test_distinct_locations_within_five_percent(spark):
    folder = data_dir("sf0.01")
    rows = jobs.rows(spark, folder)
    exact = rows.groupBy("deliveryDate").agg(F.count_distinct("settlementPoint").alias("x"))
    got = jobs.approx_distinct_locations_job(spark, folder).join(exact, "deliveryDate").collect()
    for r in got:
        assert abs(r["n_locations"] - r["x"]) <= 0.05 * r["x"]


def test_small_groups_are_interpolated_exactly(spark):
    """Groups of 1 to 60, 999 and 1000 values equal exact percentiles."""
    sizes = [*range(1, 61), 999, 1000]
    x = spark.createDataFrame([(n,) for n in sizes], "g int").select("g", F.explode(F.expr("sequence(1, g)")).alias("k"))
    x = x.select("g", F.abs(F.xxhash64("g", "k") % 100_000).cast("double").alias("v"))
    got = approx_quantiles(x, ["g"], "v", [0.9, 0.95], ["a", "b"])
    exact = x.groupBy("g").agg(F.percentile("v", F.array(F.lit(0.9), F.lit(0.95))).alias("e"))
    found = got.join(exact, "g").collect()
    assert len(found) == len(sizes)
    for r in found:
        assert [r["a"], r["b"]] == pytest.approx(r["e"], rel=1e-9), r["g"]
