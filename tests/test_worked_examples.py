"""Small hand-worked cases for the cleaning, series, risk and portfolio steps."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridsite.functions.prices import compose_timestamp, parse_price
from gridsite.operators import basis as B
from gridsite.operators import correlation as C
from gridsite.operators import model as M
from gridsite.operators import portfolio as P
from gridsite.operators import risk as R
from gridsite.operators import series as S

T0 = dt.datetime(2024, 1, 31, 0, 0)
PANEL = "ts timestamp_ntz, location string, price double, request_id string, row_no int, posted_at timestamp_ntz"


def panel(spark, prices, step_minutes=15, location="A", start=T0):
    rows = [
        (start + dt.timedelta(minutes=step_minutes * i), location, float(p), "r", i, start) for i, p in enumerate(prices)
    ]
    return spark.createDataFrame(rows, PANEL)


def test_timestamp_hour_added_as_reported(spark):
    df = spark.createDataFrame([("2024-01-31", 1, 1), ("2024-01-31", 24, 4)], "d string, h int, i int")
    got = [r[0] for r in df.select(compose_timestamp(F.to_date("d"), F.col("h"), F.col("i"))).collect()]
    assert got == [dt.datetime(2024, 1, 31, 1, 0), dt.datetime(2024, 2, 1, 0, 45)]


def test_price_parsing(spark):
    vals = ["1.5", " 2 ", "x", "NaN", None, "1,234.50", "1e3", "inf", "", "-.5", "1d"]
    df = spark.createDataFrame([(v,) for v in vals], "p string")
    got = [r[0] for r in df.select(parse_price("p")).collect()]
    assert got == [1.5, 2.0, None, None, None, None, 1000.0, None, None, -0.5, None]


@pytest.mark.parametrize("minutes,window", [(15, 12), (8, 22), (40, 4), (120, 2), (360, 1)])
def test_cadence(spark, minutes, window):
    got = S.infer_cadence(panel(spark, [1, 2, 3, 4], step_minutes=minutes)).first()
    assert (got["median_gap_minutes"], got["window_rows"]) == (minutes, window)


def test_cadence_without_gaps(spark):
    got = S.infer_cadence(panel(spark, [1])).first()
    assert (got["median_gap_minutes"], got["window_rows"]) == (15, 12)


def test_spread_over_midnight(spark):
    p = panel(spark, [10, 20, 30, 40, 50], step_minutes=60, start=dt.datetime(2024, 1, 1, 21, 0))
    rolled = S.rolling_mean(p, 3).orderBy("ts").select("rolling_mean").collect()
    assert [r[0] for r in rolled] == [None, None, 20.0, 30.0, 40.0]
    daily = sorted((r["date"], r["daily_spread"]) for r in S.daily_spread(S.rolling_mean(p, 3)).collect())
    assert daily == [(dt.date(2024, 1, 1), 0.0), (dt.date(2024, 1, 2), 10.0)]


def test_spikes(spark):
    got = S.spike_stats(panel(spark, [600, 700, 500, 1200, 100, 501])).first()
    assert got["spike_freq_gt500"] == pytest.approx(4 / 6)
    assert got["spike_runlen_gt500"] == pytest.approx(4 / 3)
    assert got["spike_freq_gt1000"] == pytest.approx(1 / 6)
    assert got["spike_runlen_gt1000"] == 1.0


def test_basis_features(spark):
    basis = [2, 0, -1, -3, 5e-7, 4]
    hub = panel(spark, [0] * 6, location="H")
    node = panel(spark, basis, location="A")
    b = B.basis_vs_hub(node.unionByName(hub), B.hub_series(node.unionByName(hub), "H"))
    flips = {r["location"]: r["basis_sign_flip_rate"] for r in B.basis_sign_flip_rate(b).collect()}
    assert flips == {"A": pytest.approx(2 / 3), "H": 0.0}
    tail = {r["location"]: (r["basis_abs_p95"], r["basis_abs_p99"]) for r in B.basis_tail(b).collect()}
    assert tail["A"] == (pytest.approx(3.75), pytest.approx(3.95))
    assert tail["H"] == (0.0, 0.0)
    ep = {r["location"]: r["basis_extreme_avg_runlen"] for r in B.basis_extreme_episodes(b).collect()}
    assert ep == {"A": 1.0, "H": 0.0}


def test_missing_hub_fails(spark):
    with pytest.raises(B.HubMissingError):
        B.hub_series(panel(spark, [1, 2]), "NOPE")


def test_correlation_joint_timestamps(spark):
    cells = spark.createDataFrame(
        [(T0 + dt.timedelta(minutes=15 * i), "A", v) for i, v in enumerate([1.0, 2.0, 4.0])]
        + [(T0 + dt.timedelta(minutes=15 * i), "B", v) for i, v in enumerate([1.0, 2.0, 3.0, 9.0])]
        + [(T0 + dt.timedelta(minutes=15 * i), "H", 0.0) for i in range(4)],
        "ts timestamp_ntz, location string, basis double",
    )
    got = {(r["location_a"], r["location_b"]): (r["n"], r["rho"]) for r in C.basis_correlation(cells).collect()}
    assert got[("A", "B")][0] == 3
    assert got[("A", "B")][1] == pytest.approx(0.981981, abs=1e-6)
    assert got[("A", "H")] == (3, None)
    assert got[("B", "H")] == (4, None)


def test_label_and_cvar(spark):
    daily = spark.createDataFrame(
        [("A", dt.date(2024, 1, 1), 10.0), ("A", dt.date(2024, 1, 2), 20.0), ("A", dt.date(2024, 2, 1), 60.0)],
        "location string, date date, daily_spread double",
    )
    assert R.location_label(R.monthly_spread(daily)).first()["y"] == 37.5
    for shortfalls, expected in [(range(1, 21), 20.0), (range(1, 22), 20.5), ([0] * 5, 0.0)]:
        sf = spark.createDataFrame(
            [("A", f"m{i}", float(s)) for i, s in enumerate(shortfalls)], "location string, month string, shortfall double"
        )
        assert R.cvar_downside(sf).first()["downside"] == pytest.approx(expected)


def _moments(x, y):
    v = np.column_stack([np.ones(len(y)), x, y])
    return v.T @ v


def test_ridge_closed_form():
    z = np.zeros((2, 12))
    z[:, 0] = [-1.0, 1.0]  # standardised (0, 2)
    w = M.solve_ridge(_moments(z, np.array([0.0, 4.0])), 1.0)
    assert w[0] == pytest.approx(4 / 3)
    assert np.allclose(w[1:], 0)


def test_elastic_net_optimality():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 12))
    x = (x - x.mean(0)) / x.std(0)
    x[:, 5] = 0.0  # a constant feature
    y = x @ rng.normal(size=12) + rng.normal(size=40)
    a, r = 0.7, 0.2
    w = M.solve_elastic_net(_moments(x, y), a, r)
    n = len(y)
    grad = -(x.T @ (y - y.mean() - x @ w)) / n + a * (1 - r) * w
    for j in range(12):
        if abs(w[j]) > 1e-12:
            assert grad[j] + a * r * np.sign(w[j]) == pytest.approx(0, abs=1e-8)
        else:
            assert abs(grad[j]) <= a * r + 1e-8
    assert w[5] == 0.0


def test_elastic_net_two_points():
    z = np.zeros((2, 12))
    z[:, 0] = [-1.0, 1.0]
    w = M.solve_elastic_net(_moments(z, np.array([0.0, 4.0])), 1.0, 0.2)
    assert w[0] == pytest.approx(1.0)


def _scores(spark, bases):
    return spark.createDataFrame([(k, v, 0.0) for k, v in bases.items()], "location string, value_score double, downside double")


def test_diversification(spark):
    scores = _scores(spark, {"A": 10.0, "B": 9.9, "C": 9.8, "D": 9.5})
    corr = spark.createDataFrame(
        [("A", "B", 3, 0.9), ("A", "C", 3, 0.9), ("B", "C", 3, 0.9), ("A", "D", 3, 0.0), ("B", "D", 3, 0.0), ("C", "D", 3, 0.0)],
        "location_a string, location_b string, n long, rho double",
    )
    for lam, sites, obj in [(0.5, ["A", "B", "D"], 28.95), (0.0, ["A", "B", "C"], 29.7)]:
        ranked = P.shortlist(scores, 1.0, 150)
        best = P.best_triple(P.triple_scores(ranked, P.shortlist_pairs(ranked, corr), lam)).first()
        assert best["sites"] == sites and best["objective"] == pytest.approx(obj)
        g = P.global_best_portfolio(scores, corr, 1.0, lam).first()
        assert g["sites"] == sites and g["objective"] == pytest.approx(obj)


def test_shortlist_needs_three(spark):
    with pytest.raises(P.TooFewCandidatesError):
        P.shortlist(_scores(spark, {"A": 1.0, "B": 2.0}), 1.0, 150)
    with pytest.raises(P.TooFewCandidatesError):
        P.shortlist(_scores(spark, {"A": 1.0, "B": 2.0, "C": 3.0}), 1.0, 2)


def test_best_of_all_triples_equals_enumeration(spark):
    """Made-up scores and correlations, few enough to try every triple."""
    draw = np.random.default_rng(6)
    names = [f"L{i:02d}" for i in range(40)]
    base = dict(zip(names, draw.normal(scale=2, size=40).tolist()))
    rho = {(a, b): float(draw.uniform(-1, 1)) for a in names for b in names if a < b}
    corr = spark.createDataFrame([(*k, 3, v) for k, v in rho.items()], "location_a string, location_b string, n long, rho double")
    for lam in (0.5, 3.0, -1.0):

        def worth(triple, lam=lam):
            return sum(base[x] for x in triple) - lam * sum(rho[min(p), max(p)] for p in combinations(triple, 2))

        best = max(combinations(names, 3), key=worth)
        found = P.global_best_portfolio(_scores(spark, base), corr, 1.0, lam, first=5).first()
        assert sorted(found["sites"]) == sorted(best) and found["objective"] == pytest.approx(worth(best))
        ranked = P.shortlist(_scores(spark, base), 1.0, 40)
        kept = P.promising_pairs(ranked, corr, lam, found["objective"], max(base.values())).count()
        assert 3 <= kept < len(rho) / 2
