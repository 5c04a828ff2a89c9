"""The one-job scenario sweep agrees with individual siting runs."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from gridsite import jobs
from gridsite.operators import model as M
from gridsite.operators import risk as R
from gridsite.plans.scenarios import scenario_sweep
from gridsite.plans.siting import Siting, SitingParams
from gridsite.sources.reports import read_table
from tests.conftest import data_dir


def test_sweep_matches_single_runs(spark):
    folder = data_dir("sf0.001")
    sweep = {r["scenario_id"]: r for r in jobs.scenario_sweep_job(spark, folder).collect()}
    scenarios = {r["scenario_id"]: r for r in read_table(spark, folder, "siting_scenarios").collect()}
    assert set(sweep) == set(scenarios)
    for sid, s in scenarios.items():
        if s["model"] not in M.MODELS:
            assert sweep[sid]["status"] == "bad_model" and sweep[sid]["sites"] is None
        if s["top_m"] < 3 and s["model"] in M.MODELS and sweep[sid]["status"] != "hub_absent":
            assert sweep[sid]["status"] in ("null_feature", "too_few_candidates")
    ok = sorted(sid for sid, r in sweep.items() if r["status"] == "ok")
    assert ok
    rows = read_table(spark, folder, "spp_rows")
    for sid in ok[:3]:
        s = scenarios[sid]
        params = SitingParams(
            hub=s["hub"],
            model=s["model"],
            reg_alpha=s["reg_alpha"],
            l1_ratio=M.DEFAULT_L1_RATIO if s["l1_ratio"] is None else s["l1_ratio"],
            alpha=s["alpha"],
            lam=s["corr_weight"],
            top_m=s["top_m"],
            hurdle=s["hurdle"],
        )
        single = Siting(rows, str(s["start_date"]), str(s["end_date"]), None, params).selection.first()
        assert sweep[sid]["objective"] == pytest.approx(single["objective"], rel=1e-6)
        assert sweep[sid]["sites"] == single["sites"]


def test_sweep_without_any_window(spark):
    """Made-up rows seconds apart give no rolling window; the run reports it and keeps its columns."""
    rows = spark.createDataFrame(
        [(f"r{i}", i, "2025-01-01", 1, 1, loc, str(i), None, datetime(2025, 1, 2)) for i in range(3) for loc in ("HUB", "A")],
        "request_id string, row_no int, deliveryDate string, deliveryHour int, deliveryInterval int, settlementPoint string, "
        "settlementPointPrice string, DSTFlag boolean, posted_at timestamp_ntz",
    )
    day = date(2025, 1, 1)
    scenarios = spark.createDataFrame(
        [
            (1, "HUB", day, day, "ridge", 1.0, None, 1.0, 0.5, 5, None),
            (2, "NONE", day, day, "ridge", 1.0, None, 1.0, 0.5, 5, None),
            (3, "HUB", day, day, "Ridge", 1.0, None, 1.0, 0.5, 5, None),
        ],
        "scenario_id bigint, hub string, start_date date, end_date date, model string, reg_alpha double, l1_ratio double, "
        "alpha double, corr_weight double, top_m int, hurdle double",
    )
    got = scenario_sweep(rows, scenarios)
    assert got.columns == ["scenario_id", "status", "sites", "objective"]
    assert {r[0]: r[1:] for r in got.collect()} == {
        1: ("too_few_candidates", None, None),
        2: ("hub_absent", None, None),
        3: ("bad_model", None, None),
    }


def test_daily_spreads_are_found_once(spark, monkeypatch):
    """The features and the label both read them."""
    daily, monthly_spread = [], R.monthly_spread
    monkeypatch.setattr(R, "monthly_spread", lambda spreads, by: daily.append(spreads) or monthly_spread(spreads, by))
    folder = data_dir("sf0.001")
    scenario_sweep(read_table(spark, folder, "spp_rows"), read_table(spark, folder, "siting_scenarios").limit(6))
    assert daily and "Window" not in daily[0]._jdf.queryExecution().optimizedPlan().toString()
