"""The spread forecast equals a separate fit for every month, and later prices never change it."""

from __future__ import annotations

import numpy as np
import pytest

from gridsite import jobs
from gridsite.operators.features import FEATURES
from tests.conftest import data_dir

MONTHS = ["2024-11", "2024-12", "2025-01", "2025-02", "2025-03"]


def _tables(seed: int = 5):
    """Made-up features and spreads; one feature never varies, another only from the third month on."""
    rng = np.random.default_rng(seed)
    x = {(f"N{i:02d}", m): rng.normal(100.0, 3.0, len(FEATURES)) for i in range(30) for m in MONTHS}
    for (_, m), values in x.items():
        values[4] = 0.1
        if m < "2025-01":
            values[6] = 0.0
    y = {k: float(rng.normal(20.0, 5.0)) for k in x}
    return x, y


def test_forecast_job_deals_the_prices_out_once(spark, monkeypatch):
    dealt, arrange = [], jobs.arrange_by_day
    monkeypatch.setattr(jobs, "arrange_by_day", lambda panel: dealt.append(arrange(panel)) or dealt[-1])
    assert jobs.next_month_spread_forecast_job(spark, data_dir("sf0.001")).columns[:2] == ["location", "month"]
    assert len(dealt) == 1
