"""Monthly features equal the plain features computed on each month's rows alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridsite import jobs
from gridsite.operators import features as FT
from gridsite.operators import series as S
from tests.compare import canonical
from tests.conftest import data_dir


def test_monthly_matches_month_by_month(spark):
    panel = jobs.panel(spark, data_dir("sf0.001"))
    n = S.window_rows(panel)
    monthly = FT.monthly_location_features(panel, jobs.HUB, window=n).toPandas()
    months = sorted(monthly["month"].unique())
    assert len(months) >= 2
    for m in months:
        part = panel.where(F.date_format("ts", "yyyy-MM") == m)
        want = FT.location_features(part, jobs.HUB, window=n).features.toPandas()
        got = monthly[monthly["month"] == m].drop(columns=["month"])[want.columns]
        assert canonical(got) == canonical(want)
