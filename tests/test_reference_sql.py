"""Every job with reference SQL returns the same rows as that SQL (DuckDB)."""

from __future__ import annotations

import pytest

from gridsite import jobs
from gridsite.job_sql import reference_queries
from tests.compare import assert_same_rows, duckdb_frame
from tests.conftest import data_dir

SCALES = ("sf0.001", "sf0.01", "odd")

# On the odd tables one location has an |basis| value exactly at its
# interpolated 90th percentile.  Spark interpolates as (1 - f) * lo + f * hi
# and DuckDB as lo + f * (hi - lo); the last bit differs and the strict
# "above the percentile" test flips for that row.
FLOAT_THRESHOLD_CASES = {("basis_extreme_episodes", "odd"), ("location_features", "odd"), ("training_set", "odd")}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_job_matches_reference_sql(spark, name, scale):
    if (name, scale) in FLOAT_THRESHOLD_CASES:
        pytest.xfail("percentile interpolation differs in the last bit at a strict threshold")
    folder = data_dir(scale)
    job = getattr(jobs, f"{name}_job")
    ref = duckdb_frame(folder, reference_queries()[name])
    assert_same_rows(job(spark, folder), ref)
