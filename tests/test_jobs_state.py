"""Candidate lists, idempotent landing, current-price merges and committed outputs."""

from __future__ import annotations

import datetime as dt
import os

from gridsite.operators import universe as U
from gridsite.plans.siting import SitingParams, site_selection_run

RAW = (
    "request_id string, row_no int, deliveryDate string, deliveryHour int, deliveryInterval int, "
    "settlementPoint string, settlementPointType string, settlementPointPrice string, DSTFlag boolean, "
    "posted_at timestamp_ntz"
)
T = dt.datetime(2024, 2, 1, 6, 0)


def catalog(spark):
    # Made-up locations: three pinned hubs present, five resource nodes, one hub-type node.
    names = [("HB_CENTRAL", "HU"), ("HB_COAST", "HU"), ("LZ_GULF", "LZ"), ("X_HU", "HU")]
    names += [(f"N{i}", "RN") for i in range(5)]
    rows = [("r1", i, "2024-01-31", 1, 1, n, t, "1.0", False, T) for i, (n, t) in enumerate(names)]
    rows.append(("r1", 99, "2024-01-31", 1, 1, "N0", "RN", "1.0", False, T))
    return spark.createDataFrame(rows, RAW)


def test_candidate_list_sizes(spark):
    rows = catalog(spark)
    for n, size in [(2, 3), (6, 6), (100, 8)]:
        out = U.candidate_list(rows, n=n, seed=7).orderBy("position").collect()
        assert len(out) == size
        assert [r["location"] for r in out[:3]] == ["HB_CENTRAL", "HB_COAST", "LZ_GULF"]
        assert all(r["pinned"] for r in out[:3]) and not any(r["pinned"] for r in out[3:])
        assert [r["position"] for r in out] == list(range(1, size + 1))


def test_sample_ignores_partitioning(spark):
    rows = catalog(spark)
    a = {r["location"] for r in U.sample_locations(rows.repartition(5), n=5).collect()}
    b = {r["location"] for r in U.sample_locations(rows.coalesce(1).union(rows), n=5).collect()}
    assert a == b and len(a) == 2
