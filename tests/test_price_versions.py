"""Stored price versions answer what was known at any time, however deliveries arrive."""

from __future__ import annotations

from datetime import datetime, timedelta
from gridsite.plans.versions import merge_price_versions

T0 = datetime(2025, 1, 2)
SCHEMA = (
    "request_id string, row_no int, deliveryDate string, deliveryHour int, deliveryInterval int, settlementPoint string, "
    "settlementPointType string, settlementPointPrice string, DSTFlag boolean, posted_at timestamp_ntz"
)


def _rows(spark, deliveries):
    """Made-up deliveries of one interval: (hours after T0, request, price)."""
    return spark.createDataFrame(
        [(r, 0, "2025-01-01", 1, 1, "N1", "RN", p, None, T0 + timedelta(hours=h)) for h, r, p in deliveries], SCHEMA
    )


def _spans(df):
    hours = lambda t: None if t is None else int((t - T0).total_seconds() // 3600)
    return [(r["version"], r["price"], hours(r["valid_from"]), hours(r["valid_to"])) for r in df.orderBy("version").collect()]


def test_late_delivery_between_confirmations(spark, scratch_dir):
    table = f"{scratch_dir}/versions"
    first = _rows(spark, [(0, "a", "10"), (2, "b", "10.0"), (4, "c", "12"), (4, "b", "99"), (5, "d", "n/a")])
    assert _spans(merge_price_versions(first, table)) == [(1, 10.0, 0, 4), (2, 12.0, 4, None)]
    late = _rows(spark, [(1, "e", "11")])
    expected = [(1, 10.0, 0, 1), (2, 11.0, 1, 2), (3, 10.0, 2, 4), (4, 12.0, 4, None)]
    assert _spans(merge_price_versions(late, table)) == expected
    assert _spans(merge_price_versions(first, table)) == expected
