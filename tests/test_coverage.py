"""Feed reconciliation, the download plan and open requests on small made-up tables."""

from __future__ import annotations

from datetime import date, datetime

from gridsite import jobs
from gridsite.operators.coverage import download_plan
from gridsite.sources.payloads import open_requests
from tests.conftest import data_dir

COVERAGE = (
    "location string, delivery_date date, payload_rows bigint, report_rows bigint, "
    "payload_intervals bigint, report_intervals bigint, shared_intervals bigint"
)


def test_feeds_add_up(spark):
    folder = data_dir("sf0.001")
    got = jobs.payload_prices_by_location_job(spark, folder).persist()
    total = got.selectExpr("sum(payload_rows)", "sum(report_rows)").first()
    assert tuple(total) == (jobs.payload_prices_job(spark, folder).count(), jobs.normalize_prices_job(spark, folder).count())
    assert got.where("shared_intervals > least(payload_intervals, report_intervals)").isEmpty()
    assert got.where("payload_intervals > payload_rows or report_intervals > report_rows").isEmpty()
    assert got.count() == got.select("location", "delivery_date").distinct().count()


def test_download_plan(spark):
    def day(location, d, payload, report, shared):
        return (location, date(2025, 3, d), payload, report, payload, report, shared)

    coverage = spark.createDataFrame(
        # the 9th is the day of the spring clock change
        [day("A", 7, 96, 0, 0), day("A", 8, 50, 50, 10), day("A", 9, 46, 92, 46), day("A", 11, 60, 60, 24), day("X", 8, 1, 1, 1)],
        COVERAGE,
    )
    scenarios = spark.createDataFrame(
        [(date(2025, 3, 8), date(2025, 3, 10)), (date(2025, 3, 7), date(2025, 3, 12))], "start_date date, end_date date"
    )
    wanted = spark.createDataFrame([("A",), ("B",), ("A",)], "location string")
    got = sorted(map(tuple, download_plan(wanted, scenarios, coverage).collect()))
    assert got == [
        ("A", date(2025, 3, 8), date(2025, 3, 8), 1, 0, 6),
        ("A", date(2025, 3, 10), date(2025, 3, 10), 1, 1, 96),
        ("A", date(2025, 3, 12), date(2025, 3, 12), 1, 1, 96),
        ("B", date(2025, 3, 7), date(2025, 3, 12), 6, 6, 5 * 96 + 92),
    ]


def test_open_requests(spark):
    def row(price):
        return '{"data": [{"deliveryDate": "2025-01-01", "deliveryHour": 1, "settlementPoint": "N1", "price": %s}]}' % price

    answers = [
        (1, 1, "a", 503, "busy"), (2, 2, "a", 200, row("5")),  # answered in the end
        (3, 1, "b", 200, row('"n/a"')), (4, 2, "b", 429, "slow down"),
        (5, 3, "c", 200, row('"n/a"')), (5, 9, "c", 200, row('"n/a"')),  # landed twice
        (6, 1, "d", 200, '{"data": ['), (7, 1, "d", 200, '{"data": []}'),
    ]
    payloads = spark.createDataFrame(
        [(i, datetime(2025, 1, 1, h), q, s, b) for i, h, q, s, b in answers],
        "payload_id bigint, received_at timestamp_ntz, request_query string, http_status int, body string",
    )
    got = {r["request_query"]: (r["n_payloads"], r["last_received_at"].hour, r["last_problem"]) for r in open_requests(payloads).collect()}
    assert got == {"b": (2, 2, "http_error"), "c": (1, 3, "no_prices"), "d": (2, 1, "no_rows")}
