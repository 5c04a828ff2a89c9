"""Battery revenue and spike events against plain versions, on current prices made up for the tests."""

import datetime as dt
import random

import pytest

from gridsite.operators.trading import battery_trading_revenue, price_spike_events

SCHEMA = (
    "location string, delivery_date date, delivery_hour int, delivery_interval int, dst_flag boolean, ts timestamp_ntz, price double"
)


def current(spark, prices):
    """Rows of (location, date, hour, interval, dst flag, price)."""
    rows = [
        (name, day, hour, part, dst, dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=60 * hour + 15 * (part - 1)), price)
        for name, day, hour, part, dst, price in prices
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_revenue_equals_trying_all_pairs_of_blocks(spark):
    draw, prices = random.Random(8), []
    for name, hours in (("A", 24), ("B", 6), ("SHORT", 5), ("FALLS", 12)):
        for day in (dt.date(2024, 10, 30), dt.date(2024, 10, 31), dt.date(2024, 11, 3)):
            for hour in range(1, hours + 1):
                for dst in (False, True) if hour == 2 and day.month == 11 else (False,):
                    for part in range(1, 5):
                        price = 900.0 - 40 * hour - part if name == "FALLS" else draw.uniform(-50, 300)
                        if name != "A" or draw.random() > 0.1:
                            prices.append((name, day, hour, part, dst, price))
    expected = {}
    for name, day in {p[:2] for p in prices}:
        rows = [p[5] for p in sorted(((*p[:3], p[4], p[3], p[5]) for p in prices if p[:2] == (name, day)))]
        means = [sum(rows[i : i + 12]) / 12 for i in range(len(rows) - 11)]
        best = max([means[j] - means[i] for i in range(len(means)) for j in range(i + 12, len(means))] + [0.0])
        n, total = expected.get((name, f"{day:%Y-%m}"), (0, 0.0))
        expected[name, f"{day:%Y-%m}"] = n + 1, total + 3 * best
    draw.shuffle(prices)
    found = {(r.location, r.month): (r.n_days, r.revenue) for r in battery_trading_revenue(current(spark, prices)).collect()}
    assert found.keys() == expected.keys()
    for key, (n, revenue) in expected.items():
        assert found[key] == (n, pytest.approx(revenue, rel=1e-9, abs=1e-9))
    assert found["FALLS", "2024-10"][1] == found["SHORT", "2024-10"][1] == 0


def test_events_stay_whole_over_midnight(spark):
    day = dt.date(2024, 1, 1)
    prices = [("Q", day, h, p, False, 600.0) for h in range(20, 24) for p in range(1, 5)]
    prices += [("R", day + dt.timedelta(days=k), h, p, False, 700.0) for k in (0, 1, 2) for h in range(24) for p in (1, 2, 3, 4) if (k, h) > (0, 22)]
    prices += [("A", day + dt.timedelta(days=1), 5, 1, False, 900.0), ("B", day + dt.timedelta(days=1), 7, 1, False, 900.0)]
    prices += [("A", day + dt.timedelta(days=3), 0, 2, False, 501.0), ("A", day + dt.timedelta(days=5), 0, 1, False, 500.0)]
    found = sorted(tuple(r) for r in price_spike_events(current(spark, prices)).collect())
    at = lambda d, h, m: dt.datetime(2024, 1, d, h, m)
    assert found == [
        (at(1, 20, 0), at(3, 23, 45), 16 + 2 * 96, 4, 900.0, "A"),
        (at(4, 0, 15), at(4, 0, 15), 1, 1, 501.0, "A"),
    ]
    assert price_spike_events(current(spark, prices), threshold=1e6).count() == 0
