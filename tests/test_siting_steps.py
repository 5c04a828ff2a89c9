"""Steps of the siting job that must not depend on the model, on a panel made up for the test."""

import datetime as dt
import random

import pytest

from gridsite.operators.model import NullFeatureError
from gridsite.plans.siting import Siting, SitingParams

SCHEMA = (
    "request_id string, row_no int, deliveryDate string, deliveryHour int, deliveryInterval int, settlementPoint string, "
    "settlementPointType string, settlementPointPrice string, DSTFlag boolean, posted_at timestamp_ntz"
)


def test_a_location_that_never_meets_the_hub(spark):
    draw, rows = random.Random(2), []
    for name in ("HUB", "A", "B", "C", "APART"):
        for day in range(1, 5):
            for hour in range(1, 25):
                # the hub reports the first quarter of an hour, APART the second
                part = 2 if name == "APART" else 1
                rows.append(("r", len(rows), f"2024-01-{day:02d}", hour, part, name, "RN", str(draw.randint(5, 90)), False, dt.datetime(2024, 1, 9)))
    df = spark.createDataFrame(rows, SCHEMA)
    siting = Siting(df, "2024-01-01", "2024-01-31", params=SitingParams(hub="HUB"))
    training = {r["location"]: r for r in siting.training.collect()}
    assert training.keys() == {"HUB", "A", "B", "C", "APART"}
    assert training["APART"]["basis_abs_p95"] is None and training["APART"]["y"] > 0
    assert siting.hurdle.first()["hurdle"] > 0 and siting.downside.count() == 5
    assert "correlation" not in vars(siting) and "z" not in vars(siting)
    with pytest.raises(NullFeatureError):
        siting.selection
