"""The bucketed look-back window equals a plain per-key window."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridsite.operators.sequence import lookback_window, previous_value

BASE = dt.datetime(2024, 3, 9, 22, 0)


def _compute(n):
    def compute(frame):
        return {
            "m": F.when(F.count(F.lit(1)).over(frame) == n + 1, F.sum("v").over(frame)),
            "first": F.first("v").over(frame),
            "prev": previous_value(frame, "v") if n == 1 else F.lit(None).cast("double"),
        }

    return compute


def _plain(df, n):
    w = Window.partitionBy("k").orderBy("ts", "seq").rowsBetween(-n, 0)
    w1 = Window.partitionBy("k").orderBy("ts", "seq").rowsBetween(-1, 0)
    return df.withColumns(
        {
            "m": F.when(F.count(F.lit(1)).over(w) == n + 1, F.sum("v").over(w)),
            "first": F.first("v").over(w),
            "prev": F.when(F.count(F.lit(1)).over(w1) == 2, F.first("v").over(w1)) if n == 1 else F.lit(None).cast("double"),
        }
    )


rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 400), st.integers(-5, 5)), min_size=0, max_size=60
)


@settings(max_examples=25, deadline=None)
@given(rows=rows, n=st.integers(0, 6))
def test_matches_plain_window(spark, rows, n):
    # Small made-up series: sparse, with repeated timestamps and days of one row.
    data = [(k, BASE + dt.timedelta(minutes=45 * m), i, float(v)) for i, (k, m, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, ts timestamp_ntz, seq int, v double")
    got = lookback_window(df, ["k"], ["ts", "seq"], n, _compute(n)).select("k", "seq", "m", "first", "prev")
    want = _plain(df, n).select("k", "seq", "m", "first", "prev")
    assert sorted(got.collect()) == sorted(want.collect())
