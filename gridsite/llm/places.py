"""Numbering rows within groups of any size, without a window that puts a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_key(value: Column) -> Column:
    """Text for each value that is never null and orders as the values do as text, with null first."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("-"))


def from_group_key(key: Column, kind: str) -> Column:
    """The value that :func:`group_key` was made of."""
    return F.when(key.startswith("="), F.substr(key, F.lit(2))).cast(kind)


def number_within(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """Add ``place`` (from 0, in ``order``) and ``n`` (rows in all) to the rows of each ``key``.

    The rows are sorted across tasks, so a large group stands in several.  Each
    task's share of a group is counted, and the shares before it give its first
    place.  Rows that are equal in ``order`` must be equal in all that matters.
    """
    in_order = df.orderBy(key, *order).withColumn("_task", F.spark_partition_id())
    rows = in_order.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    shares = rows.groupBy(key, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    group = Window.partitionBy(key)
    before = F.sum("_rows").over(group.orderBy("_task")) - F.col("_rows")
    shares = shares.select(key, "_task", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(group).alias("n"))
    placed = rows.join(shares, [key, "_task"]).withColumn("place", F.col("_row") + F.col("_shift"))
    return placed.drop("_task", "_row", "_shift")
