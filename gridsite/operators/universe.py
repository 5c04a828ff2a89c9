"""Candidate location lists: pinned hubs and load zones, then a seeded sample.

The list builder reduces the raw report rows to distinct names (one
aggregation), keeps the pinned names that occur, and draws a repeatable
sample of eligible resource nodes.  The draw orders names by a seeded 64-bit
hash, so it does not depend on partitioning, row order or repeated rows, and
it is a top-k, never a global sort into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hubs and load zones kept at the top of every list, in this order.
DEFAULT_PINNED = (
    "HB_CENTRAL",
    "HB_COAST",
    "HB_PLAINS",
    "HB_VALLEY",
    "LZ_METRO",
    "LZ_GULF",
    "LZ_HILLS",
    "LZ_DESERT",
)
DEFAULT_LIST_SIZE = 100
DEFAULT_SEED = 7
RESOURCE_NODE = "RN"


class EmptyInputError(ValueError):
    """The list builder got no rows or no location column."""


def distinct_locations(rows: DataFrame) -> DataFrame:
    """Every non-null location name with its number of rows (repeats included)."""
    return (
        rows.where(F.col("settlementPoint").isNotNull())
        .groupBy(F.col("settlementPoint").alias("location"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def eligible_locations(rows: DataFrame) -> DataFrame:
    """Names with type exactly 'RN' on some row; every name if no row has type 'RN'."""
    per = (
        rows.where(F.col("settlementPoint").isNotNull())
        .groupBy(F.col("settlementPoint").alias("location"))
        .agg(F.bool_or(F.coalesce(F.col("settlementPointType") == F.lit(RESOURCE_NODE), F.lit(False))).alias("_rn"))
    )
    # One row: does any location carry the resource-node type?
    anyrn = per.agg(F.coalesce(F.bool_or("_rn"), F.lit(False)).alias("_any"))
    return per.crossJoin(F.broadcast(anyrn)).where(F.col("_rn") | ~F.col("_any")).select("location")


def _pinned_frame(rows: DataFrame, pinned: Sequence[str]) -> DataFrame:
    return rows.sparkSession.createDataFrame(
        [(i + 1, name) for i, name in enumerate(pinned)], "param_position int, location string"
    )


def pinned_present(rows: DataFrame, pinned: Sequence[str] = DEFAULT_PINNED) -> DataFrame:
    """The pinned names that occur as a location, renumbered from 1 in parameter order."""
    names = _pinned_frame(rows, pinned)
    present = names.join(
        rows.select(F.col("settlementPoint").alias("location")).where(F.col("location").isNotNull()),
        on="location",
        how="left_semi",
    )
    # At most len(pinned) rows: a bounded ranking.
    return present.select(
        F.row_number().over(Window.orderBy("param_position")).cast("int").alias("position"), "location"
    )


def exclude_pinned_pool(rows: DataFrame, pinned: Sequence[str] = DEFAULT_PINNED) -> DataFrame:
    """Eligible names that are not pinned (pinned names compared exactly, present or not)."""
    return eligible_locations(rows).join(
        F.broadcast(_pinned_frame(rows, pinned).select("location")), on="location", how="left_anti"
    )


def _draw_key(seed: int):
    return F.xxhash64(F.lit(int(seed)), F.col("location"))


def sample_locations(
    rows: DataFrame,
    n: int = DEFAULT_LIST_SIZE,
    seed: int = DEFAULT_SEED,
    pinned: Sequence[str] = DEFAULT_PINNED,
) -> DataFrame:
    """A seeded draw without replacement of min(max(0, n - present pinned), pool) pool names.

    Also returns ``draw`` (1-based order of the draw).
    """
    n_pinned = pinned_present(rows, pinned).count()
    k = max(0, n - n_pinned)
    pool = exclude_pinned_pool(rows, pinned).withColumn("_key", _draw_key(seed))
    top = pool.orderBy("_key", "location").limit(k)
    return top.select(
        "location", F.row_number().over(Window.orderBy("_key", "location")).cast("int").alias("draw")
    )


def candidate_list(
    rows: DataFrame,
    n: int = DEFAULT_LIST_SIZE,
    seed: int = DEFAULT_SEED,
    pinned: Sequence[str] = DEFAULT_PINNED,
) -> DataFrame:
    """Present pinned names first (all kept, even beyond n), then the seeded sample."""
    if "settlementPoint" not in rows.columns:
        raise EmptyInputError("the rows have no settlementPoint column")
    if rows.limit(1).count() == 0:
        raise EmptyInputError("no rows to build a candidate list from")
    head = pinned_present(rows, pinned)
    n_head = head.count()
    tail = sample_locations(rows, n, seed, pinned)
    return head.select("position", "location", F.lit(True).alias("pinned")).unionByName(
        tail.select((F.col("draw") + F.lit(n_head)).cast("int").alias("position"), "location", F.lit(False).alias("pinned"))
    )


def universe_summary(
    rows: DataFrame,
    n: int = DEFAULT_LIST_SIZE,
    seed: int = DEFAULT_SEED,
    pinned: Sequence[str] = DEFAULT_PINNED,
) -> DataFrame:
    """One row: available, eligible, pinned (with names in order), sampled and written counts."""
    available = distinct_locations(rows).agg(F.count(F.lit(1)).alias("n_available"))
    eligible = eligible_locations(rows).agg(F.count(F.lit(1)).alias("n_eligible"))
    pins = pinned_present(rows, pinned).agg(
        F.count(F.lit(1)).cast("int").alias("n_pinned"),
        F.transform(F.sort_array(F.collect_list(F.struct("position", "location"))), lambda s: s["location"]).alias("pinned"),
    )
    sampled = sample_locations(rows, n, seed, pinned).agg(F.count(F.lit(1)).alias("n_sampled"))
    return (
        available.crossJoin(eligible)
        .crossJoin(pins)
        .crossJoin(sampled)
        .select(
            "n_available",
            "n_eligible",
            "n_pinned",
            "pinned",
            "n_sampled",
            (F.col("n_pinned") + F.col("n_sampled")).alias("n_written"),
        )
    )
