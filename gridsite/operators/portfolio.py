"""Risk-adjusted shortlist and the best three-site portfolio.

Objective of a triple (i, j, k):
    base_i + base_j + base_k - lambda * (rho_ij + rho_ik + rho_jk),
with base = value_score - alpha * downside and rho the signed basis
correlation (NULL or absent counts as 0).  Locations are ordered by base
descending, then name; ties between equal objectives go to the triple whose
members come first in that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsite.operators.features import FEATURES


class TooFewCandidatesError(ValueError):
    """Fewer than three locations can be combined into a portfolio."""


def site_scores(value: DataFrame, downside: DataFrame, features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Value score, downside and the 12 features of locations having both scores."""
    keys = [*by, "location"]
    return (
        value.join(downside, on=keys, how="inner")
        .where(F.col("value_score").isNotNull() & F.col("downside").isNotNull())
        .join(features, on=keys, how="left")
        .select(*keys, "value_score", "downside", *FEATURES)
    )


def with_base(scores: DataFrame, alpha: float | str) -> DataFrame:
    a = F.col(alpha) if isinstance(alpha, str) else F.lit(float(alpha))
    return scores.withColumn("base", F.col("value_score") - a * F.col("downside"))


def shortlist(scores: DataFrame, alpha: float = 1.0, top_m: int = 150, check: bool = True) -> DataFrame:
    """The ``top_m`` locations by base (ties by name), ranked from 1.

    The top-k is taken per partition and merged, so only ``top_m`` rows per
    partition ever meet in one task.  Fails with fewer than 3 candidates.
    """
    if check and top_m < 3:
        raise TooFewCandidatesError(f"top_m is {top_m}; a portfolio needs 3 sites")
    top = with_base(scores, alpha).orderBy(F.desc("base"), F.asc("location")).limit(top_m)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("base"), F.asc("location"))))
    if check and ranked.limit(3).count() < 3:
        raise TooFewCandidatesError("fewer than 3 scored locations")
    return ranked.select(F.col("rank").cast("int"), "location", "base")


def shortlist_pairs(ranked: DataFrame, corr: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every unordered pair of ranked locations (rank_a < rank_b) with rho, NULL as 0.

    ``ranked`` is small (bounded by ``top_m`` per group); pairs come from an
    equi-join on the group and a rank filter.
    """
    a = ranked.select(*by, F.col("rank").alias("rank_a"), F.col("location").alias("location_a"))
    b = ranked.select(*by, F.col("rank").alias("rank_b"), F.col("location").alias("location_b"))
    pairs = (a.join(b, on=list(by), how="inner") if by else a.crossJoin(b)).where(
        F.col("rank_a") < F.col("rank_b")
    )
    # The correlation table lists each pair once, ordered by name.
    lo = F.least("location_a", "location_b")
    hi = F.greatest("location_a", "location_b")
    c = corr.select(*by, F.col("location_a").alias("_lo"), F.col("location_b").alias("_hi"), "rho")
    return (
        pairs.withColumn("_lo", lo)
        .withColumn("_hi", hi)
        .join(c, on=[*by, "_lo", "_hi"], how="left")
        .select(*by, "location_a", "location_b", "rank_a", "rank_b", F.coalesce("rho", F.lit(0.0)).alias("rho"))
    )


def triple_scores(ranked: DataFrame, pairs: DataFrame, lam: float | str = 0.5, by: Sequence[str] = ()) -> DataFrame:
    """Every unordered triple in rank order with its objective.

    ``lam`` is a number, or the name of a column of ``ranked`` holding each
    group's correlation weight.

    Built as a triangle of equi-joins on the pair table: (i, j) with (j, k) on
    j, then (i, k) on both ends.
    """
    lam_c = F.col(lam) if isinstance(lam, str) else F.lit(float(lam))
    ij = pairs.select(*by, F.col("rank_a").alias("r1"), F.col("rank_b").alias("r2"), F.col("location_a").alias("site_1"),
                      F.col("location_b").alias("site_2"), F.col("rho").alias("rho_12"))
    jk = pairs.select(*by, F.col("rank_a").alias("r2"), F.col("rank_b").alias("r3"),
                      F.col("location_b").alias("site_3"), F.col("rho").alias("rho_23"))
    ik = pairs.select(*by, F.col("rank_a").alias("r1"), F.col("rank_b").alias("r3"), F.col("rho").alias("rho_13"))
    t = ij.join(jk, on=[*by, "r2"]).join(ik, on=[*by, "r1", "r3"])
    per_group = [lam] if isinstance(lam, str) else []
    for i in (1, 2, 3):
        extra = per_group if i == 1 else []
        t = t.join(
            ranked.select(*by, F.col("rank").alias(f"r{i}"), F.col("base").alias(f"base_{i}"), *extra),
            on=[*by, f"r{i}"],
        )
    objective = (
        F.col("base_1") + F.col("base_2") + F.col("base_3")
        - lam_c * (F.col("rho_12") + F.col("rho_13") + F.col("rho_23"))
    )
    return t.select(*by, "r1", "r2", "r3", "site_1", "site_2", "site_3", objective.alias("objective"))


def best_triple(triples: DataFrame) -> DataFrame:
    """The highest objective; among equal objectives the smallest ranks."""
    return triples.orderBy(F.desc("objective"), "r1", "r2", "r3").limit(1).select(
        F.array("site_1", "site_2", "site_3").alias("sites"), "objective"
    )


def best_triple_per_group(triples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Best triple of every group, found with a max over a sortable struct (no window)."""
    key = F.struct(
        F.col("objective"), (-F.col("r1")).alias("n1"), (-F.col("r2")).alias("n2"), (-F.col("r3")).alias("n3")
    )
    best = triples.groupBy(*by).agg(F.max_by(F.struct("site_1", "site_2", "site_3", "objective"), key).alias("_b"))
    return best.select(*by, F.array("_b.site_1", "_b.site_2", "_b.site_3").alias("sites"), F.col("_b.objective").alias("objective"))


def able_to_win(scores: DataFrame, alpha: float = 1.0, lam: float = 0.5) -> DataFrame:
    """Scored locations that can be in the best triple whatever their correlations.

    rho lies in [-1, 1], so the three best bases B1, B2, B3 score at least
    B1 + B2 + B3 - 3|lambda|, and a triple with a location of base b at most
    b + B1 + B2 + 3|lambda|.  One with b < B3 - 6|lambda| can never win.
    """
    based = with_base(scores, alpha)
    top3 = based.orderBy(F.desc("base"), F.asc("location")).limit(3).select("base").collect()
    if len(top3) < 3:
        raise TooFewCandidatesError("fewer than 3 scored locations")
    least = top3[2]["base"] - 6.0 * abs(lam) - _slack(top3[0]["base"], lam)
    return based.where(F.col("base") >= F.lit(least)).select(scores.columns)


def _slack(base: float, lam: float) -> float:
    """Far more than rounding can move an objective."""
    return 1e-9 * max(1.0, abs(base), abs(lam))


def promising_pairs(ranked: DataFrame, corr: DataFrame, lam: float, least: float, top: float) -> DataFrame:
    """Pairs of ranked locations that a triple scoring ``least`` or more can hold.

    A pair is worth its bases less its own correlation penalty.  A third
    location adds at most the best base, ``top``, and 2|lambda|.  ``corr`` has a
    row for every pair of the locations.
    """
    a, b = (ranked.select(F.col("location").alias(f"location_{x}"), F.col("rank").alias(f"_r{x}"), F.col("base").alias(f"_b{x}")) for x in "ab")
    pairs = corr.join(a, "location_a").join(b, "location_b").withColumn("rho", F.coalesce("rho", F.lit(0.0)))
    worth = F.col("_ba") + F.col("_bb") - F.lit(float(lam)) * F.col("rho")
    pairs = pairs.where(worth + F.lit(top + 2.0 * abs(lam)) >= F.lit(least))
    first = F.col("_ra") < F.col("_rb")
    return pairs.select(
        F.when(first, F.col("location_a")).otherwise(F.col("location_b")).alias("location_a"),
        F.when(first, F.col("location_b")).otherwise(F.col("location_a")).alias("location_b"),
        F.least("_ra", "_rb").alias("rank_a"),
        F.greatest("_ra", "_rb").alias("rank_b"),
        "rho",
    )


def global_best_portfolio(scores: DataFrame, corr: DataFrame, alpha: float = 1.0, lam: float = 0.5, first: int = 60) -> DataFrame:
    """Best triple over all scored locations (no shortlist cap), found exactly by branch and bound.

    The best triple among the ``first`` locations by base is a score to beat.
    With the known correlation of each pair, only pairs that can still be part
    of a triple as good are joined into triples.  ``corr`` has a row for every
    pair of the scored locations, as :func:`basis_correlation` gives it.
    """
    scores = able_to_win(scores, alpha, lam)
    few = shortlist(scores, alpha, first)
    start = best_triple(triple_scores(few, shortlist_pairs(few, corr), lam)).first()
    top = with_base(scores, alpha).agg(F.max("base")).first()[0]
    # The rank is the sortable key (-base, location) itself, so candidates are
    # never gathered into one task to be numbered.
    based = with_base(scores, alpha)
    ranked = based.select(F.struct((-F.col("base")).alias("nb"), "location").alias("rank"), "location", "base")
    pairs = promising_pairs(ranked, corr, lam, start["objective"] - _slack(top, lam), top)
    return best_triple(triple_scores(ranked, pairs, lam))
