"""Value model: standardised features, ridge / elastic-net weights, value score.

The regression has twelve features, so the fit needs only the sufficient
statistics of [1, z, y]: one distributed aggregation produces a 14 x 14
moment matrix per group, and the tiny solve runs on the Spark driver.  No row of
the training table is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsite.operators.features import FEATURES

MODELS = ("ridge", "elasticnet")
DEFAULT_L1_RATIO = 0.2


class NullFeatureError(ValueError):
    """A training location has a missing feature, so the model cannot be fitted."""


def training_set(features: DataFrame, labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Locations having both features and a label, with the 12 features and y."""
    return features.join(labels.select(*by, "location", "y"), on=[*by, "location"], how="inner").select(
        *by, "location", *FEATURES, "y"
    )


def null_feature_rows(training: DataFrame) -> DataFrame:
    """Training rows with at least one missing feature."""
    any_null = F.lit(False)
    for f in FEATURES:
        any_null = any_null | F.col(f).isNull()
    return training.where(any_null)


def standardize_features(training: DataFrame, by: Sequence[str] = (), check: bool = True) -> DataFrame:
    """z = (x - mean) / population sd per feature; a constant feature gives 0.

    Fails, naming a location, when any feature is missing.
    """
    if check:
        bad = null_feature_rows(training).select("location").limit(1).collect()
        if bad:
            raise NullFeatureError(f"location {bad[0]['location']!r} has a missing feature")
    stats = training.groupBy(*by).agg(
        *[F.avg(f).alias(f"_mu_{f}") for f in FEATURES],
        *[F.stddev_pop(f).alias(f"_sd_{f}") for f in FEATURES],
    )
    stats = F.broadcast(stats)
    x = training.join(stats, on=list(by), how="inner") if by else training.crossJoin(stats)
    z = {
        f: F.when(F.col(f"_sd_{f}") == 0, F.lit(0.0)).otherwise(
            (F.col(f) - F.col(f"_mu_{f}")) / F.col(f"_sd_{f}")
        )
        for f in FEATURES
    }
    return x.select(*by, "location", *[z[f].alias(f) for f in FEATURES], "y")


def moment_matrices(z: DataFrame, by: Sequence[str] = ()) -> dict[tuple, np.ndarray]:
    """Per group, the 14 x 14 matrix sum(v v') for v = [1, z_1..z_12, y]."""
    cols = [F.lit(1.0), *[F.col(f) for f in FEATURES], F.col("y")]
    k = len(cols)
    aggs = [F.sum(cols[i] * cols[j]).alias(f"_m{i}_{j}") for i in range(k) for j in range(i, k)]
    out: dict[tuple, np.ndarray] = {}
    for row in z.groupBy(*by).agg(*aggs).collect():
        m = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                m[i, j] = m[j, i] = row[f"_m{i}_{j}"] or 0.0
        out[tuple(row[c] for c in by)] = m
    return out


def _centered(m: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, float]:
    n = m[0, 0]
    mean = m[0, 1:] / n
    cov = m[1:, 1:] - n * np.outer(mean, mean)
    p = len(FEATURES)
    return int(round(n)), cov[:p, :p], cov[:p, p], float(cov[p, p])


def solve_ridge(m: np.ndarray, reg_alpha: float) -> np.ndarray:
    """Weights minimising RSS + a * |w|^2 with a free intercept (minimum norm if singular)."""
    _, g, c, _ = _centered(m)
    a = g + reg_alpha * np.eye(len(c))
    if reg_alpha > 0:
        try:
            return np.linalg.solve(a, c)
        except np.linalg.LinAlgError:
            pass
    return np.linalg.lstsq(a, c, rcond=None)[0]


def solve_elastic_net(
    m: np.ndarray, reg_alpha: float, l1_ratio: float = DEFAULT_L1_RATIO, tol: float = 1e-14, max_iter: int = 200_000
) -> np.ndarray:
    """Weights minimising RSS/(2n) + a*r*|w|_1 + a*(1-r)/2*|w|^2 with a free intercept.

    Cyclic coordinate descent on the 12 x 12 covariance, run to a tight
    tolerance (the problem is strictly convex for r < 1).
    """
    n, g, c, _ = _centered(m)
    g, c = g / n, c / n
    l1, l2 = reg_alpha * l1_ratio, reg_alpha * (1.0 - l1_ratio)
    w = np.zeros(len(c))
    for _ in range(max_iter):
        delta = 0.0
        for j in range(len(c)):
            denom = g[j, j] + l2
            if denom <= 0:
                new = 0.0
            else:
                rho = c[j] - g[j] @ w + g[j, j] * w[j]
                new = np.sign(rho) * max(abs(rho) - l1, 0.0) / denom
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta <= tol * max(1.0, np.max(np.abs(w))):
            break
    return w


def fit(m: np.ndarray, model: str, reg_alpha: float, l1_ratio: float | None) -> np.ndarray:
    if model == "ridge":
        return solve_ridge(m, reg_alpha)
    if model == "elasticnet":
        return solve_elastic_net(m, reg_alpha, DEFAULT_L1_RATIO if l1_ratio is None else l1_ratio)
    raise ValueError(f"unknown model {model!r}; expected one of {MODELS}")


def weights_frame(spark: SparkSession, weights: dict[tuple, np.ndarray], by: Sequence[str] = (), by_types: Sequence[str] = ()) -> DataFrame:
    """(group..., position, feature, weight) rows from weights solved on the Spark driver."""
    rows = [
        (*key, i + 1, f, float(w[i]))
        for key, w in weights.items()
        for i, f in enumerate(FEATURES)
    ]
    schema = ", ".join([*(f"{c} {t}" for c, t in zip(by, by_types)), "position int", "feature string", "weight double"])
    return spark.createDataFrame(rows, schema)


def value_score(z: DataFrame, weights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """V = sum over features of z * weight, without the intercept."""
    wide = weights.groupBy(*by).agg(
        *[F.first(F.when(F.col("feature") == f, F.col("weight")), ignorenulls=True).alias(f"_w_{f}") for f in FEATURES]
    )
    wide = F.broadcast(wide)
    x = z.join(wide, on=list(by), how="inner") if by else z.crossJoin(wide)
    v = F.lit(0.0)
    for f in FEATURES:
        v = v + F.col(f) * F.col(f"_w_{f}")
    return x.select(*by, "location", v.alias("value_score"))


def ridge_sweep(z: DataFrame, reg_alphas: Sequence[float]) -> DataFrame:
    """Ridge weights and in-sample R^2 for each regularisation strength.

    R^2 = 1 - RSS / TSS with RSS over the training rows for that fit (its own
    intercept included); NULL when TSS is 0.  The residuals are summed by one
    distributed aggregation for all strengths at once.
    """
    spark = z.sparkSession
    m = moment_matrices(z)[()]
    n = m[0, 0]
    mean = m[0, 1:] / n
    fits = {float(a): solve_ridge(m, float(a)) for a in reg_alphas}
    aggs = []
    for i, (a, w) in enumerate(fits.items()):
        b = mean[-1] - float(mean[:-1] @ w)
        pred = F.lit(b)
        for f, wf in zip(FEATURES, w):
            pred = pred + F.col(f) * F.lit(float(wf))
        aggs.append(F.sum((F.col("y") - pred) ** 2).alias(f"_rss{i}"))
    aggs.append(F.sum((F.col("y") - F.lit(float(mean[-1]))) ** 2).alias("_tss"))
    sums = z.agg(*aggs).first()
    rows = []
    for i, (a, w) in enumerate(fits.items()):
        tss = sums["_tss"]
        r2 = None if not tss else 1.0 - sums[f"_rss{i}"] / tss
        rows += [(a, f, float(w[j]), r2) for j, f in enumerate(FEATURES)]
    return spark.createDataFrame(rows, "reg_alpha double, feature string, weight double, r2 double")
