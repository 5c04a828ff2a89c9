"""The site selection job: raw report rows to the best three-site portfolio.

    rows in range (+ hub) -> panel -> features, daily spread, basis
    daily -> monthly proxy -> label y;  features + y -> training set -> z
    z -> 14x14 moments -> weights (ridge | elastic net) -> value score V
    monthly proxy -> hurdle -> shortfall -> downside D
    V, D -> base -> shortlist;  their basis -> pairwise correlation rho
    base, rho -> pairs -> triples -> best portfolio

Each table is a step of :class:`Siting` and is built when it is first asked
for, together with the steps it needs and no others.

Shuffles: the panel is dealt out once by week and group of locations, where the
ordered features and the hub join read it; everything after the features is
per-location or smaller.  Only the 14 x 14 moment matrix, the twelve weights,
a handful of scalars and the export column names reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsite.operators import correlation as C
from gridsite.operators import model as M
from gridsite.operators import portfolio as P
from gridsite.operators import risk as R
from gridsite.operators.features import FeatureSet, location_features
from gridsite.operators.normalize import normalize_prices
from gridsite.operators.sequence import arrange_by_day
from gridsite.sources import sinks
from gridsite.session import ensure_checkpoint_dir
from gridsite.sources.reports import ensure_hub_rows


@dataclass(frozen=True)
class SitingParams:
    """Parameters of one site selection run (defaults as documented in the README)."""

    hub: str = "HB_NORTH"
    model: str = "ridge"
    reg_alpha: float = 1.0
    l1_ratio: float = M.DEFAULT_L1_RATIO
    alpha: float = 1.0
    lam: float = 0.5
    top_m: int = 150
    hurdle: float | None = None


def _keep(df: DataFrame) -> DataFrame:
    """Keep a large row-level table reused by several later steps.

    Persisted blocks lost with an executor are recomputed from lineage.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a small per-location table in the shared checkpoint folder.

    Later steps then plan against a short lineage, and the table survives the
    loss of any executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Siting:
    """The tables of one site selection run, each built on first use.

    Locations with a missing feature stay in the training set; the steps that
    fit or apply the model fail on them.
    """

    def __init__(
        self,
        rows: DataFrame,
        start: str,
        end: str,
        locations: Sequence[str] | None = None,
        params: SitingParams = SitingParams(),
        window: int | None = None,
    ) -> None:
        if params.model not in M.MODELS:
            raise ValueError(f"unknown model {params.model!r}; expected one of {M.MODELS}")
        self.params, self.window = params, window
        self.raw = ensure_hub_rows(rows, start, end, params.hub, locations)

    @cached_property
    def panel(self) -> DataFrame:
        return arrange_by_day(normalize_prices(self.raw))

    @cached_property
    def _feature_set(self) -> FeatureSet:
        return location_features(self.panel, self.params.hub, window=self.window, keep=_cut)

    @cached_property
    def features(self) -> DataFrame:
        return _cut(self._feature_set.features)

    @cached_property
    def daily(self) -> DataFrame:
        return self._feature_set.daily

    @cached_property
    def basis(self) -> DataFrame:
        return _keep(self._feature_set.basis)

    @cached_property
    def monthly(self) -> DataFrame:
        return _cut(R.monthly_spread(self.daily))

    @cached_property
    def labels(self) -> DataFrame:
        return R.location_label(self.monthly)

    @cached_property
    def training(self) -> DataFrame:
        return _cut(M.training_set(self.features, self.labels))

    @cached_property
    def z(self) -> DataFrame:
        return _cut(M.standardize_features(self.training))

    @cached_property
    def moments(self) -> np.ndarray:
        moments = M.moment_matrices(self.z)
        if not moments or moments[()][0, 0] == 0:
            raise P.TooFewCandidatesError("no location has both features and a label")
        return moments[()]

    @cached_property
    def weights(self) -> DataFrame:
        p = self.params
        return M.weights_frame(self.raw.sparkSession, {(): M.fit(self.moments, p.model, p.reg_alpha, p.l1_ratio)})

    @cached_property
    def value(self) -> DataFrame:
        return M.value_score(self.z, self.weights)

    @cached_property
    def _monthly_trained(self) -> DataFrame:
        return self.monthly.join(self.training.select("location"), on="location", how="left_semi")

    @cached_property
    def hurdle(self) -> DataFrame:
        return _cut(R.revenue_hurdle(self._monthly_trained, self.params.hurdle))

    @cached_property
    def shortfall(self) -> DataFrame:
        return R.monthly_shortfall(self._monthly_trained, self.hurdle)

    @cached_property
    def downside(self) -> DataFrame:
        return R.cvar_downside(self.shortfall)

    @cached_property
    def scores(self) -> DataFrame:
        return _cut(P.site_scores(self.value, self.downside, self.features))

    def correlation_of(self, locations: DataFrame) -> DataFrame:
        """Basis correlation between the given locations only."""
        basis = self.basis.join(F.broadcast(locations.select("location")), on="location", how="left_semi")
        return _cut(C.basis_correlation(C.basis_pivot_cells(basis)))

    @cached_property
    def cells(self) -> DataFrame:
        return C.basis_pivot_cells(self.basis)

    @cached_property
    def correlation(self) -> DataFrame:
        """Basis correlation between all locations, as exported."""
        return _cut(C.basis_correlation(self.cells))

    @cached_property
    def shortlist(self) -> DataFrame:
        return _cut(P.shortlist(self.scores, self.params.alpha, self.params.top_m))

    @cached_property
    def pairs(self) -> DataFrame:
        # a run that exports all correlations has the shortlist's among them
        ready = self.__dict__.get("correlation")
        return _cut(P.shortlist_pairs(self.shortlist, self.correlation_of(self.shortlist) if ready is None else ready))

    @cached_property
    def triples(self) -> DataFrame:
        return P.triple_scores(self.shortlist, self.pairs, self.params.lam)

    @cached_property
    def selection(self) -> DataFrame:
        p = self.params
        return P.best_triple(self.triples).crossJoin(F.broadcast(self.hurdle)).select(
            "sites",
            "objective",
            F.lit(p.hub).alias("hub"),
            "hurdle",
            F.lit(float(p.alpha)).alias("alpha"),
            F.lit(float(p.lam)).alias("lambda"),
            F.lit(int(p.top_m)).alias("top_m"),
            F.lit(p.model).alias("model"),
            F.lit(float(p.reg_alpha)).alias("reg_alpha"),
        )

    @cached_property
    def global_best(self) -> DataFrame:
        """The best portfolio over all scored locations, correlating only those that can be part of it."""
        alpha, lam = self.params.alpha, self.params.lam
        able = _cut(P.able_to_win(self.scores, alpha, lam))
        return P.global_best_portfolio(able, self.correlation_of(able), alpha, lam)


def correlation_matrix(corr: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Square location x location matrix of rho; empty where undefined.

    The diagonal is 1 for a location whose basis varies and empty otherwise.
    Column names (one per location) are the only thing collected.
    """
    sym = corr.select("location_a", "location_b", "rho").unionByName(
        corr.select(F.col("location_b").alias("location_a"), F.col("location_a").alias("location_b"), "rho")
    )
    names = sorted(r["location_a"] for r in sym.select("location_a").distinct().collect())
    if cells is not None:
        varies = cells.groupBy("location").agg((F.max("basis") > F.min("basis")).alias("_v"))
        diag = varies.select(
            F.col("location").alias("location_a"),
            F.col("location").alias("location_b"),
            F.when(F.col("_v"), F.lit(1.0)).alias("rho"),
        )
        sym = sym.unionByName(diag)
        names = sorted(set(names) | {r["location"] for r in varies.select("location").collect()})
    return (
        sym.groupBy("location_a")
        .pivot("location_b", names)
        .agg(F.first("rho"))
        .withColumnRenamed("location_a", "location")
        .orderBy("location")
    )


def site_selection_run(
    rows: DataFrame,
    start: str,
    end: str,
    locations: Sequence[str] | None = None,
    params: SitingParams = SitingParams(),
    out_dir: str | None = None,
) -> DataFrame:
    """Run the whole job and return the one selection row.

    With ``out_dir`` it also writes the raw rows read, the correlation
    matrix, the per-location scores, the weights and the selection record, as
    one committed attempt (see :mod:`gridsite.sources.sinks`).
    """
    t = Siting(rows, start, end, locations, params)
    if out_dir is not None:
        sinks.commit_outputs(
            rows.sparkSession,
            out_dir,
            {
                "raw_rows": sinks.write_parquet(t.raw, partition_by="deliveryDate"),
                "correlation_matrix": sinks.write_csv(correlation_matrix(t.correlation, t.cells)),
                "site_scores": sinks.write_csv(t.scores),
                "weights": sinks.write_csv(t.weights.select("feature", "weight")),
                "selection": sinks.write_json(t.selection),
            },
        )
    return t.selection


__all__ = ["Siting", "SitingParams", "correlation_matrix", "site_selection_run"]
