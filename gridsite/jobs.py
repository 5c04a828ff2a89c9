"""Ready-to-run jobs over a folder of landed tables.

Each function takes a SparkSession and the folder holding the landed Parquet
tables (``spp_rows``, ``spp_archive``, ``spp_payloads``, ``candidate_lists``,
``siting_scenarios``) and returns the DataFrame the job produces.  They are
the command-line-free equivalents of running the siting tools, with the
parameters a data team would set for these tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gridsite.functions.prices import parse_delivery_date
from gridsite.operators import approx as AP
from gridsite.operators import basis as B
from gridsite.operators import correlation as C
from gridsite.operators import coverage as CV
from gridsite.operators import features as FT
from gridsite.operators import forecast as FC
from gridsite.operators import groups as GR
from gridsite.operators import model as M
from gridsite.operators import quality as Q
from gridsite.operators import risk as R
from gridsite.operators import series as S
from gridsite.operators import trading as TR
from gridsite.operators import universe as U
from gridsite.operators.normalize import (
    combined_price_history,
    normalize_archive_prices,
    normalize_prices,
    price_row_quarantine,
)
from gridsite.operators.sequence import arrange_by_day
from gridsite.plans import siting as SI
from gridsite.plans.ingest import current_prices
from gridsite.session import fresh_dir
from gridsite.sources import payloads as PL
from gridsite.sources.reports import ensure_hub_rows, read_candidate_list, read_table, scan_price_window

# Benchmark hub of these tables.
HUB = "HB_CENTRAL"
# Delivery-date window and location list used by the window scan jobs.
SCAN_START, SCAN_END = "2024-11-01", "2024-11-30"
SCAN_LIST = "rn_candidates_000_a"


def rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "spp_rows")


def panel(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned price panel, kept for the several steps that read it.

    Persisted blocks lost with an executor are recomputed from the scan.
    """
    return normalize_prices(rows(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)


def ordered_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The price panel dealt out by day and in order, for the steps that look back along each location."""
    return arrange_by_day(normalize_prices(rows(spark, folder)))


def _span(r: DataFrame) -> Row:
    """First and last readable delivery date, as text."""
    day = parse_delivery_date("deliveryDate")
    return r.select(F.min(day).cast("string").alias("lo"), F.max(day).cast("string").alias("hi")).first()


def _siting(spark: SparkSession, folder: str) -> SI.Siting:
    r = rows(spark, folder)
    span = _span(r)
    return SI.Siting(r, span["lo"], span["hi"], None, SI.SitingParams(hub=HUB))


def _listed(spark: SparkSession, folder: str, list_name: str) -> list[str]:
    lists = read_candidate_list(read_table(spark, folder, "candidate_lists"))
    return [r["location"] for r in lists.where(F.col("list_name") == list_name).orderBy("position").collect()]


# --- ingest and cleaning -------------------------------------------------

def normalize_prices_job(spark, folder):
    return normalize_prices(rows(spark, folder))


def price_row_quarantine_job(spark, folder):
    return price_row_quarantine(rows(spark, folder))


def normalize_archive_prices_job(spark, folder):
    return normalize_archive_prices(read_table(spark, folder, "spp_archive"))


def combined_price_history_job(spark, folder):
    return combined_price_history(rows(spark, folder), read_table(spark, folder, "spp_archive"))


def scan_price_window_job(spark, folder):
    return scan_price_window(rows(spark, folder), SCAN_START, SCAN_END, _listed(spark, folder, SCAN_LIST))


def ensure_hub_rows_job(spark, folder):
    return ensure_hub_rows(rows(spark, folder), SCAN_START, SCAN_END, HUB, _listed(spark, folder, SCAN_LIST))


def read_candidate_list_job(spark, folder):
    return read_candidate_list(read_table(spark, folder, "candidate_lists"))


def decode_payloads_job(spark, folder):
    return PL.decode_payloads(read_table(spark, folder, "spp_payloads"), fresh_dir(spark, "payload-cells"))


def payload_shape_audit_job(spark, folder):
    return PL.payload_shape_audit(read_table(spark, folder, "spp_payloads"))


def payload_prices_job(spark, folder):
    return PL.payload_prices(read_table(spark, folder, "spp_payloads"), fresh_dir(spark, "payload-prices"))


def open_requests_job(spark, folder):
    return PL.open_requests(read_table(spark, folder, "spp_payloads"))


def payload_prices_by_location_job(spark, folder):
    prices = PL.dated_prices(PL.decoded_rows(read_table(spark, folder, "spp_payloads")))
    return CV.feed_coverage(prices, rows(spark, folder))


def download_plan_job(spark, folder):
    """What the stored scenarios still lack for the locations of all candidate lists and their hubs."""
    scenarios = read_table(spark, folder, "siting_scenarios")
    listed = read_candidate_list(read_table(spark, folder, "candidate_lists")).select("location")
    wanted = listed.unionByName(scenarios.select(F.col("hub").alias("location")))
    return CV.download_plan(wanted, scenarios, payload_prices_by_location_job(spark, folder))


# --- data quality ----------------------------------------------------------

def location_type_summary_job(spark, folder):
    return Q.location_type_summary(rows(spark, folder))


def request_ingest_summary_job(spark, folder):
    return Q.request_ingest_summary(rows(spark, folder))


def missing_intervals_job(spark, folder):
    return Q.missing_intervals(rows(spark, folder))


def duplicate_observations_job(spark, folder):
    return Q.duplicate_observations(rows(spark, folder))


def price_corrections_job(spark, folder):
    return Q.price_corrections(rows(spark, folder))


def late_postings_job(spark, folder):
    return Q.late_postings(rows(spark, folder))


def approx_distinct_locations_job(spark, folder):
    return AP.approx_distinct_locations(rows(spark, folder))


# --- series features -------------------------------------------------------

def interval_gaps_job(spark, folder):
    return S.interval_gaps(ordered_panel(spark, folder))


def infer_cadence_job(spark, folder):
    return S.infer_cadence(ordered_panel(spark, folder))


def rolling_mean_3h_job(spark, folder):
    p = ordered_panel(spark, folder)
    return S.rolling_mean(p, S.window_rows(p)).select("location", "ts", "price", "rolling_mean")


def daily_spread_job(spark, folder):
    p = ordered_panel(spark, folder)
    return S.daily_spread(S.rolling_mean(p, S.window_rows(p)))


def spread_stats_job(spark, folder):
    return S.spread_stats(daily_spread_job(spark, folder))


def approx_spread_quantiles_job(spark, folder):
    return AP.approx_spread_quantiles(daily_spread_job(spark, folder))


def negative_price_share_job(spark, folder):
    return S.negative_price_share(panel(spark, folder))


def spike_stats_job(spark, folder):
    return S.spike_stats(ordered_panel(spark, folder))


def hub_series_job(spark, folder):
    return B.hub_series(panel(spark, folder), HUB)


def _basis(spark, folder):
    p = ordered_panel(spark, folder)
    return B.basis_vs_hub(p, B.hub_series(p, HUB)).persist(StorageLevel.MEMORY_AND_DISK)


def basis_vs_hub_job(spark, folder):
    return _basis(spark, folder).select("ts", "location", "price", "hub_price", "basis")


def basis_tail_job(spark, folder):
    return B.basis_tail(_basis(spark, folder))


def approx_basis_tail_job(spark, folder):
    return AP.approx_basis_tail(_basis(spark, folder))


def basis_sign_flip_rate_job(spark, folder):
    return B.basis_sign_flip_rate(_basis(spark, folder))


def basis_extreme_episodes_job(spark, folder):
    return B.basis_extreme_episodes(_basis(spark, folder))


def basis_pivot_cells_job(spark, folder):
    return C.basis_pivot_cells(_basis(spark, folder))


def basis_correlation_job(spark, folder):
    return C.basis_correlation(C.basis_pivot_cells(_basis(spark, folder)))


def redundant_site_groups_job(spark, folder):
    cells = C.basis_pivot_cells(_basis(spark, folder))
    return GR.redundant_site_groups(C.basis_correlation(cells), cells)


def hub_match_coverage_job(spark, folder):
    p = panel(spark, folder)
    return B.hub_match_coverage(p, B.hub_series(p, HUB))


def location_features_job(spark, folder):
    return FT.location_features(ordered_panel(spark, folder), HUB).features


def monthly_location_features_job(spark, folder):
    return FT.monthly_location_features(ordered_panel(spark, folder), HUB)


# --- label, risk, model, portfolio ----------------------------------------

def monthly_spread_job(spark, folder):
    return R.monthly_spread(daily_spread_job(spark, folder))


def next_month_spread_forecast_job(spark, folder):
    p = ordered_panel(spark, folder)
    n = S.window_rows(p)
    monthly = R.monthly_spread(S.daily_spread(S.rolling_mean(p, n)))
    return FC.next_month_spread_forecast(FT.monthly_location_features(p, HUB, n), monthly)


def location_label_job(spark, folder):
    return R.location_label(monthly_spread_job(spark, folder))


def training_set_job(spark, folder):
    return _siting(spark, folder).training


def revenue_hurdle_job(spark, folder):
    return _siting(spark, folder).hurdle


def monthly_shortfall_job(spark, folder):
    return _siting(spark, folder).shortfall


def cvar_downside_job(spark, folder):
    return _siting(spark, folder).downside


def standardize_features_job(spark, folder):
    return _siting(spark, folder).z.drop("y")


def fit_ridge_job(spark, folder):
    return _siting(spark, folder).weights


def fit_elastic_net_job(spark, folder):
    m = _siting(spark, folder).moments
    return M.weights_frame(spark, {(): M.solve_elastic_net(m, 1.0, M.DEFAULT_L1_RATIO)})


def value_score_job(spark, folder):
    return _siting(spark, folder).value


def site_scores_job(spark, folder):
    return _siting(spark, folder).scores


def shortlist_job(spark, folder):
    return _siting(spark, folder).shortlist


def shortlist_pairs_job(spark, folder):
    return _siting(spark, folder).pairs.select("location_a", "location_b", "rho")


def triple_scores_job(spark, folder):
    return _siting(spark, folder).triples.select("site_1", "site_2", "site_3", "objective")


def best_portfolio_job(spark, folder):
    return _siting(spark, folder).selection


def global_best_portfolio_job(spark, folder):
    return _siting(spark, folder).global_best


def reg_alpha_sweep_job(spark, folder):
    return M.ridge_sweep(_siting(spark, folder).z, [0.01, 0.1, 1.0, 10.0, 100.0])


# --- trading ---------------------------------------------------------------

def battery_trading_revenue_job(spark, folder):
    return TR.battery_trading_revenue(current_prices(rows(spark, folder)))


def price_spike_events_job(spark, folder):
    return TR.price_spike_events(current_prices(rows(spark, folder)))


# --- candidate universe ----------------------------------------------------

def distinct_locations_job(spark, folder):
    return U.distinct_locations(rows(spark, folder))


def eligible_locations_job(spark, folder):
    return U.eligible_locations(rows(spark, folder))


def pinned_present_job(spark, folder):
    return U.pinned_present(rows(spark, folder))


def exclude_pinned_pool_job(spark, folder):
    return U.exclude_pinned_pool(rows(spark, folder))


def sample_locations_job(spark, folder):
    return U.sample_locations(rows(spark, folder)).select("location")


def universe_summary_job(spark, folder):
    return U.universe_summary(rows(spark, folder))


def candidate_list_build_job(spark, folder):
    """The candidate list, also written as text."""
    from gridsite.plans.candidates import build_candidate_list
    return build_candidate_list(rows(spark, folder), fresh_dir(spark, "candidate-list"))


def site_selection_run_job(spark, folder):
    """The whole siting job over all delivery dates, with every output written."""
    r = rows(spark, folder)
    span = _span(r)
    return SI.site_selection_run(
        r, span["lo"], span["hi"], None, SI.SitingParams(hub=HUB), out_dir=fresh_dir(spark, "site-selection")
    )


def scenario_sweep_job(spark, folder):
    from gridsite.plans.scenarios import scenario_sweep

    return scenario_sweep(rows(spark, folder), read_table(spark, folder, "siting_scenarios"))


def ingest_price_reports_job(spark, folder):
    from gridsite.plans.ingest import ingest_price_reports
    return ingest_price_reports(rows(spark, folder), fresh_dir(spark, "landed-reports"))


def upsert_price_history_job(spark, folder):
    from gridsite.plans.ingest import upsert_price_history
    return upsert_price_history(rows(spark, folder), fresh_dir(spark, "current-prices"))


def price_versions_job(spark, folder):
    from gridsite.plans.versions import merge_price_versions
    return merge_price_versions(rows(spark, folder), fresh_dir(spark, "price-versions"))


def correlation_matrix_export_job(spark, folder):
    from gridsite.sources import sinks

    basis = _basis(spark, folder)
    cells = C.basis_pivot_cells(basis)
    # the matrix reads the pairs several times
    corr = C.basis_correlation(cells).persist(StorageLevel.MEMORY_AND_DISK)
    matrix = SI.correlation_matrix(corr, cells)
    out = fresh_dir(spark, "correlation-matrix")
    attempt = sinks.commit_outputs(spark, out, {"matrix": sinks.write_csv(matrix)})
    return spark.read.option("header", True).option("inferSchema", True).csv(f"{attempt}/matrix")


def walk_forward_backtest_job(spark, folder):
    from gridsite.plans.backtest import walk_forward_backtest

    return walk_forward_backtest(rows(spark, folder), HUB)


def site_stability_job(spark, folder):
    from gridsite.plans.backtest import site_stability

    return site_stability(rows(spark, folder), read_table(spark, folder, "siting_scenarios"), HUB)
