"""Site selection for many parameter scenarios in one distributed job.

Instead of running the siting job once per scenario, the prices are paired
with every scenario whose date range covers their delivery date, and ``scenario_id`` becomes an extra key of every step: features, label, model moments, hurdle,
downside, correlation, shortlist and triples are all computed per scenario
in the same stages.  The Spark driver only sees one 14 x 14 moment matrix and one
cadence value per scenario.

Status, checked in this order: 'bad_model' (model not exactly 'ridge' or
'elasticnet'), 'hub_absent' (no valid hub row in range), 'null_feature' (a
training location lacks a feature), 'too_few_candidates' (fewer than 3 scored
locations or top_m below 3), else 'ok'.  A failing scenario never stops the
others; one whose cadence gives no rolling window has no scored locations.

With a column ``known_before`` in the scenario table, a scenario only sees rows
posted before that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsite.functions.prices import parse_delivery_date
from gridsite.operators import correlation as C
from gridsite.operators import model as M
from gridsite.operators import portfolio as P
from gridsite.operators import risk as R
from gridsite.operators import series as S
from gridsite.operators.features import location_features
from gridsite.operators.normalize import normalize_prices
from gridsite.operators.sequence import arrange_by_day
from gridsite.session import ensure_checkpoint_dir

BY = ["scenario_id"]


def _scenario_panel(rows: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every price once for each scenario that may use it.

    The prices are arranged once; pairing them with the few scenarios leaves
    them where they are, so the copies are never stored or moved.
    """
    dated = rows.withColumns({"_delivered": parse_delivery_date("deliveryDate"), "_posted": F.col("posted_at")})
    panel = arrange_by_day(normalize_prices(dated, carry=("_delivered", "_posted")))
    known = F.col("known_before").isNull() | (F.col("_posted") < F.col("known_before"))
    spans = scenarios.select("scenario_id", "hub", "start_date", "end_date", "known_before")
    paired = panel.join(F.broadcast(spans), F.col("_delivered").between(F.col("start_date"), F.col("end_date")) & known)
    return paired.drop("_delivered", "_posted", "start_date", "end_date", "known_before")


def scenario_sweep(rows: DataFrame, scenarios: DataFrame) -> DataFrame:
    """One row per scenario: status, chosen sites (best first) and objective."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    known = F.col("known_before") if "known_before" in scenarios.columns else F.lit(None)
    sc = scenarios.select(
        "scenario_id",
        "hub",
        "start_date",
        "end_date",
        "model",
        "reg_alpha",
        F.coalesce("l1_ratio", F.lit(M.DEFAULT_L1_RATIO)).alias("l1_ratio"),
        "alpha",
        F.col("corr_weight").alias("lam"),
        "top_m",
        "hurdle",
        known.cast("timestamp_ntz").alias("known_before"),
    ).checkpoint(eager=True)
    good = sc.where(F.col("model").isin(*M.MODELS))
    params = {r["scenario_id"]: r for r in good.collect()}  # the stored scenario table, small by nature
    whole = _scenario_panel(rows, good)
    hub_rows = whole.where(F.col("location") == F.col("hub"))
    hub_ids = [r["scenario_id"] for r in hub_rows.select("scenario_id").distinct().collect()]
    panel = whole.where(F.col("scenario_id").isin(hub_ids))
    cadence = S.infer_cadence(panel, BY, strict=False).where(F.col("window_rows").isNotNull())
    cad = {r["scenario_id"]: r["window_rows"] for r in cadence.collect()}
    feats, daily, basis = None, None, None
    for n in sorted(set(cad.values())):
        ids = [k for k, v in cad.items() if v == n]
        part = panel.where(F.col("scenario_id").isin(ids))
        fs = location_features(
            part, F.col("hub"), window=n, by=BY, check_hub=False, keep=lambda spreads: spreads.checkpoint(eager=True)
        )
        feats = fs.features if feats is None else feats.unionByName(fs.features)
        daily = fs.daily if daily is None else daily.unionByName(fs.daily)
        basis = fs.basis if basis is None else basis.unionByName(fs.basis)
    if feats is None:
        none = F.lit(None)
        return _statuses(spark, sc, hub_ids, [], {}).select(
            "*", none.cast("array<string>").alias("sites"), none.cast("double").alias("objective")
        )
    feats = feats.checkpoint(eager=True)
    monthly = R.monthly_spread(daily, BY).checkpoint(eager=True)
    training = M.training_set(feats, R.location_label(monthly, BY), BY).checkpoint(eager=True)
    null_ids = {r["scenario_id"] for r in M.null_feature_rows(training).select("scenario_id").distinct().collect()}
    training = training.where(~F.col("scenario_id").isin(list(null_ids)) if null_ids else F.lit(True))
    z = M.standardize_features(training, BY, check=False).checkpoint(eager=True)
    moments = M.moment_matrices(z, BY)
    weights = {}
    for (sid,), m in moments.items():
        p = params[sid]
        weights[(sid,)] = M.fit(m, p["model"], p["reg_alpha"], p["l1_ratio"])
    wdf = M.weights_frame(spark, weights, BY, ["bigint"])
    value = M.value_score(z, wdf, BY)
    monthly_t = monthly.join(training.select(*BY, "location"), on=[*BY, "location"], how="left_semi")
    derived = R.revenue_hurdle(monthly_t, None, BY)
    hurdle = derived.join(good.select("scenario_id", F.col("hurdle").alias("_given")), on=BY).select(
        *BY, F.coalesce("_given", "hurdle").alias("hurdle")
    )
    downside = R.cvar_downside(R.monthly_shortfall(monthly_t, hurdle, BY), BY)
    scores = P.site_scores(value, downside, feats, BY).checkpoint(eager=True)
    knobs = good.select("scenario_id", "alpha", "lam", "top_m")
    based = scores.join(knobs, on=BY).withColumn("base", F.col("value_score") - F.col("alpha") * F.col("downside"))
    ranked = (
        based.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*BY).orderBy(F.desc("base"), F.asc("location"))).cast("int"),
        )
        .where(F.col("rank") <= F.col("top_m"))
        .select(*BY, "rank", "location", "base", "lam")
        .checkpoint(eager=True)
    )
    counts = {r["scenario_id"]: r["n"] for r in scores.groupBy(*BY).agg(F.count(F.lit(1)).alias("n")).collect()}
    listed = basis.join(F.broadcast(ranked.select(*BY, "location")), on=[*BY, "location"], how="left_semi")
    corr = C.basis_correlation(C.basis_pivot_cells(listed, BY), BY)
    pairs = P.shortlist_pairs(ranked.drop("lam"), corr, BY).checkpoint(eager=True)
    triples = P.triple_scores(ranked, pairs, "lam", BY)
    best = P.best_triple_per_group(triples, BY).checkpoint(eager=True)
    return _statuses(spark, sc, hub_ids, null_ids, counts).join(best, on=BY, how="left").select(
        "scenario_id",
        "status",
        F.when(F.col("status") == "ok", F.col("sites")).alias("sites"),
        F.when(F.col("status") == "ok", F.col("objective")).alias("objective"),
    )


def _statuses(spark, sc: DataFrame, hub_ok_ids, null_ids, counts) -> DataFrame:
    hub_ok = spark.createDataFrame([(int(i),) for i in hub_ok_ids], "scenario_id bigint").withColumn("_hub", F.lit(True))
    nulls = spark.createDataFrame([(int(i),) for i in null_ids], "scenario_id bigint").withColumn("_null", F.lit(True))
    cnt = spark.createDataFrame([(int(k), int(v)) for k, v in counts.items()], "scenario_id bigint, _n bigint")
    x = sc.join(hub_ok, on=BY, how="left").join(nulls, on=BY, how="left").join(cnt, on=BY, how="left")
    status = (
        F.when(~F.col("model").isin(*M.MODELS), F.lit("bad_model"))
        .when(F.col("_hub").isNull(), F.lit("hub_absent"))
        .when(F.col("_null").isNotNull(), F.lit("null_feature"))
        .when((F.coalesce(F.col("_n"), F.lit(0)) < 3) | (F.col("top_m") < 3), F.lit("too_few_candidates"))
        .otherwise(F.lit("ok"))
    )
    return x.select("scenario_id", status.alias("status"))


__all__ = ["scenario_sweep"]
