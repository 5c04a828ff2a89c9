"""Continuous cleaning and continuously maintained features.

* :func:`run_price_ingest` cleans report rows as they land.  Clean rows and
  quarantined rows go to two file sinks, each with its own checkpoint, so a
  restart resumes from the last committed offsets with no loss and no
  duplicates (the file sink commits each micro-batch exactly once).

* :func:`run_daily_spread_stream` and :func:`run_spike_stream` keep feature
  tables up to date.  Each micro-batch appends its clean rows to a panel
  store under a folder named by the batch id and partitioned by date
  (rewritten, never duplicated, when a batch is replayed), recomputes only
  what the batch can change (the days it adds rows to and, for the daily
  spread, those whose windows reach back to them) and commits a new version
  of the table.  Late rows therefore slot into their place in the series,
  revising days and runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsite.operators import series as S
from gridsite.operators.normalize import normalize_prices, price_row_quarantine
from gridsite.operators.sequence import arrange_by_day
from gridsite.session import ensure_checkpoint_dir
from gridsite.sources import sinks


def run_price_ingest(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    panel_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Drain everything landed so far into the panel and quarantine sinks."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    clean = (
        normalize_prices(stream)
        .writeStream.format("parquet")
        .option("path", panel_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/panel")
        .trigger(availableNow=True)
        .start()
    )
    bad = (
        price_row_quarantine(stream)
        .writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    clean.awaitTermination()
    bad.awaitTermination()


_PANEL_SCHEMA = (
    "ts timestamp_ntz, location string, price double, request_id string, row_no int, posted_at timestamp_ntz, "
    "date date"
)


def _store_batch(spark: SparkSession, batch: DataFrame, panel_root: str, batch_id: int) -> DataFrame:
    """Write the batch's clean rows under its own folder, partitioned by date (idempotent on replay)."""
    # a date's rows go to one task, else every task writes a file for every date
    clean = normalize_prices(batch).withColumn("date", F.to_date("ts")).repartition("date")
    clean.write.mode("overwrite").partitionBy("date").parquet(f"{panel_root}/batch={batch_id}")
    return spark.read.schema(_PANEL_SCHEMA).parquet(f"{panel_root}/batch={batch_id}")


def _stored(spark: SparkSession, panel_root: str) -> DataFrame:
    return (
        spark.read.option("basePath", panel_root)
        .schema(_PANEL_SCHEMA)
        .parquet(f"{panel_root}/batch=*")
        .select(*_PANEL_SCHEMA_COLS)
    )


def _of_days(stored: DataFrame, days: DataFrame) -> DataFrame:
    """The stored rows of the given days of each location, read from the folders of those dates only."""
    dates = [r[0] for r in days.select("date").distinct().collect()]  # as many as the calendar has
    return stored.where(F.col("date").isin(dates)).join(days, ["location", "date"], "left_semi")


def days_to_read(sizes: DataFrame, touched: DataFrame, window: int) -> DataFrame:
    """The days of each location that new rows revise, and those before them that their windows need.

    ``sizes`` has the number of rows ``n`` of each (location, date), ``touched``
    those with new rows.  A window of a day's first row reaches back over
    ``window - 1`` rows, be they of one day or of many.
    """
    along = Window.partitionBy("location").orderBy("date")
    before, after = along.rowsBetween(Window.unboundedPreceding, -1), along.rowsBetween(1, Window.unboundedFollowing)
    days = sizes.join(touched.withColumn("_new", F.lit(True)), ["location", "date"], "left")
    days = days.withColumn("_end", F.sum("n").over(along)).withColumn("_start", F.col("_end") - F.col("n"))
    reached = F.col("_start") - F.max(F.when(F.col("_new"), F.col("_end"))).over(before) < window - 1
    days = days.withColumn("revised", F.coalesce(F.col("_new"), reached, F.lit(False)))
    needed = F.min(F.when(F.col("revised"), F.col("_start"))).over(after) - F.col("_end") < window - 1
    days = days.withColumn("_needed", F.col("revised") | F.coalesce(needed, F.lit(False)))
    return days.where("_needed").select("location", "date", "revised")


_PANEL_SCHEMA_COLS = ["ts", "location", "price", "request_id", "row_no", "posted_at", "date"]


def _commit(spark: SparkSession, result_dir: str, replace: DataFrame, fresh: DataFrame, keys: list[str]) -> None:
    """New table version: the old rows whose keys are not replaced, plus the fresh rows."""
    attempt = sinks.committed_attempt(spark, result_dir)
    if attempt is not None:
        old = spark.read.parquet(f"{attempt}/table")
        fresh = old.join(replace, on=keys, how="left_anti").unionByName(fresh)
    sinks.commit_outputs(spark, result_dir, {"table": sinks.write_parquet(fresh)})


def _run(spark, source_dir, schema, state_dir, apply, max_files_per_trigger) -> None:
    ensure_checkpoint_dir(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_daily_spread_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    state_dir: str,
    window: int,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep the daily spread table current as report rows land.

    A batch can only change the days it adds rows to and those whose first
    rolling windows reach back to them.  These are recomputed, together with the
    days just before that their own windows need.  All others keep their stored
    values.
    """
    panel_root, result_dir = f"{state_dir}/panel", f"{state_dir}/result"

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = _store_batch(spark, batch, panel_root, batch_id)
        stored = _stored(spark, panel_root)
        sizes = stored.groupBy("location", "date").agg(F.count(F.lit(1)).alias("n"))
        days = days_to_read(sizes, new.select("location", "date").distinct(), window).checkpoint(eager=True)
        if days.isEmpty():
            return
        rows = arrange_by_day(_of_days(stored, days).drop("date"))
        revised = days.where("revised").select("location", "date")
        fresh = S.daily_spread(S.rolling_mean(rows, window)).join(revised, ["location", "date"], "left_semi")
        # a revised day can lose its spread too
        _commit(spark, result_dir, revised, fresh.select("location", "date", "daily_spread"), ["location", "date"])
        rows.unpersist()

    _run(spark, source_dir, schema, state_dir, apply, max_files_per_trigger)


def run_spike_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    state_dir: str,
    thresholds: tuple[int, ...] = S.SPIKE_THRESHOLDS,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep per-(location, day) spike summaries current and fold them into per-location statistics.

    A day summary holds its row count, flagged rows, runs starting inside
    the day, and whether its first and last rows are flagged.  A batch
    recomputes only the summaries of the days it adds rows to; runs that
    cross midnight are joined when the days are folded in order.
    """
    panel_root, result_dir = f"{state_dir}/panel", f"{state_dir}/days"
    order = ["ts", "posted_at", "request_id", "row_no"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = _store_batch(spark, batch, panel_root, batch_id)
        days = new.select("location", "date").distinct().checkpoint(eager=True)
        if days.isEmpty():
            return
        rows = _of_days(_stored(spark, panel_root), days)
        flags = {f"_gt{t}": F.col("price") > t for t in thresholds}
        day = Window.partitionBy("location", "date").orderBy(*order)
        starts = {f"{f}_start": F.col(f) & ~F.lag(f, 1, False).over(day) for f in flags}
        flagged = rows.withColumns(flags).withColumns(starts)
        first_last = F.struct(*order)
        aggs = [F.count(F.lit(1)).alias("n")]
        for t in thresholds:
            aggs += [
                F.count_if(F.col(f"_gt{t}")).alias(f"f{t}"),
                F.count_if(F.col(f"_gt{t}_start")).alias(f"s{t}"),
                F.min_by(F.col(f"_gt{t}"), first_last).alias(f"first{t}"),
                F.max_by(F.col(f"_gt{t}"), first_last).alias(f"last{t}"),
            ]
        fresh = flagged.groupBy("location", "date").agg(*aggs)
        _commit(spark, result_dir, days, fresh, ["location", "date"])

    _run(spark, source_dir, schema, state_dir, apply, max_files_per_trigger)


def read_spike_stats(spark: SparkSession, state_dir: str, thresholds: tuple[int, ...] = S.SPIKE_THRESHOLDS) -> DataFrame:
    """Fold the day summaries into per-location spike shares and mean run lengths.

    A day's first flagged row starts a run unless the previous reporting day
    ended flagged, so runs crossing midnight count once.
    """
    attempt = sinks.committed_attempt(spark, f"{state_dir}/days")
    if attempt is None:
        raise FileNotFoundError(f"no committed table under {state_dir}")
    d = spark.read.parquet(f"{attempt}/table")
    prev = Window.partitionBy("location").orderBy("date")
    cols = {}
    for t in thresholds:
        joined = F.col(f"first{t}") & F.coalesce(F.lag(f"last{t}").over(prev), F.lit(False))
        cols[f"_j{t}"] = joined
    d = d.withColumns(cols)
    aggs = [F.sum("n").alias("_n")]
    for t in thresholds:
        aggs += [F.sum(f"f{t}").alias(f"_f{t}"), (F.sum(f"s{t}") - F.count_if(f"_j{t}")).alias(f"_s{t}")]
    out = d.groupBy("location").agg(*aggs)
    sel = []
    for t in thresholds:
        sel += [
            (F.col(f"_f{t}") / F.col("_n")).alias(f"spike_freq_gt{t}"),
            F.coalesce(F.try_divide(F.col(f"_f{t}"), F.col(f"_s{t}")), F.lit(0.0)).alias(f"spike_runlen_gt{t}"),
        ]
    return out.select("location", *sel)


def read_feature_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The last committed version of a maintained table."""
    attempt = sinks.committed_attempt(spark, f"{state_dir}/result")
    if attempt is None:
        raise FileNotFoundError(f"no committed table under {state_dir}")
    return spark.read.parquet(f"{attempt}/table")


__all__ = ["read_feature_table", "read_spike_stats", "run_daily_spread_stream", "run_price_ingest", "run_spike_stream"]
