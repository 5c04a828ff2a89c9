"""Raw report rows to the price panel.

The panel is the one table every feature is computed from: one row per usable
report row with ``ts`` (interval start, no time zone), ``location`` and a
numeric ``price``.  Duplicates, re-deliveries and corrections are all kept;
the arrival columns (``posted_at``, ``request_id``, ``row_no``) travel along
so that later ordered steps can break ties by arrival.

Everything here is a narrow projection/filter: no shuffle, and filters on the
stored columns are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsite.functions.prices import compose_timestamp, finite, parse_delivery_date, price_value
from gridsite.functions.roles import require_price_roles

PANEL_COLUMNS = ("ts", "location", "price", "request_id", "row_no", "posted_at")


def _timestamp(raw: DataFrame, roles: dict[str, str | None]) -> Column:
    if roles["timestamp"] is not None:
        c = F.col(roles["timestamp"])
        dtype = dict(raw.dtypes)[roles["timestamp"]]
        if dtype.startswith("timestamp"):
            return c.cast("timestamp_ntz")
        return c.cast("string").try_cast("timestamp_ntz")
    date = parse_delivery_date(roles["date"])
    hour = F.col(roles["hour"]) if roles["hour"] else F.lit(0)
    interval = F.col(roles["interval"]) if roles["interval"] else F.lit(1)
    return compose_timestamp(date, hour, interval)


def with_panel_fields(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``_ts``, ``_location`` and ``_price`` (NULL where unusable).

    Parsed text passes through a generator: a filter above is not merged into
    it, so each text field is scanned by one regular expression per row.
    """
    roles = require_price_roles(raw.columns)
    staged = {"_pv": price_value(roles["price"])}
    if roles["timestamp"] is None:
        staged["_d"] = parse_delivery_date(roles["date"])
    x = raw.select("*", F.inline_outer(F.array(F.struct(*[c.alias(name) for name, c in staged.items()]))))
    if roles["timestamp"] is not None:
        ts = _timestamp(raw, roles)
    else:
        hour = F.col(roles["hour"]) if roles["hour"] else F.lit(0)
        interval = F.col(roles["interval"]) if roles["interval"] else F.lit(1)
        ts = compose_timestamp(F.col("_d"), hour, interval)
    return x.withColumns(
        {"_ts": ts, "_location": F.col(roles["location"]).cast("string"), "_price": finite("_pv")}
    )


def normalize_prices(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw report rows to the price panel; rows missing any field drop out.

    Columns resolve by alias, so report rows (date/hour/interval form) and
    archive rows (timestamp form) both work.  Arrival columns are carried when
    present, and so are the ``carry`` columns (e.g. a scenario key).
    """
    x = with_panel_fields(raw)
    carried = [c for c in ("request_id", "row_no", "posted_at") if c in raw.columns] + list(carry)
    return x.where(
        F.col("_ts").isNotNull() & F.col("_location").isNotNull() & F.col("_price").isNotNull()
    ).select(
        F.col("_ts").alias("ts"),
        F.col("_location").alias("location"),
        F.col("_price").alias("price"),
        *[F.col(c) for c in carried],
    )


def with_reason(raw: DataFrame) -> DataFrame:
    """Report rows plus ``_d`` (delivery date), ``_price`` and ``reason`` (NULL when the row is kept)."""
    x = raw.withColumns({"_d": parse_delivery_date("deliveryDate"), "_pv": price_value("settlementPointPrice")})
    x = x.withColumn("_price", finite("_pv"))
    time_ok = F.col("_d").isNotNull() & F.col("deliveryHour").isNotNull() & F.col("deliveryInterval").isNotNull()
    reason = (
        F.when(F.col("settlementPoint").isNull(), F.lit("missing_location"))
        .when(~time_ok, F.lit("missing_time"))
        .when(F.col("_price").isNull(), F.lit("bad_price"))
    )
    return x.withColumn("reason", reason)


def price_row_quarantine(raw: DataFrame) -> DataFrame:
    """The report rows cleaning drops, each with the reason.

    Together with :func:`normalize_prices` this accounts for every input row.
    """
    return with_reason(raw).where(F.col("reason").isNotNull()).select(
        "request_id", "row_no", "settlementPoint", "deliveryDate", "settlementPointPrice", "reason"
    )


def normalize_archive_prices(archive: DataFrame) -> DataFrame:
    """Older timestamp-form price files to the panel shape (no hour shift)."""
    x = with_panel_fields(archive)
    carried = [c for c in ("source_file",) if c in archive.columns]
    return x.where(
        F.col("_ts").isNotNull() & F.col("_location").isNotNull() & F.col("_price").isNotNull()
    ).select(
        F.col("_ts").alias("ts"),
        F.col("_location").alias("location"),
        F.col("_price").alias("price"),
        *carried,
    )


def combined_price_history(report_rows: DataFrame, archive_rows: DataFrame) -> DataFrame:
    """Cleaned report prices and cleaned archive prices appended, each tagged by source."""
    report = normalize_prices(report_rows).select("ts", "location", "price", F.lit("report").alias("source"))
    archive = normalize_archive_prices(archive_rows).select(
        "ts", "location", "price", F.lit("archive").alias("source")
    )
    return report.unionByName(archive)
