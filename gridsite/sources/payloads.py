"""Decoding raw JSON responses of the price service, entirely with Spark JSON functions.

A response body comes in one of several envelopes:

* ``data`` is a list of objects: one row per object, its keys as columns;
* ``data`` is a list of lists: columns named by ``fields[].name`` when their
  count equals the first row's width, else positional names '0', '1', ...;
* ``data`` is empty or absent: the first non-empty list under ``_embedded``
  (in document order) is decoded the same way;
* anything else holds no rows.

Each payload is decoded in the task that reads it (``from_json`` with string
leaves keeps nested values as JSON text), so the only shuffle is the one that
keeps the earliest copy of each payload id.  JSON readers rewrite numbers (1.50
becomes 1.5), so numbers are marked as text before parsing and come out as they
were written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsite.functions.prices import compose_timestamp, parse_delivery_date, parse_price
from gridsite.functions.roles import ROLE_ALIASES
from gridsite.sources import sinks

# A private-use character, which marks the text that was a number.
_MARK = "\ue000"
# What stands before a number, whole strings included, and the number.
_NUMBER = (
    r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?[0-9]++)?+)'
)

_ENVELOPE = "struct<data:string,fields:string,_embedded:string>"


def first_copies(payloads: DataFrame) -> DataFrame:
    """One row per payload_id: its earliest received copy, plus the number of copies."""
    first = F.min_by(F.struct("received_at", "http_status", "body"), F.struct("received_at", "body"))
    return payloads.groupBy("payload_id").agg(first.alias("_f"), F.count(F.lit(1)).cast("int").alias("copies")).select(
        "payload_id", "_f.received_at", "_f.http_status", "_f.body", "copies"
    )


def numbers_as_text(json: Column) -> Column:
    """The JSON text with each number quoted and marked, so that parsing leaves its digits alone."""
    return F.regexp_replace(json, _NUMBER, f'$1"{_MARK}$2"')


def as_written(value: Column) -> Column:
    """A parsed value with its marked numbers as they stood in the JSON text."""
    return F.regexp_replace(value, f'"?{_MARK}([0-9eE.+\\-]+)"?', "$1")


def _as_list(text: Column) -> Column:
    return F.from_json(text, "array<string>")


def _shape_of(first: Column) -> Column:
    t = F.ltrim(first)
    return F.when(t.startswith("{"), F.lit("objects")).when(t.startswith("["), F.lit("arrays"))


def decoded_rows(payloads: DataFrame) -> DataFrame:
    """Classify each payload and decode its rows as parallel key / value arrays.

    Columns: payload_id, copies, shape, n_rows, rows (array of
    struct<keys: array<string>, vals: array<string>>).
    """
    spark = payloads.sparkSession
    # JSON decoding is CPU-heavy: spread payloads over a fixed number of tasks
    # (a fixed count is not merged away by adaptive coalescing).
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    p = first_copies(payloads).repartition(parts, "payload_id")
    # Each JSON text is parsed once per stage; later stages reuse the columns.
    x = p.select(
        "payload_id",
        "copies",
        "http_status",
        F.try_parse_json("body").isNotNull().alias("_valid"),
        F.from_json(numbers_as_text(F.col("body")), _ENVELOPE).alias("_env"),
    )
    x = x.select(
        "*",
        _as_list(F.col("_env.data")).alias("_data"),
        F.from_json(F.col("_env._embedded"), "map<string,string>").alias("_emb"),
        F.filter(
            F.transform(F.from_json(F.col("_env.fields"), "array<struct<name:string>>"), lambda s: as_written(s["name"])),
            lambda name: name.isNotNull(),
        ).alias("_names"),
    )
    emb_lists = F.filter(
        F.transform(F.map_values(F.col("_emb")), lambda v: _as_list(v)), lambda a: F.coalesce(F.size(a), F.lit(0)) > 0
    )
    from_data = F.coalesce(F.size("_data"), F.lit(0)) > 0
    x = x.select(
        *[c for c in x.columns if c not in ("_data", "_emb")],
        F.when(from_data, F.col("_data")).otherwise(F.try_element_at(emb_lists, F.lit(1))).alias("_list"),
        from_data.alias("_from_data"),
    )
    x = x.select("*", F.try_element_at(F.col("_list"), F.lit(1)).alias("_first"))
    x = x.select(
        "*",
        _shape_of(F.col("_first")).alias("_kind"),
        F.coalesce(F.size("_names") == F.size(_as_list(F.col("_first"))), F.lit(False)).alias("_named"),
    )
    shape = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(~F.col("_valid"), F.lit("unparseable"))
        .when(F.col("_kind").isNull(), F.lit("no_rows"))
        .when(F.col("_from_data") & (F.col("_kind") == "objects"), F.lit("objects"))
        .when(F.col("_from_data") & F.col("_named"), F.lit("arrays_named"))
        .when(F.col("_from_data"), F.lit("arrays_positional"))
        .when(F.col("_kind") == "objects", F.lit("embedded_objects"))
        .otherwise(F.lit("embedded_arrays"))
    )
    x = x.select("*", shape.alias("_shape"))
    shape = F.col("_shape")
    decodable = shape.isin("objects", "arrays_named", "arrays_positional", "embedded_objects", "embedded_arrays")

    def object_row(m):
        return F.struct(F.map_keys(m).alias("keys"), F.transform(F.map_values(m), as_written).alias("vals"))

    def array_row(vals):
        idx = F.transform(vals, lambda _, i: i.cast("string"))
        keys = F.when(
            F.col("_named"),
            F.transform(idx, lambda s, i: F.coalesce(F.try_element_at(F.col("_names"), i + 1), s)),
        ).otherwise(idx)
        return F.struct(keys.alias("keys"), F.transform(vals, as_written).alias("vals"))

    parsed = F.when(
        decodable & (F.col("_kind") == "objects"),
        F.transform(F.col("_list"), lambda e: F.from_json(e, "map<string,string>")),
    )
    parsed_arrays = F.when(decodable & (F.col("_kind") == "arrays"), F.transform(F.col("_list"), _as_list))
    x = x.select("*", parsed.alias("_maps"), parsed_arrays.alias("_arrays"))
    rows = F.coalesce(F.transform(F.col("_maps"), object_row), F.transform(F.col("_arrays"), array_row))
    return x.select(
        "payload_id",
        "copies",
        shape.alias("shape"),
        F.when(decodable, F.size("_list")).otherwise(F.lit(0)).cast("int").alias("n_rows"),
        rows.alias("rows"),
    )


def payload_shape_audit(payloads: DataFrame) -> DataFrame:
    """Envelope shape, decoded row count and number of copies of every payload id."""
    return decoded_rows(payloads).select("payload_id", "shape", "n_rows", "copies")


def _with_quarantine(payloads: DataFrame, folder: str | None, reasons: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Decoded payloads; with a folder, those left out are written there with the reason."""
    decoded = decoded_rows(payloads)
    if folder is not None:
        # decoded once for the quarantine and the rows
        decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
        sinks.commit_outputs(payloads.sparkSession, folder, {"quarantine": sinks.write_parquet(reasons(decoded))})
    return decoded


def decode_payloads(payloads: DataFrame, quarantine_dir: str | None = None) -> DataFrame:
    """One row per decoded cell: payload_id, row_index (0-based), column, value (JSON scalar as text).

    With ``quarantine_dir``, payloads without cells are written there (see
    :func:`undecodable`).
    """
    # Rows are exploded with the outer form and filtered afterwards: a filter
    # on the decoded arrays (written or inferred from a plain explode) would
    # be pushed below the decoding projections and repeat the JSON parsing.
    d = _with_quarantine(payloads, quarantine_dir, undecodable)
    r = d.select("payload_id", F.posexplode_outer("rows").alias("row_index", "_r")).where(
        F.col("row_index").isNotNull()
    )
    cells = r.select(
        "payload_id",
        F.col("row_index").cast("int"),
        F.explode(F.arrays_zip(F.col("_r.keys").alias("column"), F.col("_r.vals").alias("value"))).alias("_c"),
    )
    return cells.select("payload_id", "row_index", F.col("_c.column").alias("column"), F.col("_c.value").alias("value"))


def undecodable(decoded: DataFrame) -> DataFrame:
    """Decoded payloads that have no rows: payload_id and reason (http_error, unparseable or no_rows)."""
    reason = F.when(F.col("shape").isin("http_error", "unparseable", "no_rows"), F.col("shape"))
    return _reasons(decoded, reason)


def unusable(decoded: DataFrame) -> DataFrame:
    """As :func:`undecodable`, with missing_columns where location, price, or timestamp and date are missing."""
    d = _with_roles(decoded)
    reason = F.when(F.col("shape").isin("http_error", "unparseable", "no_rows"), F.col("shape"))
    return _reasons(d, reason.when(~F.col("_usable"), F.lit("missing_columns")))


def _reasons(d: DataFrame, reason: Column) -> DataFrame:
    # Filter above an outer explode (see decode_payloads for why).
    return d.select("payload_id", F.explode_outer(F.array(reason)).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _role_column(columns: Column, aliases: tuple[str, ...]) -> Column:
    """The first column (in alias order) whose lower-cased name equals an alias."""

    def named(alias: str) -> Column:
        return F.try_element_at(F.filter(columns, lambda c: F.lower(c) == F.lit(alias)), F.lit(1))

    return F.coalesce(*[named(a) for a in aliases])


def _with_roles(d: DataFrame) -> DataFrame:
    cols = F.array_distinct(F.flatten(F.transform(F.coalesce(F.col("rows"), F.array()), lambda r: r["keys"])))
    x = d.withColumn("_cols", cols)
    x = x.withColumns({f"_role_{role}": _role_column(F.col("_cols"), aliases) for role, aliases in ROLE_ALIASES.items()})
    usable = (
        F.col("_role_location").isNotNull()
        & F.col("_role_price").isNotNull()
        & (F.col("_role_timestamp").isNotNull() | F.col("_role_date").isNotNull())
    )
    return x.withColumn("_usable", F.coalesce(usable, F.lit(False)))


def payload_prices(payloads: DataFrame, quarantine_dir: str | None = None) -> DataFrame:
    """Decoded payload rows cleaned into price panel rows (payload_id, row_index, ts, location, price).

    Roles resolve per payload by the column aliases; a payload lacking a
    location, a price, or a timestamp or date contributes nothing.  Cleaning
    follows the report rows: hour added as it comes, text or number prices,
    unusable rows dropped, repeats kept.  With ``quarantine_dir``, payloads that
    contribute nothing are written there (see :func:`unusable`).
    """
    priced = dated_prices(_with_quarantine(payloads, quarantine_dir, unusable))
    return priced.drop("delivery_date")


def dated_prices(decoded: DataFrame) -> DataFrame:
    """The rows of :func:`payload_prices` from decoded payloads, with their delivery date.

    Hour 24 stays on its delivery date.  Where the time comes from a timestamp
    column, the date is the timestamp's.
    """
    d = _with_roles(decoded)
    usable_rows = F.when(F.col("_usable"), F.col("rows"))
    r = d.select(
        "payload_id",
        *[c for c in d.columns if c.startswith("_role_")],
        F.posexplode_outer(usable_rows).alias("row_index", "_r"),
    ).where(F.col("row_index").isNotNull())

    def cell(role: str) -> Column:
        pos = F.array_position(F.col("_r.keys"), F.col(f"_role_{role}"))
        return F.when(pos > 0, F.try_element_at(F.col("_r.vals"), pos.cast("int")))

    ts_text = cell("timestamp")
    hour = F.when(F.col("_role_hour").isNull(), F.lit(0)).otherwise(cell("hour").try_cast("int"))
    interval = F.when(F.col("_role_interval").isNull(), F.lit(1)).otherwise(cell("interval").try_cast("int"))
    day = parse_delivery_date(cell("date"))
    composed = compose_timestamp(day, hour, interval)
    ts = F.when(F.col("_role_timestamp").isNotNull(), ts_text.try_cast("timestamp_ntz")).otherwise(
        composed
    )
    out = r.select(
        "payload_id",
        F.col("row_index").cast("int"),
        ts.alias("ts"),
        cell("location").alias("location"),
        parse_price(cell("price")).alias("price"),
        F.when(F.col("_role_timestamp").isNotNull(), ts.cast("date")).otherwise(day).alias("delivery_date"),
    )
    return out.where(F.col("ts").isNotNull() & F.col("location").isNotNull() & F.col("price").isNotNull())


def open_requests(payloads: DataFrame) -> DataFrame:
    """Requests without any usable answer: number of answers, when the last one came and what was wrong with it.

    An answer is usable when it gives at least one price row.  Problems are
    http_error, unparseable, no_rows and no_prices (rows came, but none with
    location, time and price).
    """
    decoded = decoded_rows(payloads).persist(StorageLevel.MEMORY_AND_DISK)
    priced = dated_prices(decoded).select("payload_id", F.lit(True).alias("_usable")).distinct()
    first = F.min_by(F.struct("request_query", "received_at"), F.struct("received_at", "body")).alias("_f")
    answers = (
        payloads.groupBy("payload_id")
        .agg(first)
        .select("payload_id", "_f.*")
        .join(decoded.select("payload_id", "shape"), "payload_id")
        .join(priced, "payload_id", "left")
    )
    shape = F.col("shape")
    problem = F.when(shape.isin("http_error", "unparseable", "no_rows"), shape).otherwise(F.lit("no_prices"))
    by_request = answers.groupBy("request_query").agg(
        F.count(F.lit(1)).alias("n_payloads"),
        F.max("received_at").alias("last_received_at"),
        F.max_by(problem, F.struct("received_at", "payload_id")).alias("last_problem"),
        F.count("_usable").alias("_n_usable"),
    )
    return by_request.where(F.col("_n_usable") == 0).drop("_n_usable")
