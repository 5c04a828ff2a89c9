"""Reading landed price report rows and candidate location lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsite.functions.prices import parse_delivery_date, strip_whitespace


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table stored as Parquet under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _names_frame(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "location string")


def scan_price_window(
    rows: DataFrame, start: str, end: str, locations: Sequence[str] | None = None
) -> DataFrame:
    """Report rows whose delivery date lies in [start, end] and, with a list, whose location is listed.

    The date bound is applied twice: as a plain string range on the stored
    ``deliveryDate`` text (pushed into the Parquet scan, and exact for
    well-formed dates) and as a parsed-date check that rejects malformed text.
    A list selects rows by exact name through a semi-join, so a name listed
    twice selects its rows once.
    """
    d = parse_delivery_date("deliveryDate")
    lo, hi = str(start), str(end)
    out = rows.where(
        (F.col("deliveryDate") >= F.lit(lo))
        & (F.col("deliveryDate") <= F.lit(hi))
        & d.between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    )
    if locations:
        names = _names_frame(rows.sparkSession, locations)
        out = out.join(F.broadcast(names), out["settlementPoint"] == names["location"], "left_semi")
    return out


def ensure_hub_rows(
    rows: DataFrame, start: str, end: str, hub: str, locations: Sequence[str] | None = None, check: bool = True
) -> DataFrame:
    """As :func:`scan_price_window`, with the hub added to a list that leaves it out.

    Fails when the hub has no row in the date range.
    """
    listed = list(locations or [])
    if listed and hub not in listed:
        listed.append(hub)
    out = scan_price_window(rows, start, end, listed or None)
    if check and out.where(F.col("settlementPoint") == F.lit(hub)).limit(1).count() == 0:
        from gridsite.operators.basis import HubMissingError

        raise HubMissingError(f"hub {hub!r} has no rows between {start} and {end}")
    return out


def read_candidate_list(lines: DataFrame) -> DataFrame:
    """Candidate list lines to ordered names.

    Lines are stripped of surrounding white space (tabs and Unicode spaces
    too); empty lines and lines starting with '#' are skipped; ``position``
    numbers the kept lines of each list from 1.  Duplicate copies of one
    (list_name, line_no) collapse to one line.
    """
    from pyspark.sql import Window

    kept = (
        lines.select("list_name", "line_no", strip_whitespace("line").alias("location"))
        .dropDuplicates(["list_name", "line_no"])
        .where((F.col("location") != "") & ~F.col("location").startswith("#"))
    )
    w = Window.partitionBy("list_name").orderBy("line_no")
    return kept.select("list_name", F.row_number().over(w).cast("int").alias("position"), "location")
