"""Every price version and the time in which it was the newest.

The stored table answers what was known at a cut-off: the versions valid then
are the prices that a current-price table would have held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsite.operators.quality import OBSERVATION_KEY, by_location_day, kept_observations
from gridsite.sources import sinks

_DELIVERIES = (
    "location string, delivery_date date, delivery_hour int, delivery_interval int, dst_flag boolean, "
    "posted_at timestamp_ntz, request_id string, row_no int, price double"
)
_PLACE = [*OBSERVATION_KEY, "posted_at"]


def _last_of_each_posting(deliveries: DataFrame) -> DataFrame:
    """Of a key's rows posted at one time, the one with the greatest request and row number."""
    last = F.max(F.struct("request_id", "row_no", "price")).alias("_last")
    return deliveries.groupBy(*_PLACE).agg(last).select(*_PLACE, "_last.*")


def versions_of(deliveries: DataFrame) -> DataFrame:
    """Number the price changes of each observation key and give each its time span."""
    order = Window.partitionBy(*OBSERVATION_KEY).orderBy("posted_at")
    before = F.lag("price").over(order)
    changes = deliveries.withColumn("_before", before).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("price"))
    )
    return changes.select(
        *OBSERVATION_KEY,
        F.row_number().over(order).cast("bigint").alias("version"),
        "price",
        F.col("posted_at").alias("valid_from"),
        F.lead("posted_at").over(order).alias("valid_to"),
    )


def merge_price_versions(rows: DataFrame, table_dir: str) -> DataFrame:
    """Merge report rows into the stored versions and return all versions.

    Deliveries that only confirm a price are stored too: one that lands late
    between them starts two versions, its own and the confirmed price's return.
    Merging rows again changes nothing, and neither does the order of batches.
    """
    spark = rows.sparkSession
    incoming = kept_observations(rows).select(*_PLACE, "request_id", "row_no", "price")
    attempt = sinks.committed_attempt(spark, table_dir)
    if attempt:
        incoming = incoming.unionByName(spark.read.schema(_DELIVERIES).parquet(f"{attempt}/deliveries"))
    merged = _last_of_each_posting(by_location_day(incoming))
    attempt = sinks.commit_outputs(spark, table_dir, {"deliveries": sinks.write_parquet(merged)})
    return versions_of(spark.read.schema(_DELIVERIES).parquet(f"{attempt}/deliveries"))
