"""Stored flight summaries that each delivery of flights updates by itself.

A delivery holds all flights of one or more months. What it contributes is kept as counts for each carrier and airplane, from
which all summaries follow, so a month can be added or replaced without reading any other flight.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.versions import current_version, publish_version

_MONTHS = "Year int, Month int, flights long, delivery string"
_FLEETS = "Carrier string, TailNum string, flights long"
_SUMMARIES = "summary string, key string, total long"


def _read(spark: SparkSession, folder: str | None, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{table}") if folder else spark.createDataFrame([], schema)


def flight_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The stored summaries below ``root``: ``summary, key, total``.

    They are ``flights_by_month`` (key ``2015-1``), ``flights_per_airplane`` (by tail number) and ``airplanes_per_carrier``.
    """
    return _read(spark, current_version(spark, root), "summaries", _SUMMARIES)


def deliver_flights(flights: DataFrame, root: str, months: list[tuple[int, int]] | None = None) -> DataFrame:
    """Put the delivered months in place of what they contributed before, and return the new summaries.

    Reads the delivery, the counts of the months that it replaces, and the stored totals, which have one row for each airplane of
    a carrier. ``months`` names further months that the delivery covers, for those that have no flight any more. Readers see
    the whole delivery or nothing of it; one writer at a time may deliver.
    """
    spark, same = flights.sparkSession, ["Year", "Month"]
    before, delivery = current_version(spark, root), uuid.uuid4().hex
    (flights.groupBy(*same, "Carrier", "TailNum").agg(F.count(F.lit(1)).alias("flights"))
     .write.parquet(f"{root}/deliveries/{delivery}"))
    added = spark.read.parquet(f"{root}/deliveries/{delivery}")
    fresh = added.groupBy(*same).agg(F.sum("flights").alias("flights")).withColumn("delivery", F.lit(delivery))
    covered = {(r["Year"], r["Month"]) for r in fresh.collect()} | set(months or [])  # one row for each month delivered
    known = _read(spark, before, "months", _MONTHS)
    is_covered = F.lit(False)
    for year, month in covered:
        is_covered = is_covered | (F.col("Year").eqNullSafe(year) & F.col("Month").eqNullSafe(month))
    replaced = sorted({r["delivery"] for r in known.where(is_covered).collect()})
    changes = [added]
    for earlier in replaced:
        changes.append(spark.read.parquet(f"{root}/deliveries/{earlier}").where(is_covered).withColumn("flights", -F.col("flights")))

    def write(folder: str) -> None:
        fleets = _read(spark, before, "fleets", _FLEETS)
        for change in changes:
            fleets = fleets.unionByName(change.select("Carrier", "TailNum", "flights"))
        (fleets.groupBy("Carrier", "TailNum").agg(F.sum("flights").alias("flights")).where("flights > 0").write.parquet(f"{folder}/fleets"))
        known.where(~is_covered).unionByName(fresh).coalesce(1).write.parquet(f"{folder}/months")  # one row for each month
        by_month = _read(spark, folder, "months", _MONTHS).select(
            F.lit("flights_by_month").alias("summary"), F.concat("Year", F.lit("-"), "Month").alias("key"), F.col("flights").alias("total"))
        fleets = _read(spark, folder, "fleets", _FLEETS)
        by_airplane = fleets.where("TailNum is not null").groupBy(F.lit("flights_per_airplane"), "TailNum").agg(F.sum("flights"))
        by_carrier = fleets.groupBy(F.lit("airplanes_per_carrier"), "Carrier").agg(F.count("TailNum"))  # a row for each of its airplanes
        by_month.union(by_airplane).union(by_carrier).write.parquet(f"{folder}/summaries")

    return _read(spark, publish_version(spark, root, write), "summaries", _SUMMARIES)
