"""The store of flights behind the web pages: single flights, an airplane's flights, a route's day and result pages.

The flights lie there twice, in the order of the result pages and by airplane. Files hold ranges of that order, and small Parquet
pages with their least and greatest values let a lookup skip all but a few rows; Bloom filters rule out row groups without the
wanted airplane or flight number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from contrail.functions.clocks import day_minutes
from contrail.operators import search
from contrail.operators.ranking import rank_rows
from contrail.sources.versions import current_version, publish_version

#: Rows of a Parquet page, the least that a lookup reads, and bytes of a row group.
PAGE_ROWS = 1_000
ROW_GROUP_BYTES = 32 << 20


def _indexed(df: DataFrame, *keys: str) -> DataFrameWriter:
    """A Parquet writer with small pages and a Bloom filter on each key."""
    writer = df.write.option("parquet.page.row.count.limit", PAGE_ROWS).option("parquet.block.size", ROW_GROUP_BYTES)
    for key in keys:
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true").option(f"parquet.bloom.filter.expected.ndv#{key}", 50_000)
    return writer


@dataclass(frozen=True)
class FlightStore:
    """One published version of the store. Every method reads a small share of it, however large it is."""

    spark: SparkSession
    folder: str

    def flights(self) -> DataFrame:
        """All flights in the order of the result pages, with their ``rank`` and ``page``."""
        return self.spark.read.parquet(f"{self.folder}/pages")

    def pages(self) -> DataFrame:
        """The page directory: ``page`` and what its first flight is."""
        return self.spark.read.parquet(f"{self.folder}/directory")

    def page(self, number: int) -> DataFrame:
        """The flights of one result page, from 1."""
        return self.flights().where(F.col("page") == number).orderBy("rank").select("rank", *search.FLIGHT_PAGE_COLUMNS)

    def flight(self, carrier: str, date: str, flight_num: str) -> DataFrame:
        """The one flight for a carrier, date and number, or nothing."""
        return search.lookup_flight(self.flights(), carrier, date, flight_num)

    def route_day(self, origin: str, dest: str, date: str) -> DataFrame:
        """The flights of one route on one day, in the order of departure."""
        return search.route_day_flights(self.flights(), origin, dest, date)

    def airplane(self, tail: str) -> DataFrame:
        """All flights of one airplane by date."""
        flights = self.spark.read.parquet(f"{self.folder}/airplanes")
        return flights.where(F.col("TailNum") == tail).orderBy(*search.flight_order())


def publish_flight_store(flights: DataFrame, root: str, page_size: int = search.FLIGHT_PAGE_SIZE) -> FlightStore:
    """Replace the store below ``root`` by the given flights, repeated rows included.

    Readers keep the earlier version until the new one is complete. Both orders are distributed sorts, over enough columns that
    no day and no airplane has to fit into one task.
    """
    spark = flights.sparkSession
    timed, order = flights.withColumn("_departure", day_minutes(F.col("DepTime"))), search.flight_order("_departure")

    def write(folder: str) -> None:
        ranked = rank_rows(timed, order).drop("_departure").withColumn("page", F.expr(f"(rank - 1) div {page_size} + 1"))
        _indexed(ranked, "FlightNum").parquet(f"{folder}/pages")
        _indexed(timed.orderBy("TailNum", *order).drop("_departure"), "TailNum").parquet(f"{folder}/airplanes")
        firsts = spark.read.parquet(f"{folder}/pages").where((F.col("rank") - 1) % page_size == 0)
        firsts.select("page", "FlightDate", day_minutes(F.col("DepTime")).alias("dep_minutes"), "Carrier", "FlightNum").write.parquet(f"{folder}/directory")

    return FlightStore(spark, publish_version(spark, root, write))


def open_flight_store(spark: SparkSession, root: str) -> FlightStore:
    """The newest published version of the store below ``root``."""
    folder = current_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no flight store has been published below {root}")
    return FlightStore(spark, folder)
