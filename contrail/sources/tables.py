"""Reading the input tables.

Each table is one Parquet dataset ``<root>/<name>.parquet`` (a file or a folder of
files). Reads stay lazy so that Catalyst prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The flight-domain tables, in the order row counts are reported.
TABLE_NAMES = (
    "flights", "airplanes", "airlines", "form_posts", "prediction_tasks",
    "request_topic", "response_topic", "route_distances", "distance_lines",
)

#: Columns of the raw flight records, in table order.
FLIGHT_COLUMNS = (
    "FlightDate", "Year", "Month", "DayofMonth", "DayOfWeek", "Carrier", "TailNum",
    "FlightNum", "Origin", "Dest", "CRSDepTime", "DepTime", "DepDelay", "CRSArrTime",
    "ArrTime", "ArrDelay", "AirTime", "Distance", "WeatherDelay", "Cancelled", "Diverted",
)

AIRPLANE_COLUMNS = (
    "TailNum", "Owner", "OwnerState", "Manufacturer", "Model", "ManufacturerYear",
    "SerialNumber", "EngineManufacturer", "EngineModel",
)

AIRLINE_COLUMNS = ("CarrierCode", "Name", "url", "domain", "logo_url", "summary")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.parquet(table_path(root, name))


def row_identity(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, list[Column]]:
    """Read a table together with a stable identity for each stored row.

    The identity is the file's path below the table and the row's index inside that file, which
    does not change with how the scan is split into partitions. File names alone repeat across
    the folders of a partitioned table. Repeated rows get different
    identities, so per-row pseudo-random decisions stay independent for copies.
    """
    df = read_table(spark, root, name)
    ident = [F.substring_index("_metadata.file_path", f"/{name}.parquet", -1), F.col("_metadata.row_index")]
    return df, ident


def register_views(spark: SparkSession, root: str, names: tuple[str, ...] = TABLE_NAMES) -> list[str]:
    """Register each input table as a temporary view named after it, for SQL use."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return list(names)


def scan_store(spark: SparkSession, fmt: str, options: dict[str, str], predicate: Column | None = None,
               path: str | None = None) -> DataFrame:
    """Read a collection from any Spark source, with a filter the source can push down.

    ``fmt`` and ``options`` name the source (for example a document-store connector);
    with ``fmt="parquet"`` and a ``path`` it reads an exported copy. The predicate is an
    ordinary ``where``, which Catalyst hands to sources that accept pushed filters.
    """
    reader = spark.read.format(fmt).options(**options)
    df = reader.load(path) if path else reader.load()
    return df.where(predicate) if predicate is not None else df
