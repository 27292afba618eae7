"""Feature extraction, the route-distance export and the training-table import."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.operators.features import (EXPORT_ORDER, FEATURE_COLUMNS, bernoulli_sample,
                                         flight_features)
from contrail.operators.summaries import route_distances
from contrail.sources.files import export_json, read_json_typed
from contrail.sources.tables import row_identity

log = logging.getLogger(__name__)

#: Declared schema of the training-feature export and table.
FEATURE_SCHEMA = T.StructType([
    T.StructField("ArrDelay", T.DoubleType()),
    T.StructField("CRSArrTime", T.TimestampType()),
    T.StructField("CRSDepTime", T.TimestampType()),
    T.StructField("Carrier", T.StringType()),
    T.StructField("DayOfMonth", T.IntegerType()),
    T.StructField("DayOfWeek", T.IntegerType()),
    T.StructField("DayOfYear", T.IntegerType()),
    T.StructField("DepDelay", T.DoubleType()),
    T.StructField("Dest", T.StringType()),
    T.StructField("Distance", T.DoubleType()),
    T.StructField("FlightDate", T.DateType()),
    T.StructField("FlightNum", T.StringType()),
    T.StructField("Origin", T.StringType()),
])

ROUTE_DISTANCE_SCHEMA = T.StructType([
    T.StructField("Origin", T.StringType()),
    T.StructField("Dest", T.StringType()),
    T.StructField("Distance", T.DoubleType()),
])

#: Seed of the training sample.
TRAINING_SAMPLE_SEED = 27


def sampled_flights(spark: SparkSession, root: str, fraction: float, seed: int) -> DataFrame:
    """A repeatable Bernoulli sample of the raw flights (see ``bernoulli_sample``)."""
    flights, identity = row_identity(spark, root, "flights")
    return bernoulli_sample(flights, identity, fraction, seed)


def extract_training_features(spark: SparkSession, root: str, out_path: str, *, fraction: float = 0.1,
                              seed: int = TRAINING_SAMPLE_SEED, compression: str | None = None,
                              single_file: bool = False) -> DataFrame:
    """Sample the raw flights, type them as features and overwrite a sorted JSON Lines export.

    The sample is taken before the null filter. The export is ordered by day of year,
    carrier, origin, destination, flight number (as text) and the scheduled times. The
    returned DataFrame reads the export back with the declared schema.
    """
    sample = sampled_flights(spark, root, fraction, seed)
    features = flight_features(sample).select(*FEATURE_COLUMNS)
    export_json(features, out_path, compression=compression, single_file=single_file, sort_by=list(EXPORT_ORDER))
    return read_json_typed(spark, out_path, FEATURE_SCHEMA)


def compute_route_distances(flights: DataFrame, out_path: str, *, single_file: bool = False) -> DataFrame:
    """Mean distance per directed route, exported as JSON Lines ordered by distance."""
    routes = route_distances(flights)
    export_json(routes, out_path, single_file=single_file, sort_by=["Distance", "Origin", "Dest"])
    return read_json_typed(flights.sparkSession, out_path, ROUTE_DISTANCE_SCHEMA)


def import_training_table(spark: SparkSession, export_path: str, table: str, location: str,
                          table_format: str = "parquet") -> tuple[DataFrame, dict]:
    """Load the feature export into a catalog table with the declared schema, replacing it.

    Returns the table and the source and table row counts.
    """
    source = read_json_typed(spark, export_path, FEATURE_SCHEMA)
    source_rows = source.count()
    loaded = replace_table(source, table, location, table_format)
    counts = {"source_rows": source_rows, "table_rows": loaded.count()}
    log.info("imported %s: %s", table, counts)
    return loaded, counts


def replace_table(source: DataFrame, table: str, location: str, table_format: str = "parquet") -> DataFrame:
    """Create or replace a catalog table with the given rows, and return it.

    The namespace is created when missing; the table is replaced as a whole, never
    appended to. With ``table_format="iceberg"`` (catalog and jars configured) the table
    is written with ``createOrReplace``. Otherwise the rows go to a new folder below ``location``, and the catalog's entry is
    switched to it once it is complete: who reads meanwhile sees all old rows or all new ones. Only a change of the columns
    needs a new entry. Earlier folders stay for readers that have begun; whoever owns the storage may expire them.
    """
    spark = source.sparkSession
    namespace, _, name = table.rpartition(".")
    if table_format == "iceberg":
        if namespace:
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        source.writeTo(table).using("iceberg").createOrReplace()
    else:
        if namespace:
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}/{namespace}.db'")
        folder = f"{location}/{name}-{uuid.uuid4().hex}"
        source.write.format(table_format).save(folder)
        exists = spark.catalog.tableExists(table)
        if exists and spark.table(table).dtypes == source.dtypes:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
        else:
            if exists:
                spark.sql(f"DROP TABLE {table}")  # the entry alone, as the files lie at a location of their own
            spark.catalog.createTable(table, path=folder, source=table_format)
    return spark.table(table)


def full_feature_export(spark: SparkSession, flights: DataFrame, out_path: str) -> None:
    """Export every feature row (no sampling), as the training table's source; compressed, as the lines repeat all field names."""
    export_json(flight_features(flights).select(*FEATURE_COLUMNS), out_path, compression="gzip")

