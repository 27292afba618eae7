"""Loading the keyed route-distance store from a JSON Lines export.

The load is an upsert keyed by the directed pair ``(origin, dest)``: the latest valid
line of each key wins, keys without an update keep their distance, and no key is
deleted. The result is written as a new version of the store, so the version being
read is never overwritten.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.messages import json_value
from contrail.operators.requests import distance_store

log = logging.getLogger(__name__)

REJECT_MALFORMED = "malformed_json"
REJECT_NOT_OBJECT = "not_an_object"
REJECT_BAD_FIELDS = "bad_fields"

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def parse_distance_lines(lines: DataFrame) -> DataFrame:
    """Parse export lines into (line_no, Origin, Dest, Distance, reject_reason).

    Blank or white-space-only lines are dropped silently. A line must be a JSON object
    with string ``Origin``, string ``Dest`` and numeric ``Distance``; other lines keep a
    reject reason and null fields.
    """
    body = lines.where(F.regexp_replace(F.col("line"), r"\s", "") != "")
    parsed = body.withColumn("_v", json_value(F.col("line")))
    v = F.col("_v")
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    typed = (_json_type(v, "$.Origin") == "STRING") & (_json_type(v, "$.Dest") == "STRING") \
        & _json_type(v, "$.Distance").rlike(_NUMERIC_TYPES)
    reason = (F.when(v.isNull(), F.lit(REJECT_MALFORMED))
              .when(~is_object, F.lit(REJECT_NOT_OBJECT))
              .when(~F.coalesce(typed, F.lit(False)), F.lit(REJECT_BAD_FIELDS)))
    ok = reason.isNull()
    return parsed.select(
        "line_no", "line",
        F.when(ok, F.try_variant_get(v, "$.Origin", "string")).alias("Origin"),
        F.when(ok, F.try_variant_get(v, "$.Dest", "string")).alias("Dest"),
        F.when(ok, F.try_variant_get(v, "$.Distance", "double")).alias("Distance"),
        reason.alias("reject_reason"))


def upsert_distances(store: DataFrame, parsed: DataFrame) -> DataFrame:
    """The store after applying every valid line; for a repeated key the largest line_no wins."""
    updates = (parsed.where(F.col("reject_reason").isNull())
               .groupBy("Origin", "Dest")
               .agg(F.max_by("Distance", "line_no").alias("distance"))
               .select(F.col("Origin").alias("origin"), F.col("Dest").alias("dest"), "distance"))
    kept = distance_store(store).join(updates.select("origin", "dest"), ["origin", "dest"], "left_anti")
    return kept.unionByName(updates)


def newest_distances(spark: SparkSession, store_root: str) -> DataFrame:
    """The distances of the newest version that :func:`load_route_distances` wrote below ``store_root``."""
    versions = spark.read.parquet(store_root)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest).drop("version")


def load_route_distances(store: DataFrame, lines: DataFrame, store_root: str, rejects_root: str) -> tuple[DataFrame, dict]:
    """Upsert the export into a new version of the store; rejected lines go to a side output.

    Returns the new version and the row counts before and after the load.
    """
    spark = store.sparkSession
    version = str(time.time_ns())
    parsed = parse_distance_lines(lines).checkpoint()
    (parsed.where(F.col("reject_reason").isNotNull()).select("line_no", "line", "reject_reason")
     .write.mode("errorifexists").parquet(f"{rejects_root}/version={version}"))
    new_path = f"{store_root}/version={version}"
    upsert_distances(store, parsed).write.mode("errorifexists").parquet(new_path)
    loaded = spark.read.parquet(new_path)
    counts = {"rows_before": store.count(), "rows_after": loaded.count()}
    log.info("route distances loaded into %s: %s", new_path, counts)
    return loaded, counts
