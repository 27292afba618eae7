"""The stores behind the web pages: flights by key and page, running summaries, and the registry's word index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans import flight_store, registry_index, summaries
from contrail.queries.exploration import FLIGHT_ORDER_SQL
from contrail.queries.sqlparts import day_minutes_sql
from contrail.session import checkpoint_root, pin_session, work_dir
from contrail.sources.tables import read_table


def _prepare(spark: SparkSession) -> SparkSession:
    pin_session(spark)
    checkpoint_root(spark)
    return spark


def publish_flight_store(spark: SparkSession, root: str) -> DataFrame:
    """Replace the store of flights and return its page directory."""
    flights = read_table(_prepare(spark), root, "flights")
    return flight_store.publish_flight_store(flights, work_dir(spark, root, "flight_store")).pages()


PUBLISH_FLIGHT_STORE_SQL = (
    f"SELECT (rank - 1) // 15 + 1 AS page, FlightDate, {day_minutes_sql('DepTime')} AS dep_minutes, Carrier, FlightNum FROM "
    f"(SELECT *, row_number() OVER (ORDER BY {FLIGHT_ORDER_SQL}) AS rank FROM flights) WHERE (rank - 1) % 15 = 0")


def refresh_flight_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored summaries up to date: first with all months but the last, then with the last one as it arrives."""
    flights, store = read_table(_prepare(spark), root, "flights"), work_dir(spark, root, "flight_summaries")
    last = flights.agg(F.max(F.struct("Year", "Month")).alias("m")).first()["m"]
    newest = F.struct("Year", "Month").eqNullSafe(F.struct(*(F.lit(last[c] if last else None).cast("int").alias(c) for c in ("Year", "Month"))))
    summaries.deliver_flights(flights.where(~newest), store)
    return summaries.deliver_flights(flights.where(newest), store)


REFRESH_FLIGHT_SUMMARIES_SQL = (
    "SELECT 'flights_by_month' AS summary, Year || '-' || Month AS key, count(*) AS total FROM flights GROUP BY Year, Month UNION ALL "
    "SELECT 'flights_per_airplane', TailNum, count(*) FROM flights WHERE TailNum IS NOT NULL GROUP BY TailNum UNION ALL "
    "SELECT 'airplanes_per_carrier', Carrier, count(DISTINCT TailNum) FROM flights GROUP BY Carrier")


def rank_airplanes(spark: SparkSession, root: str, words: str = "kestrel leasing trust") -> DataFrame:
    """Registry entries by how well they fit free search words, rare words counting more."""
    store = work_dir(_prepare(spark), root, "registry_index")
    registry_index.publish_registry_index(read_table(spark, root, "airplanes"), store)
    return registry_index.rank_airplanes(spark, store, words)


_REGISTRY_TOKENS = " || ".join(f"regexp_extract_all(coalesce({c}, ''), '[\\p{{L}}\\p{{Nd}}]+')" for c in (
    "Owner", "Manufacturer", "Model", "EngineManufacturer", "EngineModel"))

RANK_AIRPLANES_SQL = (
    f"WITH e AS (SELECT *, list_transform({_REGISTRY_TOKENS}, lambda x: lower(x)) AS words FROM (SELECT DISTINCT * FROM airplanes)), "
    "t AS (SELECT count(*) AS n, avg(len(words)) AS a FROM e), w AS (SELECT unnest(['kestrel', 'leasing', 'trust']) AS token), "
    "h AS (SELECT token, count(*) AS held FROM w JOIN e ON list_contains(words, token) GROUP BY token) "
    "SELECT TailNum, Owner, OwnerState, Manufacturer, Model, ManufacturerYear, SerialNumber, EngineManufacturer, EngineModel, score FROM "
    "(SELECT e.*, (SELECT sum(ln(1 + (t.n - held + 0.5) / (held + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(words) / t.a))) FROM "
    "(SELECT held, len(list_filter(e.words, lambda x: x = h.token)) AS f FROM h) WHERE f > 0) AS score FROM e, t) WHERE score IS NOT NULL")
