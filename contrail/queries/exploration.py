"""Exploration queries: route, month, fleet and registry summaries, searches and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import rotations, search, summaries
from contrail.queries.sqlparts import clock_minutes_sql, day_minutes_sql, delay_bucket_sql, flight_date_sql, roll_sql, stamp_sql
from contrail.session import checkpoint_root, pin_session
from contrail.sources.tables import FLIGHT_COLUMNS, TABLE_NAMES, read_table


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    pin_session(spark)
    return read_table(spark, root, name)


def flights_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Total flights per (Year, Month), for the monthly traffic chart."""
    return summaries.flights_by_month(_read(spark, root, "flights"))


FLIGHTS_BY_MONTH_SQL = "SELECT Year, Month, count(*) AS total_flights FROM flights GROUP BY Year, Month"


def manufacturer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Registered airplanes (distinct tail numbers) per manufacturer, for the manufacturer chart."""
    return summaries.manufacturer_totals(_read(spark, root, "airplanes"))


MANUFACTURER_TOTALS_SQL = "SELECT Manufacturer, count(DISTINCT TailNum) AS Total FROM airplanes GROUP BY Manufacturer"


def carrier_fleets(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier, the distinct tail numbers it flew and the fleet size."""
    return summaries.carrier_fleets(_read(spark, root, "flights"))


CARRIER_FLEETS_SELECT = (
    "SELECT Carrier, count(DISTINCT TailNum) AS FleetCount, "
    "coalesce(list(DISTINCT TailNum ORDER BY TailNum) FILTER (WHERE TailNum IS NOT NULL), []::VARCHAR[]) "
    "AS TailNumbers FROM flights GROUP BY Carrier")
CARRIER_FLEETS_SQL = CARRIER_FLEETS_SELECT


def airplane_flights(spark: SparkSession, root: str) -> DataFrame:
    """Per tail number, the flights it flew in date order."""
    return summaries.airplane_flights(_read(spark, root, "flights"))


AIRPLANE_FLIGHTS_SQL = (
    "SELECT TailNum, list({'Carrier': Carrier, 'FlightDate': FlightDate, 'FlightNum': FlightNum, "
    "'Origin': Origin, 'Dest': Dest} ORDER BY FlightDate, Carrier, FlightNum, Origin, Dest) AS Flights "
    "FROM flights WHERE TailNum IS NOT NULL GROUP BY TailNum")


def airline_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each airline page beside its flown fleet; pages without flights and fleets without pages both appear."""
    return summaries.airline_profiles(_read(spark, root, "airlines"), _read(spark, root, "flights"))


AIRLINE_PROFILES_SQL = (
    "WITH a AS (SELECT DISTINCT CarrierCode, Name, url, domain, logo_url, summary FROM airlines), "
    f"f AS ({CARRIER_FLEETS_SELECT}) "
    "SELECT coalesce(a.CarrierCode, f.Carrier) AS CarrierCode, a.Name, a.url, a.domain, a.logo_url, a.summary, "
    "f.FleetCount, f.TailNumbers FROM a FULL OUTER JOIN f ON a.CarrierCode = f.Carrier")


def list_carriers(spark: SparkSession, root: str) -> DataFrame:
    """The carriers that appear in the flights."""
    return summaries.list_carriers(_read(spark, root, "flights"))


LIST_CARRIERS_SQL = "SELECT DISTINCT Carrier FROM flights WHERE Carrier IS NOT NULL"


def weather_delay_histogram(spark: SparkSession, root: str,
                            edges: tuple[float, ...] = summaries.WEATHER_DELAY_EDGES) -> DataFrame:
    """Bar counts of weather delay over fixed minute buckets, empty buckets included."""
    return summaries.weather_delay_histogram(_read(spark, root, "flights"), edges)


WEATHER_DELAY_HISTOGRAM_SQL = (
    "WITH b(i, label, lo, hi) AS (VALUES (0, '0-15', 0, 15), (1, '15-30', 15, 30), (2, '30-60', 30, 60), "
    "(3, '60-120', 60, 120), (4, '120-240', 120, 240), (5, '240+', 240, NULL)) "
    "SELECT b.label, count(f.WeatherDelay) AS value FROM b LEFT JOIN flights f "
    "ON f.WeatherDelay >= b.lo AND (b.hi IS NULL OR f.WeatherDelay < b.hi) GROUP BY b.label")


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every raw flight column that has nulls."""
    return summaries.null_profile(_read(spark, root, "flights"))


NULL_PROFILE_SQL = (
    "SELECT column_name, null_count FROM (UNPIVOT (SELECT "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in FLIGHT_COLUMNS)
    + " FROM flights) ON COLUMNS(*) INTO NAME column_name VALUE null_count) WHERE null_count > 0")


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every flight-domain input table."""
    return summaries.row_counts(spark, {name: _read(spark, root, name) for name in TABLE_NAMES})


ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in TABLE_NAMES)


def distinct_flights(spark: SparkSession, root: str) -> DataFrame:
    """The raw flights with whole-row repeats removed."""
    return summaries.distinct_rows(_read(spark, root, "flights"))


DISTINCT_FLIGHTS_SQL = "SELECT DISTINCT * FROM flights"


def route_distance_drift(spark: SparkSession, root: str) -> DataFrame:
    """Flown mean distance of each route against the distance store, with a status."""
    return summaries.route_distance_drift(_read(spark, root, "flights"), _read(spark, root, "route_distances"))


ROUTE_DISTANCE_DRIFT_SQL = (
    "WITH f AS (SELECT Origin, Dest, avg(Distance) AS d FROM flights GROUP BY Origin, Dest), "
    "s AS (SELECT DISTINCT origin, dest, distance FROM route_distances) "
    "SELECT coalesce(f.Origin, s.origin) AS Origin, coalesce(f.Dest, s.dest) AS Dest, f.d AS flown_distance, "
    "s.distance AS store_distance, f.d - s.distance AS difference, "
    "CASE WHEN f.Origin IS NOT NULL AND s.origin IS NOT NULL AND f.d = s.distance THEN 'match' "
    "WHEN f.Origin IS NOT NULL AND s.origin IS NOT NULL THEN 'differs' "
    "WHEN f.Origin IS NOT NULL THEN 'missing_in_store' ELSE 'not_flown' END AS status "
    "FROM f FULL OUTER JOIN s ON f.Origin = s.origin AND f.Dest = s.dest")


# ---- searches and lookups ----

def search_flights(spark: SparkSession, root: str, criteria: dict[str, str | None] | None = None,
                   start: int = 0, size: int = search.FLIGHT_PAGE_SIZE) -> DataFrame:
    """One page of flights matching optional field criteria, by date and departure."""
    return search.search_flights(_read(spark, root, "flights"), criteria, start, size)


FLIGHT_ORDER_SQL = (
    f"FlightDate ASC NULLS LAST, {day_minutes_sql('DepTime')} ASC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in (
        "Carrier", "FlightNum", "Origin", "Dest", "CRSDepTime", "TailNum", "DepTime", "CRSArrTime", "ArrTime",
        "DepDelay", "ArrDelay", "AirTime", "Distance", "WeatherDelay", "Cancelled", "Diverted", "Year", "Month",
        "DayofMonth", "DayOfWeek")))

SEARCH_FLIGHTS_SQL = (
    f"SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY {FLIGHT_ORDER_SQL}) AS BIGINT) AS rank, "
    "FlightDate, Carrier, FlightNum, Origin, Dest, TailNum, CRSDepTime, DepTime, CRSArrTime, ArrTime, DepDelay, "
    "ArrDelay FROM flights) WHERE rank BETWEEN 1 AND 15")


def count_flight_matches(spark: SparkSession, root: str,
                         criteria: dict[str, str | None] | None = None) -> DataFrame:
    """Total flights matching the search criteria, independent of paging."""
    return search.count_flight_matches(_read(spark, root, "flights"), criteria)


COUNT_FLIGHT_MATCHES_SQL = "SELECT count(*) AS total FROM flights"


def search_airplanes(spark: SparkSession, root: str, criteria: dict[str, str | None] | None = None,
                     start: int = 0, size: int = search.AIRPLANE_PAGE_SIZE) -> DataFrame:
    """One page of registry rows matching optional criteria, by owner then match strength."""
    return search.search_airplanes(_read(spark, root, "airplanes"), criteria, start, size)


SEARCH_AIRPLANES_SQL = (
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY Owner ASC NULLS LAST, TailNum ASC NULLS LAST, "
    "OwnerState ASC NULLS LAST, Manufacturer ASC NULLS LAST, Model ASC NULLS LAST, ManufacturerYear ASC NULLS LAST, "
    "SerialNumber ASC NULLS LAST, EngineManufacturer ASC NULLS LAST, EngineModel ASC NULLS LAST) AS BIGINT) AS rank, "
    "TailNum, Owner, OwnerState, Manufacturer, Model, ManufacturerYear, SerialNumber, EngineManufacturer, EngineModel "
    "FROM airplanes) WHERE rank BETWEEN 1 AND 5")


def count_airplane_matches(spark: SparkSession, root: str,
                           criteria: dict[str, str | None] | None = None) -> DataFrame:
    """Total registry rows matching the airplane search criteria."""
    return search.count_airplane_matches(_read(spark, root, "airplanes"), criteria)


COUNT_AIRPLANE_MATCHES_SQL = "SELECT count(*) AS total FROM airplanes"


def _busiest(df: DataFrame, keys: list[str]) -> list:
    """The key with the most rows (ties by smallest key), as a list of values; one row reaches the driver."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    row = (df.where(present)
           .groupBy(*keys).count().orderBy(F.desc("count"), *keys).select(*keys).first())
    return list(row) if row else [None] * len(keys)


def route_day_flights(spark: SparkSession, root: str, origin: str | None = None, dest: str | None = None,
                      date: str | None = None) -> DataFrame:
    """All flights of one route on one day, ranked by departure then arrival.

    Without arguments the busiest route-day of the table is shown.
    """
    flights = _read(spark, root, "flights")
    checkpoint_root(spark)
    if origin is None or dest is None or date is None:
        origin, dest, date = _busiest(flights, ["Origin", "Dest", "FlightDate"])
    return search.route_day_flights(flights, origin, dest, date)


def lookup_flight(spark: SparkSession, root: str, carrier: str | None = None, date: str | None = None,
                  flight_num: str | None = None) -> DataFrame:
    """The one flight for a carrier, date and flight number, or nothing.

    Without arguments the key with the most candidate rows is looked up, which shows
    how ties between legs are broken.
    """
    flights = _read(spark, root, "flights")
    if carrier is None or date is None or flight_num is None:
        carrier, date, flight_num = _busiest(flights, ["Carrier", "FlightDate", "FlightNum"])
    return search.lookup_flight(flights, carrier, date, flight_num)


def airplane_profile(spark: SparkSession, root: str, tail: str | None = None) -> DataFrame:
    """The registry entries of one tail number with its flight count.

    Without arguments the registered airplane with the most flights is shown.
    """
    airplanes, flights = _read(spark, root, "airplanes"), _read(spark, root, "flights")
    if tail is None:
        registered = flights.join(airplanes.select("TailNum").distinct(), "TailNum", "left_semi")
        (tail,) = _busiest(registered, ["TailNum"])
    return search.airplane_profile(airplanes, flights, tail)


def _busiest_sql(table: str, keys: tuple[str, ...], where: str = "") -> str:
    present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (f"SELECT {', '.join(keys)} FROM {table} WHERE {present}{where} GROUP BY {', '.join(keys)} "
            f"ORDER BY count(*) DESC, {', '.join(keys)} LIMIT 1")


ROUTE_DAY_FLIGHTS_SQL = (
    f"WITH pick AS ({_busiest_sql('flights', ('Origin', 'Dest', 'FlightDate'))}) "
    f"SELECT CAST(row_number() OVER (ORDER BY {day_minutes_sql('f.DepTime')} ASC NULLS FIRST, "
    f"{day_minutes_sql('f.ArrTime')} ASC NULLS FIRST, "
    + ", ".join(f"f.{c} ASC NULLS FIRST" for c in ("Carrier", "FlightNum", "CRSDepTime", "TailNum", "DepTime",
                                                 "CRSArrTime", "ArrTime", "DepDelay", "ArrDelay", "AirTime",
                                                 "Distance", "WeatherDelay", "Cancelled", "Diverted"))
    + ") AS BIGINT) AS rank, f.Carrier, f.FlightNum, f.TailNum, f.CRSDepTime, f.DepTime, f.CRSArrTime, f.ArrTime, "
      "f.DepDelay, f.ArrDelay, f.AirTime, f.Distance FROM flights f JOIN pick p "
      "ON f.Origin = p.Origin AND f.Dest = p.Dest AND f.FlightDate = p.FlightDate")

LOOKUP_FLIGHT_SQL = (
    f"WITH pick AS ({_busiest_sql('flights', ('Carrier', 'FlightDate', 'FlightNum'))}) "
    "SELECT f.FlightDate, f.Carrier, f.FlightNum, f.TailNum, f.Origin, f.Dest, f.CRSDepTime, f.DepTime, "
    "f.CRSArrTime, f.ArrTime, f.DepDelay, f.ArrDelay, f.AirTime, f.Distance FROM flights f JOIN pick p "
    "ON f.Carrier = p.Carrier AND f.FlightDate = p.FlightDate AND f.FlightNum = p.FlightNum "
    f"ORDER BY {day_minutes_sql('f.CRSDepTime')} ASC NULLS LAST, "
    + ", ".join(f"f.{c} ASC NULLS LAST" for c in ("Origin", "Dest", "TailNum", "CRSDepTime", "DepTime", "CRSArrTime",
                                                "ArrTime", "DepDelay", "ArrDelay", "AirTime", "Distance",
                                                "WeatherDelay", "Cancelled", "Diverted"))
    + " LIMIT 1")

AIRPLANE_PROFILE_SQL = (
    "WITH pick AS (SELECT f.TailNum FROM flights f WHERE f.TailNum IS NOT NULL AND f.TailNum IN "
    "(SELECT TailNum FROM airplanes) GROUP BY f.TailNum ORDER BY count(*) DESC, f.TailNum LIMIT 1), "
    "e AS (SELECT DISTINCT a.* FROM airplanes a JOIN pick p ON a.TailNum = p.TailNum) "
    "SELECT e.*, (SELECT count(*) FROM flights f WHERE f.TailNum = e.TailNum) AS flight_count FROM e")


def carrier_on_time(spark: SparkSession, root: str) -> DataFrame:
    """On-time performance per carrier and month: volumes, cancellations, diversions, on-time share, mean delays."""
    return summaries.carrier_on_time(_read(spark, root, "flights"))


CARRIER_ON_TIME_SQL = (
    "SELECT Carrier, Year, Month, count(*) AS flights, CAST(sum(CASE WHEN Cancelled = 1.0 THEN 1 ELSE 0 END) AS BIGINT) "
    "AS cancelled, CAST(sum(CASE WHEN Diverted = 1.0 THEN 1 ELSE 0 END) AS BIGINT) AS diverted, count(ArrDelay) "
    "AS arrivals, avg(CASE WHEN ArrDelay IS NOT NULL THEN CAST(ArrDelay < 15 AS DOUBLE) END) AS on_time_share, "
    "avg(DepDelay) AS mean_dep_delay, avg(ArrDelay) AS mean_arr_delay FROM flights GROUP BY Carrier, Year, Month")


def inbound_aircraft_delays(spark: SparkSession, root: str) -> DataFrame:
    """For every flight, how late its airplane had arrived at the departure airport and how long it stood there."""
    return rotations.inbound_delays(_read(spark, root, "flights"))


_SCHEDULED_DEPARTURE = stamp_sql(flight_date_sql(), clock_minutes_sql("CRSDepTime"))
_SCHEDULED_ARRIVAL = roll_sql(_SCHEDULED_DEPARTURE, stamp_sql(flight_date_sql(), clock_minutes_sql("CRSArrTime")))

INBOUND_AIRCRAFT_DELAYS_SQL = (
    "WITH t AS (SELECT *, "
    f"CASE WHEN isfinite(DepDelay) THEN {_SCHEDULED_DEPARTURE} + to_minutes(CAST(floor(DepDelay) AS BIGINT)) END AS departed, "
    f"CASE WHEN isfinite(ArrDelay) THEN {_SCHEDULED_ARRIVAL} + to_minutes(CAST(floor(ArrDelay) AS BIGINT)) END AS arrived FROM flights), "
    "legs AS (SELECT TailNum, Dest, arrived, max(ArrDelay) AS delay FROM t WHERE TailNum IS NOT NULL AND arrived IS NOT NULL "
    "GROUP BY TailNum, Dest, arrived) "
    "SELECT t.FlightDate, t.Carrier, t.FlightNum, t.TailNum, t.Origin, t.Dest, t.DepDelay, l.arrived AS inbound_arrival, "
    "l.delay AS inbound_delay, date_diff('minute', l.arrived, t.departed) AS turnaround_minutes FROM t ASOF LEFT JOIN legs l "
    "ON t.TailNum = l.TailNum AND t.Origin = l.Dest AND t.departed > l.arrived")


def airport_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Departures, arrivals, cancelled departures and mean departure delay per airport and month."""
    return summaries.airport_traffic(_read(spark, root, "flights"))


AIRPORT_TRAFFIC_SQL = (
    "SELECT Airport, Year, Month, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals, "
    "CAST(sum(cancelled) AS BIGINT) AS cancelled_departures, avg(dep_delay) AS mean_dep_delay FROM ("
    "SELECT Origin AS Airport, Year, Month, 1 AS dep, 0 AS arr, CASE WHEN Cancelled = 1.0 THEN 1 ELSE 0 END "
    "AS cancelled, DepDelay AS dep_delay FROM flights UNION ALL "
    "SELECT Dest, Year, Month, 0, 1, 0, CAST(NULL AS DOUBLE) FROM flights) GROUP BY Airport, Year, Month")


def route_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delay per directed route (bounded-memory sketch)."""
    return summaries.route_delay_percentiles(_read(spark, root, "flights"))


def route_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per directed route, flights with an arrival delay and the share of each delay class."""
    return summaries.route_delay_profile(_read(spark, root, "flights"))


ROUTE_DELAY_PROFILE_SQL = (
    f"SELECT Origin, Dest, count(*) AS flights, "
    + ", ".join(f"avg(CAST(c = {k}.0 AS DOUBLE)) AS share_class_{k}" for k in range(4))
    + f" FROM (SELECT Origin, Dest, {delay_bucket_sql('ArrDelay')} AS c FROM flights) WHERE c IS NOT NULL "
      "GROUP BY Origin, Dest")


def recent_route_delays(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """For every flight, how late its route ran in the weeks before, which is known before departure."""
    return summaries.recent_route_delays(_read(spark, root, "flights"), days)


RECENT_ROUTE_DELAYS_SQL = (
    f"WITH t AS (SELECT *, {flight_date_sql()} AS day FROM flights), d AS (SELECT Origin, Dest, day, count(*) AS n, sum(ArrDelay) AS total FROM t "
    "WHERE day IS NOT NULL AND ArrDelay IS NOT NULL AND NOT isnan(ArrDelay) GROUP BY Origin, Dest, day), "
    "r AS (SELECT k.Origin, k.Dest, k.day, sum(d.n) AS n, sum(d.total) AS total FROM (SELECT DISTINCT Origin, Dest, day FROM t) k JOIN d "
    "ON d.Origin = k.Origin AND d.Dest = k.Dest AND d.day >= k.day - 28 AND d.day < k.day GROUP BY k.Origin, k.Dest, k.day) "
    "SELECT t.FlightDate, t.Carrier, t.FlightNum, t.Origin, t.Dest, CAST(coalesce(r.n, 0) AS BIGINT) AS recent_flights, r.total / r.n AS recent_delay "
    "FROM t LEFT JOIN r ON r.Origin = t.Origin AND r.Dest = t.Dest AND r.day = t.day")
