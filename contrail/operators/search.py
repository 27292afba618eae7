"""Field-criteria search, paging and lookups over flights and the airplane registry.

A page is planned as one top-k (``orderBy`` + ``offset`` + ``limit``), so its cost grows
with ``start + size``, not with the table. Ranks are computed on the page rows only.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.clocks import day_minutes
from contrail.functions.text import tokens
from contrail.operators.ranking import rank_rows

FLIGHT_SEARCH_FIELDS = ("Carrier", "FlightDate", "Origin", "Dest", "TailNum", "FlightNum")
FLIGHT_PAGE_SIZE = 15
FLIGHT_PAGE_COLUMNS = ("FlightDate", "Carrier", "FlightNum", "Origin", "Dest", "TailNum", "CRSDepTime",
                       "DepTime", "CRSArrTime", "ArrTime", "DepDelay", "ArrDelay")

AIRPLANE_TEXT_FIELDS = ("Owner", "Manufacturer", "Model", "EngineManufacturer", "EngineModel")
AIRPLANE_EXACT_FIELDS = ("TailNum", "OwnerState", "ManufacturerYear", "SerialNumber")
AIRPLANE_PAGE_SIZE = 5
AIRPLANE_COLUMNS = ("TailNum", "Owner", "OwnerState", "Manufacturer", "Model", "ManufacturerYear",
                    "SerialNumber", "EngineManufacturer", "EngineModel")

_MAX_CASE_VARIANTS = 64


def _given(criteria: dict[str, str | None] | None, fields: tuple[str, ...]) -> dict[str, str]:
    criteria = criteria or {}
    unknown = set(criteria) - set(fields)
    if unknown:
        raise ValueError(f"unknown search fields: {sorted(unknown)}")
    return {k: v.strip() for k, v in criteria.items() if v is not None and v.strip() != ""}


def _case_variants(value: str) -> list[str] | None:
    """All spellings of a short ASCII value that are equal in lower case, so the scan can prune by ``IN``.

    Besides the two cases, the Kelvin sign is a spelling of k.
    """
    if not value.isascii():
        return None
    choices = [(ch.lower(), ch.upper(), *("\u212a" if ch in "kK" else "")) if ch.isalpha() else (ch,) for ch in value]
    count = 1
    for c in choices:
        count *= len(c)
    if count > _MAX_CASE_VARIANTS:
        return None
    return sorted({"".join(p) for p in product(*choices)})


def equals_ignoring_case(col: Column, value: str) -> Column:
    """``lower(col) == lower(value)``, plus an equivalent ``IN`` list the scan can push down."""
    cond = F.lower(col) == F.lower(F.lit(value))
    variants = _case_variants(value)
    if variants is not None:
        cond = col.isin(variants) & cond
    return cond


def flight_match(criteria: dict[str, str | None] | None) -> Column:
    """Every given criterion equals its field, ignoring case; no criteria match all rows."""
    cond = F.lit(True)
    for field, value in _given(criteria, FLIGHT_SEARCH_FIELDS).items():
        cond = cond & equals_ignoring_case(F.col(field), value)
    return cond


#: What flights are ordered by: date, departure clock, then codes and every remaining column.
FLIGHT_ORDER = ("FlightDate", "departure", "Carrier", "FlightNum", "Origin", "Dest", "CRSDepTime", "TailNum", "DepTime", "CRSArrTime", "ArrTime",
                "DepDelay", "ArrDelay", "AirTime", "Distance", "WeatherDelay", "Cancelled", "Diverted", "Year", "Month", "DayofMonth", "DayOfWeek")


def flight_order(departure: str | None = None) -> list[Column]:
    """The order of :data:`FLIGHT_ORDER` over flights, nulls last.

    A sort of many rows should name a column that holds the minutes of ``departure``, as a sort reads an expression's
    inputs anew each time it compares two rows.
    """
    minutes = F.col(departure) if departure else day_minutes(F.col("DepTime"))
    return [(minutes if c == "departure" else F.col(c)).asc_nulls_last() for c in FLIGHT_ORDER]


def page(df: DataFrame, order: list[Column], start: int, size: int) -> DataFrame:
    """Rows ``start+1 .. start+size`` of ``df`` in ``order``, with their 1-based rank."""
    if start < 0 or size < 0:
        raise ValueError("start and size must be non-negative")
    top = df.orderBy(*order).offset(start).limit(size)
    return top.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + F.lit(start)).cast("long"))


def _from(order: dict[str, bool], last: dict[str, object]) -> Column:
    """Whether a row comes after ``last`` in the order, or is equal to it in all of its columns."""
    condition = F.lit(True)
    for column, descending in reversed(order.items()):
        value, own = last[column], F.col(column)
        further = F.lit(False) if value is None else (own < F.lit(value) if descending else own > F.lit(value)) | own.isNull()
        condition = further | (own.eqNullSafe(F.lit(value)) & condition)
    first, descending = next(iter(order.items()))
    if last[first] is None:
        return condition & F.col(first).isNull()
    return condition & ((F.col(first) <= last[first] if descending else F.col(first) >= last[first]) | F.col(first).isNull())  # the scan can use this part


def page_after(df: DataFrame, order: dict[str, bool], last: dict[str, object] | None, size: int) -> DataFrame:
    """The ``size`` rows that follow the row ``last`` of the page before, or the first rows.

    ``order`` names all columns that tell rows apart and whether each descends; nulls come last. ``copy`` in the result counts
    equal rows, so that a page can end between them. Unlike :func:`page`, the cost doesn't grow with the pages before.
    """
    columns = [(F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last()) for c, descending in order.items()]
    rest = df if last is None else df.where(_from(order, last))
    shown = 0 if last is None else last["copy"]
    top = rest.orderBy(*columns).offset(shown).limit(size)
    copy = F.row_number().over(Window.partitionBy(*order).orderBy(F.lit(1)))
    same = F.lit(False) if last is None else F.forall(F.array(*(F.col(c).eqNullSafe(F.lit(last[c])) for c in order)), lambda x: x)
    return top.withColumn("copy", F.when(same, copy + shown).otherwise(copy)).orderBy(*columns, "copy")


def flights_after(flights: DataFrame, criteria: dict[str, str | None] | None = None, last: dict[str, object] | None = None,
                  size: int = FLIGHT_PAGE_SIZE) -> DataFrame:
    """The page of :func:`search_flights` after the row ``last`` (``row.asDict()`` of the page before), with all columns of the order."""
    matched = flights.where(flight_match(criteria)).withColumn("departure", day_minutes(F.col("DepTime")))
    return page_after(matched.select(*FLIGHT_ORDER), dict.fromkeys(FLIGHT_ORDER, False), last, size)


def search_flights(flights: DataFrame, criteria: dict[str, str | None] | None = None,
                   start: int = 0, size: int = FLIGHT_PAGE_SIZE) -> DataFrame:
    matched = flights.where(flight_match(criteria))
    return page(matched, flight_order(), start, size).select("rank", *FLIGHT_PAGE_COLUMNS)


def count_matches(df: DataFrame, cond: Column) -> DataFrame:
    """Total matching rows (repeats counted), independent of paging."""
    return df.where(cond).agg(F.count(F.lit(1)).alias("total"))


def count_flight_matches(flights: DataFrame, criteria: dict[str, str | None] | None = None) -> DataFrame:
    return count_matches(flights, flight_match(criteria))


def _airplane_terms(criteria: dict[str, str | None] | None) -> tuple[Column, Column]:
    given = _given(criteria, AIRPLANE_COLUMNS)
    cond = F.lit(True)
    strength = F.lit(0)
    for field, value in given.items():
        if field in AIRPLANE_TEXT_FIELDS:
            wanted = tokens(F.lit(value))
            have = tokens(F.col(field))
            cond = cond & F.coalesce(F.arrays_overlap(have, wanted), F.lit(False))
            strength = strength + F.coalesce(F.size(F.array_intersect(have, wanted)), F.lit(0))
        else:
            cond = cond & (F.lower(F.trim(F.col(field))) == F.lower(F.lit(value)))
    return cond, strength


def airplane_match(criteria: dict[str, str | None] | None) -> Column:
    """Text fields share a token with their criterion; codes equal it after trimming, any case."""
    return _airplane_terms(criteria)[0]


def search_airplanes(airplanes: DataFrame, criteria: dict[str, str | None] | None = None,
                     start: int = 0, size: int = AIRPLANE_PAGE_SIZE) -> DataFrame:
    """A page of registry rows by owner, then match strength, then tail number."""
    cond, strength = _airplane_terms(criteria)
    scored = airplanes.where(cond).withColumn("_strength", strength)
    order = ([F.col("Owner").asc_nulls_last(), F.col("_strength").desc(), F.col("TailNum").asc_nulls_last()]
             + [F.col(c).asc_nulls_last() for c in AIRPLANE_COLUMNS if c not in ("Owner", "TailNum")])
    return page(scored, order, start, size).select("rank", *AIRPLANE_COLUMNS)


def airplanes_after(airplanes: DataFrame, criteria: dict[str, str | None] | None = None, last: dict[str, object] | None = None,
                    size: int = AIRPLANE_PAGE_SIZE) -> DataFrame:
    """The page of :func:`search_airplanes` after the row ``last`` of the page before, with its match ``strength``."""
    cond, strength = _airplane_terms(criteria)
    order = {"Owner": False, "strength": True} | {c: False for c in AIRPLANE_COLUMNS if c != "Owner"}
    return page_after(airplanes.where(cond).withColumn("strength", strength).select(*order), order, last, size)


def count_airplane_matches(airplanes: DataFrame, criteria: dict[str, str | None] | None = None) -> DataFrame:
    return count_matches(airplanes, airplane_match(criteria))


ROUTE_DAY_COLUMNS = ("Carrier", "FlightNum", "TailNum", "CRSDepTime", "DepTime", "CRSArrTime", "ArrTime",
                     "DepDelay", "ArrDelay", "AirTime", "Distance")


def route_day_flights(flights: DataFrame, origin: str, dest: str, date: str) -> DataFrame:
    """Every flight of one route on one day, ranked by departure then arrival clock."""
    rows = flights.where((F.col("Origin") == origin) & (F.col("Dest") == dest) & (F.col("FlightDate") == date))
    order = ([day_minutes(F.col("DepTime")).asc_nulls_first(), day_minutes(F.col("ArrTime")).asc_nulls_first()]
             + [F.col(c).asc_nulls_first() for c in ("Carrier", "FlightNum", "CRSDepTime", "TailNum", "DepTime",
                                                       "CRSArrTime", "ArrTime", "DepDelay", "ArrDelay", "AirTime",
                                                       "Distance", "WeatherDelay", "Cancelled", "Diverted")])
    return rank_rows(rows, order).select("rank", *ROUTE_DAY_COLUMNS)


LOOKUP_COLUMNS = ("FlightDate", "Carrier", "FlightNum", "TailNum", "Origin", "Dest", "CRSDepTime", "DepTime",
                  "CRSArrTime", "ArrTime", "DepDelay", "ArrDelay", "AirTime", "Distance")


def lookup_flight(flights: DataFrame, carrier: str, date: str, flight_num: str) -> DataFrame:
    """The one flight for (carrier, date, number), or no row; ties go to the earliest."""
    rows = flights.where((F.col("Carrier") == carrier) & (F.col("FlightDate") == date)
                         & (F.col("FlightNum") == flight_num))
    order = ([day_minutes(F.col("CRSDepTime")).asc_nulls_last()]
             + [F.col(c).asc_nulls_last() for c in ("Origin", "Dest", "TailNum", "CRSDepTime", "DepTime",
                                                      "CRSArrTime", "ArrTime", "DepDelay", "ArrDelay", "AirTime",
                                                      "Distance", "WeatherDelay", "Cancelled", "Diverted")])
    return rows.orderBy(*order).limit(1).select(*LOOKUP_COLUMNS)


def lookup_flights(flights: DataFrame, keys: DataFrame) -> DataFrame:
    """The one flight for each (Carrier, FlightDate, FlightNum) row of ``keys``.

    The batch form of ``lookup_flight``: a semi-join keeps the candidates of the asked
    keys, and ``min_by`` over the same total order picks one per key. The aggregate
    combines map-side, so a key with very many candidates never gathers them in one task.
    """
    key_cols = ["Carrier", "FlightDate", "FlightNum"]
    asked = keys.select(*key_cols).distinct()
    candidates = flights.join(asked, key_cols, "left_semi")
    order = F.struct(
        F.coalesce(day_minutes(F.col("CRSDepTime")), F.lit(1 << 30)).alias("_dep"),
        *[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(f"_{c}")
          for c in ("Origin", "Dest", "TailNum", "CRSDepTime", "DepTime", "CRSArrTime", "ArrTime", "DepDelay",
                    "ArrDelay", "AirTime", "Distance", "WeatherDelay", "Cancelled", "Diverted")])
    best = candidates.groupBy(*key_cols).agg(
        F.min_by(F.struct(*[F.col(c) for c in LOOKUP_COLUMNS if c not in key_cols]), order).alias("_best"))
    return best.select(*[F.col(c) if c in key_cols else F.col(f"_best.{c}").alias(c) for c in LOOKUP_COLUMNS])


def airplane_profile(airplanes: DataFrame, flights: DataFrame, tail: str) -> DataFrame:
    """Distinct registry rows of one tail number with how many flights it flew."""
    entries = airplanes.where(F.col("TailNum") == tail).select(*AIRPLANE_COLUMNS).distinct()
    flown = (flights.where(F.col("TailNum") == tail).groupBy("TailNum")
             .agg(F.count(F.lit(1)).alias("flight_count")))
    return (entries.join(flown, "TailNum", "left")
            .select(*AIRPLANE_COLUMNS, F.coalesce("flight_count", F.lit(0)).cast("long").alias("flight_count")))
