"""Fragments shared by the DuckDB statements of the queries."""

from __future__ import annotations


def day_minutes_sql(col: str) -> str:
    """DuckDB form of the ``hhmm`` clock rule: hours times 60 plus minutes, or NULL."""
    p = f"lpad({col}, 4, '0')"
    h = f"TRY_CAST(substr({p}, 1, 2) AS INTEGER)"
    m = f"TRY_CAST(substr({p}, 3, 2) AS INTEGER)"
    return (f"(CASE WHEN NOT regexp_full_match(coalesce({col}, ''), '[0-9]{{1,4}}') THEN NULL "
            f"WHEN {m} > 59 OR {h} > 24 THEN NULL ELSE {h} * 60 + {m} END)")


def clock_minutes_sql(col: str) -> str:
    """The same with the last minute of the day for hour 24."""
    return f"(CASE WHEN {day_minutes_sql(col)} > 1439 THEN 1439 ELSE {day_minutes_sql(col)} END)"


def flight_date_sql(col: str = "FlightDate") -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({col} AS DATE) END)"


def stamp_sql(date: str, minutes: str) -> str:
    return f"(CAST({date} AS TIMESTAMP) + to_minutes(CAST({minutes} AS BIGINT)))"


def roll_sql(dep: str, arr: str) -> str:
    return f"(CASE WHEN {arr} < {dep} THEN {arr} + INTERVAL 1 DAY ELSE {arr} END)"


def delay_bucket_sql(col: str) -> str:
    v = f"({col} + 0.0)"
    return (f"(CASE WHEN {col} IS NULL OR isnan({col}) THEN NULL WHEN {v} < -15 THEN 0.0 "
            f"WHEN {v} < 0 THEN 1.0 WHEN {v} < 30 THEN 2.0 ELSE 3.0 END)")


def iso_date_prefix_sql(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?)?') "
            f"THEN TRY_CAST(substr({col}, 1, 10) AS DATE) END)")


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def decimal_sql(col: str) -> str:
    s = strip_sql(col)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({s} AS DOUBLE) END)"


def integer_sql(col: str) -> str:
    s = strip_sql(col)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS DOUBLE) END)"


def flight_features_sql() -> str:
    """The training-feature rows of every flight with both delays, as a SELECT."""
    d = flight_date_sql()
    dep = stamp_sql(d, clock_minutes_sql("CRSDepTime"))
    arr = stamp_sql(d, clock_minutes_sql("CRSArrTime"))
    return (f"SELECT ArrDelay, {roll_sql(dep, arr)} AS CRSArrTime, {dep} AS CRSDepTime, Carrier, "
            f"CAST(DayofMonth AS INTEGER) AS DayOfMonth, CAST(DayOfWeek AS INTEGER) AS DayOfWeek, "
            f"CAST(dayofyear({d}) AS INTEGER) AS DayOfYear, DepDelay, Dest, Distance, {d} AS FlightDate, "
            f"FlightNum, Origin FROM flights WHERE DepDelay IS NOT NULL AND ArrDelay IS NOT NULL")
