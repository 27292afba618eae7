"""Typed flight features, timestamps, delay labels and repeatable sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.dates import exact_iso_date
from contrail.functions.clocks import clock_minutes, clock_timestamp, roll_overnight, stamp
from contrail.functions.labels import delay_bucket

#: Columns of the training-feature table, in stored order.
FEATURE_COLUMNS = (
    "ArrDelay", "CRSArrTime", "CRSDepTime", "Carrier", "DayOfMonth", "DayOfWeek", "DayOfYear",
    "DepDelay", "Dest", "Distance", "FlightDate", "FlightNum", "Origin",
)

#: Sort order of the training-feature export.
EXPORT_ORDER = ("DayOfYear", "Carrier", "Origin", "Dest", "FlightNum", "CRSDepTime", "CRSArrTime")


def flight_date(text: Column) -> Column:
    """A raw ``FlightDate`` (ISO ``YYYY-MM-DD``) as a date; null if invalid."""
    return exact_iso_date(text)


def has_both_delays(flights: DataFrame) -> DataFrame:
    return flights.where(F.col("DepDelay").isNotNull() & F.col("ArrDelay").isNotNull())


def typed_features(flights: DataFrame) -> DataFrame:
    """Type raw flight rows as training features (no filtering).

    Scheduled clocks become UTC timestamps on the flight date, an arrival clock earlier
    than the departure clock moves to the next day, and the calendar fields come from
    the parsed date (day of year) or the record (day of month, weekday with Monday = 1).
    """
    dated = flights.withColumn("_date", flight_date(F.col("FlightDate")))
    dep = clock_timestamp(F.col("_date"), F.col("CRSDepTime"))
    arr = clock_timestamp(F.col("_date"), F.col("CRSArrTime"))
    return dated.select(
        F.col("ArrDelay").cast("double").alias("ArrDelay"),
        roll_overnight(dep, arr).alias("CRSArrTime"),
        dep.alias("CRSDepTime"),
        F.col("Carrier"),
        F.col("DayofMonth").cast("int").alias("DayOfMonth"),
        F.col("DayOfWeek").cast("int").alias("DayOfWeek"),
        F.dayofyear("_date").alias("DayOfYear"),
        F.col("DepDelay").cast("double").alias("DepDelay"),
        F.col("Dest"),
        F.col("Distance").cast("double").alias("Distance"),
        F.col("_date").alias("FlightDate"),
        F.col("FlightNum"),
        F.col("Origin"),
    )


def flight_features(flights: DataFrame) -> DataFrame:
    """Training features of every flight with both delays set, repeats included."""
    return typed_features(has_both_delays(flights))


def flight_timestamps(flights: DataFrame) -> DataFrame:
    """Scheduled and actual departure/arrival instants of every flight.

    Arrivals earlier than their departure move one day later; departures never move.
    """
    dated = flights.withColumn("_date", flight_date(F.col("FlightDate")))
    sched_dep = stamp(F.col("_date"), clock_minutes(F.col("CRSDepTime")))
    sched_arr = clock_timestamp(F.col("_date"), F.col("CRSArrTime"))
    actual_dep = clock_timestamp(F.col("_date"), F.col("DepTime"))
    actual_arr = clock_timestamp(F.col("_date"), F.col("ArrTime"))
    return dated.select(
        "FlightDate", "Carrier", "FlightNum", "Origin", "Dest",
        sched_dep.alias("sched_dep"),
        roll_overnight(sched_dep, sched_arr).alias("sched_arr"),
        actual_dep.alias("actual_dep"),
        roll_overnight(actual_dep, actual_arr).alias("actual_arr"),
    )


def delay_labels(flights: DataFrame) -> DataFrame:
    """The four-class arrival-delay label of every flight row."""
    return flights.select(
        "FlightDate", "Carrier", "FlightNum", "Origin", "Dest", "ArrDelay",
        delay_bucket(F.col("ArrDelay")).alias("ArrDelayBucket"),
    )


def uniform_draw(seed: int, *identity: Column) -> Column:
    """A pseudo-random number in [0, 1) determined by the seed and a row identity.

    The top 53 bits of a 64-bit hash give an exactly representable double, so the
    draw is never 1.0: a fraction of 1 keeps every row and 0 keeps none.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11)
    return bits.cast("double") / F.lit(float(2 ** 53))


def bernoulli_sample(df: DataFrame, identity: list[Column], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision hashes the seed with a stable per-row identity (for a file scan, the
    file name and row index), so a rerun keeps the same rows however the input is
    split into partitions, and copies of a row are decided independently. It is a
    filter inside the scan's stage: no shuffle and no driver work.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(uniform_draw(seed, *identity) < F.lit(fraction))
