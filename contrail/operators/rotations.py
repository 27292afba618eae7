"""Follows each airplane from one flight to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from contrail.functions.clocks import clock_minutes
from contrail.operators.features import flight_date


def _minute(scheduled: Column, delay: Column) -> Column:
    """A scheduled minute since 1970 plus a delay, rounded down; null unless both are there and finite."""
    finite = delay.isNotNull() & ~F.isnan(delay) & (F.abs(delay) != F.lit(float("inf")))
    return F.when(finite, scheduled + F.floor(delay))


def inbound_delays(flights: DataFrame) -> DataFrame:
    """Each flight with the latest arrival of its airplane at the departure airport before it left.

    Arrivals and departures of an airplane at an airport are first reduced to one row a minute, so what
    the window sorts is bounded by the minutes of the period, even for a tail number that stands for
    many airplanes. Dates and clocks are read into columns of their own first: within one expression they would be
    repeated so often that the generated code is too long to be compiled.
    """
    read = flights.select("FlightDate", "Carrier", "FlightNum", "TailNum", "Origin", "Dest", "DepDelay", "ArrDelay",
                          (F.unix_date(flight_date(F.col("FlightDate"))).cast("long") * 1440).alias("midnight"),
                          clock_minutes(F.col("CRSDepTime")).alias("leaves"), clock_minutes(F.col("CRSArrTime")).alias("lands"))
    overnight = F.when(F.col("lands") < F.col("leaves"), F.lit(1440)).otherwise(F.lit(0))
    timed = read.select("FlightDate", "Carrier", "FlightNum", "TailNum", "Origin", "Dest", "DepDelay", "ArrDelay",
                        _minute(F.col("midnight") + F.col("leaves"), F.col("DepDelay")).alias("departed"),
                        _minute(F.col("midnight") + F.col("lands") + overnight, F.col("ArrDelay")).alias("arrived"))
    events = F.array(
        F.struct(F.col("Origin").alias("airport"), F.col("departed").alias("minute"), F.lit(None).cast("double").alias("delay")),
        F.struct(F.col("Dest").alias("airport"), F.col("arrived").alias("minute"), F.col("ArrDelay").alias("delay")))
    minutes = (timed.select("TailNum", F.inline(events)).where("TailNum is not null and airport is not null and minute is not null")
               .groupBy("TailNum", "airport", "minute").agg(F.max("delay").alias("delay")))
    before = W.partitionBy("TailNum", "airport").orderBy("minute").rowsBetween(W.unboundedPreceding, -1)
    landed = F.when(F.col("delay").isNotNull(), F.struct("minute", "delay"))
    inbound = minutes.select("TailNum", F.col("airport").alias("Origin"), F.col("minute").alias("departed"),
                             F.last(landed, ignorenulls=True).over(before).alias("inbound"))
    return timed.join(inbound, ["TailNum", "Origin", "departed"], "left").select(
        "FlightDate", "Carrier", "FlightNum", "TailNum", "Origin", "Dest", "DepDelay",
        F.timestamp_seconds(F.col("inbound.minute") * 60).alias("inbound_arrival"),
        F.col("inbound.delay").alias("inbound_delay"), (F.col("departed") - F.col("inbound.minute")).alias("turnaround_minutes"))
