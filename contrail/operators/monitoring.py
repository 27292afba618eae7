"""How the deployed classifier does: served predictions against flown delays, requests against training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.labels import delay_bucket
from contrail.functions.text import route_key
from contrail.operators.features import flight_date
from contrail.operators.joins import is_small
from contrail.operators.model import NUMERIC_INPUTS
from contrail.operators.summaries import CATEGORY_COLUMNS, category_frequencies, distinct_rows

_ROUTE_DAY = ("carrier", "origin", "dest", "flight_date")


def flown_classes(flights: DataFrame) -> DataFrame:
    """Per route, date and flight number, the flights with an arrival delay and their least and highest delay class.

    The empty flight number stands for all flights of the route and date. Repeated rows count once.
    """
    flown = flights.where(F.col("ArrDelay").isNotNull() & ~F.isnan("ArrDelay")).transform(distinct_rows)
    delay_class = delay_bucket(F.col("ArrDelay"))
    by_number = (flown.groupBy(F.col("Carrier").alias("carrier"), F.col("Origin").alias("origin"), F.col("Dest").alias("dest"),
                               flight_date(F.col("FlightDate")).alias("flight_date"), F.col("FlightNum").alias("flight_num"))
                 .agg(F.count(F.lit(1)).alias("flights"), F.min(delay_class).alias("least"), F.max(delay_class).alias("highest")))
    by_day = (by_number.groupBy(*_ROUTE_DAY)
              .agg(F.sum("flights").alias("flights"), F.min("least").alias("least"), F.max("highest").alias("highest"))
              .withColumn("flight_num", F.lit("")))
    return by_number.where("flight_num != ''").unionByName(by_day)


def asked_flights(results: DataFrame, flights: DataFrame) -> DataFrame:
    """The flights of the routes and days that results are about, with few others; all flights if there are too many such days."""
    asked = results.select(F.xxhash64(*_ROUTE_DAY).alias("asked")).distinct()
    if not is_small(asked):
        return flights
    flown = F.xxhash64("Carrier", "Origin", "Dest", flight_date(F.col("FlightDate")))
    return flights.join(F.broadcast(asked), flown == F.col("asked"), "left_semi")


def grade_predictions(results: DataFrame, flights: DataFrame) -> DataFrame:
    """Each row of the keyed result table with the delay class that its flight then had.

    The class is null if no flight matches, or if several do and differ.
    """
    served = results.select("uuid", "prediction", *_ROUTE_DAY, F.coalesce("flight_num", F.lit("")).alias("flight_num"))
    actual = F.when(F.col("least") == F.col("highest"), F.col("least"))
    return served.join(flown_classes(asked_flights(results, flights)), [*_ROUTE_DAY, "flight_num"], "left").select(
        F.col("uuid").alias("UUID"), F.col("prediction").alias("Prediction"), F.coalesce("flights", F.lit(0)).cast("long").alias("flights"),
        actual.alias("ActualClass"), (F.col("prediction") == actual).alias("correct"))


def input_profile(rows: DataFrame, side: str) -> DataFrame:
    """Per model input, the share of rows that lack it and the mean of the others (null for texts), in one pass."""
    def summary(name: str) -> Column:
        value, numeric = F.col(name), name in NUMERIC_INPUTS
        present = value.isNotNull() & ~F.isnan(value.cast("double")) if numeric else value.isNotNull()
        mean = F.avg(F.when(present, value.cast("double"))) if numeric else F.lit(None).cast("double")
        return F.struct(F.lit(name).alias("input"), F.avg((~present).cast("double")).alias(f"{side}_missing"), mean.alias(f"{side}_mean"))

    routed = rows.withColumn("Route", route_key(F.col("Origin"), F.col("Dest")))
    return routed.agg(F.array(*map(summary, (*NUMERIC_INPUTS, *CATEGORY_COLUMNS))).alias("inputs")).select(F.inline("inputs"))


def input_skew(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare every model input between training rows and requests that count weekdays alike."""
    known = category_frequencies(training).select("column_name", "value", F.lit(True).alias("known"))
    unseen = F.sum(F.when(F.col("known").isNull(), F.col("frequency")).otherwise(0)) / F.sum("frequency")
    shares = (category_frequencies(requests).join(known, ["column_name", "value"], "left")
              .groupBy(F.col("column_name").alias("input")).agg(unseen.alias("unseen_share")))
    return (input_profile(training, "training").join(input_profile(requests, "request"), "input").join(shares, "input", "left")
            .select("input", "training_missing", "request_missing", "training_mean", "request_mean", "unseen_share"))
