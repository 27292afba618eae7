"""Summary tables over flights and the registry: routes, months, fleets, profiles.

All grouped summaries aggregate partially on the map side before their shuffle, so a
heavy key (a hub airport, a large carrier) is combined inside each task first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.dates import exact_iso_date
from contrail.functions.labels import delay_bucket
from contrail.functions.text import route_key
from contrail.operators.joins import BROADCAST_ROW_LIMIT
from contrail.session import checkpoint_root

#: Default edges, in minutes, of the weather-delay chart.
WEATHER_DELAY_EDGES = (0, 15, 30, 60, 120, 240)

#: The classifier's categorical inputs.
CATEGORY_COLUMNS = ("Carrier", "Origin", "Dest", "Route")


def route_distances(flights: DataFrame) -> DataFrame:
    """Mean flown distance of every directed (Origin, Dest) pair."""
    return flights.groupBy("Origin", "Dest").agg(F.avg("Distance").alias("Distance"))


def flights_by_month(flights: DataFrame) -> DataFrame:
    return flights.groupBy("Year", "Month").agg(F.count(F.lit(1)).alias("total_flights"))


def manufacturer_totals(airplanes: DataFrame) -> DataFrame:
    """Distinct registered tail numbers per manufacturer text as stored (null is a group)."""
    return airplanes.groupBy("Manufacturer").agg(F.count_distinct("TailNum").alias("Total"))


def carrier_fleets(flights: DataFrame) -> DataFrame:
    """Per carrier, the sorted distinct tail numbers it flew and their count.

    Distinct (carrier, tail) pairs are formed first, so the per-carrier list is bounded
    by its fleet, never by its number of flights.
    """
    pairs = flights.select("Carrier", "TailNum").distinct()
    return (pairs.groupBy("Carrier")
            .agg(F.sort_array(F.collect_list("TailNum")).alias("TailNumbers"))
            .select("Carrier", F.size("TailNumbers").cast("long").alias("FleetCount"), "TailNumbers"))


def airplane_flights(flights: DataFrame) -> DataFrame:
    """Per tail number, its flights (carrier, date, number, origin, dest) in date order."""
    legs = F.struct("FlightDate", "Carrier", "FlightNum", "Origin", "Dest")
    grouped = (flights.where(F.col("TailNum").isNotNull())
               .groupBy("TailNum").agg(F.sort_array(F.collect_list(legs)).alias("_legs")))
    reorder = F.transform("_legs", lambda s: F.struct(
        s["Carrier"].alias("Carrier"), s["FlightDate"].alias("FlightDate"),
        s["FlightNum"].alias("FlightNum"), s["Origin"].alias("Origin"), s["Dest"].alias("Dest")))
    return grouped.select("TailNum", reorder.alias("Flights"))


def airline_profiles(airlines: DataFrame, flights: DataFrame) -> DataFrame:
    """Each airline page beside its flown fleet; either side may be missing."""
    pages = airlines.select("CarrierCode", "Name", "url", "domain", "logo_url", "summary").distinct()
    fleets = carrier_fleets(flights)
    joined = pages.join(fleets, pages["CarrierCode"] == fleets["Carrier"], "full")
    return joined.select(
        F.coalesce(pages["CarrierCode"], fleets["Carrier"]).alias("CarrierCode"),
        "Name", "url", "domain", "logo_url", "summary", "FleetCount", "TailNumbers")


def list_carriers(flights: DataFrame) -> DataFrame:
    return flights.select("Carrier").where(F.col("Carrier").isNotNull()).distinct()


def _edge_text(edge: float) -> str:
    return str(int(edge)) if float(edge).is_integer() else str(edge)


def weather_delay_histogram(flights: DataFrame, edges: tuple[float, ...] = WEATHER_DELAY_EDGES) -> DataFrame:
    """Counts of weather delay per bucket ``[edge_i, edge_i+1)``; the last is open-ended.

    Every bucket appears, empty ones with 0; values below the first edge are not counted.
    """
    if len(edges) < 1 or list(edges) != sorted(edges):
        raise ValueError("edges must be ascending")
    v = F.col("WeatherDelay")
    bucket = None
    for i in range(len(edges) - 1, -1, -1):
        cond = v >= F.lit(float(edges[i]))
        bucket = F.when(cond, F.lit(i)) if bucket is None else bucket.when(cond, F.lit(i))
    counts = (flights.where(v.isNotNull()).select(bucket.alias("bucket"))
              .where(F.col("bucket").isNotNull())
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("value")))
    labels = [
        (i, f"{_edge_text(edges[i])}-{_edge_text(edges[i + 1])}" if i + 1 < len(edges) else f"{_edge_text(edges[i])}+")
        for i in range(len(edges))
    ]
    spark = flights.sparkSession
    buckets = spark.createDataFrame(labels, "bucket int, label string")
    # The bucket table has one row per edge, a size fixed by the parameter.
    return (counts.join(F.broadcast(buckets), "bucket", "right")
            .select("label", F.coalesce("value", F.lit(0)).cast("long").alias("value")))


def null_profile(df: DataFrame) -> DataFrame:
    """Null count of every column that has nulls, in one scan (NaN is not null)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns])
    long_form = counts.unpivot([], list(df.columns), "column_name", "null_count")
    return long_form.where(F.col("null_count") > 0)


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication (nulls equal nulls).

    Only a hash of each row is shuffled, to find hashes that occur again. Rows of other hashes are distinct where they lie, and the
    rest are compared in full. If so many hashes occur again that they can't be broadcast, all rows are.
    """
    key = F.xxhash64(*df.columns)
    again = df.groupBy(key.alias("_hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash")
    checkpoint_root(df.sparkSession)
    again = again.limit(BROADCAST_ROW_LIMIT + 1).checkpoint()  # used three times
    if again.count() > BROADCAST_ROW_LIMIT:
        return df.distinct()
    hashed, again = df.withColumn("_hash", key), F.broadcast(again)
    repeated = hashed.join(again, "_hash", "left_semi").drop("_hash").distinct()
    return hashed.join(again, "_hash", "left_anti").drop("_hash").union(repeated)


def label_distribution(features: DataFrame) -> DataFrame:
    """Rows and share per arrival-delay class."""
    per_class = (features.select(delay_bucket(F.col("ArrDelay")).alias("ArrDelayBucket"))
                 .groupBy("ArrDelayBucket").agg(F.count(F.lit(1)).alias("rows")))
    # At most five classes remain, so the total is taken over a tiny table.
    total = F.sum("rows").over(Window.partitionBy())
    return per_class.select("ArrDelayBucket", "rows", (F.col("rows") / total).alias("share"))


def category_values(features: DataFrame) -> DataFrame:
    """(column_name, value) pairs of the categorical inputs, one per row and column."""
    with_route = features.select("Carrier", "Origin", "Dest", route_key(F.col("Origin"), F.col("Dest")).alias("Route"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS])
    return with_route.select(F.inline(pairs)).where(F.col("value").isNotNull())


def category_frequencies(features: DataFrame) -> DataFrame:
    return category_values(features).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))


def category_indexes(features: DataFrame) -> DataFrame:
    """Frequency rank (0-based, ties by value) of every categorical value.

    The ranking window holds one column's distinct values, which is the label list a
    fitted indexer keeps anyway; it never holds rows.
    """
    freq = category_frequencies(features)
    order = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("value"))
    return freq.select("column_name", "value", "frequency",
                       (F.row_number().over(order) - 1).cast("double").alias("index"))


def category_cardinality(features: DataFrame) -> DataFrame:
    """Distinct non-null values per categorical input and the tree bins they need."""
    freq = category_frequencies(features)
    counts = freq.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = features.sparkSession.createDataFrame([(c,) for c in CATEGORY_COLUMNS], "column_name string")
    return (names.join(counts, "column_name", "left")
            .select("column_name", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))
            .withColumn("bins_needed", F.col("distinct_values") + 1))


def route_distance_drift(flights: DataFrame, store: DataFrame) -> DataFrame:
    """Flown mean distance of each route beside the stored one, with a status."""
    flown = route_distances(flights)
    kept = store.select("origin", "dest", "distance").dropDuplicates(["origin", "dest"])
    joined = flown.join(kept, (flown["Origin"] == kept["origin"]) & (flown["Dest"] == kept["dest"]), "full")
    joined = joined.select(
        F.coalesce(flown["Origin"], kept["origin"]).alias("Origin"),
        F.coalesce(flown["Dest"], kept["dest"]).alias("Dest"),
        flown["Distance"].alias("flown_distance"),
        kept["distance"].alias("store_distance"),
        flown["Origin"].isNotNull().alias("_flown"),
        kept["origin"].isNotNull().alias("_stored"),
    )
    fd, sd = F.col("flown_distance"), F.col("store_distance")
    status = (F.when(F.col("_flown") & F.col("_stored") & fd.isNotNull() & sd.isNotNull() & (fd == sd), "match")
              .when(F.col("_flown") & F.col("_stored"), "differs")
              .when(F.col("_flown"), "missing_in_store")
              .otherwise("not_flown"))
    return joined.select("Origin", "Dest", "flown_distance", "store_distance",
                         (fd - sd).alias("difference"), status.alias("status"))


def earliest_departures(features: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` training rows with the earliest scheduled departures, ranked 1..k."""
    keys = [F.col(c).asc_nulls_last() for c in
            ("CRSDepTime", "CRSArrTime", "Carrier", "FlightNum", "Origin", "Dest", "DepDelay", "ArrDelay",
             "Distance", "FlightDate")]
    top = features.where(F.col("CRSDepTime").isNotNull()).orderBy(*keys).limit(k)
    # Only the k selected rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*keys)).cast("long"))
    return ranked.select("rank", "CRSDepTime", "CRSArrTime", "Carrier", "FlightNum", "Origin", "Dest",
                         "DepDelay", "ArrDelay", "Distance", "FlightDate")



#: Arrival delay, in minutes, under which a flight counts as on time.
ON_TIME_MINUTES = 15.0


def carrier_on_time(flights: DataFrame) -> DataFrame:
    """On-time performance per carrier and month.

    Flights, cancelled and diverted legs, arrivals with a delay, the share of those
    arriving less than 15 minutes late, and mean departure and arrival delays; one
    partial-then-final aggregation.
    """
    arr = F.col("ArrDelay")
    return (flights.groupBy("Carrier", "Year", "Month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(F.when(F.col("Cancelled") == 1.0, 1).otherwise(0)).cast("long").alias("cancelled"),
        F.sum(F.when(F.col("Diverted") == 1.0, 1).otherwise(0)).cast("long").alias("diverted"),
        F.count(arr).alias("arrivals"),
        F.avg(F.when(arr.isNotNull(), (arr < F.lit(ON_TIME_MINUTES)).cast("double"))).alias("on_time_share"),
        F.avg("DepDelay").alias("mean_dep_delay"),
        F.avg("ArrDelay").alias("mean_arr_delay")))


def route_delay_profile(flights: DataFrame) -> DataFrame:
    """Per directed route, the flights with an arrival delay and the share in each delay class."""
    bucket = delay_bucket(F.col("ArrDelay"))
    labelled = flights.select("Origin", "Dest", bucket.alias("_class")).where(F.col("_class").isNotNull())
    shares = [F.avg((F.col("_class") == F.lit(float(k))).cast("double")).alias(f"share_class_{k}") for k in range(4)]
    return labelled.groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("flights"), *shares)


#: Percentiles of arrival delay reported per route, and the sketch accuracy used for them.
DELAY_PERCENTILES = (0.5, 0.9, 0.99)
PERCENTILE_ACCURACY = 10_000


def route_delay_percentiles(flights: DataFrame, percentiles: tuple[float, ...] = DELAY_PERCENTILES,
                            accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate percentiles of arrival delay per directed route.

    ``percentile_approx`` keeps a bounded-size sketch per group, merged map-side, so a
    hub route with a large share of all flights never gathers its values in one task.
    Each reported value has a rank within ``1 / accuracy`` of the rows of its route of
    the exact percentile's rank.
    """
    arr = F.col("ArrDelay")
    values = F.percentile_approx(arr, list(percentiles), accuracy)
    grouped = (flights.where(arr.isNotNull() & ~F.isnan(arr)).groupBy("Origin", "Dest")
               .agg(F.count(F.lit(1)).alias("flights"), values.alias("_p")))
    named = [F.col("_p")[i].alias(f"p{int(round(q * 100))}_arr_delay") for i, q in enumerate(percentiles)]
    return grouped.select("Origin", "Dest", "flights", *named)


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Departures, arrivals, cancelled departures and mean departure delay per airport and month.

    Each flight becomes two rows (its origin as a departure, its destination as an
    arrival) and one aggregation combines them map-side, so a hub that appears on a
    large share of all flights is summed inside each task before the shuffle.
    """
    roles = F.array(
        F.struct(F.col("Origin").alias("Airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr"),
                 F.when(F.col("Cancelled") == 1.0, 1).otherwise(0).alias("cancelled"),
                 F.col("DepDelay").alias("dep_delay")),
        F.struct(F.col("Dest").alias("Airport"), F.lit(0).alias("dep"), F.lit(1).alias("arr"),
                 F.lit(0).alias("cancelled"), F.lit(None).cast("double").alias("dep_delay")))
    legs = flights.select("Year", "Month", F.inline(roles))
    return (legs.groupBy("Airport", "Year", "Month").agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"),
        F.sum("cancelled").cast("long").alias("cancelled_departures"),
        F.avg("dep_delay").alias("mean_dep_delay")))


def recent_route_delays(flights: DataFrame, days: int = 28) -> DataFrame:
    """For each flight, how many flights of its route arrived in the ``days`` before its date, and how late on average.

    The route's flights are first totalled by day, so a window holds one row for each day of a route. Flights of the same day or later
    never count, nor do those without an arrival delay or a real date; a flight without a real date has none before it.
    """
    dated = flights.withColumn("_date", exact_iso_date(F.col("FlightDate")))
    known = F.when(~F.isnan("ArrDelay"), F.col("ArrDelay"))
    daily = (dated.where("_date is not null").groupBy("Origin", "Dest", "_date")
             .agg(F.count(known).alias("_flights"), F.sum(known).alias("_delay")))
    before = Window.partitionBy("Origin", "Dest").orderBy(F.unix_date("_date")).rangeBetween(-days, -1)
    recent = daily.select("Origin", "Dest", "_date", F.sum("_flights").over(before).alias("_n"), F.sum("_delay").over(before).alias("_sum"))
    return dated.join(recent, ["Origin", "Dest", "_date"], "left").select(
        "FlightDate", "Carrier", "FlightNum", "Origin", "Dest", F.coalesce("_n", F.lit(0)).cast("long").alias("recent_flights"),
        F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("recent_delay"))
