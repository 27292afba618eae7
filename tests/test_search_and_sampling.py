"""Laws of paging, matching and sampling."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from contrail.operators import search
from contrail.operators.features import bernoulli_sample
from contrail.queries import exploration, features
from contrail.sources.tables import read_table, row_identity


def test_flight_pages_cover_the_total_without_overlap(spark, tiny):
    crit = {"Carrier": read_table(spark, tiny, "flights").select("Carrier").first()[0].lower()}
    total = exploration.count_flight_matches(spark, tiny, crit).first()["total"]
    seen, start = [], 0
    while True:
        rows = exploration.search_flights(spark, tiny, crit, start=start).collect()
        if not rows:
            break
        assert [r["rank"] for r in rows] == list(range(start + 1, start + 1 + len(rows)))
        seen.extend(rows)
        start += 15
    assert len(seen) == total > 0
    assert exploration.search_flights(spark, tiny, crit, start=total + 30).count() == 0


def test_flight_criteria_ignore_case_and_blank(spark, tiny):
    flights = read_table(spark, tiny, "flights")
    origin = flights.select("Origin").first()[0]
    upper = search.count_flight_matches(flights, {"Origin": origin.upper(), "Dest": "  "}).first()[0]
    lower = search.count_flight_matches(flights, {"Origin": f" {origin.lower()} ", "TailNum": None}).first()[0]
    assert upper == lower == flights.where(F.lower("Origin") == origin.lower()).count()


def test_case_insensitive_match_reaches_the_scan(spark, tiny):
    plan = search.search_flights(read_table(spark, tiny, "flights"), {"Carrier": "tw"})._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters" in plan and "In(Carrier" in plan


def test_airplane_tokens_and_case(spark, odd):
    planes = read_table(spark, odd, "airplanes")
    owner = planes.where(F.col("Owner").isNotNull()).select("Owner").first()[0]
    word = owner.split()[0]
    a = search.count_airplane_matches(planes, {"Owner": word.upper()}).first()[0]
    b = search.count_airplane_matches(planes, {"Owner": word.lower()}).first()[0]
    assert a == b >= 1
    page = search.search_airplanes(planes, {"Owner": word}).collect()
    assert all(word.lower() in r["Owner"].lower() for r in page)
    assert search.count_airplane_matches(planes, {"Owner": "", "Model": None}).first()[0] == planes.count()


def test_airplane_pages_do_not_overlap(spark, odd):
    planes = read_table(spark, odd, "airplanes")
    total = planes.count()
    ranks = []
    for start in range(0, total + 5, 5):
        ranks += [r["rank"] for r in search.search_airplanes(planes, None, start=start).collect()]
    assert ranks == list(range(1, total + 1))


def test_lookup_returns_nothing_for_unknown_flight(spark, tiny):
    assert exploration.lookup_flight(spark, tiny, "??", "2016-01-01", "0").count() == 0


def test_sample_bounds_and_extremes(spark, small):
    n = read_table(spark, small, "flights").count()
    k = features.sample_flights(spark, small, 0.1, 7).count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    assert features.sample_flights(spark, small, 0.0, 7).count() == 0
    assert features.sample_flights(spark, small, 1.0, 7).count() == n


def test_sample_repeats_whatever_the_partitioning(spark, small):
    def rows():
        return sorted(repr(tuple(r)) for r in features.sample_flights(spark, small, 0.2, 11).collect())
    first = rows()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert read_table(spark, small, "flights").rdd.getNumPartitions() > 1
        second = rows()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert first == second


def test_copies_are_sampled_independently(spark, scratch):
    path = f"{scratch}/copies.parquet"
    spark.range(4000).select(F.lit("same row").alias("v")).write.parquet(path)
    df = spark.read.parquet(path)
    ident = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    kept = bernoulli_sample(df, ident, 0.5, 3).count()
    assert abs(kept - 2000) <= 4 * math.sqrt(4000 * 0.25)


def test_row_identity_is_per_row(spark, tiny):
    df, ident = row_identity(spark, tiny, "flights")
    assert df.select(*ident).distinct().count() == df.count()


def test_distributed_rank_equals_a_window_rank(spark):
    from pyspark.sql import Window

    from contrail.operators.ranking import rank_rows
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5003).alias("k"), (F.col("id") % 3).alias("g"))
    order = [F.col("g").asc(), F.col("k").desc()]
    got = {(r["g"], r["k"]): r["rank"] for r in rank_rows(df, order).collect()}
    want = {(r["g"], r["k"]): r["r"] for r in df.withColumn("r", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want and sorted(got.values()) == list(range(1, 5001))


def test_batch_lookup_equals_single_lookups(spark, tiny):
    flights = read_table(spark, tiny, "flights")
    keys = flights.select("Carrier", "FlightDate", "FlightNum").distinct().orderBy("FlightDate", "Carrier",
                                                                                   "FlightNum").limit(25)
    batch = {(r["Carrier"], r["FlightDate"], r["FlightNum"]): tuple(r) for r in
             search.lookup_flights(flights, keys).collect()}
    assert len(batch) == 25
    for k in list(batch)[:8]:
        assert tuple(search.lookup_flight(flights, *k).first()) == batch[k]


def test_views_are_registered(spark, tiny):
    from contrail.sources.tables import register_views
    register_views(spark, tiny)
    assert spark.sql("SELECT count(*) FROM flights").first()[0] == read_table(spark, tiny, "flights").count()


def test_route_percentiles_are_within_the_sketch_error(spark, small):
    from contrail.operators.summaries import PERCENTILE_ACCURACY, route_delay_percentiles
    flights = read_table(spark, small, "flights")
    got = {(r["Origin"], r["Dest"]): r for r in route_delay_percentiles(flights).collect()}
    values = {}
    for r in flights.where("ArrDelay IS NOT NULL").select("Origin", "Dest", "ArrDelay").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    assert got.keys() == values.keys()
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[key]["flights"] == n
        for q, col in ((0.5, "p50_arr_delay"), (0.9, "p90_arr_delay"), (0.99, "p99_arr_delay")):
            v = got[key][col]
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            target = q * n
            slack = n / PERCENTILE_ACCURACY + 1
            assert lo - slack <= target <= hi + slack, (key, q, v)


def test_store_reader_pushes_its_predicate(spark, tiny):
    from contrail.sources.tables import scan_store, table_path
    df = scan_store(spark, "parquet", {}, F.col("Carrier") == "AA", path=table_path(tiny, "prediction_tasks"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(Carrier,AA)" in plan
    assert df.count() == read_table(spark, tiny, "prediction_tasks").where("Carrier = 'AA'").count()
