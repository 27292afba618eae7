"""Airplane rotations, graded predictions and input comparisons, with expected rows written by hand.

All flights and requests here are made up for the tests.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from contrail.operators.monitoring import asked_flights, grade_predictions, input_skew
from contrail.operators.rotations import inbound_delays
from contrail.operators.summaries import carrier_on_time, distinct_rows, flights_by_month, route_distances
from contrail.queries import models

_FLIGHTS = ("FlightDate string, Carrier string, FlightNum string, TailNum string, Origin string, Dest string, "
            "CRSDepTime string, CRSArrTime string, DepDelay double, ArrDelay double")


def test_inbound_leg_is_the_latest_arrival_before_departure(spark):
    flights = spark.createDataFrame([
        ("2016-01-01", "AA", "1", "N1", "ATL", "BOS", "0800", "1000", 0.0, 12.5),
        ("2016-01-01", "AA", "2", "N1", "BOS", "ATL", "1100", "1300", 5.0, 3.0),
        ("2016-01-01", "AA", "3", "N1", "BOS", "ATL", "1012", "1200", 0.0, 0.0),  # leaves in the minute of the arrival
        ("2016-01-01", "AA", "4", None, "BOS", "ATL", "1100", "1300", 5.0, 3.0),
        ("2016-01-01", "AA", "5", "N1", "BOS", "ATL", "2300", "0100", None, None),
    ], _FLIGHTS)
    found = {r["FlightNum"]: (r["inbound_delay"], r["turnaround_minutes"]) for r in inbound_delays(flights).collect()}
    assert found == {"1": (None, None), "2": (12.5, 53), "3": (None, None), "4": (None, None), "5": (None, None)}
    assert inbound_delays(flights.union(flights)).count() == 10


def test_clocks_are_repeated_less_in_the_plan(spark, tiny):
    plan = inbound_delays(spark.read.parquet(f"{tiny}/flights.parquet"))._jdf.queryExecution().optimizedPlan().toString()
    assert max(plan.count("translate(CRSArrTime"), plan.count("translate(CRSDepTime")) <= 16


def test_prediction_is_graded_by_the_flights_it_names(spark):
    flights = spark.createDataFrame([
        ("2016-01-01", "AA", "1", "N1", "ATL", "BOS", "0800", "1000", 0.0, -20.0),
        ("2016-01-01", "AA", "1", "N1", "ATL", "BOS", "0800", "1000", 0.0, -20.0),
        ("2016-01-01", "AA", "2", "N2", "ATL", "BOS", "0900", "1100", 0.0, 45.0),
    ], _FLIGHTS)
    day = date(2016, 1, 1)
    results = spark.createDataFrame([
        ("one", 0.0, "AA", "ATL", "BOS", day, "1"), ("wrong", 1.0, "AA", "ATL", "BOS", day, "2"), ("both", 0.0, "AA", "ATL", "BOS", day, None),
        ("none", 0.0, "AA", "BOS", "ATL", day, ""),
    ], "uuid string, prediction double, carrier string, origin string, dest string, flight_date date, flight_num string")
    found = {r["UUID"]: (r["flights"], r["ActualClass"], r["correct"]) for r in grade_predictions(results, flights).collect()}
    assert found == {"one": (1, 0.0, True), "wrong": (1, 3.0, False), "both": (2, None, None), "none": (0, None, None)}


def test_skew_counts_missing_and_unseen_inputs(spark):
    schema = "DepDelay double, Distance double, DayOfMonth int, DayOfWeek int, DayOfYear int, Carrier string, Origin string, Dest string"
    training = spark.createDataFrame([(1.0, 100.0, 1, 1, 1, "AA", "ATL", "BOS"), (3.0, float("nan"), 2, 2, 2, "AA", "BOS", "ATL")], schema)
    requests = spark.createDataFrame([(4.0, 100.0, 1, 1, 1, "AA", "ATL", "BOS"), (None, 50.0, 1, 1, 1, "ZZ", "ATL", "ATL")], schema)
    found = {r["input"]: tuple(r)[1:] for r in input_skew(training, requests).collect()}
    assert len(found) == 9
    assert found["DepDelay"] == (0.0, 0.5, 2.0, 4.0, None)
    assert found["Distance"] == (0.5, 0.0, 100.0, 75.0, None)
    assert found["Carrier"] == (0.0, 0.0, None, None, 0.5) == found["Route"]
    empty = {r["input"]: tuple(r)[1:] for r in input_skew(training, requests.limit(0)).collect()}
    assert empty["Carrier"] == (0.0, None, None, None, None)


def test_summaries_of_a_few_flights(spark):
    flights = spark.createDataFrame([
        ("AA", 2016, 1, "ATL", "BOS", 900.0, 0.0, 0.0, 5.0, 14.0), ("AA", 2016, 1, "ATL", "BOS", 902.0, 0.0, 0.0, 15.0, 15.0),
        ("AA", 2016, 1, "BOS", "ATL", 901.0, 1.0, 0.0, None, None), ("BB", 2016, 2, "BOS", "ATL", 901.0, 0.0, 1.0, 1.0, None),
    ], "Carrier string, Year int, Month int, Origin string, Dest string, Distance double, Cancelled double, Diverted double, DepDelay double, ArrDelay double")
    assert sorted(map(tuple, route_distances(flights).collect())) == [("ATL", "BOS", 901.0), ("BOS", "ATL", 901.0)]
    assert sorted(map(tuple, flights_by_month(flights).collect())) == [(2016, 1, 3), (2016, 2, 1)]
    assert sorted(map(tuple, carrier_on_time(flights).collect())) == [
        ("AA", 2016, 1, 3, 1, 0, 2, 0.5, 10.0, 14.5), ("BB", 2016, 2, 1, 0, 1, 0, None, 1.0, None)]


def test_realtime_loop_answers_each_accepted_post_once(spark, tiny):
    first = models.serve_realtime_predictions(spark, tiny).orderBy("UUID").collect()
    assert first and all(r["status"] == "OK" and r["Prediction"] in (0.0, 1.0, 2.0, 3.0) for r in first)
    assert len({r["UUID"] for r in first}) == len(first)
    assert models.serve_realtime_predictions(spark, tiny).orderBy("UUID").collect() == first


def test_retraining_replaces_the_model_and_adds_a_record(spark, tiny):
    runs = models.runs_path(spark, tiny)
    record = models.retrain_delay_model(spark, tiny).first()
    trained = spark.read.option("mergeSchema", True).parquet(runs).where(F.col("run_kind") == "train")
    before = trained.count()
    assert record["training_rows"] == spark.table(record["training_source"]).count()
    assert record["models_output_path"] == models.classifier_path(spark, tiny)
    models.retrain_delay_model(spark, tiny)
    assert spark.read.option("mergeSchema", True).parquet(runs).where(F.col("run_kind") == "train").count() == before + 1


def test_reloaded_model_predicts_as_the_one_in_memory(spark, tiny):
    rows = models.model_round_trip(spark, tiny).collect()
    assert rows and all(r["rows"] == r["same_as_in_memory"] for r in rows)


def test_each_regression_post_gets_one_delay(spark, tiny):
    rows = models.predict_delay_regression(spark, tiny).collect()
    assert rows and all(r["Delay"] is not None for r in rows)
    assert len({r["request_id"] for r in rows}) == len(rows)


def test_only_flights_of_asked_routes_and_days_are_compared(spark):
    """Made-up flights: most are of days that no result is about."""
    flights = spark.createDataFrame([("AA", "ATL", "BOS", f"2016-01-{d:02}") for d in range(1, 31)], "Carrier string, Origin string, Dest string, FlightDate string")
    results = spark.sql("select 'AA' carrier, 'ATL' origin, 'BOS' dest, date'2016-01-07' flight_date")
    assert [r["FlightDate"] for r in asked_flights(results, flights).collect()] == ["2016-01-07"]


def test_distinct_rows_shuffle_only_what_occurs_again(spark):
    """Made-up rows: nulls, signs of zero and NaN count as equal, and rows of their own aren't exchanged."""
    nan = float("nan")
    rows = [("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), ("b", "b", nan), ("b", "b", nan), ("c", "c", 1.0), ("d", "c", None)]
    found = distinct_rows(spark.createDataFrame(rows, "x string, y string, z double"))
    assert sorted(map(str, (tuple(r[:2]) for r in found.collect()))) == sorted(map(str, [("a", None), (None, "a"), ("b", "b"), ("c", "c"), ("d", "c")]))
    assert "LeftAnti" in found._jdf.queryExecution().toString()
