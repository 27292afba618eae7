"""The daily batch: from form posts and new distances to the results of each day."""

from __future__ import annotations

from pyspark.sql import functions as F
from contrail.plans import distances, models
from contrail.plans.requests import prepare_batch_requests
from contrail.queries import models as queries


def test_newest_distances_are_those_of_the_last_load(spark, scratch):
    # Made-up distances and export lines for the test.
    store = spark.createDataFrame([("A", "B", 1.0)], "origin string, dest string, distance double")
    for miles in (10.0, 20.0):
        line = spark.createDataFrame([(1, f'{{"Origin": "A", "Dest": "C", "Distance": {miles}}}')], "line_no long, line string")
        distances.load_route_distances(store, line, f"{scratch}/store", f"{scratch}/rejects")
    newest = distances.newest_distances(spark, f"{scratch}/store")
    assert sorted(map(tuple, newest.select("origin", "dest", "distance").collect())) == [("A", "B", 1.0), ("A", "C", 20.0)]


def test_prepared_tasks_can_be_fetched_by_day(spark, scratch):
    # Made-up posts: two around midnight, one without a known route.
    posts = spark.createDataFrame(
        [(1, "2016-12-24 23:59:59", "batch", "AA", "2016-12-25", "A", "B", "12", "5"),
         (2, "2016-12-25 00:00:00", "batch", "AA", "2016-12-25", "A", "B", "12", "5.5"),
         (3, "2016-12-25 00:00:00", "batch", "AA", "2016-12-25", "A", "Z", "12", "5")],
        "post_id long, received_at string, mode string, Carrier string, FlightDate string, Origin string, Dest string, "
        "FlightNum string, DepDelay string").withColumn("received_at", F.to_timestamp("received_at"))
    store = spark.createDataFrame([("A", "B", 100.0)], "origin string, dest string, distance double")
    prepare_batch_requests(posts, store, f"{scratch}/tasks", f"{scratch}/rejects")
    tasks = spark.read.parquet(f"{scratch}/tasks")
    fetched = lambda day: [(r["request_id"], r["DepDelay"], r["Distance"], r["DayOfWeek"])
                           for r in models.fetch_day_requests(tasks, f"{scratch}/requests", day).orderBy("request_id").collect()]
    assert fetched("2016-12-24") == [("1", 5.0, 100.0, 6)]
    assert fetched("2016-12-25") == [("2", 5.5, 100.0, 6)]
    assert fetched(None) == [("1", 5.0, 100.0, 6), ("2", 5.5, 100.0, 6)]


def test_rejected_and_scored_requests_are_the_fetched_ones(spark, tiny):
    rejected = [r[0] for r in queries.day_request_rejects(spark, tiny).select("request_id").collect()]
    scored = [r[0] for r in queries.score_day_requests(spark, tiny, None).select("request_id").collect()]
    fetched = [r[0] for r in queries.fetch_day_requests(spark, tiny, None).select("request_id").collect()]
    assert rejected and sorted(rejected + scored) == sorted(fetched)


def test_no_request_stays_rejected_once_it_is_accepted(spark, scratch):
    # Made-up posts: the first gets its route later, the second never has a delay, the third loses its route after it was accepted.
    posts = spark.createDataFrame([(1, "A", "C", "5"), (2, "A", "B", ""), (3, "A", "B", "7")], "post_id long, Origin string, Dest string, DepDelay string").selectExpr(
        "*", "timestamp'2016-12-24 10:00:00' AS received_at", "'batch' AS mode", "'AA' AS Carrier", "'2016-12-25' AS FlightDate", "'1' AS FlightNum")
    routes = lambda *dests: spark.createDataFrame([("A", d, 100.0) for d in dests], "origin string, dest string, distance double")
    found = {}
    for dests in (("B",), ("B", "C"), ("C",)):
        prepare_batch_requests(posts, routes(*dests), f"{scratch}/tasks", f"{scratch}/rejects")
        ids = lambda part: sorted(r[0] for r in spark.read.parquet(f"{scratch}/{part}").select("request_id").collect())
        found[dests] = ids("tasks"), ids("rejects")
    assert found == {("B",): (["3"], ["1", "2"]), ("B", "C"): (["1", "3"], ["2"]), ("C",): (["1", "3"], ["2"])}


def test_reruns_of_all_days_follow_changed_tasks(spark, tiny, scratch):
    model = queries.shared_classifier(spark, tiny)
    task = lambda i, day, delay: (str(i), "AA", 25, 6, 360, delay, "B", 100.0, "2016-12-25", "1", "A", f"2016-12-{day}T10:00:00")
    schema = ("_id string, Carrier string, DayOfMonth int, DayOfWeek int, DayOfYear int, DepDelay double, Dest string, Distance double, "
              "FlightDate string, FlightNum string, Origin string, Timestamp string")
    roots = [f"{scratch}/{part}" for part in ("requests", "results", "rejects")]
    for tasks, expected in (([task(1, 24, None), task(2, 25, 1.0), task(3, 26, None)], (["2"], ["1", "3"])),
                            ([task(1, 24, 4.0), task(2, 25, None)], (["1"], ["2"]))):  # made-up tasks: delays change, and a day's tasks go
        models.fetch_day_requests(spark.createDataFrame(tasks, schema), roots[0], None)
        scored = models.score_day_requests(spark, *roots, None, model)
        rejected = models.day_rejects(spark, roots[2], None)
        assert tuple(sorted(r["request_id"] for r in df.collect()) for df in (scored, rejected)) == expected
