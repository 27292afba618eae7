"""Reruns, replays and restarts of the writing jobs leave results unchanged."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from contrail.operators.features import FEATURE_COLUMNS, flight_features
from contrail.plans import distances, features, models, requests
from contrail.queries import messages as message_queries
from contrail.sources.files import read_day, read_json_typed
from contrail.sources.tables import read_table
from contrail.streaming import jobs
from contrail.streaming.topics import append_batch, read_log


def test_task_store_adds_each_request_once(spark, tiny, scratch):
    posts, store = read_table(spark, tiny, "form_posts"), read_table(spark, tiny, "route_distances")
    out = requests.prepare_batch_requests(posts, store, f"{scratch}/tasks", f"{scratch}/rejects")
    first = spark.read.parquet(f"{scratch}/tasks").count()
    requests.prepare_batch_requests(posts, store, f"{scratch}/tasks", f"{scratch}/rejects")
    assert spark.read.parquet(f"{scratch}/tasks").count() == first == out.where("reject_reason IS NULL").count()
    distinct_posts = posts.where(F.col("mode") == "batch").select("post_id").distinct().count()
    assert out.count() == distinct_posts


def test_publish_never_repeats_a_request(spark, tiny, scratch):
    posts, store = read_table(spark, tiny, "form_posts"), read_table(spark, tiny, "route_distances")
    accepted = requests.publish_realtime_requests(posts, store, f"{scratch}/topic", f"{scratch}/rejects")
    requests.publish_realtime_requests(posts, store, f"{scratch}/topic", f"{scratch}/rejects")
    topic = spark.read.parquet(f"{scratch}/topic")
    assert topic.count() == topic.select("UUID").distinct().count() == accepted.count()
    assert topic.where(F.col("key").isNotNull()).count() == 0


def test_day_folders_are_replaced_and_others_kept(spark, small, scratch):
    tasks = read_table(spark, small, "prediction_tasks")
    a = models.fetch_day_requests(tasks, scratch, "2016-12-24").collect()
    b = models.fetch_day_requests(tasks, scratch, "2016-12-24").collect()
    models.fetch_day_requests(tasks, scratch, "2016-12-25")
    assert sorted(a) == sorted(b) and len(a) > 0
    models.fetch_day_requests(tasks.where(F.lit(False)), scratch, "2016-12-25")
    assert read_day(spark, scratch, "2016-12-25", models.REQUEST_SCHEMA).count() == 0
    assert read_day(spark, scratch, "2016-12-24", models.REQUEST_SCHEMA).count() == len(a)


def test_route_distance_upsert(spark, small, scratch):
    store, lines = read_table(spark, small, "route_distances"), read_table(spark, small, "distance_lines")
    loaded, counts = distances.load_route_distances(store, lines, f"{scratch}/store", f"{scratch}/rejects")
    assert counts["rows_after"] >= store.select("origin", "dest").distinct().count()
    assert loaded.count() == loaded.select("origin", "dest").distinct().count()
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert rejects.count() > 0 and rejects.where("trim(line) = ''").count() == 0


def test_upsert_rules_on_made_up_lines(spark):
    # Made-up store rows and export lines for the test, including blank and broken lines.
    store = spark.createDataFrame([("A", "B", 1.0), ("B", "A", 2.0), ("C", "D", 3.0)], "origin string, dest string, distance double")
    lines = spark.createDataFrame([
        (1, '{"Origin": "A", "Dest": "B", "Distance": 10}'), (2, "   "), (3, '{"Origin": "A", "Dest": "B", "Distance": 11.5}'),
        (4, '{"Origin": "E", "Dest": "F", "Distance": 7}'), (5, '{"Origin": "C", "Dest": "D", "Distance": "x"}'),
        (6, '{"Origin": "C", "Dest"'), (7, '[1]'), (8, '{"Origin": 5, "Dest": "D", "Distance": 1}')],
        "line_no bigint, line string")
    parsed = distances.parse_distance_lines(lines)
    reasons = {r["line_no"]: r["reject_reason"] for r in parsed.collect()}
    assert 2 not in reasons and reasons[1] is None and reasons[5] == "bad_fields" and reasons[6] == "malformed_json"
    assert reasons[7] == "not_an_object" and reasons[8] == "bad_fields"
    after = {(r[0], r[1]): r[2] for r in distances.upsert_distances(store, parsed).collect()}
    assert after == {("A", "B"): 11.5, ("B", "A"): 2.0, ("C", "D"): 3.0, ("E", "F"): 7.0}


def test_batch_log_ignores_replayed_attempts(spark, scratch):
    df = spark.range(5).withColumnRenamed("id", "offset")
    append_batch(df, f"{scratch}/log", 0, attempt=1)
    append_batch(df, f"{scratch}/log", 0, attempt=2)
    append_batch(df.limit(2), f"{scratch}/log", 1, attempt=3)
    assert read_log(spark, f"{scratch}/log", df.schema).count() == 7


def test_stream_restart_resumes_without_loss(spark, small, scratch):
    topic_dir = f"{scratch}/topic"
    source = read_table(spark, small, "request_topic")
    source.where("offset % 2 = 0").write.parquet(topic_dir)
    first = jobs.validate_request_stream(spark, topic_dir, f"{scratch}/out").count()
    source.where("offset % 2 = 1").write.mode("append").parquet(topic_dir)
    again = jobs.validate_request_stream(spark, topic_dir, f"{scratch}/out")
    assert first < again.count() == source.count()
    assert again.select("offset").distinct().count() == source.count()


def test_stream_equals_batch_for_validation(spark, tiny):
    streamed = message_queries.validate_request_stream(spark, tiny)
    from contrail.operators.messages import decode_requests
    batch = decode_requests(read_table(spark, tiny, "request_topic")).select(*streamed.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0



def test_state_folder_is_stable_across_applications(spark, tiny):
    from contrail.session import work_dir
    first = work_dir(spark, tiny, "some_job")
    assert work_dir(spark, tiny, "some_job") == first
    assert spark.conf.get("spark.checkpoint.dir") in first
    assert spark.sparkContext.getCheckpointDir() not in first


def test_task_store_is_partitioned_by_request_day(spark, tiny, scratch):
    posts, store = read_table(spark, tiny, "form_posts"), read_table(spark, tiny, "route_distances")
    requests.prepare_batch_requests(posts, store, f"{scratch}/tasks", f"{scratch}/rejects")
    stored = spark.read.parquet(f"{scratch}/tasks")
    assert "day" in stored.columns
    assert stored.where(F.to_date("Timestamp") != F.col("day")).count() == 0
    plan = stored.where(F.col("day") == "2016-12-24")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_compaction_never_changes_the_keyed_view(spark, scratch):
    from pyspark.sql import types as T

    from contrail.streaming.topics import compact_keyed, keyed_log, read_keyed
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType()),
                           T.StructField("seq", T.LongType())])
    path = f"{scratch}/view"
    everything = []

    def write(batch_id, rows, attempt=None):
        append_batch(spark.createDataFrame(rows, schema), keyed_log(path), batch_id, attempt)

    def brute():
        best = {}
        for k, v, seq in everything:
            if k not in best or seq > best[k][1]:
                best[k] = (v, seq)
        return sorted((k, v, seq) for k, (v, seq) in best.items())

    def view():
        return sorted(tuple(r) for r in read_keyed(spark, path, schema, "k", "seq").collect())

    seq = 0
    for b in range(5):
        rows = []
        for k in ("a", "b", f"only{b}"):
            seq += 1
            rows.append((k, seq * 10, seq))
        everything.extend(rows)
        write(b, rows)
    write(4, everything[-3:], attempt=1 << 62)
    assert view() == brute()
    assert compact_keyed(spark, path, schema, "k", "seq", every=10) is None
    assert compact_keyed(spark, path, schema, "k", "seq", every=3) == 4
    assert view() == brute()
    write(5, [("a", 999, 100)])
    everything.append(("a", 999, 100))
    assert view() == brute()
    assert compact_keyed(spark, path, schema, "k", "seq", every=1) == 5
    assert view() == brute()


def test_strict_intake_fails_before_writing(spark, tiny, scratch):
    import pytest
    posts, store = read_table(spark, tiny, "form_posts"), read_table(spark, tiny, "route_distances")
    with pytest.raises(ValueError, match="unknown_route|bad_delay|bad_date|missing_field"):
        requests.prepare_batch_requests(posts, store, f"{scratch}/tasks", f"{scratch}/rejects", strict=True)
    assert not os.path.exists(f"{scratch}/tasks")


def test_day_fetch_boundaries(spark, scratch):
    # Made-up stored tasks around the edges of one day.
    cols = "_id string, Carrier string, DayOfMonth int, DayOfWeek int, DayOfYear int, DepDelay double, " \
           "Dest string, Distance double, FlightDate string, FlightNum string, Origin string, Timestamp string"
    stamps = {"a": "2016-12-24T00:00:00", "b": "2016-12-24T23:59:59.999999", "c": "2016-12-25T00:00:00",
              "d": "2016-12-23T23:59:59.5", "e": "2016-12-24Tnoon", "f": "2016-12-24T08:15:00.25"}
    rows = [(k, "AA", 26, 0, 361, 5.0, "SFO", 2139.0, "2016-12-26", None, "ATL", v) for k, v in stamps.items()]
    tasks = spark.createDataFrame(rows, cols)
    got = {r["request_id"]: r for r in models.fetch_day_requests(tasks, scratch, "2016-12-24").collect()}
    assert set(got) == {"a", "b", "f"}
    assert str(got["b"]["Timestamp"]) == "2016-12-24 23:59:59.999999"


def test_full_export_is_compressed_and_complete(spark, tiny, scratch):
    flights = read_table(spark, tiny, "flights")
    features.full_feature_export(spark, flights, f"{scratch}/export")
    files = [f for f in os.listdir(f"{scratch}/export") if f.startswith("part-")]
    assert files and all(f.endswith(".json.gz") for f in files)
    loaded = read_json_typed(spark, f"{scratch}/export", features.FEATURE_SCHEMA)
    expected = flight_features(flights).select(*FEATURE_COLUMNS)
    assert loaded.exceptAll(expected).count() == expected.exceptAll(loaded).count() == 0
