"""Late files, invalid JSON, impossible dates and reruns, with rows made up for the tests."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from contrail.functions.text import tokens
from contrail.operators import messages as msg
from contrail.operators import model as m
from contrail.operators.features import flight_features
from contrail.operators.search import equals_ignoring_case
from contrail.plans.distances import parse_distance_lines
from contrail.plans.models import regression_rows
from contrail.plans.requests import publish_realtime_requests
from contrail.sources.tables import read_table, row_identity
from contrail.streaming import jobs
from contrail.streaming.topics import TOPIC_SCHEMA


def test_old_message_files_are_read(spark, small, scratch):
    topic = read_table(spark, small, "request_topic").limit(40)
    topic.coalesce(1).write.parquet(f"{scratch}/topic")
    assert jobs.validate_request_stream(spark, f"{scratch}/topic", f"{scratch}/out").count() == 40
    topic.withColumn("offset", F.col("offset") + 1_000_000).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    newest = max((e.path for e in os.scandir(f"{scratch}/topic") if e.name.startswith("part-")), key=os.path.getmtime)
    old = time.time() - 30 * 86_400
    os.utime(newest, (old, old))
    assert jobs.validate_request_stream(spark, f"{scratch}/topic", f"{scratch}/out").count() == 80


def test_published_requests_are_scored_and_found_by_id(spark, small, scratch):
    flights = read_table(spark, small, "flights")
    model, _ = m.fit_classifier(flight_features(flights), m.ForestParams(num_trees=2, max_depth=2))
    for _ in range(2):  # a second run publishes nothing and rejects nothing again
        publish_realtime_requests(read_table(spark, small, "form_posts"), read_table(spark, small, "route_distances"), f"{scratch}/requests", f"{scratch}/rejects")
    published, rejects = spark.read.parquet(f"{scratch}/requests"), spark.read.parquet(f"{scratch}/rejects")
    assert published.where("offset is null or partition is null or timestamp is null").isEmpty()
    assert published.count() == published.select("offset").distinct().count() > 0
    assert rejects.count() == rejects.select("request_id").distinct().count() > 0
    jobs.score_request_stream(spark, f"{scratch}/requests", model, f"{scratch}/scored", max_files_per_trigger=2)
    latest = jobs.track_latest_responses(spark, f"{scratch}/scored/response_topic", f"{scratch}/latest")
    topic = spark.read.schema(TOPIC_SCHEMA).parquet(f"{scratch}/requests")
    status = msg.request_status(msg.decode_requests(topic), latest)
    assert status.count() == published.count()
    assert status.where("status != 'OK' or Prediction is null").isEmpty()
    assert jobs.stream_rejects(spark, f"{scratch}/scored").isEmpty()


def test_only_one_whole_json_object_is_an_object(spark):
    cases = {
        '{"a": 1}': True, ' {"a": [1, {"b": "]"}]} ': True, "{}": True, '{"a": [{}] }': True,
        '{"a": 1} x': False, '{"a": 1} {"b": 2}': False, "{'a': 1}": False, '{"a": "\t"}': False, '{"a": 1}]': False,
        '{"a": 1}, {"b": 2}': False, '{"a": 1}] {"b": 2}': False, '{"a": 1}}': False, "[1]": False, "1": False, "": False, '{"a": 1': False,
    }
    rows = spark.createDataFrame([(text, expected) for text, expected in cases.items()], "text string, expected boolean")
    found = {r["text"]: r["ok"] for r in rows.select("text", msg.json_object(F.col("text").cast("binary"))[1].alias("ok")).collect()}
    assert found == cases


def test_distance_line_with_text_after_its_object_is_rejected(spark):
    line = '{"Origin": "AAA", "Dest": "BBB", "Distance": 5}'
    rows = parse_distance_lines(spark.createDataFrame([(1, line), (2, line + " x")], "line_no long, line string")).orderBy("line_no").collect()
    assert [r["reject_reason"] for r in rows] == [None, "malformed_json"]


def test_impossible_date_does_not_stop_training(spark, small):
    flights = read_table(spark, small, "flights")
    bad = flights.where("ArrDelay is not null and DepDelay is not null").limit(1).withColumn("FlightDate", F.lit("2016-02-30"))
    features = flight_features(flights.unionByName(bad))
    assert features.where(~m.complete_inputs(features)).count() == 1
    m.fit_classifier(features, m.ForestParams(num_trees=2, max_depth=2))
    assert regression_rows(flights.unionByName(bad)).count() == regression_rows(flights).count()


def test_rows_of_partitioned_tables_have_their_own_identity(spark, small, scratch):
    read_table(spark, small, "flights").limit(3_000).repartition("Carrier").write.partitionBy("Carrier").parquet(f"{scratch}/flights.parquet")
    rows, identity = row_identity(spark, scratch, "flights")
    assert rows.select(*identity).distinct().count() == 3_000


def test_matching_does_not_depend_on_length(spark):
    rows = spark.createDataFrame([("Ka",), ("ka",), ("KA",), ("kb",)], "code string")
    assert rows.where(equals_ignoring_case(F.col("code"), "ka")).count() == 3
    long = spark.createDataFrame([("Kabcdefgh",)], "code string")
    assert long.where(equals_ignoring_case(F.col("code"), "kabcdefgh")).count() == 1
    assert spark.createDataFrame([("İstanbul x2",)], "t string").select(F.size(tokens(F.col("t")))).first()[0] == 2
