"""Streams that keep their memory in Spark's own state: split, repeated, late and restarted input, and a job that goes on."""

from __future__ import annotations

import threading
import time

import pytest
from pyspark.sql import functions as F

from contrail.operators import messages as msg
from contrail.queries import messages as queries
from contrail.sources.tables import read_table, table_path
from contrail.streaming import jobs, state
from tests.oracle import duck, duck_rows, spark_rows


def deal(topic, folder, parts, chosen):
    """Add some of the topic's messages, cut into parts by offset, to a folder as one file each."""
    first, last = topic.agg(F.min("offset"), F.max("offset")).first()
    for part in chosen:
        inside = topic.where(F.floor((F.col("offset") - first) * parts / (last + 1 - first)) == part)
        inside.coalesce(1).orderBy("offset").write.mode("append").parquet(folder)


@pytest.mark.parametrize("response_first", [False, True])
def test_answers_do_not_depend_on_batches_or_restarts(spark, odd, scratch, response_first):
    requests, responses = (read_table(spark, odd, t) for t in ("request_topic", "response_topic"))
    run = lambda: state.answer_requests(spark, f"{scratch}/requests", f"{scratch}/responses", f"{scratch}/out", max_files_per_trigger=1)
    ahead, behind = ((responses, "responses"), (requests, "requests")) if response_first else ((requests, "requests"), (responses, "responses"))
    deal(ahead[0], f"{scratch}/{ahead[1]}", 4, [0, 1])
    deal(behind[0], f"{scratch}/{behind[1]}", 4, [0])
    run()
    delivered = spark.read.parquet(f"{scratch}/out/events").where("status = 'OK'").count()
    deal(behind[0], f"{scratch}/{behind[1]}", 4, [1, 2, 3])
    deal(ahead[0], f"{scratch}/{ahead[1]}", 4, [2, 3])
    assert delivered > 0 and spark_rows(run()) == duck_rows(duck(odd), queries.ANSWER_REQUESTS_IN_TIME_SQL)
    assert spark_rows(run()) == duck_rows(duck(odd), queries.ANSWER_REQUESTS_IN_TIME_SQL)


def test_requests_time_out_while_the_stream_runs(spark, small, scratch):
    state.answer_requests(spark, table_path(small, "request_topic"), table_path(small, "response_topic"), scratch)
    found = {ended: state.answered_requests(spark, scratch, ended=ended).groupBy("status").count().rdd.collectAsMap() for ended in (False, True)}
    assert found[False]["TIMEOUT"] > found[False]["OPEN"] > 0  # only the last day's requests may still be answered
    assert found[True] == {"OK": found[False]["OK"], "TIMEOUT": found[False]["TIMEOUT"] + found[False]["OPEN"]}


def test_latest_responses_can_be_looked_up_while_the_job_runs(spark, tiny, scratch):
    topic = read_table(spark, tiny, "response_topic")
    expected = spark_rows(msg.latest_responses(topic).select(*jobs.LATEST_SCHEMA.fieldNames()))
    deal(topic, f"{scratch}/topic", 2, [0])
    jobs.track_latest_responses(spark, f"{scratch}/topic", f"{scratch}/out")
    runner = threading.Thread(target=jobs.track_latest_responses, args=(spark, f"{scratch}/topic", f"{scratch}/out"), kwargs={"keep_running": True}, daemon=True)
    runner.start()
    deal(topic, f"{scratch}/topic", 2, [1])
    look_up = lambda: spark_rows(state.latest_rows(spark, f"{scratch}/out", jobs.LATEST_SCHEMA))
    for _ in range(60):
        if look_up() == expected:
            break
        time.sleep(0.5)
    assert runner.is_alive() and look_up() == expected
