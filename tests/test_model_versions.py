"""Scoring goes on while models are retrained."""

from __future__ import annotations

import threading
import time

from pyspark.sql import functions as F

from contrail.operators import features as feat
from contrail.operators import messages as msg
from contrail.operators import model as m
from contrail.plans import models as plans
from contrail.queries import models as queries
from contrail.sources.tables import read_table
from contrail.streaming import jobs
from tests.oracle import spark_rows

SWITCH = "2017-01-01"


def expected(topic, models):
    """What each request gets when scored in one batch; retries have the bytes of an earlier message."""
    decoded = msg.decode_requests(topic, keep=("value",)).where("reject_reason is null")
    first = decoded.groupBy("UUID", "value").agg(F.min(F.struct("offset", "message_time")).alias("f"))
    sent = first.groupBy("UUID").agg(F.max("f").alias("f")).select("UUID", F.col("f.offset").alias("offset"), F.col("f.message_time").alias("sent"))
    rows = decoded.join(sent, ["UUID", "offset"])
    old, new = (m.score(model, rows.where(f"sent {sign} timestamp'{SWITCH}'"), 1) for model, sign in zip(models, ("<", ">=")))
    return spark_rows(old.select("UUID", F.lit(1), "Prediction").union(new.select("UUID", F.lit(2), "Prediction")))


def test_a_running_stream_takes_up_the_new_model(spark, odd, scratch):
    topic = read_table(spark, odd, "request_topic")
    features = feat.flight_features(read_table(spark, odd, "flights"))
    models = [m.fit_classifier(features.where(f"DayOfWeek {sign} 4"), m.ForestParams(num_trees=3, max_depth=3))[0] for sign in ("<", ">=")]
    plans.save_model(models[0], f"{scratch}/models")
    before = F.col("timestamp") < F.lit(SWITCH).cast("timestamp")
    send = lambda rows: rows.coalesce(1).orderBy("offset").write.mode("append").parquet(f"{scratch}/topic")
    send(topic.where(before))
    args = spark, f"{scratch}/topic", plans.SavedModels(spark, f"{scratch}/models"), f"{scratch}/out"
    jobs.score_with_model_versions(*args)
    runner = threading.Thread(target=jobs.score_with_model_versions, args=args, kwargs={"keep_running": True}, daemon=True)
    runner.start()
    plans.save_model(models[1], f"{scratch}/models", since=SWITCH)
    send(topic.where(~before))
    wanted = expected(topic, models)
    for _ in range(120):
        if (found := spark_rows(jobs.scored_by_version(spark, f"{scratch}/out"))) == wanted:
            break
        time.sleep(0.5)
    assert runner.is_alive() and found == wanted and {row[1] for row in found} == {1, 2}
    rejected = spark.read.parquet(f"{scratch}/out/rejects")
    assert rejected.count() == msg.decode_requests(topic).where("reject_reason is not null").count() > 0


def test_versions_of_the_shared_schedule(spark, tiny):
    rows = queries.score_through_retraining(spark, tiny)
    assert spark_rows(rows) == spark_rows(queries.score_through_retraining(spark, tiny))
    asked = msg.decode_requests(read_table(spark, tiny, "request_topic")).where("reject_reason is null")
    assert rows.count() == asked.select("UUID").distinct().count()
    assert {tuple(r) for r in rows.select("model_version").distinct().collect()} == {(1,), (2,)}
