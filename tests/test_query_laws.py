"""Queries without a SQL statement, checked by round trips, brute force and rerun laws."""

from __future__ import annotations

import json
import math
import os

from pyspark.sql import functions as F

from contrail.operators import features as feat
from contrail.operators import model as m
from contrail.operators.features import EXPORT_ORDER
from contrail.operators.messages import decode_requests
from contrail.queries import features, models
from contrail.sources.tables import read_table
from contrail.streaming import jobs
from contrail.streaming.topics import read_log


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_extract_is_a_sorted_sample_of_the_features(spark, small):
    out = features.extract_training_features(spark, small)
    all_rows = feat.flight_features(read_table(spark, small, "flights"))
    n = all_rows.count()
    k = out.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    assert out.exceptAll(all_rows).count() == 0
    files = sorted(f for f in os.listdir(_export_dir(spark, small)) if f.startswith("part-"))
    stitched = [json.loads(line) for f in files for line in open(os.path.join(_export_dir(spark, small), f))]
    keys = [tuple(str(r.get(c)) if c == "FlightNum" else r.get(c) for c in EXPORT_ORDER) for r in stitched]
    assert keys == sorted(keys, key=lambda t: tuple((x is None, x) for x in t))


def _export_dir(spark, root):
    from contrail.session import work_dir
    return work_dir(spark, root, "training_features_export").removeprefix("file:")


def test_training_run_metrics(spark, tiny):
    row = models.train_delay_classifier(spark, tiny).first()
    n = feat.flight_features(read_table(spark, tiny, "flights")).count()
    assert row["training_rows"] == n and row["num_classes"] == 4 and row["num_trees"] == 20
    assert row["max_depth"] == 5 and row["max_bins"] >= 4657 and row["accuracy"] >= row["majority_share"]


def test_day_scoring_equals_direct_scoring_and_reruns(spark, tiny):
    first = models.score_day_requests(spark, tiny)
    first_rows = first.collect()
    model = models.shared_classifier(spark, tiny)
    direct = {r["request_id"]: r["Prediction"] for r in
              m.score(model, first.drop("Route", "Prediction"), weekday_shift=1).collect()}
    assert len(first_rows) > 0 and all(direct[r["request_id"]] == r["Prediction"] for r in first_rows)
    assert all(r["Route"] == f"{r['Origin']}-{r['Dest']}" for r in first_rows)
    again = models.score_day_requests(spark, tiny)
    assert sorted(repr(tuple(r)) for r in first_rows) == _rows(again)


def test_loading_a_day_twice_equals_once(spark, tiny):
    once = _rows(models.load_day_results(spark, tiny))
    twice = _rows(models.load_day_results(spark, tiny))
    assert once == twice and len(once) > 0


def test_micro_batches_equal_batch_scoring(spark, tiny):
    model = models.shared_classifier(spark, tiny)
    saved = models.score_micro_batches(spark, tiny)
    decoded = decode_requests(read_table(spark, tiny, "request_topic")).where("reject_reason IS NULL")
    direct = {r["offset"]: r["Prediction"] for r in
              m.score(model, decoded.drop("reject_reason"), weekday_shift=1).collect()}
    rows = saved.collect()
    assert len(rows) == len(direct) and all(direct[r["offset"]] == r["Prediction"] for r in rows)


def test_replayed_stream_batch_changes_nothing(spark, tiny, scratch):
    topic = os.path.join(tiny, "request_topic.parquet")
    out = f"{scratch}/validate"
    before = _rows(jobs.validate_request_stream(spark, topic, out))
    commits = f"{out}/_checkpoint/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    # Forget the commit of the last batch (written by this test), so the restart replays it.
    os.remove(os.path.join(commits, str(last)))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    after = _rows(jobs.validate_request_stream(spark, topic, out))
    assert before == after
    attempts = spark.read.parquet(f"{out}/decoded").where(F.col("batch_id") == last).select("attempt").distinct()
    assert attempts.count() == 2
    assert read_log(spark, f"{out}/decoded", jobs.DECODED_SCHEMA).count() == len(before)


def test_export_options_bzip2_and_single_file(spark, tiny, scratch):
    from contrail.plans.features import extract_training_features
    plain = extract_training_features(spark, tiny, f"{scratch}/plain", fraction=0.5, seed=3)
    packed = extract_training_features(spark, tiny, f"{scratch}/bz", fraction=0.5, seed=3,
                                       compression="bzip2", single_file=True)
    assert _rows(plain) == _rows(packed) and plain.count() > 0
    parts = [f for f in os.listdir(f"{scratch}/bz") if f.startswith("part-")]
    assert len(parts) == 1 and parts[0].endswith(".json.bz2")
    import bz2
    lines = [json.loads(x) for x in bz2.open(f"{scratch}/bz/{parts[0]}", "rt")]
    keys = [tuple(r.get(c) for c in EXPORT_ORDER) for r in lines]
    assert keys == sorted(keys, key=lambda t: tuple((x is None, x) for x in t))
