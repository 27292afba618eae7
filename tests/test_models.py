"""Model invariants: reload equals original, every path predicts alike, accuracy beats the baseline."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.operators import features as feat
from contrail.operators import model as m
from contrail.operators import summaries
from contrail.operators.messages import decode_requests
from contrail.plans import models as plans
from contrail.sources.tables import read_table, table_path
from contrail.streaming import jobs


@pytest.fixture(scope="module")
def trained(spark, tiny, tmp_path_factory):
    root = tmp_path_factory.mktemp("model")
    features = feat.flight_features(read_table(spark, tiny, "flights"))
    model, bins = m.fit_classifier(features, m.ForestParams(num_trees=5, max_depth=4))
    path = f"{root}/classifier"
    plans.save_model(model, path)
    return tiny, features, model, plans.load_model(path), bins, str(root)


def test_reload_predicts_the_same(trained):
    _, features, model, reloaded, _, _ = trained
    a = m.score(model, features).withColumnRenamed("Prediction", "a")
    both = m.score(reloaded, a)
    assert both.where(F.col("a") != F.col("Prediction")).count() == 0
    assert both.count() == features.count()


def test_rows_trained_on_are_judged_as_the_model_scores_them(trained):
    _, features, _, _, bins, _ = trained
    model, judged_bins, cells = m.fit_and_judge(features, m.ForestParams(num_trees=5, max_depth=4))
    rows = m.add_label(features).where(F.col("label").isNotNull() & m.complete_inputs(features))
    scored = model.transform(rows).groupBy("label", "Prediction").count().collect()
    assert judged_bins == bins and cells == {(r["label"], r["Prediction"]): r["count"] for r in scored}


def test_prepared_rows_leave_the_memory_to_the_forest(spark, trained):
    _, features, _, _, _, _ = trained
    kept = set(spark.sparkContext._jsc.getPersistentRDDs())
    with m._training_vectors(features, m.ForestParams()) as (_, _, vectors):
        assert vectors.count() == features.where(m.complete_inputs(features)).count()
        added = [rdd.getStorageLevel() for key, rdd in spark.sparkContext._jsc.getPersistentRDDs().items() if key not in kept]
        assert [(level.useDisk(), level.useMemory()) for level in added] == [(True, False)]


def test_bins_cover_the_categories(trained):
    _, features, _, _, bins, _ = trained
    largest = summaries.category_cardinality(features).agg(F.max("bins_needed")).first()[0]
    assert bins == max(m.MIN_MAX_BINS, largest)


def test_unseen_and_null_categories_take_the_extra_index(spark, trained):
    _, features, model, _, _, _ = trained
    row = features.limit(1).withColumn("Carrier", F.lit("??")).withColumn("Origin", F.lit(None).cast("string"))
    vec = m.slot_columns(row, model).first()
    n_carriers = features.select("Carrier").distinct().count()
    n_origins = features.select("Origin").distinct().count()
    assert vec["Carrier_index"] == n_carriers and vec["Origin_index"] == n_origins
    assert m.score(model, row).first()["Prediction"] in (0.0, 1.0, 2.0, 3.0)


def test_indexer_ranks_equal_the_frequency_table(trained):
    _, features, model, _, _, _ = trained
    table = {(r["column_name"], r["value"]): r["index"] for r in summaries.category_indexes(features).collect()}
    indexer = [s for s in model.stages if hasattr(s, "labelsArray")][0]
    for col, labels in zip(summaries.CATEGORY_COLUMNS, indexer.labelsArray):
        assert [table[(col, v)] for v in labels] == [float(i) for i in range(len(labels))]


def test_training_accuracy_beats_majority(trained):
    _, features, model, _, _, _ = trained
    scored = model.transform(m.add_label(features).where(F.col("label").isNotNull()))
    s = m.accuracy_summary(scored).first()
    assert s["accuracy"] >= s["majority_share"]


def test_stream_equals_batch(spark, trained):
    tiny, _, model, _, _, root = trained
    streamed = jobs.score_request_stream(spark, table_path(tiny, "request_topic"), model, f"{root}/stream")
    decoded = decode_requests(read_table(spark, tiny, "request_topic")).where(F.col("reject_reason").isNull())
    batch = m.score(model, decoded.drop("reject_reason"), weekday_shift=1)
    by_offset = {r["offset"]: r["Prediction"] for r in batch.select("offset", "Prediction").collect()}
    latest = {r["UUID"]: r["offset"] for r in decoded.groupBy("UUID").agg(F.max("offset").alias("offset")).collect()}
    rows = streamed.collect()
    assert len(rows) == len(latest)
    for r in rows:
        assert r["prediction"] == by_offset[latest[r["uuid"]]]
        assert r["route"] == f"{r['origin']}-{r['dest']}"


def test_holdout_accuracy_beats_majority(spark, small, scratch):
    features = feat.flight_features(read_table(spark, small, "flights"))
    out = plans.evaluate_holdout(spark, features, f"{scratch}/runs").first()
    assert out["train_rows"] > 0 and out["test_rows"] > 0
    assert out["accuracy"] > out["majority_share"]
    assert spark.read.parquet(f"{scratch}/runs").count() == 1


def test_regression_beats_the_mean(spark, small):
    out = plans.regression_holdout(read_table(spark, small, "flights")).first()
    assert out["model_rmse"] < out["mean_rmse"]


def test_walking_the_saved_trees_gives_the_same_predictions(spark, trained):
    _, features, model, _, _, root = trained
    import glob
    forest_dir = glob.glob(f"{root}/classifier/version-*/stages/*RandomForest*")[0]
    nodes = spark.read.parquet(f"{forest_dir}/data").collect()
    trees = {}
    for r in nodes:
        trees.setdefault(r["treeID"], {})[r["nodeData"]["id"]] = r["nodeData"]

    def walk(tree, x):
        node = tree[0]
        while node["leftChild"] >= 0:
            split = node["split"]
            value = x[split["featureIndex"]]
            if split["numCategories"] < 0:
                left = value <= split["leftCategoriesOrThreshold"][0]
            else:
                left = value in split["leftCategoriesOrThreshold"]
            node = tree[node["leftChild"] if left else node["rightChild"]]
        stats = node["impurityStats"]
        total = sum(stats)
        return [s / total for s in stats]

    sample = features.orderBy("FlightDate", "Carrier", "FlightNum", "Origin", "Dest", "CRSDepTime").limit(150)
    slots = m.slot_columns(sample, model).collect()
    predicted = [r["Prediction"] for r in m.score(model, sample).collect()]
    for row, want in zip(slots, predicted):
        x = [row[name] for name in m.SLOT_NAMES]
        votes = [0.0] * m.NUM_CLASSES
        for tree in trees.values():
            for k, p in enumerate(walk(tree, x)):
                votes[k] += p
        assert float(votes.index(max(votes))) == want


def test_strict_mode_fails_on_unseen_categories(spark, tiny):
    features = feat.flight_features(read_table(spark, tiny, "flights"))
    model, _ = m.fit_classifier(features, m.ForestParams(num_trees=2, max_depth=2, handle_invalid="error"))
    unseen = features.limit(1).withColumn("Carrier", F.lit("??"))
    with pytest.raises(Exception, match="Unseen label"):
        m.score(model, unseen).collect()


def test_scoring_stream_restart_and_response_sink(spark, trained, scratch):
    import json

    tiny, _, model, _, _, _ = trained
    topic_dir = f"{scratch}/topic"
    source = read_table(spark, tiny, "request_topic")
    cut = source.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY offset)")).first()[0]
    source.where(F.col("offset") <= cut).write.parquet(topic_dir)
    first = jobs.score_request_stream(spark, topic_dir, model, f"{scratch}/out").count()
    source.where(F.col("offset") > cut).write.mode("append").parquet(topic_dir)
    table = jobs.score_request_stream(spark, topic_dir, model, f"{scratch}/out")
    accepted = decode_requests(source).where(F.col("reject_reason").isNull())
    assert first < table.count() == accepted.select("UUID").distinct().count()
    assert table.count() == table.select("uuid").distinct().count()
    responses = spark.read.parquet(f"{scratch}/out/response_topic").collect()
    assert len(responses) == accepted.count()
    for r in responses[:50]:
        body = json.loads(bytes(r["value"]).decode("utf-8"))
        assert bytes(r["key"]).decode("utf-8") == body["UUID"]
        assert body["Route"] == f"{body['Origin']}-{body['Dest']}" and body["Prediction"] in (0.0, 1.0, 2.0, 3.0)
