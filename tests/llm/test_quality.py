"""The quality classifier: gradients against finite differences, held-out accuracy, and odd texts made up for the test."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from contrail.llm import queries
from contrail.llm.quality import PASSAGE_WORDS, WIDTH, QualityModel, encode_passages, score_documents, train
from contrail.sources.tables import read_table

ODD = [None, "", " ", "\n\n", "one", "  led by blanks", "word " * 100_000, "é" * 70_000, "ends here", "ends here"]


def test_gradients_are_those_of_the_log_loss():
    random = np.random.default_rng(4)
    passages, begins, good = random.random((7, WIDTH)), np.array([0, 2, 3, 7]), np.array([1.0, 0, 1])
    model = QualityModel.start(0.6, codes=3, gates=2)
    model.attend[:] = random.normal(size=2)
    model.out[:] = random.normal(size=4)
    loss = lambda: -np.log(np.where(good == 1, s := model.forward(passages, begins)["score"], 1 - s)).mean()
    for weights, gradient in zip(model.weights(), model.gradients(passages, begins, good)):
        for at in [tuple(random.integers(0, n) for n in weights.shape) for _ in range(6)]:
            before = weights[at]
            weights[at] = before + 1e-5
            high = loss()
            weights[at] = before - 1e-5
            assert (high - loss()) / 2e-5 == pytest.approx(gradient[at], abs=1e-7)
            weights[at] = before


def test_passages_hold_whole_texts_and_do_not_depend_on_neighbours():
    together, begins = encode_passages(pa.array(ODD))
    assert np.diff(begins).min() == 1 and np.diff(begins).max() == 64
    for i, text in enumerate(ODD):
        assert (encode_passages(pa.array([text], pa.string()))[0] == together[begins[i]:begins[i + 1]]).all()
    long = " ".join(f"word{i}" for i in range(5 * PASSAGE_WORDS))
    assert not np.array_equal(encode_passages(pa.array([long]))[0][-1], encode_passages(pa.array([long + "!!"]))[0][-1])


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = {r["doc_id"]: r["quality"] for r in read_table(spark, root, "labels").collect()}
    rows = queries.document_quality(spark, root).collect()
    assert len(rows) == read_table(spark, root, "documents").count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    tested = [r for r in rows if r["held_out"] and labels.get(r["doc_id"]) is not None]
    right = {good: [r["predicted"] == good for r in tested if labels[r["doc_id"]] == good] for good in (0, 1)}
    assert np.mean(right[1]) >= 0.99 and np.mean(right[0]) >= 0.95


def test_odd_texts_clashing_columns_and_no_labels(spark):
    df = spark.createDataFrame([(i, t, "old", "kept") for i, t in enumerate(ODD)], "doc_id long, text string, Score string, label string")
    labels = spark.createDataFrame([(0, 0), (4, 1), (8, None), (None, 1), (99, 1)], "doc_id long, quality int")
    for known in (labels, labels.where("false")):
        rows = score_documents(df, train(df, known)).orderBy("doc_id").collect()
        assert [(r["doc_id"], r["label"]) for r in rows] == [(i, "kept") for i in range(len(ODD))]
        assert all(0 <= r["score"] <= 1 for r in rows) and rows[8]["score"] == pytest.approx(rows[9]["score"])
    assert {r["score"] for r in rows} == {0.5}
    assert score_documents(df.where("false"), train(df, labels)).count() == 0
