"""Near duplicates against a plain comparison of all pairs, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from contrail.llm.components import connected_components
from contrail.llm.signature_tree import join_sets
from contrail.llm.similarity import _count_shingles, near_duplicates
from contrail.sources.tables import read_table
from tests.llm import brute


def _texts() -> dict[int, str | None]:
    """Families of edited copies that share a passage, with odd texts between them."""
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("abcdefgé", k=4))
    passage = [word() for _ in range(60)]
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \n\t", 4: "One two", 5: "one  TWO", 6: "one two three", 7: "É two", 8: "é two"}
    for family in range(12):
        base = [word() for _ in range(draw.randrange(8, 150))] + passage * (family % 2)
        for _ in range(draw.randrange(1, 15)):
            copy = list(base)
            for _ in range(draw.randrange(0, 5)):
                copy[draw.randrange(len(copy))] = word()
            texts[10 + len(texts)] = draw.choice([" ", "\n"]).join(copy)
    return texts


@pytest.mark.parametrize("chunk_shingles", [2_000_000, 400])
def test_groups_equal_a_comparison_of_all_pairs(spark, chunk_shingles):
    texts = _texts()
    documents = spark.createDataFrame([(i, t, "other") for i, t in texts.items()], "doc_id long, text string, component_id string").repartition(5)
    rows = near_duplicates(documents, chunk_shingles).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == brute.similar_groups(texts)
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(brute.shingles(t)) for i, t in texts.items()}


def test_every_text_under_a_repeated_id_is_compared(spark):
    base = [f"word{i}" for i in range(60)]
    near, far = " ".join(base[:-1] + ["other"]), " ".join(f"far{i}" for i in range(40))
    rows = [(1, far), (1, " ".join(base)), (7, near), (9, far + " more"), (9, far + " more"), (None, near), (12, None), (12, "")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(1, 1), (1, 1), (7, 1), (9, 1), (9, 1), (12, 12), (12, 12)]


def test_groups_of_the_documents_table(spark, odd):
    documents = read_table(spark, odd, "documents")
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(documents).collect()} == brute.similar_groups(texts)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sets_at_the_limit_are_linked():
    tokens = np.sort(np.random.default_rng(1).integers(0, 1 << 63, 1_000, dtype=np.uint64))
    sets = [tokens[:4], tokens[:5], tokens[:7], tokens[100:900], tokens[100:], tokens[:1], tokens[:1]]
    links = join_sets(sets, 80, np.arange(len(sets)))
    assert {tuple(sorted(x)) for x in links} == {(0, 1), (3, 4), (5, 6)}


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(3, 3), (71, 70)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 10 for i in range(11, 61)} | {71: 70}


def test_only_shared_shingles_are_reported_back(spark):
    """Documents with nothing in common must not come back from the count, however many ranges their shingles lie in."""
    texts = [" ".join(f"w{i}x{j}" for j in range(200)) for i in range(20)]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert _count_shingles(documents, 20, 4_000).count() == 0
    with_near = documents.union(spark.createDataFrame([(20, texts[3] + " end"), (21, texts[3])], "doc_id long, text string"))
    counts = {r["key"]: r["n"] for r in _count_shingles(with_near, 22, 4_400).where("not frequent").collect()}
    assert len(counts) == 2 and len(set(counts.values())) == 1
