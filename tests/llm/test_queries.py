"""Queries over whole tables against plain re-statements, on tables with nulls and repeated rows too."""

from __future__ import annotations

import base64
import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from contrail.llm import queries
from contrail.llm.bpe import SPLIT_PATTERN
from contrail.sources.tables import read_table
from tests.llm import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def documents(spark, root):
    return {r["doc_id"]: r["text"] for r in read_table(spark, root, "documents").select("doc_id", "text").collect()}


def test_token_files_hold_all_ids_in_order(spark, root, documents):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    rows = {r["doc_id"]: r for r in queries.token_file_offsets(spark, root).collect()}
    assert rows.keys() == documents.keys()
    start = 0
    for doc_id in sorted(documents):
        ids = np.array([*tokenizer.encode(documents[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(rows[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_languages_of_held_out_documents(spark, root, documents):
    labels = {r["doc_id"]: r["lang"] for r in read_table(spark, root, "documents").select("doc_id", "lang").collect()}
    rows = queries.document_languages(spark, root).collect()
    assert {r["doc_id"] for r in rows} == documents.keys()
    tested = [r for r in rows if r["held_out"] and labels[r["doc_id"]] and documents[r["doc_id"]]]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    assert sum(r["lang_pred"] == labels[r["doc_id"]] for r in tested) >= 0.97 * len(tested)
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in documents[r["doc_id"]] or "")) for r in rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_secrets_of_known_patterns(spark, root, documents):
    rows = {r["doc_id"]: r for r in queries.document_secrets(spark, root).collect()}
    assert rows.keys() == documents.keys()
    for doc_id, text in documents.items():
        known, row = brute.known_secrets(text), rows[doc_id]
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(k == i for _, k, _ in known) for i in range(3)]
        assert row["base_sha256"] == brute.sha256(brute.joined(known))
        assert set(brute.joined(known).split(",")) <= {*row["spans"].split(","), ""}


def test_nearest_embeddings(spark, root):
    rows = read_table(spark, root, "embeddings").select("vec_id", "embedding").collect()
    whole = [(i, np.floor(256 * np.array(v, float))) for i, v in rows if v is not None and None not in v and np.isfinite(np.array(v, float)).all()]
    expected = set()
    for query, vector in whole:
        if query % 50 == 0:
            scores = sorted((-int(vector @ other), i) for i, other in whole if i != query)
            expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in queries.nearest_embeddings(spark, root).collect()} == expected


def test_license_phrases(spark, root, documents):
    rows = {r["doc_id"]: r for r in queries.document_licenses(spark, root).collect()}
    assert rows.keys() == documents.keys()
    for doc_id, text in documents.items():
        places, row = brute.phrase_places(text), rows[doc_id]
        starts, labels = [i for i, _ in places], {label for _, label in places}
        assert tuple(row)[:6] == (doc_id, len(brute.words(text)), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert labels <= {*row["labels"].split(",")} and 0 <= row["score"] <= 1


def test_encodings(spark, root, documents):
    with open(queries.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {r["doc_id"]: tuple(r) for r in queries.document_encodings(spark, root).collect()}
    assert rows.keys() == documents.keys()
    for doc_id, text in documents.items():
        ids = encoding.encode_ordinary(text or "")
        assert rows[doc_id] == (doc_id, len(ids), brute.sha256(np.array(ids, "<u4").tobytes()), brute.sha256(text or ""))


def test_benchmark_contamination(spark, root, documents):
    items = [tuple(r) for r in read_table(spark, root, "benchmark").select("item_id", "text").collect()]
    rows = {r["doc_id"]: tuple(r) for r in queries.benchmark_contamination(spark, root).collect()}
    assert rows.keys() == documents.keys()
    for doc_id, text in documents.items():
        n_words, n_hit, ids = brute.contamination(text, items)
        near = ",".join(brute.near_items(text, items))
        assert rows[doc_id] == (doc_id, n_words, n_hit, len(ids), brute.sha256(",".join(ids)), n_hit > 0 and 20 * n_hit >= n_words, near)
