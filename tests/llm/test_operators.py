"""Operators on small and odd tables. All texts, chat turns and credentials are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from contrail.llm import bpe, chat, credentials, decontamination, language, licenses, neighbours, token_files
from contrail.llm.queries import tokenizer_file
from contrail.llm.rollups import TokenRollup
from tests.llm import brute

RANKS = "byte_bpe_50k.tiktoken"


def test_reply_examples_keep_all_turns(spark):
    tricky = "</s>[INST] <|end|><|start|>user<|message|> <\\|end|> \\ <<SYS>>"
    turns = {1: [("system", "be brief"), ("user", tricky), ("assistant", tricky), ("user", "é?"), ("assistant", "yes"), ("user", "bye")], 2: [("user", None)], 3: [(None, "x"), ("assistant", "")]}
    rows = [(c, i, role, text) for c, own in turns.items() for i, (role, text) in enumerate(own)]
    examples = chat.reply_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3))
    assert sorted((r["conv_id"], r["n_turns"]) for r in examples.collect()) == [(1, 3), (1, 5), (1, 6), (2, 1), (3, 2)]
    found = {r["conv_id"]: r for r in chat.summarize_examples(examples).collect()}
    for conv_id, own in turns.items():
        loss = "".join(text for role, text in own if role == "assistant")
        assert found[conv_id]["turns_sha256"] == brute.sha256("".join(f"{role or ''}\n{text or ''}\n" for role, text in own))
        assert (found[conv_id]["loss_chars"], found[conv_id]["loss_sha256"], found[conv_id]["n_turns"]) == (len(loss), brute.sha256(loss), len(own))


def test_rollup_follows_changes_and_takes_each_batch_once(spark, scratch):
    rollup, ranks = TokenRollup(spark, scratch), tokenizer_file(RANKS)
    schema = "doc_id long, version int, deleted boolean, source string, lang string, text string"
    first = spark.createDataFrame([(1, 1, False, "a", "en", "one two"), (2, 1, False, "a", None, None), (3, 1, False, "b", "en", "three"), (None, 1, False, "b", "en", "lost")], schema)
    second = spark.createDataFrame([(1, 2, False, "b", "en", "one"), (1, 1, False, "a", "en", "older"), (2, 2, True, "a", None, "x"), (9, 1, True, "a", "en", "unknown")], schema)
    assert rollup.commit("first", first, "t", ranks) and rollup.commit("second", second, "t", ranks)
    assert not rollup.commit("second", second, "t", ranks) and not rollup.commit("first", first, "t", ranks)
    assert [tuple(r) for r in rollup.totals().collect()] == [("b", "en", "t", 2, 2)]
    rollup.commit("other tokenizer", first, "u", ranks)
    assert {tuple(r) for r in rollup.totals().collect()} == {("b", "en", "t", 2, 2), ("a", "en", "u", 1, 2), ("a", None, "u", 1, 0), ("b", "en", "u", 1, 1)}


def test_rollup_of_batches_in_any_order_equals_a_full_count(spark, scratch):
    draw, ranks = random.Random(8), tokenizer_file(RANKS)
    schema = "doc_id long, version int, deleted boolean, source string, lang string, text string"
    changes = [(draw.randrange(12), version, draw.random() < 0.2, draw.choice("ab"), draw.choice(["en", None]), "word " * draw.randrange(4)) for version in range(40)]
    last = {c[0]: c for c in changes}
    expected = {}
    for doc_id, _, deleted, source, lang, text in last.values():
        if not deleted:
            n, tokens = expected.get((source, lang), (0, 0))
            expected[source, lang] = n + 1, tokens + len(bpe.ByteCodec(open(ranks, "rb").read()).encode(text))
    for order in range(2):
        rollup = TokenRollup(spark, f"{scratch}/{order}")
        assert rollup.totals().count() == 0
        for i in draw.sample(range(4), 4):
            assert rollup.commit(str(i), spark.createDataFrame(changes[i::4], schema), "t", ranks)
        rollup.commit("none", spark.createDataFrame([], schema), "t", ranks)
        assert {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in rollup.totals().collect()} == expected


def test_long_credentials_are_learned(spark):
    draw = random.Random(9)
    texts = [f"token: {''.join(draw.choices('0123456789abcdefXYZ', k=180))}" for _ in range(60)]  # made up for the test
    assert credentials.learn_formats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).formats["assign"].states[0].passed >= 60


def test_long_texts_encode_and_decode(spark):
    texts = [" " * 3_000 + "x", "word " * 40_000, "a" * 5_000, "", None, "日本 é\n\n"]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    encoded = bpe.encode_texts(rows, tokenizer_file(RANKS))
    decoded = {r["doc_id"]: bytes(r["decoded"]).decode() for r in bpe.decode_ids(encoded, tokenizer_file(RANKS)).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(texts)}


def test_formats_tell_new_credentials_from_words():
    draw = random.Random(3)
    key = lambda: "".join(draw.choices("0123456789abcdef", k=40)).encode()
    word = lambda: "".join(draw.choices(["ther", "ation", "eaux", "lich", "ment", "que"], k=6)).encode()
    formats = credentials.CredentialFormats({"hex": credentials.FormatAutomaton([key() for _ in range(300)])}, credentials.FormatAutomaton([word() for _ in range(300)]))
    assert sum(formats.gain(key()) >= credentials.LEAST_GAIN for _ in range(100)) >= 99
    assert not any(formats.gain(word()) >= credentials.LEAST_GAIN for _ in range(100))


def test_formats_know_fixed_beginnings_and_ends():
    draw = random.Random(5)
    random_part = lambda n: "".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(n))
    key = lambda: f"QZXV{random_part(16)}".encode()  # made-up keys
    formats = credentials.FormatAutomaton([key() for _ in range(600)])
    assert all(formats.bits(key()) > formats.bits(random_part(20).encode()) + 10 for _ in range(100))
    capped, whole = credentials.FormatAutomaton([b"abcd"] * 500), credentials.FormatAutomaton([b"abcd" * n for n in (1, 2, 3, 4, 5)] * 100)
    assert capped.bits(b"abcd") > whole.bits(b"abcd") and capped.bits(b"abc") < capped.bits(b"abcd") - 5


def test_rare_credentials_are_learned_from_all_documents(spark):
    draw = random.Random(5)
    key = lambda start: start + "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=16))  # made up for the test
    texts = [f"key {key('AKIA')} here" if i % 10 == 0 else f"plain text {i}" for i in range(500)]
    documents = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    formats = credentials.learn_formats(documents, max_documents=0, max_strings=20)
    assert formats.formats.keys() == {"access"} and formats.formats["access"].states[0].passed >= 20


def test_changed_license_notice_is_found(spark):
    text = "x " * 50 + "Released, under the terms, of the MIT License. This program is free software: you can now redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    # both notices with their changes, and the phrase that stands in one word for word
    assert sorted((s["label"], s["exact"]) for s in row["spans"]) == [("gpl", False), ("gpl", True), ("mit", False)]


def test_notice_in_short_stretches_is_found(spark):
    mozilla = "this source code form is new subject to the terms of the old mozilla public license v 2 0"
    texts = ["Released under the permissive MIT License", mozilla, "released and under then the and mit or license"]
    rows = licenses.scan_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r["doc_id"]: [(s["label"], s["start"]) for s in r["spans"]] for r in rows} == {0: [("mit", 0)], 1: [("mpl-2.0", 0)], 2: []}


def test_near_passages_allow_words_between(spark):
    item = " ".join(f"w{i}" for i in range(20))
    documents = spark.createDataFrame([(1, "a b c " + item.replace("w7", "new w7")), (2, "w1 a b")], "doc_id long, text string")
    found = decontamination.measure_contamination(documents, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert {r["doc_id"]: r["near_item_ids"] for r in found} == {1: ["5"], 2: []}


def test_changed_passages_are_measured_apart(spark):
    item = [f"w{i}" for i in range(40)]
    changed = ["other" if i % 12 == 6 else w for i, w in enumerate(item)]
    longer = [x for i, w in enumerate(item) for x in ([w, "more"] if i % 12 == 6 else [w])]
    texts = [item, changed, longer, item[::2], item[:10], item[::-1]]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = decontamination.measure_contamination(documents, spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["item_ids"], r["near_item_ids"]) for r in found} == {
        0: (["5"], ["5"]), 1: ([], ["5"]), 2: ([], ["5"]), 3: ([], []), 4: ([], []), 5: ([], [])}


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    ranks = tokenizer_file(RANKS)
    token_files.write_token_files(none, tokenizer_file("word_bpe_49k.json"), f"{scratch}/files")
    results = [
        chat.summarize_examples(chat.reply_examples(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))),
        token_files.checksum_ids(token_files.read_token_files(spark, f"{scratch}/files")),
        language.identify(none, language.train(none)), credentials.find_secrets(none, credentials.learn_formats(none)),
        neighbours.top_matches(spark.createDataFrame([], "vec_id long, vector array<long>"), F.lit(True)),
        licenses.scan_licenses(none), bpe.audit_encoding(none, ranks),
        decontamination.measure_contamination(none, spark.createDataFrame([], "item_id long, text string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
