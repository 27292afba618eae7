"""Token alignment against a plain restatement, on documents and on odd texts made up for the test."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm import queries
from contrail.llm.alignment import align_tokens, byte_alphabet, common_ends, linked_pairs
from contrail.sources.tables import read_table
from tests.llm import brute

ODD = [None, "", " ", "  a b\n\n\tc", "<s></s> [INST] <|endoftext|>", "▁x", "é\0z", "ﬁn 😀  ok", "<0x41>", "a" * 5000, "日本語のテキスト🏳️‍🌈" * 300, "\r\n" * 900, "same", "same"]


def expected(texts):
    """All values by the two libraries themselves, with plain loops."""
    first = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    alphabet, groups = byte_alphabet(), []
    for text in texts:
        raw, made = f" {text}".encode(), []
        if text:
            a = first.encode(f" {text}", add_special_tokens=False)
            a = [(i, bytes(alphabet[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
            b = [(i, second.id_to_piece(i)) for i in second.encode(text)]
            b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
            if b"".join(t for _, t in a) == raw == b"".join(t for _, t in b):
                at, left, right = [0, 0], [], []
                while a:
                    left.append(a[0][0]), at.__setitem__(0, at[0] + len(a.pop(0)[1]))
                    while at[1] < at[0]:
                        right.append(b[0][0]), at.__setitem__(1, at[1] + len(b.pop(0)[1]))
                    if at[0] == at[1]:
                        made.append((left, right))
                        left, right = [], []
        groups.append(made)
    links = [Counter((x, y) for a, b in made for x in a for y in b) for made in groups]
    held = Counter(pair for link in links for pair in link)
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    text = lambda made: ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in made)
    return [(sum(len(a) for a, _ in made), sum(len(b) for _, b in made), len(made), sum(link.values()),
             sum(n for pair, n in link.items() if held[pair] == most[pair[0]]), sum(n * held[pair] for pair, n in link.items()),
             brute.sha256(text(made)) if made else "") for made, link in zip(groups, links)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_a_plain_restatement(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    documents = read_table(spark, root, "documents").select("doc_id", "text").collect()
    rows = queries.document_alignments(spark, root).collect()
    assert sorted(map(tuple, rows)) == sorted((r["doc_id"], *e) for r, e in zip(documents, expected([r["text"] for r in documents])))


@pytest.mark.parametrize("broadcast_pairs", [0, 60, 1_000_000])
def test_odd_texts_and_clashing_columns(spark, broadcast_pairs):
    rows = [(i, text, -1, "kept") for i, text in enumerate(ODD)]
    df = spark.createDataFrame(rows, "row int, text string, n_a int, pair string")
    files = queries.tokenizer_file("byte_bpe_50k.json"), queries.tokenizer_file("piece_bpe_32k.model")
    found = align_tokens(df, *files, broadcast_pairs=broadcast_pairs).orderBy("row").collect()
    assert [tuple(r) for r in found] == [(i, "kept", *e) for i, e in enumerate(expected(ODD))]
    assert align_tokens(df.where(F.lit(False)), *files).count() == 0


def test_refuses_another_kind_of_tokenizer(spark):
    with pytest.raises(ValueError):
        align_tokens(spark.createDataFrame([], "text string"), queries.tokenizer_file("word_bpe_49k.json"), queries.tokenizer_file("piece_bpe_32k.model"))


def test_galloping_finds_all_common_values():
    random = np.random.default_rng(3)
    for n, m in [(0, 5), (1, 1), (7, 4000), (900, 1000), (5000, 60)]:
        a, b = (np.sort(random.choice(6000, k, replace=False)) for k in (n, m))
        at_a, at_b = common_ends(a, b)
        assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_long_groups_are_linked_by_distinct_ids():
    a, b = np.array([1, 2] * 50_000 + [3]), np.array([7] * 90_000 + [8, 8])
    found = linked_pairs(a, b, np.array([100_000, 1]), np.array([90_000, 2]), np.array([4, 4]))
    assert set(zip(*(x.tolist() for x in found))) == {(4, 1, 7, 4_500_000_000), (4, 2, 7, 4_500_000_000), (4, 3, 8, 2)}
