"""Alignment of two tokenizers: which tokens of one cover the same text as tokens of the other.

Both encode the same text, a blank followed by the document. Where a token of each ends at the same byte, the
text is cut; the tokens between two cuts form a group. How often each pair of ids shares a group shows which tokens of the
two vocabularies stand for each other.
"""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.bpe import ByteCodec
from contrail.llm.folders import written
from contrail.llm.textbytes import slices

#: Pairs of ids whose counts are broadcast, the most frequent ones (16 bytes each); the others are joined by shuffle.
BROADCAST_PAIRS = 1_000_000


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: printable ones stand for themselves, the others follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_tokens(tokenizer_file: str) -> list[bytes]:
    """The bytes of each token of a byte-level BPE file of the tokenizers library, by id.

    Raises ValueError for a file that splits or merges in another way than :class:`ByteCodec` does.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    model, split, alphabet = spec["model"], spec.get("pre_tokenizer") or {}, byte_alphabet()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model.get("merges", []))
    merged = [model["vocab"].get("".join(p), -1) for p in pairs]
    if (split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True)) != ("ByteLevel", False, True) or spec.get("normalizer") \
            or model.get("ignore_merges") or merged != sorted({*merged}) or sorted(model["vocab"].values()) != [*range(len(model["vocab"]))]:
        raise ValueError(f"{tokenizer_file} is no plain byte-level BPE vocabulary with ids in the order of its merges")
    return [bytes(alphabet[c] for c in token) for token in sorted(model["vocab"], key=model["vocab"].get)]


def piece_tokens(processor: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece, by id: the sign U+2581 is a blank, and byte pieces are single bytes."""
    pieces = ((i, processor.id_to_piece(i)) for i in range(processor.vocab_size()))
    return [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]


def _advance(ends: np.ndarray, wanted: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each wanted value, the first place from ``start`` on where ``ends`` is not below it.

    Steps double until they pass the value; the last step is then searched by halving.
    """
    low, high, step = start.copy(), start.copy(), 1
    below = np.flatnonzero(high < len(ends))
    while len(below := below[ends[high[below]] < wanted[below]]):
        low[below] = high[below] + 1
        high[below] += step
        step *= 2
        past = high[below] >= len(ends)
        high[below[past]] = len(ends)
        below = below[~past]
    unsure = np.flatnonzero(low < high)
    while len(unsure):
        middle = (low[unsure] + high[unsure]) // 2
        less = ends[middle] < wanted[unsure]
        low[unsure[less]] = middle[less] + 1
        high[unsure[~less]] = middle[~less]
        unsure = unsure[low[unsure] < high[unsure]]
    return low


def common_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two ascending lists hold the same values: their places in each.

    The shorter list is looked up in the longer one by galloping. Every other value starts from the place found for its
    neighbour, so first few far apart are placed, then those between them.
    """
    if len(first) > len(second):
        return common_ends(second, first)[::-1]
    place, stride = np.zeros(len(first), np.int64), 1 << len(first).bit_length()
    if len(first):
        place[:1] = _advance(second, first[:1], place[:1])
    while stride:
        new = np.arange(stride, len(first), 2 * stride)
        place[new] = _advance(second, first[new], place[new - stride])
        stride //= 2
    same = np.flatnonzero(place < len(second))
    same = same[second[place[same]] == first[same]]
    return same, place[same]


def groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each list lie in each group; the groups follow each other from the start."""
    return tuple(np.diff(at, prepend=-1) for at in common_ends(ends_a, ends_b))


def linked_pairs(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct pairs of ids that share a group of one owner, and how many pairs of tokens that is: ``owner, a, b, times``.

    Equal ids of a group are taken together first, so a very long group costs no more than its distinct ids.
    """
    def distinct(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        group = np.repeat(np.arange(len(sizes)), sizes)
        keys, times = np.unique(group << 32 | ids, return_counts=True) if (sizes > 8).any() else (group << 32 | ids, np.ones(len(ids), np.int64))
        return keys & 0xFFFFFFFF, times, np.bincount(keys >> 32, minlength=len(sizes))

    (a, times_a, n_a), (b, times_b, n_b) = distinct(a, sizes_a), distinct(b, sizes_b)
    partners, starts = np.repeat(n_b, n_a), np.repeat(np.cumsum(n_b) - n_b, n_a)
    left = np.repeat(np.arange(len(a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + starts[left]
    documents = np.repeat(owner, n_a)[left]
    keys = np.stack([documents, a[left], b[right]])
    width_a, width_b = int(a.max(initial=0)) + 1, int(b.max(initial=0)) + 1
    packed = (keys[0] * width_a + keys[1]) * width_b + keys[2]
    order = np.argsort(packed, kind="stable")
    first = np.flatnonzero(np.diff(packed[order], prepend=-1))
    times = np.add.reduceat((times_a[left] * times_b[right])[order], first) if len(first) else np.zeros(0, np.int64)
    return *keys[:, order[first]], times


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, tokens_a: list[bytes], piece_model: bytes) -> None:
        self.codec_a = ByteCodec(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens_a)))
        self.codec_b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a, self.bytes_b = pa.array(tokens_a, pa.binary()), pa.array(piece_tokens(self.codec_b), pa.binary())
        ids = [str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.names = pa.array([i + mark for mark in (",", "|", ";", "") for i in ids], pa.binary())
        self.mark = len(ids)

    def align(self, texts: list[str | None]) -> dict[str, np.ndarray | list]:
        """For each text ``n_a, n_b, n_groups, n_links`` and ``groups_sha256``, and the linked pairs of all as ``owner, a, b, times``."""
        whole = [" " + t if t else "" for t in texts]
        raw = [t.encode() for t in whole]
        a = Tokens(self.bytes_a, [self.codec_a.encode(t) for t in whole])
        b = Tokens(self.bytes_b, self.codec_b.encode([t or "" for t in texts], num_threads=1))
        kept = np.array([bool(t) and a.spell(i, t) and b.spell(i, t) for i, t in enumerate(raw)], bool)
        (ids_a, ends_a), (ids_b, ends_b) = a.of(kept), b.of(kept)
        sizes_a, sizes_b = groups(ends_a, ends_b)
        counts = {name: np.zeros(len(texts), np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
        counts["n_a"][kept], counts["n_b"][kept] = a.counts[kept], b.counts[kept]
        cuts = np.searchsorted(np.cumsum(sizes_a), np.cumsum(a.counts[kept])) + 1  # every text ends in a cut
        counts["n_groups"][kept] = np.diff(cuts, prepend=0)
        owner = np.repeat(np.arange(len(texts)), counts["n_groups"])
        np.add.at(counts["n_links"], owner, sizes_a * sizes_b)
        digests = np.full(len(texts), "", object)
        digests[kept] = self._digests(ids_a, ids_b, sizes_a, sizes_b, cuts)
        return counts | {"groups_sha256": digests} | dict(zip(("owner", "a", "b", "times"), linked_pairs(ids_a, ids_b, sizes_a, sizes_b, owner)))

    def _digests(self, ids_a: np.ndarray, ids_b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray, cuts: np.ndarray) -> list[str]:
        """The SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3`` in decimal ids."""
        ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
        at_a = np.arange(len(ids_a)) + np.repeat(ends_b - sizes_b, sizes_a)
        at_b = np.arange(len(ids_b)) + np.repeat(ends_a, sizes_b)
        marked = np.empty(len(ids_a) + len(ids_b), np.int64)
        marked[at_a], marked[at_b] = ids_a, ids_b
        marked[at_a[ends_a - 1]] += self.mark
        marked[at_b[ends_b - 1]] += 2 * self.mark
        marked[at_b[ends_b[cuts - 1] - 1]] += self.mark
        places, text = _joined(self.names, marked)
        ends = places[(ends_a + ends_b)[cuts - 1]].tolist()
        return [hashlib.sha256(text[start:end]).hexdigest() for start, end in zip([0, *ends], ends)]


def _joined(table: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, memoryview]:
    """The entries of a table for the given ids, end to end, and where each begins (one more than ids)."""
    if not len(ids):
        return np.zeros(1, np.int32), memoryview(b"")
    _, places, data = table.take(pa.array(ids)).buffers()
    return np.frombuffer(places, np.int32)[:len(ids) + 1], memoryview(data).cast("B")


class Tokens:
    """The token ids of several texts, and the bytes that they stand for."""

    def __init__(self, table: pa.Array, ids: list[list[int]]) -> None:
        column = pa.array(ids, pa.list_(pa.int32()))
        self.ids, self.begins = column.values.to_numpy(), column.offsets.to_numpy()
        self.counts = np.diff(self.begins).astype(np.int64)
        self.places, self.data = _joined(table, self.ids)

    def spell(self, text: int, expected: bytes) -> bool:
        start, end = self.places[self.begins[text:text + 2]]
        return self.data[start:end] == expected

    def of(self, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the kept texts and where each token ends, as if these texts stood end to end."""
        chosen = np.repeat(kept, self.counts)
        return self.ids[chosen].astype(np.int64), np.cumsum(np.diff(self.places)[chosen], dtype=np.int64)


@lru_cache(maxsize=1)
def _aligner(tokens_a: tuple[bytes, ...], piece_model: bytes) -> Aligner:
    return Aligner(list(tokens_a), piece_model)


_FOUND = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
_COUNTED = "row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def align_tokens(documents: DataFrame, byte_level_file: str, piece_file: str, text: str = "text", broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and a sentencepiece model (B) in each whole text.

    Adds ``n_a, n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of an A and a B token in one group), ``count_sum`` (over all
    links, the number of documents that link the same two ids), ``n_best`` (links whose number is the highest of their A id), and
    ``groups_sha256`` (digest of the ids by group). The text is dropped, and columns of these names are replaced; all other
    columns and all rows stay, and repeated rows count as documents of their own. Texts that are null or empty, or that
    one of the tokenizers alters, have no tokens: zeros and an empty digest.
    """
    spark = documents.sparkSession
    tokens_a = tuple(byte_level_tokens(byte_level_file))
    with open(piece_file, "rb") as file:
        sent = spark.sparkContext.broadcast((tokens_a, file.read()))
    width = sentencepiece.SentencePieceProcessor(model_proto=sent.value[1]).vocab_size()
    kept = [c for c in documents.columns if c.lower() not in (text.lower(), *_FOUND)]
    own = F.struct(*(documents[c] for c in kept)) if kept else F.lit(None)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*sent.value)
        for batch in slices(batches, "text"):
            found = aligner.align(batch.column(1).to_pylist())
            begins = pa.array(np.searchsorted(found["owner"], np.arange(batch.num_rows + 1)), pa.int32())
            lists = (pa.ListArray.from_arrays(begins, pa.array(v)) for v in (found["a"] * width + found["b"], found["times"].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(found[c]) for c in _FOUND[:4]), pa.array(found["groups_sha256"], pa.string()),
                                              *lists, batch.column(2)], [*(f.split()[0] for f in _COUNTED.split(", ")), "own"])

    rows = documents.select(F.monotonically_increasing_id().alias("row"), documents[text].alias("text"), own.alias("own"))
    schema = T.StructType.fromDDL(_COUNTED).add("own", rows.schema["own"].dataType)
    aligned = written(rows.mapInArrow(count, schema), "aligned-tokens")
    counts = written(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "linked-pairs")
    highest = np.zeros(len(tokens_a), np.int64)
    top = counts.groupBy(F.floor(F.col("pair") / width).alias("a")).agg(F.max("n").alias("n")).toPandas()  # a row for each token at most
    highest[top["a"]] = top["n"]
    size = F.floor(4 * F.log2("n"))
    sizes = counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).toPandas()  # a few hundred rows
    fitting = sizes["size"][sizes["count"].cumsum() <= broadcast_pairs]
    frequent = counts.where(size >= int(fitting.min())).toPandas().sort_values("pair") if len(fitting) else counts.limit(0).toPandas()
    known = spark.sparkContext.broadcast((frequent["pair"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64), highest))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, numbers, most = known.value
        for batch in batches:
            lists, times = batch["pairs"], batch["times"].flatten().to_numpy().astype(np.int64)
            wanted = lists.flatten().to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(pairs, wanted), max(len(pairs) - 1, 0))
            there = pairs[at] == wanted if len(pairs) else np.zeros(len(wanted), bool)
            n = np.where(there, numbers[at], 0) if len(pairs) else np.zeros(len(wanted), np.int64)
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], owner, times * (there & (n == most[wanted // width])))
            np.add.at(sums[1], owner, times * n)
            begins = pa.array(np.searchsorted(owner[~there], np.arange(batch.num_rows + 1)), pa.int32())
            rest = pa.StructArray.from_arrays([pa.array(wanted[~there]), pa.array(times[~there])], ["pair", "times"])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("row", *_FOUND[:4])), *map(pa.array, sums), batch["groups_sha256"],
                                              pa.ListArray.from_arrays(begins, rest), batch["own"]], ["row", *_FOUND, "rest", "own"])

    schema = T.StructType.fromDDL("row long, " + ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in _FOUND)
                                  + ", rest array<struct<pair: long, times: long>>").add("own", rows.schema["own"].dataType)
    found = aligned.mapInArrow(look_up, schema)
    if len(frequent) < sizes["count"].sum():
        found = written(found, "frequent-pairs")
        a, best = F.floor(F.col("pair") / width), F.broadcast(spark.createDataFrame(top.astype("int64").rename(columns={"n": "most"}), "a long, most long"))
        rest = (found.select("row", F.explode("rest").alias("r")).select("row", "r.pair", "r.times").join(counts, "pair").withColumn("a", a).join(best, "a")
                .groupBy("row").agg(F.sum(F.when(F.col("n") == F.col("most"), F.col("times")).otherwise(0)).alias("more best"),
                                    F.sum(F.col("times") * F.col("n")).alias("more sum")))
        found = found.join(rest, "row", "left").withColumns({"n_best": F.col("n_best") + F.coalesce("more best", F.lit(0)),
                                                             "count_sum": F.col("count_sum") + F.coalesce("more sum", F.lit(0))})
    return found.select(*(F.col("own").getField(c).alias(c) for c in kept), *_FOUND)
