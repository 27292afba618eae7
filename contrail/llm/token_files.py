"""Token ids of a corpus in ORC files, in document order.

The ids are written as integer arrays, which ORC stores with run-length encoding in stripes
that readers take in parallel. Row indexes and Bloom filters on the document id let a lookup
skip all stripes and row groups that cannot hold it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm.textbytes import GRAPHIC, byte_class, hash_runs, runs, slices, text_bytes

#: Distinct words whose ids a worker remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000

SCHEMA = "doc_id long, part int, offset_in_part long, n_tokens long, token_ids array<int>"

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "5000",
    "orc.stripe.size": str(32 << 20),
    "compression": "zstd",
}


_LETTER = byte_class([*range(0x41, 0x5B), *range(0x61, 0x7B)])
_SIGN = byte_class([b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) != "'"])

#: Byte-level vocabularies write these bytes as themselves and the others as characters from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: chr(b) for b in _PRINTED} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*_PRINTED}))}


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words seen before.

    The vocabulary's pre-tokenizer parts text at white space and between letters and other
    signs, so the ids of a text are those of its words in order. Words are looked up by a 64-bit
    hash that ignores the case of A-Z, as the vocabulary does.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self._codes: dict[int, int] = {}
        self._ids = np.zeros(0, np.int32)
        self._starts = np.zeros(0, np.int64)
        self._sizes = np.zeros(0, np.int64)

    def _encode_word(self, word: str) -> list[int]:
        lower = word.lower()
        if word.isalpha() and len(lower) == len(word) and max(word) < "\u0250":  # one piece, unchanged by normalisation
            piece = lower if lower.isascii() else "".join(map(_BYTE_CHARS.__getitem__, lower.encode()))
            return [token.id for token in self._tokenizer.model.tokenize(piece)]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, words: list[bytes]) -> None:
        """Encode words met for the first time; they get the next codes."""
        found = [self._encode_word(w.decode()) for w in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(sizes) - sizes])
        self._sizes = np.concatenate([self._sizes, sizes])
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), np.int32, sizes.sum())])

    def _look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        distinct = pa.array(hash_runs(data, starts, ends)).dictionary_encode()
        hashes, inverse = distinct.dictionary.to_pylist(), distinct.indices.to_numpy()
        at = np.zeros(len(hashes), np.int64)
        at[inverse[::-1]] = np.arange(len(inverse))[::-1]  # of each hash, where it comes first
        if len(self._codes) > REMEMBERED_WORDS:
            self._forget()
        codes = np.fromiter((self._codes.get(h, -1) for h in hashes), np.int64, len(hashes))
        new = np.flatnonzero(codes < 0)
        codes[new] = len(self._codes) + np.arange(len(new))
        self._codes.update((hashes[i], int(codes[i])) for i in new.tolist())
        self._learn([data[a:b].tobytes() for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist())])
        return codes[inverse]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end with ``end_id`` after each text, and each text's offset in them."""
        data, offsets = text_bytes(texts)
        cuts = np.zeros(len(data), bool)
        letter, sign = _LETTER[data], _SIGN[data]
        cuts[1:] = letter[1:] & sign[:-1] | sign[1:] & letter[:-1]
        starts, ends = runs(data, offsets, GRAPHIC, cuts)
        codes = self._look_up(data, starts, ends)
        sizes = self._sizes[codes]
        last = np.concatenate([[0], np.cumsum(sizes)])
        at = last[np.searchsorted(starts, offsets)] + np.arange(len(offsets))
        ids = np.full(at[-1], end_id, np.int32)
        inside = np.ones(len(ids), bool)
        inside[at[1:] - 1] = False
        ids[inside] = self._ids[np.repeat(self._starts[codes] - last[:-1], sizes) + np.arange(last[-1])]
        return ids, at


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = 1) -> None:
    """Encode every whole text and write the ids to ORC files below ``path``, in ascending ``doc_id`` order.

    Reads the columns ``doc_id`` and ``text``; all others are left out. ``end_id`` follows each
    document, so a null or empty text has that one id. Rows with equal ``doc_id`` are all written,
    next to each other in any order; null ids come first. An empty table gives files without rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, offset = _encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids, offsets = encoder.encode(batch.column(1), end_id)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.full(batch.num_rows, part, np.int32)), pa.array(offset + offsets[:-1]),
                pa.array(np.diff(offsets)), pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
            ], ["doc_id", "part", "offset_in_part", "n_tokens", "token_ids"])
            offset += int(offsets[-1])

    ordered = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(encode, SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the token files with ``start``, the number of ids of all documents before each.

    A filter on ``doc_id`` reaches the files, where indexes and Bloom filters skip what cannot match.
    """
    files = spark.read.schema(SCHEMA).orc(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))
    # one row for each write task
    return files.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("part_start") + F.col("offset_in_part")).alias("start"), "n_tokens", "token_ids")


def checksum_ids(tokens: DataFrame) -> DataFrame:
    """Replace ``token_ids`` by ``ids_crc32``, the unsigned CRC-32 of the ids as little-endian 32-bit integers."""
    kept = [c for c in tokens.columns if c not in ("token_ids", "ids_crc32")]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(kept))
            ids, at = column.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), column.offsets.to_numpy()
            found = [zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.int64())], [*kept, "ids_crc32"])

    fields = ", ".join(f"`{c}` {tokens.schema[c].dataType.simpleString()}" for c in kept)
    return tokens.select(*kept, "token_ids").mapInArrow(sums, f"{fields}, ids_crc32 long")
