"""Byte-level BPE: encoding whole texts to token ids and decoding ids to raw bytes.

The rank file is read once on the driver and sent to the executors (under a megabyte for a
50k vocabulary). Long texts are cut where a token can never reach across, so the ids are
those of the whole text while the library only ever sees short pieces.
"""

from __future__ import annotations

import base64
import hashlib
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from contrail.llm.textbytes import slices

#: Contractions, words, numbers, other signs and white space, as the public 50k vocabularies split text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BIG_ENDIAN = sys.byteorder == "big"

#: Pieces of longer texts have about this many characters.
PIECE_CHARS = 1 << 16

#: The characters that ``\s`` stands for in the split pattern.
_WHITE = "\t-\r \x85\xa0  -     　"
_LONG_BLANK = re.compile(f"[{_WHITE}]{{1024,}}")
_SAFE_CUT = re.compile(f"(?<=[^{_WHITE}])[{_WHITE}]")


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[tuple[str, bool]]:
    """Cut a text into pieces whose tokens are those of the whole text.

    A token holds white space only at its start, so a cut before white space that follows
    another character is safe. A very long blank is a piece of its own, without its last
    character, which may belong to the next word; the flag marks such pieces.
    """
    at = 0
    while at < len(text):
        blank = _LONG_BLANK.search(text, at)
        stop = blank.start() if blank else len(text)
        while at < stop:
            cut = _SAFE_CUT.search(text, at + size, stop) if stop - at > size else None
            end = cut.start() if cut else stop
            yield text[at:end], False
            at = end
        if blank:
            at = blank.end() - (blank.end() < len(text))
            yield text[stop:at], True


class ByteCodec:
    """Encodes texts and decodes ids with one rank table; special tokens are ordinary text."""

    def __init__(self, rank_table: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_table.splitlines())}
        self._split = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) < 1024:
            return self._split.encode_ordinary(text)
        ids: list[int] = []
        for piece, blank in pieces(text):
            ids += (self._whole if blank else self._split).encode_ordinary(piece)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the ids; they need not be valid UTF-8."""
        return self._split.decode_bytes(ids)


@lru_cache(maxsize=2)
def _codec(rank_table: bytes) -> ByteCodec:
    return ByteCodec(rank_table)


def _rank_table(rank_file: str) -> bytes:
    with open(rank_file, "rb") as file:
        return file.read()


def _derive(df: DataFrame, columns: list[T.StructField], rank_file: str, source: str, work, drop: str = "") -> DataFrame:
    """Add columns that ``work(codec, values)`` derives from one column, batch by batch.

    A column named like a new one is replaced, and ``drop`` names one more to leave out.
    """
    table = df.sparkSession.sparkContext.broadcast(_rank_table(rank_file))
    gone = {c.name.lower() for c in columns} | {drop.lower()}
    kept = [c for c in df.columns if c.lower() not in gone]
    names = [*kept, *(c.name for c in columns)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(table.value)
        for batch in batches:
            made = work(codec, batch.column(len(kept)).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *made], names)

    read = df.select(*(df[c] for c in kept), df[source].alias("source of the new columns"))
    if isinstance(df.schema[source].dataType, T.StringType):
        whole = run
        run = lambda batches: whole(slices(batches, "source of the new columns"))
    return read.mapInArrow(run, T.StructType([*(df.schema[c] for c in kept), *columns]))


def encode_texts(df: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids", keep_text: bool = True) -> DataFrame:
    """Add the token ids of each whole text.

    A null or empty text has no ids (an empty array). All other columns stay, and the text too unless
    ``keep_text`` is false; a column named like the new one is replaced. Repeated rows are encoded each.
    """
    def work(codec: ByteCodec, texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([array("i", codec.encode(t or "")) for t in texts], pa.list_(pa.int32()))]

    return _derive(df, [T.StructField(ids, T.ArrayType(T.IntegerType()))], rank_file, text, work, drop="" if keep_text else text)


def count_tokens(df: DataFrame, rank_file: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Replace each whole text by its number of tokens; a null text has none. All other columns and all rows stay."""
    def work(codec: ByteCodec, texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([len(codec.encode(t or "")) for t in texts], pa.int64())]

    return _derive(df, [T.StructField(count, T.LongType())], rank_file, text, work, drop=text)


def decode_ids(df: DataFrame, rank_file: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the raw bytes that an array of token ids stands for; null ids give no bytes."""
    def work(codec: ByteCodec, rows: list[list[int] | None]) -> list[pa.Array]:
        return [pa.array([codec.decode(r or []) for r in rows], pa.binary())]

    return _derive(df, [T.StructField(decoded, T.BinaryType())], rank_file, ids, work)


def audit_encoding(df: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """Encode each whole text, decode its ids, and keep digests of both instead of the ids.

    Adds ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (the decoded bytes), replacing columns of these names; the text itself is
    dropped. A null text counts as an empty one.
    """
    def work(codec: ByteCodec, texts: list[str | None]) -> list[pa.Array]:
        counts, encoded, decoded = [], [], []
        for text in texts:
            ids = codec.encode(text or "")
            packed = array("I", ids)
            if _BIG_ENDIAN:
                packed.byteswap()
            counts.append(len(ids))
            encoded.append(hashlib.sha256(packed).hexdigest())
            decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]

    added = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
             T.StructField("decoded_sha256", T.StringType())]
    return _derive(df, added, rank_file, text, work, drop=text)
