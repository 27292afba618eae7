"""Vectorised reading of Arrow text columns as UTF-8 bytes.

Texts are handled as one byte array with offsets, so that word boundaries, runs of
characters and hashes are found with numpy for a whole batch at once. Separators are
ASCII, which never occur inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text is handled alone, whole.
SLICE_BYTES = 1 << 19

_RANDOM = np.random.default_rng(20240229)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_class(pattern_bytes: Iterable[int]) -> np.ndarray:
    """A lookup table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(pattern_bytes)] = True
    return table


#: Bytes of words that are parted by white space alone.
GRAPHIC = ~byte_class([0x20, *range(0x09, 0x0E)])
#: Bytes of words made of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = byte_class([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])

_LETTER_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER_VALUES[0x41:0x5B] = _LETTER_VALUES[0x61:0x7B]  # A-Z count as a-z


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return self.up[:n], self.down


_POWERS = _Powers()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and the offset of each text (one more than texts).

    A null text counts as an empty one.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``limit`` bytes of text each."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // limit
        starts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows] if batch.num_rows else []
        for a, b in zip(starts, starts[1:]):
            yield batch.slice(int(a), int(b - a))


def runs(data: np.ndarray, offsets: np.ndarray, member: np.ndarray,
         cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every maximal run of ``member`` bytes, none crossing a text's end.

    ``cuts`` may mark bytes before which a run is cut in two.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = member[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    if cuts is not None:
        first |= inside & cuts
        last[:-1] |= inside[:-1] & inside[1:] & cuts[1:]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]
    ends = offsets[1:][offsets[1:] > 0] - 1
    last[ends] = inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of MurmurHash3)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run, the same for A-Z and a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _POWERS.to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER_VALUES[data] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(column: pa.Array, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts in order, and where each text's words begin
    (one more than texts)."""
    data, offsets = text_bytes(column)
    starts, ends = runs(data, offsets, member)
    return hash_runs(data, starts, ends), np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """The hash of every ``k`` consecutive words (``k - 1`` fewer than words)."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total = total * np.uint64(0x9DDFEA08EB382D69) + words[i:i + n]
        total ^= total >> np.uint64(29)
    return mix(total)


def text_grams(column: pa.Array, member: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every ``k`` consecutive words within each text, where each text's hashes begin
    (one more than texts), and each text's number of words."""
    words, begins = word_hashes(column, member)
    counts = np.diff(begins)
    grams = gram_hashes(words, k)
    inside = np.ones(len(grams), bool)
    for i in range(1, k):  # grams that reach into the next text
        at = begins[1:] - i
        inside[at[(at >= begins[:-1]) & (at < len(grams))]] = False
    return grams[inside], np.concatenate([[0], np.cumsum(np.maximum(counts - k + 1, 0))]), counts
