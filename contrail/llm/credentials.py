"""Secret scans: known credential patterns, and formats learned from labelled credentials.

Formats are probabilistic automata. The prefix tree of labelled credentials is folded: states whose
next characters are statistically alike are merged, so what remains is the shape that the
credentials share: fixed beginnings, kinds of characters, and where strings end. Every long run of key characters is then scored by how much likelier the
learned formats make it than ordinary text does.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.folders import written
from contrail.llm.textbytes import byte_class, runs, slices, text_bytes

#: Kinds of spans, in the order that spans with one start take; the last is for learned formats.
KINDS = ("assign", "access", "hex", "format")

_ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_LEAST_VALUE, _LEAST_ACCESS, _LEAST_HEX, _LEAST_RUN = 6, 20, 24, 20

_HEX = byte_class(b"0123456789abcdef")
_UPPER = byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
_KEY = byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")

#: Kinds of characters; within one, formats tell characters apart only where some are clearly more frequent.
_CLASSES = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "+", "/", "_", "=", "-", ".")
_CLASS_OF = {ord(c): i for i, group in enumerate(_CLASSES) for c in group}

#: Documents searched for ordinary runs, on average at most, and distinct strings of each kind that a model learns from.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_STRINGS = 1_000
#: Characters of all strings of one kind that a model learns from; no string may hold more than a twentieth of them.
SAMPLE_CHARACTERS = 200_000
#: Bits for each character by which a format must beat ordinary text.
LEAST_GAIN = 1.0
REDACTED = "[secret]"


@dataclass
class State:
    """How often strings pass or end here, which characters follow, and where each character class leads."""

    passed: int = 0
    ended: int = 0
    next: dict[int, int] = field(default_factory=dict)
    taken: Counter = field(default_factory=Counter)
    bytes: Counter = field(default_factory=Counter)


class FormatAutomaton:
    """A probabilistic automaton inferred from strings by merging compatible prefix-tree states."""

    def __init__(self, strings: Iterable[bytes], doubt: float = 0.05) -> None:
        self.states = [State()]
        self._doubt = math.sqrt(0.5 * math.log(2 / doubt))
        for string in strings:
            at = 0
            for byte in string:
                kind = _CLASS_OF[byte]
                self.states[at].passed += 1
                self.states[at].taken[kind] += 1
                self.states[at].bytes[byte] += 1
                if kind not in self.states[at].next:
                    self.states[at].next[kind] = len(self.states)
                    self.states.append(State())
                at = self.states[at].next[kind]
            self.states[at].passed += 1
            self.states[at].ended += 1
        self._fold()
        self._steps = [self._weigh(state, i) for i, state in enumerate(self.states)]
        self._ends = [math.log2((state.ended + 1 / len(_CLASSES)) / (state.passed + 1)) for state in self.states]

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        """Whether two shares differ by more than chance explains (Hoeffding's bound)."""
        return bool(n and m) and abs(a / n - b / m) > self._doubt * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            x, y = (self.states[i] for i in pairs.pop())
            if self._differ(x.ended, x.passed, y.ended, y.passed):
                return False
            if any(self._differ(x.bytes[b], x.passed, y.bytes[b], y.passed) for b in x.bytes.keys() | y.bytes.keys()):
                return False
            for kind in x.next.keys() | y.next.keys():
                if self._differ(x.taken[kind], x.passed, y.taken[kind], y.passed):
                    return False
                if kind in x.next and kind in y.next:
                    pairs.append((x.next[kind], y.next[kind]))
        return True

    def _merge(self, kept: int, gone: int) -> None:
        """Add the subtree of ``gone`` to the states that its strings reach from ``kept``."""
        pairs = [(kept, gone)]
        while pairs:
            x, y = (self.states[i] for i in pairs.pop())
            x.passed += y.passed
            x.ended += y.ended
            x.taken.update(y.taken)
            x.bytes.update(y.bytes)
            for kind, child in y.next.items():
                if kind in x.next:
                    pairs.append((x.next[kind], child))
                else:
                    x.next[kind] = child

    def _fold(self) -> None:
        settled, waiting = [0], deque((0, kind) for kind in sorted(self.states[0].next))
        while waiting:
            parent, kind = waiting.popleft()
            state = self.states[parent].next[kind]
            if state in settled:
                continue
            like = next((s for s in settled if self._compatible(s, state)), None)
            if like is None:
                settled.append(state)
                waiting.extend((state, k) for k in sorted(self.states[state].next))
            else:
                self.states[parent].next[kind] = like
                self._merge(like, state)
                known = {*waiting}
                waiting.extend((s, k) for s in settled for k in sorted(self.states[s].next)
                               if self.states[s].next[k] not in settled and (s, k) not in known)
        renamed = {s: i for i, s in enumerate(settled)}
        self.states = [State(s.passed, s.ended, {k: renamed[c] for k, c in s.next.items()}, s.taken, s.bytes)
                       for s in (self.states[i] for i in settled)]

    @staticmethod
    def _weigh(state: State, at: int) -> dict[int, tuple[float, int]]:
        """The bits of each next character and the state it leads to, with one unseen string here and each character of a kind seen once more."""
        return {byte: (math.log2((state.taken[kind] + 1 / len(_CLASSES)) / (state.passed + 1)
                                 * (state.bytes[byte] + 1) / (state.taken[kind] + len(_CLASSES[kind]))), state.next.get(kind, at))
                for byte, kind in _CLASS_OF.items()}

    def bits(self, string: bytes) -> float:
        """The logarithm (base 2) of the likelihood that a string is this one and ends where it does."""
        total, at = 0.0, 0
        for byte in string:
            bits, at = self._steps[at][byte]
            total += bits
        return total + self._ends[at]


@dataclass(frozen=True)
class CredentialFormats:
    """Automata of labelled credentials by kind, and one of ordinary runs."""

    formats: dict[str, FormatAutomaton]
    ordinary: FormatAutomaton

    def gain(self, string: bytes) -> float:
        """Bits for each character by which the best format beats ordinary text."""
        if not self.formats:
            return -math.inf
        return (max(f.bits(string) for f in self.formats.values()) - self.ordinary.bits(string)) / len(string)


def _known_spans(text: bytes, has_assign: bool, hex_runs: list[tuple[int, int]], upper_runs: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Spans of the known patterns as ``start, kind, end`` in bytes."""
    found = [(a, 2, b) for a, b in hex_runs]
    for a, b in upper_runs:
        at = text.find(b"AKIA", a, b)
        if at >= 0 and b - at >= _LEAST_ACCESS:
            found.append((at, 1, b))
    if has_assign:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= _LEAST_VALUE]
    return found


def _by_text(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int) -> dict[int, list[tuple[int, int]]]:
    """Runs of at least ``least`` bytes by text, relative to its start."""
    long = ends - starts >= least
    found: dict[int, list[tuple[int, int]]] = {}
    starts, ends = starts[long], ends[long]
    owner = np.searchsorted(offsets, starts, side="right") - 1
    for i, a, b in zip(owner.tolist(), (starts - offsets[owner]).tolist(), (ends - offsets[owner]).tolist()):
        found.setdefault(i, []).append((a, b))
    return found


def _candidates(column: pa.Array) -> Iterator[tuple[int, bytes, list[tuple[int, int, int]], list[tuple[int, int]]]]:
    """Each text that may hold secrets: its row, bytes, spans of known patterns, and other long runs of key characters."""
    data, offsets = text_bytes(column)
    hexes, uppers, keys = (_by_text(offsets, *runs(data, offsets, member), least)
                           for member, least in ((_HEX, _LEAST_HEX), (_UPPER, _LEAST_ACCESS), (_KEY, _LEAST_RUN)))
    lower, named = data.tobytes().lower(), set()
    for word in _ASSIGN_WORDS:
        at = lower.find(word)
        while at >= 0:
            row = int(np.searchsorted(offsets, at, side="right")) - 1
            named.add(row)
            at = lower.find(word, int(offsets[row + 1]))
    for row in sorted(named | hexes.keys() | uppers.keys() | keys.keys()):
        text = data[offsets[row]:offsets[row + 1]].tobytes()
        known = _known_spans(text, row in named, hexes.get(row, []), uppers.get(row, []))
        yield row, text, known, [(a, b) for a, b in keys.get(row, []) if not any(a < e and s < b for s, _, e in known)]


def learn_formats(documents: DataFrame, max_documents: int = SAMPLE_DOCUMENTS, max_strings: int = SAMPLE_STRINGS,
                  max_characters: int = SAMPLE_CHARACTERS) -> CredentialFormats:
    """Infer credential formats from a bounded number of strings.

    Strings that the known patterns find in any document are the labelled credentials. Other long runs are ordinary text, taken
    from about ``max_documents`` documents, chosen by a hash of the text. Learns from at most ``max_strings`` distinct strings
    of each kind with ``max_characters`` together, none of them longer than a twentieth of that. Without any credential the model knows no format.
    """
    share = max_documents / max(documents.count(), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found: list[tuple[str, str]] = []
            sampled = batch.column(1).to_pylist()
            for row, text, known, others in _candidates(batch.column(0)):
                for start, kind, end in known:
                    value = _ASSIGN.match(text, start)[1] if kind == 0 else text[start:end]
                    found.append((KINDS[kind], value.decode()))
                if sampled[row]:
                    found += [("", text[a:b].decode()) for a, b in others]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.string()), pa.array([v for _, v in found], pa.string())],
                                             ["kind", "value"])

    sampled = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)
    found = documents.select("text", sampled.alias("sampled")).mapInArrow(run, "kind string, value string")
    strings = written(found.where(F.length("value") <= max_characters // 20).distinct(), "credential-strings")  # read once for each kind
    order = [F.xxhash64("value"), F.col("value")]
    sofar = F.sum(F.length("value")).over(W.partitionBy("kind").orderBy(*order))  # over max_strings rows
    by_kind = {k: strings.where(F.col("kind") == k).orderBy(*order).limit(max_strings).withColumn("sofar", sofar)
               .where(F.col("sofar") <= max_characters).drop("sofar") for k in ("", *KINDS[:3])}
    chosen = by_kind[""].unionAll(by_kind[KINDS[0]]).unionAll(by_kind[KINDS[1]]).unionAll(by_kind[KINDS[2]]).collect()
    values: dict[str, list[bytes]] = {}
    for kind, value in chosen:
        values.setdefault(kind, []).append(value.encode())
    ordinary = FormatAutomaton(values.pop("", []))
    return CredentialFormats({k: FormatAutomaton(v) for k, v in values.items()}, ordinary)


def _all_spans(column: pa.Array, formats: CredentialFormats) -> Iterator[tuple[int, bytes, list[tuple[int, int, int]]]]:
    for row, text, known, others in _candidates(column):
        learned = [(a, 3, b) for a, b in others if formats.gain(text[a:b]) >= LEAST_GAIN]
        if spans := sorted(known + learned):
            yield row, text, spans


def find_secrets(documents: DataFrame, formats: CredentialFormats, text: str = "text") -> DataFrame:
    """Add ``secrets``, the spans of each whole text as an array of ``kind, start, end`` (characters, end exclusive).

    Spans are in order of start, then of :data:`KINDS`, and may overlap. The text is dropped and a column named
    ``secrets`` replaced; all other columns and all rows stay. A null or empty text has no spans (an empty array).
    """
    sent = documents.sparkSession.sparkContext.broadcast(formats)
    kept = [c for c in documents.columns if c.lower() not in (text.lower(), "secrets")]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text to scan"):
            rows: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for row, content, spans in _all_spans(batch.column(len(kept)), sent.value):
                before = np.concatenate([[0], np.cumsum((np.frombuffer(content, np.uint8) & 0xC0) != 0x80)])  # characters up to each byte
                rows[row] = [{"kind": KINDS[k], "start": int(before[a]), "end": int(before[b])} for a, k, b in spans]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, pa.list_(span))], [*kept, "secrets"])

    schema = T.StructType([*(documents.schema[c] for c in kept),
                           T.StructField("secrets", T.ArrayType(T.StructType([T.StructField("kind", T.StringType()),
                                         T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))])
    return documents.select(*(documents[c] for c in kept), documents[text].alias("text to scan")).mapInArrow(run, schema)


def redact_secrets(documents: DataFrame, formats: CredentialFormats, text: str = "text") -> DataFrame:
    """Put :data:`REDACTED` in place of each secret; overlapping spans become one. All columns and rows stay, nulls too."""
    sent = documents.sparkSession.sparkContext.broadcast(formats)
    place = documents.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            changed = {}
            for row, content, spans in _all_spans(batch.column(place), sent.value):
                parts, at = [], 0
                for start, _, end in spans:
                    if start >= at:
                        parts += [content[at:start], REDACTED.encode()]
                    at = max(at, end)
                changed[row] = b"".join([*parts, content[at:]]).decode()
            if changed:
                texts = batch.column(place).to_pylist()
                for row, content in changed.items():
                    texts[row] = content
                batch = batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))
            yield batch

    return documents.mapInArrow(run, documents.schema)
