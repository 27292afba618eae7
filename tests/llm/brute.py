"""Plain re-statements of what the corpus operators return, one text at a time."""

from __future__ import annotations

import hashlib
import re

KINDS = ("assign", "access", "hex", "format")


def lower(text: str | None) -> str:
    """A-Z as a-z, other letters as they are."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def known_secrets(text: str | None) -> list[tuple[int, int, int]]:
    text = text or ""
    assign = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def phrase_places(text: str | None) -> list[tuple[int, str]]:
    found = []
    own = words(text)
    for phrase, label in (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")):
        parts = phrase.split()
        found += [(i, label) for i in range(len(own)) if own[i:i + len(parts)] == parts]
    return found


def contamination(text: str | None, items: list[tuple[int, str | None]], window: int = 13) -> tuple[int, int, list[str]]:
    """Words, words hit, and the ids of the items found."""
    own = words(text)
    places: dict[tuple[str, ...], list[int]] = {}
    lengths = {min(window, len(words(t))) for _, t in items} - {0}
    for n in lengths:
        for i in range(len(own) - n + 1):
            places.setdefault(tuple(own[i:i + n]), []).append(i)
    hit, ids = set(), set()
    for item_id, item in items:
        parts = words(item)
        n = min(window, len(parts))
        for i in range(len(parts) - n + 1 if n else 0):
            for at in places.get(tuple(parts[i:i + n]), []):
                hit.update(range(at, at + n))
                ids.add(str(item_id))
    return len(own), len(hit), sorted(ids)


def near_items(text: str | None, items: list[tuple[int, str | None]], window: int = 13) -> list[str]:
    """The ids of items of which a passage stands in the text with at most one word in six missing, and as many shifted."""
    places: dict[str, list[int]] = {}
    for at, word in enumerate(words(text)):
        places.setdefault(word, []).append(at)
    ids = set()
    for item_id, item in items:
        parts = words(item)
        n = min(window, len(parts))
        edits, by_shift = n // 6, {}
        for place, word in enumerate(parts):
            for at in places.get(word, []):
                for least in range(at - place - edits, at - place + 1):
                    by_shift.setdefault(least, set()).add(place)
        if any(len(own) >= n - edits and any(len(own & {*range(i, i + n)}) >= n - edits for i in range(len(parts) - n + 1)) for own in by_shift.values()):
            ids.add(str(item_id))
    return sorted(ids)


def shingles(text: str | None, k: int = 5) -> frozenset[tuple[str, ...]]:
    own = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if not own:
        return frozenset()
    return frozenset(tuple(own[i:i + k]) for i in range(max(1, len(own) - k + 1)))


def similar_groups(texts: dict[int, str | None]) -> dict[int, int]:
    """The smallest id reachable from each text over pairs that share at least 80 of 100 shingles."""
    sets = {i: shingles(t) for i, t in texts.items()}
    owners: dict[tuple[str, ...], list[int]] = {}
    for i, own in sets.items():
        for shingle in own:
            owners.setdefault(shingle, []).append(i)
    group = {i: i for i in texts}

    def root(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    tried = set()
    for ids in owners.values():
        for a in ids:
            for b in ids:
                if a < b and (a, b) not in tried:
                    tried.add((a, b))
                    if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                        x, y = sorted((root(a), root(b)))
                        group[y] = x
    return {i: root(i) for i in texts}
