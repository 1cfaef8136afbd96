"""Fingerprints that tell how much two texts have in common.

Prefix hashes are polynomials of a text's first bytes, modulo a prime. From the prefix hashes at
two places follows the hash of the span between them, so that any spans of two texts are compared
without reading them, and a binary search finds how far two texts agree from given places on.

With the hashes at all places this is exact. A fingerprint keeps only some: those at up to 16 even
steps, which tell how far two texts begin alike, and those at up to 24 marks, places chosen by the
bytes before them. Equal passages have equal marks wherever they stand. The likeness of two texts
is the share of the longer one that lies in their common beginning or in spans between marks that
both have. Steps and marks double their distance with a text's length, and texts of different
lengths are compared at the steps and marks of the longer one.

A null text counts as empty. Equal texts have equal fingerprints and a likeness of 1, an empty
text has a likeness of 0 to all others. Rows are fingerprinted one by one, so repeated rows,
empty tables and other columns need no care.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scenelake.llm import words
from scenelake.session import ship_package

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 69_621)  # two polynomials, so that different spans hardly ever agree
BACK = [pow(base, -1, PRIME) for base in BASES]
WINDOW = 16  # bytes before a place that decide whether it is a mark
STEPS, MARKS = 16, 24
ADDED_UP = 1 << 24  # numbers below 2**40 whose sum fits 64 bits

HEAD = np.dtype([("size", "<u4"), ("level", "<u4")])
STEP = np.dtype([("first", "<u4"), ("second", "<u4")])
MARK = np.dtype([("key", "<u4"), ("at", "<u4"), ("first", "<u4"), ("second", "<u4")])

_tables: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a number modulo the prime, or some more."""
    have = _tables.get(base, np.ones(1, np.uint64))
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), PRIME)) % np.uint64(PRIME)])
    _tables[base] = have
    return have


def prefix_hashes(data: np.ndarray, which: int) -> np.ndarray:
    """The hash of the first 0, 1, 2, ... bytes under one of the two polynomials, up to multiples
    of the prime."""
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = (data + np.uint64(1)) * powers(BASES[which], len(data))[: len(data)]
    for a in range(0, len(data), ADDED_UP):
        terms[a] += sums[a] % np.uint64(PRIME)
        np.cumsum(terms[a : a + ADDED_UP], out=sums[a + 1 : a + 1 + ADDED_UP])
    return sums


class Prefixes:
    """Prefix hashes of one text at some of its places, the first and last included."""

    def __init__(self, at: Sequence[int], first: Sequence[int], second: Sequence[int]):
        self.at, self.sums = at, (first, second)

    @classmethod
    def of(cls, text: bytes) -> Prefixes:
        """All prefix hashes of a text."""
        data = np.frombuffer(text, np.uint8)
        return cls(range(len(data) + 1), *((prefix_hashes(data, k) % np.uint64(PRIME)).tolist() for k in range(2)))

    def same(self, i: int, j: int, other: Prefixes, k: int, m: int) -> bool:
        """Whether the span between places ``i`` and ``j`` equals the other text's between ``k`` and ``m``."""
        if self.at[j] - self.at[i] != other.at[m] - other.at[k]:
            return False
        ahead = other.at[k] - self.at[i]
        for base, back, own, theirs in zip(BASES, BACK, self.sums, other.sums, strict=True):
            shift = pow(base if ahead >= 0 else back, abs(ahead), PRIME)
            if ((own[j] - own[i]) * shift - theirs[m] + theirs[k]) % PRIME:
                return False
        return True

    def agreement(self, i: int, other: Prefixes, k: int) -> int:
        """For how many places the two texts agree from places ``i`` and ``k`` on."""
        few, many = 0, min(len(self.at) - i, len(other.at) - k) - 1
        while few < many:
            half = (few + many + 1) // 2
            if self.same(i, i + half, other, k, k + half):
                few = half
            else:
                many = half - 1
        return few


def _window_keys(data: np.ndarray) -> np.ndarray:
    """A hash of the WINDOW bytes before each place from WINDOW on."""
    keys, width = words.AS_WRITTEN[data], 1
    while width < WINDOW:
        keys = keys[:-width] * np.uint64(0xD6E8FEB86659FD93 + width * 2) + keys[width:]
        width *= 2
    return words.mixed(keys)


def _level(size: np.ndarray, most: int) -> np.ndarray:
    """How often the distance of places doubles so that at most ``most`` of them fit in a text."""
    return np.ceil(np.log2(np.maximum(size / most, 1))).astype(np.int64)


def _marks(b: words.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The marks of a block's documents: document, place in the block, key; and each one's level."""
    size = np.diff(b.bounds)
    level = np.maximum(_level(size, MARKS) - 1, 0)
    if len(b.data) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), level
    keys = _window_keys(b.data)
    mask = (np.uint64(1) << level.astype(np.uint64)) - np.uint64(1)
    at = np.flatnonzero(keys & np.repeat(mask, size)[WINDOW - 1 :] == 0) + WINDOW
    doc = np.searchsorted(b.bounds, at, "left") - 1
    whole = (at - WINDOW >= b.bounds[doc]) & (at < b.bounds[doc + 1])
    at, doc = at[whole], doc[whole]
    while (many := np.bincount(doc, minlength=len(size)) > MARKS).any():
        level[many] += 1
        stays = keys[at - WINDOW] & ((np.uint64(1) << level[doc].astype(np.uint64)) - np.uint64(1)) == 0
        at, doc = at[stays], doc[stays]
    return doc, at, keys[at - WINDOW] & np.uint64(0xFFFFFFFF), level


def fingerprints(texts: pa.Array) -> list[str]:
    """One fingerprint per text."""
    out: list[str] = []
    for b in words.blocks(texts):
        n, size = len(b.bounds) - 1, np.diff(b.bounds)
        sums = [prefix_hashes(b.data, k) for k in range(2)]

        def filled(kind: np.dtype, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
            """Rows with the hashes from a document's beginning to a place."""
            rows = np.zeros(len(doc), kind)
            for k, name in enumerate(("first", "second")):
                back = powers(BACK[k], len(b.data) + 1)[b.bounds[doc]]
                rows[name] = (sums[k][at] - sums[k][b.bounds[doc]]) % np.uint64(PRIME) * back % np.uint64(PRIME)
            return rows

        step = 1 << _level(size, STEPS)
        many = size // step + 1  # the last one is the end
        doc = np.repeat(np.arange(n), many)
        k = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many) + 1
        steps, own_steps = filled(STEP, doc, b.bounds[doc] + np.minimum(k * step[doc], size[doc])), np.append(0, np.cumsum(many))

        doc, at, keys, level = _marks(b)
        marks, own_marks = filled(MARK, doc, at), np.searchsorted(doc, np.arange(n + 1))
        marks["key"], marks["at"] = keys, at - b.bounds[doc]
        head = np.zeros(n, HEAD)
        head["size"], head["level"] = size, level
        for i in range(n):
            parts = head[i : i + 1], steps[own_steps[i] : own_steps[i + 1]], marks[own_marks[i] : own_marks[i + 1]]
            out.append(base64.b64encode(b"".join(p.tobytes() for p in parts)).decode())
    return out


class Fingerprint:
    """A fingerprint read back: the text's size, its steps' hashes and its marks."""

    def __init__(self, written: str):
        raw = base64.b64decode(written)
        self.size, self.level = np.frombuffer(raw, HEAD, 1)[0].tolist()
        self.step = 1 << int(_level(np.array(self.size), STEPS))
        many = self.size // self.step + 1
        self.steps = np.frombuffer(raw, STEP, many, HEAD.itemsize).tolist()
        self.marks = np.frombuffer(raw, MARK, -1, HEAD.itemsize + many * STEP.itemsize)

    def places(self, level: int) -> tuple[list[int | None], Prefixes]:
        """Keys and prefix hashes at the beginning, the marks of a level, and the end."""
        rows = self.marks[self.marks["key"] & ((1 << level) - 1) == 0]
        hashes = ([0, *rows[name].tolist(), end] for name, end in zip(("first", "second"), self.steps[-1], strict=True))
        return [None, *rows["key"].tolist()], Prefixes([0, *rows["at"].tolist(), self.size], *hashes)

    def beginning(self, other: Fingerprint) -> int:
        """How many bytes the two texts have in common before they differ, in whole steps."""
        step = max(self.step, other.step)
        own, theirs = (f.steps[step // f.step - 1 : f.size // f.step : step // f.step] for f in (self, other))
        return step * bisect_left(range(min(len(own), len(theirs))), True, key=lambda k: own[k] != theirs[k])


def likeness(one: str, other: str) -> float:
    """The share of the longer text that both have in common, as far as fingerprints tell."""
    if one == other:
        return 1.0
    a, b = Fingerprint(one), Fingerprint(other)
    level = max(a.level, b.level)
    (keys, own), (other_keys, theirs) = a.places(level), b.places(level)
    found: dict[int | None, list[int]] = {}
    for k, key in enumerate(other_keys):
        found.setdefault(key, []).append(k)
    common = reached = a.beginning(b)
    i = 0
    while i < len(keys):
        further = max((own.agreement(i, theirs, k) for k in found.get(keys[i], ())), default=0)
        end = own.at[i + further]
        common += max(0, end - max(reached, own.at[i]))
        reached, i = max(reached, end), i + max(further, 1)
    return min(1.0, common / max(a.size, b.size))


def with_fingerprints(df: DataFrame, columns: dict[str, str], alike: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns by their fingerprints, under the names that ``columns`` gives them.
    ``alike`` names further columns, each for the likeness of two of these fingerprints."""
    ship_package(df.sparkSession)
    pairs = alike or {}
    names = [columns.get(c, c) for c in df.columns]
    kinds = ["string" if c in columns else f.dataType.simpleString() for c, f in zip(df.columns, df.schema, strict=True)]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {columns[c]: fingerprints(batch.column(c)) for c in columns}
            out = [pa.array(found[n], pa.string()) if c in columns else batch.column(c) for c, n in zip(batch.schema.names, names, strict=True)]
            out += [pa.array(map(likeness, found[a], found[b]), pa.float64()) for a, b in pairs.values()]
            yield pa.RecordBatch.from_arrays(out, [*names, *pairs])

    listed = [*zip(names, kinds, strict=True), *((n, "double") for n in pairs)]
    return df.mapInArrow(replace, ", ".join(f"`{n}` {k}" for n, k in listed))
