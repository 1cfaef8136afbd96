"""Words and hashes of many texts at once, as numpy work on Arrow buffers.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Texts stay UTF-8 bytes: the documents of an Arrow batch are cut into
blocks of a few megabytes, and every step is a handful of array operations on a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    return values


AS_WRITTEN, FOLDED = _byte_values(False), _byte_values(True)


@dataclass
class Block:
    """Some consecutive documents of a batch: rows ``first`` to ``last``, their bytes, and
    where each document begins in them (one more entry than documents)."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``most`` bytes; null counts as empty.
    A longer document forms a block of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if n == 0:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield Block(first, last, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def runs(solid: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes that don't cross documents: their starts, their ends, and
    for each document where its runs begin in these arrays."""
    if not len(solid):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    before, after = np.zeros_like(solid), np.zeros_like(solid)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    before[bounds[:-1][bounds[:-1] < len(solid)]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts = np.flatnonzero(solid & ~before)
    return starts, np.flatnonzero(solid & ~after) + 1, np.searchsorted(starts, bounds)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = 1 << int(n - 1).bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def prefix_sums(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which ``span_hashes`` takes the hash of any span."""
    up, _ = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they stand."""
    _, down = _powers_to(len(sums))
    return mixed((sums[ends] - sums[starts]) * down[starts])


def windows(hashes: np.ndarray, per_document: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words of a document, by first word: the hashes and
    the indexes of the first words."""
    owner = np.repeat(np.arange(len(per_document) - 1), np.diff(per_document))
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + count]
    whole = np.flatnonzero(owner[:count] == owner[n - 1 :])
    return mixed(total[whole]), whole


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur at least twice."""
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def per_document(mask_or_counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum over each document's part of an array."""
    sums = np.zeros(len(mask_or_counts) + 1, np.int64)
    np.cumsum(mask_or_counts, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def byte_grams(data: np.ndarray, n: int, buckets: int) -> np.ndarray:
    """The bucket of the ``n`` bytes (4 at most) that begin at each position; the last
    positions are padded with spaces. ``buckets`` is a power of two."""
    padded = np.concatenate([data, np.full(n - 1, 32, np.uint8)])
    gram = np.zeros(len(data), np.uint32)
    for k in range(n):
        gram = (gram << np.uint32(8)) | padded[k : k + len(data)]
    return (gram * np.uint32(2654435761)) >> np.uint32(32 - (buckets.bit_length() - 1))
