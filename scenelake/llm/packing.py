"""Pack documents into training sequences of a fixed number of tokens.

Documents become token ids with an end mark; only those longer than a sequence are cut. A
grouping genetic algorithm packs the pieces: a solution is a list of bins, crossover injects
whole well-filled bins of one parent into another, drops the bins that now hold a piece
twice, and puts displaced pieces where they fit best. Pieces are dealt to islands of a few
thousand that evolve side by side on the executors. Between rounds each island passes its
best bins, as lists of piece lengths, to the next one, which forms them from its own pieces.

Null texts count as empty and take one token, the end mark. Repeated rows are packed one by
one. An empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import functools
import os
import random
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.session import ship_package, work_folder

CAPACITY = 1024
END = 2
ISLAND = 4000
ELITE = 64
POPULATION = 4
GENERATIONS = 12

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

# The split of byte-level BPE, for texts of these Latin characters; others go to the
# tokenizer whole, as do texts that may spell a special token.
_OTHER = re.compile("[^\\x00-~¡-ɏ]")
_L, _N = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"
_S = "\\t-\\r "  # Python's \\s would also take the separators U+001C to U+001F
_PART = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
_REMEMBERED = 1_000_000


class _Words(dict):
    """Token ids of single words, worked out once."""

    def __init__(self, vocabulary: dict[str, int]):
        import tiktoken

        # Byte-level vocabularies spell bytes as printable characters: those that print as
        # themselves, then the others in order from code point 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        spelled = {chr(b): b for b in plain}
        spelled |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(spelled[c] for c in word): i for word, i in vocabulary.items()}
        self.of_word = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = array("I", self.of_word(word)).tobytes()
        return ids


class Encoder:
    """Token ids of texts as 32-bit numbers, as the tokenizer gives them."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.words = _Words({w: i for w, i in self.tokenizer.get_vocab().items() if w not in special})

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        for text in texts:
            if not text:
                yield b""
            elif "<|" in text or not text.isascii() and _OTHER.search(text):
                yield array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
            else:
                if len(self.words) > _REMEMBERED:
                    self.words.clear()
                yield b"".join(map(self.words.__getitem__, _PART.findall(text)))


@functools.lru_cache(2)
def encoder(path: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, and the ids if asked for.
    Of a long document the first piece takes what doesn't fill a sequence."""
    ship_package(docs.sparkSession)
    end = np.array([END], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(tokenizer)
        for batch in batches:
            rows: list[tuple] = []
            for doc, ids in zip(batch.column(0).to_pylist(), code.encode(batch.column(1).to_pylist()), strict=True):
                ids += end
                n, at, k = len(ids) // 4, 0, 0
                while at < n:
                    length = (n - at - 1) % capacity + 1
                    own = ids[4 * at : 4 * (at + length)]
                    rows.append((doc, k, at, length, zlib.crc32(own), *([np.frombuffer(own, "<u4")] * with_ids)))
                    at, k = at + length, k + 1
            columns = list(zip(*rows, strict=True)) or [()] * (5 + with_ids)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=False)], names[: len(columns)]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + ", ids array<long>" * with_ids)


class Packing:
    """Bins of piece numbers with the tokens that each holds; more, fuller bins are worth more."""

    def __init__(self, bins: list[list[int]], fill: list[int]):
        self.bins, self.fill = bins, fill
        self.worth = (-len(bins), sum(f * f for f in fill))


def best_fit(order: list[int], sizes: list[int], capacity: int, bins: list[list[int]] = (), fill: list[int] = ()) -> Packing:
    """Put each piece into the open bin that it fills best, or else into a new one."""
    bins, fill = list(bins), list(fill)
    shared = len(bins)  # these lists belong to a parent until a piece goes in
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = 0  # bit r: a bin with r free tokens is open
    for i, f in enumerate(fill):
        if f < capacity:
            open_bins[capacity - f].append(i)
            mask |= 1 << (capacity - f)
    for k in order:
        size = sizes[k]
        if fits := mask >> size:
            free = size + (fits & -fits).bit_length() - 1
            i = open_bins[free].pop()
            if not open_bins[free]:
                mask &= ~(1 << free)
            if i < shared:
                bins[i] = [*bins[i], k]
            else:
                bins[i].append(k)
            fill[i] += size
        else:
            free, i = capacity, len(bins)
            bins.append([k])
            fill.append(size)
        if free > size:
            open_bins[free - size].append(i)
            mask |= 1 << (free - size)
    return Packing(bins, fill)


def _cross(a: Packing, b: Packing, sizes: list[int], order: list[int], capacity: int, chance: random.Random) -> Packing:
    """The well-filled bins of ``b`` go into ``a`` whole; bins of ``a`` that share a piece with
    them go, and the pieces left over find their best place."""
    taken = [i for i, f in enumerate(b.fill) if f >= capacity - 4 and chance.random() < 0.7]
    held = bytearray(len(sizes))
    for i in taken:
        for k in b.bins[i]:
            held[k] = 1
    kept = [i for i, f in enumerate(a.fill) if f > capacity - 16 and not any(held[k] for k in a.bins[i])]
    for i in kept:
        for k in a.bins[i]:
            held[k] = 1
    bins = [b.bins[i] for i in taken] + [a.bins[i] for i in kept]
    fill = [b.fill[i] for i in taken] + [a.fill[i] for i in kept]
    return best_fit([k for k in order if not held[k]], sizes, capacity, bins, fill)


def _from_patterns(patterns: list[tuple[int, ...]], sizes: list[int]) -> list[list[int]]:
    """Bins with the lengths that other islands passed on, as far as own pieces allow."""
    free: dict[int, list[int]] = {}
    for k, size in enumerate(sizes):
        free.setdefault(size, []).append(k)
    bins = []
    for pattern in patterns:
        if all(len(free.get(s, ())) >= pattern.count(s) for s in set(pattern)):
            bins.append([free[s].pop() for s in pattern])
    return bins


def evolve(sizes: list[int], capacity: int, guests: list[tuple[int, ...]], seed: int, start: list[list[int]] | None = None) -> list[list[int]]:
    """Bins of piece numbers; the search ends early once no packing can have fewer bins."""
    chance, least = random.Random(seed), -(-sum(sizes) // capacity)
    order = sorted(range(len(sizes)), key=lambda k: -sizes[k])
    best = Packing(start, [sum(sizes[k] for k in b) for b in start]) if start else best_fit(order, sizes, capacity)
    if len(best.bins) <= least:
        return best.bins
    people = [best]
    if guests:
        bins = _from_patterns(guests, sizes)
        held = {k for b in bins for k in b}
        people.append(best_fit([k for k in order if k not in held], sizes, capacity, bins, [sum(sizes[k] for k in b) for b in bins]))
    while len(people) < POPULATION:
        loose = sorted(order, key=lambda k: -sizes[k] * chance.uniform(0.9, 1.0))
        people.append(best_fit(loose, sizes, capacity))
    for _ in range(GENERATIONS):
        a, b = chance.sample(people, 2)
        people.append(_cross(a, b, sizes, order, capacity, chance))
        people.sort(key=lambda p: p.worth, reverse=True)
        people.pop()
        if len(people[0].bins) <= least:
            break
    return people[0].bins


def pack(parts: DataFrame, capacity: int = CAPACITY, rounds: int = 2) -> DataFrame:
    """Add sequence_id and offset to rows with a length of at most ``capacity``."""
    spark = parts.sparkSession
    ship_package(spark)
    folder = work_folder(spark, "pieces")
    parts.write.parquet(folder)
    parts = spark.read.schema(parts.schema).parquet(folder)
    names = [c for c in parts.columns if c not in ("island", "bin")]
    # a full piece is a sequence of its own, with a number below those of the islands
    full_pieces = parts.where(F.col("length") >= capacity).select(*names, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    parts = parts.where(F.col("length") < capacity)
    islands = max(1, parts.count() // ISLAND)
    # equal rows may share an island: each row is still a piece of its own
    state = parts.select(*names, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(islands)).alias("island"), F.lit(-1).cast("long").alias("bin"))

    def live(key: tuple, own: pd.DataFrame, guests: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["doc_id", "piece"], ignore_index=True)
        start = [list(map(int, g)) for b, g in own.groupby("bin").indices.items() if b >= 0]
        patterns = [tuple(p) for p in guests["lengths"]]
        bins = evolve(own["length"].tolist(), capacity, patterns, int(key[0]), start or None)
        number = np.zeros(len(own), np.int64)
        for i, b in enumerate(bins):
            number[b] = i
        return own.assign(bin=number)

    elites = spark.createDataFrame([], "island long, lengths array<long>")
    for k in range(rounds):
        state = state.groupBy("island").cogroup(elites.groupBy("island")).applyInPandas(live, state.schema)
        folder = work_folder(spark, "islands")
        state.write.parquet(folder)
        state = spark.read.schema(state.schema).parquet(folder)
        if k + 1 < rounds:
            full = state.groupBy("island", "bin").agg(F.sort_array(F.collect_list("length")).alias("lengths"), F.sum("length").alias("fill"))
            elites = (
                full.where((F.col("fill") == capacity) & (F.size("lengths") > 1))
                .groupBy("island").agg(F.slice(F.sort_array(F.collect_set("lengths"), False), 1, ELITE).alias("best"))
                .select(F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.explode("best").alias("lengths"))
            )

    def place(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("bin", kind="stable", ignore_index=True)
        return own.assign(offset=own.groupby("bin")["length"].cumsum() - own["length"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in state.schema)
    placed = state.groupBy("island").applyInPandas(place, kinds + ", offset long")
    return placed.select(*names, F.expr("(island << 32) + bin").alias("sequence_id"), "offset").union(full_pieces)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document of the folder, packed into sequences. ``tokenizer`` is a tokenizer file."""
    return pack(pieces(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer or default_tokenizer()))
