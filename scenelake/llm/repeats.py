"""Remove passages that already stand earlier in the corpus.

Every string of 100 bytes that also begins earlier (in a document with a smaller id, or before
in the same one) is cut out. The text is parsed into phrases at triggers, the rolling hashes
that are smallest within reach, so equal strings lie in phrases with equal triggers wherever
they stand. The phrases of all documents form a dictionary: phrases that are equal as a whole
are settled by their order in the corpus alone, without their text. Only where a trigger has
different phrases, at the edges of repeated passages, are suffixes of these phrases sorted to
find the strings that they share.

Null and short texts have no such string and stay whole, as do rows without an id. Of repeated
texts the first stays. Rows that share an id are one document: what is cut from one is cut from
all. An empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.llm import words
from scenelake.session import ship_package, work_folder

LENGTH = 100
GRAM = 32  # bytes under one rolling hash
REACH = LENGTH - GRAM + 1  # hashes within a string
STRINGS_AT_ONCE = 2 << 20

PHRASES = "trigger long, phrase long, doc_id long, first int, last int, loops boolean"
SPANS = "doc_id long, first int, last int"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, values[-1])]).reshape(-1, width)
    ahead = pick.accumulate(padded, axis=1).ravel()
    back = pick.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[:n], ahead[width - 1 : width - 1 + n])


def phrases(data: np.ndarray, sums: np.ndarray, begin: int, end: int) -> tuple[np.ndarray, ...]:
    """Phrases of one document: trigger, hash of the whole phrase, the first and last start of
    its strings, and whether its trigger comes back within it (its strings may repeat)."""
    grams = words.span_hashes(sums, np.arange(begin, end - GRAM + 1), np.arange(begin + GRAM, end + 1))
    least = _sliding(grams, REACH, np.minimum)
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    last = np.append(first[1:], len(least)) - 1
    whole = words.span_hashes(sums, begin + first, begin + last + LENGTH) + (last - first).astype(np.uint64)
    # where a hash is the smallest of some string; two such places in a phrase make a loop
    edge = np.zeros(REACH - 1, np.uint64)
    at = np.flatnonzero(grams == _sliding(np.concatenate([edge, least, edge]), REACH, np.maximum))
    twice = at[1:][grams[at[1:]] == grams[at[:-1]]]
    loops = np.searchsorted(twice, last + REACH) > np.searchsorted(twice, first)
    return least[first], whole, first, last, loops


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for b in words.blocks(batch.column(1)):
            sums = words.prefix_sums(b.data, words.AS_WRITTEN)
            found = [(i, phrases(b.data, sums, b.bounds[i], b.bounds[i + 1])) for i in np.flatnonzero(np.diff(b.bounds) >= LENGTH)]
            if found:
                trigger, whole, first, last, loops = (np.concatenate([f[1][k] for f in found]) for k in range(5))
                doc = np.repeat(ids[b.first : b.last][[f[0] for f in found]], [len(f[1][0]) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(trigger.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(doc),
                        pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(loops),
                    ],
                    [f.split()[0] for f in PHRASES.split(", ")],
                )


def _differs(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before in one of the columns."""
    return np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))


def _dictionary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle equal phrases: all but the first are repeats. Of triggers with several phrases,
    and of phrases with loops, the first copy is passed on to have its strings compared."""
    got = [b for b in batches if b.num_rows]
    if not got:
        return
    rows = pa.Table.from_batches(got)
    trigger, whole, doc, first, last, loops = (rows.column(k).to_numpy() for k in range(6))
    order = np.lexsort((first, doc, whole, trigger))
    order = order[_differs(trigger[order], whole[order], doc[order], first[order])]  # repeated rows count once
    trigger, whole, doc, first, last, loops = (x[order] for x in (trigger, whole, doc, first, last, loops))
    other, new = _differs(trigger), _differs(trigger, whole)
    group = np.cumsum(other) - 1
    several = np.bincount(group, new)[group] > 1
    open_ = new & (several | loops)
    keep = open_ | ~new
    yield pa.RecordBatch.from_arrays(
        [pa.array(x[keep]) for x in (doc, first, last, trigger, open_)], ["doc_id", "first", "last", "trigger", "open"]
    )


def _cut_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (c.to_pylist() for c in batch.columns)
        rows = [
            (p["trigger"], doc, p["first"], text[p["first"] : p["last"] + LENGTH])
            for doc, text, own in zip(*columns, strict=True) for p in own if p["last"] + LENGTH <= len(text)
        ]
        if rows:
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["trigger", "doc_id", "first", "phrase"]
            )


def ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The place of the ``length`` bytes from each position on among all such strings in
    order: a suffix array's ranks, by doubling the length that is compared."""
    rank, width = data.astype(np.uint64), 1
    while width < length:
        step = min(width, length - width)
        most = np.uint64(1 << 8 * width) if width < 8 else rank.max() + np.uint64(1)
        rank = rank[:-step] * most + rank[step:]
        width += step
        if width >= 8:
            rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
    return rank


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Order the suffixes of all phrases with equal triggers by their first LENGTH bytes, and
    equal ones by place in the corpus; all but the first of these are repeats."""
    got = [b for b in batches if b.num_rows]
    if not got:
        return
    rows = pa.Table.from_batches(got).sort_by([("trigger", "ascending"), ("doc_id", "ascending"), ("first", "ascending")])
    rows = rows.filter(pa.array(_differs(*(rows.column(k).to_numpy() for k in range(3)))))
    trigger, doc, first = (rows.column(k).to_numpy() for k in range(3))
    texts = rows.column(3).combine_chunks().cast(pa.large_binary())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    groups = np.append(np.flatnonzero(_differs(trigger)), len(trigger))
    g = 0
    while g < len(groups) - 1:
        stop = max(g + 1, int(np.searchsorted(bounds[groups], bounds[groups[g]] + STRINGS_AT_ONCE, "right")) - 1)
        a, z = groups[g], groups[stop]
        g = stop
        own = bounds[a : z + 1] - bounds[a]
        count = np.diff(own) - LENGTH + 1
        at = np.arange(count.sum()) + np.repeat(own[:-1] - np.append(0, np.cumsum(count)[:-1]), count)
        rank = ranks(data[bounds[a] : bounds[z]], LENGTH)[at]
        order = np.argsort(rank, kind="stable")
        again = np.zeros(len(at), bool)
        again[order[1:][rank[order[1:]] == rank[order[:-1]]]] = True
        starts, ends, _ = words.runs(again, np.append(0, np.cumsum(count)))
        owner = np.repeat(np.arange(a, z), count)
        base = first[owner] + at - own[owner - a]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[owner[starts]]), pa.array(base[starts].astype(np.int32)), pa.array(base[ends - 1].astype(np.int32))],
            ["doc_id", "first", "last"],
        )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            merged: list[list[int]] = []
            for span in sorted((s["first"], s["last"] + LENGTH) for s in spans or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            edges = [0, *(x for s in merged for x in s), len(text)]
            kept = b"".join(text[a:z] for a, z in zip(edges[::2], edges[1::2], strict=True))
            rows.append((doc, len(text), len(text) - len(kept), len(merged), kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, and the bytes ``kept``."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = docs.where("doc_id is not null").mapInArrow(_parse, PHRASES).repartition("trigger").mapInArrow(_dictionary, SPANS + ", trigger long, open boolean")
    folder = work_folder(spark, "phrases")
    found.write.parquet(folder)
    found = spark.read.schema(found.schema).parquet(folder)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    wanted = found.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("trigger", "first", "last")).alias("phrases"))
    shared = (
        texts.join(wanted, "doc_id").mapInArrow(_cut_phrases, "trigger long, doc_id long, first int, phrase binary")
        .repartition("trigger").mapInArrow(_compare, SPANS)
    )
    spans = (
        found.where("not open").select("doc_id", "first", "last").union(shared)
        .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document of the folder once repeated passages are removed."""
    out = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
