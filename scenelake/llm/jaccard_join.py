"""Link documents whose sets of word shingles overlap almost fully.

Equal sets are joined first, and one document stands for each. Two sets that are similar
enough share one of their first shingles in any order that is the same for all documents, so
documents meet in a block for each such shingle, and no link is lost. Shingles of widely shared
passages come last in that order, so such a passage alone brings few documents together. In a
block, shingles are hashed into groups and each
document is the point of its group counts; large sets have more groups. A tree of boxes over
these points bounds the overlap by the sum of the smaller coordinates, and cuts blocks into
groups without a possible link between them. Whole sets decide, first in the largest block of
each document. Most other blocks then hold one component only and need no check. The rest are
cut again, by finer counts, into groups with a possible link between two components, where
documents outside the group's main component meet all others. Large blocks are cut into parts,
where a few documents that go to every part join them up.

Null and empty texts have no words: they have an empty set and link with nothing. A text with
fewer words than a shingle is one shingle. Repeated rows link with each other. An empty table
gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.llm import words
from scenelake.llm.components import components
from scenelake.session import ship_package, work_folder

WORDS = 4
PERCENT = 85
PER_GROUP = 8  # shingles, at most, so that sets without a link have uneven counts
PER_FINE_GROUP = 2  # for documents that met without a link
LEAF = 16
PART = 400
LEADERS = 8
BROADCAST_MOST = 1_000_000  # documents with their largest block, 24 MB
COUNTED_AT_ONCE = 4_000_000  # shingles, 32 MB
COMMON_FROM = 4  # documents among those counted at once
COMMON_MOST = 500_000  # shingles that are put last, 8 MB with their counts

SETS = "doc_id long, n_shingles long, same1 long, same2 long, first array<long>, point binary"


def shingle_sets(b: words.Block, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each document of a block."""
    starts, ends, owned = words.runs(~words.SPACE[b.data], b.bounds)
    hashes = words.span_hashes(words.prefix_sums(b.data, words.FOLDED), starts, ends)
    keys, first = words.windows(hashes, owned, n)
    bounds = np.searchsorted(first, owned)
    for i in range(len(owned) - 1):
        if bounds[i] < bounds[i + 1]:
            yield np.unique(keys[bounds[i] : bounds[i + 1]])
        elif owned[i] < owned[i + 1]:
            whole = np.uint64(owned[i + 1] - owned[i])
            for h in hashes[owned[i] : owned[i + 1]]:
                whole = words.mixed(np.array([whole]))[0] ^ h
            yield words.mixed(np.array([whole]))
        else:
            yield np.zeros(0, np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def packed(shingles: np.ndarray) -> bytes:
    """The upper six bytes of each hash, which is what documents are compared by."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked(data: pa.Buffer | bytes) -> np.ndarray:
    short = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return np.pad(short, ((0, 0), (2, 0))).view("<u8").ravel()


def group_counts(shingles: np.ndarray, most: int = PER_GROUP) -> np.ndarray:
    """How many shingles fall into each group, ``most`` on average at most; twice the groups
    halve each one."""
    bits = max(6, (len(shingles) // most).bit_length())
    return np.bincount(shingles >> np.uint64(64 - bits), minlength=1 << bits).astype(np.uint8)


def _counted(sets: list[np.ndarray]) -> pa.RecordBatch:
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    common = counts >= COMMON_FROM
    return pa.RecordBatch.from_arrays([pa.array(shingles[common].view(np.int64)), pa.array(counts[common])], ["shingle", "n"])


def _shared(n: int):
    """Shingles that several of the documents counted at once have, with their number."""
    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = [], 0
        for batch in batches:
            for b in words.blocks(batch.column(0)):
                for s in shingle_sets(b, n):
                    sets.append(s)
                    size += len(s)
                if size >= COUNTED_AT_ONCE:
                    yield _counted(sets)
                    sets, size = [], 0
        if sets:
            yield _counted(sets)

    return shared


def common_shingles(docs: DataFrame, n: int, most: int = COMMON_MOST) -> tuple[np.ndarray, np.ndarray]:
    """The most widely shared shingles, ascending, and about how many documents have each.

    Whole levels of about equal counts are taken, from the top, as long as there are ``most``
    shingles at most. Which ones are found only decides how much work the join has."""
    counted = stored(docs.select("text").mapInArrow(_shared(n), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")), "common")
    level = F.floor(4 * F.log2("n"))
    least, total = None, 0
    for row in counted.groupBy(level.alias("level")).agg(F.count("*").alias("shingles")).orderBy(F.desc("level")).collect():
        total += row.shingles
        if total > most:
            break
        least = row.level
    found = counted.where(level >= least if least is not None else F.lit(False)).toArrow()
    shingles, counts = found["shingle"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], counts[order]


def first_shingles(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """As many of the rarest shingles as a similar set can't miss all of."""
    if not len(shingles):
        return shingles
    if len(common[0]):
        at = np.minimum(np.searchsorted(common[0], shingles), len(common[0]) - 1)
        shingles = shingles[np.argsort(np.where(common[0][at] == shingles, common[1][at], 0), kind="stable")]
    return shingles[: len(shingles) + 1 + -percent * len(shingles) // 100]


def _describe(n: int, percent: int, common: Broadcast):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in words.blocks(batch.column(1)):
                sets = list(shingle_sets(b, n))
                same = [[(s * np.uint64(k)).sum(dtype=np.uint64) if k > 1 else words.mixed(s).sum(dtype=np.uint64) for s in sets] for k in (1, 0x9E3779B97F4A7C15)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(b.first, b.last - b.first), pa.array([len(s) for s in sets], pa.int64()),
                        *(pa.array(np.array(s, np.uint64).view(np.int64)) for s in same),
                        _lists([first_shingles(s, common.value, percent) for s in sets]),
                        pa.array([group_counts(s).tobytes() for s in sets], pa.binary()),
                    ],
                    [f.split()[0] for f in SETS.split(", ")],
                )

    return describe


def _whole(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows that a task was dealt."""
    got = list(batches)
    return pa.Table.from_batches(got).combine_chunks() if got and sum(len(x) for x in got) else None


def _members(rows: np.ndarray, block: np.ndarray, doc: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Blocks of two documents or more, named by their members so that equal ones are one.
    ``rows`` are in order of ``block``."""
    block, doc = block[rows], doc[rows]
    starts = np.flatnonzero(np.append(True, block[1:] != block[:-1])) if len(block) else np.zeros(0, np.int64)
    size = np.diff(np.append(starts, len(block)))
    if len(starts):
        name = np.add.reduceat(words.mixed(doc.astype(np.uint64) + np.uint64(77)), starts) + size.astype(np.uint64)
        _, once = np.unique(name, return_index=True)
        chosen = np.zeros(len(starts), bool)
        chosen[once] = True
        keep = np.repeat(chosen & (size > 1), size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(name, size)[keep].view(np.int64)), pa.array(doc[keep]), pa.array(np.repeat(size, size)[keep])],
            ["block", "doc_id", "members"],
        )


def _meet(percent: int):
    """Documents that share a first shingle and have another of like size there."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (rows := _whole(batches)) is None:
            return
        key, doc, n = (rows.column(k).to_numpy() for k in range(3))
        order = np.lexsort((n, key))
        key, doc, n = key[order], doc[order], n[order]
        near = (key[1:] == key[:-1]) & (100 * n[:-1] >= percent * n[1:])
        yield from _members(np.flatnonzero(np.append(near, False) | np.append(False, near)), key, doc)

    return meet


def possible_groups(points: list[np.ndarray], sizes: np.ndarray, percent: int, joined: np.ndarray | None = None) -> np.ndarray:
    """Cut documents into groups so that none is similar to one of another group: a label for
    each document. Sets that can link have as many group counts, or one has twice as many for
    each doubling of its size that ``percent`` allows. Documents with the same number in
    ``joined`` stay together."""
    label = np.arange(len(points)) if joined is None else joined.copy()
    widths = np.array([len(p) for p in points])
    doublings = (99 // percent).bit_length()
    for width in np.unique(widths):
        own = np.flatnonzero((widths >= width) & (widths <= width << doublings))
        if len(own) > 1:
            _group(np.stack([points[i].reshape(width, -1).sum(axis=1, dtype=np.int16) for i in own]), sizes[own], own, label, percent)
    return label


def _group(points: np.ndarray, sizes: np.ndarray, own: np.ndarray, label: np.ndarray, percent: int) -> None:
    """Join the labels of documents whose group counts allow a link, by a tree of boxes.

    Sets overlap by at most the sum of the smaller counts. For a box of documents the largest
    counts and the smallest size bound that of all its members, so whole boxes are passed by."""
    needed = lambda a, b: percent * (a + b)  # the overlap needed, times 100 + percent

    def search(box: np.ndarray, asking: np.ndarray) -> None:
        inside = label[own[box]]
        if (inside == inside[0]).all():
            asking = asking[label[own[asking]] != inside[0]]
        over = np.minimum(points[asking], points[box].max(axis=0)).sum(axis=1)
        asking = asking[(100 + percent) * over >= needed(sizes[asking], sizes[box].min())]
        if not len(asking):
            return
        if len(box) <= LEAF:
            for i in box:
                rest = asking[label[own[asking]] != label[own[i]]]
                over = np.minimum(points[rest], points[i]).sum(axis=1)
                hit = rest[(100 + percent) * over >= needed(sizes[rest], sizes[i])]
                if len(hit):
                    old = np.unique(label[own[np.append(hit, i)]])
                    label[np.isin(label, old)] = old[0]
            return
        spread = np.ptp(points[box], axis=0)
        line = points[box][:, spread.argmax()] if spread.max() >= np.ptp(sizes[box]) else sizes[box]
        order = box[np.argsort(line, kind="stable")]
        for half in (order[: len(box) // 2], order[len(box) // 2 :]):
            search(half, asking)

    everyone = np.arange(len(points))
    search(everyone, everyone)


def _bound(percent: int):
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (rows := _whole(batches)) is None:
            return
        block, doc, n = (rows.column(k).to_numpy() for k in range(3))
        points = [np.frombuffer(p.as_buffer(), np.uint8) for p in rows.column(3)]
        order = np.argsort(block, kind="stable")
        starts = np.append(np.flatnonzero(np.append(True, block[order][1:] != block[order][:-1])), len(block))
        group = np.zeros(len(block), np.int64)
        for first, last in zip(starts[:-1], starts[1:], strict=True):
            own = order[first:last]
            group[own] = first + possible_groups([points[i] for i in own], n[own], percent)
        yield from _members(np.argsort(group, kind="stable"), group, doc)

    return bound


def _bound_components(percent: int):
    """Groups with a possible link between components; all but the largest component ask."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (rows := _whole(batches)) is None:
            return
        block, doc, n, component = (rows.column(k).to_numpy() for k in range(4))
        points = [np.frombuffer(p.as_buffer(), np.uint8) for p in rows.column(4)]
        order = np.argsort(block, kind="stable")
        starts = np.append(np.flatnonzero(np.append(True, block[order][1:] != block[order][:-1])), len(block))
        groups: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # by their members, so that equal ones are one
        for first, last in zip(starts[:-1], starts[1:], strict=True):
            own = order[first:last]
            before = np.unique(component[own], return_inverse=True)[1]
            label = possible_groups([points[i] for i in own], n[own], percent, before)
            for one in np.unique(label[label != before]):
                some = own[label == one]
                _, kind, size = np.unique(component[some], return_inverse=True, return_counts=True)
                name = words.mixed(doc[some].astype(np.uint64) + np.uint64(77)).sum(dtype=np.uint64)
                groups[int(name.view(np.int64))] = doc[some], kind != size.argmax()
        for name, (members, asks) in groups.items():
            size = np.full(len(members), len(members))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(members), name)), pa.array(members), pa.array(size), pa.array(asks)],
                ["block", "doc_id", "members", "asks"],
            )

    return bound


def _fine_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [unpacked(s.as_buffer()) for s in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([group_counts(s, PER_FINE_GROUP).tobytes() for s in sets], pa.binary()),
            ],
            ["doc_id", "n_shingles", "point"],
        )


def linked(sets: list[np.ndarray], asking: np.ndarray, percent: int) -> np.ndarray:
    """For each set the smallest number of a set that it reaches by links of the ``asking``."""
    label = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    shingles, owner = np.concatenate(sets), np.repeat(label, sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    for i in np.flatnonzero(asking):
        if (label == label[0]).all():
            break
        begin, end = np.searchsorted(shingles, sets[i]), np.searchsorted(shingles, sets[i], "right")
        length = end - begin
        at = np.arange(length.sum()) + np.repeat(begin - np.append(0, np.cumsum(length)[:-1]), length)
        common = np.bincount(owner[at], minlength=len(sets))
        hit = 100 * common >= percent * (sizes + sizes[i] - common)
        old = np.unique(label[hit])
        if len(old) > 1:
            label[np.isin(label, old)] = old[0]
    return label


def _verify(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (rows := _whole(batches)) is None:
            return
        block, doc, asks = (rows.column(k).to_numpy() for k in range(3))
        shingles = rows.column(3)
        order = np.lexsort((doc, block))
        starts = np.append(np.flatnonzero(np.append(True, block[order][1:] != block[order][:-1])), len(order))
        a, b = [], []
        for k in range(len(starts) - 1):
            own = order[starts[k] : starts[k + 1]]
            if len(own) > 1:
                label = linked([unpacked(shingles[i].as_buffer()) for i in own.tolist()], asks[own], percent)
                moved = label != np.arange(len(own))
                a.append(doc[own[moved]])
                b.append(doc[own[label[moved]]])
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return verify


def _sets_of(n: int):
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in words.blocks(batch.column(0)):
                kept = [c.slice(b.first, b.last - b.first) for c in batch.columns[1:]]
                sets = pa.array([packed(s) for s in shingle_sets(b, n)], pa.binary())
                yield pa.RecordBatch.from_arrays([*kept, sets], [*batch.schema.names[1:], "shingles"])

    return sets_of


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back."""
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def similar_documents(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest id that it
    reaches by links). Sets link when their overlap is ``percent`` of their union or more."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    common = spark.sparkContext.broadcast(common_shingles(docs, n))
    sets = stored(docs.mapInArrow(_describe(n, percent, common), SETS), "shingle-sets")
    same = ["same1", "same2", "n_shingles"]
    classes = stored(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")), "equal-sets")
    alone = sets.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    member = "block long, doc_id long, members long"
    blocks = (
        alone.select(F.explode("first").alias("key"), "doc_id", "n_shingles")
        .repartition("key").mapInArrow(_meet(percent), member).dropDuplicates(["block", "doc_id"])
    )
    blocks = (
        blocks.join(sets.select("doc_id", "n_shingles", "point").dropDuplicates(["doc_id"]), "doc_id")
        .select("block", "doc_id", "n_shingles", "point")
        .repartition("block").mapInArrow(_bound(percent), member).dropDuplicates(["block", "doc_id"])
    )
    blocks = stored(blocks, "blocks")
    largest = blocks.groupBy("doc_id").agg(F.max(F.struct("members", "block")).alias("top"))
    largest = stored(largest.select("doc_id", "top.members", "top.block"), "largest-blocks")
    # while they are few, texts need not be shuffled
    near = F.broadcast(largest) if largest.count() <= BROADCAST_MOST else largest
    wanted = docs.join(near, "doc_id").select("text", "doc_id", "members", "block")
    shingles = stored(wanted.mapInArrow(_sets_of(n), "doc_id long, members long, block long, shingles binary"), "shingles")

    def links(members: DataFrame) -> DataFrame:
        """Links between documents (block, doc_id, members, asks, everywhere, shingles) of a block part."""
        parts = F.ceil(F.col("members") / PART).cast("int")
        part = F.when(F.col("everywhere"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("doc_id"), parts).cast("int")))
        return (
            members.select("block", "doc_id", "asks", "shingles", F.explode(part).alias("part"))
            .select(F.xxhash64("block", "part").alias("meeting"), "doc_id", "asks", "shingles")
            .repartition("meeting").mapInArrow(_verify(percent), "a long, b long")
        )

    leads = F.pmod(F.xxhash64(F.lit("lead"), "doc_id"), F.greatest(F.lit(1), F.col("members") / LEADERS).cast("long")) == 0
    reached = stored(components(links(shingles.withColumns({"asks": F.lit(True), "everywhere": leads}))), "reached")

    # what is left: blocks that still hold several components and whose documents have not all met
    met = F.when(F.col("top_members") <= PART, F.col("top"))
    labelled = (
        blocks.join(largest.select("doc_id", F.col("block").alias("top"), F.col("members").alias("top_members")), "doc_id")
        .withColumn("met", met).drop("top", "top_members")
        .join(reached, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    )
    unsettled = (
        labelled.groupBy("block", "component_id")
        .agg(F.count("*").alias("n"), F.count("met").alias("n_met"), F.min("met").alias("first"), F.max("met").alias("last"))
        .groupBy("block").agg(
            F.count("*").alias("components"),
            ((F.sum("n") == F.sum("n_met")) & (F.min("first") == F.max("last"))).alias("all_met"),
        )
        .where("components > 1 and not coalesce(all_met, false)").select("block")
    )
    whole = shingles.select("doc_id", "shingles")
    points = whole.mapInArrow(_fine_points, "doc_id long, n_shingles long, point binary")
    possible = stored(
        labelled.join(unsettled, "block").join(points, "doc_id")
        .select("block", "doc_id", "n_shingles", "component_id", "point")
        .repartition("block").mapInArrow(_bound_components(percent), member + ", asks boolean").dropDuplicates(["block", "doc_id"]),
        "possible",
    )
    more = links(possible.withColumn("everywhere", F.col("asks")).join(whole, "doc_id"))
    reached = components(more.union(reached.select("doc_id", "component_id"))).withColumnRenamed("doc_id", "first_id")
    classes = classes.join(reached, "first_id", "left").withColumn("component_id", F.coalesce("component_id", "first_id"))
    return (
        sets.select("doc_id", *same).join(classes, same, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """The components of similar documents of the folder."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
