"""A manifest of a corpus whose single hash vouches for every document.

Each document is a leaf, the hash of its fields. Per source, leaves in order of doc_id form a
tree in which every 16 consecutive nodes are hashed into one; the sources' hashes form a tree
on top in the same way. A document's proof holds, level by level, what stands left and right of
its node in each run of 16, so anyone can recompute the root from the document alone.

Proofs come from pointer jumping: each inner node first knows its siblings and its parent;
joining the nodes with themselves doubles the distance of the ancestor that a node knows, and
appends the ancestor's siblings to its own, until all nodes know the way to the root. Leaves,
of which there are 16 times as many, take over their parent's way in one last join.

A null field counts as a value of its own, different from an empty one. Rows without a source
form a source, the first one. Rows that share a doc_id follow each other in order of their
hashes. A lone document is the root itself, with an empty proof. An empty table gives an empty
manifest; columns that are neither hashed nor carried along are ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.session import work_folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WIDTH = 16
TOP = -1  # number of the tree that joins the sources

NODE = ("tree", "level", "place")


def leaf_digest(**changed: Column) -> Column:
    """The hash of a document's fields; ``changed`` replaces some of them by other columns."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """The hash of all siblings in a proof, from the leaf's up to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """Add ``number``, each row's place from 0 in the order of all rows.

    Rows are sorted in ranges, one a partition; the ranges' sizes then shift the numbers that
    rows have within their range. No range holds more than its share, whatever the keys."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = _stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", 33)  # the partition, above the row's place in it
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("n"), F.min("_at").alias("_first")).orderBy("_part").collect()
    shifts, before = [], 0  # one row per partition
    for s in sizes:
        shifts.append((s["_part"], before - s["_first"]))
        before += s["n"]
    shifts = df.sparkSession.createDataFrame(shifts, "_part long, _shift long")
    return (
        ranged.withColumn("_part", part).join(F.broadcast(shifts), "_part")
        .withColumn("number", F.col("_at") + F.col("_shift")).drop("_part", "_at", "_shift")
    )


def _siblings(run: Column, k: Column) -> Column:
    """What stands before and after the k-th node of a run."""
    return F.struct(
        F.array_join(F.slice(run, F.lit(1), k), "").alias("before"),
        F.array_join(F.slice(run, k + 2, F.lit(WIDTH)), "").alias("after"),
    )


def _runs(nodes: DataFrame, most: int) -> list[DataFrame]:
    """Hash trees level by level, from nodes with tree, place, size (of their level in their tree)
    and digest. Each row is a run of nodes with their digests, and the node that it makes."""
    levels: list[DataFrame] = []
    while most > 1:
        up = lambda name, more=0: F.expr(f"({name} + {more}) div {WIDTH}").alias(name)
        nodes = _stored(
            nodes.where("size > 1").groupBy("tree", up("place"), up("size", WIDTH - 1))
            .agg(F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("run"))
            .select("tree", F.lit(len(levels) + 1).cast("long").alias("level"), "place", "size", "run", F.sha2(F.array_join("run", ""), 256).alias("digest")),
            "runs",
        )
        levels.append(nodes)
        most = -(-most // WIDTH)
    return levels


def _with_ways(runs: DataFrame, height: int) -> DataFrame:
    """Add to each run the ``way`` of siblings from its node to the root, and the ``subroot``
    that it passes.

    The last node of a source is named by its place in the top tree, so that ways go on there."""
    last = (F.col("size") == 1) & (F.col("tree") != TOP)
    named = runs.select(
        "*", F.when(last, TOP).otherwise(F.col("tree")).alias("own_tree"), F.when(last, 0).otherwise(F.col("level")).alias("own_level"),
        F.when(last, F.col("tree")).otherwise(F.col("place")).alias("own_place"),
    )
    own, above, ahead = ([f"{part}_{name}" for name in NODE] for part in ("own", "up", "next"))
    renamed = lambda old, new: [F.col(a).alias(b) for a, b in zip(old, new, strict=True)]
    parents = (
        named.where((F.col("level") > 1) | (F.col("tree") == TOP))
        .select(*renamed(own, above), "tree", "level", "place", "run", F.posexplode("run").alias("k", "digest"))
        .select(
            F.col("tree").alias("own_tree"), (F.col("level") - 1).alias("own_level"), (F.col("place") * WIDTH + F.col("k")).alias("own_place"),
            *above, F.array(_siblings(F.col("run"), F.col("k"))).alias("way"),
        )
    )
    no_way = F.array().cast(parents.schema["way"].dataType)
    state = named.join(parents, own, "left").select(
        *own, *above, F.coalesce("way", no_way).alias("way"), F.when((F.col("own_tree") == TOP) & (F.col("own_level") == 0), F.col("digest")).alias("subroot")
    )
    distance = 1
    while distance < height:
        state = _stored(state, "ways")
        further = state.select(*renamed(own, above), *renamed(above, ahead), F.col("way").alias("more"), F.col("subroot").alias("passed"))
        state = state.join(further, above, "left").select(
            *own, *renamed(ahead, above), F.concat("way", F.coalesce("more", no_way)).alias("way"), F.coalesce("subroot", "passed").alias("subroot")
        )
        distance *= 2
    return named.join(state.drop(*above), own).drop(*own)


def manifest(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, leaf, subroot (of its source), root, proof (what stands
    before and after the document's node, level by level), and the columns to carry along."""
    hashed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", leaf_digest().alias("leaf"), *carry)
    leaves = numbered(hashed, "source", "doc_id", "leaf")
    sources = leaves.groupBy(F.col("source").alias("of_source")).agg(F.min("number").alias("start"), F.count("*").alias("size"))
    sources = numbered(sources, "start").withColumnRenamed("number", "tree")
    leaves = leaves.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("place", F.col("number") - F.col("start"))

    n_sources, most = sources.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    lower = _runs(leaves.select("tree", "place", "size", F.col("leaf").alias("digest")), most)
    node = lambda df, digest: df.where("size = 1").select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(n_sources).cast("long").alias("size"), F.col(digest).alias("digest")
    )
    subroots = node(leaves, "leaf")
    for level in lower:
        subroots = subroots.unionByName(node(level, "digest"))
    upper = _runs(subroots, n_sources)
    root = (upper[-1] if upper else subroots).select("digest").first()

    # a document alone in its source is a node of the top tree
    alone = F.col("size") == 1
    leaves = leaves.select(
        "doc_id", "leaf", *carry, F.when(alone, TOP).otherwise(F.col("tree")).alias("tree"), F.when(alone, F.col("tree")).otherwise(F.col("place")).alias("at")
    ).withColumn("place", F.expr(f"at div {WIDTH}"))
    levels = lower + upper
    if not levels:
        empty = "array<struct<before: string, after: string>>"
        return leaves.select("doc_id", "leaf", F.col("leaf").alias("subroot"), F.col("leaf").alias("root"), F.array().cast(empty).alias("proof"), *carry)
    runs = functools.reduce(DataFrame.unionByName, levels)
    first = _with_ways(runs, len(levels)).where("level = 1").select("tree", "place", "run", "way", "subroot")
    siblings = _siblings(F.col("run"), (F.col("at") % WIDTH).cast("int"))
    return leaves.join(first, ["tree", "place"], "left").select(
        "doc_id", "leaf", F.coalesce("subroot", "leaf").alias("subroot"), F.lit(root["digest"]).alias("root"),
        F.concat(F.array(siblings), F.col("way")).alias("proof"), *carry,
    )
