"""Mix sources to target token weights by entropy balancing.

Each document gets a rate, the number of times the mix should hold it. Among all rates that
give every source its target number of words, the chosen ones stay closest (in relative
entropy, bounded by a largest rate) to one copy each. They have the form
``2 / (1 + exp(-t * size))`` with one tilt ``t`` per source, found by Newton steps on the
convex dual: every step sums rates and slopes over all documents on the executors, while the
driver holds one number per source. Rates are then rounded to whole copies within small
groups of a source, carrying the rounding error in words along, so totals come close.

Null texts have size 0; null sources form a source of their own, last in order. Documents
without words get no copies. Repeated rows are separate documents. An empty table gives an
empty result. Columns of the input keep their names; clashing ones are replaced.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.session import ship_package, work_folder

SHARES = (3.0, 1.0, 2.0)
GROWTH = 1.5
MOST_COPIES = 2
GROUP = 1000
STEPS = 60

WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: dict[str | None, int], shares=SHARES, growth: float = GROWTH) -> dict[str | None, float]:
    """Target words per source: ``growth`` times all words, dealt by repeating shares to the
    sources in code-point order (null last), at most ``MOST_COPIES`` times a source's words;
    what a full source can't take goes to the others by their shares."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    share = {s: shares[i % len(shares)] for i, s in enumerate(order)}
    out: dict[str | None, float] = {}
    left, free = growth * sum(sizes.values()), list(order)
    while free:
        unit = left / sum(share[s] for s in free)
        full = [s for s in free if share[s] * unit > MOST_COPIES * sizes[s]]
        if not full:
            return out | {s: share[s] * unit for s in free}
        for s in full:
            out[s] = float(MOST_COPIES * sizes[s])
            left -= out[s]
        free = [s for s in free if s not in out]
    return out


def _rate(tilt, size):
    return MOST_COPIES / (1 + F.exp(-tilt * size))


def tilts(profile: DataFrame, totals: pd.DataFrame, goal: dict[str | None, float]) -> dict[str | None, float]:
    """Newton's method on the dual, for all sources at once. ``profile`` has source, size and
    n, the number of documents of that size. Each source's root stays bracketed, so a step
    that leaves its bracket is replaced by halving."""
    spark = profile.sparkSession
    state = {}
    for source, words, docs in totals[["source", "words", "docs"]].itertuples(index=False):
        source = None if pd.isna(source) else source
        if words and goal[source] < MOST_COPIES * words * (1 - 1e-9):
            state[source] = [0.0, -math.inf, math.inf]
    found = {s: math.inf for s in goal}
    for _ in range(STEPS):
        if not state:
            break
        current = spark.createDataFrame([(s, v[0]) for s, v in state.items()], "source string, tilt double")
        rate = _rate(F.col("tilt"), F.col("size"))
        sums = (
            profile.alias("p").join(F.broadcast(current.alias("c")), F.expr("p.source <=> c.source"))
            .select("p.source", "n", "size", rate.alias("rate"))
            .groupBy("source")
            .agg(
                F.sum(F.col("n") * F.col("size") * F.col("rate")).alias("taken"),
                F.sum(F.col("n") * F.col("size") * F.col("size") * F.col("rate") * (1 - F.col("rate") / MOST_COPIES)).alias("slope"),
            )
            .collect()
        )
        for source, taken, slope in sums:
            tilt, low, high = state[source]
            if abs(taken - goal[source]) <= 1e-6 * goal[source] + 1e-6:
                found[source] = tilt
                del state[source]
                continue
            low, high = (tilt, high) if taken < goal[source] else (low, tilt)
            step = tilt - (taken - goal[source]) / slope if slope > 0 else math.nan
            if not low < step < high:
                step = (low + high) / 2 if math.isfinite(low + high) else 2 * tilt
            state[source] = [step, low, high]
    return found | {s: v[0] for s, v in state.items()}


def _rounded(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for a group of one source: largest documents first, each rounded so that
    the words taken so far stay as close as they can to the words due so far."""
    group = group.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
    copies, carried = np.zeros(len(group), np.int32), 0.0
    for i, (size, rate) in enumerate(zip(group["size"].to_numpy(), group["rate"].to_numpy(), strict=True)):
        if size:
            copies[i] = min(MOST_COPIES, max(0, round(rate + carried / size)))
            carried += (rate - copies[i]) * size
    return group.assign(copies=copies)


def plan(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, rate, copies."""
    spark = docs.sparkSession
    ship_package(spark)
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    folder = work_folder(spark, "sizes")
    sized.write.parquet(folder)  # texts are read once; every Newton step reads sizes alone
    sized = spark.read.schema(sized.schema).parquet(folder)
    profile = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    folder = work_folder(spark, "size-profile")
    profile.write.parquet(folder)
    profile = spark.read.schema(profile.schema).parquet(folder)

    totals = profile.groupBy("source").agg(
        F.sum(F.col("n") * F.col("size")).alias("words"), F.sum("n").alias("docs")
    ).toPandas()  # one row per source
    names = [None if pd.isna(s) else s for s in totals["source"]]
    words = dict(zip(names, (int(w) for w in totals["words"]), strict=True))
    goal = targets(words)
    tilt = tilts(profile, totals, goal)
    # rows of one source are rounded in groups of about GROUP documents
    per_source = spark.createDataFrame(
        [(s, words[s], goal[s], tilt[s], max(1, int(n) // GROUP)) for s, n in zip(names, totals["docs"], strict=True)],
        "source string, source_size long, target double, tilt double, groups int",
    )
    rated = (
        sized.alias("d").join(F.broadcast(per_source.alias("s")), F.expr("d.source <=> s.source"))
        .select(
            "doc_id", "d.source", "size", "source_size", "target",
            F.when(F.col("size") == 0, 0.0).otherwise(_rate(F.col("tilt"), F.col("size"))).alias("rate"),
            F.pmod(F.xxhash64("doc_id"), F.col("groups")).alias("part"),
        )
    )
    schema = "doc_id long, source string, size long, source_size long, target double, rate double, part long, copies int"
    return rated.groupBy("source", "part").applyInPandas(_rounded, schema).drop("part")


def mix(docs: DataFrame) -> DataFrame:
    """The documents, each as often as the plan says, with all their columns. Rows that share
    an id are repeated alike."""
    copies = plan(docs).groupBy(F.col("doc_id").alias("planned_id")).agg(F.max("copies").alias("planned_copies"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id")).join(
        copies.where("planned_copies > 0"), F.col("id").eqNullSafe(F.col("planned_id"))
    )
    return rows.select("row", F.explode(F.sequence(F.lit(1), "planned_copies"))).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document of the folder."""
    return plan(spark.read.parquet(f"{folder}/documents.parquet")).withColumn("taken", F.col("size") * F.col("copies"))
