"""Score documents for toxicity and point out the sentences that cause it.

Only whole documents carry labels, so the model learns by multiple instances: each sentence
gets a score from its words, and a document is toxic unless all its sentences are harmless
(noisy-or). Fitting takes a bounded sample of labelled documents; scoring takes every
sentence of every text.

Null and empty texts have no sentence and score 0. Null labels are not learned from; with no
toxic or no harmless label every score is 0. Repeated rows score alike; further columns are
ignored by the scores and kept by the filter; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.llm import words
from scenelake.session import ship_package

BUCKETS = 1 << 17
SAMPLE_MOST = 10_000
FEATURES = 2_000
CLEAR = 3.5  # standard deviations by which a word's documents must differ from the rest
LEAST = 10  # words, however few documents there are
LIMIT = 0.3
STEMS = (5, 6, 7, 8)  # bytes of a longer word's beginning that count as features too

LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True
STOP = np.ones(256, bool)
STOP[list(b".!?\n")] = False

SCHEMA = "doc_id long, held_out boolean, score double, predicted int, offending array<string>"


def held_out(doc_id: Column) -> Column:
    """Every fourth document by a checksum of its id is kept from learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def _sentences(b: words.Block) -> tuple[np.ndarray, ...]:
    """Buckets of words and of their beginnings, each one's sentence, and the sentences'
    starts, ends and bounds."""
    begins, stops, owned = words.runs(STOP[b.data], b.bounds)
    starts, ends, _ = words.runs(LETTER[b.data], b.bounds)
    sums = words.prefix_sums(b.data, words.FOLDED)
    hashes = [words.span_hashes(sums, starts, ends)]
    hashes += [words.span_hashes(sums, starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in STEMS]
    there = np.stack([ends > starts + n for n in (0, *STEMS)], axis=1).ravel()
    buckets = (np.stack(hashes, axis=1).ravel()[there] & np.uint64(BUCKETS - 1)).astype(np.int32)
    sentence = np.repeat(np.searchsorted(begins, starts, "right") - 1, len(hashes))[there]
    return buckets, sentence, begins, stops, owned


def _presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents, and toxic ones, each bucket occurs; the last bucket counts all."""
    has, bad = np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS + 1, np.int64)
    for batch in batches:
        toxic = batch.column(1).to_numpy().astype(bool)
        for b in words.blocks(batch.column(0)):
            buckets, sentence, _, _, owned = _sentences(b)
            own, doc = toxic[b.first : b.last], np.searchsorted(owned, sentence, "right") - 1
            pairs = np.unique(np.append(doc * np.int64(BUCKETS + 1) + buckets, np.arange(1, len(own) + 1) * np.int64(BUCKETS + 1) - 1))
            has += np.bincount(pairs % (BUCKETS + 1), minlength=BUCKETS + 1)
            bad += np.bincount(pairs[own[pairs // (BUCKETS + 1)]] % (BUCKETS + 1), minlength=BUCKETS + 1)
    at = np.flatnonzero(has)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(has[at]), pa.array(bad[at])], ["bucket", "has", "bad"])


def _cells(number: np.ndarray):
    """Per document: its label, how many sentences it has, and which features each holds."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in words.blocks(batch.column(0)):
                buckets, sentence, _, _, owned = _sentences(b)
                used = number[buckets] >= 0
                found = np.unique(sentence[used] * np.int64(FEATURES) + number[buckets[used]])
                bounds = np.searchsorted(found, owned * np.int64(FEATURES))
                found -= np.repeat(owned[:-1] * np.int64(FEATURES), np.diff(bounds))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(1).slice(b.first, b.last - b.first), pa.array(np.diff(owned).astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(found)),
                    ],
                    ["toxic", "sentences", "cells"],
                )

    return cells


def fit(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_MOST) -> np.ndarray:
    """Word weights, the constant last, from at most ``most`` labelled documents that are not
    held out, the first by a hash of the id."""
    ship_package(docs.sparkSession)
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    presence = (
        sample.mapInArrow(_presence, "bucket int, has long, bad long")
        .groupBy("bucket").agg(F.sum("has").alias("has"), F.sum("bad").alias("bad")).toPandas()  # one row per bucket
    )
    has, bad = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    has[presence["bucket"]], bad[presence["bucket"]] = presence["has"], presence["bad"]
    weights = np.zeros(BUCKETS + 1, np.float32)
    weights[-1] = -30.0
    if bad[-1] in (0, has[-1]):
        return weights

    # the words whose presence tells toxic documents apart best
    rate = bad[-1] / has[-1]
    z = ((bad - has * rate) / np.sqrt(has * rate * (1 - rate) + 1))[:-1]
    features = np.argsort(-np.abs(z), kind="stable")[:FEATURES]
    features = features[: max(LEAST, int((np.abs(z[features]) >= CLEAR).sum()))]
    number = np.full(BUCKETS, -1)
    number[features] = np.arange(len(features))
    found = sample.mapInArrow(_cells(number), "toxic int, sentences long, cells array<long>").toArrow().combine_chunks()
    toxic, sentences = found["toxic"].to_numpy().astype(bool), found["sentences"].to_numpy()
    owner = np.repeat(np.arange(len(toxic)), sentences)
    lists = found["cells"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    cells = lists.flatten().to_numpy() + np.repeat((np.cumsum(sentences) - sentences) * FEATURES, lists.value_lengths().to_numpy())
    row, column = cells // FEATURES, cells % FEATURES

    w, constant = np.zeros(len(features)), np.log(rate / max(1.0, len(owner) / len(toxic)))
    steps, speeds = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for t in range(1, 301):
        s = constant + np.bincount(row, w[column], len(owner))
        p = 1 / (1 + np.exp(-s))
        harmless = np.exp(-np.bincount(owner, np.logaddexp(0, s), len(toxic)))
        pull = np.where(toxic, -harmless / np.maximum(1 - harmless, 1e-9), 1.0)[owner] * p
        slope = np.append(np.bincount(column, pull[row], len(features)), pull.sum()) / len(toxic)
        steps = 0.9 * steps + 0.1 * slope
        speeds = 0.99 * speeds + 0.01 * slope**2
        move = 0.1 * (steps / (1 - 0.9**t)) / (np.sqrt(speeds / (1 - 0.99**t)) + 1e-4)
        w = w - move[:-1]
        w = np.sign(w) * np.maximum(np.abs(w) - 0.004, 0)  # words without a clear part fall to 0
        constant -= move[-1]
    weights[features], weights[-1] = w, constant
    return weights


def _scores(b: words.Block, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Scores of a block's documents, the logits of its sentences, and where those stand."""
    buckets, sentence, begins, stops, owned = _sentences(b)
    cells = np.flatnonzero(weights[buckets])
    _, once = np.unique(sentence[cells] * np.int64(BUCKETS) + buckets[cells], return_index=True)  # a word counts once
    s = weights[-1] + np.bincount(sentence[cells][once], weights[buckets[cells][once]], len(begins))
    sums = np.append(0.0, np.cumsum(np.logaddexp(0, s)))
    return 1 - np.exp(-np.maximum(sums[owned[1:]] - sums[owned[:-1]], 0)), s, begins, stops, owned


def score(docs: DataFrame, weights: np.ndarray, limit: float = LIMIT) -> DataFrame:
    """One row per document: its score, whether that reaches ``limit``, and the sentences
    that reach it by themselves."""
    ship_package(docs.sparkSession)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in words.blocks(batch.column(2)):
                toxic, s, begins, stops, owned = _scores(b, weights)
                found: list[list[str]] = [[] for _ in toxic]
                for k in np.flatnonzero(1 / (1 + np.exp(-s)) >= limit):
                    text = bytes(b.data[begins[k] : stops[k]]).decode("utf-8", "replace").strip()
                    found[np.searchsorted(owned, k, "right") - 1].append(text)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(k).slice(b.first, b.last - b.first) for k in (0, 1)),
                        pa.array(toxic), pa.array((toxic >= limit).astype(np.int32)), pa.array(found, pa.list_(pa.string())),
                    ],
                    ["doc_id", "held_out", "score", "predicted", "offending"],
                )

    return docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(judge, SCHEMA)


def without_toxic(docs: DataFrame, weights: np.ndarray, limit: float = LIMIT) -> DataFrame:
    """The documents whose score stays under ``limit``, with all their columns."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("boolean")
    def harmless(texts):
        import pandas as pd

        out = [_scores(b, weights)[0] < limit for b in words.blocks(pa.array(texts, pa.large_string(), from_pandas=True))]
        return pd.Series(np.concatenate(out) if out else np.zeros(0, bool))

    return docs.where(harmless("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document of the folder, learned from its labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score(docs, fit(docs, spark.read.parquet(f"{folder}/labels.parquet")))
