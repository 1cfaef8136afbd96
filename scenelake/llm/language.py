"""Name the languages of each document by a mixture model.

Byte trigram counts of labelled documents give a likelihood per language. A document is cut
into spans of a few words; expectation-maximisation finds the share of each language that
explains the spans best. The set of languages is the one whose likelihood, less a penalty
for each further language, is highest; the language with the largest share is the answer.

Null texts and texts without a letter are ``und`` with score 0. Rows without a language are
not learned from. With nothing to learn from, every document is ``und``. Repeated rows get
the same answer; further columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.llm import words
from scenelake.session import ship_package

GRAM = 3
BUCKETS = 1 << 14
SPAN = 8
STEPS = 12
PENALTY = 3.0  # in log-likelihood, times the log of the number of spans

SCHEMA = "doc_id long, held_out boolean, lang_pred string, score double, languages array<string>, shares array<double>"


def held_out(doc_id: Column) -> Column:
    """Every fifth document by a checksum of its id is kept from learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _folded(data: np.ndarray) -> np.ndarray:
    upper = (data >= 65) & (data <= 90)
    return data + (upper * np.uint8(32))


def _grams(b: words.Block) -> np.ndarray:
    """The bucket of the n-gram at each position. Spaces follow a document's end, so that the
    next document has no say."""
    at = np.arange(len(b.data)) + np.repeat(np.arange(len(b.bounds) - 1) * (GRAM - 1), np.diff(b.bounds))
    padded = np.full(len(b.data) + (len(b.bounds) - 1) * (GRAM - 1), 32, np.uint8)
    padded[at] = _folded(b.data)
    return words.byte_grams(padded, GRAM, BUCKETS)[at]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), object)
        for b in words.blocks(batch.column(0)):
            grams = _grams(b)
            own = langs[b.first : b.last]
            for lang in set(own):
                mine = np.repeat(own == lang, np.diff(b.bounds))
                counts[lang] = counts.get(lang, 0) + np.bincount(grams[mine], minlength=BUCKETS)
    for lang, n in counts.items():
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(n[at].astype(np.int64))],
            ["lang", "bucket", "n"],
        )


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and log-probabilities of each trigram bucket (buckets x languages),
    from every labelled document that isn't held out."""
    ship_package(docs.sparkSession)
    counts = (
        docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
        .select("text", "lang").mapInArrow(_count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .toPandas()  # one row per language and bucket
    )
    langs = sorted(set(counts["lang"]))
    table = np.full((BUCKETS, len(langs)), 0.5)
    for k, lang in enumerate(langs):
        own = counts[counts["lang"] == lang]
        table[own["bucket"], k] += own["n"]
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def _mixture(likely: np.ndarray, doc: np.ndarray, n: int, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares per document (n x languages) by expectation-maximisation over spans, and the
    log-likelihood reached. ``likely``: likelihood per span and language, 1 for the best."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    spans = np.maximum(np.bincount(doc, minlength=n), 1)[:, None]
    for _ in range(STEPS):
        joint = likely * shares[doc]
        joint /= joint.sum(axis=1, keepdims=True) + 1e-300
        shares = np.stack([np.bincount(doc, joint[:, k], n) for k in range(joint.shape[1])], axis=1) / spans
    reached = np.log((likely * shares[doc]).sum(axis=1) + 1e-300)
    return shares, np.bincount(doc, reached, n)


def shares(b: words.Block, table: np.ndarray) -> np.ndarray:
    """Language shares of each document of a block; unselected languages have share 0."""
    n, langs = len(b.bounds) - 1, table.shape[1]
    starts, ends, owned = words.runs(~words.SPACE[b.data], b.bounds)
    if not len(starts):
        return np.full((n, langs), 1 / langs)
    place = np.arange(len(starts)) - np.repeat(owned[:-1], np.diff(owned))
    first = np.flatnonzero(place % SPAN == 0)  # each span begins at such a word
    doc = np.repeat(np.arange(n), np.diff(owned))[first]
    grams = _grams(b)
    logs = np.stack([np.add.reduceat(table[:, k][grams], starts[first]) for k in range(langs)], axis=1).astype(np.float64)
    likely = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -600))

    out, best = _mixture(likely, doc, n, np.ones((n, langs)))
    rank = np.argsort(np.argsort(-out, axis=1, kind="stable"), axis=1)
    cost = PENALTY * np.log(np.bincount(doc, minlength=n) + 1)
    best = best - cost * langs
    for k in range(1, langs):  # the k languages with the largest shares
        some, reached = _mixture(likely, doc, n, (rank < k).astype(float))
        better = reached - cost * k > best
        out[better], best[better] = some[better], (reached - cost * k)[better]
    return out


def _has_letter(b: words.Block) -> np.ndarray:
    folded = _folded(b.data)
    found = words.per_document((folded >= 97) & (folded <= 122), b.bounds) > 0
    for i in np.flatnonzero(~found & (np.diff(b.bounds) > 0)):
        found[i] = any(map(str.isalpha, bytes(b.data[b.bounds[i] : b.bounds[i + 1]]).decode("utf-8", "replace")))
    return found


def identify(docs: DataFrame, langs: list[str], table: np.ndarray) -> DataFrame:
    """One row per document: the main language, its share, and all languages with shares."""
    ship_package(docs.sparkSession)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in words.blocks(batch.column(2)):
                known = _has_letter(b) & bool(langs)
                part = shares(b, table) if langs else np.zeros((b.last - b.first, 1))
                top = part.argmax(axis=1)
                chosen = [np.argsort(-p, kind="stable")[: max(1, (p >= 0.01).sum())] if k else [] for p, k in zip(part, known, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(k).slice(b.first, b.last - b.first) for k in (0, 1)),
                        pa.array([langs[t] if k else "und" for t, k in zip(top, known, strict=True)], pa.string()),
                        pa.array(np.where(known, np.clip(part.max(axis=1), 0, 1), 0.0)),
                        pa.array([[langs[k] for k in c] for c in chosen], pa.list_(pa.string())),
                        pa.array([[float(p[k]) for k in c] for p, c in zip(part, chosen, strict=True)], pa.list_(pa.float64())),
                    ],
                    ["doc_id", "held_out", "lang_pred", "score", "languages", "shares"],
                )

    return docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(predict, SCHEMA)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The languages of every document of the folder, learned from its labelled documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return identify(docs, *learn(docs))
