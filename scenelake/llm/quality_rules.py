"""Keep documents whose wording is closer to trusted text than to the corpus at large.

Two multinomials over hashed byte n-grams are counted: one over trusted documents, one over
all documents. A document's score is the mean log-likelihood ratio of its n-grams, so that
its length doesn't matter, and a fixed threshold decides every document alike. Plain rules
(too few words, too much repetition) come first.

Nulls and empty texts have no words and are dropped by the rules; repeated rows are judged
alike; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.llm import words
from scenelake.session import ship_package

GRAM = 4
BUCKETS = 1 << 14
TRUSTED_MOST = 20_000
MIN_RATIO = -0.12
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, log_ratio double"
)


def trusted_ids(labels: DataFrame, most: int = TRUSTED_MOST) -> DataFrame:
    """At most ``most`` ids of documents labelled as good, the first by a hash of the id."""
    return (
        labels.where(F.col("quality") == 1).select("doc_id").where("doc_id is not null").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )


def _grams(b: words.Block) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the n-gram at each position, and whether it ends within its document."""
    whole = np.ones(len(b.data), bool)
    last = (b.bounds[1:, None] - np.arange(1, GRAM)).ravel()
    whole[last[last >= 0]] = False
    return words.byte_grams(b.data, GRAM, BUCKETS), whole


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    everything, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        good = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for b in words.blocks(batch.column(0)):
            grams, whole = _grams(b)
            everything += np.bincount(grams[whole], minlength=BUCKETS)
            chosen = whole & np.repeat(good[b.first : b.last], np.diff(b.bounds))
            if chosen.any():
                trusted += np.bincount(grams[chosen], minlength=BUCKETS)
    at = np.flatnonzero(everything)
    yield pa.RecordBatch.from_arrays(
        [pa.array(at.astype(np.int32)), pa.array(everything[at]), pa.array(trusted[at])], ["bucket", "n", "n_trusted"]
    )


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """log(p_trusted / p_corpus) per n-gram bucket, with one count added to each bucket.

    ``trusted`` holds ids, ``TRUSTED_MOST`` at most, and is broadcast. The corpus counts
    cover every document; each task sends one row per bucket."""
    ship_package(docs.sparkSession)
    marked = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(True).alias("trusted"))), "doc_id", "left"
    )
    counts = (
        marked.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
        .mapInArrow(_count, "bucket int, n long, n_trusted long")
        .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted"))
        .toPandas()  # one row per bucket
    )
    corpus, good = np.ones(BUCKETS), np.ones(BUCKETS)
    corpus[counts["bucket"]] += counts["n"]
    good[counts["bucket"]] += counts["n_trusted"]
    if good.sum() == BUCKETS:  # nothing is trusted: no document is told apart
        return np.zeros(BUCKETS, np.float32)
    return (np.log(good / good.sum()) - np.log(corpus / corpus.sum())).astype(np.float32)


def measures(b: words.Block) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and repeated passages."""
    starts, ends, owned = words.runs(~words.SPACE[b.data], b.bounds)
    n = np.diff(owned)
    sums = words.prefix_sums(b.data, words.AS_WRITTEN)
    whole_characters = ((b.data & 0xC0) != 0x80) & ~words.SPACE[b.data]
    doc = np.arange(len(n), dtype=np.uint64)

    hashes = words.span_hashes(sums, starts, ends)
    keys, first = words.windows(hashes, owned, 5)
    owner = np.repeat(doc, n)
    first = first[words.repeated(words.mixed(owner[first]) ^ keys)]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + 5, -1)

    begins, stops, lines = words.runs(b.data != 10, b.bounds)
    with_word = np.searchsorted(starts, stops) > np.searchsorted(starts, begins)
    line_owner = np.repeat(doc, np.diff(lines))[with_word]
    line_keys = words.mixed(line_owner) ^ words.span_hashes(sums, begins[with_word], stops[with_word])
    _, firsts = np.unique(line_keys, return_index=True)
    distinct = np.bincount(line_owner[firsts].astype(np.int64), minlength=len(n))
    return {
        "n_words": n,
        "word_chars": words.per_document(whole_characters, b.bounds),
        "n_symbols": words.per_document(SYMBOLS[b.data], b.bounds),
        "n_dup_lines": np.bincount(line_owner.astype(np.int64), minlength=len(n)) - distinct,
        "n_repeat_words": words.per_document(np.cumsum(cover)[:-1] > 0, owned),
    }


def judge(docs: DataFrame, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> DataFrame:
    """One row per document with its counts, its score ``log_ratio`` and the verdict ``kept``."""
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in words.blocks(batch.column(1)):
                m = measures(b)
                sums = np.zeros(len(b.data) + 1)
                grams, whole = _grams(b)
                np.cumsum(ratios[grams] * whole, dtype=np.float64, out=sums[1:])
                mean = (sums[b.bounds[1:]] - sums[b.bounds[:-1]]) / np.maximum(np.diff(b.bounds) - GRAM + 1, 1)
                failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(b.first, b.last - b.first),
                        *(pa.array(x.astype(np.int64)) for x in m.values()),
                        pa.array(failed), pa.array(~failed & (mean >= min_ratio)), pa.array(mean),
                    ],
                    ["doc_id", *m, "base_failed", "kept", "log_ratio"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCHEMA)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder, judged against its documents labelled as good."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return judge(docs, log_ratios(docs, trusted_ids(spark.read.parquet(f"{folder}/labels.parquet"))))
