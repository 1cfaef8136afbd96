"""Find the documents that match a text best, by its terms.

A term's weight in a query grows with its rarity, its impact in a document with how often it
occurs there, and less so in long documents. All scores are whole numbers, so results are exact.

Documents are indexed in blocks. A block is a grid with a row per term and a column per document,
kept as a k2-treap: a tree that quarters the grid, leaves out empty quarters and stores each
quarter's largest impact. A query follows the rows of all its terms at the same time, over halved
and halved again ranges of documents. The sum of weighted impacts bounds the score of a range, so
the best ranges are opened first, and those below the best documents found so far never are.

Only terms of queries have rows. Queries are searched some thousands at a time, each time over all
documents. Items with equal ids count as one query with the terms of all their texts; those
without a term match nothing. Null and empty texts have no terms. Rows without a doc_id are left
out, repeated rows are ranked one by one. Empty tables give an empty result.
"""

from __future__ import annotations

import functools
import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scenelake.llm import words
from scenelake.session import ship_package

BEST = 50
ITEMS_AT_ONCE = 4000
ENTRIES_AT_ONCE = 1_000_000  # of a block's grid
OPENED_AT_ONCE = 1 << 15  # cells
IMPACT_BITS = 20  # impacts are below a million

TERM = np.zeros(256, bool)
TERM[128:] = True
for first, last in (b"09", b"AZ", b"az"):
    TERM[first : last + 1] = True

# Of a cell's four quarters, how many are there before the k-th, by the bits of those not empty.
BEFORE = np.array([[(bits & ((1 << k) - 1)).bit_count() for k in range(4)] for bits in range(16)])

RESULT = "item_id long, doc_id long, score long"


def terms(b: words.Block) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each term of a block, small letters standing for capitals A-Z, and the number
    of terms of each document."""
    starts, ends, owned = words.runs(TERM[b.data], b.bounds)
    return words.span_hashes(words.prefix_sums(b.data, words.FOLDED), starts, ends), np.diff(owned)


def counts(b: words.Block, known: np.ndarray) -> tuple[np.ndarray, ...]:
    """How often known terms (sorted hashes) occur in the documents of a block: document, term,
    occurrences; and each document's number of terms."""
    hashes, size = terms(b)
    doc = np.repeat(np.arange(len(size)), size)
    term = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    found = known[term] == hashes if len(known) else np.zeros(len(hashes), bool)
    pairs, times = np.unique(doc[found] * len(known) + term[found], return_counts=True)
    return *np.divmod(pairs, max(len(known), 1)), times, size


class Treap:
    """The k2-treap of a grid, given by the row, column and impact of each entry."""

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray):
        self.height = int(max(row.max(initial=0), column.max(initial=0))).bit_length()
        place = np.zeros(len(row), np.uint64)
        for k in range(self.height):  # row and column bits take turns, so a quarter's entries follow each other
            place |= (row >> k & 1).astype(np.uint64) << np.uint64(2 * k + 1) | (column >> k & 1).astype(np.uint64) << np.uint64(2 * k)
        entries = np.sort(place << np.uint64(IMPACT_BITS) | impact.astype(np.uint64))
        place, most = entries >> np.uint64(IMPACT_BITS), (entries & np.uint64((1 << IMPACT_BITS) - 1)).astype(np.float64)
        # Per level from the top: each cell's largest impact, its quarters that aren't empty, and
        # where these begin in the next level. A last cell without impact stands for all empty ones.
        self.levels = [(np.append(most, 0), None, None)]
        for _ in range(self.height):
            above = place >> np.uint64(2)
            begin = np.flatnonzero(np.append(True, above[1:] != above[:-1])) if len(above) else np.zeros(0, np.int64)
            quarters = np.bitwise_or.reduceat(np.uint8(1) << (place & np.uint64(3)).astype(np.uint8), begin) if len(begin) else np.zeros(0, np.uint8)
            most = np.maximum.reduceat(most, begin) if len(begin) else most
            self.levels.insert(0, (np.append(most, 0), np.append(quarters, np.uint8(0)), np.append(begin, 0)))
            place = above[begin]

    def search(self, rows: np.ndarray, weights: np.ndarray, best: int, found: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Columns with their scores, the sum of weighted impacts over ``rows``: all that can be
        among the ``best``. ``found`` is a heap of the best scores known before, and is kept."""
        inside = rows >> self.height == 0
        rows, weights = rows[inside], weights[inside]
        at_once = max(1, OPENED_AT_ONCE // max(len(rows), 1))
        start = np.zeros((1, len(rows)), np.int64)
        bound = self.levels[0][0][start] @ weights
        opened = [(-bound[0], 0, 0, np.zeros(1, np.int64), start, bound)]
        order = 1
        while opened:
            highest, _, level, column, cells, bound = heapq.heappop(opened)
            least = found[0] if len(found) == best else 1
            if -highest < least:
                return
            stays = bound >= least
            column, cells, bound = column[stays], cells[stays], bound[stays]
            if level == self.height:
                for score in bound:
                    if len(found) < best:
                        heapq.heappush(found, score)
                    elif score > found[0]:
                        heapq.heapreplace(found, score)
                yield column, bound
                continue
            _, quarters, begin = self.levels[level]
            impacts = self.levels[level + 1][0]
            lower = rows >> (self.height - 1 - level) & 1
            bits, begin = quarters[cells], begin[cells]
            halves = []
            for right in (0, 1):
                quarter = 2 * lower + right
                halves.append(np.where(bits >> quarter & 1, begin + BEFORE[bits, quarter], len(impacts) - 1))
            cells, column = np.concatenate(halves), np.concatenate([2 * column, 2 * column + 1])
            bound = impacts[cells] @ weights
            ranked = np.argsort(-bound, kind="stable")
            ranked = ranked[: np.count_nonzero(bound >= least)]
            for a in range(0, len(ranked), at_once):
                some = ranked[a : a + at_once]
                heapq.heappush(opened, (-bound[some[0]], order, level + 1, column[some], cells[some], bound[some]))
                order += 1


def item_terms(items: DataFrame) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """All terms of items, as sorted hashes, and for each item the places of its own in them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in words.blocks(batch.column(1)):
                hashes, size = terms(b)
                owner = batch.column(0).slice(b.first, b.last - b.first).take(pa.array(np.repeat(np.arange(len(size)), size)))
                yield pa.RecordBatch.from_arrays([owner, pa.array(hashes.view(np.int64))], ["item_id", "term"])

    rows = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null").mapInArrow(read, "item_id long, term long").distinct().toPandas()
    known, place = np.unique(rows["term"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    return known, {int(i): place[at] for i, at in rows.groupby("item_id").indices.items()}


def statistics(docs: DataFrame, known: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and how many documents hold each known term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 2, np.int64)
        for batch in batches:
            for b in words.blocks(batch.column(0)):
                _, term, _, size = counts(b, known)
                total[:-2] += np.bincount(term, minlength=len(known))
                total[-2:] += np.count_nonzero(size), size.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["k", "n"])

    rows = docs.select("text").mapInArrow(count, "k long, n long").groupBy("k").agg(F.sum("n").alias("n")).toPandas()  # one row per term
    total = np.zeros(len(known) + 2, np.int64)
    total[rows["k"]] = rows["n"]
    return int(total[-2]), int(total[-1]), total[:-2]


def _search_some(docs: DataFrame, items: DataFrame, best: int) -> DataFrame:
    """Candidates for the best documents of each of some items, the best of each task."""
    known, queries = item_terms(items)
    n_docs, n_terms, holding = statistics(docs, known)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.float64)
    # rows in order of frequency: rare terms share quarters, most of which are empty
    row = np.empty(len(known), np.int64)
    row[np.argsort(-holding, kind="stable")] = np.arange(len(known))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores: dict[int, list[int]] = {i: [] for i in queries}
        results: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {i: [] for i in queries}
        waiting: list[tuple[np.ndarray, ...]] = []

        def index_and_search() -> None:
            ids = np.concatenate([w[0] for w in waiting])
            shift = np.cumsum([0] + [len(w[0]) for w in waiting])
            column = np.concatenate([w[1] + s for w, s in zip(waiting, shift, strict=False)])
            treap = Treap(row[np.concatenate([w[2] for w in waiting])], column, np.concatenate([w[3] for w in waiting]))
            waiting.clear()
            for item, own in queries.items():
                new = [(ids[c], s) for c, s in treap.search(row[own], weight[own], best, scores[item])]
                if new:
                    doc, score = (np.concatenate(x) for x in zip(*results[item], *new, strict=True))
                    top = np.lexsort((doc, -score))[:best]
                    results[item] = [(doc[top], score[top])]

        for batch in batches:
            for b in words.blocks(batch.column(1)):
                doc, term, times, size = counts(b, known)
                norm = 50 + 50 * size * n_docs // max(n_terms, 1)
                impact = 10**9 * times // (1000 * times + 20 * norm[doc])
                waiting.append((batch.column(0).slice(b.first, b.last - b.first).to_numpy(), doc, term, impact))
                if sum(len(w[1]) for w in waiting) >= ENTRIES_AT_ONCE:
                    index_and_search()
        if waiting:
            index_and_search()
        for item, found in results.items():
            for doc, score in found:
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(doc), item)), pa.array(doc), pa.array(score.astype(np.int64))], ["item_id", "doc_id", "score"])

    return docs.mapInArrow(search, RESULT)


def ranked(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents (doc_id, text) for each item (item_id, text): item_id, rank from 1,
    doc_id and score. Only documents that share a weighty term count; ties go by doc_id."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = functools.reduce(DataFrame.union, [
        _search_some(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == k), best) for k in range(parts)
    ])
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents of the folder for each of its benchmark items."""
    return ranked(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
