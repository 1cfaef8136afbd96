"""Ranked search, against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from conftest import SCHEMA, prose, rows_of

from scenelake.llm import ranked_search


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_ranks(docs: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(w for _, c in counted for w in c)
    queries: dict = {}
    for i, t in items:
        queries.setdefault(i, set()).update(terms(t))
    out = []
    for i, own in queries.items():
        scores = []
        for doc, c in counted:
            norm = 50 + (50 * sum(c.values()) * n_docs) // max(n_terms, 1)
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * ((10**9 * c[w]) // (1000 * c[w] + 20 * norm)) for w in own if c[w]
            ), doc))
        out += [(i, k, doc, -s) for k, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:best], 1) if i is not None]
    return sorted(out)


@pytest.mark.parametrize("at_once", [300, ranked_search.ENTRIES_AT_ONCE])
def test_ranks_match_brute_force(spark, odd_texts, monkeypatch, at_once):
    monkeypatch.setattr(ranked_search, "ENTRIES_AT_ONCE", at_once)
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 10)
    docs = odd_texts + [(100 + k, prose(k % 90, 5 + k % 70)) for k in range(300)]  # with many equal texts
    items = [(k, prose(k, 1 + 3 * k)) for k in range(25)] + [(3, "one more text"), (3, "one more text"), (50, None), (51, "!"), (52, "Ünknown"), (None, "word")]
    got = ranked_search.ranked(spark.createDataFrame(rows_of(docs), SCHEMA).repartition(3), spark.createDataFrame(items, "item_id long, text string"), best=7)
    assert sorted(map(tuple, got.collect())) == brute_ranks(docs, items, 7)


def test_the_treap_finds_the_best_columns():
    chance = np.random.default_rng(1)
    for _ in range(100):
        grid = (chance.random(chance.integers(1, 60, 2)) < chance.random()) * chance.integers(1, 1000)
        row, column = np.nonzero(grid)
        own = chance.choice(len(grid) + 9, chance.integers(1, len(grid) + 1), replace=False)  # some rows lie outside
        weights = chance.integers(0, 9, len(own)).astype(float)
        inside = own < len(grid)
        scores = (grid[own[inside]] * weights[inside, None]).sum(axis=0)
        found = [(-s, c) for cs, ss in ranked_search.Treap(row, column, grid[row, column]).search(own, weights, 5, []) for c, s in zip(cs, ss, strict=True)]
        assert sorted(found)[:5] == sorted((-s, c) for c, s in enumerate(scores) if s > 0)[:5]


def test_empty_tables(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ranked_search.ranked(no_documents, items).count() == 0
    assert ranked_search.ranked(odd_documents, items.where("item_id is null")).count() == 0
