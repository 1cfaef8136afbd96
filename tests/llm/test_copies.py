"""Equal texts, similar texts and repeated passages, against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import duckdb
import numpy as np
import pytest
from conftest import SCHEMA, prose, rows_of

from scenelake.llm import exact_dedup, jaccard_join, repeats
from scenelake.llm.components import components


def test_equal_texts_match_their_sql(spark, odd_documents):
    documents = odd_documents.select("doc_id", "text").toPandas()  # read by the SQL below
    expected = duckdb.sql(exact_dedup.DOCUMENT_COPIES_SQL).fetchall()
    got = exact_dedup.groups_of_copies(odd_documents).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[4])
    same = lambda r: (*r[:3], bool(r[3]) or r[0] == r[1], r[4])
    assert documents.shape[0] == len(got)
    ids = lambda rows: [same(tuple(None if v != v else v for v in r)) for r in sorted(rows, key=key) if r[0] == r[0] and r[0] is not None]
    assert ids(map(tuple, got)) == ids(expected)


def test_the_directory_splits_until_buckets_fit(spark):
    chance = random.Random(5)
    counts = {cell: chance.randint(1, 9) for cell in chance.sample(range(2**16), 300)} | {7: 500}
    cells = spark.createDataFrame(list(counts.items()), "cell int, n long")
    got = exact_dedup.directory(cells, most=60).collect()
    assert set(counts) <= {r.cell for r in got} and len(got) == len({r.cell for r in got})
    load: dict[tuple, int] = {}
    for r in got:
        assert r.bucket == r.cell >> (16 - r.depth) << (16 - r.depth)
        load[r.bucket, r.depth] = load.get((r.bucket, r.depth), 0) + counts.get(r.cell, 0)
    assert all(n <= 60 or depth == 16 for (_, depth), n in load.items())


def test_one_of_each_group_stays_with_its_columns(odd_documents, odd_texts):
    got = exact_dedup.without_copies(odd_documents)
    assert got.columns == odd_documents.columns
    distinct = {(t or "").encode().lower() for _, t in odd_texts}
    assert sorted((r.text or "").encode().lower() for r in got.collect()) == sorted(distinct)


def shingles(text: str | None, n: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_links(texts: list[tuple], n: int, percent: int) -> dict:
    sets = [(i, shingles(t, n)) for i, t in texts]
    label = {i: i for i, _ in texts}
    for k, (a, x) in enumerate(sets):
        for b, y in sets[:k]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((label[a], label[b]))
                label = {i: low if v == high else v for i, v in label.items()}
    return {i: (len(x), label[i]) for i, x in sets}


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_similar_documents_match_brute_force(spark, odd_texts, n, percent):
    chance, texts = random.Random(n), [t for t in odd_texts if t[0] is not None]
    texts = list(dict(texts).items())
    for group in range(12):
        words = prose(100 + group, chance.choice([6, 15, 60, 200])).split()
        for copy in range(9):
            own = list(words)
            for _ in range(chance.randint(0, max(1, len(own) // 25))):
                own[chance.randrange(len(own))] = f"new{chance.randrange(50)}"
            texts.append((1000 + 20 * group + copy, " ".join(own)))
    docs = spark.createDataFrame(rows_of(texts), SCHEMA).repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs, n, percent).collect()}
    assert got == brute_links(texts, n, percent)


def test_large_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART", 7)
    words = prose(50, 120).split()
    texts = []
    for k in range(60):
        own = list(words)
        own[k % 5 * 20] = f"other{k}"
        texts.append((k + 1, " ".join(own)))
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == brute_links(texts, 4, 85)


def test_the_tree_parts_only_what_cannot_link():
    chance = np.random.default_rng(3)
    sets = [np.unique(chance.integers(0, 1 << 64, n, np.uint64)) for n in chance.integers(20, 3000, 60)]
    sets += [np.unique(np.append(s[len(s) // 20 :], chance.integers(0, 1 << 64, len(s) // 25, np.uint64))) for s in sets[:40]]
    sizes = np.array([len(s) for s in sets])
    label = jaccard_join.possible_groups([jaccard_join.group_counts(s) for s in sets], sizes, 85)
    assert (label[60:] == label[:40]).all()
    assert len(set(label)) > 50  # most sets without a link are told apart
    assert (jaccard_join.linked(sets, np.ones(len(sets), bool), 85)[60:] == np.arange(40)).all()


def test_sets_of_very_different_size_link_when_little_overlap_is_asked(spark):
    text = lambda n: " ".join(f"w{k}" for k in range(n + 3))  # n shingles of four words
    docs = spark.createDataFrame(rows_of([(1, text(1000)), (2, text(2500)), (3, text(6300))]), SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs, 4, 40).collect()}
    assert got == {1: (1000, 1), 2: (2500, 1), 3: (6300, 3)}


def test_components_of_long_chains(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, 90), (90, 80), (200, 200)]
    got = {r.doc_id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 1 for k in range(1, 41)} | {k: 80 for k in (80, 90, 100)}


def brute_repeats(texts: list[tuple]) -> dict:
    seen, out = set(), {}
    for i, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if (own := data[k : k + 100]) in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(own)
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        out[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages_match_brute_force(spark, odd_texts):
    texts = list(dict(t for t in odd_texts if t[0] is not None).items())
    passage, chance = prose(60, 80), random.Random(8)
    for k in range(40):
        a = chance.randrange(200)
        texts.append((100 + k, f"{prose(61 + k, 20)} {passage[a : a + chance.randint(90, 250)]} {prose(161 + k, 20)}"))
    texts += [(200, "abc" * 100), (201, ("xy" * 60 + "-") * 5), (202, "é" * 130), (203, passage * 3)]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA).repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in repeats.without_repeats(docs).collect()}
    assert got == brute_repeats(texts)


def test_empty_tables(no_documents):
    for operator in (exact_dedup.groups_of_copies, exact_dedup.without_copies, jaccard_join.similar_documents, repeats.without_repeats):
        assert operator(no_documents).count() == 0


def test_rows_without_id_or_repeated_do_not_stop_a_run(odd_documents):
    for operator in (jaccard_join.similar_documents, repeats.without_repeats):
        assert operator(odd_documents).count() >= odd_documents.count()
