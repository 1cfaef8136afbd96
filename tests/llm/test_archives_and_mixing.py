"""Web archives and source mixing against plain versions."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from conftest import SCHEMA, prose, rows_of

from scenelake.llm import mixing, warc
from scenelake.session import work_folder

PAGES = "page_id long, url string, captured string, html string, run string"
# made-up pages: repeated, null, empty and long payloads, odd addresses, a column named like the reader's own
ADDRESSES = ["http://b.example/x?q=1", "https://www.a.example/", None, "", "http://[broken", "HTTP://B.example/X", "line\nbreak"]
PAYLOADS = ["<p>one</p>", None, "", "<p>é 漢</p>\r\n\r\nWARC/1.1\r\n", "x" * 300_000]


def captures_of(spark, rows: list[tuple]) -> list:
    folder = work_folder(spark, "archives")
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    return warc.histories(warc.read_runs(warc.write_archives(pages, folder), folder)).collect()


def test_archives_give_back_every_page_in_order(spark):
    rows = [(k, ADDRESSES[k % 7], f"2024-01-{1 + k % 9:02}T00:00:00Z", PAYLOADS[k % 5], "x") for k in range(1, 60)]
    got = captures_of(spark, rows)
    first: dict[bytes, int] = {}
    for page, _, _, html, _ in rows:
        first.setdefault((html or "").encode(), page)
    want = {}
    for page, _, _, html, _ in rows:
        data = (html or "").encode()
        origin = None if first[data] == page else first[data]
        want[page] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if origin else "response", origin)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == want
    places = [(r.url_key, r.captured, r.page_id) for r in got]
    assert len(got) == len(rows) and places == sorted(places)


def test_no_pages_give_no_captures(spark):
    assert captures_of(spark, []) == []


@pytest.mark.parametrize("k", [0, 1, 2, 3, 7, 16])
def test_runs_are_merged_in_order(k):
    chance = random.Random(k)
    runs = [sorted((chance.randrange(20),) for _ in range(chance.randrange(9))) for _ in range(k)]
    assert list(warc.merge([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_sources_come_near_their_targets(spark):
    texts = [(k, prose(k, 5 + k * 7 % 90)) for k in range(1, 400)]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    plan = mixing.plan(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in plan:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    words = defaultdict(int)
    for row in rows_of(texts):
        words[row[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", row[1]))
    assert sizes == words and len(plan) == len(texts)
    assert sum(target.values()) == pytest.approx(1.5 * sum(words.values()))
    assert all(abs(taken[s] - target[s]) <= 100 for s in target)
    again = mixing.plan(docs.repartition(7)).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in plan}
    copies = Counter(r.doc_id for r in mixing.mix(docs).collect())
    assert copies == {r.doc_id: r.copies for r in plan if r.copies}


def test_targets_stop_at_twice_a_source():
    # by shares 3, 1 and 2, 'a' would get 750 of 1,500 words but stops at 200; null would get
    # two thirds of the other 1,300 but stops at 800; 'b' gets what is left
    assert mixing.targets({"b": 500, None: 400, "a": 100}) == {"a": 200, "b": 500, None: 800}


def test_mixing_odd_and_empty_tables(odd_documents, no_documents):
    assert mixing.mix(odd_documents).columns == odd_documents.columns
    assert mixing.plan(odd_documents).count() == odd_documents.count()
    assert mixing.mix(no_documents).count() == 0
