"""Fingerprints of texts, against comparing the texts."""

from __future__ import annotations

import random

import pyarrow as pa
from conftest import prose

from scenelake.llm import fingerprints


def marked(*texts: str | None) -> list[str]:
    return fingerprints.fingerprints(pa.array(texts, pa.string()))


def test_spans_and_common_extensions_match_the_texts():
    chance = random.Random(1)
    for _ in range(400):
        x, y = (bytes(chance.choice(b"ab") for _ in range(chance.randint(0, 30))) for _ in range(2))
        i, k = chance.randint(0, len(x)), chance.randint(0, len(y))
        common = next((n for n in range(31) if x[i + n : i + n + 1] != y[k + n : k + n + 1] or i + n == len(x)), 0)
        a, b = fingerprints.Prefixes.of(x), fingerprints.Prefixes.of(y)
        assert a.agreement(i, b, k) == common
        j, m = chance.randint(i, len(x)), chance.randint(k, len(y))
        assert a.same(i, j, b, k, m) == (x[i:j] == y[k:m])


def test_likeness_follows_the_common_share():
    for size in (12, 60, 300, 5000):
        text, other = prose(size, size), prose(size + 1, size, stock=900)
        plain, tail, moved, unlike = marked(text, text[: len(text) * 3 // 4] + other[: len(text) // 4], other[: len(text) // 4] + text, other)
        assert 0.6 < fingerprints.likeness(plain, tail) < 0.8
        assert fingerprints.likeness(plain, unlike) < 0.1
        assert fingerprints.likeness(tail, plain) > 0.6
        if size >= 300:  # shorter texts have few marks to find moved parts by
            assert fingerprints.likeness(plain, moved) > 0.6


def test_repetitive_and_long_texts():
    again = "To " * 3000
    one, other, long = marked(again, again[:6750] + "x" * 2250, prose(5, 400_000))
    assert 0.65 < fingerprints.likeness(one, other) <= 0.76
    assert max(map(len, (one, other, long))) < 750


def test_equal_null_and_empty_texts(spark, odd_documents, no_documents):
    none, empty, word, same = marked(None, "", "word", "word")
    assert none == empty != word == same
    assert fingerprints.likeness(none, empty) == 1 and fingerprints.likeness(none, word) == fingerprints.likeness(word, none) == 0
    got = fingerprints.with_fingerprints(odd_documents.select("doc_id", "text", "key"), {"text": "mark"}, alike={"alike": ("mark", "mark")})
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    found = got.collect()
    assert got.columns == ["doc_id", "mark", "key", "alike"] and {r.alike for r in found} == {1.0}
    assert {r.doc_id: r.mark for r in found} == dict(zip(texts, marked(*texts.values()), strict=True))
    assert len({r.mark for r in found}) == len({t or "" for t in texts.values()})
    assert fingerprints.with_fingerprints(no_documents, {"text": "mark"}).count() == 0
