"""Packing, against the tokenizer's own ids and the laws of a packing."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from conftest import SCHEMA, prose, rows_of

from scenelake.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.default_tokenizer()


def ids_of(path: str, text: str | None) -> np.ndarray:
    own = packing.encoder(path).tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*own, packing.END], "<u4")


def test_ids_are_the_tokenizers(tokenizer):
    chance = random.Random(4)
    marks = "ab Zé9'. \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x00\x7f\x85\xa0²'s"
    texts = ["".join(chance.choice(marks) for _ in range(chance.randint(0, 12))) for _ in range(20_000)]
    code = packing.encoder(tokenizer)
    assert [np.frombuffer(i, "<u4").tolist() for i in code.encode(texts)] == [e.ids for e in code.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_every_token_has_one_place(spark, odd_texts, tokenizer):
    texts = odd_texts + [(100 + k, prose(k, 1 + k * 7 % 600)) for k in range(300)]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA).repartition(3)
    rows = packing.pack(packing.pieces(docs, tokenizer)).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        own[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    expected = defaultdict(list)
    for i, t in texts:
        ids = ids_of(tokenizer, t)
        edges = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        expected[i] += [(k, a, z - a, zlib.crc32(ids[a:z].tobytes())) for k, (a, z) in enumerate(zip(edges, edges[1:]))]
    assert {i: sorted(p) for i, p in own.items()} == {i: sorted(p) for i, p in expected.items()}
    for places in sequences.values():
        assert [a for a, _ in sorted(places)] == np.cumsum([0, *(n for _, n in sorted(places))])[:-1].tolist() and sum(n for _, n in places) <= 1024
    assert len(sequences) <= -(-sum(r.length for r in rows) // 1024) + 1


def test_full_pieces_are_sequences_of_their_own(spark):
    parts = spark.createDataFrame([(k, 0, 0, 1024, 0) for k in range(50)] + [(99, 0, 0, 5, 0)], packing.PIECES)
    rows = packing.pack(parts).collect()
    assert len({r.sequence_id for r in rows}) == 51 and {r.offset for r in rows} == {0}


def test_an_empty_table_has_no_sequences(no_documents, tokenizer):
    assert packing.pack(packing.pieces(no_documents, tokenizer)).count() == 0
