"""Corpus manifests, against trees that are hashed in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from conftest import SCHEMA, rows_of
from pyspark.sql import functions as F

from scenelake.llm import merkle


def hashed(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return hashed(*(written(row[name]) for name in merkle.FIELDS))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over nodes, and each node's siblings up to it."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = nodes[i // 16 * 16 : i // 16 * 16 + 16]
            proofs[k].append(("".join(run[: i % 16]), "".join(run[i % 16 + 1 :])))
        at = [i // 16 for i in at]
        nodes = [hashed(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def expected(rows: list) -> list[tuple]:
    sources: dict = {}
    for r in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r))):
        sources.setdefault(r.source, []).append(r)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    below = {s: tree([leaf(r) for r in sources[s]]) for s in names}
    root, tops = tree([below[s][0] for s in names])
    return [
        (r.doc_id, leaf(r), below[s][0], root, own + top)
        for s, top in zip(names, tops, strict=True) for r, own in zip(sources[s], below[s][1], strict=True)
    ]


def listed(rows: list) -> list[tuple]:
    return sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in rows), key=str)


def test_proofs_of_odd_documents(odd_documents):
    got = merkle.manifest(odd_documents, carry=["rate"])
    assert {r.rate for r in got.collect()} == {0.5}
    assert listed(got.collect()) == sorted(expected(odd_documents.collect()), key=str)


@pytest.mark.parametrize("sizes", [[1], [2], [16], [17], [1, 1], [700, 1, 16, 257, 3], [1] * 20])
def test_sources_of_all_sizes(spark, sizes):
    rows = [(7 * k + 1000 * s, f"text {k}", None, f"source {s}", k, 0, "", 0, 0.0) for s, n in enumerate(sizes) for k in range(n)]
    random.Random(3).shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert listed(merkle.manifest(docs).collect()) == sorted(expected(docs.collect()), key=str)


def test_a_proof_leads_to_the_root_only_from_its_document(spark):
    docs = spark.createDataFrame(rows_of([(k, f"Text {k}") for k in range(40)]), SCHEMA)
    changed = merkle.leaf_digest(text=F.when(F.col("doc_id") == 5, "text 5").otherwise(F.col("text")))
    got = merkle.manifest(docs.withColumn("found", changed), carry=["found"])
    same = got.select("doc_id", (merkle.folded(F.col("found"), F.col("proof")) == F.col("root")).alias("same")).collect()
    assert [r.doc_id for r in same if not r.same] == [5]


def test_an_empty_table_has_an_empty_manifest(no_documents):
    assert merkle.manifest(no_documents).count() == 0
