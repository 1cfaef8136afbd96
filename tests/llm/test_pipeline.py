"""Stages of the corpus pipeline that take copies out, on made-up documents."""

from __future__ import annotations

from tests.llm.conftest import SCHEMA, prose, rows_of

import corpus_pipeline


def test_one_of_each_group_of_copies_stays(spark, scratch):
    base, other = prose(11, 200), prose(12, 200)
    texts = [(1, base), (2, base.upper()), (3, base + " more"), (4, other), (5, None), (6, ""), (7, "short"), (8, prose(13, 90))]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    exact = corpus_pipeline.remove_copies(spark, docs, scratch)
    assert exact.columns == docs.columns
    assert sorted(r.doc_id for r in exact.collect()) == [2, 3, 4, 6, 7, 8]
    exact.write.parquet(scratch)
    near = corpus_pipeline.remove_near_copies(spark, spark.read.parquet(scratch), scratch)
    assert near.columns == docs.columns
    kept = {r.doc_id: r.text for r in near.collect()}
    assert sorted(kept) == [2, 4, 6, 7, 8] and kept[4] == other
    assert [name for name, _ in corpus_pipeline.STAGES][1:3] == ["exact dedup", "n-gram Jaccard join"]
