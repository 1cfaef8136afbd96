"""Toxicity, languages and quality rules on made-up texts; toxic words here are invented."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
from conftest import SCHEMA, prose, rows_of

from scenelake.llm import language, quality_rules, toxicity, words


def labelled(n: int = 1200) -> tuple[list, list]:
    chance, texts, labels = random.Random(1), [], []
    for i in range(1, n):
        sentences = [prose(i * 50 + k, 12) for k in range(chance.randint(1, 6))]
        if toxic := i % 4 == 0:
            sentences[chance.randrange(len(sentences))] += f" {chance.choice(['grolk', 'zwump', 'blixen'])} you"
        texts.append((i, ". ".join(sentences) + "."))
        labels.append((i, 1, int(toxic)))
    return texts, labels


def test_toxic_sentences_are_found_in_unseen_documents(spark):
    texts, labels = labelled()
    docs = spark.createDataFrame(rows_of(texts), SCHEMA).repartition(3)
    weights = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = [r for r in toxicity.score(docs, weights).collect() if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got) and len(got) > 200
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in got]) > 0.97
    assert all(re.search("grolk|zwump|blixen", s) for r in got if r.doc_id % 4 == 0 and r.predicted for s in r.offending)
    kept = toxicity.without_toxic(docs, weights)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in toxicity.score(docs, weights).where("predicted = 0").collect()}


def test_toxicity_without_labels_or_texts(spark, odd_documents, no_documents):
    none = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    weights = toxicity.fit(odd_documents, none)
    assert {r.score < 1e-6 for r in toxicity.score(odd_documents, weights).collect()} == {True}
    assert toxicity.score(no_documents, toxicity.fit(no_documents, none)).count() == 0
    assert toxicity.without_toxic(odd_documents, weights).count() == odd_documents.count()


def test_languages_and_mixtures_are_told_apart(spark):
    stock = {"aa": "the house and other things were over there", "bb": "das haus und andere dinge waren nicht schön", "cc": "la maison et les autres choses étaient là"}
    chance, rows = random.Random(2), []
    text = lambda lang, n: " ".join(chance.choice(stock[lang].split()) for _ in range(n))
    for i in range(1, 400):
        lang = chance.choice(list(stock))
        rows.append((i, text(lang, 30), lang))
    rows += [(1000, text("aa", 200) + " " + text("bb", 120), None), (1001, None, "aa"), (1002, "12 34 !", "bb"), (1003, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    got = {r.doc_id: r for r in language.identify(docs, *language.learn(docs)).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows[:399] if got[i].held_out]) > 0.97
    assert got[1000].lang_pred == "aa" and got[1000].languages == ["aa", "bb"] and abs(got[1000].shares[1] - 0.375) < 0.05
    assert [(got[i].lang_pred, got[i].score) for i in (1001, 1002, 1003)] == [("und", 0.0)] * 3


def test_a_language_does_not_depend_on_the_next_document():
    table = np.log(np.random.default_rng(3).dirichlet(np.ones(language.BUCKETS), 4).T)
    text = "ja"
    alone = next(iter(words.blocks(pa.array([text]))))
    for after in ("zz", "nein", "", "ü"):
        both = next(iter(words.blocks(pa.array([text, after]))))
        assert np.array_equal(language.shares(both, table)[0], language.shares(alone, table)[0])


def test_language_of_odd_and_empty_tables(odd_documents, no_documents):
    assert language.identify(odd_documents, *language.learn(odd_documents)).count() == odd_documents.count()
    assert language.identify(no_documents, *language.learn(no_documents)).count() == 0


def brute_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words),
    )


def test_quality_counts_match_brute_force(spark, odd_texts):
    texts = [t for t in odd_texts if t[1] is None or len(t[1]) < 9000] + [(50, (prose(7, 9) + "\n") * 3), (51, "#a b c d e\n" * 2 + prose(8, 60))]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA).repartition(3)
    got = quality_rules.judge(docs, np.zeros(quality_rules.BUCKETS, np.float32)).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert [(r.doc_id, *(r[n] for n in names)) for r in sorted(got, key=key)] == [(i, *brute_counts(t)) for i, t in sorted(texts, key=key)]
    assert all(r.kept == (not r.base_failed) for r in got)


def test_wording_far_from_trusted_text_is_dropped(spark):
    junk = lambda k: " ".join(f"{random.Random(k * 99 + j).getrandbits(40):x}" for j in range(40))
    stock = prose(5, 300).split()
    texts = [(k, " ".join(random.Random(k).choices(stock, k=60)) if k % 3 else junk(k)) for k in range(1, 301)]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 3 > 0), 0) for k in range(1, 100)], "doc_id long, quality int, toxic int")
    ratios = quality_rules.log_ratios(docs, quality_rules.trusted_ids(labels))
    got = {r.doc_id: r.kept for r in quality_rules.judge(docs, ratios).collect()}
    assert np.mean([kept == (k % 3 > 0) for k, kept in got.items()]) > 0.95


def test_scores_and_counts_do_not_depend_on_neighbours(spark):
    text, schema = prose(9, 12), "doc_id long, text string"
    ratios = np.random.default_rng(3).normal(size=quality_rules.BUCKETS).astype(np.float32)
    docs = spark.createDataFrame([(1, text), (2, "zz" + text), (3, text), (4, "ab"), (5, text), (6, "")], schema).coalesce(1)
    got = {r.doc_id: r.log_ratio for r in quality_rules.judge(docs, ratios).collect()}
    assert np.allclose([got[3], got[5]], got[1], atol=1e-9) and got[4] == got[6] == 0
    trusted = spark.createDataFrame([(1,)], "doc_id long")
    together, apart = (quality_rules.log_ratios(d, trusted) for d in (docs, docs.repartition(6, "doc_id")))
    assert (together == apart).all()


def test_quality_of_an_empty_table(spark, no_documents):
    nothing = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    ratios = quality_rules.log_ratios(no_documents, quality_rules.trusted_ids(nothing))
    assert quality_rules.judge(no_documents, ratios).count() == 0
