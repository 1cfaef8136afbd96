"""Made-up documents with every oddity that the text operators must bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, island int, key string, block int, rate double"


def prose(seed: int, n: int, stock: int = 400) -> str:
    """``n`` words of made-up text."""
    chance = random.Random(seed)
    pool = ["".join(chance.choice("abcdefghiklmnoprstu") for _ in range(2 + k % 7)) for k in range(stock)]
    return " ".join(chance.choice(pool) for _ in range(n))


def rows_of(texts: list[tuple]) -> list[tuple]:
    """Rows of id and text with made-up other columns, some named like the operators' own."""
    return [(i, t, (None, "aa", "bb")[k % 3], (None, "web", "books")[k % 3], None, k, "x", k, 0.5) for k, (i, t) in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple]:
    long = prose(1, 6000)
    base = prose(2, 300)
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "Word"), (6, base), (7, base.upper()), (8, base + " end"),
        (9, long), (10, f"{prose(3, 50)} {long[5000:9000]}"), (11, "ß é 漢字 🙂 " * 40), (12, "a" * 5000), (13, "a" * 5000 + "b"),
        (14, "one\ntwo three\none\n\none"), (15, "!!! ### 123"), (16, "<|endoftext|> stays text"), (16, "<|endoftext|> stays text"),
        (17, base.replace("a", "o", 1)), (9_000_000_000, prose(4, 40)), (None, "a row without an id"),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    return spark.createDataFrame(rows_of(odd_texts), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
