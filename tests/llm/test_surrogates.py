"""Surrogates for personal data. All addresses, numbers, names and keys here are made up."""

from __future__ import annotations

import re

import pytest
from conftest import SCHEMA, rows_of

from scenelake.llm import surrogates

TEXTS = {
    1: "Write to ann.lee7@mail.example.com or call +1 (017) 555-7713, says Mrs. Ann Lee.",
    2: "ann.lee7@mail.example.com again; card 4929 3483 8514 6306, host 10.20.30.40.",
    3: 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" for Mr Bob Lee and Mr Lee',
    4: "Nothing personal in 12 words, version 1.2.3, year 2024.",
    5: None, 6: "", 7: "Госпожа Анна Иванова", 8: "10.20.30.40", 9: "père.12@mail.example.org",
}


@pytest.fixture(scope="module")
def replaced(spark):
    docs = spark.createDataFrame(rows_of(list(TEXTS.items())), SCHEMA).repartition(3)
    return {r.doc_id: (r.text, r.n_entities) for r in surrogates.with_surrogates(docs, "a key for this test").collect()}


def test_personal_data_is_replaced_and_the_rest_stays(replaced):
    assert {i: n for i, (_, n) in replaced.items()} == {1: 3, 2: 3, 3: 3, 4: 0, 5: 0, 6: 0, 7: 1, 8: 1, 9: 1}
    for i in (4, 5, 6):
        assert replaced[i][0] == TEXTS[i]
    for real in ("ann.lee7", "7713", "Ann", "Lee", "4929 3483", "10.20.30.40", "04dbebab", "Bob", "Анна", "Иванова", "père"):
        assert not any(real in (t or "") for t, _ in replaced.values())
    assert re.fullmatch(r"Write to [a-z]{3}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.com or call \+1 \(\d{3}\) \d{3}-\d{4}, says Mrs\. \w+ \w+\.", replaced[1][0])
    assert re.fullmatch(r"Госпожа [А-Я][а-я]+ [А-Я][а-я]+", replaced[7][0])


def test_equal_values_read_the_same_everywhere(replaced):
    mail = r"\S+@\S+\.com"
    assert re.search(mail, replaced[1][0])[0] == re.search(mail, replaced[2][0])[0]
    assert replaced[8][0] in replaced[2][0]
    family = re.search(r"Mrs\. \w+ (\w+)", replaced[1][0])[1]
    assert re.search(r"Mr \w+ (\w+) and Mr (\w+)$", replaced[3][0]).groups() == (family, family)


def test_cards_keep_their_check_sum(spark, replaced):
    def luhn(text: str) -> int:
        digits = [int(c) for c in reversed(text) if c.isdigit()]
        return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10

    new = re.search(r"card ([\d ]+),", replaced[2][0])[1]
    assert luhn(new) == luhn("4929 3483 8514 6306") and re.fullmatch(r"4\d{3}( \d{4}){3}", new)


def test_national_phone_numbers_are_replaced_and_other_digits_stay(spark):
    phones = [
        "(555) 123-4567", "555-123-4567", "555.123.4567", "1-555-123-4567", "030 12345678", "(030) 12345678", "030/1234567",
        "01 23 45 67 89", "020 7946 0958", "01712345678", "8 (495) 123-45-67", "+49 (0)30 12345678", "Tel. 5551234567",
    ]
    others = [
        "01.02.2024 10:30", "01-02-24 05-06-24", "2024-01-02 03:04:05", "pages (2019) 123-145", "0.12345678", "912 345 678 people",
        "id 5551234567", "1 234 567 890", "10-20-30", "from 1999 to 2005",
    ]
    texts = [(i, f"We wrote {t}, then left.") for i, t in enumerate(phones + others)]
    got = {r.doc_id: r for r in surrogates.with_surrogates(spark.createDataFrame(rows_of(texts), SCHEMA), "k").collect()}
    shape = lambda text: re.sub(r"\d", "0", text)
    for i, text in texts:
        assert got[i].n_entities == (i < len(phones)), text
        assert (got[i].text != text) == (i < len(phones)) and shape(got[i].text) == shape(text), text


def test_names_are_replaced_wherever_they_stand_in_their_document(spark):
    texts = [(1, "Lee's house. Mrs. Ann Lee came. Then Lee said: Ann Lee, Leeds. LEE: yes, lee."), (2, "Lee alone has no title here.")]
    got = {r.doc_id: r for r in surrogates.with_surrogates(spark.createDataFrame(rows_of(texts), SCHEMA), "k").collect()}
    given, family = re.search(r"Mrs\. (\w+) (\w+)", got[1].text).groups()
    assert {given, family}.isdisjoint({"Ann", "Lee"})
    assert got[1].text == f"{family}'s house. Mrs. {given} {family} came. Then {family} said: {given} {family}, Leeds. {family.upper()}: yes, lee."
    assert got[1].n_entities == 6 and (got[2].text, got[2].n_entities) == (texts[1][1], 0)


def test_surrogates_stay_distinct_when_there_are_few(spark):
    values = spark.createDataFrame([("female", f"Name{k}") for k in range(600)], "kind string, value string")
    got = [r.surrogate for r in surrogates.distinct_surrogates(values, "k").collect()]
    assert len(got) == len(set(got)) == 600


def test_odd_and_empty_tables(odd_documents, no_documents):
    assert surrogates.with_surrogates(odd_documents, "k").count() == odd_documents.count()
    assert surrogates.with_surrogates(no_documents, "k").count() == 0


def test_short_and_odd_addresses_end(spark):
    texts = [(k, f"see {a}{b}@{c}.co now") for k, (a, b, c) in enumerate((a, "", c) for a in "abcdefghijklmnopqrst" for c in "abcdefghijklmnop")]
    texts += [(1000, "see _@_.com now"), (1001, "see %@_.com now")]
    got = {r.doc_id: r.text for r in surrogates.with_surrogates(spark.createDataFrame(rows_of(texts), SCHEMA), "k").collect()}
    new, old = {t.split()[1] for t in got.values()}, {t.split()[1] for _, t in texts}
    assert len(new) == len(texts) == 322 and not new & old
