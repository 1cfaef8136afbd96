"""Ingest runs that know seen files by a stored record."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from scenelake.sources import seen
from scenelake.streaming import bronze

FIRST, SECOND = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
# made-up names with characters that paths encode
NAMES = ["plain.xml", "two words.xml", "50%.xml", "a#b?c.xml", "é漢\u3000字.xml", "[x]{y}|^`.xml", "a&b=c+d;e,f@g!.xml", 'q"<>\\.xml']


def drop(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
        file.write(text)


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_rows_equal_those_of_the_stream(spark, scratch):
    landing = f"{scratch}/landing"
    for k, name in enumerate(NAMES):
        drop(landing, name, f"<a>{k} é</a>\r\n")
    drop(landing, "empty.xml", "")
    drop(landing, "_part.xml", "<a/>")
    assert seen.ingest_unseen(spark, landing, f"{scratch}/b1", f"{scratch}/record", FIRST) == len(NAMES) + 1
    bronze.ingest(spark, landing, f"{scratch}/b2", f"{scratch}/checkpoint", run_time=FIRST)
    landed = rows(bronze.read_bronze(spark, f"{scratch}/b1"))
    assert len(landed) == len(NAMES)
    # where a name has wildcards, the stream reads its neighbours again
    assert landed == rows(bronze.read_bronze(spark, f"{scratch}/b2").distinct())


def test_a_name_lands_once(spark, scratch):
    landing, tables = f"{scratch}/landing", (f"{scratch}/bronze", f"{scratch}/record")
    drop(landing, "a.xml", "first")
    drop(landing, "late.xml", "")
    assert seen.ingest_unseen(spark, landing, *tables, FIRST) == 2
    drop(landing, "a.xml", "edited")
    drop(landing, "late.xml", "filled")
    drop(landing, "A.xml", "another name")
    assert seen.ingest_unseen(spark, landing, *tables, SECOND) == 1
    assert seen.ingest_unseen(spark, landing, *tables, SECOND) == 0
    assert rows(seen.seen_files(spark, tables[1])) == [("A.xml", SECOND, True, 2), ("a.xml", FIRST, True, 1), ("late.xml", FIRST, False, 1)]
    assert rows(bronze.read_bronze(spark, tables[0]).select("file_name", "xml_content")) == [("A.xml", "another name"), ("a.xml", "first")]


def test_a_stopped_run_is_done_again(spark, scratch, monkeypatch):
    landing, tables = f"{scratch}/landing", (f"{scratch}/bronze", f"{scratch}/record")
    drop(landing, "a.xml", "text")
    with monkeypatch.context() as m:  # stops between the rows and the record
        m.setattr(seen, "base_name", lambda column: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            seen.ingest_unseen(spark, landing, *tables, FIRST)
    assert bronze.read_bronze(spark, tables[0]).count() == 1
    drop(landing, "b.xml", "text")
    assert seen.ingest_unseen(spark, landing, *tables, SECOND) == 2
    assert rows(bronze.read_bronze(spark, tables[0]).select("file_name", "ingestion_time")) == [("a.xml", SECOND), ("b.xml", SECOND)]
