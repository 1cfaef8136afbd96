"""The store of files that are delivered again with corrections."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from tests.docs import bronze_frame, document, obstacle, problem, state

from scenelake.operators import reports, tables
from scenelake.operators.documents import documents, judged_view
from scenelake.operators.parse import parse_documents
from scenelake.plans import store

DAY = dt.datetime(2025, 1, 1)
TRACK = obstacle(7, states=[state(1), state(2), state(3)])


def deliver(spark, folder: str, files: dict[str, str]) -> str:
    target = folder.removeprefix("file:") + f"-{len(os.listdir(os.path.dirname(folder)))}"
    os.makedirs(target)
    for name, text in files.items():
        with open(f"{target}/{name}", "w") as out:
            out.write(text)
    return target


def rows(df) -> list[str]:
    return sorted(str(r) for r in df.collect())


def assert_consistent(spark, folder: str, texts: dict[str, str]) -> None:
    """The store holds these files, and silver equals a parse of them all."""
    held = store.stored_files(spark, folder)
    assert {r.file_name: r.xml_content for r in held.collect()} == texts
    view = judged_view(parse_documents(held)).cache()
    for name, df in tables.silver_tables_from_view(view).items():
        assert rows(store.stored_table(spark, folder, name)) == rows(df), name


def test_corrected_files_replace_all_that_they_left(spark, scratch):
    first = {"a.xml": document(benchmark="A", body=TRACK + problem(1)), "b.xml": "not a document", "c.xml": document(benchmark="C")}
    store.take_delivery(spark, deliver(spark, scratch, first | {"zero.xml": "", "_part.xml": "x", ".b.xml": "x"}), scratch, DAY, parts=3)
    assert_consistent(spark, scratch, first)
    second = {"a.xml": "broken by an edit", "b.xml": document(benchmark="B", body=TRACK), "d.txt": "a note"}
    store.take_delivery(spark, deliver(spark, scratch, second | {"c.xml": ""}), scratch, DAY, parts=3)
    assert_consistent(spark, scratch, first | second)
    codes = {r.file_name: (r.first_error_code, r.error_code) for r in store.judged_files(spark, scratch).collect()}
    bad = "malformed_xml"
    assert codes == {"a.xml": (None, bad), "b.xml": (bad, None), "c.xml": (None, None), "d.txt": (bad, bad)}
    store.take_delivery(spark, deliver(spark, scratch, {}), scratch, DAY, parts=3)
    assert_consistent(spark, scratch, first | second)


def test_a_delivery_leaves_the_files_of_others_alone(spark, scratch):
    def written() -> dict[str, int]:
        found = (os.path.join(f, n) for f, _, names in os.walk(scratch.removeprefix("file:")) for n in names if n.startswith("part-"))
        return {f: os.stat(f).st_mtime_ns for f in found if "_pending" not in f}

    texts = {f"{k}.xml": document(benchmark=f"B{k}", body=TRACK) for k in range(6)}
    store.take_delivery(spark, deliver(spark, scratch, texts), scratch, DAY, parts=2)
    before = written()
    edits = {"0.xml": document(benchmark="edited", body=TRACK), "1.xml": "broken by an edit"}
    store.take_delivery(spark, deliver(spark, scratch, edits), scratch, DAY, parts=2)
    assert before.items() <= written().items()
    assert_consistent(spark, scratch, texts | edits)
    store.merge_parts(spark, scratch)
    assert_consistent(spark, scratch, texts | edits)
    assert spark.read.parquet(f"{scratch}/scenarios").where("held").count() == 5  # no replaced row is left
    for k in (2, 3, 4):  # more deliveries than parts
        edits[f"{k}.xml"] = document(benchmark=f"edited {k}")
        store.take_delivery(spark, deliver(spark, scratch, {f"{k}.xml": edits[f"{k}.xml"]}), scratch, DAY, parts=2)
    assert_consistent(spark, scratch, texts | edits)
    assert {r.part for r in spark.read.parquet(f"{scratch}/documents").select("part").distinct().collect()} <= {1, 2}


def test_a_stopped_run_is_finished_by_the_next(spark, scratch, monkeypatch):
    text = {"a.xml": document(benchmark="A", body=TRACK)}
    store.take_delivery(spark, deliver(spark, scratch, text), scratch, DAY, parts=2)

    def stop(*_):
        raise KeyboardInterrupt

    new = {"a.xml": document(benchmark="A2"), "b.xml": document(benchmark="B")}
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(store, "_publish", stop)
        store.take_delivery(spark, deliver(spark, scratch, new), scratch, DAY, parts=2)
    assert_consistent(spark, scratch, text)
    store.take_delivery(spark, deliver(spark, scratch, {"c.xml": "c"}), scratch, DAY, parts=2)
    assert_consistent(spark, scratch, new | {"c.xml": "c"})


def test_reports_read_stored_documents_without_parsing(spark, scratch):
    bronze = bronze_frame(spark, [document(benchmark="A", body=TRACK), "no document", document(benchmark="B", body=TRACK)])
    store.replace_files(spark, bronze, scratch)
    report = reports.speed_by_obstacle_type(store.stored_documents(spark, scratch))
    assert rows(report) == rows(reports.speed_by_obstacle_type(documents(parse_documents(bronze))))
    assert "from_xml" not in report._jdf.queryExecution().toString()
