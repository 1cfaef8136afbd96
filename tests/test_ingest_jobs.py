"""Bronze ingest stream, the parse job's overwrite and breaker, merge and streaming parse."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from scenelake.operators import quality
from scenelake.operators.parse import parse_documents
from scenelake.plans import catalog, jobs
from scenelake.session import Schema
from scenelake.sources import tree
from scenelake.streaming import bronze as bronze_stream
from scenelake.streaming import silver as silver_stream
from tests.docs import VALID, bronze_frame, document


def _write(folder, name, text, mtime=None):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    if mtime is not None:
        ts = mtime.timestamp()
        os.utime(path, (ts, ts))


def test_ingest_sequence(spark, scratch):
    landing, bronze, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    _write(landing, "a.xml", "<a>\n1\n</a>\n")
    _write(landing, "b c.xml", "<b/>")
    assert bronze_stream.ingest(spark, landing, bronze, ckpt)["bronze_rows"] == 2
    assert bronze_stream.ingest(spark, landing, bronze, ckpt)["new_rows"] == 0
    _write(landing, "a.xml", "<a>edited</a>")
    assert bronze_stream.ingest(spark, landing, bronze, ckpt)["new_rows"] == 0
    _write(landing, "old.xml", "<old/>", mtime=dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc))
    _write(landing, "notes.txt", "plain notes")
    _write(landing, "zero.xml", "")
    _write(landing, "_tmp.xml", "<t/>")
    _write(landing, ".hidden.xml", "<t/>")
    _write(landing, "x.cr.xml", "<x/>")
    assert bronze_stream.ingest(spark, landing, bronze, ckpt)["new_rows"] == 3
    rows = {r.file_name: r for r in bronze_stream.read_bronze(spark, bronze).collect()}
    assert set(rows) == {"a.xml", "b%20c.xml", "old.xml", "notes.txt", "x.cr.xml"}
    assert rows["a.xml"].xml_content == "<a>\n1\n</a>\n"
    assert (rows["notes.txt"].scenario_id, rows["x.cr.xml"].scenario_id, rows["b%20c.xml"].scenario_id) == ("", "x.cr", "b%20c")
    assert rows["b%20c.xml"].source_path.endswith("/landing/b%20c.xml")


def test_ingest_restart_loses_nothing(spark, scratch):
    landing, bronze, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    for i in range(7):
        _write(landing, f"f{i}.xml", f"<f{i}/>")
    bronze_stream.ingest(spark, landing, bronze, ckpt, max_files_per_batch=2, stop_after_batches=1)
    bronze_stream.ingest(spark, landing, bronze, ckpt, max_files_per_batch=2)
    names = [r.file_name for r in bronze_stream.read_bronze(spark, bronze).collect()]
    assert sorted(names) == [f"f{i}.xml" for i in range(7)]


def test_ingest_looks_up_many_files_in_few_tasks(spark, scratch, monkeypatch):
    for i in range(40):
        _write(f"{scratch}/landing", f"f{i}.xml", f"<f{i}/>")
    before, during = spark.conf.get(bronze_stream.LISTING_TASKS), []
    drain = bronze_stream.drain
    monkeypatch.setattr(bronze_stream, "drain", lambda *args: during.append(int(spark.conf.get(bronze_stream.LISTING_TASKS))) or drain(*args))
    landed = bronze_stream.ingest(spark, *(f"{scratch}/{n}" for n in ("landing", "bronze", "checkpoint")))
    assert landed["new_rows"] == 40 and during == [spark.sparkContext.defaultParallelism]
    assert spark.conf.get(bronze_stream.LISTING_TASKS) == before


def _bad(i):
    return f"<broken {i}"


def test_parse_refresh_overwrites_and_breaks(spark, scratch):
    silver = f"{scratch}/silver"
    big = bronze_frame(spark, [VALID] * 3 + [_bad(1)])
    counts = jobs.parse_refresh(spark, big, silver)
    assert counts["scenarios"] == 3 and counts["parse_failures"] == 1 and counts["obstacle_states"] == 6
    counts = jobs.parse_refresh(spark, bronze_frame(spark, [VALID]), silver)
    assert counts == {"scenarios": 1, "lanelets": 1, "obstacles": 1, "obstacle_states": 2,
                      "planning_problems": 1, "parse_failures": 0}
    # Exactly half rejected passes.
    assert jobs.parse_refresh(spark, bronze_frame(spark, [VALID, _bad(2)]), silver)["scenarios"] == 1
    # More than half rejected: failures written, entity tables kept, run fails.
    with pytest.raises(jobs.ParseBreakerError):
        jobs.parse_refresh(spark, bronze_frame(spark, [VALID, _bad(3), _bad(4)]), silver)
    after = jobs.table_counts(spark, silver)
    assert after["parse_failures"] == 2 and after["scenarios"] == 1
    # Empty input passes and empties every table.
    assert set(jobs.parse_refresh(spark, bronze_frame(spark, []), silver).values()) == {0}


@pytest.mark.parametrize(
    "bronze_rows, distinct, scenarios, failures, passed",
    [
        (100, 100, 96, 4, {"no_duplicate_files": True, "silver_not_empty": True, "failure_rate": True}),
        (100, 100, 95, 5, {"no_duplicate_files": True, "silver_not_empty": True, "failure_rate": False}),
        (100, 99, 100, 0, {"no_duplicate_files": False, "silver_not_empty": True, "failure_rate": True}),
        (0, 0, 0, 0, {"no_duplicate_files": True, "silver_not_empty": False, "failure_rate": True}),
    ],
)
def test_gate_boundaries(spark, bronze_rows, distinct, scenarios, failures, passed):
    metrics = spark.createDataFrame(
        [(bronze_rows, distinct, scenarios, failures)],
        "bronze_rows long, distinct_files long, silver_scenarios long, parse_failures long",
    )
    checks = {r.check: r.passed for r in quality.gate_checks(metrics).collect()}
    assert checks == passed


def _multiset(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_merge_and_stream_equal_refresh(spark, scratch):
    times = [dt.datetime(2025, 1, d) for d in (1, 1, 2, 3)]
    docs = [VALID, document(benchmark="B"), _bad(5), document(benchmark="C", dt="1e-1")]
    bronze = bronze_frame(spark, docs, times=times)
    full = f"{scratch}/full"
    jobs.parse_refresh(spark, bronze, full)

    merged = f"{scratch}/merged"
    while jobs.merge_next_batch(spark, bronze, merged) is not None:
        pass
    jobs.merge_batch(spark, bronze, merged, times[0])  # a batch processed again replaces its rows

    bronze_dir = f"{scratch}/bronze"
    bronze.repartition(4).write.parquet(bronze_dir)
    streamed, ckpt = f"{scratch}/streamed", f"{scratch}/stream-ckpt"
    silver_stream.stream_parse(spark, silver_stream.bronze_stream(spark, bronze_dir, 1), streamed, ckpt, 1)
    silver_stream.stream_parse(spark, silver_stream.bronze_stream(spark, bronze_dir, 1), streamed, ckpt)

    for name, schema in jobs.SILVER_TABLES.items():
        cols = schema.fieldNames()
        want = _multiset(jobs.read_table(spark, full, name), cols)
        assert _multiset(jobs.read_table(spark, merged, name), cols) == want, name
        assert _multiset(jobs.read_table(spark, streamed, name), cols) == want, name


def test_a_stream_batch_cuts_its_tables_from_stored_rows(spark, scratch, monkeypatch):
    plans = []
    write = silver_stream.write_batch_tables

    def watched(tables, *args):
        plans.extend(df._jdf.queryExecution().toString() for df in tables.values())
        write(tables, *args)

    monkeypatch.setattr(silver_stream, "write_batch_tables", watched)
    silver_stream.write_batch(f"{scratch}/silver")(bronze_frame(spark, [VALID, _bad(1)]), 0)
    assert len(plans) == 6 and not any("from_xml" in plan for plan in plans)
    counts = jobs.table_counts(spark, f"{scratch}/silver")
    assert (counts["scenarios"], counts["obstacle_states"], counts["parse_failures"]) == (1, 2, 1)


def test_merge_of_clean_bronze_and_of_a_mended_batch(spark, scratch):
    first, second = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    silver = f"{scratch}/silver"
    jobs.merge_batch(spark, bronze_frame(spark, [_bad(1)], times=[first]), silver, first)
    jobs.merge_batch(spark, bronze_frame(spark, [VALID], times=[second]), silver, second)
    bronze = bronze_frame(spark, [VALID, VALID], times=[first, second])
    jobs.merge_batch(spark, bronze, silver, first)  # its document is valid by now
    counts = jobs.table_counts(spark, silver)
    assert (counts["scenarios"], counts["parse_failures"]) == (2, 0)
    assert jobs.merge_next_batch(spark, bronze, silver) is None


def test_a_catch_up_merges_many_runs_with_one_parse(spark, scratch, monkeypatch):
    times = [dt.datetime(2025, 1, day, 3, 0, 0, day) for day in (1, 2, 2, 3, 4, 5)]
    docs = [VALID, _bad(1), document(benchmark="B"), VALID, _bad(2), VALID]
    bronze = bronze_frame(spark, docs, times=times)
    days = sorted(set(times))
    merged, single = f"{scratch}/merged", f"{scratch}/single"
    parses = []
    monkeypatch.setattr(jobs, "parse_documents", lambda rows: parses.append(1) or parse_documents(rows))
    assert jobs.merge_pending(spark, bronze, merged, runs=3) == days[:3] and len(parses) == 1
    # as if a merge had been stopped after it wrote a made-up row of the fourth run
    stale = jobs.read_table(spark, merged, "scenarios").limit(1).drop("batch")
    stale.write.parquet(f"{merged}/scenarios/batch={days[3]:%Y%m%dT%H%M%S%f}")
    assert [jobs.merge_pending(spark, bronze, merged) for _ in range(3)] == [days[3:4], days[4:], []]
    while jobs.merge_next_batch(spark, bronze, single) is not None:
        pass
    for name, schema in jobs.SILVER_TABLES.items():
        cols = [*schema.fieldNames(), "batch"]
        assert _multiset(jobs.read_table(spark, merged, name), cols) == _multiset(jobs.read_table(spark, single, name), cols), name


def test_each_run_of_the_parse_job_parses_bronze_once(spark, scratch, monkeypatch):
    bronze_frame(spark, [VALID, document(benchmark="B"), _bad(1)]).write.parquet(f"{scratch}/scenario_raw.parquet")
    parses = []
    for module in (jobs, catalog):
        monkeypatch.setattr(module, "parse_documents", lambda rows: parses.append(1) or parse_documents(rows))
    monkeypatch.setattr(catalog.tables, "silver_tables", None)  # cuts every table from a parse of its own
    rows = catalog.silver_parse_rerun(spark, scratch).collect()
    counts = {a: {r.table_name: r["rows"] for r in rows if r.attempt == a} for a in ("second_run", "after_stop")}
    assert counts["second_run"] == counts["after_stop"] and counts["after_stop"]["scenarios"] == 2
    assert len(parses) == 4  # two runs, a stopped one and another run


def test_a_failed_gate_fails_the_scheduled_run(spark, scratch):
    _write(f"{scratch}/landing", "a.xml", VALID)
    _write(f"{scratch}/landing", "b.xml", _bad(1))
    with pytest.raises(jobs.DailyRunError) as error:
        jobs.daily_run(spark, *(f"{scratch}/{n}" for n in ("landing", "bronze", "silver", "checkpoint")))
    assert error.value.log["parse"]["scenarios"] == 1 and len(error.value.log["checks"]) == 3


def test_the_run_history_keeps_failed_and_skipped_stages(spark, scratch):
    folders = [f"{scratch}/{n}" for n in ("landing", "bronze", "silver", "checkpoint")]
    os.makedirs(folders[0].removeprefix("file:"))
    deliveries = [{}, {"a.xml": VALID}, {"b.xml": _bad(1), "c.xml": _bad(2)}]
    for day, files in enumerate(deliveries, 1):
        for name, text in files.items():
            _write(folders[0], name, text)
        try:
            jobs.recorded_run(spark, f"{scratch}/history", dt.datetime(2025, 1, day), *folders)
        except jobs.DailyRunError:
            assert day != 2
    got = [(r.run_time.day, *r[1:]) for r in jobs.run_history(spark, f"{scratch}/history").orderBy("run_time", F.expr("array_position(array('ingest', 'parse', 'gate'), stage)")).collect()]
    assert got == [
        (1, "ingest", "succeeded", 0, None, None, None, None), (1, "parse", "succeeded", 0, 0, 0, None, None),
        (1, "gate", "failed", 0, 0, 0, 0, ["silver_not_empty"]),
        (2, "ingest", "succeeded", 1, None, None, None, None), (2, "parse", "succeeded", 1, 1, 0, None, None), (2, "gate", "succeeded", 1, 1, 0, 1, []),
        (3, "ingest", "succeeded", 3, None, None, None, None), (3, "parse", "failed", 3, 1, 2, None, None),
        (3, "gate", "skipped", None, None, None, None, None),
    ]


def test_jobs_keep_to_the_named_tables_of_their_schemas(spark, scratch):
    _write(f"{scratch}/landing", "a.xml", VALID)
    counts = {}
    for target in ("one", "two"):
        bronze, silver = (Schema(f"{target}_{layer}_{os.path.basename(scratch)[-12:]}") for layer in ("bronze", "silver"))
        for schema in (bronze, silver):
            spark.sql(f"CREATE SCHEMA `{schema.name}` LOCATION '{scratch}/{schema.name}'")
        jobs.daily_run(spark, f"{scratch}/landing", bronze, silver, f"{scratch}/{target}-checkpoint")
        _write(f"{scratch}/landing", "b.xml", document(benchmark="B"))  # for the second target only
        counts[target] = (bronze, silver)
    rows = {t: (spark.table(b.table("scenario_raw")).count(), spark.table(s.table("scenarios")).count()) for t, (b, s) in counts.items()}
    assert rows == {"one": (1, 1), "two": (2, 2)}
    assert spark.table(counts["one"][1].table("parse_failures")).count() == 0


def test_fetch_flat(spark, scratch):
    root, flat = f"{scratch}/tree", f"{scratch}/flat"
    _write(root, "a/x.xml", "first")
    _write(root, "b/x.xml", "second")
    _write(root, "a b/ß.xml", "eszett")
    _write(root, "c/y.XML", "ignored")
    _write(root, "c/e.xml", "")
    out = tree.fetch_flat(spark, root, flat)
    assert (out["files_found"], out["files_landed"]) == (4, 3)
    assert sorted(os.listdir(flat)) == ["e.xml", "x.xml", "ß.xml"]
    with open(os.path.join(flat, "x.xml"), encoding="utf-8") as fh:
        assert fh.read() == "second"
    with pytest.raises(tree.EmptySourceError):
        _write(f"{scratch}/empty", "README.md", "nothing")
        tree.fetch_flat(spark, f"{scratch}/empty", f"{scratch}/flat2")


def test_listing_and_copy_use_many_tasks(spark, scratch):
    for k in range(200):
        _write(scratch, f"tree/part{k % 9}/deep/f{k}.xml", "x" * k)
    _write(scratch, "tree/.hidden", "")
    listing = tree.list_tree(spark, f"{scratch}/tree")
    sizes = {r.path: r.size_bytes for r in listing.collect()}
    assert sizes == {f"part{k % 9}/deep/f{k}.xml": k for k in range(200)} | {".hidden": 0}
    tree.fetch_flat(spark, f"{scratch}/tree", f"{scratch}/flat")
    assert len(os.listdir(f"{scratch}/flat")) == 200
    assert tree._tasks(spark, 200, 0) > 1 and tree._tasks(spark, 10**6, 5000) == 5000


def test_reconciliations_find_rows_missing_from_stored_tables(spark, scratch):
    bronze = bronze_frame(spark, [VALID, document(benchmark="B"), "made-up junk"])
    jobs.parse_refresh(spark, bronze, scratch)
    stored = {name: jobs.read_table(spark, scratch, name) for name in jobs.TABLE_ORDER}
    scenarios, failures = stored["scenarios"], stored["parse_failures"]
    names = quality.bronze_silver_reconciliation(bronze, scenarios.where("scenario_id != 'B'"), failures)
    assert {r.file_name: r.balanced for r in names.collect()} == {"doc_0.xml": True, "doc_1.xml": False, "doc_2.xml": True}
    lanelets = stored["lanelets"].where("scenario_id != 'B'")
    ids = quality.scenario_count_reconciliation(scenarios, lanelets, stored["obstacles"], stored["planning_problems"])
    assert {r.scenario_id: r.consistent for r in ids.collect()} == {"Harbour-7": True, "B": False}
