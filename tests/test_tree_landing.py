"""Dataset-tree listing reports, landing audits and bronze audits on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from scenelake.functions.columns import file_stem, percent_decode
from scenelake.operators import landing, quality
from scenelake.sources import tree

LISTING = [
    ("a/x.xml", 3, "one"),
    ("a b/x.xml", 3, "two"),
    ("a/sub/x.xml", 3, "one"),
    ("ß/y.xml", 1, "y"),
    ("z/y.XML", 1, "n"),
    ("README.md", 1, "r"),
    ("e.xml", 0, ""),
]


def _listing(spark):
    return spark.createDataFrame(LISTING, "path string, size_bytes long, content string")


def test_manifest_order_and_winners(spark):
    listing = _listing(spark)
    manifest = [(r.path, r.ordinal) for r in tree.file_manifest(listing).orderBy("ordinal").collect()]
    # Component-wise code-point order: 'a' < 'a b' < 'e.xml' < 'ß'; within 'a', 'sub' < 'x.xml'.
    assert manifest == [("a/sub/x.xml", 1), ("a/x.xml", 2), ("a b/x.xml", 3), ("e.xml", 4), ("ß/y.xml", 5)]
    winners = {r.file_name: (r.winner_path, r.candidates) for r in tree.files_one_per_name(listing).collect()}
    assert winners == {"x.xml": ("a b/x.xml", 3), "y.xml": ("ß/y.xml", 1), "e.xml": ("e.xml", 1)}
    conflicts = tree.name_collision_conflicts(listing).collect()
    assert [(r.file_name, r.candidates, r.distinct_contents, r.lost_different) for r in conflicts] == [
        ("x.xml", 3, 2, 2)]
    gate = tree.source_not_empty(listing).collect()[0]
    assert (gate.xml_files, gate.passed) == (5, True)


def test_stem_and_decode(spark):
    names = ["a.cr.xml", "a.xml.bak", "a.XML", "notes.txt", ".xml", "b%20c.xml", "x.xmlx.xml"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    stems = [r.s for r in df.select(file_stem(F.col("n")).alias("s")).collect()]
    assert stems == ["a.cr", "a", "", "", "", "b%20c", "x.xmlx"]
    enc = spark.createDataFrame([("b%20c%C3%9F.xml",), ("100%.xml",), ("a+b.xml",)], "n string")
    assert [r.d for r in enc.select(percent_decode(F.col("n")).alias("d")).collect()] == [
        "bcß.xml".replace("bc", "b c"), "100%.xml", "a+b.xml"]


def test_landing_outcomes(spark):
    drops = spark.createDataFrame(
        [
            ("a.xml", 1, dt.datetime(2025, 1, 20), 3, "one"),
            ("a.xml", 1, dt.datetime(2025, 1, 20), 3, "one"),
            ("a.xml", 2, dt.datetime(2025, 2, 9), 3, "two"),
            ("_t.xml", 1, dt.datetime(2025, 1, 20), 1, "t"),
            ("z.xml", 1, dt.datetime(2025, 1, 20), 0, ""),
            ("z.xml", 2, dt.datetime(2025, 2, 9), 1, "z"),
            ("old b.xml", 2, dt.datetime(2003, 1, 1), 3, "old"),
        ],
        "file_name string, delivery int, modified_at timestamp, size_bytes long, content string",
    )
    bronze = spark.createDataFrame(
        [("a.xml", 1, "one"), ("old%20b.xml", 2, "old")], "file_name string, delivery int, xml_content string"
    )
    reasons = {(r.file_name, r.delivery): r.reason for r in landing.landing_files_not_ingested(drops, bronze).collect()}
    assert reasons == {("a.xml", 2): "already_seen", ("_t.xml", 1): "hidden_name", ("z.xml", 1): "zero_byte",
                       ("z.xml", 2): "already_seen"}
    summary = {r.delivery: tuple(r)[1:] for r in landing.delivery_intake_summary(drops, bronze).collect()}
    assert summary == {1: (3, 1, 1, 1, 0), 2: (3, 1, 0, 0, 2)}
    late = [tuple(r) for r in landing.late_file_ingest(drops, bronze).collect()]
    assert late == [("old b.xml", 2, dt.datetime(2003, 1, 1), True)]
    edited = {r.file_name: tuple(r)[1:] for r in landing.edited_file_versions(drops, bronze).collect()}
    assert edited == {"a.xml": (2, 1, 2, False), "z.xml": (2, None, 2, False)}


def test_bronze_audits(spark):
    t1, t2 = dt.datetime(2025, 1, 5), dt.datetime(2025, 3, 1)
    bronze = spark.createDataFrame(
        [
            ("<a/>", "file:/l/a.xml", t1, "a.xml", "a"),
            ("<a/>", "file:/l/a.xml", t1, "a.xml", "a"),
            ("<a2/>", "file:/l/a.xml", t2, "a.xml", "a"),
            (None, "file:/m/scenario.xml", t2, "scenario.xml", "scenario"),
            ("<s/>", "file:/n/scenario.xml", t2, "scenario.xml", "scenario"),
        ],
        "xml_content string, source_path string, ingestion_time timestamp, file_name string, scenario_id string",
    )
    latest = {r.source_path: r for r in quality.bronze_latest_per_path(bronze).collect()}
    assert len(latest) == 3 and latest["file:/l/a.xml"].xml_content == "<a2/>"
    counts = quality.distinct_file_count(bronze).collect()[0]
    assert (counts.bronze_rows, counts.distinct_file_names, counts.distinct_source_paths) == (5, 2, 3)
    months = {r.month: r for r in quality.bronze_volume_by_month(bronze).collect()}
    assert len(months) == 2
