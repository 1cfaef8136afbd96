"""Bronze and dataset-tree reports against their reference SQL run by DuckDB on the sample tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from scenelake.operators import quality
from scenelake.plans import catalog
from scenelake.sources import tree

CASES = [
    (catalog.bronze_latest_per_path, quality.BRONZE_LATEST_PER_PATH_SQL),
    (catalog.bronze_volume_by_month, quality.BRONZE_VOLUME_BY_MONTH_SQL),
    (catalog.duplicate_ingestion_report, quality.DUPLICATE_INGESTION_REPORT_SQL),
    (catalog.distinct_file_count, quality.DISTINCT_FILE_COUNT_SQL),
    (catalog.file_name_and_stem, tree.FILE_NAME_AND_STEM_SQL),
    (catalog.files_one_per_name, tree.FILES_ONE_PER_NAME_SQL),
    (catalog.source_not_empty, tree.SOURCE_NOT_EMPTY_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_dir, scale, query, sql):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("scenario_raw", "source_tree"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    want = con.execute(sql).fetchall()
    got = [tuple(r) for r in query(spark, folder).collect()]
    assert _rows(got) == _rows(want)
