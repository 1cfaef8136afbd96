"""Laws that hold on the sample tables: every document goes one way, counts reconcile,
approximate counts stay within their bound, and the odd rows parse without surprises."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scenelake.plans import catalog


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_every_document_goes_one_way(spark, folder):
    bronze = catalog.bronze(spark, folder).count()
    scenarios = catalog.silver_scenarios(spark, folder).count()
    failures = catalog.silver_parse_failures(spark, folder).count()
    assert scenarios + failures == bronze
    recon = catalog.bronze_silver_reconciliation(spark, folder)
    assert recon.where(~F.col("balanced")).count() == 0


def test_declared_counts_match_child_rows(spark, folder):
    recon = catalog.scenario_count_reconciliation(spark, folder)
    assert recon.count() > 0
    assert recon.where(~F.col("consistent")).count() == 0


def test_approximate_counts_within_bound(spark, folder):
    approx = catalog.approx_distinct_file_names(spark, folder).first()
    exact = catalog.distinct_file_count(spark, folder).first()
    assert abs(approx.approx_distinct_files - exact.distinct_file_names) <= 0.05 * exact.distinct_file_names
    by_loc = catalog.approx_distinct_benchmarks_by_location(spark, folder).collect()
    docs = catalog.bronze_documents(spark, folder)
    exact_loc = {r.geo_name_id: r.n for r in docs.groupBy("geo_name_id").agg(
        F.count_distinct("scenario_id").alias("n")).collect()}
    for r in by_loc:
        assert abs(r.approx_distinct_ids - exact_loc[r.geo_name_id]) <= 0.05 * exact_loc[r.geo_name_id]
        assert r.approx_distinct_ids <= r.documents


def test_speed_quantiles_are_observed_values(spark, folder):
    docs = catalog.bronze_documents(spark, folder)
    speeds = {}
    for r in docs.select(F.explode("obstacles").alias("o")).select(
            "o.obstacle_type", F.explode("o.states").alias("s")).where("s.velocity IS NOT NULL").select(
            "obstacle_type", "s.velocity").collect():
        speeds.setdefault(r.obstacle_type, []).append(r.velocity)
    for row in catalog.approx_speed_quantiles(spark, folder).collect():
        values = sorted(speeds[row.obstacle_type])
        n = len(values)
        assert row.states == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_failure_codes_are_known(spark, folder):
    from scenelake.operators.parse import ERROR_CODES

    codes = {r.error_code for r in catalog.silver_parse_failures(spark, folder).collect()}
    assert codes <= set(ERROR_CODES)
