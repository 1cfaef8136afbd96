"""Bronze audits, silver reconciliation and the quality checks of the pipeline.

Inputs are plain frames: ``bronze`` has the bronze columns; ``parsed`` is the
output of :func:`scenelake.operators.parse.parse_documents` over bronze (every bronze
column but the content, plus ``error_code``). Each check yields rows
``(check, observed, threshold, passed)``; :func:`enforce` collects those few rows and
raises when one failed, so every check is reported before a run fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scenelake.functions.columns import parent_folder, percent_decode, utf8_length

# Limits of the pipeline: the parse job stops above half of the documents rejected,
# the gate fails from 5% rejected on.
PARSE_BREAKER_RATE = 0.5
GATE_FAILURE_RATE = 0.05


class QualityGateError(RuntimeError):
    """A quality check failed; ``checks`` holds every check row of the run."""

    def __init__(self, message: str, checks: list[dict]):
        super().__init__(message)
        self.checks = checks


def _distinct_with_null(c: str):
    """Distinct values of a column, a null counted as one more value (as DISTINCT does)."""
    return F.count_distinct(F.struct(F.col(c)))


# ---------------------------------------------------------------------------
# Bronze audits


# Reference SQL (DuckDB, bronze registered as ``scenario_raw``) for the bronze audits below.
BRONZE_LATEST_PER_PATH_SQL = """
SELECT source_path,
       arg_max(file_name, ingestion_time) AS file_name,
       arg_max(scenario_id, ingestion_time) AS scenario_id,
       arg_max(xml_content, ingestion_time) AS xml_content,
       max(ingestion_time) AS ingestion_time,
       count(*) AS copies
FROM scenario_raw GROUP BY source_path
"""

BRONZE_VOLUME_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', ingestion_time) AS DATE) AS month,
       count(*) AS rows,
       CAST(sum(coalesce(strlen(xml_content), 0)) AS BIGINT) AS bytes,
       CAST(max(coalesce(strlen(xml_content), 0)) AS BIGINT) AS max_bytes,
       CAST(count_if(xml_content IS NULL) AS BIGINT) AS null_contents,
       count(DISTINCT file_name) AS distinct_files
FROM scenario_raw GROUP BY 1
"""

DUPLICATE_INGESTION_REPORT_SQL = """
SELECT file_name, count(*) AS rows,
       count(DISTINCT source_path) AS distinct_paths,
       count(DISTINCT ingestion_time) AS distinct_runs,
       count(*) - count(DISTINCT (coalesce(xml_content, chr(0)), source_path, ingestion_time)) AS identical_rows,
       min(ingestion_time) AS first_ingested,
       max(ingestion_time) AS last_ingested
FROM scenario_raw GROUP BY file_name HAVING count(*) > 1
"""

DISTINCT_FILE_COUNT_SQL = """
SELECT count(*) AS bronze_rows,
       count(DISTINCT file_name) + max(CASE WHEN file_name IS NULL THEN 1 ELSE 0 END) AS distinct_file_names,
       count(DISTINCT source_path) AS distinct_source_paths,
       count(DISTINCT scenario_id) AS distinct_stems
FROM scenario_raw
"""


def bronze_latest_per_path(bronze: DataFrame) -> DataFrame:
    """One row per source path: the copy from its latest ingestion run, and the number
    of rows with that path. Map-side partial aggregation keeps one candidate per path
    and partition, so a path landed many times does not pile up in one task."""
    latest = F.max_by(
        F.struct("file_name", "scenario_id", "xml_content", "ingestion_time"), F.col("ingestion_time")
    )
    return (
        bronze.groupBy("source_path")
        .agg(latest.alias("r"), F.count("*").alias("copies"))
        .select("source_path", "r.file_name", "r.scenario_id", "r.xml_content", "r.ingestion_time", "copies")
    )


def bronze_volume_by_month(bronze: DataFrame) -> DataFrame:
    """Rows, text bytes, largest document and null contents per month of ingestion."""
    size = utf8_length(F.col("xml_content"))
    # The month is taken in UTC whatever the session's time zone is.
    utc = F.to_utc_timestamp("ingestion_time", F.current_timezone())
    return bronze.groupBy(F.trunc(utc, "month").alias("month")).agg(
        F.count("*").alias("rows"),
        F.sum(size).alias("bytes"),
        F.max(size).alias("max_bytes"),
        F.count_if(F.col("xml_content").isNull()).alias("null_contents"),
        F.count_distinct("file_name").alias("distinct_files"),
    )


def decoded_file_names(bronze: DataFrame) -> DataFrame:
    """Percent-encoded bronze file names and the names the files really have."""
    return (
        bronze.where(F.col("file_name").contains("%"))
        .groupBy("file_name")
        .agg(F.count("*").alias("rows"))
        .select("file_name", percent_decode(F.col("file_name")).alias("decoded"), "rows")
    )


def duplicate_ingestion_report(bronze: DataFrame) -> DataFrame:
    """Every file name landed more than once, telling re-ingestion from name collisions.

    Rows equal in source path and ingestion run are copies of one another, so identical
    rows are counted on those two columns without moving document text.
    """
    return (
        bronze.groupBy("file_name")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("source_path").alias("distinct_paths"),
            F.count_distinct("ingestion_time").alias("distinct_runs"),
            F.count_distinct(F.struct("source_path", "ingestion_time")).alias("_distinct_rows"),
            F.min("ingestion_time").alias("first_ingested"),
            F.max("ingestion_time").alias("last_ingested"),
        )
        .where(F.col("rows") > 1)
        .select(
            "file_name",
            "rows",
            "distinct_paths",
            "distinct_runs",
            (F.col("rows") - F.col("_distinct_rows")).alias("identical_rows"),
            "first_ingested",
            "last_ingested",
        )
    )


def distinct_file_count(bronze: DataFrame) -> DataFrame:
    """Row count next to exact distinct file names, paths and stems."""
    return bronze.agg(
        F.count("*").alias("bronze_rows"),
        _distinct_with_null("file_name").alias("distinct_file_names"),
        F.count_distinct("source_path").alias("distinct_source_paths"),
        F.count_distinct("scenario_id").alias("distinct_stems"),
    )


def approx_distinct_file_names(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count and an approximate distinct file-name count from a HyperLogLog++ sketch:
    one pass, fixed memory per task, no shuffle of the names."""
    approx = F.approx_count_distinct("file_name", rsd) + F.coalesce(
        F.max(F.col("file_name").isNull().cast("long")), F.lit(0)
    )
    return bronze.agg(F.count("*").alias("bronze_rows"), approx.alias("approx_distinct_files")).select(
        "bronze_rows",
        "approx_distinct_files",
        (F.col("bronze_rows") - F.col("approx_distinct_files")).alias("approx_duplicates"),
    )


# ---------------------------------------------------------------------------
# Audits of the parse outcome


def failure_codes_summary(parsed: DataFrame) -> DataFrame:
    """Per rejection rule: documents caught, distinct files, share of all bronze rows."""
    per_code = parsed.groupBy("error_code").agg(
        F.count("*").alias("failures"), F.count_distinct("file_name").alias("distinct_files")
    )
    # The window runs over the few aggregated rows, one per rule plus the valid group.
    total = F.sum("failures").over(Window.partitionBy(F.lit(1)))
    return (
        per_code.withColumn("share", F.col("failures") / F.greatest(total, F.lit(1)))
        .where(F.col("error_code").isNotNull())
        .select("error_code", "failures", "distinct_files", "share")
    )


def failure_rate_by_folder(parsed: DataFrame) -> DataFrame:
    """Rejection rate per folder of the bronze source paths."""
    return (
        parsed.groupBy(parent_folder(F.col("source_path")).alias("folder"))
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(F.col("error_code").isNotNull()).alias("failures"),
            F.count_distinct("file_name").alias("distinct_files"),
        )
        .select(
            "folder",
            "bronze_rows",
            "failures",
            (F.col("failures") / F.col("bronze_rows")).alias("failure_rate"),
            "distinct_files",
        )
    )


def ingest_run_history(parsed: DataFrame) -> DataFrame:
    """Per ingestion run: rows landed, distinct files, null contents, rejected rows and
    rows whose file name already landed in an earlier run.

    Rows are first counted per (file name, run); the first run of each name is then
    found over those pre-aggregated rows, so a name landed in every run adds one row
    per run, not one per copy, to its window partition.
    """
    per_name_run = parsed.groupBy("file_name", "ingestion_time").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("content_is_null")).alias("nulls"),
        F.count_if(F.col("error_code").isNotNull()).alias("failures"),
    )
    first_run = F.min("ingestion_time").over(Window.partitionBy("file_name"))
    return (
        per_name_run.withColumn("_later", F.col("ingestion_time") > first_run)
        .groupBy("ingestion_time")
        .agg(
            F.sum("rows").alias("rows"),
            F.count("*").alias("distinct_files"),
            F.sum("nulls").alias("null_contents"),
            F.sum("failures").alias("failures"),
            F.sum(F.when(F.col("_later"), F.col("rows")).otherwise(0)).alias("seen_before"),
        )
    )


def bronze_silver_reconciliation(bronze: DataFrame, scenarios: DataFrame, failures: DataFrame) -> DataFrame:
    """Per file name: bronze rows against the rows of the stored scenarios and parse_failures
    tables. The three are counted in one grouping, so a name found in silver only shows too."""
    sides = {"bronze_rows": bronze, "scenario_rows": scenarios, "failure_rows": failures}
    named = [df.select("file_name", F.lit(side).alias("side")) for side, df in sides.items()]
    return (
        named[0].union(named[1]).union(named[2])
        .groupBy("file_name")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in sides))
        .withColumn("balanced", F.col("bronze_rows") == F.col("scenario_rows") + F.col("failure_rows"))
    )


def parse_circuit_breaker(parsed: DataFrame, limit: float = PARSE_BREAKER_RATE) -> DataFrame:
    """Documents, parsed, failed, failure rate and whether the run may write the entity
    tables (rate at most ``limit``; empty input passes)."""
    return (
        parsed.agg(
            F.count("*").alias("documents"),
            F.count_if(F.col("error_code").isNull()).alias("parsed"),
            F.count_if(F.col("error_code").isNotNull()).alias("failed"),
        )
        .withColumn("failure_rate", F.col("failed") / F.greatest(F.col("documents"), F.lit(1)))
        .withColumn("passed", F.col("failure_rate") <= F.lit(limit))
    )


# ---------------------------------------------------------------------------
# Silver reconciliation and the gate


def scenario_count_reconciliation(
    scenarios: DataFrame, lanelets: DataFrame, obstacles: DataFrame, problems: DataFrame
) -> DataFrame:
    """Per benchmark id: entity counts the headers declare against the child rows held.

    Each side is aggregated to one row per id before the joins, so a heavily shared id
    joins one row, not its rows.
    """
    declared = scenarios.groupBy("scenario_id").agg(
        F.sum("num_lanelets").alias("declared_lanelets"),
        F.sum("num_obstacles").alias("declared_obstacles"),
        F.sum("num_planning_problems").alias("declared_problems"),
    )

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("scenario_id").agg(F.count("*").alias(name))

    joined = (
        declared.join(rows(lanelets, "lanelet_rows"), "scenario_id", "left")
        .join(rows(obstacles, "obstacle_rows"), "scenario_id", "left")
        .join(rows(problems, "problem_rows"), "scenario_id", "left")
        .fillna(0, ["lanelet_rows", "obstacle_rows", "problem_rows"])
    )
    return joined.select(
        "scenario_id",
        "declared_lanelets",
        "lanelet_rows",
        "declared_obstacles",
        "obstacle_rows",
        "declared_problems",
        "problem_rows",
        (
            (F.col("declared_lanelets") == F.col("lanelet_rows"))
            & (F.col("declared_obstacles") == F.col("obstacle_rows"))
            & (F.col("declared_problems") == F.col("problem_rows"))
        ).alias("consistent"),
    )


def quality_metrics(bronze: DataFrame, scenarios: DataFrame, failures: DataFrame) -> DataFrame:
    """The four quality metrics as one row: three one-row aggregates put side by side."""
    b = bronze.agg(F.count("*").alias("bronze_rows"), _distinct_with_null("file_name").alias("distinct_files"))
    s = scenarios.agg(F.count("*").alias("silver_scenarios"))
    f = failures.agg(F.count("*").alias("parse_failures"))
    return b.crossJoin(s).crossJoin(f)


def gate_checks(metrics: DataFrame, failure_limit: float = GATE_FAILURE_RATE) -> DataFrame:
    """The three checks of the gate, one row each, from the one-row metrics."""
    dup = (F.col("bronze_rows") - F.col("distinct_files")).cast("double")
    rate = F.col("parse_failures") / F.greatest(F.col("bronze_rows"), F.lit(1))
    rows = F.array(
        F.struct(F.lit("no_duplicate_files").alias("check"), dup.alias("observed"),
                 F.lit(0.0).alias("threshold"), (dup == 0).alias("passed")),
        F.struct(F.lit("silver_not_empty").alias("check"), F.col("silver_scenarios").cast("double").alias("observed"),
                 F.lit(0.0).alias("threshold"), (F.col("silver_scenarios") > 0).alias("passed")),
        F.struct(F.lit("failure_rate").alias("check"), rate.cast("double").alias("observed"),
                 F.lit(failure_limit).alias("threshold"), (rate < failure_limit).alias("passed")),
    )
    return metrics.select(F.inline(rows))


def enforce(checks: DataFrame, what: str = "quality gate") -> list[dict]:
    """Collect the check rows (a handful) and raise when any failed."""
    rows = [r.asDict() for r in checks.collect()]
    failed = [r["check"] for r in rows if not r["passed"]]
    if failed:
        raise QualityGateError(f"{what} failed: {', '.join(failed)}", rows)
    return rows
