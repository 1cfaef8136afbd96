"""Runnable reports over a folder of tables.

Each function takes a session and the folder that holds the pipeline's tables as
Parquet (``scenario_raw`` for bronze, ``source_tree`` for a listed dataset tree) and
returns a lazy DataFrame. Reports over parsed documents parse bronze on the
executors; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from scenelake.operators import atoms, likeness, quality, reports, road_graph, road_space, tables
from scenelake.operators.documents import documents
from scenelake.operators.parse import parse_documents
from scenelake.plans import jobs
from scenelake.session import remove_own_folder, spread, work_folder
from scenelake.streaming import silver as silver_stream
from scenelake.sources import tree

BRONZE = "scenario_raw"
SOURCE_TREE = "source_tree"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BRONZE)


def parsed_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze row parsed and judged (content dropped after the parse)."""
    return parse_documents(spread(bronze(spark, folder)))


def bronze_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The typed view of every valid bronze document."""
    return documents(parsed_bronze(spark, folder))


def tree_listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SOURCE_TREE)


# -- silver tables -------------------------------------------------------------


def silver_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return tables.scenarios(parsed_bronze(spark, folder))


def silver_lanelets(spark: SparkSession, folder: str) -> DataFrame:
    return tables.lanelets(parsed_bronze(spark, folder))


def silver_obstacles(spark: SparkSession, folder: str) -> DataFrame:
    return tables.obstacles(parsed_bronze(spark, folder))


def silver_obstacle_states(spark: SparkSession, folder: str) -> DataFrame:
    return tables.obstacle_states(parsed_bronze(spark, folder))


def silver_planning_problems(spark: SparkSession, folder: str) -> DataFrame:
    return tables.planning_problems(parsed_bronze(spark, folder))


def silver_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    return tables.parse_failures(parsed_bronze(spark, folder))


def parse_failure_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored reason of each rejected document: rule code and detail."""
    return tables.parse_failures(parsed_bronze(spark, folder)).select("scenario_id", "file_name", "error_code", "error")


# -- document reports ---------------------------------------------------------------


def speed_by_obstacle_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.speed_by_obstacle_type(bronze_documents(spark, folder))


def speed_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return reports.speed_by_location(bronze_documents(spark, folder))


def obstacle_trajectory_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.obstacle_trajectory_summary(bronze_documents(spark, folder))


def scenario_horizon(spark: SparkSession, folder: str) -> DataFrame:
    return reports.scenario_horizon(bronze_documents(spark, folder))


def trajectory_step_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trajectory_step_gaps(bronze_documents(spark, folder))


def trajectory_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trajectory_coverage(bronze_documents(spark, folder))


def planning_problem_feasibility(spark: SparkSession, folder: str) -> DataFrame:
    return reports.planning_problem_feasibility(bronze_documents(spark, folder))


def speed_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.speed_outliers(bronze_documents(spark, folder))


def trajectory_heading_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trajectory_heading_consistency(bronze_documents(spark, folder))


def duplicate_state_steps(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_state_steps(bronze_documents(spark, folder))


def derived_acceleration(spark: SparkSession, folder: str) -> DataFrame:
    return reports.derived_acceleration(bronze_documents(spark, folder))


def lanelet_bound_geometry(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lanelet_bound_geometry(parsed_bronze(spark, folder))


def lanelet_dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lanelet_dangling_references(bronze_documents(spark, folder))


def lanelet_link_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lanelet_link_consistency(bronze_documents(spark, folder))


def lanelet_successor_reachability(spark: SparkSession, folder: str) -> DataFrame:
    return road_graph.lanelet_successor_reachability(bronze_documents(spark, folder))


def lanelet_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return road_graph.lanelet_connected_components(bronze_documents(spark, folder))


def tag_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tag_frequency(bronze_documents(spark, folder))


def scenarios_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return reports.scenarios_by_location(bronze_documents(spark, folder))


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_speed_quantiles(bronze_documents(spark, folder))


def approx_distinct_benchmarks_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_benchmarks_by_location(bronze_documents(spark, folder))


def scenario_content_flags(spark: SparkSession, folder: str) -> DataFrame:
    return reports.scenario_content_flags(bronze_documents(spark, folder))


def velocity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.velocity_histogram(bronze_documents(spark, folder))


def dt_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dt_distribution(bronze_documents(spark, folder))


def obstacles_per_lanelet(spark: SparkSession, folder: str) -> DataFrame:
    return reports.obstacles_per_lanelet(bronze_documents(spark, folder))


def obstacles_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    return reports.obstacles_by_tag(bronze_documents(spark, folder))


def obstacle_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.obstacle_type_mix(bronze_documents(spark, folder))


def obstacle_type_spelling(spark: SparkSession, folder: str) -> DataFrame:
    return reports.obstacle_type_spelling(bronze_documents(spark, folder))


def benchmark_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.benchmark_id_collisions(bronze_documents(spark, folder))


def stem_benchmark_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stem_benchmark_mismatch(bronze_documents(spark, folder))


def goal_windows_seconds(spark: SparkSession, folder: str) -> DataFrame:
    return reports.goal_windows_seconds(bronze_documents(spark, folder))


def scenario_spatial_extent(spark: SparkSession, folder: str) -> DataFrame:
    return reports.scenario_spatial_extent(bronze_documents(spark, folder))


def top_longest_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_longest_scenarios(bronze_documents(spark, folder))


def obstacle_shape_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.obstacle_shape_dimensions(bronze_documents(spark, folder))


def authorship_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return reports.authorship_catalog(bronze_documents(spark, folder))


# -- bronze audits and quality ----------------------------------------------------------


def bronze_latest_per_path(spark: SparkSession, folder: str) -> DataFrame:
    return quality.bronze_latest_per_path(bronze(spark, folder))


def bronze_volume_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return quality.bronze_volume_by_month(bronze(spark, folder))


def decoded_file_names(spark: SparkSession, folder: str) -> DataFrame:
    return quality.decoded_file_names(bronze(spark, folder))


def duplicate_ingestion_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_ingestion_report(bronze(spark, folder))


def distinct_file_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_file_count(bronze(spark, folder))


def approx_distinct_file_names(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_distinct_file_names(bronze(spark, folder))


def failure_codes_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.failure_codes_summary(parsed_bronze(spark, folder))


def failure_rate_by_folder(spark: SparkSession, folder: str) -> DataFrame:
    return quality.failure_rate_by_folder(parsed_bronze(spark, folder))


def ingest_run_history(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ingest_run_history(parsed_bronze(spark, folder))


def bronze_silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows against the rows of the stored scenarios and parse_failures tables, per file name."""
    return quality.bronze_silver_reconciliation(
        bronze(spark, folder), *_stored_silver(spark, folder, "scenarios", "parse_failures")
    )


def parse_circuit_breaker(spark: SparkSession, folder: str) -> DataFrame:
    return quality.parse_circuit_breaker(parsed_bronze(spark, folder))


# -- dataset tree -----------------------------------------------------------------------


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return tree.file_manifest(tree_listing(spark, folder))


def files_one_per_name(spark: SparkSession, folder: str) -> DataFrame:
    return tree.files_one_per_name(tree_listing(spark, folder))


def name_collision_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return tree.name_collision_conflicts(tree_listing(spark, folder))


def source_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    return tree.source_not_empty(tree_listing(spark, folder))


def file_name_and_stem(spark: SparkSession, folder: str) -> DataFrame:
    return tree.file_name_and_stem(tree_listing(spark, folder))


# -- places on the road ------------------------------------------------------------------


def obstacle_lanelet_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return road_space.obstacle_lanelet_occupancy(bronze_documents(spark, folder))


def planning_problem_routes(spark: SparkSession, folder: str) -> DataFrame:
    return road_space.planning_problem_routes(bronze_documents(spark, folder))


def obstacle_closest_approach(spark: SparkSession, folder: str) -> DataFrame:
    return road_space.obstacle_closest_approach(bronze_documents(spark, folder))


def silver_goal_states(spark: SparkSession, folder: str) -> DataFrame:
    """The goal table of all of bronze, written to a fresh silver folder and read back."""
    return jobs.refresh_goal_states(spark, bronze(spark, folder), work_folder(spark, "silver"))


# -- atom scenarios ----------------------------------------------------------------------


def atom_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """The interactions of the latest copy of each file, written to a fresh silver folder and read back."""
    return jobs.refresh_atom_scenarios(spark, bronze(spark, folder), work_folder(spark, "silver"))


def similar_atom_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar interactions of other files for each one."""
    return likeness.similar_atom_scenarios(jobs.atom_sequences(spark, atom_scenarios(spark, folder), work_folder(spark, "gold")))


def scenario_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A vector for each interaction, written to a fresh gold folder with the model and read back."""
    return jobs.refresh_scenario_embeddings(spark, atom_scenarios(spark, folder), work_folder(spark, "gold"))


# -- quality metrics and the gate over a parse of bronze -------------------------------


def quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows, distinct file names, scenarios and failures of one parse, as one row.

    One aggregate over the parsed bronze rows gives all four numbers, so bronze is read
    and parsed once.
    """
    parsed = parsed_bronze(spark, folder)
    return parsed.agg(
        F.count("*").alias("bronze_rows"),
        F.count_distinct(F.struct("file_name")).alias("distinct_files"),
        F.count_if(F.col("error_code").isNull()).alias("silver_scenarios"),
        F.count_if(F.col("error_code").isNotNull()).alias("parse_failures"),
    )


def quality_gate_check(spark: SparkSession, folder: str) -> DataFrame:
    """The gate's three check rows over bronze and a parse of it (reported, not raised)."""
    return quality.gate_checks(quality_metrics(spark, folder))


def _stored_silver(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Run the parse job over all of bronze into a fresh folder and read back the named tables."""
    silver_dir = work_folder(spark, "silver")
    jobs.parse_refresh(spark, bronze(spark, folder), silver_dir, breaker=1.0)
    return [jobs.read_table(spark, silver_dir, name) for name in names]


def scenario_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Header counts against the child rows that the stored tables hold, per benchmark id."""
    stored = _stored_silver(spark, folder, "scenarios", "lanelets", "obstacles", "planning_problems")
    return quality.scenario_count_reconciliation(*stored)


# -- silver jobs that write tables ---------------------------------------------------------


def silver_parse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the parse job over all of bronze into a fresh silver folder; rows per table."""
    silver_dir = work_folder(spark, "silver")
    return jobs.counts_frame(spark, jobs.parse_refresh(spark, bronze(spark, folder), silver_dir))


def _valid_rows(raw: DataFrame) -> DataFrame:
    """The bronze rows (content included) that pass every rejection rule."""
    judged = parse_documents(raw.withColumn("_text", F.col("xml_content")), content_col="_text")
    return judged.where(F.col("error_code").isNull()).select(*raw.columns)


def silver_refresh_smaller_input(spark: SparkSession, folder: str) -> DataFrame:
    """A full parse run, then a run over only the valid ``*_T-1.xml`` documents into the
    same silver folder; rows per table after the second run."""
    silver_dir = work_folder(spark, "silver")
    raw = bronze(spark, folder)
    jobs.parse_refresh(spark, raw, silver_dir)
    clean = _valid_rows(raw.where(F.col("file_name").endswith("_T-1.xml")))
    return jobs.counts_frame(spark, jobs.parse_refresh(spark, clean, silver_dir))


def silver_parse_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Restart safety of the parse job, rows per table and attempt.

    ``second_run``: the job run twice over bronze. ``after_stop``: after these full runs, a run
    that stops after writing the first three tables, then a full run again.
    """
    raw, silver_dir = bronze(spark, folder), work_folder(spark, "silver")
    jobs.parse_refresh(spark, raw, silver_dir)
    second = jobs.counts_frame(spark, jobs.parse_refresh(spark, raw, silver_dir))

    parsed, stage = jobs.stage_parse(spark, raw)
    jobs.write_tables(tables.silver_tables_from_view(parsed), silver_dir, jobs.TABLE_ORDER[:3])
    remove_own_folder(spark, stage)
    after = jobs.counts_frame(spark, jobs.parse_refresh(spark, raw, silver_dir))
    return (
        second.withColumn("attempt", F.lit("second_run"))
        .unionByName(after.withColumn("attempt", F.lit("after_stop")))
        .select("table_name", "attempt", "rows")
    )


def silver_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge bronze by ingestion run, oldest first; rows per table at the end."""
    silver_dir = work_folder(spark, "silver")
    raw = bronze(spark, folder)
    while jobs.merge_pending(spark, raw, silver_dir):
        pass
    return jobs.counts_frame(spark, jobs.table_counts(spark, silver_dir))


def silver_stream_append(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze read as a stream and parsed batch by batch into the six tables."""
    silver_dir = work_folder(spark, "silver")
    # A file stream source watches a folder or a glob; the bronze table here is a single
    # file, so it is named by a glob that matches only that file.
    source = silver_stream.bronze_stream(spark, f"{folder.rstrip('/')}/{BRONZE}.parque[t]")
    silver_stream.stream_parse(spark, source, silver_dir, work_folder(spark, "silver-stream-checkpoint"))
    return jobs.counts_frame(spark, jobs.table_counts(spark, silver_dir))
