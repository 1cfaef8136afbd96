"""The six silver tables, derived from the typed document view.

Each builder is a narrow transformation (``explode`` and ``select``) of
:func:`scenelake.operators.documents.documents`: no shuffle and no Python, so the
rows are produced in the task that parsed their document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.operators.documents import HEADER_COLUMNS, documents
from scenelake.operators.parse import rejected_documents


def _state(p: Column, prefix: str) -> list[Column]:
    return [
        p["x"].alias(f"{prefix}x"),
        p["y"].alias(f"{prefix}y"),
        p["orientation"].alias(f"{prefix}orientation"),
        p["velocity"].alias(f"{prefix}velocity"),
        p["acceleration"].alias(f"{prefix}acceleration"),
    ]


# Each builder takes the names of further document columns to keep beside the table's own.


def scenarios_from(docs: DataFrame, *keep: str) -> DataFrame:
    return docs.select(*HEADER_COLUMNS, *keep)


def lanelets_from(docs: DataFrame, *keep: str) -> DataFrame:
    return docs.select("scenario_id", *keep, F.explode("lanelets").alias("l")).select(
        "scenario_id",
        "l.lanelet_id",
        "l.predecessor",
        "l.successor",
        "l.adj_left",
        "l.adj_right",
        "l.num_center_vertices",
        *keep,
    )


def obstacles_from(docs: DataFrame, *keep: str) -> DataFrame:
    o = F.col("o")
    return docs.select("scenario_id", *keep, F.explode("obstacles").alias("o")).select(
        "scenario_id",
        o["obstacle_id"].alias("obstacle_id"),
        o["obstacle_type"].alias("obstacle_type"),
        o["obstacle_role"].alias("obstacle_role"),
        o["shape_type"].alias("shape_type"),
        o["shape_length"].alias("shape_length"),
        o["shape_width"].alias("shape_width"),
        *_state(o["initial"], "initial_"),
        o["initial"]["time_step"].alias("initial_time_step"),
        *keep,
    )


def obstacle_states_from(docs: DataFrame, *keep: str) -> DataFrame:
    s = F.col("s")
    return (
        docs.select("scenario_id", *keep, F.explode("obstacles").alias("o"))
        .select("scenario_id", *keep, F.col("o.obstacle_id"), F.explode("o.states").alias("s"))
        .select("scenario_id", "obstacle_id", s["time_step"].alias("time_step"), *_state(s, ""), *keep)
    )


def planning_problems_from(docs: DataFrame, *keep: str) -> DataFrame:
    p = F.col("p")
    return docs.select("scenario_id", *keep, F.explode("problems").alias("p")).select(
        "scenario_id",
        p["planning_problem_id"].alias("planning_problem_id"),
        *_state(p["initial"], "initial_"),
        p["initial"]["time_step"].alias("initial_time_step"),
        p["goal_time_step_start"].alias("goal_time_step_start"),
        p["goal_time_step_end"].alias("goal_time_step_end"),
        *keep,
    )


def goal_states_from(docs: DataFrame) -> DataFrame:
    """One row per goal of each planning problem: time window, speed range and target area."""
    goals = docs.select("scenario_id", F.explode("problems").alias("p")).select(
        "scenario_id", "p.planning_problem_id", F.posexplode("p.goals").alias("goal_index", "g")
    )
    return goals.select("scenario_id", "planning_problem_id", "goal_index", "g.*").drop("centers")


def parse_failures(parsed: DataFrame) -> DataFrame:
    """One row per rejected document; ``scenario_id`` here is the bronze file stem."""
    return rejected_documents(parsed).select("scenario_id", "file_name", "error_code", "error")


def scenarios(parsed: DataFrame) -> DataFrame:
    """One header row per valid document."""
    return scenarios_from(documents(parsed))


def lanelets(parsed: DataFrame) -> DataFrame:
    """One row per lanelet of each valid document."""
    return lanelets_from(documents(parsed))


def obstacles(parsed: DataFrame) -> DataFrame:
    """One row per static or dynamic obstacle of each valid document."""
    return obstacles_from(documents(parsed))


def obstacle_states(parsed: DataFrame) -> DataFrame:
    """One row per trajectory state of each dynamic obstacle; the initial state is not one."""
    return obstacle_states_from(documents(parsed))


def planning_problems(parsed: DataFrame) -> DataFrame:
    """One row per planning problem, with the time window of its first goal."""
    return planning_problems_from(documents(parsed))


ENTITY_BUILDERS = {
    "scenarios": scenarios_from,
    "lanelets": lanelets_from,
    "obstacles": obstacles_from,
    "obstacle_states": obstacle_states_from,
    "planning_problems": planning_problems_from,
}


def silver_tables_from_view(view: DataFrame, *keep: str) -> dict[str, DataFrame]:
    """All six silver tables from a judged view (see ``documents.judged_view``)."""
    docs = view.where(F.col("error_code").isNull())
    out = {name: build(docs, *keep) for name, build in ENTITY_BUILDERS.items()}
    out["parse_failures"] = view.where(F.col("error_code").isNotNull()).select(
        F.col("file_stem").alias("scenario_id"), "file_name", "error_code", "error", *keep
    )
    return out


def silver_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    """All six silver tables of a parsed frame, by table name."""
    docs = documents(parsed)
    out = {name: build(docs) for name, build in ENTITY_BUILDERS.items()}
    out["parse_failures"] = parse_failures(parsed)
    return out
