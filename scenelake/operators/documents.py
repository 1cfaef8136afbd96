"""A typed view of each valid document, one row per document.

The reports of this package work per document or per obstacle: a state belongs to
the obstacle of its own document, and a file landed twice counts twice. Two
documents may share a benchmark id and an obstacle id, so the stored silver tables
cannot be joined back together reliably. Instead every report starts from this
view, where a document's lanelets, obstacles (with their trajectory points) and
planning problems are typed arrays inside the document's own row. Per-document and
per-obstacle work is then done with higher-order functions in the same task that
parsed the document: no join, no shuffle and no document key are needed, and the
only shuffle of a report is its final grouped aggregate (with map-side partial
aggregation).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenelake.functions.columns import arr, built_once, decimal_or_null, strip, to_double, to_long
from scenelake.operators.parse import valid_documents

# One point of a trajectory: the initial state has idx 0, trajectory states 1, 2, ...
# in document order. time_step and idx come first, so the natural struct order sorts
# points by time step and then by document order.
POINT_TYPE = T.StructType(
    [
        T.StructField("time_step", T.LongType()),
        T.StructField("idx", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("orientation", T.DoubleType()),
        T.StructField("velocity", T.DoubleType()),
        T.StructField("acceleration", T.DoubleType()),
    ]
)


def point(state: Column, idx: Column) -> Column:
    """Flatten one state into a typed point."""
    p = state["position"]["point"]
    return F.struct(
        to_long(state["time"]["exact"]).alias("time_step"),
        idx.cast("int").alias("idx"),
        to_double(p["x"]).alias("x"),
        to_double(p["y"]).alias("y"),
        to_double(state["orientation"]["exact"]).alias("orientation"),
        to_double(state["velocity"]["exact"]).alias("velocity"),
        to_double(state["acceleration"]["exact"]).alias("acceleration"),
    )


def shape_children(shape: Column) -> Column:
    return F.size(arr(shape["rectangle"])) + F.size(arr(shape["circle"])) + F.size(arr(shape["polygon"]))


def shape_type(shape: Column) -> Column:
    """'Rectangle', 'Circle' or 'Polygon' for a lone child of that kind, 'ShapeGroup' for more."""
    return (
        F.when(shape_children(shape) > 1, F.lit("ShapeGroup"))
        .when(F.size(arr(shape["rectangle"])) == 1, F.lit("Rectangle"))
        .when(F.size(arr(shape["circle"])) == 1, F.lit("Circle"))
        .when(F.size(arr(shape["polygon"])) == 1, F.lit("Polygon"))
    )


def lone_rectangle(shape: Column) -> Column:
    return F.when(shape_children(shape) == 1, F.get(arr(shape["rectangle"]), 0))


def _obstacle(o: Column, role: str) -> Column:
    rect = lone_rectangle(o["shape"])
    if role == "dynamic":
        states = F.transform(arr(o["trajectory"]["state"]), lambda s, i: point(s, i + 1))
    else:
        states = F.array().cast(T.ArrayType(POINT_TYPE))
    return F.struct(
        to_long(o["@id"]).alias("obstacle_id"),
        strip(o["type"]).alias("obstacle_type"),
        F.lit(role).alias("obstacle_role"),
        shape_type(o["shape"]).alias("shape_type"),
        to_double(rect["length"]).alias("shape_length"),
        to_double(rect["width"]).alias("shape_width"),
        point(o["initialState"], F.lit(0)).alias("initial"),
        states.alias("states"),
    )


def _lanelet(l: Column) -> Column:
    return F.struct(
        to_long(l["@id"]).alias("lanelet_id"),
        F.transform(arr(l["predecessor"]), lambda r: to_long(r["@ref"])).alias("predecessor"),
        F.transform(arr(l["successor"]), lambda r: to_long(r["@ref"])).alias("successor"),
        to_long(l["adjacentLeft"]["@ref"]).alias("adj_left"),
        to_long(l["adjacentRight"]["@ref"]).alias("adj_right"),
        F.size(arr(l["leftBound"]["point"])).cast("long").alias("num_center_vertices"),
    )


def _outline(l: Column) -> Column:
    """A lanelet's area and the ways to its neighbours. The area is the polygon along the left
    bound and back along the right one, or null when a coordinate is absent or no number."""
    bounds = F.concat(arr(l["leftBound"]["point"]), F.reverse(arr(l["rightBound"]["point"])))
    x, y = F.transform(bounds, lambda p: decimal_or_null(p["x"])), F.transform(bounds, lambda p: decimal_or_null(p["y"]))
    whole = ~F.exists(F.concat(x, y), lambda v: v.isNull())
    same_way = lambda side: F.when(l[side]["@drivingDir"] == "same", to_long(l[side]["@ref"]))
    return F.struct(
        to_long(l["@id"]).alias("lanelet_id"),
        F.when(whole, x).alias("x"),
        F.when(whole, y).alias("y"),
        F.array_compact(
            F.concat(F.transform(arr(l["successor"]), lambda r: to_long(r["@ref"])), F.array(same_way("adjacentLeft"), same_way("adjacentRight")))
        ).alias("moves"),
    )


def _goal(g: Column) -> Column:
    area = g["position"]
    alone = shape_children(area) == 1
    rectangle, circle = (F.when(alone, F.get(arr(area[kind]), 0)) for kind in ("rectangle", "circle"))
    center = F.coalesce(rectangle["center"], circle["center"])
    spot = lambda s: F.struct(decimal_or_null(s["center"]["x"]).alias("x"), decimal_or_null(s["center"]["y"]).alias("y"))
    return F.struct(
        decimal_or_null(g["time"]["intervalStart"]).alias("time_step_start"),
        decimal_or_null(g["time"]["intervalEnd"]).alias("time_step_end"),
        decimal_or_null(g["time"]["exact"]).alias("time_step_exact"),
        decimal_or_null(g["velocity"]["intervalStart"]).alias("velocity_start"),
        decimal_or_null(g["velocity"]["intervalEnd"]).alias("velocity_end"),
        shape_type(area).alias("shape_type"),
        decimal_or_null(center["x"]).alias("center_x"),
        decimal_or_null(center["y"]).alias("center_y"),
        decimal_or_null(rectangle["length"]).alias("length"),
        decimal_or_null(rectangle["width"]).alias("width"),
        decimal_or_null(circle["radius"]).alias("radius"),
        F.concat(F.transform(arr(area["rectangle"]), spot), F.transform(arr(area["circle"]), spot)).alias("centers"),
    )


def _problem(p: Column) -> Column:
    goal_time = F.get(arr(p["goalState"]), 0)["time"]
    return F.struct(
        to_long(p["@id"]).alias("planning_problem_id"),
        point(p["initialState"], F.lit(0)).alias("initial"),
        to_double(goal_time["intervalStart"]).alias("goal_time_step_start"),
        to_double(goal_time["intervalEnd"]).alias("goal_time_step_end"),
        F.transform(arr(p["goalState"]), _goal).alias("goals"),
    )


HEADER_COLUMNS = (
    "scenario_id",
    "file_name",
    "dt",
    "author",
    "affiliation",
    "source",
    "tags",
    "geo_name_id",
    "gps_latitude",
    "gps_longitude",
    "num_lanelets",
    "num_obstacles",
    "num_dynamic_obstacles",
    "num_static_obstacles",
    "num_planning_problems",
)


def documents(parsed: DataFrame) -> DataFrame:
    """One row per valid document: the header columns of the scenarios table, plus
    ``lanelets``, ``outlines`` (each lanelet's area and the lanelets one may move to from it),
    ``obstacles`` (static first, then dynamic, each with ``initial`` and its trajectory
    ``states``) and ``problems`` (with their ``goals``) as typed arrays.

    Bronze lineage columns other than the content (``source_path``, ``ingestion_time``,
    the bronze ``scenario_id`` as ``file_stem``) are kept when present.
    """
    return valid_documents(parsed).select(*_view_columns(parsed))


def judged_view(parsed: DataFrame) -> DataFrame:
    """The typed view of every parsed row, valid or not, with ``error_code`` and ``error``;
    the form in which a parse is staged, so that the six silver tables are cut from it
    without touching the raw parse again."""
    return parsed.select(*_view_columns(parsed), "error_code", "error")


def _view_columns(parsed: DataFrame) -> list:
    lineage = [F.col(c) for c in ("source_path", "ingestion_time", "xml_content") if c in parsed.columns]
    stem = [F.col("scenario_id").alias("file_stem")] if "scenario_id" in parsed.columns else []
    return [*_typed_columns(), *lineage, *stem]


@built_once
def _typed_columns() -> list[Column]:
    DOC = F.col("doc")
    location = DOC["location"]
    n_static = F.size(arr(DOC["staticObstacle"])).cast("long")
    n_dynamic = F.size(arr(DOC["dynamicObstacle"])).cast("long")
    return [
        DOC["@benchmarkID"].alias("scenario_id"),
        F.col("file_name"),
        to_double(DOC["@timeStepSize"]).alias("dt"),
        DOC["@author"].alias("author"),
        DOC["@affiliation"].alias("affiliation"),
        DOC["@source"].alias("source"),
        F.array_sort(F.array_distinct(F.filter(arr(F.map_keys(DOC["scenarioTags"])), lambda t: ~t.startswith("@")))).alias("tags"),
        to_long(location["geoNameId"]).alias("geo_name_id"),
        to_double(location["gpsLatitude"]).alias("gps_latitude"),
        to_double(location["gpsLongitude"]).alias("gps_longitude"),
        F.size(arr(DOC["lanelet"])).cast("long").alias("num_lanelets"),
        (n_static + n_dynamic).alias("num_obstacles"),
        n_dynamic.alias("num_dynamic_obstacles"),
        n_static.alias("num_static_obstacles"),
        F.size(arr(DOC["planningProblem"])).cast("long").alias("num_planning_problems"),
        F.transform(arr(DOC["lanelet"]), _lanelet).alias("lanelets"),
        F.transform(arr(DOC["lanelet"]), _outline).alias("outlines"),
        F.concat(
            F.transform(arr(DOC["staticObstacle"]), lambda o: _obstacle(o, "static")),
            F.transform(arr(DOC["dynamicObstacle"]), lambda o: _obstacle(o, "dynamic")),
        ).alias("obstacles"),
        F.transform(arr(DOC["planningProblem"]), _problem).alias("problems"),
    ]


def obstacle_rows(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per obstacle of each document: ``o`` is the obstacle struct; ``keep``
    names document columns to carry along."""
    return docs.select(*keep, F.explode(F.col("obstacles")).alias("o"))


def track_points(o: Column) -> Column:
    """An obstacle's points: its initial state followed by its trajectory states,
    sorted by time step, equal steps in document order."""
    return F.array_sort(F.concat(F.array(o["initial"]), o["states"]))


def trajectory_state_count(docs_obstacles: Column) -> Column:
    """Number of trajectory states over an array of obstacles."""
    return F.aggregate(docs_obstacles, F.lit(0).cast("long"), lambda acc, o: acc + F.size(o["states"]))
