"""Reports over the typed document view.

Every function takes the frame of :func:`scenelake.operators.documents.documents`
(one row per valid document) and returns a report frame; ``lanelet_bound_geometry``
takes the parsed frame instead, as bound points are not part of that view. Work that belongs to one
document or one obstacle is done inside the document's row with higher-order
functions, so a state is always matched with the obstacle and the document it was
parsed from, and no document key or join is needed. The only shuffle of a report is
its final grouped aggregate, which Spark combines map-side before shuffling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scenelake.functions.columns import arr, file_stem, to_double, to_long
from scenelake.operators.documents import obstacle_rows, track_points, trajectory_state_count
from scenelake.operators.parse import valid_documents



# ---------------------------------------------------------------------------
# Per-obstacle and per-document measures (column expressions)


def _velocities(states: Column) -> Column:
    return F.filter(F.transform(states, lambda s: s["velocity"]), lambda v: v.isNotNull())


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def _is_moving(o: Column) -> Column:
    return (o["obstacle_role"] == "dynamic") & (F.size(o["states"]) > 0)


def _doc_motion(obstacles: Column) -> list[Column]:
    """Moving obstacles, trajectory states and velocity sum, count and maximum of one
    document, from its obstacles array."""
    states = F.flatten(F.transform(obstacles, lambda o: o["states"]))
    v = _velocities(states)
    return [
        F.size(F.filter(obstacles, _is_moving)).cast("long").alias("moving"),
        F.size(states).cast("long").alias("n_states"),
        _sum(v).alias("v_sum"),
        F.size(v).cast("long").alias("v_count"),
        F.array_max(v).alias("v_max"),
    ]


def _mean(sum_col: str, count_col: str) -> Column:
    return F.when(F.sum(count_col) > 0, F.sum(sum_col) / F.sum(count_col))


# ---------------------------------------------------------------------------
# Obstacles and speeds


def speed_by_obstacle_type(docs: DataFrame) -> DataFrame:
    """Per obstacle type: obstacles, moving ones, their trajectory states and speeds."""
    o = F.col("o")
    v = _velocities(o["states"])
    per_obstacle = obstacle_rows(docs).select(
        o["obstacle_type"].alias("obstacle_type"),
        _is_moving(o).alias("moving"),
        F.size(o["states"]).cast("long").alias("n_states"),
        _sum(v).alias("v_sum"),
        F.size(v).cast("long").alias("v_count"),
        F.array_max(v).alias("v_max"),
    )
    return per_obstacle.groupBy("obstacle_type").agg(
        F.count("*").alias("obstacles"),
        F.count_if("moving").alias("moving_obstacles"),
        F.sum("n_states").alias("states"),
        _mean("v_sum", "v_count").alias("mean_velocity"),
        F.max("v_max").alias("max_velocity"),
    )


def speed_by_location(docs: DataFrame) -> DataFrame:
    """Per map location: documents, moving obstacles, their states and speeds."""
    per_doc = docs.select("geo_name_id", *_doc_motion(F.col("obstacles")))
    return per_doc.groupBy("geo_name_id").agg(
        F.count("*").alias("documents"),
        F.sum("moving").alias("moving_obstacles"),
        F.sum("n_states").alias("states"),
        _mean("v_sum", "v_count").alias("mean_velocity"),
        F.max("v_max").alias("max_velocity"),
    )


def _path_length(points: Column) -> Column:
    placed = F.filter(points, lambda p: p["x"].isNotNull() & p["y"].isNotNull())
    steps = F.greatest(F.size(placed) - 1, F.lit(0))
    legs = F.zip_with(
        F.slice(placed, 1, steps),
        F.slice(placed, 2, steps),
        lambda a, b: F.sqrt((b["x"] - a["x"]) * (b["x"] - a["x"]) + (b["y"] - a["y"]) * (b["y"] - a["y"])),
    )
    return _sum(legs)


def dynamic_obstacles(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per dynamic obstacle: ``o`` and its time-ordered ``points`` (initial state
    first among equal steps)."""
    return (
        obstacle_rows(docs, *keep)
        .where(F.col("o.obstacle_role") == "dynamic")
        .select(*keep, "o", track_points(F.col("o")).alias("points"))
    )


def obstacle_trajectory_summary(docs: DataFrame) -> DataFrame:
    """Per dynamic obstacle: states, first and last step, speeds and driven path length."""
    o, pts = F.col("o"), F.col("points")
    v = _velocities(pts)
    return dynamic_obstacles(docs, "scenario_id").select(
        "scenario_id",
        o["obstacle_id"].alias("obstacle_id"),
        o["obstacle_type"].alias("obstacle_type"),
        F.size(o["states"]).cast("long").alias("n_states"),
        o["initial"]["time_step"].alias("first_step"),
        F.array_max(F.transform(pts, lambda p: p["time_step"])).alias("last_step"),
        F.array_max(v).alias("max_velocity"),
        F.when(F.size(v) > 0, _sum(v) / F.size(v)).alias("mean_velocity"),
        _path_length(pts).alias("path_length"),
    )


def trajectory_step_gaps(docs: DataFrame) -> DataFrame:
    """Holes in trajectories: consecutive distinct time steps more than one step apart."""
    steps = F.array_sort(F.array_distinct(F.transform(F.col("points"), lambda p: p["time_step"])))
    n = F.greatest(F.size(steps) - 1, F.lit(0))
    pairs = F.zip_with(
        F.slice(steps, 1, n),
        F.slice(steps, 2, n),
        lambda a, b: F.struct(a.alias("from_step"), b.alias("to_step")),
    )
    gaps = F.filter(pairs, lambda p: p["to_step"] - p["from_step"] > 1)
    return (
        dynamic_obstacles(docs, "scenario_id")
        .select("scenario_id", F.col("o.obstacle_id").alias("obstacle_id"), F.explode(gaps).alias("g"))
        .select(
            "scenario_id",
            "obstacle_id",
            "g.from_step",
            "g.to_step",
            (F.col("g.to_step") - F.col("g.from_step") - 1).alias("missing"),
        )
    )


def trajectory_coverage(docs: DataFrame) -> DataFrame:
    """Per dynamic obstacle with a trajectory: how completely its recorded time steps cover
    the span from its first to its last step.

    ``span`` counts the steps from the first to the last point (initial state included),
    ``covered`` the distinct steps recorded, ``missing`` the difference and ``coverage``
    their ratio; an obstacle recorded at every step has coverage 1.
    """
    steps = F.array_distinct(F.transform(F.col("points"), lambda p: p["time_step"]))
    span = F.array_max(steps) - F.array_min(steps) + 1
    return (
        dynamic_obstacles(docs, "scenario_id", "file_name")
        .where(F.size("o.states") > 0)
        .select(
            "scenario_id",
            "file_name",
            F.col("o.obstacle_id").alias("obstacle_id"),
            span.cast("long").alias("span"),
            F.size(steps).cast("long").alias("covered"),
        )
        .withColumn("missing", F.col("span") - F.col("covered"))
        .withColumn("coverage", F.col("covered") / F.col("span"))
    )


def _repeated_steps(points: Column) -> Column:
    """Time steps held by more than one point of a time-ordered points array."""
    steps = F.transform(points, lambda p: p["time_step"])
    n = F.greatest(F.size(steps) - 1, F.lit(0))
    same = F.zip_with(F.slice(steps, 1, n), F.slice(steps, 2, n), lambda a, b: F.when(a == b, a))
    return F.array_distinct(F.filter(same, lambda s: s.isNotNull()))


def duplicate_state_steps(docs: DataFrame) -> DataFrame:
    """Time steps that a dynamic obstacle's points hold more than once, and whether the
    copies disagree in any value (nulls equal)."""
    pts = F.col("points")

    def copies(step: Column) -> Column:
        held = F.filter(pts, lambda p: p["time_step"] == step)
        values = F.transform(
            held, lambda p: F.struct(p["x"], p["y"], p["orientation"], p["velocity"], p["acceleration"])
        )
        return F.struct(
            step.alias("time_step"),
            F.size(held).cast("long").alias("copies"),
            (F.size(F.array_distinct(values)) > 1).alias("differing"),
        )

    return (
        dynamic_obstacles(docs, "scenario_id")
        .select(
            "scenario_id",
            F.col("o.obstacle_id").alias("obstacle_id"),
            F.explode(F.transform(_repeated_steps(pts), copies)).alias("d"),
        )
        .select("scenario_id", "obstacle_id", "d.time_step", "d.copies", "d.differing")
    )


def derived_acceleration(docs: DataFrame) -> DataFrame:
    """Acceleration from successive velocities, next to the reported one, for obstacles
    whose points all have distinct time steps."""
    pts = F.col("points")
    n = F.greatest(F.size(pts) - 1, F.lit(0))
    dt = F.col("dt")
    pairs = F.zip_with(
        F.slice(pts, 1, n),
        F.slice(pts, 2, n),
        lambda a, b: F.struct(
            b["time_step"].alias("time_step"),
            F.try_divide(b["velocity"] - a["velocity"], (b["time_step"] - a["time_step"]) * dt).alias(
                "derived_acceleration"
            ),
            b["acceleration"].alias("reported_acceleration"),
            (a["velocity"].isNotNull() & b["velocity"].isNotNull()).alias("usable"),
        ),
    )
    return (
        dynamic_obstacles(docs, "scenario_id", "dt")
        .where(F.size(_repeated_steps(pts)) == 0)
        .select(
            "scenario_id",
            F.col("o.obstacle_id").alias("obstacle_id"),
            F.explode(F.filter(pairs, lambda p: p["usable"])).alias("a"),
        )
        .select("scenario_id", "obstacle_id", "a.time_step", "a.derived_acceleration", "a.reported_acceleration")
    )


# Plausibility limits per obstacle type (lower case, no white space): the highest speed
# (m/s) and the highest magnitude of acceleration (m/s^2) taken as physically possible.
# Types not listed use DEFAULT_MOTION_LIMIT. These are this library's own defaults;
# pass other limits to speed_outliers to change them.
MOTION_LIMITS = {
    "pedestrian": (12.5, 10.0),
    "bicycle": (25.0, 8.0),
    "motorcycle": (90.0, 15.0),
    "car": (85.0, 12.0),
    "taxi": (85.0, 12.0),
    "priorityvehicle": (85.0, 12.0),
    "truck": (45.0, 10.0),
    "bus": (45.0, 10.0),
    "train": (100.0, 5.0),
}
DEFAULT_MOTION_LIMIT = (100.0, 15.0)


def normalized_type(obstacle_type: Column) -> Column:
    """Obstacle type in lower case with all white space removed."""
    return F.lower(F.regexp_replace(obstacle_type, r"(?U)\s+", ""))


def speed_outliers(
    docs: DataFrame,
    limits: dict[str, tuple[float, float]] = MOTION_LIMITS,
    default: tuple[float, float] = DEFAULT_MOTION_LIMIT,
) -> DataFrame:
    """Track points of dynamic obstacles whose motion is implausible for their type.

    Each point of an obstacle's time-ordered track (initial state and trajectory states)
    is checked against its type's limits: the reported velocity (by magnitude), the
    speed derived from the distance to the previous point of an earlier time step, and
    the acceleration derived from the two points' velocities. Derived values need the
    document's time step size and are null for the first point and for a point that
    repeats its predecessor's time step. ``reasons`` lists the checks a point fails, in
    the order velocity, derived_speed, derived_acceleration; only points with at least
    one reason are returned. The limits form a small literal map inside the expression,
    so the check runs in the task that built the track, with no join.
    """
    speed_map = F.create_map(*[x for k, v in limits.items() for x in (F.lit(k), F.lit(float(v[0])))])
    accel_map = F.create_map(*[x for k, v in limits.items() for x in (F.lit(k), F.lit(float(v[1])))])
    kind = normalized_type(F.col("o.obstacle_type"))
    vmax = F.coalesce(F.element_at(speed_map, kind), F.lit(float(default[0])))
    amax = F.coalesce(F.element_at(accel_map, kind), F.lit(float(default[1])))
    pts, dt = F.col("points"), F.col("dt")

    def check(p: Column, i: Column) -> Column:
        prev = F.get(pts, i - 1)
        span = F.when((i > 0) & (p["time_step"] > prev["time_step"]), (p["time_step"] - prev["time_step"]) * dt)
        derived_speed = F.try_divide(F.hypot(p["x"] - prev["x"], p["y"] - prev["y"]), span)
        derived_accel = F.try_divide(p["velocity"] - prev["velocity"], span)
        reasons = F.array_compact(
            F.array(
                F.when(F.abs(p["velocity"]) > vmax, F.lit("velocity")),
                F.when(derived_speed > vmax, F.lit("derived_speed")),
                F.when(F.abs(derived_accel) > amax, F.lit("derived_acceleration")),
            )
        )
        return F.struct(
            p["time_step"].alias("time_step"),
            p["velocity"].alias("velocity"),
            derived_speed.alias("derived_speed"),
            derived_accel.alias("derived_acceleration"),
            reasons.alias("reasons"),
        )

    o = F.col("o")
    return (
        dynamic_obstacles(docs, "scenario_id", "file_name", "dt")
        .select(
            "scenario_id",
            "file_name",
            o["obstacle_id"].alias("obstacle_id"),
            o["obstacle_type"].alias("obstacle_type"),
            vmax.alias("speed_limit"),
            amax.alias("acceleration_limit"),
            F.explode(F.filter(F.transform(pts, check), lambda c: F.size(c["reasons"]) > 0)).alias("c"),
        )
        .select(
            "scenario_id", "file_name", "obstacle_id", "obstacle_type", "c.time_step", "c.velocity",
            "c.derived_speed", "c.derived_acceleration", "speed_limit", "acceleration_limit", "c.reasons",
        )
    )


def trajectory_heading_consistency(
    docs: DataFrame, tolerance: float = math.pi / 4, min_distance: float = 0.5
) -> DataFrame:
    """Track points whose reported orientation disagrees with the direction the obstacle
    actually moves.

    For each point of a dynamic obstacle's time-ordered track that has a next point of a
    later time step, the heading is the direction of the position change to that next
    point. Moves shorter than ``min_distance`` (metres) are skipped: a standing obstacle
    has no heading. ``heading_error`` is the absolute angle between orientation and
    heading, wrapped to [0, pi]; points whose error exceeds ``tolerance`` (radians) are
    returned. A reversing vehicle shows an error near pi. Consecutive pairs are taken
    inside the obstacle's own track, with no window over a shuffled key.
    """
    pts = F.col("points")
    n = F.greatest(F.size(pts) - 1, F.lit(0))
    two_pi = F.lit(2 * math.pi)
    pairs = F.zip_with(
        F.slice(pts, 1, n),
        F.slice(pts, 2, n),
        lambda a, b: F.struct(
            a["time_step"].alias("time_step"),
            a["orientation"].alias("orientation"),
            F.atan2(b["y"] - a["y"], b["x"] - a["x"]).alias("heading"),
            (
                (b["time_step"] > a["time_step"])
                & (F.hypot(b["x"] - a["x"], b["y"] - a["y"]) >= min_distance)
            ).alias("moved"),
        ),
    )
    def error(p: Column) -> Column:
        return F.abs(F.pmod(p["orientation"] - p["heading"] + F.lit(math.pi), two_pi) - F.lit(math.pi))

    judged = F.transform(
        F.filter(pairs, lambda p: F.coalesce(p["moved"], F.lit(False))),
        lambda p: p.withField("heading_error", error(p)),
    )
    o = F.col("o")
    return (
        dynamic_obstacles(docs, "scenario_id", "file_name")
        .select(
            "scenario_id",
            "file_name",
            o["obstacle_id"].alias("obstacle_id"),
            o["obstacle_type"].alias("obstacle_type"),
            F.explode(F.filter(judged, lambda p: p["heading_error"] > tolerance)).alias("p"),
        )
        .select(
            "scenario_id", "file_name", "obstacle_id", "obstacle_type",
            "p.time_step", "p.orientation", "p.heading", "p.heading_error",
        )
    )


def approx_speed_quantiles(docs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trajectory speeds per obstacle type.

    ``percentile_approx`` keeps a bounded summary per group and returns values that occur
    in the data, with a rank error of at most ``1 / accuracy`` of the group's size.
    """
    q = F.percentile_approx("velocity", [0.5, 0.9, 0.99], accuracy)
    return (
        obstacle_rows(docs)
        .select(F.col("o.obstacle_type").alias("obstacle_type"), F.explode("o.states").alias("s"))
        .select("obstacle_type", F.col("s.velocity").alias("velocity"))
        .where(F.col("velocity").isNotNull())
        .groupBy("obstacle_type")
        .agg(F.count("*").alias("states"), q.alias("q"))
        .select("obstacle_type", "states", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def velocity_histogram(docs: DataFrame) -> DataFrame:
    """Trajectory speeds per obstacle type in one-metre-per-second buckets, with each
    bucket's share of its type."""
    counts = (
        obstacle_rows(docs)
        .select(F.col("o.obstacle_type").alias("obstacle_type"), F.explode("o.states").alias("s"))
        .where(F.col("s.velocity").isNotNull())
        .groupBy("obstacle_type", F.floor("s.velocity").cast("long").alias("bucket"))
        .agg(F.count("*").alias("states"))
    )
    # The window runs over the aggregated histogram, a few rows per type.
    per_type = F.sum("states").over(Window.partitionBy("obstacle_type"))
    return counts.withColumn("share", F.col("states") / per_type)


def obstacle_type_mix(docs: DataFrame) -> DataFrame:
    """Per benchmark id and obstacle type: obstacles, dynamic and static."""
    return (
        obstacle_rows(docs, "scenario_id")
        .groupBy("scenario_id", F.col("o.obstacle_type").alias("obstacle_type"))
        .agg(
            F.count("*").alias("obstacles"),
            F.count_if(F.col("o.obstacle_role") == "dynamic").alias("dynamic"),
            F.count_if(F.col("o.obstacle_role") == "static").alias("static"),
        )
    )


def obstacle_type_spelling(docs: DataFrame) -> DataFrame:
    """Obstacle types written in several spellings that differ only in case or white space."""
    normalized = normalized_type(F.col("obstacle_type"))
    per_spelling = (
        obstacle_rows(docs)
        .groupBy(F.col("o.obstacle_type").alias("obstacle_type"))
        .agg(F.count("*").alias("n"))
        .withColumn("normalized_type", normalized)
    )
    return (
        per_spelling.groupBy("normalized_type")
        .agg(F.array_sort(F.collect_list("obstacle_type")).alias("spellings"), F.sum("n").alias("obstacles"))
        .where(F.size("spellings") > 1)
    )


def obstacle_shape_dimensions(docs: DataFrame) -> DataFrame:
    """Per obstacle type and shape kind: obstacles and their rectangle sizes."""
    return (
        obstacle_rows(docs)
        .groupBy(F.col("o.obstacle_type").alias("obstacle_type"), F.col("o.shape_type").alias("shape_type"))
        .agg(
            F.count("*").alias("obstacles"),
            F.avg("o.shape_length").alias("mean_length"),
            F.max("o.shape_length").alias("max_length"),
            F.avg("o.shape_width").alias("mean_width"),
            F.max("o.shape_width").alias("max_width"),
        )
    )


# ---------------------------------------------------------------------------
# Per-document reports


def _all_points(obstacles: Column) -> Column:
    return F.flatten(F.transform(obstacles, lambda o: F.concat(F.array(o["initial"]), o["states"])))


def scenario_horizon(docs: DataFrame) -> DataFrame:
    """Per document: last time step any obstacle reaches, in steps and seconds, and its
    trajectory states."""
    last = F.array_max(F.transform(_all_points(F.col("obstacles")), lambda p: p["time_step"]))
    return docs.select(
        "scenario_id",
        "file_name",
        "dt",
        last.alias("max_time_step"),
        (last * F.col("dt")).alias("horizon_seconds"),
        trajectory_state_count(F.col("obstacles")).alias("states"),
    )


def scenario_spatial_extent(docs: DataFrame) -> DataFrame:
    """Bounding box of all obstacle positions of each document."""
    pts = _all_points(F.col("obstacles"))
    xs = F.filter(F.transform(pts, lambda p: p["x"]), lambda v: v.isNotNull())
    ys = F.filter(F.transform(pts, lambda p: p["y"]), lambda v: v.isNotNull())
    return docs.select(
        "scenario_id",
        "file_name",
        F.array_min(xs).alias("min_x"),
        F.array_max(xs).alias("max_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(ys).alias("max_y"),
        F.size(F.filter(pts, lambda p: p["x"].isNotNull() & p["y"].isNotNull())).cast("long").alias(
            "positioned_states"
        ),
    )


def scenario_content_flags(docs: DataFrame) -> DataFrame:
    """Per document, flags for missing parts."""
    return docs.select(
        "scenario_id",
        "file_name",
        (F.col("num_lanelets") == 0).alias("no_lanelets"),
        (F.col("num_obstacles") == 0).alias("no_obstacles"),
        (~F.exists("obstacles", _is_moving)).alias("no_moving"),
        (F.col("num_planning_problems") == 0).alias("no_planning_problem"),
        F.col("geo_name_id").isNull().alias("no_location"),
        (F.size("tags") == 0).alias("no_tags"),
    )


def obstacles_per_lanelet(docs: DataFrame) -> DataFrame:
    """Per document with a road network: obstacles and trajectory states per lanelet."""
    return docs.where(F.col("num_lanelets") > 0).select(
        "scenario_id",
        "file_name",
        F.col("num_lanelets").alias("lanelets"),
        F.col("num_obstacles").alias("obstacles"),
        (F.col("num_obstacles") / F.col("num_lanelets")).alias("obstacles_per_lanelet"),
        (trajectory_state_count(F.col("obstacles")) / F.col("num_lanelets")).alias("states_per_lanelet"),
    )


def top_longest_scenarios(docs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` documents with the most trajectory states.

    ``orderBy`` followed by ``limit`` plans a per-partition top-k and a merge of the
    partial results, so only ``n`` rows per partition move.
    """
    ranked = (
        docs.select(
            "scenario_id",
            "file_name",
            trajectory_state_count(F.col("obstacles")).alias("states"),
            F.col("num_dynamic_obstacles").alias("dynamic_obstacles"),
        )
        .orderBy(F.desc("states"), "scenario_id", "file_name", F.desc("dynamic_obstacles"))
        .limit(n)
    )
    order = Window.orderBy(F.desc("states"), "scenario_id", "file_name", F.desc("dynamic_obstacles"))
    return ranked.select(
        F.row_number().over(order).alias("rank"), "scenario_id", "file_name", "states", "dynamic_obstacles"
    )


def stem_benchmark_mismatch(docs: DataFrame) -> DataFrame:
    """Documents whose file stem differs from the benchmark id inside the file."""
    stem = file_stem(F.col("file_name"))
    return docs.select("file_name", stem.alias("stem"), "scenario_id").where(
        ~F.col("stem").eqNullSafe(F.col("scenario_id"))
    )


def goal_windows_seconds(docs: DataFrame) -> DataFrame:
    """Goal time windows of planning problems in seconds."""
    p = F.col("p")
    start = p["goal_time_step_start"] * F.col("dt")
    end = p["goal_time_step_end"] * F.col("dt")
    return (
        docs.select("scenario_id", "dt", F.explode("problems").alias("p"))
        .where(p["goal_time_step_start"].isNotNull() & p["goal_time_step_end"].isNotNull())
        .select(
            "scenario_id",
            p["planning_problem_id"].alias("planning_problem_id"),
            start.alias("goal_start_s"),
            end.alias("goal_end_s"),
            (end - start).alias("width_s"),
        )
    )


def _covers(o: Column, q: Column, x: Column, y: Column) -> Column:
    """Whether point (x, y) lies in obstacle ``o``'s rectangle placed at point ``q``: the
    rectangle is centred on the point's position and turned by its orientation (radians),
    its length along the heading. False when a size, the position or the orientation is
    unknown."""
    dx, dy, th = x - q["x"], y - q["y"], q["orientation"]
    along = dx * F.cos(th) + dy * F.sin(th)
    across = dy * F.cos(th) - dx * F.sin(th)
    inside = (F.abs(along) <= o["shape_length"] / 2) & (F.abs(across) <= o["shape_width"] / 2)
    return F.coalesce(inside, F.lit(False))


def _checkable(o: Column, q: Column) -> Column:
    return (
        o["shape_length"].isNotNull() & o["shape_width"].isNotNull()
        & q["x"].isNotNull() & q["y"].isNotNull() & q["orientation"].isNotNull()
    )


def planning_problem_feasibility(docs: DataFrame) -> DataFrame:
    """Per planning problem: the obstacles that already occupy its initial position at its
    initial time step, which makes the problem infeasible from the start.

    An obstacle is present at the step when a point of its track (initial state or
    trajectory state) has that time step; a static obstacle is present at every step at
    its initial state. A present obstacle blocks when its lone rectangle, placed at that
    point, covers the initial position. Present obstacles whose rectangle cannot be placed
    (another shape, or an unknown position or orientation) are counted as unchecked, not
    as blocking. ``feasible`` is null when the problem's own position or time step is
    unknown. The check runs over each document's own arrays, with no join.
    """

    def hits(o: Column, t0: Column, x: Column, y: Column) -> Column:
        # One entry per point of the obstacle present at step t0 (order does not matter,
        # so the track is not sorted): whether its rectangle covers (x, y), null when it
        # cannot be placed.
        track = F.concat(F.array(o["initial"]), o["states"])
        present = F.filter(track, lambda q: (o["obstacle_role"] == "static") | (q["time_step"] == t0))
        return F.transform(present, lambda q: F.when(_checkable(o, q), _covers(o, q, x, y)))

    def judge(p: Column) -> Column:
        t0, x, y = p["initial"]["time_step"], p["initial"]["x"], p["initial"]["y"]
        placed = F.transform(
            F.col("obstacles"), lambda o: F.struct(o["obstacle_id"].alias("obstacle_id"), hits(o, t0, x, y).alias("hits"))
        )
        return F.struct(
            p["planning_problem_id"].alias("planning_problem_id"),
            t0.alias("time_step"),
            x.alias("x"),
            y.alias("y"),
            F.filter(placed, lambda o: F.size(o["hits"]) > 0).alias("present"),
        )

    # The obstacles present at each problem's start are worked out once, in the exploded
    # problem row, and then read by the three counts.
    present = F.col("present")
    blocking = F.filter(present, lambda o: F.exists(o["hits"], lambda h: F.coalesce(h, F.lit(False))))
    unchecked = F.filter(present, lambda o: F.forall(o["hits"], lambda h: h.isNull()))
    known = F.col("time_step").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()
    return (
        docs.select("scenario_id", "file_name", F.explode(F.transform("problems", judge)).alias("r"))
        .select("scenario_id", "file_name", "r.*")
        .select(
            "scenario_id",
            "file_name",
            "planning_problem_id",
            "time_step",
            "x",
            "y",
            F.size(present).cast("long").alias("present_obstacles"),
            F.size(unchecked).cast("long").alias("unchecked_obstacles"),
            F.array_sort(F.transform(blocking, lambda o: o["obstacle_id"])).alias("blocking_obstacle_ids"),
            F.when(known, F.size(blocking) == 0).alias("feasible"),
        )
    )


# ---------------------------------------------------------------------------
# Grouped document reports


def tag_frequency(docs: DataFrame) -> DataFrame:
    """Per scenario tag: documents carrying it, distinct benchmark ids, share of all documents.

    Each document also emits one marker row, so the same single aggregate counts all
    documents; the share then divides by that count with a window over the aggregated
    rows (one per tag), and the documents are read and parsed once.
    """
    def key(is_total: bool, tag: Column) -> Column:
        return F.struct(F.lit(is_total).alias("is_total"), tag.cast("string").alias("tag"))

    keys = F.concat(F.transform("tags", lambda t: key(False, t)), F.array(key(True, F.lit(None))))
    grouped = (
        docs.select("scenario_id", F.explode(keys).alias("k"))
        .groupBy("k.is_total", "k.tag")
        .agg(
            F.count("*").alias("scenarios"),
            F.count_distinct(F.when(~F.col("k.is_total"), F.col("scenario_id"))).alias("distinct_scenario_ids"),
        )
    )
    total = F.max(F.when(F.col("is_total"), F.col("scenarios"))).over(Window.partitionBy(F.lit(1)))
    return (
        grouped.withColumn("share", F.col("scenarios") / total)
        .where(~F.col("is_total"))
        .select("tag", "scenarios", "distinct_scenario_ids", "share")
    )


def dt_distribution(docs: DataFrame) -> DataFrame:
    """Documents per time step size, and each size's share of all documents (a window
    over the few aggregated rows, so the documents are read once)."""
    grouped = docs.groupBy("dt").agg(
        F.count("*").alias("documents"), F.count_distinct("scenario_id").alias("distinct_scenario_ids")
    )
    return grouped.withColumn("share", F.col("documents") / F.sum("documents").over(Window.partitionBy(F.lit(1))))


def scenarios_by_location(docs: DataFrame) -> DataFrame:
    """Per map location id: documents, lanelets, obstacles and mean position."""
    return docs.groupBy("geo_name_id").agg(
        F.count("*").alias("scenarios"),
        F.count_distinct("scenario_id").alias("distinct_scenario_ids"),
        F.sum("num_lanelets").alias("lanelets"),
        F.sum("num_obstacles").alias("obstacles"),
        F.sum("num_dynamic_obstacles").alias("dynamic_obstacles"),
        F.avg("gps_latitude").alias("mean_latitude"),
        F.avg("gps_longitude").alias("mean_longitude"),
    )


def approx_distinct_benchmarks_by_location(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per map location: documents and an approximate count of distinct benchmark ids,
    from a fixed-size HyperLogLog++ sketch per group."""
    return docs.groupBy("geo_name_id").agg(
        F.count("*").alias("documents"),
        F.least(F.approx_count_distinct("scenario_id", rsd), F.count("scenario_id")).alias("approx_distinct_ids"),
    )


def obstacles_by_tag(docs: DataFrame) -> DataFrame:
    """Per scenario tag: documents, obstacles, dynamic obstacles and trajectory states."""
    return (
        docs.select(
            F.explode("tags").alias("tag"),
            "num_obstacles",
            "num_dynamic_obstacles",
            trajectory_state_count(F.col("obstacles")).alias("n_states"),
        )
        .groupBy("tag")
        .agg(
            F.count("*").alias("documents"),
            F.sum("num_obstacles").alias("obstacles"),
            F.sum("num_dynamic_obstacles").alias("dynamic_obstacles"),
            F.sum("n_states").alias("states"),
        )
    )


def authorship_catalog(docs: DataFrame) -> DataFrame:
    """Per author, affiliation and source: documents, benchmark ids, obstacles, problems."""
    return docs.groupBy("author", "affiliation", "source").agg(
        F.count("*").alias("documents"),
        F.count_distinct("scenario_id").alias("distinct_scenario_ids"),
        F.sum("num_obstacles").alias("obstacles"),
        F.sum("num_planning_problems").alias("planning_problems"),
    )


def benchmark_id_collisions(docs: DataFrame) -> DataFrame:
    """Benchmark ids carried by more than one document, with the files carrying them.

    Rows are first counted per (id, file name), so a heavily repeated file adds one
    entry, not one per copy, to the final group.
    """
    per_file = docs.groupBy("scenario_id", "file_name").agg(F.count("*").alias("n"))
    return (
        per_file.groupBy("scenario_id")
        .agg(
            F.sum("n").alias("documents"),
            F.count("*").alias("distinct_files"),
            F.array_sort(F.collect_list("file_name")).alias("file_names"),
        )
        .where(F.col("documents") > 1)
        .withColumn("same_file_only", F.col("distinct_files") == 1)
    )


# ---------------------------------------------------------------------------
# Road network


def _bound(points: Column) -> Column:
    return F.transform(arr(points), lambda p: F.struct(to_double(p["x"]).alias("x"), to_double(p["y"]).alias("y")))


def lanelet_bound_geometry(parsed: DataFrame) -> DataFrame:
    """Per lanelet of each valid document: the centre line's length and the lane's width,
    from the left and right bound points, and whether the two bounds cross.

    A valid lanelet has as many left as right bound points; vertex ``i`` of the centre
    line is the midpoint of left point ``i`` and right point ``i``, and the width there
    is the distance between the two. The bounds cross when the left bound lies on the
    left of the direction of travel (from one centre vertex to the next; at the last
    vertex, from the one before) at some vertex and on the right at another; vertices
    where the bounds meet, or where the centre line does not move, take neither side.
    ``bounds_cross`` is null for a lanelet of fewer than two vertices. Geometry values
    are null when a coordinate is unknown. It reads the bound points from the parse
    directly, so the typed view staged for the silver tables does not carry them.
    """
    doc, left, right, centre = F.col("doc"), F.col("d.left"), F.col("d.right"), F.col("d.centre")
    n = F.size(left)
    key = ("scenario_id", "file_name")
    lanelets = valid_documents(parsed).select(
        doc["@benchmarkID"].alias("scenario_id"), "file_name", F.explode(arr(doc["lanelet"])).alias("l")
    )
    # Each array is worked out before others look up its points.
    bounds = lanelets.select(
        *key, _once(id=to_long(F.col("l.@id")), left=_bound(F.col("l.leftBound.point")), right=_bound(F.col("l.rightBound.point")))
    )
    middle = F.transform(
        left, lambda p, i: F.struct(((p["x"] + right[i]["x"]) / 2).alias("x"), ((p["y"] + right[i]["y"]) / 2).alias("y"))
    )
    widths = F.transform(left, lambda p, i: F.hypot(p["x"] - right[i]["x"], p["y"] - right[i]["y"]))
    lines = bounds.select(*key, _once(id=F.col("d.id"), left=left, right=right, centre=middle, widths=widths))
    steps = F.transform(
        F.slice(centre, 2, F.greatest(n - 1, F.lit(1))),
        lambda c, i: F.hypot(c["x"] - centre[i]["x"], c["y"] - centre[i]["y"]),
    )

    def side(p: Column, i: Column) -> Column:
        ahead = F.when(i < n - 1, i + 1).otherwise(i)
        behind = F.when(i < n - 1, i).otherwise(i - 1)
        dx = centre[ahead]["x"] - centre[behind]["x"]
        dy = centre[ahead]["y"] - centre[behind]["y"]
        return F.signum(dx * (p["y"] - right[i]["y"]) - dy * (p["x"] - right[i]["x"]))

    sides = F.transform(left, side)
    crossed = F.exists(sides, lambda s: s > 0) & F.exists(sides, lambda s: s < 0)
    return lines.select(
        *key,
        F.col("d.id").alias("lanelet_id"),
        n.cast("long").alias("num_vertices"),
        F.aggregate(steps, F.lit(0.0), lambda acc, d: acc + d).alias("centre_length"),
        F.array_min("d.widths").alias("min_width"),
        F.array_max("d.widths").alias("max_width"),
        F.when(n >= 2, crossed).alias("bounds_cross"),
    )


def lanelet_dangling_references(docs: DataFrame) -> DataFrame:
    """Lanelet references that point to no lanelet of the same document."""
    ids = F.transform("lanelets", lambda l: l["lanelet_id"])

    def refs(l: Column) -> Column:
        def tagged(relation: str, values: Column) -> Column:
            return F.transform(
                values,
                lambda r: F.struct(l["lanelet_id"].alias("lanelet_id"), F.lit(relation).alias("relation"), r.alias("ref_id")),
            )

        return F.concat(
            tagged("predecessor", l["predecessor"]),
            tagged("successor", l["successor"]),
            tagged("adj_left", F.array(l["adj_left"])),
            tagged("adj_right", F.array(l["adj_right"])),
        )

    return (
        docs.select("scenario_id", _once(refs=F.flatten(F.transform("lanelets", refs)), ids=ids))
        .select("scenario_id", _once(refs=F.col("d.refs"), lost=F.array_except("d.refs.ref_id", "d.ids")))
        .select("scenario_id", F.explode(F.filter("d.refs", lambda r: F.array_contains("d.lost", r["ref_id"]))).alias("r"))
        .select("scenario_id", "r.lanelet_id", "r.relation", "r.ref_id")
    )


def _once(**columns: Column) -> Column:
    """A struct ``d`` of columns under an explode, so that they are worked out once per row
    and not again wherever a function over an array uses them."""
    return F.explode(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))).alias("d")


def lanelet_link_consistency(docs: DataFrame) -> DataFrame:
    """Successor and predecessor links that the target lanelet does not mirror.

    Both kinds of link are written as text "from to", so that two set differences find them."""
    def pairs(field: str, text) -> Column:
        return F.flatten(F.transform("lanelets", lambda l: F.transform(l[field], lambda r: text(l["lanelet_id"], r))))

    forward = pairs("successor", lambda own, ref: F.concat(own.cast("string"), F.lit(" "), ref.cast("string")))
    backward = pairs("predecessor", lambda own, ref: F.concat(ref.cast("string"), F.lit(" "), own.cast("string")))
    links = docs.select(
        "scenario_id", _once(ids=F.transform("lanelets", lambda l: l["lanelet_id"]), forward=forward, backward=backward)
    )

    def unmirrored(one: str, other: str, relation: str, own: int) -> Column:
        return F.transform(
            F.array_except(one, other),
            lambda p: F.struct(
                F.split(p, " ")[own].cast("long").alias("lanelet_id"),
                F.split(p, " ")[1 - own].cast("long").alias("ref_id"),
                F.lit(relation).alias("relation"),
            ),
        )

    broken = F.concat(
        unmirrored("d.forward", "d.backward", "successor_not_mirrored", 0),
        unmirrored("d.backward", "d.forward", "predecessor_not_mirrored", 1),
    )
    return (
        links.select("scenario_id", _once(ids=F.col("d.ids"), broken=broken))
        .select("scenario_id", _once(broken=F.col("d.broken"), known=F.array_intersect("d.broken.ref_id", "d.ids")))
        .select("scenario_id", F.explode(F.filter("d.broken", lambda r: F.array_contains("d.known", r["ref_id"]))).alias("r"))
        .select("scenario_id", "r.lanelet_id", "r.ref_id", "r.relation")
    )
