"""Where obstacles and goals lie on the road, how to get there, and how close obstacles come.

A document holds its own map and all that moves on it, so each document is worked on in one
task, as arrays of coordinates: no point or lanelet is shuffled. Every function takes the frame
of :func:`scenelake.operators.documents.documents`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.session import ship_package

# A point counts as on an edge when it is off by less than the rounding of its coordinates.
ROUNDING = 1e-12
ROWS_AT_ONCE = 200_000

OCCUPANCY = "scenario_id string, obstacle_id bigint, time_step bigint, x double, y double, lanelet_ids array<bigint>"
ROUTES = "scenario_id string, planning_problem_id bigint, start_lanelets array<bigint>, goal_lanelets array<bigint>, moves bigint"
APPROACHES = (
    "scenario_id string, obstacle_a bigint, obstacle_b bigint, shared_steps bigint, min_distance double, time_step bigint"
)


def inside(px: np.ndarray, py: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which points lie in the closed polygon through (x, y), by the even-odd rule. Its outline
    belongs to it."""
    px, py = px[:, None], py[:, None]
    x2, y2 = np.roll(x, -1), np.roll(y, -1)
    turn = (x2 - x) * (py - y) - (y2 - y) * (px - x)  # 0 on the line through an edge
    size = np.abs(x2 - x) * (np.abs(py) + np.abs(y)) + np.abs(y2 - y) * (np.abs(px) + np.abs(x))
    within = (px >= np.minimum(x, x2)) & (px <= np.maximum(x, x2)) & (py >= np.minimum(y, y2)) & (py <= np.maximum(y, y2))
    on_edge = (np.abs(turn) <= ROUNDING * size) & within
    # a ray to the right meets an edge that spans its height when the point is left of the edge
    crossed = ((y > py) != (y2 > py)) & ((turn > 0) == (y2 > y))
    return on_edge.any(axis=1) | (crossed.sum(axis=1) % 2 == 1)


class Areas:
    """The lanelet areas of one document."""

    def __init__(self, outlines: pa.StructArray):
        ids, xs, ys = (outlines.field(name) for name in ("lanelet_id", "x", "y"))
        self.known = [
            (i, np.array(x), np.array(y)) for i, x, y in sorted(zip(ids.to_pylist(), xs.to_pylist(), ys.to_pylist(), strict=True)) if x
        ]

    def holding(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point's index and the id of a lanelet it lies on, in order.

        Points are ordered by x, so that a lanelet only looks at those within its box."""
        order = np.argsort(x, kind="stable")
        ranked = x[order]
        points, lanelets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for lanelet, ox, oy in self.known:
            near = order[np.searchsorted(ranked, ox.min(), "left") : np.searchsorted(ranked, ox.max(), "right")]
            near = near[(y[near] >= oy.min()) & (y[near] <= oy.max())]
            step = max(1, ROWS_AT_ONCE // len(ox))
            for a in range(0, len(near), step):
                some = near[a : a + step]
                found = some[inside(x[some], y[some], ox, oy)]
                points.append(found)
                lanelets.append(np.full(len(found), lanelet))
        points, lanelets = np.concatenate(points), np.concatenate(lanelets)
        order = np.lexsort((lanelets, points))
        return points[order], lanelets[order]


def _numbers(rows: pa.StructArray, *names: str) -> list[np.ndarray]:
    return [rows.field(name).to_numpy(zero_copy_only=False) for name in names]


def _dynamic_points(docs: DataFrame) -> F.Column:
    """All points of a document's dynamic obstacles, initial states included."""
    moving = F.filter("obstacles", lambda o: o["obstacle_role"] == "dynamic")
    placed = lambda o: F.transform(
        F.concat(F.array(o["initial"]), o["states"]),
        lambda p: F.struct(o["obstacle_id"].alias("obstacle_id"), p["time_step"].alias("time_step"), p["x"].alias("x"), p["y"].alias("y")),
    )
    return F.flatten(F.transform(moving, placed)).alias("points")


def _occupied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for scenario, outlines, points in zip(*batch.columns, strict=True):
            rows = points.values
            if not len(rows):
                continue
            x, y = _numbers(rows, "x", "y")
            known = ~(np.isnan(x) | np.isnan(y))
            at = np.flatnonzero(known)
            owner, lanelets = Areas(outlines.values).holding(x[at], y[at])
            ends = np.append(0, np.cumsum(np.bincount(at[owner], minlength=len(rows))))
            ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(lanelets), mask=pa.array(~known))
            yield pa.RecordBatch.from_arrays(
                [pa.array([scenario.as_py()] * len(rows), pa.string()), *(rows.field(k) for k in range(4)), ids],
                ["scenario_id", "obstacle_id", "time_step", "x", "y", "lanelet_ids"],
            )


def obstacle_lanelet_occupancy(docs: DataFrame) -> DataFrame:
    """Per point of each dynamic obstacle: the lanelets of its document that it lies on, and
    whether it is off the road. Both are null where the point has no place."""
    ship_package(docs.sparkSession)
    found = docs.select("scenario_id", "outlines", _dynamic_points(docs)).mapInArrow(_occupied, OCCUPANCY)
    return found.withColumn("off_road", F.when(F.col("lanelet_ids").isNotNull(), F.size("lanelet_ids") == 0))


def fewest_moves(moves: dict[int, list[int]], starts: set[int], goals: set[int]) -> int | None:
    """The length of the shortest way from any start to any goal, or None."""
    seen, edge, steps = set(starts), set(starts), 0
    while edge and goals:
        if edge & goals:
            return steps
        edge = {t for s in edge for t in moves[s] if t in moves} - seen
        seen |= edge
        steps += 1
    return None


def _routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for scenario, outlines, problems in zip(*batch.columns, strict=True):
            areas = Areas(outlines.values)
            moves = dict(zip(outlines.values.field("lanelet_id").to_pylist(), outlines.values.field("moves").to_pylist(), strict=True))
            for p in problems.as_py():
                ends = []
                for spots in ([p["start"]], p["goals"]):
                    placed = [(s["x"], s["y"]) for s in spots if s["x"] is not None and s["y"] is not None]
                    x, y = np.array(placed, float).reshape(-1, 2).T
                    ends.append(set(areas.holding(x, y)[1].tolist()))
                rows.append((scenario.as_py(), p["id"], *map(sorted, ends), fewest_moves(moves, *ends)))
        if rows:
            names = [column.split()[0] for column in ROUTES.split(", ")]
            kinds = [pa.string(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def planning_problem_routes(docs: DataFrame) -> DataFrame:
    """Per planning problem: the lanelets at its start and at its goals, and the fewest moves
    between them. A move leads to a successor, or to a neighbour with the same driving direction."""
    ship_package(docs.sparkSession)
    spot = lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))
    problem = lambda p: F.struct(
        p["planning_problem_id"].alias("id"), spot(p["initial"]).alias("start"), F.flatten(p["goals"]["centers"]).alias("goals")
    )
    return docs.select("scenario_id", "outlines", F.transform("problems", problem).alias("problems")).mapInArrow(_routed, ROUTES)


def closest_approaches(obstacle: np.ndarray, step: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each two obstacles with points at a common time step: both numbers, the common steps,
    the smallest distance at one of them, and the first step with that distance.

    Obstacles are numbered from 0. Only points of one step are compared with each other."""
    n = int(obstacle.max(initial=-1)) + 1
    shared, nearest, when = np.zeros((n, n), np.int64), np.full((n, n), np.inf), np.zeros((n, n), np.int64)
    order = np.lexsort((obstacle, step))
    edges = np.flatnonzero(np.diff(step[order], prepend=np.nan, append=np.nan) != 0)
    for a, z in zip(edges[:-1], edges[1:], strict=True):
        at = order[a:z]
        own, first = np.unique(obstacle[at], return_index=True)
        if len(own) < 2:
            continue
        here = np.full((len(own), len(own)), np.inf)
        for k in range(0, len(at), 1000):  # a repeated step brings several points of an obstacle
            part = at[k : k + 1000]
            distance = np.sqrt((x[part, None] - x[at]) ** 2 + (y[part, None] - y[at]) ** 2)
            distance = np.minimum.reduceat(distance, first, axis=1)
            np.minimum.at(here, np.searchsorted(own, obstacle[part]), distance)
        pairs = np.ix_(own, own)
        shared[pairs] += 1
        nearer = here < nearest[pairs]
        nearest[pairs] = np.where(nearer, here, nearest[pairs])
        when[pairs] = np.where(nearer, step[at[0]], when[pairs])
    one, other = np.nonzero(np.triu(shared, 1))
    return one, other, shared[one, other], nearest[one, other], when[one, other]


def _approached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for scenario, points in zip(*batch.columns, strict=True):
            if not len(points.values):
                continue
            obstacle, step, x, y = _numbers(points.values, "obstacle_id", "time_step", "x", "y")
            placed = ~(np.isnan(x) | np.isnan(y))
            ids, number = np.unique(obstacle[placed], return_inverse=True)  # ascending, so the smaller id comes first
            one, other, *found = closest_approaches(number, step[placed], x[placed], y[placed])
            for a in range(0, len(one), ROWS_AT_ONCE):
                some = slice(a, a + ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([scenario.as_py()] * len(one[some]), pa.string()), *(pa.array(c[some]) for c in (ids[one], ids[other], *found))],
                    [column.split()[0] for column in APPROACHES.split(", ")],
                )


def obstacle_closest_approach(docs: DataFrame) -> DataFrame:
    """Per two dynamic obstacles of a document that are there at a common time step: how close
    they come at such a step, sizes ignored, and when first."""
    ship_package(docs.sparkSession)
    return docs.select("scenario_id", _dynamic_points(docs)).mapInArrow(_approached, APPROACHES)
