"""Atom scenarios: the stretches of a recording in which a vehicle has others around it.

At every time step the vehicles of a document form a graph over its lanelets: who shares a lanelet
with whom, who is ahead, behind, or on a neighbouring lane. A vehicle's atom scenario is a longest
run of consecutive steps at which it has anyone around it. A document holds its own map and
tracks, so it is worked on in one task, and nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.operators.road_space import Areas
from scenelake.session import ship_package

SIDES = ("same_lane", "ahead", "behind", "left_lane", "right_lane")
IDS = pa.list_(pa.int64())
ATOMS = pa.schema(
    [
        ("source_path", pa.string()), ("scenario_id", pa.string()), ("ego_id", pa.int64()), ("start_step", pa.int64()),
        ("end_step", pa.int64()), ("time_step", pa.int64()), ("velocity", pa.float64()), ("lanelet_ids", IDS), *((s, IDS) for s in SIDES),
    ]
)
ATOM_COLUMNS = (
    "source_path string, scenario_id string, ego_id bigint, start_step bigint, end_step bigint, time_step bigint, velocity double, "
    "lanelet_ids array<bigint>, " + ", ".join(f"{s} array<bigint>" for s in SIDES)
)


class Roads:
    """For each of SIDES, the lanelets on that side of a lanelet."""

    def __init__(self, lanelets: Iterable[dict]):
        ahead, behind, left, right = (defaultdict(set) for _ in range(4))
        for lane in lanelets:
            for after in lane["successor"] or ():
                ahead[lane["lanelet_id"]].add(after)
                behind[after].add(lane["lanelet_id"])
            left[lane["lanelet_id"]].add(lane["adj_left"])
            right[lane["lanelet_id"]].add(lane["adj_right"])
        self.sides = (ahead, behind, left, right)

    def around(self, ego: int | None, own: list[int], on: dict[int, set[int]]) -> list[list[int]]:
        """The obstacles on each side of one that stands on the lanelets ``own``; ``on`` has the
        obstacles on each lanelet at that time."""
        reached = [set(own), *({t for lane in own for t in side.get(lane, ())} for side in self.sides)]
        return [sorted({o for lane in lanes for o in on.get(lane, ())} - {ego}) for lanes in reached]


def standing(outlines: pa.StructArray, points: list[dict]) -> dict[int, dict[int, tuple[float | None, list[int]]]]:
    """Per time step, each obstacle's velocity and lanelets at its first point with a place."""
    first: dict[tuple[int, int], dict] = {}
    for p in points:
        if p["x"] is not None and p["y"] is not None and p["time_step"] is not None:
            first.setdefault((p["time_step"], p["obstacle_id"]), p)
    x, y = (np.array([p[k] for p in first.values()], float) for k in ("x", "y"))
    lanes: list[list[int]] = [[] for _ in first]
    for at, lane in zip(*(a.tolist() for a in Areas(outlines).holding(x, y)), strict=True):
        lanes[at].append(lane)
    steps: dict[int, dict[int, tuple[float | None, list[int]]]] = defaultdict(dict)
    for ((step, obstacle), p), own in zip(first.items(), lanes, strict=True):
        steps[step][obstacle] = (p["velocity"], own)
    return steps


def occupants(present: dict[int, tuple[float | None, list[int]]]) -> dict[int, set[int]]:
    """The obstacles on each lanelet at one time step."""
    on: dict[int, set[int]] = defaultdict(set)
    for obstacle, (_, own) in present.items():
        for lane in own:
            on[lane].add(obstacle)
    return on


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, scenario, lanelets, outlines, points in zip(*batch.columns, strict=True):
            roads = Roads(lanelets.as_py())
            tracks: dict[int, list[tuple]] = defaultdict(list)
            steps = standing(outlines.values, points.as_py())
            for step in sorted(steps):
                on = occupants(steps[step])
                for ego, (velocity, own) in steps[step].items():
                    sides = roads.around(ego, own, on)
                    if any(sides):
                        tracks[ego].append((step, velocity, own, *sides))
            rows = []
            for ego, frames in sorted(tracks.items()):
                cuts = [0, *(k for k in range(1, len(frames)) if frames[k][0] != frames[k - 1][0] + 1), len(frames)]
                for a, z in zip(cuts, cuts[1:]):
                    run = (path.as_py(), scenario.as_py(), ego, frames[a][0], frames[z - 1][0])
                    rows += [run + frame for frame in frames[a:z]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), ATOMS, strict=True)], schema=ATOMS)


def _moving_points() -> F.Column:
    """The points of a document's dynamic obstacles, each obstacle's initial state first."""
    moving = F.filter("obstacles", lambda o: o["obstacle_role"] == "dynamic")
    placed = lambda o: F.transform(
        F.concat(F.array(o["initial"]), o["states"]),
        lambda p: F.struct(o["obstacle_id"].alias("obstacle_id"), *(p[c].alias(c) for c in ("time_step", "x", "y", "velocity"))),
    )
    return F.flatten(F.transform(moving, placed)).alias("points")


def atom_scenarios(docs: DataFrame) -> DataFrame:
    """One row per atom scenario and time step, with the lanelets and velocity of its vehicle and
    the ids of the vehicles on each side of it.

    ``docs`` is the frame of :func:`scenelake.operators.documents.documents`, with one document
    per ``source_path``."""
    ship_package(docs.sparkSession)
    return docs.select("source_path", "scenario_id", "lanelets", "outlines", _moving_points()).mapInArrow(_sliced, ATOM_COLUMNS)
