"""Places on the road: hand-made maps, and brute force over random ones."""

from __future__ import annotations

import itertools
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from tests.docs import bronze_frame, document, obstacle, state

from scenelake.operators import road_space
from scenelake.operators.documents import documents
from scenelake.operators.parse import parse_documents
from scenelake.operators.tables import goal_states_from, planning_problems_from


def road(i, left, right, succ=(), beside=""):
    points = lambda side: "".join(f"<point><x>{x}</x><y>{y}</y></point>" for x, y in side)
    refs = "".join(f'<successor ref="{s}"/>' for s in succ) + beside
    return f'<lanelet id="{i}"><leftBound>{points(left)}</leftBound><rightBound>{points(right)}</rightBound>{refs}</lanelet>'


def box(i, x, y, **more):
    """A lanelet of 10 by 4 metres."""
    return road(i, [(x, y + 4), (x + 10, y + 4)], [(x, y), (x + 10, y)], **more)


def views(spark, *bodies):
    return documents(parse_documents(bronze_frame(spark, [document(benchmark=f"M{k}", body=b) for k, b in enumerate(bodies)])))


def test_points_on_lanelets(spark):
    lanelets = box(7, 0, 0) + box(3, 0, 4) + road(5, [(0, 0), (10, 4)], [("", 0), (10, 0)]) + road(6, [(20, 0), (30, 10)], [(20, -2), (30, 8)])
    at = [(1, 5, 2), (2, 5, 4), (2, 10, 4), (3, 11, 2), (4, 23, 3), (5, None, None), (6, 0, 8)]
    track = obstacle(1, initial=state(0, 0.0, 0.0, tag="initialState"), states=[state(t, x, y) for t, x, y in at])
    still = obstacle(2, role="static", initial=state(0, 5, 2, tag="initialState"))
    docs = views(spark, lanelets + track + still, track)
    got = [tuple(r) for r in road_space.obstacle_lanelet_occupancy(docs).collect()]
    lanes = [[7], [7], [3, 7], [3, 7], [], [6], None, [3]]
    assert [(r[0], r[1], r[2], r[5], r[6]) for r in got if r[0] == "M0"] == [
        ("M0", 1, t, l, None if l is None else not l) for t, l in zip([0, *(t for t, _, _ in at)], lanes, strict=True)
    ]
    assert [r[5] for r in got if r[0] == "M1"] == [[]] * 6 + [None, []]  # a map without lanelets


def test_polygons_match_exact_arithmetic():
    chance = random.Random(8)

    def exactly(px, py, outline):
        odd = False
        for (x, y), (x2, y2) in zip(outline, outline[1:] + outline[:1]):
            turn = (x2 - x) * (py - y) - (y2 - y) * (px - x)
            if turn == 0 and min(x, x2) <= px <= max(x, x2) and min(y, y2) <= py <= max(y, y2):
                return True
            if (y > py) != (y2 > py) and (turn > 0) == (y2 > y):
                odd = not odd
        return odd

    for _ in range(300):  # decimals that doubles don't hold exactly
        tenth = lambda: Fraction(chance.randint(-9, 9), 10)
        outline = [(tenth(), tenth()) for _ in range(chance.randint(2, 8))]
        points = [(tenth(), tenth()) for _ in range(40)]
        x, y = (np.array([float(p[k]) for p in outline]) for k in (0, 1))
        px, py = (np.array([float(p[k]) for p in points]) for k in (0, 1))
        assert road_space.inside(px, py, x, y).tolist() == [exactly(*p, outline) for p in points]


GOAL = "<goalState><position>{}</position><time><exact>4</exact></time></goalState>"


def target(x, y, kind="rectangle"):
    size = "<length>2</length><width>1</width>" if kind == "rectangle" else "<radius>1.5</radius>"
    return f"<{kind}>{size}<center><x>{x}</x><y>{y}</y></center></{kind}>"


def planned(i, x, y, *goals):
    return f'<planningProblem id="{i}">{state(0, x, y, tag="initialState")}{"".join(GOAL.format(g) for g in goals)}</planningProblem>'


def test_routes(spark):
    beside = lambda side, i, way: f'<adjacent{side} ref="{i}" drivingDir="{way}"/>'
    lanelets = (
        box(1, 0, 0, succ=(2, 2, 99), beside=beside("Left", 11, "same")) + box(2, 10, 0, succ=(3,)) + box(3, 20, 0, succ=(1,))
        + box(11, 0, 4, succ=(12,), beside=beside("Right", 1, "opposite")) + box(12, 10, 4)
    )
    problems = (
        planned(1, 5, 2, target(25, 2)) + planned(2, 5, 2, target(15, 6, "circle")) + planned(3, 5, 6, target(5, 2)) + planned(4, 5, 2, target(6, 2))
        + planned(5, 5, 2, target(500, 2)) + planned(6, 500, 2, target(5, 2)) + planned(7, 5, 2) + planned(8, 5, 4, target(25, 2), target(15, 6))
        + planned(9, 25, 2, target(15, 2))
    )
    got = {r.planning_problem_id: tuple(r)[2:] for r in road_space.planning_problem_routes(views(spark, lanelets + problems)).collect()}
    assert got == {
        1: ([1], [3], 2), 2: ([1], [12], 2), 3: ([11], [1], None), 4: ([1], [1], 0), 5: ([1], [], None), 6: ([], [1], None),
        7: ([1], [], None), 8: ([1, 11], [3, 12], 1), 9: ([3], [2], 2),
    }


@pytest.mark.parametrize("seed", range(3))
def test_closest_approaches_match_brute_force(spark, seed):
    chance = random.Random(seed)
    tracks = {
        i: [(t, chance.randint(0, 9) / 2, chance.randint(0, 9) / 2) for t in chance.choices(range(8), k=chance.randint(1, 9))]
        for i in chance.sample(range(100), 7)
    }
    write = lambda i, points: obstacle(i, initial=state(*points[0], tag="initialState"), states=[state(*p) for p in points[1:]] + [state(3, None)])
    body = "".join(write(i, p) for i, p in tracks.items())
    expected = []
    for a, b in itertools.combinations(sorted(tracks), 2):
        met = [(math.dist(p[1:], q[1:]), p[0]) for p in tracks[a] for q in tracks[b] if p[0] == q[0]]
        if met:
            expected.append((a, b, len({t for _, t in met}), *min(met)))
    got = road_space.obstacle_closest_approach(views(spark, body, body)).collect()
    for name in ("M0", "M1"):
        rows = sorted(tuple(r)[1:] for r in got if r.scenario_id == name)
        assert [r[:3] + r[4:] for r in rows] == [e[:3] + e[4:] for e in expected]
        assert np.allclose([r[3] for r in rows], [e[3] for e in expected])


def test_goals(spark):
    window = "<time><intervalStart> 5 </intervalStart><intervalEnd>9.5</intervalEnd></time><velocity><intervalStart>1</intervalStart><intervalEnd>x</intervalEnd></velocity>"
    body = f'<planningProblem id="4">{state(0, tag="initialState")}<goalState>{window}</goalState>' + "".join(
        GOAL.format(g) for g in (target(1, 2), target(3, "1,5", "circle"), target(1, 2) + target(3, 4), "<polygon><point><x>1</x><y>1</y></point></polygon>")
    ) + "</planningProblem>" + planned(5, 0, 0)
    docs = views(spark, body, body)
    got = [tuple(r)[1:] for r in goal_states_from(docs).collect() if r.scenario_id == "M1"]
    assert got == [
        (4, 0, 5.0, 9.5, None, 1.0, None, None, None, None, None, None, None),
        (4, 1, None, None, 4.0, None, None, "Rectangle", 1.0, 2.0, 2.0, 1.0, None),
        (4, 2, None, None, 4.0, None, None, "Circle", 3.0, None, None, None, 1.5),
        (4, 3, None, None, 4.0, None, None, "ShapeGroup", None, None, None, None, None),
        (4, 4, None, None, 4.0, None, None, "Polygon", None, None, None, None, None),
    ]
    first = planning_problems_from(docs).where("scenario_id = 'M1'").collect()
    assert [(r.goal_time_step_start, r.goal_time_step_end) for r in first] == [(5.0, 9.5), (None, None)]
