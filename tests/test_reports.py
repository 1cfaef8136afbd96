"""Document reports checked against brute-force Python over small made-up documents."""

from __future__ import annotations

import math
import time
from collections import deque

from scenelake.operators import reports
from scenelake.operators.documents import documents
from scenelake.operators.parse import parse_documents
from tests.docs import bronze_frame, document, lanelet, obstacle, problem, state


def _docs(spark, contents, names=None):
    return documents(parse_documents(bronze_frame(spark, contents, names)))


# A trajectory with a hole (2 -> 5), a repeated step 6 with differing values and one
# with equal values (steps are listed out of order on purpose).
TRACK = [state(1, 1, 0, v=1.0), state(2, 2, 0, v=3.0), state(5, 5, 0, v=None), state(6, 6, 0, v=4.0),
         state(6, 6, 1, v=4.0), state(3, 3, 0, v=2.0)]
SMOOTH = [state(1, 3, 4, v=2.0, a=1.0), state(2, 6, 8, v=4.0, a=None)]


def _sample(spark):
    body = (
        obstacle(1, states=TRACK)
        + obstacle(2, kind="truck", initial=state(0, 0, 0, v=0.0, tag="initialState"), states=SMOOTH)
        + obstacle(3, kind="car", role="static")
    )
    return _docs(spark, [document(benchmark="A", dt="0.5", body=body)], ["a.xml"])


def test_step_gaps_and_duplicates(spark):
    docs = _sample(spark)
    gaps = [tuple(r) for r in reports.trajectory_step_gaps(docs).collect()]
    assert sorted(gaps) == [("A", 1, 3, 5, 1)]
    dups = [tuple(r) for r in reports.duplicate_state_steps(docs).collect()]
    assert dups == [("A", 1, 6, 2, True)]


def test_trajectory_coverage(spark):
    docs = _sample(spark)
    cov = {r.obstacle_id: (r.span, r.covered, r.missing, r.coverage) for r in reports.trajectory_coverage(docs).collect()}
    # Obstacle 1: steps 0..6 without step 4; obstacle 2: steps 0..2 complete; 3 is static.
    assert cov == {1: (7, 6, 1, 6 / 7), 2: (3, 3, 0, 1.0)}


def test_derived_acceleration_and_summary(spark):
    docs = _sample(spark)
    acc = {(r.obstacle_id, r.time_step): (r.derived_acceleration, r.reported_acceleration)
           for r in reports.derived_acceleration(docs).collect()}
    # Obstacle 1 repeats a step and gives no rows; obstacle 2 runs 0 -> 1 -> 2 with dt 0.5.
    assert acc == {(2, 1): (4.0, 1.0), (2, 2): (4.0, None)}
    summ = {r.obstacle_id: r for r in reports.obstacle_trajectory_summary(docs).collect()}
    assert summ[2].n_states == 2 and summ[2].first_step == 0 and summ[2].last_step == 2
    assert math.isclose(summ[2].path_length, 10.0)
    assert summ[1].max_velocity == 8.5 and summ[1].last_step == 6
    assert 3 not in summ


def test_speed_and_horizon(spark):
    docs = _sample(spark)
    speed = {r.obstacle_type: r for r in reports.speed_by_obstacle_type(docs).collect()}
    assert speed["car"].obstacles == 2 and speed["car"].moving_obstacles == 1 and speed["car"].states == 6
    assert math.isclose(speed["car"].mean_velocity, (1 + 3 + 4 + 4 + 2) / 5)
    assert speed["truck"].max_velocity == 4.0
    hz = reports.scenario_horizon(docs).collect()[0]
    assert (hz.max_time_step, hz.horizon_seconds, hz.states) == (6, 3.0, 8)


def _lanelet_doc():
    return document(benchmark="R", body=(
        lanelet(1, succ=(2, 9), adj_left=4)
        + lanelet(2, pred=(1,), succ=(3,))
        + lanelet(3, succ=(2,))
        + lanelet(4, pred=(7,))
        + lanelet(5)
    ))


def test_lanelet_references(spark):
    docs = _docs(spark, [_lanelet_doc()])
    dangling = sorted(tuple(r) for r in reports.lanelet_dangling_references(docs).collect())
    assert dangling == [("R", 1, "successor", 9), ("R", 4, "predecessor", 7)]
    links = sorted(tuple(r) for r in reports.lanelet_link_consistency(docs).collect())
    assert links == [("R", 2, 3, "successor_not_mirrored"), ("R", 3, 2, "successor_not_mirrored")]


def _bfs(succ, start):
    depth, queue = {}, deque()
    for t in succ.get(start, []):
        if t not in depth:
            depth[t] = 1
            queue.append(t)
    while queue:
        u = queue.popleft()
        for t in succ.get(u, []):
            if t not in depth:
                depth[t] = depth[u] + 1
                queue.append(t)
    return len(depth), max(depth.values(), default=0)


def test_grouped_reports_count_copies(spark):
    a = document(benchmark="X", body='<scenarioTags><urban/></scenarioTags>' + obstacle(1, kind=" Car"))
    b = document(benchmark="X", body='<scenarioTags><urban/><Urban/></scenarioTags>' + obstacle(1, kind="car"))
    docs = _docs(spark, [a, a, b], ["x.xml", "x.xml", "y.xml"])
    tags = {r.tag: (r.scenarios, r.distinct_scenario_ids, r.share) for r in reports.tag_frequency(docs).collect()}
    assert tags == {"urban": (3, 1, 1.0), "Urban": (1, 1, 1 / 3)}
    coll = reports.benchmark_id_collisions(docs).collect()[0]
    assert (coll.documents, coll.distinct_files, coll.file_names, coll.same_file_only) == (3, 2, ["x.xml", "y.xml"], False)
    spelling = reports.obstacle_type_spelling(docs).collect()[0]
    assert (spelling.normalized_type, spelling.spellings, spelling.obstacles) == ("car", ["Car", "car"], 3)
    top = reports.top_longest_scenarios(docs).collect()
    assert [r["rank"] for r in top] == [1, 2, 3]


def test_planning_problem_feasibility(spark):
    half_turn = math.pi / 2
    body = (
        # Covers the problem's start (3, 7.25) at step 0: 1.0 away along its length of 6.5.
        obstacle(1, initial=state(0, 4.0, 7.25, tag="initialState"))
        # Absent at step 0: its track starts at step 1.
        + obstacle(2, initial=state(1, 3.0, 7.25, tag="initialState"), states=[state(2, 3.0, 7.25)])
        # Static and far away: present, not blocking.
        + obstacle(3, role="static", initial=state(0, 10.0, 10.0, tag="initialState"))
        # A circle cannot be placed as a rectangle: present but unchecked.
        + obstacle(4, role="static", shape="<circle><radius>1.0</radius></circle>",
                   initial=state(0, 3.0, 7.25, tag="initialState"))
        # Turned a quarter: its length runs along y and reaches the start 1.5 away.
        + obstacle(5, initial=state(0, 3.0, 8.75, o=half_turn, tag="initialState"))
        # Turned a quarter: 3.0 away across its width of 2.4, so not blocking.
        + obstacle(6, initial=state(0, 6.0, 7.25, o=half_turn, tag="initialState"))
        + problem(300)
    )
    unknown = '<planningProblem id="301"><initialState><orientation><exact>0</exact></orientation>' \
              '<time><exact>0</exact></time></initialState></planningProblem>'
    docs = _docs(spark, [document(benchmark="A", body=body), document(benchmark="B", body=obstacle(7) + unknown)])
    got = {(r.scenario_id, r.planning_problem_id): r for r in reports.planning_problem_feasibility(docs).collect()}
    a = got[("A", 300)]
    assert (a.time_step, a.x, a.y) == (0, 3.0, 7.25)
    assert a.present_obstacles == 5 and a.unchecked_obstacles == 1
    assert a.blocking_obstacle_ids == [1, 5] and a.feasible is False
    b = got[("B", 301)]
    assert b.present_obstacles == 1 and b.blocking_obstacle_ids == [] and b.feasible is None


def _bounded_lanelet(i, left, right):
    pts = lambda ps: "".join(f"<point><x>{x}</x><y>{y}</y></point>" for x, y in ps)
    return f'<lanelet id="{i}"><leftBound>{pts(left)}</leftBound><rightBound>{pts(right)}</rightBound></lanelet>'


def _brute_geometry(left, right):
    """Straightforward Python form of the lanelet geometry, for comparison."""
    centre = [((lx + rx) / 2, (ly + ry) / 2) for (lx, ly), (rx, ry) in zip(left, right)]
    widths = [math.dist(l, r) for l, r in zip(left, right)]
    length = sum(math.dist(a, b) for a, b in zip(centre, centre[1:]))
    sides = []
    for i, (l, r) in enumerate(zip(left, right)):
        a, b = (i, i + 1) if i < len(centre) - 1 else (i - 1, i)
        dx, dy = centre[b][0] - centre[a][0], centre[b][1] - centre[a][1]
        cross = dx * (l[1] - r[1]) - dy * (l[0] - r[0])
        sides.append((cross > 0) - (cross < 0))
    crossed = (1 in sides and -1 in sides) if len(left) >= 2 else None
    return len(left), length, min(widths), max(widths), crossed


def test_bounds_of_many_points_are_measured_in_time(spark):
    docs = parse_documents(bronze_frame(spark, [document(body=lanelet(1, left=2000))]))
    began = time.monotonic()
    row = reports.lanelet_bound_geometry(docs).first()
    assert (row.num_vertices, row.centre_length, row.min_width, row.max_width, row.bounds_cross) == (2000, 1999.0, 3.0, 3.0, False)
    assert time.monotonic() - began < 60  # looking up every point in arrays built anew takes hours


def test_lanelet_bound_geometry(spark):
    shapes = {
        # Straight, left bound on the left of travel (+x), 3.0 wide.
        1: ([(0, 3), (5, 3), (10, 3)], [(0, 0), (5, 0), (10, 0)]),
        # Bounds swap sides half way: they cross.
        2: ([(0, 0), (4, 2), (8, 4)], [(0, 3), (4, 2.5), (8, 1)]),
        # A bend with a repeated centre vertex at the end.
        3: ([(0, 2), (3, 5), (3, 5)], [(1, 0), (5, 4), (5, 4)]),
        # A single vertex: no direction of travel.
        4: ([(1, 1)], [(1, 4)]),
    }
    body = "".join(_bounded_lanelet(i, l, r) for i, (l, r) in shapes.items()) + obstacle(9) + problem(300)
    docs = parse_documents(bronze_frame(spark, [document(benchmark="G", body=body)], ["g.xml"]))
    got = {r.lanelet_id: r for r in reports.lanelet_bound_geometry(docs).collect()}
    assert set(got) == set(shapes)
    for i, (left, right) in shapes.items():
        n, length, lo, hi, crossed = _brute_geometry(left, right)
        r = got[i]
        assert (r.scenario_id, r.file_name, r.num_vertices, r.bounds_cross) == ("G", "g.xml", n, crossed)
        assert math.isclose(r.centre_length, length, abs_tol=1e-9)
        assert math.isclose(r.min_width, lo) and math.isclose(r.max_width, hi)
    assert got[2].bounds_cross is True and got[1].bounds_cross is False


def _brute_outliers(kind, track, dt, limits, default):
    """Straightforward Python form of the motion checks over one time-ordered track of
    (time_step, x, y, velocity) points, for comparison."""
    vmax, amax = limits.get("".join(kind.lower().split()), default)
    found = {}
    for i, (t, x, y, v) in enumerate(track):
        reasons = []
        if v is not None and abs(v) > vmax:
            reasons.append("velocity")
        if i > 0 and t > track[i - 1][0]:
            pt, px, py, pv = track[i - 1]
            span = (t - pt) * dt
            if math.dist((x, y), (px, py)) / span > vmax:
                reasons.append("derived_speed")
            if v is not None and pv is not None and abs(v - pv) / span > amax:
                reasons.append("derived_acceleration")
        if reasons:
            found[t] = reasons
    return found


def test_speed_outliers(spark):
    tracks = {
        # A walker that jumps 19.5 m in half a second, then runs at 15 m/s.
        1: ("pedestrian", [(0, 0.0, 0.0, 1.0), (1, 0.5, 0.0, 1.0), (2, 20.0, 0.0, 1.0), (3, 20.5, 0.0, 15.0)]),
        # Odd spelling of a car, a repeated step and a reversing speed beyond the limit.
        2: ("CAR", [(0, 0.0, 0.0, 10.0), (1, 5.0, 0.0, 10.0), (1, 5.0, 0.0, -90.0), (2, 10.0, 0.0, 10.0)]),
        # A type with no limits of its own, and a point without velocity.
        3: ("spaceship", [(0, 0.0, 0.0, 99.0), (1, 49.0, 0.0, None), (2, 99.0, 0.0, 101.0)]),
    }
    body = "".join(
        obstacle(i, kind=kind, initial=state(*track[0], tag="initialState"), states=[state(*p) for p in track[1:]])
        for i, (kind, track) in tracks.items()
    ) + obstacle(4, kind="pedestrian", role="static") + problem(300)
    docs = _docs(spark, [document(benchmark="S", dt="0.5", body=body)], ["s.xml"])
    rows = reports.speed_outliers(docs).collect()
    got = {}
    for r in rows:
        assert (r.scenario_id, r.file_name) == ("S", "s.xml")
        got.setdefault(r.obstacle_id, {})[r.time_step] = r.reasons
    want = {}
    for i, (kind, track) in tracks.items():
        found = _brute_outliers(kind, track, 0.5, reports.MOTION_LIMITS, reports.DEFAULT_MOTION_LIMIT)
        if found:
            want[i] = found
    assert got == want
    assert want[1] == {2: ["derived_speed"], 3: ["velocity", "derived_acceleration"]} and 3 in want


def _brute_heading(track, tolerance, min_distance):
    """Straightforward Python form of the heading check over one time-ordered track of
    (time_step, x, y, orientation) points, for comparison."""
    found = {}
    for (t, x, y, o), (t2, x2, y2, _) in zip(track, track[1:]):
        if t2 <= t or math.dist((x, y), (x2, y2)) < min_distance:
            continue
        heading = math.atan2(y2 - y, x2 - x)
        err = abs((o - heading + math.pi) % (2 * math.pi) - math.pi)
        if err > tolerance:
            found[t] = (heading, err)
    return found


def test_trajectory_heading_consistency(spark):
    pi = math.pi
    tracks = {
        # Heads east pointing east, north-east pointing nearly east (within the tolerance),
        # then north while pointing west.
        1: [(0, 0.0, 0.0, 0.0), (1, 5.0, 0.0, 0.1), (2, 10.0, 5.0, pi), (3, 10.0, 10.0, pi / 2)],
        # Orientation just across the wrap-around from the heading: agrees.
        2: [(0, 0.0, 0.0, 2 * pi - 0.05), (1, 5.0, 0.0, 0.0)],
        # Stands still (moves 0.1 m), then a repeated step, then moves south pointing east.
        3: [(0, 0.0, 0.0, 1.0), (1, 0.1, 0.0, 2.0), (1, 0.1, 0.0, 0.0), (2, 0.1, -5.0, 0.0)],
    }
    body = "".join(
        obstacle(i, initial=state(t0, x0, y0, o=o0, tag="initialState"), states=[state(t, x, y, o=o) for t, x, y, o in tr[1:]])
        for i, tr in tracks.items()
        for (t0, x0, y0, o0) in [tr[0]]
    ) + problem(300)
    docs = _docs(spark, [document(benchmark="H", body=body)], ["h.xml"])
    got = {}
    for r in reports.trajectory_heading_consistency(docs).collect():
        got.setdefault(r.obstacle_id, {})[r.time_step] = (r.heading, r.heading_error)
    want = {i: f for i, tr in tracks.items() if (f := _brute_heading(tr, pi / 4, 0.5))}
    assert set(got) == set(want) == {1, 3}
    for i in want:
        assert set(got[i]) == set(want[i])
        for t, (h, e) in want[i].items():
            assert math.isclose(got[i][t][0], h) and math.isclose(got[i][t][1], e)
    assert set(want[1]) == {2} and set(want[3]) == {1}
