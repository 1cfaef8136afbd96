"""The parse step: rejection rules and the six silver tables of small documents."""

from __future__ import annotations

import pytest

from scenelake.operators.parse import parse_documents
from scenelake.operators.tables import silver_tables
from tests.docs import VALID, bronze_frame, document, lanelet, obstacle, problem, state


def _tables(spark, docs, names=None):
    parsed = parse_documents(bronze_frame(spark, docs, names))
    return {k: [r.asDict() for r in v.collect()] for k, v in silver_tables(parsed).items()}


def _code(spark, content):
    rows = _tables(spark, [content])["parse_failures"]
    return rows[0]["error_code"] if rows else None


def test_valid_document_rows(spark):
    t = _tables(spark, [VALID], ["quay.xml"])
    assert t["parse_failures"] == []
    sc = t["scenarios"][0]
    assert (sc["scenario_id"], sc["file_name"], sc["dt"], sc["author"], sc["tags"]) == (
        "Harbour-7", "quay.xml", 0.1, "Mo", [])
    assert (sc["num_lanelets"], sc["num_obstacles"], sc["num_dynamic_obstacles"],
            sc["num_static_obstacles"], sc["num_planning_problems"]) == (1, 1, 1, 0, 1)
    assert sc["geo_name_id"] == 31 and sc["gps_latitude"] == 52.5
    ln = t["lanelets"][0]
    assert (ln["lanelet_id"], ln["predecessor"], ln["successor"], ln["adj_left"], ln["num_center_vertices"]) == (
        11, [], [], None, 2)
    ob = t["obstacles"][0]
    assert (ob["obstacle_id"], ob["obstacle_type"], ob["obstacle_role"], ob["shape_type"],
            ob["shape_length"], ob["shape_width"]) == (42, "car", "dynamic", "Rectangle", 6.5, 2.4)
    assert (ob["initial_x"], ob["initial_y"], ob["initial_velocity"], ob["initial_time_step"]) == (12.0, 7.25, 8.5, 0)
    steps = sorted((s["time_step"], s["x"]) for s in t["obstacle_states"])
    assert steps == [(1, 12.85), (2, 13.7)]
    pp = t["planning_problems"][0]
    assert (pp["planning_problem_id"], pp["initial_velocity"], pp["goal_time_step_start"],
            pp["goal_time_step_end"]) == (77, 6.0, 12.0, 31.0)


def test_truncated_document_fails_alone(spark):
    t = _tables(spark, [VALID[:90]], ["cut short.xml"])
    assert [r["error_code"] for r in t["parse_failures"]] == ["malformed_xml"]
    assert t["parse_failures"][0]["scenario_id"] == "cut short"
    assert all(t[k] == [] for k in ("scenarios", "lanelets", "obstacles", "obstacle_states", "planning_problems"))


@pytest.mark.parametrize(
    "content, code",
    [
        (None, "empty_document"),
        ("   \n\t", "empty_document"),
        (VALID[: len(VALID) // 2], "malformed_xml"),
        (VALID.replace("commonRoad ", "scenario ").replace("</commonRoad>", "</scenario>"), "malformed_xml"),
        (VALID + "<junk/>", "malformed_xml"),
        (VALID + VALID.split("?>", 1)[1], "malformed_xml"),
        (document(version="2018b"), "unsupported_version"),
        (document(dt=None), "missing_field"),
        (document(body=obstacle(1, states=[state(None)])), "missing_field"),
        (document(body=obstacle(1, states=[state(1, v=None, extra="<velocity><intervalStart>1</intervalStart>"
                                                   "<intervalEnd>2</intervalEnd></velocity>")])), "inexact_state"),
        (document(body=obstacle(1, states=[state(1, x="abc")])), "invalid_number"),
        (document(body=obstacle(1, states=[state(1, x="1,5")])), "invalid_number"),
        (document(body=obstacle(1, states=[state(1, x="1.5abc")])), "invalid_number"),
        (document(body=obstacle(1, states=[state(1, x="1.5d")])), "invalid_number"),
        (document(body=obstacle("1.0")), "invalid_number"),
        (document(body=obstacle(1) + obstacle(1, role="static")), "invalid_structure"),
        (document(body=lanelet(1, left=2, right=3)), "invalid_structure"),
    ],
)
def test_rejection_rules(spark, content, code):
    assert _code(spark, content) == code


@pytest.mark.parametrize(
    "content, code",
    [
        (VALID + "<!-- a --><junk/><!-- b -->", "malformed_xml"),
        (VALID.replace("?>", "?><!-- <commonRoad > -->", 1), None),
        (VALID.replace("</commonRoad>", "</commonRoad >"), None),
        ('<commonRoad commonRoadVersion="2020a" benchmarkID="made-up" timeStepSize="0.1"/>', None),
    ],
)
def test_root_element(spark, content, code):
    assert _code(spark, content) == code


def test_header_text_keeps_its_spaces(spark):
    assert _tables(spark, [document(benchmark=" P 1 ")])["scenarios"][0]["scenario_id"] == " P 1 "


def test_tolerated_variants(spark):
    tagged = VALID.replace("<scenarioTags> </scenarioTags>", "<scenarioTags kind='road'><Urban/>and<Highway/></scenarioTags><extra>x</extra>")
    bom = "﻿" + tagged.replace("?>", "?>\n<!-- a comment -->", 1) + "<!-- trailing -->\n"
    t = _tables(spark, [bom, document(dt="1e-1", header_extra=' note="R&amp;D"'), document(body="")])
    assert t["parse_failures"] == []
    by_tags = sorted(tuple(s["tags"]) for s in t["scenarios"])
    assert ("Highway", "Urban") in by_tags
    assert sorted(s["dt"] for s in t["scenarios"]) == [0.1, 0.1, 0.1]
    empty = [s for s in t["scenarios"] if s["num_lanelets"] == 0][0]
    assert (empty["num_obstacles"], empty["num_planning_problems"], empty["geo_name_id"]) == (0, 0, None)


def test_entities_escaped_and_shapes(spark):
    body = (
        obstacle(1, shape="<circle><radius>1</radius></circle>", role="static")
        + obstacle(2, shape="<polygon><point><x>0</x><y>0</y></point></polygon>", states=[])
        + obstacle(3, shape="<rectangle><length>1</length><width>1</width></rectangle><circle><radius>1</radius></circle>")
        + obstacle(4, kind=" Car ", initial=state(0, x=None, a=None, tag="initialState"))
        + lanelet(10, pred=(3, 2))
        + problem(7, goals=('<goalState><time><exact>5</exact></time></goalState>',))
        + problem(8, goals=())
    )
    doc = document(body=body).replace('author="Mo"', 'author="R&amp;D"')
    t = _tables(spark, [doc])
    assert t["parse_failures"] == []
    assert t["scenarios"][0]["author"] == "R&D"
    shapes = {o["obstacle_id"]: (o["shape_type"], o["shape_length"]) for o in t["obstacles"]}
    assert shapes == {1: ("Circle", None), 2: ("Polygon", None), 3: ("ShapeGroup", None), 4: ("Rectangle", 6.5)}
    car = [o for o in t["obstacles"] if o["obstacle_id"] == 4][0]
    assert (car["obstacle_type"], car["initial_x"], car["initial_acceleration"]) == ("Car", None, None)
    assert t["lanelets"][0]["predecessor"] == [3, 2]
    assert {p["planning_problem_id"]: p["goal_time_step_start"] for p in t["planning_problems"]} == {7: None, 8: None}
    assert t["obstacle_states"] == []
