"""Builders of small scenario documents for the tests.

Every document here is made up for the tests; the valid one follows the shape of a
real scenario file: a root with header attributes, a lanelet, a dynamic obstacle with
a two-state trajectory and a planning problem with a goal window.
"""

from __future__ import annotations


def state(t, x=2.5, y=7.25, v=8.5, a=0.0, o=0.0, tag="state", extra=""):
    pos = "" if x is None else f"<position><point><x>{x}</x><y>{y}</y></point></position>"
    vel = "" if v is None else f"<velocity><exact>{v}</exact></velocity>"
    acc = "" if a is None else f"<acceleration><exact>{a}</exact></acceleration>"
    tm = "" if t is None else f"<time><exact>{t}</exact></time>"
    return f"<{tag}>{pos}<orientation><exact>{o}</exact></orientation>{tm}{vel}{acc}{extra}</{tag}>"


def lanelet(i, left=2, right=None, pred=(), succ=(), adj_left=None, adj_right=None):
    right = left if right is None else right
    lb = "".join(f"<point><x>{k}</x><y>0</y></point>" for k in range(left))
    rb = "".join(f"<point><x>{k}</x><y>3</y></point>" for k in range(right))
    refs = "".join(f'<predecessor ref="{p}"/>' for p in pred) + "".join(f'<successor ref="{s}"/>' for s in succ)
    if adj_left is not None:
        refs += f'<adjacentLeft ref="{adj_left}" drivingDir="same"/>'
    if adj_right is not None:
        refs += f'<adjacentRight ref="{adj_right}" drivingDir="same"/>'
    return f'<lanelet id="{i}"><leftBound>{lb}</leftBound><rightBound>{rb}</rightBound>{refs}</lanelet>'


def obstacle(i, kind="car", role="dynamic", shape="<rectangle><length>6.5</length><width>2.4</width></rectangle>",
             initial=None, states=None):
    init = initial if initial is not None else state(0, 12.0, 7.25, 8.5, tag="initialState")
    traj = ""
    if role == "dynamic" and states is not None:
        traj = "<trajectory>" + "".join(states) + "</trajectory>"
    tag = "dynamicObstacle" if role == "dynamic" else "staticObstacle"
    return f'<{tag} id="{i}"><type>{kind}</type><shape>{shape}</shape>{init}{traj}</{tag}>'


def problem(i, goals=('<goalState><time><intervalStart>12</intervalStart><intervalEnd>31</intervalEnd></time></goalState>',)):
    init = state(0, 3.0, 7.25, 6.0, tag="initialState")
    return f'<planningProblem id="{i}">{init}{"".join(goals)}</planningProblem>'


def document(benchmark="Harbour-7", dt="0.1", version="2020a", body=None, header_extra="", prologue=""):
    if body is None:
        body = (
            '<location><geoNameId>31</geoNameId><gpsLatitude>52.5</gpsLatitude><gpsLongitude>4.25</gpsLongitude></location>'
            "<scenarioTags> </scenarioTags>"
            + lanelet(11)
            + obstacle(42, states=[state(1, 12.85, 7.25), state(2, 13.7, 7.25)])
            + problem(77)
        )
    attrs = f'commonRoadVersion="{version}" benchmarkID="{benchmark}"'
    if dt is not None:
        attrs += f' timeStepSize="{dt}"'
    attrs += ' author="Mo" affiliation="Quay Works" source="drawn by hand" date="2019-08-23"' + header_extra
    return f'{prologue}<?xml version="1.0" encoding="utf-8"?>\n<commonRoad {attrs}>\n{body}\n</commonRoad>\n'


VALID = document()


def bronze_frame(spark, docs, names=None, times=None):
    """A bronze frame from (content) strings; file names ``doc_<i>.xml`` by default."""
    import datetime as dt

    from scenelake.schemas import BRONZE

    rows = []
    for i, content in enumerate(docs):
        name = names[i] if names else f"doc_{i}.xml"
        when = times[i] if times else dt.datetime(2025, 1, 1)
        cut = name.rfind(".xml")
        stem = name[:cut] if cut > 0 else ""
        rows.append((content, f"file:/landing/{name}", when, name, stem))
    return spark.createDataFrame(rows, BRONZE)
