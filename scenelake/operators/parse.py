"""Parse bronze documents into one nested value each and judge them.

The whole document is parsed once per row by Spark's built-in ``from_xml`` on
the executors; no document passes through the driver. Each row then carries
``doc`` (the nested value) and ``error_code`` / ``error``: null for a valid
document, otherwise the first rejection rule it breaks. A document is valid or
rejected as a whole.

Rules, in the order they are checked:

``empty_document``
    content is null or blank.
``malformed_xml``
    not one well-formed element with root ``commonRoad`` after an optional
    byte-order mark, XML declaration and comments, followed only by white space
    or comments.
``unsupported_version``
    ``commonRoadVersion`` is absent or not ``2020a``.
``missing_field``
    no benchmark id, step size, element id, lanelet bound, obstacle type,
    shape, initial state or state time.
``inexact_state``
    a state value without an ``exact`` value, or a position that is not a
    point. Goal states are exempt.
``invalid_number``
    a value that the entity tables read is not a decimal number (or, for ids,
    references and times, not an integer).
``invalid_structure``
    an id repeats among a document's lanelets, its obstacles (static and
    dynamic together) or its planning problems, or the left and right bounds
    of a lanelet differ in length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.functions.columns import arr, bad_decimal, bad_integer, blank, built_once, to_long
from scenelake.schemas import CORRUPT_COLUMN, DOCUMENT, XML_OPTIONS

SUPPORTED_VERSION = "2020a"

ERROR_CODES = (
    "empty_document",
    "malformed_xml",
    "unsupported_version",
    "missing_field",
    "inexact_state",
    "invalid_number",
    "invalid_structure",
)

_COMMENT = r"(?s)<!--.*?-->"
_ROOT_FIRST = r"^\x{FEFF}?\s*(<\?xml[^>]*\?>)?\s*<commonRoad[\s/>]"
_ROOT_OPEN = r"<commonRoad[\s/>]"
_ROOT_CLOSE = r"</commonRoad\s*>"
_EMPTY_ROOT_LAST = r"<commonRoad(\s[^>]*)?/>\s*$"


def _root_guard(content: Column) -> Column:
    """True when the text, without its comments, is one root `commonRoad` element with nothing
    but white space around it. The XML reader ignores the root's name, junk after the root and
    a second document, so this is checked on the text."""
    text = F.regexp_replace(content, _COMMENT, "")
    closes = F.regexp_count(text, F.lit(_ROOT_CLOSE))
    return (
        text.rlike(_ROOT_FIRST)
        & (F.regexp_count(text, F.lit(_ROOT_OPEN)) == 1)
        & (((closes == 1) & text.rlike(_ROOT_CLOSE + r"\s*$")) | ((closes == 0) & text.rlike(_EMPTY_ROOT_LAST)))
    )


def _first(*pairs: tuple[Column, Column]) -> Column:
    """The detail of the first condition that holds, else null."""
    expr = None
    for cond, detail in pairs:
        expr = F.when(cond, detail) if expr is None else expr.when(cond, detail)
    return expr


def _any_state(doc: Column, pred) -> Column:
    """True when ``pred`` holds for any state the entity tables read, checked in place
    (nested ``exists``) without building a combined array of states."""
    obstacles = F.concat(arr(doc["staticObstacle"]), arr(doc["dynamicObstacle"]))
    return (
        F.exists(obstacles, lambda o: pred(o["initialState"]))
        | F.exists(arr(doc["dynamicObstacle"]), lambda o: F.exists(arr(o["trajectory"]["state"]), pred))
        | F.exists(arr(doc["planningProblem"]), lambda p: pred(p["initialState"]))
    )


def _shape_children(shape: Column) -> Column:
    return (
        F.size(arr(shape["rectangle"])) + F.size(arr(shape["circle"])) + F.size(arr(shape["polygon"]))
    )


def _missing_field(doc: Column) -> Column:
    lanelets = arr(doc["lanelet"])
    obstacles = F.concat(arr(doc["staticObstacle"]), arr(doc["dynamicObstacle"]))
    problems = arr(doc["planningProblem"])
    return _first(
        (blank(doc["@benchmarkID"]), F.lit("benchmarkID")),
        (blank(doc["@timeStepSize"]), F.lit("timeStepSize")),
        (F.exists(lanelets, lambda l: blank(l["@id"])), F.lit("lanelet/@id")),
        (
            F.exists(lanelets, lambda l: l["leftBound"].isNull() | l["rightBound"].isNull()),
            F.lit("lanelet/bound"),
        ),
        (F.exists(obstacles, lambda o: blank(o["@id"])), F.lit("obstacle/@id")),
        (F.exists(obstacles, lambda o: blank(o["type"])), F.lit("obstacle/type")),
        (
            F.exists(obstacles, lambda o: o["shape"].isNull() | (_shape_children(o["shape"]) == 0)),
            F.lit("obstacle/shape"),
        ),
        (F.exists(obstacles, lambda o: o["initialState"].isNull()), F.lit("obstacle/initialState")),
        (F.exists(problems, lambda p: blank(p["@id"])), F.lit("planningProblem/@id")),
        (
            F.exists(problems, lambda p: p["initialState"].isNull()),
            F.lit("planningProblem/initialState"),
        ),
        (_any_state(doc, lambda s: s.isNotNull() & s["time"].isNull()), F.lit("state/time")),
    )


def _inexact(v: Column) -> Column:
    return v.isNotNull() & v["exact"].isNull()


def _inexact_state(doc: Column) -> Column:
    def bad(s: Column) -> Column:
        return (
            (s["position"].isNotNull() & s["position"]["point"].isNull())
            | _inexact(s["time"])
            | _inexact(s["orientation"])
            | _inexact(s["velocity"])
            | _inexact(s["acceleration"])
        )

    return F.when(_any_state(doc, bad), F.lit("state"))


def _state_numbers_bad(s: Column) -> Column:
    point = s["position"]["point"]
    return (
        bad_integer(s["time"]["exact"])
        | bad_decimal(point["x"])
        | bad_decimal(point["y"])
        | bad_decimal(s["orientation"]["exact"])
        | bad_decimal(s["velocity"]["exact"])
        | bad_decimal(s["acceleration"]["exact"])
    )


def _lone_rectangle(shape: Column) -> Column:
    """The rectangle of a shape that holds exactly one child, a rectangle; else null."""
    return F.when(_shape_children(shape) == 1, F.get(arr(shape["rectangle"]), 0))


def _first_goal_time(problem: Column) -> Column:
    return F.get(arr(problem["goalState"]), 0)["time"]


def _invalid_number(doc: Column) -> Column:
    location = doc["location"]
    lanelets = arr(doc["lanelet"])
    obstacles = F.concat(arr(doc["staticObstacle"]), arr(doc["dynamicObstacle"]))
    problems = arr(doc["planningProblem"])

    def bad_lanelet(l: Column) -> Column:
        refs = F.concat(arr(l["predecessor"]), arr(l["successor"]))
        return (
            bad_integer(l["@id"])
            | F.exists(refs, lambda r: bad_integer(r["@ref"]))
            | bad_integer(l["adjacentLeft"]["@ref"])
            | bad_integer(l["adjacentRight"]["@ref"])
        )

    def bad_obstacle(o: Column) -> Column:
        rect = _lone_rectangle(o["shape"])
        return bad_integer(o["@id"]) | bad_decimal(rect["length"]) | bad_decimal(rect["width"])

    def bad_problem(p: Column) -> Column:
        goal = _first_goal_time(p)
        return (
            bad_integer(p["@id"])
            | bad_decimal(goal["intervalStart"])
            | bad_decimal(goal["intervalEnd"])
        )

    return _first(
        (bad_decimal(doc["@timeStepSize"]), F.lit("timeStepSize")),
        (
            bad_integer(location["geoNameId"])
            | bad_decimal(location["gpsLatitude"])
            | bad_decimal(location["gpsLongitude"]),
            F.lit("location"),
        ),
        (F.exists(lanelets, bad_lanelet), F.lit("lanelet")),
        (F.exists(obstacles, bad_obstacle), F.lit("obstacle")),
        (F.exists(problems, bad_problem), F.lit("planningProblem")),
        (_any_state(doc, _state_numbers_bad), F.lit("state")),
    )


def _has_repeats(ids: Column) -> Column:
    return F.size(F.array_distinct(ids)) < F.size(ids)


def _invalid_structure(doc: Column) -> Column:
    lanelets = arr(doc["lanelet"])
    obstacles = F.concat(arr(doc["staticObstacle"]), arr(doc["dynamicObstacle"]))
    problems = arr(doc["planningProblem"])
    return _first(
        (_has_repeats(F.transform(lanelets, lambda l: to_long(l["@id"]))), F.lit("repeated lanelet id")),
        (
            _has_repeats(F.transform(obstacles, lambda o: to_long(o["@id"]))),
            F.lit("repeated obstacle id"),
        ),
        (
            _has_repeats(F.transform(problems, lambda p: to_long(p["@id"]))),
            F.lit("repeated planning problem id"),
        ),
        (
            F.exists(
                lanelets,
                lambda l: F.size(arr(l["leftBound"]["point"])) != F.size(arr(l["rightBound"]["point"])),
            ),
            F.lit("bounds of unequal length"),
        ),
    )


@built_once
def _checks() -> list[tuple[str, Column]]:
    """Each rule's code, and its detail where a parsed row breaks it."""
    doc = F.col("doc")
    version = doc["@commonRoadVersion"]
    return [
        ("empty_document", F.when(F.col("_empty"), F.lit(""))),
        (
            "malformed_xml",
            _first(
                (doc.isNull() | doc[CORRUPT_COLUMN].isNotNull(), F.lit("not well-formed")),
                (~F.col("_root_ok"), F.lit("not a single commonRoad root element")),
            ),
        ),
        (
            "unsupported_version",
            F.when(version.isNull() | (version != SUPPORTED_VERSION), F.coalesce(version, F.lit("absent"))),
        ),
        ("missing_field", _missing_field(doc)),
        ("inexact_state", _inexact_state(doc)),
        ("invalid_number", _invalid_number(doc)),
        ("invalid_structure", _invalid_structure(doc)),
    ]


def parse_documents(bronze: DataFrame, content_col: str = "xml_content") -> DataFrame:
    """Parse every bronze row into ``doc`` and judge it.

    Returns the bronze columns except the content, plus ``content_is_null``, ``doc``,
    ``error_code`` and ``error``. Valid rows have a null ``error_code``.

    The parse sits under ``explode(array(...))`` so that the optimizer keeps one
    ``from_xml`` per row; a filter or explode directly above ``from_xml`` would have it
    copied into every consumer.
    """
    content = F.col(content_col)
    keep = [c for c in bronze.columns if c != content_col]
    parsed = bronze.select(
        *keep,
        content.isNull().alias("content_is_null"),
        _root_guard(content).alias("_root_ok"),
        blank(F.regexp_replace(content, r"\x{FEFF}", "")).alias("_empty"),
        F.explode(F.array(F.from_xml(content, DOCUMENT, XML_OPTIONS))).alias("doc"),
    )
    checks = _checks()
    # Every rule's detail is computed once, into one array; the code and the message are
    # then read from the first non-null entry, so no rule is evaluated twice.
    names = F.array(*[F.lit(name) for name, _ in checks])
    judged = parsed.select(
        *keep, "content_is_null", "doc", F.array(*[detail for _, detail in checks]).alias("_details")
    )
    first = F.array_position(F.transform("_details", lambda d: d.isNotNull()), True).cast("int")
    detail = F.element_at("_details", F.greatest(first, F.lit(1)))
    code = F.when(first > 0, F.element_at(names, first))
    message = F.when(first > 0, F.when(detail == "", code).otherwise(F.concat(code, F.lit(": "), detail)))
    return judged.select(*keep, "content_is_null", "doc", code.alias("error_code"), message.alias("error"))


def valid_documents(parsed: DataFrame) -> DataFrame:
    """Rows of a parsed frame that passed every rule."""
    return parsed.where(F.col("error_code").isNull())


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """Rows of a parsed frame that broke a rule."""
    return parsed.where(F.col("error_code").isNotNull())
