"""Declared schemas: the XML read schema and the stored table schemas.

Every leaf of the read schema is a string on purpose. Reading numbers as
`double` directly lets the XML reader accept text such as ``1,5`` (read as 15)
or ``1.5abc`` without complaint, so values are read as text and validated and
cast by the parse step instead.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()


def _struct(*names: str, **nested: T.DataType) -> T.StructType:
    fields = [T.StructField(n, S) for n in names]
    fields += [T.StructField(k, v) for k, v in nested.items()]
    return T.StructType(fields)


# Attributes carry a leading `@`, as does the text of a mixed element; no element name can.
XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false", "attributePrefix": "@", "valueTag": "@text"}

VALUE = _struct("exact", "intervalStart", "intervalEnd", "@text")
POINT = _struct("x", "y")
REF = _struct("@ref")
NEIGHBOUR = _struct("@ref", "@drivingDir")
RECTANGLE = _struct("length", "width")
CIRCLE = _struct("radius")
POLYGON = _struct(point=T.ArrayType(POINT))
POSITION = _struct(
    point=POINT,
    rectangle=T.ArrayType(RECTANGLE),
    circle=T.ArrayType(CIRCLE),
    polygon=T.ArrayType(POLYGON),
)
STATE = _struct(
    position=POSITION,
    time=VALUE,
    orientation=VALUE,
    velocity=VALUE,
    acceleration=VALUE,
)
SHAPE = _struct(
    rectangle=T.ArrayType(RECTANGLE),
    circle=T.ArrayType(CIRCLE),
    polygon=T.ArrayType(POLYGON),
)
OBSTACLE = _struct(
    "@id",
    "type",
    shape=SHAPE,
    initialState=STATE,
    trajectory=_struct(state=T.ArrayType(STATE)),
)
BOUND = _struct(point=T.ArrayType(POINT))
LANELET = _struct(
    "@id",
    leftBound=BOUND,
    rightBound=BOUND,
    predecessor=T.ArrayType(REF),
    successor=T.ArrayType(REF),
    adjacentLeft=NEIGHBOUR,
    adjacentRight=NEIGHBOUR,
)
GOAL_AREA = _struct(
    rectangle=T.ArrayType(_struct("length", "width", center=POINT)),
    circle=T.ArrayType(_struct("radius", center=POINT)),
    polygon=T.ArrayType(POLYGON),
)
GOAL = _struct(position=GOAL_AREA, time=VALUE, velocity=VALUE)
PLANNING_PROBLEM = _struct("@id", initialState=STATE, goalState=T.ArrayType(GOAL))
LOCATION = _struct("geoNameId", "gpsLatitude", "gpsLongitude")

CORRUPT_COLUMN = "_corrupt_record"

DOCUMENT = T.StructType(
    [
        T.StructField("@benchmarkID", S),
        T.StructField("@commonRoadVersion", S),
        T.StructField("@timeStepSize", S),
        T.StructField("@author", S),
        T.StructField("@affiliation", S),
        T.StructField("@source", S),
        T.StructField("location", LOCATION),
        # Tag names are element names, unknown in advance, so they are read as map keys.
        T.StructField("scenarioTags", T.MapType(S, S)),
        T.StructField("lanelet", T.ArrayType(LANELET)),
        T.StructField("staticObstacle", T.ArrayType(OBSTACLE)),
        T.StructField("dynamicObstacle", T.ArrayType(OBSTACLE)),
        T.StructField("planningProblem", T.ArrayType(PLANNING_PROBLEM)),
        T.StructField(CORRUPT_COLUMN, S),
    ]
)


_TYPES = {
    "string": S,
    "bigint": L,
    "double": D,
    "timestamp": T.TimestampType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "array<string>": T.ArrayType(S),
    "array<bigint>": T.ArrayType(L),
}


def _table(spec: str) -> T.StructType:
    """A table schema from ``"name type, name type, ..."``; every column is nullable."""
    fields = []
    for item in spec.split(", "):
        name, kind = item.split(" ", 1)
        fields.append(T.StructField(name, _TYPES[kind.strip()]))
    return T.StructType(fields)


BRONZE = _table(
    "xml_content string, source_path string, ingestion_time timestamp, "
    "file_name string, scenario_id string"
)
SCENARIOS = _table(
    "scenario_id string, file_name string, dt double, author string, affiliation string, "
    "source string, tags array<string>, geo_name_id bigint, gps_latitude double, "
    "gps_longitude double, num_lanelets bigint, num_obstacles bigint, "
    "num_dynamic_obstacles bigint, num_static_obstacles bigint, num_planning_problems bigint"
)
LANELETS = _table(
    "scenario_id string, lanelet_id bigint, predecessor array<bigint>, "
    "successor array<bigint>, adj_left bigint, adj_right bigint, num_center_vertices bigint"
)
OBSTACLES = _table(
    "scenario_id string, obstacle_id bigint, obstacle_type string, obstacle_role string, "
    "shape_type string, shape_length double, shape_width double, initial_x double, "
    "initial_y double, initial_orientation double, initial_velocity double, "
    "initial_acceleration double, initial_time_step bigint"
)
OBSTACLE_STATES = _table(
    "scenario_id string, obstacle_id bigint, time_step bigint, x double, y double, "
    "orientation double, velocity double, acceleration double"
)
PLANNING_PROBLEMS = _table(
    "scenario_id string, planning_problem_id bigint, initial_x double, initial_y double, "
    "initial_orientation double, initial_velocity double, initial_acceleration double, "
    "initial_time_step bigint, goal_time_step_start double, goal_time_step_end double"
)
GOAL_STATES = _table(
    "scenario_id string, planning_problem_id bigint, goal_index int, time_step_start double, "
    "time_step_end double, time_step_exact double, velocity_start double, velocity_end double, "
    "shape_type string, center_x double, center_y double, length double, width double, radius double"
)
PARSE_FAILURES = _table("scenario_id string, file_name string, error_code string, error string")

RUN_HISTORY = _table(
    "run_time timestamp, stage string, status string, bronze_rows bigint, parsed bigint, failed bigint, "
    "distinct_files bigint, failed_checks array<string>"
)

SILVER_TABLES = {
    "scenarios": SCENARIOS,
    "lanelets": LANELETS,
    "obstacles": OBSTACLES,
    "obstacle_states": OBSTACLE_STATES,
    "planning_problems": PLANNING_PROBLEMS,
    "parse_failures": PARSE_FAILURES,
}
ENTITY_TABLES = ("scenarios", "lanelets", "obstacles", "obstacle_states", "planning_problems")
