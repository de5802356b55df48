"""Declared table schemas, value lists and thresholds of the operations model."""

from __future__ import annotations

from pyspark.sql import types as T

# Aircraft status values, in the order of the operating cycle.
AIRLINER_STATUSES = (
    "in_flight",
    "ready_for_takeoff",
    "ready_to_land",
    "faulty",
    "to_be_checked_by_a_mechanic",
    "waiting_to_be_checked_by_a_mechanic",
)
# Strip status and strip usage values.
AIRSTRIP_STATUSES = ("free", "not_free")
USAGE_TYPES = ("takeoff", "landing")
# Job titles that an employee row may carry.
EMPLOYEE_TITLES = ("pilot", "flight_controller", "mechanic")

# Status changes allowed between consecutive reports of one aircraft
# (previous status, next status); repeating a status is always allowed.
ALLOWED_TRANSITIONS = (
    ("ready_for_takeoff", "in_flight"),
    ("in_flight", "ready_to_land"),
    ("ready_to_land", "waiting_to_be_checked_by_a_mechanic"),
    ("waiting_to_be_checked_by_a_mechanic", "to_be_checked_by_a_mechanic"),
    ("to_be_checked_by_a_mechanic", "ready_for_takeoff"),
    ("to_be_checked_by_a_mechanic", "faulty"),
    ("faulty", "to_be_checked_by_a_mechanic"),
)

# Rule thresholds.
EARTH_RADIUS_KM = 6371.0
APPROACH_KM = 20.0
TAKEOFF_MIN_SPEED = 400
TAKEOFF_MIN_HEIGHT_M = 100
LANDING_MAX_SPEED = 10
STRIP_WINDOW_MINUTES = 30
LONG_WAIT_HOURS = 12
TICKET_NUMBER_START = 100000000
FLIGHT_CAPACITY = 50


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LAT = T.DecimalType(8, 6)
LON = T.DecimalType(9, 6)
TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "airport": _s(
        ("airport_id", T.LongType()), ("latitude", LAT), ("longitude", LON),
        ("altitude", T.ShortType()), ("airspace_radius", T.IntegerType()),
        ("city", T.StringType()), ("country", T.StringType()), ("name", T.StringType()),
    ),
    "airstrip": _s(
        ("airstrip_id", T.LongType()), ("airport_id", T.LongType()),
        ("current_status", T.StringType()), ("latitude", LAT), ("longitude", LON),
        ("length", T.DoubleType()), ("direction", T.DoubleType()),
    ),
    "hangar": _s(
        ("hangar_id", T.LongType()), ("airport_id", T.LongType()), ("latitude", LAT),
        ("longitude", LON), ("width", T.DoubleType()), ("length", T.DoubleType()),
        ("height", T.DoubleType()),
    ),
    "airliner": _s(
        ("airliner_id", T.LongType()), ("airport_id", T.LongType()),
        ("length", T.DoubleType()), ("width", T.DoubleType()), ("height", T.DoubleType()),
        ("model", T.StringType()),
    ),
    "employee": _s(
        ("employee_id", T.LongType()), ("airport_id", T.LongType()), ("title", T.StringType()),
        ("lastname", T.StringType()), ("firstname", T.StringType()),
        ("patronymic", T.StringType()), ("age", T.ShortType()),
    ),
    "passenger": _s(
        ("passenger_id", T.LongType()), ("lastname", T.StringType()),
        ("firstname", T.StringType()), ("patronymic", T.StringType()),
        ("passport_number", T.StringType()), ("citizenship", T.StringType()),
    ),
    "flight": _s(
        ("flight_id", T.LongType()), ("airliner_id", T.LongType()),
        ("scheduled_departure_time", TS), ("scheduled_arrival_time", TS),
        ("actual_departure_time", TS), ("actual_arrival_time", TS),
    ),
    "flight_airstrip": _s(
        ("airstrip_id", T.LongType()), ("flight_id", T.LongType()), ("usage_type", T.StringType()),
    ),
    "flight_employee": _s(("employee_id", T.LongType()), ("flight_id", T.LongType())),
    "flight_ticket": _s(
        ("ticket_number", T.LongType()), ("flight_id", T.LongType()), ("passenger_id", T.LongType()),
    ),
    "airliner_position": _s(
        ("airliner_id", T.LongType()), ("altitude", T.ShortType()), ("latitude", LAT),
        ("longitude", LON), ("time", TS), ("direction", T.DoubleType()),
        ("pitch", T.DoubleType()), ("velocity", T.DecimalType(6, 2)),
        ("status", T.StringType()), ("received_at", TS),
    ),
    "assignment_request": _s(
        ("seq", T.LongType()), ("kind", T.StringType()), ("airliner_id", T.LongType()),
        ("flight_id", T.LongType()), ("airport_id", T.LongType()), ("requested_at", TS),
    ),
}

# Primary keys; the bridges and positions have composite keys.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "airport": ("airport_id",),
    "airstrip": ("airstrip_id",),
    "hangar": ("hangar_id",),
    "airliner": ("airliner_id",),
    "employee": ("employee_id",),
    "passenger": ("passenger_id",),
    "flight": ("flight_id",),
    "flight_ticket": ("ticket_number",),
    "airliner_position": ("airliner_id", "time"),
    "flight_airstrip": ("airstrip_id", "flight_id"),
    "flight_employee": ("employee_id", "flight_id"),
}

# Columns declared NOT NULL beyond the keys.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "airport": ("latitude", "longitude", "altitude", "city", "country"),
    "airliner": ("airport_id",),
    "airliner_position": ("latitude", "longitude", "time", "velocity", "status"),
    "flight": ("airliner_id", "scheduled_departure_time", "scheduled_arrival_time"),
    "employee": ("title", "lastname", "firstname", "age"),
    "passenger": ("lastname", "firstname", "passport_number", "citizenship"),
    "flight_ticket": ("flight_id",),
    "airstrip": ("airport_id", "current_status", "latitude", "longitude"),
    "hangar": ("airport_id", "latitude", "longitude"),
}

# References: (child table, child column, parent table, parent column, on delete).
FOREIGN_KEYS: tuple[tuple[str, str, str, str, str], ...] = (
    ("airliner", "airport_id", "airport", "airport_id", "cascade"),
    ("employee", "airport_id", "airport", "airport_id", "set_null"),
    ("airstrip", "airport_id", "airport", "airport_id", "cascade"),
    ("hangar", "airport_id", "airport", "airport_id", "cascade"),
    ("airliner_position", "airliner_id", "airliner", "airliner_id", "cascade"),
    ("flight", "airliner_id", "airliner", "airliner_id", "cascade"),
    ("flight_ticket", "flight_id", "flight", "flight_id", "cascade"),
    ("flight_airstrip", "flight_id", "flight", "flight_id", "cascade"),
    ("flight_employee", "flight_id", "flight", "flight_id", "no_action"),
    ("flight_ticket", "passenger_id", "passenger", "passenger_id", "set_null"),
    ("flight_airstrip", "airstrip_id", "airstrip", "airstrip_id", "cascade"),
    ("flight_employee", "employee_id", "employee", "employee_id", "no_action"),
)

TABLES = tuple(SCHEMAS)
