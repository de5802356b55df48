"""Small tables built row by row for tests, typed with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from flightdeck.schema import SCHEMAS
from flightdeck.sources.catalog import Tables

T0 = dt.datetime(2020, 8, 10, 12, 0, 0)


def minutes(m: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=m)


def _coerce(table: str, row: dict) -> tuple:
    out = []
    for f in SCHEMAS[table].fields:
        v = row.get(f.name)
        if v is not None and f.dataType.typeName() == "decimal":
            v = Decimal(str(v))
        out.append(v)
    return tuple(out)


def frame(spark: SparkSession, table: str, rows: list[dict]):
    return spark.createDataFrame([_coerce(table, r) for r in rows], SCHEMAS[table])


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """A catalog where every table is empty unless rows are given for it."""
    return Tables(spark, None, {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS})


# The base world of the scenario tests: two airports on one meridian, 10 degrees apart, so that
# distances follow from the latitudes (one degree is 111.195 km), with strips, aircraft and controllers.
NORTH = (50.0, 10.0)
SOUTH = (40.0, 10.0)
DEGREE_KM = 111.1949
AIRPORTS = [
    dict(airport_id=1, latitude=NORTH[0], longitude=NORTH[1], altitude=192, city="North City", country="Testland", name="North"),
    dict(airport_id=4, latitude=SOUTH[0], longitude=SOUTH[1], altitude=27, city="South City", country="Testland", name="South"),
]
STRIPS = ([dict(airstrip_id=i, airport_id=1, current_status="free", latitude=NORTH[0], longitude=NORTH[1])
           for i in range(1, 7)]
          + [dict(airstrip_id=11, airport_id=4, current_status="free", latitude=SOUTH[0], longitude=SOUTH[1])])
AIRLINERS = ([dict(airliner_id=i, airport_id=1) for i in range(1, 8)]
             + [dict(airliner_id=i, airport_id=4) for i in range(11, 18)])
CONTROLLERS = [dict(employee_id=i, airport_id=1, title="flight_controller", lastname=f"L{i}", firstname=f"F{i}",
                    age=40) for i in (4, 5, 6)]


def report(airliner_id, time, lat, lon, altitude, velocity, status, received_at=None):
    return dict(airliner_id=airliner_id, time=time, latitude=lat, longitude=lon, altitude=altitude,
                velocity=velocity, status=status, received_at=received_at or time)
