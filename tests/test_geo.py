"""Great-circle distance as a column expression and as a SQL function."""

from __future__ import annotations

import math


from flightdeck.functions.geo import haversine_km, register_sql_functions


def plain(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


POINTS = [(50.0, 10.0, 40.0, 12.5), (0.0, 0.0, 0.0, 180.0), (90.0, 0.0, -90.0, 0.0),
          (10.0, 179.9, 10.0, -179.9), (-33.9, 151.2, 51.5, -0.1)]


def test_column_and_sql_function_agree_with_plain_formula(spark):
    df = spark.createDataFrame(POINTS + [(None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    register_sql_functions(spark)
    df.createOrReplaceTempView("pts")
    col = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    sql = [r[0] for r in spark.sql("SELECT geodist(a, b, c, d) FROM pts").collect()]
    for i, p in enumerate(POINTS):
        assert abs(col[i] - plain(*p)) < 1e-6 and abs(sql[i] - plain(*p)) < 1e-6
    assert col[-1] is None and sql[-1] is None
    assert abs(col[2] - math.pi * 6371.0) < 1e-6
