"""Great-circle distance as a native column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightdeck.schema import EARTH_RADIUS_KM


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    Altitude is ignored.  Null in any coordinate gives null.  The intermediate
    value is clamped to [0, 1] so that rounding near antipodes cannot make the
    square roots NaN.
    """
    phi1 = F.radians(_col(lat1).cast("double"))
    phi2 = F.radians(_col(lat2).cast("double"))
    dphi = phi2 - phi1
    dlmb = F.radians(_col(lon2).cast("double")) - F.radians(_col(lon1).cast("double"))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).when(a < 0.0, F.lit(0.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def valid_coordinates(lat, lon) -> Column:
    """True when latitude is within [-90, 90] and longitude within [-180, 180]."""
    return (_col(lat).between(-90, 90) & _col(lon).between(-180, 180))


# Degrees of latitude per km on the sphere used for distances.
KM_PER_DEGREE = 3.141592653589793 * EARTH_RADIUS_KM / 180.0


def register_sql_functions(spark) -> None:
    """Make ``geodist(lat1, lon1, lat2, lon2)`` (km) available to SQL in this session.

    It is a SQL function whose body is the same native expression as
    ``haversine_km``, so SQL queries get it without a Python round trip.
    (``least`` and ``greatest`` skip nulls, hence the explicit null guard.)
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION geodist(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE)
        RETURNS DOUBLE
        RETURN CASE WHEN lat1 IS NULL OR lon1 IS NULL OR lat2 IS NULL OR lon2 IS NULL THEN NULL
        ELSE 2.0 * {EARTH_RADIUS_KM} * atan2(
            sqrt(least(1.0, greatest(0.0,
                 pow(sin(radians(lat2 - lat1) / 2), 2)
                 + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)))),
            sqrt(1.0 - least(1.0, greatest(0.0,
                 pow(sin(radians(lat2 - lat1) / 2), 2)
                 + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)))))
        END
    """)
