"""Flights: de-duplication, the open flight of each aircraft and flight ends.

A flight row has no origin or destination; both come from its strip links.
The open flight is one without an actual arrival.  Every choice of "the
latest" flight or "the lowest" strip is a grouped max or min over a struct,
which aggregates map-side before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_flights(flight: DataFrame) -> DataFrame:
    """One row per flight_id; repeated flight rows are exact copies."""
    return flight.dropDuplicates(["flight_id"])


def _latest_open(flight: DataFrame, by: str) -> DataFrame:
    open_ = flight.filter(F.col("actual_arrival_time").isNull())
    best = F.max(F.struct(F.col(by), F.col("flight_id"))).alias("_b")
    return (open_.groupBy("airliner_id").agg(best)
            .select("airliner_id", F.col("_b.flight_id").alias("flight_id")))


def active_flight(flight: DataFrame) -> DataFrame:
    """Each aircraft's open flight with the latest scheduled arrival, ties to the highest id.

    This is the flight that controller assignment works on.
    """
    return _latest_open(flight, "scheduled_arrival_time")


def open_flight_by_departure(flight: DataFrame) -> DataFrame:
    """Each aircraft's open flight with the latest scheduled departure, ties to the highest id.

    This is the flight that the approach rule and the distance reports use.
    """
    return _latest_open(flight, "scheduled_departure_time")


def strip_links(flight_airstrip: DataFrame, usage: str, airstrip: DataFrame | None = None) -> DataFrame:
    """Per flight, its lowest-id strip linked with ``usage``: flight_id, airstrip_id.

    With ``airstrip`` given, links to unknown strips are ignored and the
    strip's airport is added as airport_id.
    """
    links = flight_airstrip.filter(F.col("usage_type") == usage).select("flight_id", "airstrip_id")
    if airstrip is not None:
        links = links.join(airstrip.select("airstrip_id", "airport_id"), "airstrip_id")
        best = F.min(F.struct("airstrip_id", "airport_id")).alias("_s")
        return (links.groupBy("flight_id").agg(best)
                .select("flight_id", F.col("_s.airstrip_id").alias("airstrip_id"),
                        F.col("_s.airport_id").alias("airport_id")))
    return links.groupBy("flight_id").agg(F.min("airstrip_id").alias("airstrip_id"))


def flight_ends(flight_airstrip: DataFrame, airstrip: DataFrame) -> DataFrame:
    """Per linked flight: origin and destination airport ids (either may be null)."""
    known = flight_airstrip.filter(F.col("usage_type").isin("takeoff", "landing")).join(
        airstrip.select("airstrip_id", "airport_id"), "airstrip_id")
    to = F.when(F.col("usage_type") == "takeoff", F.struct("airstrip_id", "airport_id"))
    ld = F.when(F.col("usage_type") == "landing", F.struct("airstrip_id", "airport_id"))
    ends = known.groupBy("flight_id").agg(F.min(to).alias("_o"), F.min(ld).alias("_d"))
    return ends.select(
        "flight_id",
        F.col("_o.airstrip_id").alias("takeoff_airstrip_id"),
        F.col("_o.airport_id").alias("origin_airport_id"),
        F.col("_d.airstrip_id").alias("landing_airstrip_id"),
        F.col("_d.airport_id").alias("destination_airport_id"),
    )


def flight_routes(flight: DataFrame, flight_airstrip: DataFrame, airstrip: DataFrame,
                  airport: DataFrame) -> DataFrame:
    """Each distinct flight with its origin and destination airport id, name and country."""
    ids = flight.select("flight_id").distinct()
    ends = flight_ends(flight_airstrip, airstrip)
    ap = airport.select("airport_id", "name", "country")
    o = ap.select(F.col("airport_id").alias("origin_airport_id"),
                  F.col("name").alias("origin_name"), F.col("country").alias("origin_country"))
    d = ap.select(F.col("airport_id").alias("destination_airport_id"),
                  F.col("name").alias("destination_name"),
                  F.col("country").alias("destination_country"))
    return (ids.join(ends, "flight_id", "left")
            .join(o, "origin_airport_id", "left")
            .join(d, "destination_airport_id", "left")
            .select("flight_id", "origin_airport_id", "origin_name", "origin_country",
                    "destination_airport_id", "destination_name", "destination_country"))


def destinations(flight: DataFrame, flight_airstrip: DataFrame, airstrip: DataFrame,
                 airport: DataFrame) -> DataFrame:
    """Each aircraft's open flight (by departure) with its destination airport and coordinates.

    Columns: airliner_id, flight_id, destination_airport_id, dest_latitude, dest_longitude.
    """
    open_ = open_flight_by_departure(flight)
    land = strip_links(flight_airstrip, "landing", airstrip)
    ap = airport.select(F.col("airport_id").alias("destination_airport_id"),
                        F.col("latitude").alias("dest_latitude"),
                        F.col("longitude").alias("dest_longitude"))
    return (open_.join(land.select("flight_id", F.col("airport_id").alias("destination_airport_id")),
                       "flight_id", "left")
            .join(ap, "destination_airport_id", "left")
            .select("airliner_id", "flight_id", "destination_airport_id",
                    "dest_latitude", "dest_longitude"))


def flight_end_airports(flight: DataFrame, flight_airstrip: DataFrame, airstrip: DataFrame,
                        airport: DataFrame) -> DataFrame:
    """Each distinct flight with its origin and destination coordinates and altitude.

    Columns: the flight columns plus o_lat, o_lon, o_alt, d_lat, d_lon, d_alt
    (null where that end is unknown).
    """
    ends = flight_ends(flight_airstrip, airstrip)
    ap = airport.select("airport_id", "latitude", "longitude", "altitude")
    o = ap.select(F.col("airport_id").alias("origin_airport_id"), F.col("latitude").alias("o_lat"),
                  F.col("longitude").alias("o_lon"), F.col("altitude").alias("o_alt"))
    d = ap.select(F.col("airport_id").alias("destination_airport_id"), F.col("latitude").alias("d_lat"),
                  F.col("longitude").alias("d_lon"), F.col("altitude").alias("d_alt"))
    return (distinct_flights(flight).join(ends, "flight_id", "left")
            .join(o, "origin_airport_id", "left").join(d, "destination_airport_id", "left"))
