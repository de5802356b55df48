"""Operating rules: takeoff strip choice, hangar fit, airspace entries,
status-cycle audit and takeoff clearance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.geo import KM_PER_DEGREE, haversine_km, valid_coordinates
from flightdeck.functions.ordered import with_previous
from flightdeck.functions.positions import latest_report, settle_reports
from flightdeck.operators.flights import open_flight_by_departure, strip_links
from flightdeck.schema import ALLOWED_TRANSITIONS


def assign_takeoff_airstrip(positions: DataFrame, flight: DataFrame, flight_airstrip: DataFrame,
                            airstrip: DataFrame) -> DataFrame:
    """Per airport with strips, the strip with the fewest aircraft ready to use it."""
    cur = latest_report(positions.select("airliner_id", "time", "received_at", "status"))
    open_ = open_flight_by_departure(flight)
    links = flight_airstrip.select("flight_id", "airstrip_id", "usage_type").distinct()
    waiting = (cur.join(open_, "airliner_id").join(links, "flight_id")
               .filter(((F.col("status") == "ready_for_takeoff") & (F.col("usage_type") == "takeoff"))
                       | ((F.col("status") == "ready_to_land") & (F.col("usage_type") == "landing")))
               .select("airstrip_id", "airliner_id").distinct()
               .groupBy("airstrip_id").agg(F.count(F.lit(1)).alias("_n")))
    strips = airstrip.select("airport_id", "airstrip_id").distinct().join(waiting, "airstrip_id", "left") \
        .withColumn("_n", F.coalesce("_n", F.lit(0)).cast("long"))
    best = strips.groupBy("airport_id").agg(F.min(F.struct("_n", "airstrip_id")).alias("_b"))
    return best.select("airport_id", F.col("_b.airstrip_id").alias("airstrip_id"),
                       F.col("_b._n").alias("waiting_aircraft"))


def match_hangar(airliner: DataFrame, hangar: DataFrame) -> DataFrame:
    """Each aircraft's smallest hangar at its home airport that fits it in every dimension."""
    a = airliner.select("airliner_id", "airport_id", F.col("width").alias("aw"),
                        F.col("length").alias("al"), F.col("height").alias("ah"))
    h = hangar.select("hangar_id", "airport_id", "width", "length", "height")
    fits = (a.join(h, "airport_id")
            .filter((F.col("width") >= F.col("aw")) & (F.col("length") >= F.col("al"))
                    & (F.col("height") >= F.col("ah")))
            .groupBy("airliner_id")
            .agg(F.min(F.struct((F.col("width") * F.col("length") * F.col("height")).alias("v"),
                                F.col("hangar_id"))).alias("_h")))
    return (airliner.select("airliner_id").distinct().join(fits, "airliner_id", "left")
            .select("airliner_id", F.col("_h.hangar_id").alias("hangar_id")))


def airspace_cells(airport: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Grid cells that each airport's airspace touches: airport_id, cell_row, cell_col, centre, radius.

    Rows cover the latitude band of the airspace; columns its longitude
    band, widened by the latitude and wrapped at the antimeridian; an
    airspace that reaches a pole covers every column.
    """
    ncols = int(round(360 / cell_deg))
    nrows = int(round(180 / cell_deg))
    ap = airport.filter(F.col("airspace_radius").isNotNull() & valid_coordinates("latitude", "longitude")) \
        .select("airport_id", F.col("latitude").cast("double").alias("alat"),
                F.col("longitude").cast("double").alias("alon"),
                F.col("airspace_radius").cast("double").alias("radius_km"))
    dlat = F.col("radius_km") / F.lit(KM_PER_DEGREE)
    top = F.abs(F.col("alat")) + dlat
    dlon = F.when(top >= 89.0, F.lit(360.0)).otherwise(dlat / F.cos(F.radians(top)))
    ap = ap.withColumn("_dlat", dlat).withColumn("_dlon", dlon)
    r0 = F.greatest(F.lit(0), F.floor((F.col("alat") - F.col("_dlat") + 90) / cell_deg).cast("int"))
    r1 = F.least(F.lit(nrows - 1), F.floor((F.col("alat") + F.col("_dlat") + 90) / cell_deg).cast("int"))
    full = F.col("_dlon") >= 180.0
    c0 = F.when(full, F.lit(0)).otherwise(F.floor((F.col("alon") - F.col("_dlon") + 180) / cell_deg).cast("int"))
    c1 = F.when(full, F.lit(ncols - 1)).otherwise(
        F.floor((F.col("alon") + F.col("_dlon") + 180) / cell_deg).cast("int"))
    cells = (ap.withColumn("cell_row", F.explode(F.sequence(r0, r1)))
             .withColumn("_c", F.explode(F.sequence(c0, c1)))
             .withColumn("cell_col", F.pmod(F.col("_c"), F.lit(ncols)))
             .select("airport_id", "cell_row", "cell_col", "alat", "alon", "radius_km")
             .distinct())
    return cells


def point_cell(lat: str, lon: str, cell_deg: float = 1.0):
    ncols = int(round(360 / cell_deg))
    nrows = int(round(180 / cell_deg))
    row = F.floor((F.col(lat).cast("double") + 90) / cell_deg).cast("int")
    return (F.least(F.lit(nrows - 1), row).alias("cell_row"),  # latitude 90 belongs to the last row
            F.pmod(F.floor((F.col(lon).cast("double") + 180) / cell_deg).cast("int"), F.lit(ncols)).alias("cell_col"))


def reports_inside_airspace(reports: DataFrame, airport: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """(report, airport) pairs where the report lies within the airport's airspace radius.

    Reports meet airports through the grid cells the airspaces touch, an
    equi-join, and only those pairs get the exact distance test.
    """
    cells = airspace_cells(airport, cell_deg)
    r = reports.filter(valid_coordinates("latitude", "longitude")).select("*", *point_cell("latitude", "longitude", cell_deg))
    j = r.join(cells, ["cell_row", "cell_col"])
    return j.filter(haversine_km("latitude", "longitude", "alat", "alon") <= F.col("radius_km")) \
        .drop("cell_row", "cell_col")


def airspace_entries(positions: DataFrame, airport: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Reports at which an aircraft enters an airport's airspace."""
    settled = settle_reports(positions.select("airliner_id", "time", "received_at", "latitude", "longitude"))
    withprev = with_previous(settled, "airliner_id", "time", ["latitude", "longitude"])
    inside = reports_inside_airspace(withprev, airport, cell_deg)
    prev_in = (F.col("prev_time").isNotNull()
               & F.coalesce(valid_coordinates("prev_latitude", "prev_longitude"), F.lit(False))
               & F.coalesce(haversine_km("prev_latitude", "prev_longitude", "alat", "alon") <= F.col("radius_km"),
                            F.lit(False)))
    return inside.filter(~prev_in).select("airliner_id", "airport_id", "time")


def audit_status_transitions(positions: DataFrame) -> DataFrame:
    """Status changes between consecutive reports that break the operating cycle."""
    settled = settle_reports(positions.select("airliner_id", "time", "received_at", "status"))
    withprev = with_previous(settled, "airliner_id", "time", ["status"])
    allowed = [f"{a}>{b}" for a, b in ALLOWED_TRANSITIONS]
    pair = F.concat_ws(">", F.col("prev_status"), F.col("status"))
    bad = (F.col("prev_time").isNotNull() & ~F.col("prev_status").eqNullSafe(F.col("status"))
           & ~F.coalesce(pair.isin(*allowed), F.lit(False)))
    return withprev.filter(bad).select("airliner_id", "time", F.col("prev_status").alias("previous_status"),
                                       "status")


def takeoff_clearance(positions: DataFrame, flight: DataFrame, flight_airstrip: DataFrame,
                      airstrip: DataFrame) -> DataFrame:
    """For each aircraft ready for takeoff: its takeoff strip and whether that strip is free."""
    cur = latest_report(positions.select("airliner_id", "time", "received_at", "status")) \
        .filter(F.col("status") == "ready_for_takeoff").select("airliner_id")
    to = strip_links(flight_airstrip, "takeoff")
    open_ = flight.filter(F.col("actual_arrival_time").isNull()) \
        .select("airliner_id", "flight_id", "scheduled_departure_time").join(to, "flight_id")
    best = open_.groupBy("airliner_id").agg(
        F.max(F.struct("scheduled_departure_time", "flight_id", "airstrip_id")).alias("_f")) \
        .select("airliner_id", F.col("_f.airstrip_id").alias("airstrip_id"))
    st = airstrip.select("airstrip_id", "current_status")
    return (cur.join(best, "airliner_id", "left").join(st, "airstrip_id", "left")
            .select("airliner_id", "airstrip_id",
                    F.coalesce(F.col("current_status") == "free", F.lit(False)).alias("cleared")))

