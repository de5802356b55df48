"""Operational reports over flights, crew, strips, tickets and telemetry.

Windowed reports are anchored at the latest telemetry report, not the wall
clock, and the anchor enters the plan as a scalar subquery, computed once.
Top-k reports sort on a total order (count, then id) so that ties at the
cut are decided by id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.bands import count_spans, flights_near, strip_schedule
from flightdeck.functions.geo import haversine_km
from flightdeck.functions.ordered import runs
from flightdeck.functions.positions import latest_report, settle_reports
from flightdeck.operators.flights import (destinations, distinct_flights, flight_ends,
                                          flight_routes, strip_links)
from flightdeck.schema import LONG_WAIT_HOURS, STRIP_WINDOW_MINUTES


def anchor(positions: DataFrame) -> Column:
    """max(time) over the telemetry, as a scalar subquery."""
    return positions.agg(F.max("time")).scalar()


def flights_departing_within(flight: DataFrame, positions: DataFrame, interval: str) -> DataFrame:
    """Distinct flight ids scheduled to depart in [anchor - interval, anchor]."""
    a = anchor(positions)
    sdt = F.col("scheduled_departure_time")
    return (flight.filter((sdt >= a - F.expr(f"INTERVAL {interval}")) & (sdt <= a))
            .select("flight_id").distinct())


def top_controllers(employee: DataFrame, flight_employee: DataFrame, flight: DataFrame,
                    positions: DataFrame, n: int = 5) -> DataFrame:
    """The n controllers with the most flights departing in the month before the anchor."""
    counted = flights_departing_within(flight, positions, "1 MONTH")
    ctl = employee.filter(F.col("title") == "flight_controller")
    pairs = (flight_employee.select("employee_id", "flight_id")
             .join(counted, "flight_id", "left_semi")
             .join(ctl.select("employee_id"), "employee_id", "left_semi")
             .distinct())
    counts = pairs.groupBy("employee_id").agg(F.count(F.lit(1)).alias("flight_num"))
    top = counts.orderBy(F.desc("flight_num"), F.asc("employee_id")).limit(n)
    return (top.join(ctl.select("employee_id", "lastname", "firstname", "patronymic"), "employee_id")
            .select("employee_id", "lastname", "firstname", "patronymic", "flight_num")
            .orderBy(F.desc("flight_num"), F.asc("employee_id")))


def current_airliner_status(positions: DataFrame) -> DataFrame:
    """Each aircraft's latest report, all columns as stored."""
    return latest_report(positions)


def fleet_status_board(airliner: DataFrame, positions: DataFrame, flight: DataFrame,
                       flight_airstrip: DataFrame, airstrip: DataFrame,
                       airport: DataFrame) -> DataFrame:
    """One row per aircraft: latest report, open flight, destination and distance to it."""
    latest = latest_report(positions.select("airliner_id", "time", "received_at", "status",
                                            "latitude", "longitude"))
    dest = destinations(flight, flight_airstrip, airstrip, airport)
    board = (airliner.select("airliner_id").distinct()
             .join(latest, "airliner_id", "left")
             .join(dest, "airliner_id", "left"))
    return board.select(
        "airliner_id", F.col("time").alias("last_report_time"), "status", "flight_id",
        "destination_airport_id",
        haversine_km("latitude", "longitude", "dest_latitude", "dest_longitude").alias("distance_km"))


def approaching_airliners(positions: DataFrame, flight: DataFrame, flight_airstrip: DataFrame,
                          airstrip: DataFrame, airport: DataFrame, km: float = 20.0) -> DataFrame:
    """Aircraft whose latest report is in flight and less than ``km`` from their destination."""
    latest = latest_report(positions.select("airliner_id", "time", "received_at", "status",
                                            "latitude", "longitude"))
    flying = latest.filter(F.col("status") == "in_flight")
    dest = destinations(flight, flight_airstrip, airstrip, airport) \
        .filter(F.col("destination_airport_id").isNotNull())
    d = haversine_km("latitude", "longitude", "dest_latitude", "dest_longitude")
    return (flying.join(dest, "airliner_id")
            .select("airliner_id", "latitude", "longitude", d.alias("distance_km"))
            .filter(F.col("distance_km") < km))


def least_used_airstrips(flight_airstrip: DataFrame, airstrip: DataFrame, flight: DataFrame,
                         positions: DataFrame) -> DataFrame:
    """Strips tied for the lowest use in the week before the anchor, among strips used that week."""
    counted = flights_departing_within(flight, positions, "7 DAYS")
    used = (flight_airstrip.select("airstrip_id", "flight_id")
            .join(counted, "flight_id", "left_semi")
            .join(airstrip.select("airstrip_id", "airport_id"), "airstrip_id")
            .distinct())
    counts = used.groupBy("airport_id", "airstrip_id").agg(F.count(F.lit(1)).alias("flight_num"))
    low = counts.agg(F.min("flight_num")).scalar()
    return counts.filter(F.col("flight_num") == low).select("airport_id", "airstrip_id", "flight_num")


def status_episodes(positions: DataFrame) -> DataFrame:
    """Each maximal run of one status per aircraft with its start, end and whole-second duration."""
    settled = settle_reports(positions.select("airliner_id", "time", "received_at", "status"))
    r = runs(settled, "airliner_id", "time", "status")
    return r.select(
        "airliner_id", "status", F.col("run_start").alias("started_at"),
        F.col("run_end").alias("last_seen_at"),
        F.timestamp_diff("SECOND", F.col("run_start"), F.col("run_end")).cast("long").alias("duration_s"))


def current_episodes(positions: DataFrame) -> DataFrame:
    """Each aircraft's last status run: airliner_id, status, started_at, last_seen_at."""
    ep = status_episodes(positions)
    last = ep.groupBy("airliner_id").agg(
        F.max(F.struct("started_at", "status", "last_seen_at")).alias("_e"))
    return last.select("airliner_id", F.col("_e.status").alias("status"),
                       F.col("_e.started_at").alias("started_at"),
                       F.col("_e.last_seen_at").alias("last_seen_at"))


def flight_before(candidates: DataFrame, flight: DataFrame, at: str) -> DataFrame:
    """For each (airliner_id, ``at``) row, the aircraft's flight with the latest actual
    arrival at or before ``at``, ties to the highest flight_id; adds flight_id (or null)."""
    f = flight.select("airliner_id", "flight_id", "actual_arrival_time") \
        .filter(F.col("actual_arrival_time").isNotNull())
    m = (candidates.select("airliner_id", at).join(f, "airliner_id")
         .filter(F.col("actual_arrival_time") <= F.col(at))
         .groupBy("airliner_id", at)
         .agg(F.max(F.struct("actual_arrival_time", "flight_id")).alias("_f"))
         .select("airliner_id", at, F.col("_f.flight_id").alias("flight_id")))
    return candidates.join(m, ["airliner_id", at], "left")


def long_maintenance_waits(positions: DataFrame, flight: DataFrame,
                           hours: int = LONG_WAIT_HOURS, as_of: dt.datetime | None = None) -> DataFrame:
    """Aircraft whose current episode waits for a mechanic for more than ``hours``.

    With ``as_of``, the answer is that of the given moment: later reports do not
    count, and a wait lasts until then.  Without it, a wait lasts until its last report.
    """
    if as_of is not None:
        positions = positions.filter(F.col("time") <= F.lit(as_of.isoformat(" ")).cast("timestamp_ntz"))
    cur = current_episodes(positions)
    if as_of is not None:
        cur = cur.withColumn("last_seen_at", F.lit(as_of.isoformat(" ")).cast("timestamp_ntz"))
    waiting = cur.filter(
        (F.col("status") == "waiting_to_be_checked_by_a_mechanic")
        & (F.col("last_seen_at") > F.col("started_at") + F.expr(f"INTERVAL {hours} HOURS")))
    waiting = waiting.select("airliner_id", F.col("started_at").alias("status_fixation_time"))
    return flight_before(waiting, flight, "status_fixation_time") \
        .select("airliner_id", "status_fixation_time", "flight_id")


def mechanic_queue(positions: DataFrame) -> DataFrame:
    """Aircraft currently waiting for or under a mechanic's check, with how long so far."""
    cur = current_episodes(positions)
    a = anchor(positions)
    q = cur.filter(F.col("status").isin("waiting_to_be_checked_by_a_mechanic",
                                        "to_be_checked_by_a_mechanic"))
    return q.select("airliner_id", "status", F.col("started_at").alias("since"),
                    F.timestamp_diff("SECOND", F.col("started_at"), a).cast("long").alias("waited_s"))


def top_ticket_sales(flight: DataFrame, flight_ticket: DataFrame, flight_airstrip: DataFrame,
                     airstrip: DataFrame, airport: DataFrame, positions: DataFrame,
                     n: int = 10) -> DataFrame:
    """The n flights with the most sold tickets among those departing in the month before the anchor."""
    counted = flights_departing_within(flight, positions, "1 MONTH")
    # Only these flights' tickets are counted, not all that were ever sold.
    sold = (flight_ticket.filter(F.col("passenger_id").isNotNull()).join(counted.select("flight_id"), "flight_id", "left_semi")
            .groupBy("flight_id").agg(F.count(F.lit(1)).alias("sales_num")))
    ranked = (counted.join(sold, "flight_id", "left")
              .select("flight_id", F.coalesce("sales_num", F.lit(0)).cast("long").alias("sales_num"))
              .orderBy(F.desc("sales_num"), F.asc("flight_id")).limit(n))
    routes = flight_routes(flight.join(ranked.select("flight_id"), "flight_id", "left_semi"),
                           flight_airstrip, airstrip, airport)
    return (ranked.join(routes, "flight_id", "left")
            .select("flight_id", "sales_num", "origin_name", "origin_country",
                    "destination_name", "destination_country")
            .orderBy(F.desc("sales_num"), F.asc("flight_id")))


def route_ticket_sales(flight: DataFrame, flight_ticket: DataFrame, flight_airstrip: DataFrame,
                       airstrip: DataFrame) -> DataFrame:
    """Flights, sold and empty tickets per (origin, destination) route over all flights."""
    per_flight = flight_ticket.groupBy("flight_id").agg(
        F.count("passenger_id").alias("sold"),
        F.sum(F.when(F.col("passenger_id").isNull(), 1).otherwise(0)).alias("empty"))
    ends = flight_ends(flight_airstrip, airstrip).select(
        "flight_id", "origin_airport_id", "destination_airport_id")
    f = (flight.select("flight_id").distinct()
         .join(ends, "flight_id", "left").join(per_flight, "flight_id", "left"))
    return f.groupBy("origin_airport_id", "destination_airport_id").agg(
        F.count(F.lit(1)).alias("flights"),
        F.coalesce(F.sum("sold"), F.lit(0)).cast("long").alias("sold_tickets"),
        F.coalesce(F.sum("empty"), F.lit(0)).cast("long").alias("empty_tickets"))


def controller_roster(employee: DataFrame, flight_employee: DataFrame) -> DataFrame:
    """All-time distinct flights per assigned controller, named 'lastname firstname'."""
    ctl = employee.filter(F.col("title") == "flight_controller")
    per = (flight_employee.select("employee_id", "flight_id").distinct()
           .groupBy("employee_id").agg(F.count(F.lit(1)).alias("current_workload")))
    return ctl.join(per, "employee_id").select(
        "employee_id", F.concat(F.col("lastname"), F.lit(" "), F.col("firstname")).alias("controller_name"),
        "current_workload")


def flight_airstrip_listing(flight: DataFrame, flight_airstrip: DataFrame,
                            airstrip: DataFrame) -> DataFrame:
    """Every distinct strip link of a known flight to a known strip, with the strip's airport."""
    return (flight_airstrip.distinct()
            .join(flight.select("flight_id"), "flight_id", "left_semi")
            .join(airstrip.select("airstrip_id", "airport_id"), "airstrip_id")
            .select("airstrip_id", "airport_id", "flight_id", "usage_type"))


def flight_timeline(flight: DataFrame, flight_airstrip: DataFrame, airstrip: DataFrame,
                    positions: DataFrame, flight_ids: DataFrame) -> DataFrame:
    """For the chosen flights, distinct (time, aircraft status, strip status, actual times)."""
    chosen = distinct_flights(flight).join(flight_ids.select("flight_id").distinct(), "flight_id", "left_semi")
    links = (flight_airstrip.select("flight_id", "airstrip_id")
             .join(airstrip.select("airstrip_id", F.col("current_status").alias("airstrip_status")),
                   "airstrip_id"))
    fl = chosen.select("flight_id", "airliner_id", "actual_departure_time", "actual_arrival_time") \
        .join(links, "flight_id")
    pos = positions.select("airliner_id", "time", F.col("status").alias("airliner_status"))
    return (fl.join(pos, "airliner_id")
            .select("time", "airliner_id", "airstrip_id", "airstrip_status", "airliner_status",
                    "actual_departure_time", "actual_arrival_time")
            .distinct())


def position_history(positions: DataFrame, airliner_ids: DataFrame | Column) -> DataFrame:
    """Every report of the chosen aircraft as stored, newest first.

    The aircraft are given as rows of airliner_id, or as a condition, which the scan applies.
    """
    chosen = (positions.filter(airliner_ids) if isinstance(airliner_ids, Column)
              else positions.join(airliner_ids.select("airliner_id").distinct(), "airliner_id", "left_semi"))
    return (chosen.orderBy(F.desc("time"), F.desc("received_at")))


def flight_manifest(flight_ticket: DataFrame, passenger: DataFrame) -> DataFrame:
    """Each sold ticket with its passenger's name, passport and citizenship."""
    p = passenger.select("passenger_id", "lastname", "firstname", "patronymic",
                         "passport_number", "citizenship")
    return (flight_ticket.filter(F.col("passenger_id").isNotNull())
            .select("ticket_number", "flight_id", "passenger_id")
            .join(p, "passenger_id", "left")
            .select("ticket_number", "flight_id", "passenger_id", "lastname", "firstname",
                    "patronymic", "passport_number", "citizenship"))


def landing_window_load(flight: DataFrame, flight_airstrip: DataFrame,
                        minutes: int = STRIP_WINDOW_MINUTES) -> DataFrame:
    """Per flight with a landing strip: other flights on that strip within ``minutes`` of its arrival."""
    f = distinct_flights(flight).select("flight_id", "scheduled_arrival_time")
    land = strip_links(flight_airstrip, "landing")
    probes = f.join(land, "flight_id").select(
        "flight_id", "airstrip_id", F.col("scheduled_arrival_time").alias("probe_time"))
    near = flights_near(strip_schedule(flight, flight_airstrip), minutes)
    # The flight itself is on the strip too.
    return count_spans(probes, near, "airstrip_id", "probe_time", "flights").select(
        "flight_id", "airstrip_id", (F.col("flights") - F.col("probe_time").isNotNull().cast("long")).alias("other_flights"))
