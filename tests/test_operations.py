"""Reports over whole flights, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import AIRPORTS, DEGREE_KM, STRIPS, frame, minutes, report, tables
from flightdeck.operators import operations as op
from flightdeck.operators import reports as rp
from flightdeck.sources.ingest import flight_bundle_load

WAITING, CHECKED, READY = "waiting_to_be_checked_by_a_mechanic", "to_be_checked_by_a_mechanic", "ready_for_takeoff"
MONDAY, TUESDAY = dt.date(2020, 8, 10), dt.date(2020, 8, 11)


@pytest.fixture(scope="module")
def world(spark):
    """Aircraft 1 flies from North to South and is booked from North again before it has arrived; aircraft 2 leaves South."""
    flight = lambda i, aircraft, departs, arrives, left=None, landed=None: dict(
        flight_id=i, airliner_id=aircraft, scheduled_departure_time=minutes(departs), scheduled_arrival_time=minutes(arrives),
        actual_departure_time=None if left is None else minutes(left), actual_arrival_time=None if landed is None else minutes(landed))
    flights = [flight(1, 1, 0, 240, 10, 235), flight(2, 1, 180, 420), flight(3, 2, 1260, 1500, 1260)]
    links = [(1, 1, "takeoff"), (11, 1, "landing"), (1, 2, "takeoff"), (11, 2, "landing"), (11, 3, "takeoff"), (2, 99, None)]
    staff = [dict(employee_id=i, airport_id=1, title=t, lastname="l", firstname="f", age=40) for i, t in ((50, "pilot"), (51, "flight_controller"))]
    feed = [report(1, minutes(10), 50, 10, 200, 450, "in_flight"), report(1, minutes(100), 45, 10, 9000, 800, "in_flight"),
            report(1, minutes(235), 40, 10, None, 0, WAITING), report(1, minutes(300), 40, 10, 27, 0, CHECKED),
            report(1, minutes(360), 40, 10, 27, 0, READY), report(1, minutes(400), 40, 10, 27, 0, WAITING),
            report(2, minutes(500), 40, 10, 27, 0, READY)]
    return tables(
        spark, airport=AIRPORTS, airstrip=STRIPS, flight=flights + flights[:1], employee=staff, airliner_position=feed,
        flight_airstrip=[dict(airstrip_id=s, flight_id=f, usage_type=u) for s, f, u in links + links[:1]],
        flight_employee=[dict(employee_id=e, flight_id=f) for e in (50, 51) for f in (1, 2)],
        flight_ticket=[dict(ticket_number=100 + i, flight_id=f, passenger_id=p) for i, (f, p) in enumerate([(1, 7), (1, 8), (1, None), (2, 7), (99, 7)])])


def rows(df, *columns):
    return {tuple(r[c] for c in columns) for r in df.collect()}


def test_airport_days(world):
    got = op.airport_daily_operations(world.flight, world.flight_airstrip, world.airstrip, world.flight_ticket)
    assert rows(got, "airport_id", "operation_date", "departures", "departed", "avg_departure_delay_s", "passengers_out",
                "arrivals", "landed", "avg_arrival_delay_s", "passengers_in") == {
        (1, MONDAY, 2, 1, 600.0, 3, 0, 0, None, 0), (4, MONDAY, 0, 0, None, 0, 2, 1, -300.0, 3), (4, TUESDAY, 1, 1, 0.0, 0, 0, 0, None, 0)}


def test_strip_weeks(world):
    got = op.airstrip_weekly_use(world.airstrip, world.flight_airstrip, world.flight)
    assert rows(got, "airport_id", "airstrip_id", "week_start", "flights", "least_used") == {
        (1, 1, MONDAY, 2, False), *((1, i, MONDAY, 0, True) for i in range(2, 7)), (4, 11, MONDAY, 3, True)}


def test_waits_for_a_mechanic(world):
    got = op.maintenance_turnaround(world.airliner_position, world.flight)
    assert rows(got, "airliner_id", "waiting_since", "waited_s", "check_started_at", "outcome", "outcome_at", "flight_id") == {
        (1, minutes(235), 3900, minutes(300), READY, minutes(360), 1), (1, minutes(400), 6000, None, None, None, 1)}


def test_tracks(world):
    got = op.flight_tracks(world.flight, world.airliner_position, world.flight_airstrip, world.airstrip, world.airport).collect()
    assert [(r.flight_id, r.reports, r.max_altitude, r.longest_gap_s) for r in got] == [(1, 3, 9000, 8100)]
    assert got[0].track_km == pytest.approx(10 * DEGREE_KM, abs=0.01) == got[0].direct_km


def test_conflicts(world):
    got = op.schedule_conflicts(world.flight, world.flight_airstrip, world.airstrip, world.flight_employee, world.employee)
    assert rows(got, "rule", "resource_id", "flight_id", "other_flight_id") == {
        ("aircraft_overlap", 1, 2, 1), ("aircraft_elsewhere", 1, 2, 1), ("pilot_second_flight", 50, 2, 1)}


def test_long_waits_at_a_given_time(world):
    waits = lambda **how: rows(rp.long_maintenance_waits(world.airliner_position, world.flight, **how), "airliner_id", "status_fixation_time", "flight_id")
    assert waits(hours=1) == waits(hours=1, as_of=minutes(295)) == waits(hours=1, as_of=minutes(330)) == waits(hours=1, as_of=minutes(460)) == set()
    assert waits(hours=1, as_of=minutes(296)) == {(1, minutes(235), 1)}  # the check has not begun
    assert waits(hours=1, as_of=minutes(461)) == {(1, minutes(400), 1)}


def test_bundles_give_children_their_parents_new_ids(spark, world):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    keyed = lambda table, key, given: frame(spark, table, given).withColumnRenamed(key, "bundle_key")
    flights = keyed("flight", "flight_id", [dict(flight_id=k, airliner_id=k * 10, scheduled_departure_time=minutes(0), scheduled_arrival_time=minutes(9)) for k in (70, 80)])
    strips = keyed("flight_airstrip", "flight_id", [dict(airstrip_id=k // 10, flight_id=k, usage_type="takeoff") for k in (80, 70)])
    crew = keyed("flight_employee", "flight_id", [dict(employee_id=k + 1, flight_id=k) for k in (70, 80)])
    people = spark.createDataFrame([(70, 1, "a"), (80, 1, "b"), (80, 2, "c")], "bundle_key long, passenger_key long, lastname string")
    people = people.selectExpr("*", "'f' AS firstname", "'p' AS patronymic", "lastname AS passport_number", "'x' AS citizenship")
    tickets = spark.createDataFrame([(80, 5, 2), (70, 5, 1), (80, 6, None)], "bundle_key long, ticket_key long, passenger_key long")
    positions = frame(spark, "airliner_position", [])
    old = frame(spark, "passenger", [dict(passenger_id=40, lastname="l", firstname="f", passport_number="n", citizenship="c")])
    new = flight_bundle_load(flights, strips, positions, crew, people, tickets, world.flight, old, world.flight_ticket)
    assert rows(new["flight"], "flight_id", "airliner_id") == {(4, 700), (5, 800)}
    assert rows(new["flight_airstrip"], "flight_id", "airstrip_id") == {(4, 7), (5, 8)}
    assert rows(new["flight_employee"], "flight_id", "employee_id") == {(4, 71), (5, 81)}
    names = {r.passenger_id: r.lastname for r in new["passenger"].collect()}
    assert names == {41: "a", 42: "b", 43: "c"}
    assert {(r.flight_id, names.get(r.passenger_id)) for r in new["flight_ticket"].collect()} == {(4, "a"), (5, "c"), (5, None)}


def test_backlog_at_midnight(spark):
    at = lambda day, hour: dt.datetime(2020, 8, day, hour)
    feed = [(1, at(10, 0), READY), (1, at(10, 12), WAITING), (1, at(12, 0), CHECKED), (2, at(10, 11), WAITING), (2, at(11, 1), "faulty"),
            (2, at(11, 2), WAITING), (2, at(11, 3), READY), (3, at(13, 6), "faulty")]
    reports = tables(spark, airliner_position=[report(a, t, 50, 10, 100, 0, s) for a, t, s in feed]).airliner_position
    assert sorted(map(tuple, op.maintenance_backlog(reports).collect())) == [
        (at(11, 0), 2, 1, 0, 0, 13 * 3600),  # exactly 12 hours are not a long wait
        (at(12, 0), 0, 0, 1, 0, None), (at(13, 0), 0, 0, 1, 0, None)]
    assert op.maintenance_backlog(reports.limit(0)).count() == op.maintenance_backlog(reports.limit(1)).count() == 0
