"""Schedule expansion, seeded draws, milestones and ticket padding on rows built here."""

from __future__ import annotations

import datetime as dt
from collections import Counter


from builders import AIRPORTS, STRIPS, frame, tables
from flightdeck.operators import planning as pl

START = dt.date(2020, 8, 1)


def _airports():
    extra = [dict(airport_id=7, latitude=1, longitude=1, altitude=1, city="c", country="k", name="South"),
             dict(airport_id=8, latitude=1, longitude=1, altitude=1, city="c", country="k", name=None)]
    return AIRPORTS + extra


def _routes(spark, pairs):
    return spark.createDataFrame(pairs, "origin_name string, destination_name string")


def test_schedule_matches_every_airport_bearing_a_name(spark):
    t = tables(spark, airport=_airports())
    routes = _routes(spark, [("North", "South"), ("Nowhere", "South")])
    out = pl.expand_schedule(routes, t.airport, START, 3, 2).collect()
    assert len(out) == 2 * 3 * 2
    assert {(r["origin_airport_id"], r["destination_airport_id"]) for r in out} == {(1, 4), (1, 7)}
    assert {r["flight_date"] for r in out} == {START + dt.timedelta(days=i) for i in range(3)}


def _slots(spark):
    t = tables(spark, airport=_airports())
    return pl.expand_schedule(_routes(spark, [("North", "South")]), t.airport, START, 2, 3)


def test_aircraft_draw_without_replacement(spark):
    fleet = [dict(airliner_id=i, airport_id=1) for i in range(1, 6)] + [dict(airliner_id=9, airport_id=4)]
    out = pl.allocate_airliners(_slots(spark), frame(spark, "airliner", fleet), seed=3).collect()
    per_day = Counter()
    for r in out:
        if r["airliner_id"] is not None:
            assert r["airliner_id"] in range(1, 6)
            per_day[(r["flight_date"], r["airliner_id"])] += 1
    assert set(per_day.values()) == {1}
    filled = Counter(r["flight_date"] for r in out if r["airliner_id"] is not None)
    assert set(filled.values()) == {5}  # "South" names two airports: 6 slots a day, 5 aircraft
    again = pl.allocate_airliners(_slots(spark), frame(spark, "airliner", fleet), seed=3).collect()
    assert sorted(map(tuple, out), key=str) == sorted(map(tuple, again), key=str)


def test_pilot_draw_two_seats_each_pilot_once_a_day(spark):
    staff = [dict(employee_id=i, airport_id=1, title="pilot", lastname="l", firstname="f", age=40)
             for i in range(1, 10)]
    staff.append(dict(employee_id=50, airport_id=1, title="Pilot", lastname="l", firstname="f", age=40))
    out = pl.allocate_pilots(_slots(spark), frame(spark, "employee", staff), seed=1).collect()
    assert len(out) == 24  # two seats on each of 6 slots a day, 2 days
    drawn = [(r["flight_date"], r["employee_id"]) for r in out if r["employee_id"] is not None]
    assert len(drawn) == len(set(drawn)) == 18  # 12 seats a day, 9 pilots
    assert all(e != 50 for _, e in drawn)


def test_resource_draw_with_replacement_stays_in_pool(spark):
    staff = [dict(employee_id=i, airport_id=1, title="flight_controller", lastname="l", firstname="f", age=40)
             for i in (1, 2)]
    out = pl.sample_airport_resources(_slots(spark), frame(spark, "airstrip", STRIPS),
                                      frame(spark, "employee", staff), seed=5).collect()
    assert len(out) == 12
    for r in out:
        assert r["takeoff_airstrip_id"] in range(1, 7)
        assert r["landing_airstrip_id"] == (11 if r["destination_airport_id"] == 4 else None)
        assert r["origin_controller_id"] in (1, 2) and r["destination_controller_id"] is None


def test_milestones_and_padding(spark):
    t0 = dt.datetime(2020, 8, 1, 10)
    flights = [dict(flight_id=1, airliner_id=3, scheduled_departure_time=t0, scheduled_arrival_time=t0 + dt.timedelta(hours=2),
                    actual_departure_time=t0, actual_arrival_time=t0 + dt.timedelta(hours=2)),
               dict(flight_id=2, airliner_id=3, scheduled_departure_time=t0, scheduled_arrival_time=t0)]
    links = [dict(airstrip_id=11, flight_id=1, usage_type="takeoff"), dict(airstrip_id=1, flight_id=1, usage_type="landing"),
             dict(airstrip_id=2, flight_id=2, usage_type="landing")]
    t = tables(spark, airport=AIRPORTS, airstrip=STRIPS, flight=flights, flight_airstrip=links)
    rows = {(r["flight_id"], r["status"]): r for r in
            pl.flight_milestones(t.flight, t.flight_airstrip, t.airstrip, t.airport).collect()}
    assert set(rows) == {(1, "ready_for_takeoff"), (1, "in_flight"), (1, "ready_to_land"),
                         (1, "waiting_to_be_checked_by_a_mechanic")}
    assert rows[(1, "in_flight")]["altitude"] == 127 and float(rows[(1, "in_flight")]["velocity"]) == 400
    assert rows[(1, "ready_to_land")]["time"] == t0 + dt.timedelta(minutes=95)
    bookings = spark.createDataFrame([(1, i) for i in range(55)] + [(9, 1)], "flight_id bigint, passenger_id bigint")
    padded = Counter((r["flight_id"], r["passenger_id"] is None) for r in pl.pad_tickets(bookings, t.flight).collect())
    assert padded == {(1, False): 55, (2, True): 50}
