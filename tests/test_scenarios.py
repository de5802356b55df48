"""Operating scenarios and their boundaries, on rows built here."""

from __future__ import annotations


from builders import AIRLINERS, AIRPORTS, CONTROLLERS, STRIPS, minutes, report, tables
from flightdeck.operators import assign as asg
from flightdeck.operators import reports as rp


def _flight(fid, airliner, dep, arr, adep=None, aarr=None):
    return dict(flight_id=fid, airliner_id=airliner, scheduled_departure_time=minutes(dep),
                scheduled_arrival_time=minutes(arr), actual_departure_time=adep, actual_arrival_time=aarr)


def _flight_world(spark, positions, strip_status="not_free"):
    strips = [dict(s, current_status=strip_status) if s["airstrip_id"] in (1, 11) else s for s in STRIPS]
    return tables(spark, airport=AIRPORTS, airstrip=strips, airliner=AIRLINERS,
                  flight=[_flight(1, 12, 0, 120)],
                  flight_airstrip=[dict(airstrip_id=11, flight_id=1, usage_type="takeoff"),
                                   dict(airstrip_id=1, flight_id=1, usage_type="landing")],
                  airliner_position=positions)


def _requests(rows):
    return [dict(seq=i + 1, requested_at=minutes(i), **r) for i, r in enumerate(rows)]


def test_controller_cases(spark):
    crew = [dict(employee_id=4, flight_id=1), dict(employee_id=4, flight_id=2), dict(employee_id=5, flight_id=3),
            dict(employee_id=5, flight_id=4), dict(employee_id=6, flight_id=5)]
    flights = [_flight(i, 11 + i, 0, 120) for i in range(1, 7)]
    t = tables(spark, employee=CONTROLLERS, flight=flights, flight_employee=crew,
               assignment_request=_requests([dict(kind="controller", airliner_id=17, airport_id=1)]))
    r = asg.assign_controller(t.assignment_request, t.flight, t.employee, t.flight_employee).collect()[0]
    assert (r["flight_id"], r["employee_id"], r["outcome"]) == (6, 6, "assigned")

    one = tables(spark, employee=CONTROLLERS, flight=[_flight(1, 13, 0, 120)],
                 assignment_request=_requests([dict(kind="controller", airliner_id=13, airport_id=1)]))
    r = asg.assign_controller(one.assignment_request, one.flight, one.employee, one.flight_employee).collect()[0]
    assert (r["employee_id"], r["outcome"]) == (4, "assigned")

    done = tables(spark, employee=CONTROLLERS, flight=[_flight(1, 12, 0, 120, minutes(1), minutes(119))],
                  assignment_request=_requests([dict(kind="controller", airliner_id=12, airport_id=1)]))
    r = asg.assign_controller(done.assignment_request, done.flight, done.employee, done.flight_employee).collect()[0]
    assert (r["employee_id"], r["outcome"]) == (None, "no_active_flight")


def test_controller_idle_wins_and_departed_adds_no_load(spark):
    flights = [_flight(1, 12, 0, 120, adep=minutes(1)), _flight(2, 13, 0, 120), _flight(3, 14, 0, 120)]
    crew = [dict(employee_id=4, flight_id=1), dict(employee_id=5, flight_id=2)]
    t = tables(spark, employee=CONTROLLERS, flight=flights, flight_employee=crew)
    load = {r["employee_id"]: r["current_flights"] for r in
            asg.controller_workload(t.employee, t.flight_employee, t.flight).collect()}
    assert load == {4: 0, 5: 1, 6: 0}


STRIP2_DEPARTURES = [0, 10, 20, 15, 12, 5]
STRIP2_ARRIVALS = [90, 96, 102, 105, 99, 93]


def _strip_world(spark, requests):
    flights = [_flight(i + 1, 12, STRIP2_DEPARTURES[i], STRIP2_ARRIVALS[i]) for i in range(6)]
    later = [93, 96, 99, 102, 105, 108, 111]
    on = [3, 4, 4, 5, 5, 6, 6]
    flights += [_flight(7 + i, 1, later[i], 180 + i) for i in range(7)]
    links = [dict(airstrip_id=on[i], flight_id=7 + i, usage_type="takeoff") for i in range(7)]
    return tables(spark, airstrip=STRIPS, flight=flights, flight_airstrip=links,
                  assignment_request=_requests(requests))


def test_strip_loads_and_least_congested(spark):
    t = _strip_world(spark, [dict(kind="airstrip", flight_id=1, airport_id=1)])
    loads = {r["airstrip_id"]: r["scheduled_flights"] for r in
             asg.airstrip_congestion(t.assignment_request, t.flight, t.airstrip, t.flight_airstrip).collect()}
    assert loads == {1: 0, 2: 0, 3: 1, 4: 2, 5: 2, 6: 2}
    r = asg.assign_landing_airstrip(t.assignment_request, t.flight, t.airstrip, t.flight_airstrip).collect()[0]
    assert (r["airstrip_id"], r["outcome"]) == (1, "assigned")


def test_strips_in_call_order(spark):
    t = _strip_world(spark, [dict(kind="airstrip", flight_id=i, airport_id=1) for i in range(1, 7)])
    out = asg.assign_landing_airstrips_sequential(t.assignment_request, t.flight, t.airstrip, t.flight_airstrip)
    got = [r["airstrip_id"] for r in out.orderBy("seq").collect()]
    assert got == [1, 2, 1, 2, 3, 1]


def test_strip_window_is_inclusive(spark):
    import datetime as dt
    hair = dt.timedelta(microseconds=1)
    flights = [_flight(1, 12, 0, 100), _flight(2, 13, 70, 300), _flight(4, 15, 95, 105)]
    flights.append(dict(flight_id=3, airliner_id=14, scheduled_departure_time=minutes(130) + hair,
                        scheduled_arrival_time=minutes(400)))
    links = [dict(airstrip_id=1, flight_id=2, usage_type="takeoff"), dict(airstrip_id=1, flight_id=3, usage_type=None),
             dict(airstrip_id=1, flight_id=4, usage_type="landing")]
    t = tables(spark, airstrip=STRIPS, flight=flights, flight_airstrip=links,
               assignment_request=_requests([dict(kind="airstrip", flight_id=1, airport_id=1)]))
    loads = {r["airstrip_id"]: r["scheduled_flights"] for r in
             asg.airstrip_congestion(t.assignment_request, t.flight, t.airstrip, t.flight_airstrip).collect()}
    # departure exactly 30 minutes before counts, a microsecond past 30 minutes after does not,
    # and a flight inside the window on both times counts once
    assert loads[1] == 2


def test_trailing_month_window_includes_both_ends(spark):
    import datetime as dt
    anchor = dt.datetime(2021, 3, 31, 12, 0)
    flights = [dict(flight_id=i, airliner_id=1, scheduled_departure_time=d, scheduled_arrival_time=d)
               for i, d in enumerate([dt.datetime(2021, 2, 28, 12, 0), dt.datetime(2021, 2, 28, 11, 59, 59),
                                      anchor, anchor + dt.timedelta(microseconds=1)], start=1)]
    crew = [dict(employee_id=4, flight_id=i) for i in range(1, 5)]
    t = tables(spark, employee=CONTROLLERS, flight=flights, flight_employee=crew,
               airliner_position=[report(1, anchor, 0, 0, 0, 0, "in_flight")])
    out = rp.top_controllers(t.employee, t.flight_employee, t.flight, t.airliner_position).collect()
    assert [(r["employee_id"], r["flight_num"]) for r in out] == [(4, 2)]
    empty = tables(spark, employee=CONTROLLERS, flight=flights, flight_employee=crew)
    assert rp.top_controllers(empty.employee, empty.flight_employee, empty.flight,
                              empty.airliner_position).count() == 0


def test_sales_ignore_empty_tickets_and_break_ties_by_id(spark):
    import datetime as dt
    anchor = dt.datetime(2020, 8, 20)
    flights = [dict(flight_id=i, airliner_id=1, scheduled_departure_time=anchor - dt.timedelta(days=1),
                    scheduled_arrival_time=anchor) for i in range(1, 13)]
    tickets = [dict(ticket_number=100 + i, flight_id=i, passenger_id=i) for i in range(1, 13)]
    tickets += [dict(ticket_number=200 + i, flight_id=1, passenger_id=None) for i in range(5)]
    t = tables(spark, airport=AIRPORTS, airstrip=STRIPS, flight=flights, flight_ticket=tickets,
               airliner_position=[report(1, anchor, 0, 0, 0, 0, "in_flight")])
    out = rp.top_ticket_sales(t.flight, t.flight_ticket, t.flight_airstrip, t.airstrip, t.airport,
                              t.airliner_position).collect()
    assert [r["flight_id"] for r in out] == list(range(1, 11))
    assert all(r["sales_num"] == 1 for r in out)
