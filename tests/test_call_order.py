"""Call-order assignment equals making the calls one at a time, on random small worlds."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from builders import frame
from flightdeck.operators import assign as asg
from flightdeck.sources.catalog import Tables

T0 = dt.datetime(2020, 8, 1)


def world(seed: int):
    rnd = random.Random(seed)
    airports = [1, 2, 3]
    employees = [dict(employee_id=e, airport_id=rnd.choice(airports + [None]),
                      title=rnd.choice(["flight_controller", "flight_controller", "pilot", "Flight_Controller"]),
                      lastname="x", firstname="y", age=30) for e in range(1, 9)]
    flights, fe, fa = [], [], []
    strips = [dict(airstrip_id=s, airport_id=rnd.choice(airports[:2]), current_status="free", latitude=0,
                   longitude=0) for s in range(1, 7)]
    for f in range(1, 16):
        dep = T0 + dt.timedelta(minutes=rnd.randrange(0, 600, 5))
        arr = dep + dt.timedelta(minutes=rnd.randrange(30, 240, 5))
        departed = rnd.random() < 0.3
        arrived = departed and rnd.random() < 0.3
        flights.append(dict(flight_id=f, airliner_id=rnd.randint(1, 6), scheduled_departure_time=dep,
                            scheduled_arrival_time=arr, actual_departure_time=dep if departed else None,
                            actual_arrival_time=arr if arrived else None))
        for e in rnd.sample(range(1, 9), rnd.randint(0, 2)):
            fe.append(dict(employee_id=e, flight_id=f))
        for s in rnd.sample(range(1, 7), rnd.randint(0, 2)):
            fa.append(dict(airstrip_id=s, flight_id=f, usage_type=rnd.choice(["takeoff", "landing", None])))
    requests = []
    for seq in range(1, 21):
        kind = rnd.choice(["controller", "airstrip"])
        requests.append(dict(seq=seq, kind=kind, airliner_id=rnd.randint(1, 7) if kind == "controller" else None,
                             flight_id=rnd.randint(1, 17) if kind == "airstrip" else None,
                             airport_id=rnd.choice(airports), requested_at=T0 + dt.timedelta(minutes=rnd.randint(0, 5))))
    return dict(employee=employees, flight=flights, flight_employee=fe, flight_airstrip=fa, airstrip=strips,
                assignment_request=requests)


def one_by_one_controllers(w):
    """The procedure called once per request, the tables updated after each call."""
    flights = {f["flight_id"]: f for f in w["flight"]}
    crew = {(r["employee_id"], r["flight_id"]) for r in w["flight_employee"]}
    out = {}
    for r in sorted([r for r in w["assignment_request"] if r["kind"] == "controller"],
                    key=lambda r: (r["requested_at"], r["seq"])):
        open_ = [f for f in flights.values() if f["airliner_id"] == r["airliner_id"] and f["actual_arrival_time"] is None]
        if not open_:
            out[r["seq"]] = (None, None, "no_active_flight")
            continue
        fid = max(open_, key=lambda f: (f["scheduled_arrival_time"], f["flight_id"]))["flight_id"]
        cands = [e["employee_id"] for e in w["employee"]
                 if e["title"] == "flight_controller" and e["airport_id"] == r["airport_id"]]
        if not cands:
            out[r["seq"]] = (fid, None, "no_controller")
            continue
        def load(e):
            return len({f for (x, f) in crew if x == e and f in flights and flights[f]["actual_departure_time"] is None})
        win = min(cands, key=lambda e: (load(e), e))
        if (win, fid) in crew:
            out[r["seq"]] = (fid, None, "conflict")
            continue
        crew.add((win, fid))
        out[r["seq"]] = (fid, win, "assigned")
    return out


def one_by_one_strips(w):
    flights = {f["flight_id"]: f for f in w["flight"]}
    links = [dict(r) for r in w["flight_airstrip"]]
    out = {}
    band = dt.timedelta(minutes=30)
    for r in sorted([r for r in w["assignment_request"] if r["kind"] == "airstrip"],
                    key=lambda r: (r["requested_at"], r["seq"])):
        fid = r["flight_id"]
        landing = [l["airstrip_id"] for l in links if l["flight_id"] == fid and l["usage_type"] == "landing"]
        if landing:
            out[r["seq"]] = (fid, min(landing), "already_assigned")
            continue
        if fid not in flights:
            out[r["seq"]] = (fid, None, "flight_not_found")
            continue
        strips = sorted(s["airstrip_id"] for s in w["airstrip"] if s["airport_id"] == r["airport_id"])
        if not strips:
            out[r["seq"]] = (fid, None, "no_airstrip")
            continue
        a = flights[fid]["scheduled_arrival_time"]
        def load(s):
            on = {l["flight_id"] for l in links if l["airstrip_id"] == s and l["flight_id"] in flights}
            return len([f for f in on if a - band <= flights[f]["scheduled_arrival_time"] <= a + band
                        or a - band <= flights[f]["scheduled_departure_time"] <= a + band])
        win = min(strips, key=lambda s: (load(s), s))
        if any(l["flight_id"] == fid and l["airstrip_id"] == win for l in links):
            out[r["seq"]] = (fid, None, "conflict")
            continue
        links.append(dict(airstrip_id=win, flight_id=fid, usage_type="landing"))
        out[r["seq"]] = (fid, win, "assigned")
    return out


def _tables(spark, w):
    return Tables(spark, None, {k: frame(spark, k, v) for k, v in w.items()})


@pytest.mark.parametrize("seed", range(12))
def test_controllers_in_call_order_equal_single_calls(spark, seed):
    w = world(seed)
    t = _tables(spark, w)
    got = {r["seq"]: (r["flight_id"], r["employee_id"], r["outcome"]) for r in
           asg.assign_controllers_sequential(t.assignment_request, t.flight, t.employee, t.flight_employee).collect()}
    assert got == one_by_one_controllers(w)


@pytest.mark.parametrize("seed,minutes", [(s, m) for s in range(6) for m in (360, 45)])
def test_strips_in_call_order_equal_single_calls(spark, seed, minutes):
    w = world(seed)
    t = _tables(spark, w)
    got = {r["seq"]: (r["flight_id"], r["airstrip_id"], r["outcome"]) for r in
           asg.assign_landing_airstrips_sequential(t.assignment_request, t.flight, t.airstrip,
                                                   t.flight_airstrip, block_minutes=minutes).collect()}
    assert got == one_by_one_strips(w)


def busy_world(seed: int):
    """One airport with 150 flights in ten hours, most of them asked for, some twice."""
    rnd = random.Random(seed)
    flights = []
    for f in range(1, 151):
        arrives = T0 + dt.timedelta(minutes=rnd.randrange(0, 600))
        departs = arrives - dt.timedelta(minutes=rnd.randrange(20, 300))
        flights.append(dict(flight_id=f, airliner_id=f, scheduled_departure_time=departs, scheduled_arrival_time=arrives,
                            actual_departure_time=departs if rnd.random() < 0.4 else None, actual_arrival_time=None))
    calls = [dict(seq=i, kind=kind, airliner_id=f if kind == "controller" else None, flight_id=f if kind == "airstrip" else None,
                  airport_id=1, requested_at=T0 + dt.timedelta(minutes=rnd.randrange(300)))
             for i, (kind, f) in enumerate((rnd.choice(["controller", "airstrip"]), rnd.randint(1, 150)) for _ in range(260))]
    return dict(
        flight=flights, assignment_request=calls,
        employee=[dict(employee_id=e, airport_id=1, title="flight_controller", lastname="x", firstname="y", age=30) for e in range(1, 8)],
        flight_employee=[dict(employee_id=rnd.randint(1, 7), flight_id=rnd.randint(1, 150)) for _ in range(40)],
        airstrip=[dict(airstrip_id=s, airport_id=1, current_status="free", latitude=0, longitude=0) for s in range(1, 6)],
        flight_airstrip=[dict(airstrip_id=rnd.randint(1, 5), flight_id=rnd.randint(1, 150), usage_type=rnd.choice(["landing", "takeoff"]))
                         for _ in range(30)])


@pytest.mark.parametrize("seed", range(3))
def test_busy_airport_equals_single_calls(spark, seed):
    """All requests go to one airport, and flights arrive within each other's windows across several blocks."""
    world = busy_world(seed)
    t = _tables(spark, world)
    strips = asg.assign_landing_airstrips_sequential(t.assignment_request, t.flight, t.airstrip, t.flight_airstrip, block_minutes=120)
    assert {r["seq"]: (r["flight_id"], r["airstrip_id"], r["outcome"]) for r in strips.collect()} == one_by_one_strips(world)
    staff = asg.assign_controllers_sequential(t.assignment_request, t.flight, t.employee, t.flight_employee)
    assert {r["seq"]: (r["flight_id"], r["employee_id"], r["outcome"]) for r in staff.collect()} == one_by_one_controllers(world)
