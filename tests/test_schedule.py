"""The planned schedule keeps all its rules, on rows built here and on the stored tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from flightdeck.operators.planning import SLOT_KEY
from flightdeck.operators.schedule import plan_flights, schedule_tables
from flightdeck.plans import planning
from flightdeck.sources.catalog import Tables

DAYS = [dt.date(2020, 8, d) for d in (1, 2, 3)]


@pytest.fixture(scope="module")
def checkpoints(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))


def check_rules(planned, slots, airliner, airstrip, employee):
    """Compare a schedule with its inputs, all as lists of rows; returns the flights per origin and day."""
    home = {a.airliner_id: a.airport_id for a in airliner}
    strip = {s.airstrip_id: s.airport_id for s in airstrip}
    staff = {(e.employee_id, e.title): e.airport_id for e in employee}
    assert sorted(f.flight_id for f in planned) == list(range(1, len(planned) + 1))
    assert len({tuple(f[c] for c in SLOT_KEY) for f in planned}) == len(planned)
    aircraft, pilots = Counter(), Counter()
    for f in planned:
        origin, destination = f.origin_airport_id, f.destination_airport_id
        assert home[f.airliner_id] == staff[f.first_pilot_id, "pilot"] == staff[f.second_pilot_id, "pilot"] == origin
        assert strip[f.takeoff_airstrip_id] == staff[f.origin_controller_id, "flight_controller"] == origin
        assert strip[f.landing_airstrip_id] == staff[f.destination_controller_id, "flight_controller"] == destination
        assert f.scheduled_departure_time.date() == f.flight_date
        assert dt.timedelta(hours=3.5) <= f.scheduled_arrival_time - f.scheduled_departure_time <= dt.timedelta(hours=4)
        aircraft[f.flight_date, f.airliner_id] += 1
        pilots.update([(f.flight_date, f.first_pilot_id), (f.flight_date, f.second_pilot_id)])
    assert set(aircraft.values()) | set(pilots.values()) <= {1}
    served = set(strip.values()) & {a for (_, title), a in staff.items() if title == "flight_controller"}
    fillable = defaultdict(int)
    for o, d, day, _ in {tuple(s) for s in slots}:
        fillable[o, day] += o != d and {o, d} <= served
    fleet = Counter(home.values())
    crews = Counter(a for (_, title), a in staff.items() if title == "pilot")
    want = {(o, day): min(n, fleet[o], crews[o] // 2) for (o, day), n in fillable.items()}
    assert Counter((f.origin_airport_id, f.flight_date) for f in planned) == {k: n for k, n in want.items() if n}
    return want


def test_each_resource_can_be_the_scarce_one(spark, checkpoints):
    # Airport: aircraft, pilots, controllers, strips.
    airports = {1: (9, 20, 1, 1), 2: (3, 20, 2, 2), 3: (9, 5, 1, 1), 4: (9, 1, 1, 1), 5: (9, 9, 0, 1), 6: (9, 9, 1, 0)}
    make = lambda at: [(100 * a + i, a) for a, sizes in airports.items() for i in range(sizes[at])]
    airliner = spark.createDataFrame([*make(0), (999, None)], "airliner_id long, airport_id long")
    people = [(i, a, "pilot") for i, a in make(1)] + [(i + 5000, a, "flight_controller") for i, a in make(2)]
    people += [(9000, 3, "Pilot"), (9001, 4, "pilots"), (9002, 5, "Flight_controller"), (9003, None, "pilot")]
    employee = spark.createDataFrame(people, "employee_id long, airport_id long, title string")
    airstrip = spark.createDataFrame(make(3), "airstrip_id long, airport_id long")
    rows = [(o, d, day, s) for o in airports for d in airports for day in DAYS for s in (1, 2)]
    slots = spark.createDataFrame(rows + rows[:9], "origin_airport_id long, destination_airport_id long, flight_date date, slot int")
    plan = lambda seed: plan_flights(slots, airliner, airstrip, employee, seed).collect()
    first = plan(1)
    want = check_rules(first, rows, airliner.filter("airport_id > 0").collect(), airstrip.collect(), employee.collect())
    assert [want[a, DAYS[0]] for a in airports] == [6, 3, 2, 0, 0, 0]
    assert sorted(first) == sorted(plan(1)) != sorted(plan(2))
    assert plan_flights(slots.limit(0), airliner, airstrip, employee, 1).count() == 0


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_written_schedule_of_the_stored_tables(spark, checkpoints, data_dir, size, tmp_path):
    root = os.path.join(data_dir, size)
    t = Tables(spark, root)
    names = [r.name for r in t.airport.filter("name IS NOT NULL").orderBy("airport_id").limit(40).collect()]
    routes = spark.createDataFrame(list(zip(names, names[1:])), "origin_name string, destination_name string")
    planned = planning.plan_flight_schedule(spark, root, routes, DAYS[0], 3, 2, 7, str(tmp_path))
    slots = planning.expand_schedule(spark, root, routes, DAYS[0], 3, 2)
    rows = planned.collect()
    check_rules(rows, slots.collect(), t.airliner.distinct().collect(), t.airstrip.distinct().collect(), t.employee.distinct().collect())
    folder = os.path.join(tmp_path, next(p for p in os.listdir(tmp_path) if p.startswith("v-")))
    written = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in schedule_tables(planned)}
    assert written["flight"].count() == len(rows) and written["flight_airstrip"].count() == 2 * len(rows)
    assert written["flight_employee"].count() == 4 * len(rows)
    tickets = written["flight_ticket"]
    assert tickets.count() == tickets.select("ticket_number").distinct().count() == 50 * len(rows)
    assert tickets.filter("passenger_id IS NOT NULL").isEmpty()
