"""Delete requests are judged one by one and applied together."""

from __future__ import annotations

from builders import AIRLINERS, AIRPORTS, STRIPS, minutes, report, tables
from flightdeck.operators import deletes as dl


def test_requests_count_their_rows_and_crew_blocks_them(spark):
    flights = [dict(flight_id=i, airliner_id=a, scheduled_departure_time=minutes(0), scheduled_arrival_time=minutes(60))
               for i, a in ((1, 1), (2, 2), (3, 2))]
    t = tables(spark, airport=AIRPORTS, airstrip=STRIPS, airliner=AIRLINERS, flight=flights,
               flight_airstrip=[dict(airstrip_id=1, flight_id=i, usage_type="landing") for i in (1, 2)],
               flight_employee=[dict(employee_id=5, flight_id=3)],
               flight_ticket=[dict(ticket_number=i, flight_id=1 + i % 2, passenger_id=9) for i in range(4)],
               passenger=[dict(passenger_id=9, passport_number="made up")],
               employee=[dict(employee_id=i) for i in (5, 6)],
               airliner_position=[report(1, minutes(m), 50, 10, 100, 5, "faulty") for m in (1, 2)])
    asked = [("airliner", 1), ("airliner", 2), ("flight", 2), ("airstrip", 1), ("passenger", 9), ("employee", 5), ("employee", 6)]
    requests = spark.createDataFrame(asked, "table_name string, record_id long")
    verdicts = dl.judge_requests(t, requests, dl.request_blockers(t, requests))
    assert {tuple(r) for r in verdicts.collect()} == {
        ("airliner", 1, False, 7, 0),  # itself, two reports, its flight with two tickets and a strip
        ("airliner", 2, True, 0, 0), ("flight", 2, False, 4, 0), ("airstrip", 1, False, 3, 0),
        ("passenger", 9, False, 1, 4), ("employee", 5, True, 0, 0), ("employee", 6, False, 1, 0)}
    granted = spark.createDataFrame([("flight", 2), ("passenger", 9)], requests.schema)
    new = dl.apply_requests(t, granted)
    assert {r["flight_id"] for r in new["flight"].collect()} == {1, 3}
    assert [(r["flight_id"], r["passenger_id"]) for r in new["flight_ticket"].collect()] == [(1, None)] * 2
    assert new["passenger"].count() == 0 and new["flight_airstrip"].count() == 1
