"""Flights near a moment on a strip, counted by a running sum, against looking at every flight."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from builders import frame
from flightdeck.functions.bands import count_spans, flights_near
from flightdeck.operators.reports import landing_window_load

T0 = dt.datetime(2020, 8, 1, 22)
BAND = dt.timedelta(minutes=30)


@pytest.mark.parametrize("seed", range(3))
def test_counts_equal_a_look_at_every_flight(spark, seed):
    rng = random.Random(seed)
    moment = lambda: None if rng.random() < 0.05 else T0 + dt.timedelta(minutes=rng.randrange(0, 600, 5))
    links = []
    for flight in range(150):
        arrival = moment()
        close = arrival is not None and rng.random() < 0.3  # both ends of a short flight can be near
        links.append((rng.randint(1, 3), arrival, arrival - dt.timedelta(minutes=rng.randrange(0, 90, 5)) if close else moment()))
    probes = [(i, rng.randint(1, 4), moment()) for i in range(100)] + [(100, 1, T0 + dt.timedelta(days=9)), (101, None, T0)]
    frames = (spark.createDataFrame(links, "airstrip_id int, scheduled_arrival_time timestamp_ntz, scheduled_departure_time timestamp_ntz"),
              spark.createDataFrame(probes, "id int, airstrip_id int, at timestamp_ntz"))
    got = {r.id: r.n for r in count_spans(frames[1].filter("airstrip_id IS NOT NULL"), flights_near(frames[0], 30), "airstrip_id", "at", "n").collect()}
    near = lambda time, at: time is not None and at is not None and abs(time - at) <= BAND
    assert got == {i: sum(s == strip and (near(a, at) or near(d, at)) for s, a, d in links) for i, strip, at in probes if strip}


def test_busy_strip_is_counted_without_pairs(spark):
    n = 30_000  # all within one half hour: as pairs, 900 million rows
    times = dict(scheduled_departure_time=T0, scheduled_arrival_time=T0 + dt.timedelta(hours=3))
    flights = spark.range(n).selectExpr("id AS flight_id", "1L AS airliner_id", f"TIMESTAMP_NTZ'{times['scheduled_departure_time']}' AS scheduled_departure_time",
                                        f"TIMESTAMP_NTZ'{times['scheduled_arrival_time']}' AS scheduled_arrival_time",
                                        "CAST(NULL AS timestamp_ntz) AS actual_departure_time", "CAST(NULL AS timestamp_ntz) AS actual_arrival_time")
    links = flights.selectExpr("1L AS airstrip_id", "flight_id", "'landing' AS usage_type")
    got = landing_window_load(flights, links)
    assert [(r.other_flights, r["count"]) for r in got.groupBy("other_flights").count().collect()] == [(n - 1, n)]
    assert landing_window_load(frame(spark, "flight", []), frame(spark, "flight_airstrip", [])).count() == 0
