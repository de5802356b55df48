"""Ordered folds that run inside Python workers over calls sorted by group and call order.

The functions go to ``mapInArrow``: they read their rows as a stream, so a worker
holds one batch and what the current group's calls leave behind, never a whole
group.  The module imports nothing from the rest of the package and is pickled by
value, so executors need only pyarrow, not this library.
"""

from __future__ import annotations

import bisect
import datetime as dt
import sys

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EPOCH, MICROSECOND = dt.datetime(1970, 1, 1), dt.timedelta(microseconds=1)


class Turns:
    """Whose turn it is when each turn goes to the least loaded controller, ties to the lowest id.

    Between two load levels the same controllers take turns in the order of their ids,
    so turn n follows from n alone.  Ask for turns in ascending order.
    """

    def __init__(self, loads: list[tuple[int, int]]):
        self.waiting = sorted(loads, reverse=True)  # (load, controller) of those not reached yet
        self.ids: list[int] = []
        self.first = self.room = 0  # the level's first turn and its number of turns
        self.rise()

    def rise(self) -> None:
        self.first += self.room
        level = self.waiting[-1][0]
        while self.waiting and self.waiting[-1][0] == level:
            bisect.insort(self.ids, self.waiting.pop()[1])
        self.room = (self.waiting[-1][0] - level) * len(self.ids) if self.waiting else sys.maxsize

    def at(self, turn: int) -> int:
        while turn >= self.first + self.room:
            self.rise()
        return self.ids[(turn - self.first) % len(self.ids)]


def settle_conflicts(batches):
    """Judge the calls that may meet a controller who is already on the flight.

    Each airport's controllers (rows with a load) come first, then its calls in order.
    ``before`` counts the turns taken by the calls left out here, which cannot conflict.
    """
    airport = turns = None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["airport_id"] != airport:
                airport, turns, loads, taken, crews = row["airport_id"], None, [], 0, {}
            if row["load"] is not None:
                loads.append((row["load"], row["employee_id"]))
                continue
            turns = turns or Turns(loads)
            winner = turns.at(row["before"] + taken)
            crew = crews.pop(row["flight_id"], None) or set(row["crew"] or ())
            conflict = winner in crew
            if not conflict:
                crew.add(winner)
                taken += not row["departed"]
            if row["again"]:  # a later call asks for the same flight
                crews[row["flight_id"]] = crew
            out.append((row["seq"], winner, conflict))
        yield pa.RecordBatch.from_arrays(
            [pa.array([o[i] for o in out], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.bool_()))],
            names=["seq", "winner", "conflict"])


class StripTimes:
    """Scheduled times of the flights assigned to one strip, sorted for counting those in a band."""

    def __init__(self, band: int):
        self.band = band
        self.arrivals: list[int] = []
        self.departures: list[int] = []
        self.short: list[tuple[int, int]] = []  # (arrival, departure) close enough to share a band

    def add(self, arrival: int | None, departure: int | None) -> None:
        if arrival is not None:
            bisect.insort(self.arrivals, arrival)
        if departure is not None:
            bisect.insort(self.departures, departure)
        if None not in (arrival, departure) and abs(arrival - departure) <= 2 * self.band:
            bisect.insort(self.short, (arrival, departure))

    def near(self, time: int | None) -> int:
        """Flights that arrive or depart within the band around ``time``, both ends included."""
        if time is None:
            return 0
        low, high = time - self.band, time + self.band
        count = sum(bisect.bisect_right(times, high) - bisect.bisect_left(times, low)
                    for times in (self.arrivals, self.departures))
        first, last = (bisect.bisect_left(self.short, (edge,)) for edge in (low, high + 1))
        return count - sum(low <= departure <= high for _, departure in self.short[first:last])


def place_flights(minutes: int):
    """A fold that assigns landing strips, one group of an airport's calls after another.

    A group also holds assignments made in other groups (rows with ``placed_on``), each at
    its place in the call order: they add to the strips' loads and settle their flights.
    """
    band = minutes * 60_000_000

    def micros(time):
        return None if time is None else (time - EPOCH) // MICROSECOND

    def fold(batches):
        group = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if (row["airport_id"], row["block"]) != group:
                    group, times, landing = (row["airport_id"], row["block"]), {}, {}
                flight, arrival = row["flight_id"], micros(row["scheduled_arrival_time"])
                strip, outcome = row["placed_on"], None
                if strip is None:
                    strip = landing.get(flight) if row["existing_strip"] is None else row["existing_strip"]
                    if strip is not None:
                        outcome = "already_assigned"
                    elif not row["found"]:
                        outcome = "flight_not_found"
                    elif not row["loads"]:
                        outcome = "no_airstrip"
                    else:
                        strip = min((load["scheduled_flights"] + (times[s].near(arrival) if s in times else 0), s)
                                    for load in row["loads"] for s in [load["airstrip_id"]])[1]
                        outcome = "conflict" if strip in (row["linked"] or ()) else "assigned"
                    out.append((row["seq"], strip, outcome))
                if outcome in (None, "assigned"):
                    landing.setdefault(flight, strip)
                    times.setdefault(strip, StripTimes(band)).add(arrival, micros(row["scheduled_departure_time"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[i] for o in out], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))],
                names=["seq", "airstrip_id", "outcome"])

    return fold


def close_flights(batches):
    """Find the landing that closes each flight.

    Rows are the takeoffs and landings that a report would mean for a flight, if that were
    its aircraft's open one: by aircraft, in the order of time, and of one report's
    flights the last in line first.  A flight is open once all ``ahead`` of it are closed.
    """
    airliner = None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["airliner_id"] != airliner:
                airliner, departed, closed = row["airliner_id"], set(), set()
            flight = row["flight_id"]
            if flight in closed or not closed.issuperset(row["ahead"]):
                continue
            if row["event"] == "takeoff":
                departed.add(flight)
            elif flight in departed:
                closed.add(flight)
                out.append((flight, row["time"]))
        yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in out], pa.int64()), pa.array([t for _, t in out], pa.timestamp("us"))],
                                         names=["flight_id", "closed_at"])
