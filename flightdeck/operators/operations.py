"""Operations over whole flights: airport days, strip weeks, tracks, schedule conflicts, maintenance.

Every look at "the flight before" or "the status after" goes through the
bucketed helpers of ``functions.ordered``, so one busy aircraft never fills a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.bands import elapsed_seconds, epoch_seconds
from flightdeck.functions.geo import haversine_km
from flightdeck.functions.ordered import carry_forward, with_previous
from flightdeck.operators.flights import distinct_flights, flight_end_airports, flight_ends
from flightdeck.operators.reports import anchor, status_episodes
from flightdeck.schema import LONG_WAIT_HOURS

WAITING, IN_CHECK = "waiting_to_be_checked_by_a_mechanic", "to_be_checked_by_a_mechanic"


def airport_daily_operations(flight: DataFrame, flight_airstrip: DataFrame, airstrip: DataFrame,
                             flight_ticket: DataFrame) -> DataFrame:
    """Per airport and day with scheduled traffic: flights out and in, their delays and passengers.

    A flight counts at its origin on its scheduled departure day and at its
    destination on its scheduled arrival day; delays are means over flights
    that really left or landed.
    """
    sold = (flight_ticket.filter(F.col("passenger_id").isNotNull())
            .groupBy("flight_id").agg(F.count(F.lit(1)).alias("passengers")))
    flights = (distinct_flights(flight).join(flight_ends(flight_airstrip, airstrip), "flight_id")
               .join(sold, "flight_id", "left"))

    def end(airport: str, scheduled: str, actual: str, out: bool) -> Column:
        return F.struct(F.col(airport).alias("airport_id"), F.to_date(scheduled).alias("operation_date"),
                        F.lit(out).alias("out"), F.col(actual).isNotNull().alias("flew"),
                        elapsed_seconds(scheduled, actual).cast("double").alias("delay"))

    ends = flights.select(F.coalesce("passengers", F.lit(0)).alias("passengers"), F.explode(F.array(
        end("origin_airport_id", "scheduled_departure_time", "actual_departure_time", True),
        end("destination_airport_id", "scheduled_arrival_time", "actual_arrival_time", False))).alias("e"))
    ends = ends.select("passengers", "e.*").filter(F.col("airport_id").isNotNull())
    out, into = F.col("out"), ~F.col("out")
    return ends.groupBy("airport_id", "operation_date").agg(
        F.count_if(out).alias("departures"),
        F.count_if(out & F.col("flew")).alias("departed"),
        F.avg(F.when(out, F.col("delay"))).alias("avg_departure_delay_s"),
        F.sum(F.when(out, F.col("passengers")).otherwise(0)).alias("passengers_out"),
        F.count_if(into).alias("arrivals"),
        F.count_if(into & F.col("flew")).alias("landed"),
        F.avg(F.when(into, F.col("delay"))).alias("avg_arrival_delay_s"),
        F.sum(F.when(into, F.col("passengers")).otherwise(0)).alias("passengers_in"))


def airstrip_weekly_use(airstrip: DataFrame, flight_airstrip: DataFrame, flight: DataFrame) -> DataFrame:
    """Flights per strip and week (Monday to Sunday), idle strips included, with each airport's least used marked."""
    day = F.to_date("scheduled_departure_time")
    flights = distinct_flights(flight).select("flight_id", F.date_sub(day, F.weekday(day)).alias("week_start"))
    # The calendar weeks with traffic are few, whatever the number of flights.
    weeks = flights.agg(F.collect_set("week_start")).scalar()
    grid = (airstrip.select("airport_id", "airstrip_id").withColumn("_weeks", weeks)
            .select("airport_id", "airstrip_id", F.explode("_weeks").alias("week_start")))
    used = (flight_airstrip.select("airstrip_id", "flight_id").distinct().join(flights, "flight_id")
            .groupBy("airstrip_id", "week_start").agg(F.count(F.lit(1)).alias("flights")))
    use = grid.join(used, ["airstrip_id", "week_start"], "left").withColumn("flights", F.coalesce("flights", F.lit(0)))
    least = F.min("flights").over(Window.partitionBy("airport_id", "week_start"))
    return use.select("airport_id", "airstrip_id", "week_start", F.col("flights").cast("long").alias("flights"),
                      (F.col("flights") == least).alias("least_used"))


def maintenance_turnaround(positions: DataFrame, flight: DataFrame) -> DataFrame:
    """Each wait for a mechanic with its length, the check that followed, its outcome, and the flight before it."""
    # Looking back along the negated time is looking ahead.
    back = -(epoch_seconds("started_at") * 1_000_000 + F.date_format("started_at", "SSSSSS").cast("long"))
    runs = status_episodes(positions).select("airliner_id", "status", "started_at", back.alias("back"))
    day = F.floor(F.col("back") / 86_400_000_000)
    runs = with_previous(runs, "airliner_id", "back", ["status", "started_at"], bucket=day, prefix="next_").drop("next_back")
    runs = with_previous(runs, "airliner_id", "back", ["next_status", "next_started_at"], bucket=day, prefix="then_")
    waits = runs.filter(F.col("status") == "waiting_to_be_checked_by_a_mechanic")

    checked = F.col("next_status") == "to_be_checked_by_a_mechanic"
    ended = checked & F.col("then_next_status").isin("ready_for_takeoff", "faulty")
    waits = waits.select(
        "airliner_id", F.col("started_at").alias("at"),
        F.struct(F.coalesce("next_started_at", anchor(positions)).alias("until"),
                 F.when(checked, F.col("next_started_at")).alias("check_started_at"),
                 F.when(ended, F.col("then_next_status")).alias("outcome"),
                 F.when(ended, F.col("then_next_started_at")).alias("outcome_at")).alias("wait"))
    landed = flight.filter(F.col("actual_arrival_time").isNotNull()).select(
        "airliner_id", F.col("actual_arrival_time").alias("at"), "flight_id")
    events = waits.unionByName(landed, allowMissingColumns=True)
    # At one time flights come first, the highest id last, so that a wait sees it.
    events = events.withColumn("place", F.struct("at", F.col("wait").isNotNull().alias("waits"), "flight_id"))
    events = carry_forward(events, "airliner_id", "place", "flight_id", bucket=F.to_date("at"))
    return events.filter(F.col("wait").isNotNull()).select(
        "airliner_id", F.col("at").alias("waiting_since"),
        F.floor(elapsed_seconds("at", "wait.until")).cast("long").alias("waited_s"),
        "wait.check_started_at", "wait.outcome", "wait.outcome_at", F.col("last_flight_id").alias("flight_id"))


def maintenance_backlog(reports: DataFrame, long_hours: int = LONG_WAIT_HOURS) -> DataFrame:
    """The backlog at every midnight within the feed: aircraft waiting, waiting too long, in check and faulty.

    An aircraft's state at a midnight is the run of one status that started last until
    then.  Only the last run that starts on a day can be seen at a midnight, so an aircraft
    is left with one row a day at most before its rows are put in order.
    """
    day = F.expr("INTERVAL 1 DAY")
    midnight = lambda time: F.date_trunc("day", time).cast("timestamp_ntz")
    last = F.max(F.struct("started_at", "status"))
    seen = (status_episodes(reports)
            .withColumn("as_of", midnight(F.col("started_at") + day - F.expr("INTERVAL 0.000001 SECOND")))
            .groupBy("airliner_id", "as_of").agg(last.alias("run")))
    span = reports.agg((midnight(F.min("time")) + day).alias("first"), midnight(F.max("time")).alias("last")) \
        .filter(F.col("first") <= F.col("last"))
    until = F.lead("as_of").over(Window.partitionBy("airliner_id").orderBy("as_of")) - day
    states = (seen.select("as_of", "run.*", until.alias("until"))
              .filter(F.col("status").isin(WAITING, IN_CHECK, "faulty"))
              .withColumn("until", F.coalesce("until", span.select("last").scalar())).filter(F.col("as_of") <= F.col("until"))
              .withColumn("as_of", F.explode(F.sequence("as_of", "until", day))))
    waits = F.col("status") == WAITING
    too_long = F.col("as_of") > F.col("started_at") + F.expr(f"INTERVAL {long_hours} HOURS")
    backlog = states.groupBy("as_of").agg(
        F.count_if(waits).alias("waiting"), F.count_if(waits & too_long).alias("long_waits"),
        F.count_if(F.col("status") == IN_CHECK).alias("in_check"), F.count_if(F.col("status") == "faulty").alias("faulty"),
        F.floor(F.max(F.when(waits, elapsed_seconds("started_at", "as_of")))).cast("long").alias("longest_wait_s"))
    nights = span.select(F.explode(F.sequence("first", "last", day)).alias("as_of"))
    return nights.join(backlog, "as_of", "left").fillna(0, ["waiting", "long_waits", "in_check", "faulty"])


def _days(start: str, end: str) -> Column:
    """Every calendar day from start to end, for equi-joins of times with the spans that hold them."""
    return F.explode(F.sequence(F.to_date(start), F.to_date(end)))


def flight_tracks(flight: DataFrame, accepted: DataFrame, flight_airstrip: DataFrame, airstrip: DataFrame,
                  airport: DataFrame) -> DataFrame:
    """Per completed flight: its reports, the distance flown and direct, highest altitude and longest silence.

    ``accepted`` holds one report per aircraft and time. Each report knows the
    distance and time since the one before, so a flight only sums over its reports.
    """
    flown = flight_end_airports(flight, flight_airstrip, airstrip, airport).filter(
        F.col("actual_arrival_time") > F.col("actual_departure_time"))
    flown = flown.select("flight_id", "airliner_id", "actual_departure_time", "actual_arrival_time",
                         haversine_km("o_lat", "o_lon", "d_lat", "d_lon").alias("direct_km"))
    reports = with_previous(accepted.select("airliner_id", "time", "latitude", "longitude", "altitude"),
                            "airliner_id", "time", ["latitude", "longitude"])
    reports = reports.select(
        "airliner_id", "time", "altitude", "prev_time", F.to_date("time").alias("day"),
        haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude").alias("km"),
        elapsed_seconds("prev_time", "time").alias("gap"))
    spans = flown.select("flight_id", "airliner_id", "actual_departure_time", "actual_arrival_time",
                         _days("actual_departure_time", "actual_arrival_time").alias("day"))
    inside = F.col("prev_time") >= F.col("actual_departure_time")
    tracks = (spans.join(reports, ["airliner_id", "day"])
              .filter(F.col("time").between(F.col("actual_departure_time"), F.col("actual_arrival_time")))
              .groupBy("flight_id").agg(
                  F.count(F.lit(1)).alias("reports"), F.sum(F.when(inside, F.col("km"))).alias("track_km"),
                  F.max("altitude").alias("max_altitude"), F.max(F.when(inside, F.col("gap"))).alias("gap")))
    return flown.join(tracks, "flight_id", "left").select(
        "flight_id", "airliner_id", F.coalesce("reports", F.lit(0)).cast("long").alias("reports"),
        F.coalesce("track_km", F.lit(0.0)).alias("track_km"), "direct_km", "max_altitude",
        F.floor("gap").cast("long").alias("longest_gap_s"))


def schedule_conflicts(flight: DataFrame, flight_airstrip: DataFrame, airstrip: DataFrame,
                       flight_employee: DataFrame, employee: DataFrame) -> DataFrame:
    """Flights that cannot be flown as scheduled, with the latest earlier flight in their way.

    Rules: aircraft_overlap (the aircraft is still booked), aircraft_elsewhere
    (its last flight ends at another airport) and pilot_second_flight (a pilot
    already flies that day).
    """
    ends = flight_ends(flight_airstrip, airstrip).select("flight_id", "origin_airport_id", "destination_airport_id")
    flights = distinct_flights(flight).select(
        "flight_id", "airliner_id", F.col("scheduled_departure_time").alias("departs"),
        F.col("scheduled_arrival_time").alias("arrives"), F.struct("scheduled_departure_time", "flight_id").alias("place"))
    booked = with_previous(flights.join(ends, "flight_id", "left"), "airliner_id", "place",
                           ["arrives", "destination_airport_id"], bucket=F.to_date("departs"))

    def conflict(rule: str, resource: str, other: str) -> list[Column]:
        return [F.lit(rule).alias("rule"), F.col(resource).alias("resource_id"), F.col("flight_id"),
                F.col(other).alias("other_flight_id")]

    elsewhere = booked.filter(F.col("prev_destination_airport_id") != F.col("origin_airport_id")).select(
        *conflict("aircraft_elsewhere", "airliner_id", "prev_place.flight_id"))
    last_overlaps = F.col("prev_arrives") > F.col("departs")
    overlap = booked.filter(last_overlaps).select(*conflict("aircraft_overlap", "airliner_id", "prev_place.flight_id"))
    # Where the last flight is over in time, one before it may still be under way.
    others = flights.filter(F.col("arrives") > F.col("departs")).select(
        "airliner_id", F.col("place").alias("other"), F.col("arrives").alias("other_arrives"),
        _days("departs", "arrives").alias("day"))
    longer = (booked.filter(~last_overlaps).select("airliner_id", "flight_id", "place", "departs", F.to_date("departs").alias("day"))
              .join(others, ["airliner_id", "day"])
              .filter((F.col("other") < F.col("place")) & (F.col("other_arrives") > F.col("departs")))
              .groupBy("airliner_id", "flight_id").agg(F.max("other").alias("other"))
              .select(*conflict("aircraft_overlap", "airliner_id", "other.flight_id")))

    pilots = employee.filter(F.col("title") == "pilot").select("employee_id")
    crew = (flight_employee.select("employee_id", "flight_id").distinct().join(pilots, "employee_id", "left_semi")
            .join(flights.select("flight_id", "place", F.to_date("departs").alias("day")), "flight_id"))
    one_day = Window.partitionBy("employee_id", "day").orderBy("place")
    second = (crew.withColumn("other", F.lag("flight_id").over(one_day)).filter(F.col("other").isNotNull())
              .select(*conflict("pilot_second_flight", "employee_id", "other")))
    return overlap.unionByName(longer).unionByName(elsewhere).unionByName(second)
