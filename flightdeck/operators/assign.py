"""Load-balanced assignment of controllers and landing strips.

A procedure call is one row of a request table; the result has one row per
request with the chosen id, an outcome code and a message.

* Independent assignment judges every request against the same snapshot and
  is pure Spark: joins, a grouped arg-min and column logic.
* Sequential assignment lets each assignment count towards later requests,
  as consecutive calls would.  Controllers follow from a running count of
  the turns taken, strips from folds over short stretches of arrival time,
  so that a busy airport spreads over many tasks.  Their rows are dealt by a
  hash column, because a plain repartition of a union may be left out where
  both sides were joined on the same keys, although adaptive execution then
  places their partitions one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.bands import bucket_of, count_spans, flights_near, strip_schedule
from flightdeck.functions.folds import place_flights, settle_conflicts
from flightdeck.functions.ordered import with_sum_before
from flightdeck.operators.flights import active_flight, distinct_flights, strip_links
from flightdeck.schema import STRIP_WINDOW_MINUTES

def controllers(employee: DataFrame) -> DataFrame:
    return (employee.filter((F.col("title") == "flight_controller") & F.col("airport_id").isNotNull())
            .select("airport_id", "employee_id").distinct())


def crew_pairs(flight_employee: DataFrame) -> DataFrame:
    return flight_employee.select("employee_id", "flight_id").distinct()


def controller_workload(employee: DataFrame, flight_employee: DataFrame, flight: DataFrame) -> DataFrame:
    """Not-yet-departed flights per controller, zeros kept."""
    not_departed = flight.filter(F.col("actual_departure_time").isNull()).select("flight_id").distinct()
    load = (crew_pairs(flight_employee).join(not_departed, "flight_id", "left_semi")
            .groupBy("employee_id").agg(F.count(F.lit(1)).alias("current_flights")))
    return (controllers(employee).join(load, "employee_id", "left")
            .select("airport_id", "employee_id",
                    F.coalesce("current_flights", F.lit(0)).cast("long").alias("current_flights")))


def _controller_requests(requests: DataFrame, flight: DataFrame) -> DataFrame:
    req = requests.filter(F.col("kind") == "controller").select("seq", "airliner_id", "airport_id", "requested_at")
    return req.join(active_flight(flight), "airliner_id", "left")


def assign_controller(requests: DataFrame, flight: DataFrame, employee: DataFrame,
                      flight_employee: DataFrame) -> DataFrame:
    """Least-loaded controller at the requested airport for each request, all judged alone."""
    req = _controller_requests(requests, flight)
    load = controller_workload(employee, flight_employee, flight)
    best = load.groupBy("airport_id").agg(F.min(F.struct("current_flights", "employee_id")).alias("_w")) \
        .select("airport_id", F.col("_w.employee_id").alias("_winner"))
    pairs = crew_pairs(flight_employee).select(F.col("employee_id").alias("_winner"), "flight_id",
                                               F.lit(True).alias("_on"))
    j = req.join(best, "airport_id", "left").join(pairs, ["_winner", "flight_id"], "left")
    outcome = (F.when(F.col("flight_id").isNull(), "no_active_flight")
               .when(F.col("_winner").isNull(), "no_controller")
               .when(F.col("_on"), "conflict").otherwise("assigned"))
    return _controller_result(j.withColumn("outcome", outcome), "_winner")


def _controller_result(j: DataFrame, winner: str) -> DataFrame:
    o = F.col("outcome")
    msg = (F.when(o == "no_active_flight", F.concat(F.lit("aircraft "), F.col("airliner_id").cast("string"),
                                                   F.lit(" has no open flight")))
           .when(o == "no_controller", F.concat(F.lit("airport "), F.col("airport_id").cast("string"),
                                                F.lit(" has no flight controller")))
           .when(o == "conflict", F.concat(F.lit("controller "), F.col(winner).cast("string"),
                                           F.lit(" is already on flight "), F.col("flight_id").cast("string")))
           .otherwise(F.concat(F.lit("controller "), F.col(winner).cast("string"),
                               F.lit(" assigned to flight "), F.col("flight_id").cast("string"))))
    return j.select("seq", "flight_id",
                    F.when(o == "assigned", F.col(winner)).cast("long").alias("employee_id"),
                    "outcome", msg.alias("message"))


def assign_controllers_sequential(requests: DataFrame, flight: DataFrame, employee: DataFrame,
                                  flight_employee: DataFrame) -> DataFrame:
    """Controller requests in call order, each assignment adding load for the next.

    Every assignment to a flight that has not departed takes a turn, and the
    n-th turn at an airport goes to the controller with the n-th lowest load
    level.  So a request's controller follows from the number of turns taken
    before it: a running count and a join.  Only requests that may meet a
    controller already on the flight, because it has some or is asked for
    again, are judged one after another.
    """
    req = _controller_requests(requests, flight).distinct()
    load = (controller_workload(employee, flight_employee, flight)
            .select("airport_id", "employee_id", F.col("current_flights").alias("load")).checkpoint(eager=True))
    departed = distinct_flights(flight).select("flight_id", F.col("actual_departure_time").isNotNull().alias("departed"))
    flights = req.groupBy("airport_id", "flight_id").agg(F.count(F.lit(1)).alias("calls"), F.max(F.struct("requested_at", "seq")).alias("last"))
    crews = (crew_pairs(flight_employee).join(load.select("employee_id", "airport_id"), "employee_id")
             .groupBy("airport_id", "flight_id").agg(F.collect_set("employee_id").alias("crew")))
    asked = flights.join(crews, ["airport_id", "flight_id"], "left").join(departed, "flight_id")
    calls = (req.join(asked, ["airport_id", "flight_id"], "left")
             .join(load.select("airport_id").distinct().withColumn("staffed", F.lit(True)), "airport_id", "left")
             .checkpoint(eager=True))
    served = calls.filter(F.col("staffed") & F.col("flight_id").isNotNull())
    doubtful = (F.col("calls") > 1) | F.col("crew").isNotNull()
    in_order = dict(key="airport_id", order=["requested_at", "seq"], bucket=F.date_trunc("hour", "requested_at"))

    placed = with_sum_before(served, value=(~doubtful & ~F.col("departed")).cast("long"), out_col="before", **in_order)
    judged = placed.filter(doubtful).select(
        "airport_id", "requested_at", "seq", "flight_id", "before", "departed", "crew",
        (F.struct("requested_at", "seq") != F.col("last")).alias("again"))
    judged = (judged.unionByName(load.join(served.filter(doubtful).select("airport_id").distinct(), "airport_id", "left_semi"),
                                 allowMissingColumns=True)
              .repartition(F.xxhash64("airport_id")).sortWithinPartitions("airport_id", F.col("load").isNull(), "requested_at", "seq")
              .mapInArrow(settle_conflicts, "seq long, winner long, conflict boolean").checkpoint(eager=True))

    takes = ~F.coalesce("conflict", F.lit(False)) & ~F.col("departed")
    turns = with_sum_before(served.join(judged, "seq", "left"), value=takes.cast("long"), out_col="turn", **in_order)
    order = controller_turns(load, turns.groupBy("airport_id").agg(F.max("turn").alias("turn")))
    winners = turns.join(order, ["airport_id", "turn"]).select("seq", F.coalesce("winner", "employee_id").alias("winner"), "conflict")
    outcome = (F.when(F.col("flight_id").isNull(), "no_active_flight").when(F.col("staffed").isNull(), "no_controller")
               .when(F.col("conflict"), "conflict").otherwise("assigned"))
    return _controller_result(calls.join(winners, "seq", "left").withColumn("outcome", outcome), "winner")


def controller_turns(load: DataFrame, last: DataFrame) -> DataFrame:
    """Which controller has each turn of an airport, from 0 to its ``last`` turn: airport_id, turn, employee_id.

    A controller has one turn at each level from its load upwards; turns are
    numbered by level, then id.
    """
    levels = Window.partitionBy("airport_id").orderBy("load")
    steps = (load.groupBy("airport_id", "load").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("staff", F.sum("n").over(levels))
             .withColumn("room", (F.lead("load").over(levels) - F.col("load")) * F.col("staff"))
             .withColumn("first", F.coalesce(F.sum("room").over(levels.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    top = (steps.join(last, "airport_id").filter(F.col("first") <= F.col("turn"))
           .groupBy("airport_id").agg(F.max_by(F.col("load") + F.floor((F.col("turn") - F.col("first")) / F.col("staff")), "load").alias("top")))
    each = (load.join(top, "airport_id").filter(F.col("load") <= F.col("top"))
            .select("airport_id", "employee_id", F.explode(F.sequence("load", "top")).alias("level")))
    return with_sum_before(each, "airport_id", ["employee_id"], F.lit(1), F.col("level"), "turn").drop("level")


# ---------------------------------------------------------------- strips


def _strip_requests(requests: DataFrame, flight: DataFrame, flight_airstrip: DataFrame) -> DataFrame:
    """Strip requests with the facts that do not depend on call order."""
    req = requests.filter(F.col("kind") == "airstrip").select("seq", "flight_id", "airport_id", "requested_at")
    f = distinct_flights(flight).select("flight_id", "scheduled_arrival_time", "scheduled_departure_time",
                                        F.lit(True).alias("found"))
    landed = strip_links(flight_airstrip, "landing").withColumnRenamed("airstrip_id", "existing_strip")
    return req.join(f, "flight_id", "left").join(landed, "flight_id", "left")


def airstrip_congestion(requests: DataFrame, flight: DataFrame, airstrip: DataFrame,
                        flight_airstrip: DataFrame, minutes: int = STRIP_WINDOW_MINUTES) -> DataFrame:
    """Per strip request and strip at the requested airport: flights within the window of the
    request flight's scheduled arrival, counted on that strip."""
    req = requests.filter(F.col("kind") == "airstrip").select("seq", "flight_id", "airport_id")
    f = distinct_flights(flight).select("flight_id", F.col("scheduled_arrival_time").alias("probe_time"))
    probes = (req.join(f, "flight_id")
              .join(airstrip.select("airstrip_id", "airport_id"), "airport_id")
              .select("seq", "flight_id", "airstrip_id", "probe_time"))
    near = flights_near(strip_schedule(flight, flight_airstrip), minutes)
    return count_spans(probes, near, "airstrip_id", "probe_time", "scheduled_flights").drop("probe_time")


def _strip_result(j: DataFrame, winner: str) -> DataFrame:
    o = F.col("outcome")
    msg = (F.when(o == "already_assigned", F.concat(F.lit("flight "), F.col("flight_id").cast("string"),
                                                   F.lit(" already lands on strip "), F.col(winner).cast("string")))
           .when(o == "flight_not_found", F.concat(F.lit("flight "), F.col("flight_id").cast("string"),
                                                   F.lit(" not found")))
           .when(o == "no_airstrip", F.concat(F.lit("airport "), F.col("airport_id").cast("string"),
                                              F.lit(" has no strip")))
           .when(o == "conflict", F.concat(F.lit("strip "), F.col(winner).cast("string"),
                                           F.lit(" is already linked to flight "), F.col("flight_id").cast("string")))
           .otherwise(F.concat(F.lit("strip "), F.col(winner).cast("string"),
                               F.lit(" assigned to flight "), F.col("flight_id").cast("string"))))
    keep = o.isin("assigned", "already_assigned")
    return j.select("seq", "flight_id", F.when(keep, F.col(winner)).cast("long").alias("airstrip_id"),
                    "outcome", msg.alias("message"))


def assign_landing_airstrip(requests: DataFrame, flight: DataFrame, airstrip: DataFrame,
                            flight_airstrip: DataFrame) -> DataFrame:
    """Least-congested strip at the requested airport for each request, all judged alone."""
    req = _strip_requests(requests, flight, flight_airstrip)
    load = airstrip_congestion(requests, flight, airstrip, flight_airstrip)
    best = load.groupBy("seq").agg(F.min(F.struct("scheduled_flights", "airstrip_id")).alias("_w")) \
        .select("seq", F.col("_w.airstrip_id").alias("_winner"))
    has_strip = airstrip.select("airport_id").distinct().withColumn("_strips", F.lit(True))
    links = flight_airstrip.select("flight_id", F.col("airstrip_id").alias("_winner")).distinct() \
        .withColumn("_linked", F.lit(True))
    j = (req.join(best, "seq", "left").join(has_strip, "airport_id", "left")
         .join(links, ["flight_id", "_winner"], "left"))
    outcome = (F.when(F.col("existing_strip").isNotNull(), "already_assigned")
               .when(F.col("found").isNull(), "flight_not_found")
               .when(F.col("_strips").isNull(), "no_airstrip")
               .when(F.col("_linked"), "conflict").otherwise("assigned"))
    j = j.withColumn("outcome", outcome).withColumn(
        "_id", F.when(F.col("outcome") == "already_assigned", F.col("existing_strip")).otherwise(F.col("_winner")))
    return _strip_result(j, "_id")


BLOCK_MINUTES = 360  # an airport's calls are folded in blocks of this much arrival time; any number gives the same result


def assign_landing_airstrips_sequential(requests: DataFrame, flight: DataFrame, airstrip: DataFrame,
                                        flight_airstrip: DataFrame, minutes: int = STRIP_WINDOW_MINUTES,
                                        block_minutes: int = BLOCK_MINUTES) -> DataFrame:
    """Strip requests in call order; each assigned landing strip counts for later requests.

    An assignment matters only to requests for the same flight and to those
    whose arrival is near one of its times.  So an airport's requests are
    split into blocks of arrival time that are folded side by side.  What a
    block assigns near another block's times, or to a flight that another
    airport is asked for too, is passed on, and the blocks that it reaches are
    folded again, until nothing new is passed on.  Every pass settles at least
    the earliest call that was still open, so the end result is that of
    single calls.
    """
    groups, band = ["airport_id", "block"], F.expr(f"INTERVAL {minutes} MINUTES")
    block = lambda time: F.coalesce(bucket_of(time, 60 * block_minutes), F.lit(-1))
    loads = (airstrip_congestion(requests, flight, airstrip, flight_airstrip, minutes)
             .groupBy("seq").agg(F.collect_set(F.struct("scheduled_flights", "airstrip_id")).alias("loads")))
    linked = flight_airstrip.groupBy("flight_id").agg(F.collect_set("airstrip_id").alias("linked"))
    calls = (_strip_requests(requests, flight, flight_airstrip).distinct()
             .join(loads, "seq", "left").join(linked, "flight_id", "left")
             .withColumn("block", block("scheduled_arrival_time")).checkpoint(eager=True))
    asked = calls.select(*groups, "flight_id").distinct()
    call = ["requested_at", "seq", "flight_id", "scheduled_arrival_time", "scheduled_departure_time"]

    def fold(calls: DataFrame, passed: DataFrame) -> DataFrame:
        rows = calls.withColumn("placed_on", F.lit(None).cast("long")).unionByName(passed, allowMissingColumns=True)
        return (rows.repartition(F.xxhash64(*groups)).sortWithinPartitions(*groups, "requested_at", "seq")
                .mapInArrow(place_flights(minutes), "seq long, airstrip_id long, outcome string"))

    def pass_on(result: DataFrame) -> DataFrame:
        """Assignments as rows of the other blocks that they matter to."""
        made = (calls.join(result.filter(F.col("outcome") == "assigned").select("seq", F.col("airstrip_id").alias("placed_on")), "seq")
                .select("airport_id", "block", *call, "placed_on"))
        reached = F.array_union(*(F.coalesce(F.sequence(block(F.col(t) - band), block(F.col(t) + band)), F.array().cast("array<long>"))
                                  for t in ("scheduled_arrival_time", "scheduled_departure_time")))
        near = made.select("airport_id", F.explode(reached).alias("to"), "block", *call, "placed_on") \
            .filter(F.col("to") != F.col("block")).drop("block").withColumnRenamed("to", "block")
        elsewhere = made.withColumnRenamed("airport_id", "from").drop("block").join(asked, "flight_id") \
            .filter(F.col("airport_id") != F.col("from")).drop("from")
        return near.join(asked, groups, "left_semi").unionByName(elsewhere).checkpoint(eager=True)

    passed = calls.limit(0).select(*groups, *call, F.lit(None).cast("long").alias("placed_on"))
    result = fold(calls, passed).checkpoint(eager=True)
    while True:
        new = pass_on(result)
        again = new.exceptAll(passed).unionByName(passed.exceptAll(new)).select(*groups).distinct().checkpoint(eager=True)
        if again.isEmpty():
            break
        passed = new
        redone = calls.join(again, groups, "left_semi")
        result = (result.join(redone.select("seq"), "seq", "left_anti")
                  .unionByName(fold(redone, passed.join(again, groups, "left_semi"))).checkpoint(eager=True))
    return _strip_result(calls.select("seq", "flight_id", "airport_id").join(result.withColumnRenamed("airstrip_id", "_id"), "seq"), "_id")
