"""Planning steps over real tables: schedules, resource draws, milestones, ticket padding.

Draws are seeded hashes of the keys, not random generators, so a rerun with
the same seed gives the same result on any cluster layout.  Draws without
replacement rank both sides within (airport, day) and join on the rank;
draws with replacement number the pool and join on a hash modulo its size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.operators.flights import flight_end_airports
from flightdeck.schema import FLIGHT_CAPACITY

SLOT_KEY = ["origin_airport_id", "destination_airport_id", "flight_date", "slot"]


def expand_schedule(routes: DataFrame, airport: DataFrame, start: dt.date, days: int,
                    per_day: int) -> DataFrame:
    """One row per (matched origin, matched destination, day, daily slot).

    ``routes`` holds origin_name and destination_name; each name matches
    every airport that bears it exactly.
    """
    names = airport.filter(F.col("name").isNotNull()).select("airport_id", "name")
    o = names.select(F.col("airport_id").alias("origin_airport_id"), F.col("name").alias("origin_name"))
    d = names.select(F.col("airport_id").alias("destination_airport_id"),
                     F.col("name").alias("destination_name"))
    pairs = routes.select("origin_name", "destination_name").join(o, "origin_name").join(d, "destination_name")
    day0 = F.lit(start).cast("date")
    return (pairs.select("origin_airport_id", "destination_airport_id")
            .withColumn("flight_date", F.explode(F.sequence(day0, F.date_add(day0, days - 1))))
            .withColumn("slot", F.explode(F.sequence(F.lit(1), F.lit(per_day))))
            .select(*SLOT_KEY))


def seeded_rank_key(seed: int, *cols) -> Column:
    return F.xxhash64(F.lit(seed), *cols)


def allocate_airliners(slots: DataFrame, airliner: DataFrame, seed: int) -> DataFrame:
    """An aircraft of the origin's fleet per slot, no aircraft twice per (origin, day)."""
    group = ["origin_airport_id", "flight_date"]
    s = slots.withColumn("_rank", F.row_number().over(
        Window.partitionBy(*group).orderBy("destination_airport_id", "slot")))
    days = slots.select(*group).distinct()
    fleet = (airliner.select(F.col("airport_id").alias("origin_airport_id"), "airliner_id").distinct()
             .join(days, "origin_airport_id"))
    fleet = fleet.withColumn("_rank", F.row_number().over(
        Window.partitionBy(*group).orderBy(seeded_rank_key(seed, "airliner_id", "flight_date"), "airliner_id")))
    return s.join(fleet, group + ["_rank"], "left").select(*SLOT_KEY, "airliner_id")


def allocate_pilots(slots: DataFrame, employee: DataFrame, seed: int, k: int = 2) -> DataFrame:
    """``k`` pilots of the origin per slot, each pilot at most once per (origin, day)."""
    group = ["origin_airport_id", "flight_date"]
    seats = slots.withColumn("seat", F.explode(F.sequence(F.lit(1), F.lit(k))))
    seats = seats.withColumn("_rank", F.row_number().over(
        Window.partitionBy(*group).orderBy("destination_airport_id", "slot", "seat")))
    days = slots.select(*group).distinct()
    pool = (employee.filter((F.col("title") == "pilot") & F.col("airport_id").isNotNull())
            .select(F.col("airport_id").alias("origin_airport_id"), "employee_id").distinct()
            .join(days, "origin_airport_id"))
    pool = pool.withColumn("_rank", F.row_number().over(
        Window.partitionBy(*group).orderBy(seeded_rank_key(seed, "employee_id", "flight_date"), "employee_id")))
    return seats.join(pool, group + ["_rank"], "left").select(*SLOT_KEY, "seat", "employee_id")


def _draw(slots: DataFrame, pool: DataFrame, airport_col: str, out_col: str, seed: int, role: str) -> DataFrame:
    """Draw one pool member per slot at ``airport_col``, with replacement."""
    numbered = pool.withColumn("_i", F.row_number().over(Window.partitionBy("airport_id").orderBy("member")) - 1)
    sizes = pool.groupBy("airport_id").agg(F.count(F.lit(1)).alias("_size"))
    pick = (slots.join(sizes.withColumnRenamed("airport_id", airport_col), airport_col, "left")
            .withColumn("_i", F.pmod(seeded_rank_key(seed, F.lit(role), *[F.col(c) for c in SLOT_KEY]),
                                     F.col("_size"))))
    chosen = numbered.select(F.col("airport_id").alias(airport_col), "_i", F.col("member").alias(out_col))
    return pick.join(chosen, [airport_col, "_i"], "left").drop("_i", "_size")


def sample_airport_resources(slots: DataFrame, airstrip: DataFrame, employee: DataFrame, seed: int) -> DataFrame:
    """A strip and a controller at each end of every slot, drawn with replacement."""
    strips = airstrip.select("airport_id", F.col("airstrip_id").alias("member")).distinct()
    ctl = (employee.filter((F.col("title") == "flight_controller") & F.col("airport_id").isNotNull())
           .select("airport_id", F.col("employee_id").alias("member")).distinct())
    s = slots.select(*SLOT_KEY)
    s = _draw(s, strips, "origin_airport_id", "takeoff_airstrip_id", seed, "takeoff")
    s = _draw(s, strips, "destination_airport_id", "landing_airstrip_id", seed, "landing")
    s = _draw(s, ctl, "origin_airport_id", "origin_controller_id", seed, "origin")
    s = _draw(s, ctl, "destination_airport_id", "destination_controller_id", seed, "destination")
    return s.select(*SLOT_KEY, "takeoff_airstrip_id", "landing_airstrip_id", "origin_controller_id",
                    "destination_controller_id")


def flight_milestones(flight: DataFrame, flight_airstrip: DataFrame, airstrip: DataFrame,
                      airport: DataFrame) -> DataFrame:
    """Each flight's milestone reports: ready, airborne, approaching and waiting for a mechanic."""
    ends = flight_end_airports(flight, flight_airstrip, airstrip, airport)
    lat_t, lon_t = "decimal(8,6)", "decimal(9,6)"

    def row(status, time, lat, lon, alt, vel, cond):
        return F.when(cond, F.struct(
            F.lit(status).alias("status"), time.alias("time"),
            lat.try_cast(lat_t).alias("latitude"), lon.try_cast(lon_t).alias("longitude"),
            alt.try_cast("smallint").alias("altitude"), F.lit(vel).cast("decimal(6,2)").alias("velocity")))

    o_known = F.col("o_lat").isNotNull()
    d_known = F.col("d_lat").isNotNull()
    dep = F.col("actual_departure_time")
    arr = F.col("actual_arrival_time")
    rows = F.array(
        row("ready_for_takeoff", F.col("scheduled_departure_time") - F.expr("INTERVAL 1 HOUR"),
            F.col("o_lat"), F.col("o_lon"), F.col("o_alt"), 0, o_known),
        row("in_flight", dep, F.col("o_lat") + F.lit(0.009999).cast("decimal(7,6)"), F.col("o_lon"),
            F.col("o_alt").cast("int") + 100, 400, o_known & dep.isNotNull()),
        row("ready_to_land", F.col("scheduled_arrival_time") - F.expr("INTERVAL 25 MINUTES"),
            F.col("d_lat"), F.col("d_lon"), F.lit(6000), 800, d_known & dep.isNotNull()),
        row("waiting_to_be_checked_by_a_mechanic", arr, F.col("d_lat"), F.col("d_lon"), F.col("d_alt"), 0,
            d_known & arr.isNotNull()),
    )
    exploded = ends.select("flight_id", "airliner_id", F.explode(F.filter(rows, lambda x: x.isNotNull())).alias("m"))
    return exploded.select("flight_id", "airliner_id", "m.time", "m.latitude", "m.longitude", "m.altitude",
                           "m.velocity", "m.status")


def pad_tickets(bookings: DataFrame, flight: DataFrame, capacity: int = FLIGHT_CAPACITY) -> DataFrame:
    """One ticket per booking on each known flight, plus empty tickets up to ``capacity``."""
    ids = flight.select("flight_id").distinct()
    booked = bookings.select("flight_id", "passenger_id").join(ids, "flight_id", "left_semi")
    counts = booked.groupBy("flight_id").agg(F.count(F.lit(1)).alias("_b"))
    empty_n = F.greatest(F.lit(0), F.lit(capacity) - F.coalesce(F.col("_b"), F.lit(0)))
    empties = (ids.join(counts, "flight_id", "left")
               .select("flight_id", F.explode(F.array_repeat(F.lit(None).cast("bigint"), empty_n.cast("int")))
                       .alias("passenger_id")))
    return booked.unionByName(empties)
