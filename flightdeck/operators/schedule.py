"""A flight schedule in which every slot has all that it takes: aircraft, strips, pilots and controllers.

Aircraft and pilots are scarce: each flies once a day.  Per origin and day, the
smallest of slots, aircraft and pairs of pilots is the number of flights.  An
airport's aircraft and pilots are numbered once, in an order drawn from the seed;
each day starts at another number, and the day's flights take the numbers from
there on.  So nobody is drawn twice a day, and no staff list is copied per day.
Strips and controllers may serve many flights and are drawn freely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.operators.planning import SLOT_KEY, sample_airport_resources, seeded_rank_key
from flightdeck.schema import FLIGHT_CAPACITY, SCHEMAS, TICKET_NUMBER_START
from flightdeck.sources.ingest import surrogate_keys

SHORTEST_MINUTES, LONGEST_MINUTES = 210, 240  # from departure to arrival
PILOTS = 2
COLUMNS = ["flight_id", *SLOT_KEY, "airliner_id", "first_pilot_id", "second_pilot_id", "takeoff_airstrip_id", "landing_airstrip_id",
           "origin_controller_id", "destination_controller_id", "scheduled_departure_time", "scheduled_arrival_time"]


def _numbered(pool: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """An airport's members with numbers from 0, and the size of every airport's pool.

    ``pool`` has airport_id and member.  The numbers come from one sort over all
    airports, so a busy airport's members are not gathered in one task.
    """
    order = [F.col("airport_id").asc(), seeded_rank_key(seed, "member").asc(), F.col("member").asc()]
    rows = surrogate_keys(pool.filter("airport_id IS NOT NULL AND member IS NOT NULL").distinct(), order, start=0, out_col="place")
    sizes = rows.groupBy("airport_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    members = rows.join(F.broadcast(sizes), "airport_id")  # one row per airport
    return members.select("airport_id", (F.col("place") - F.col("first")).alias("place"), "member"), sizes.select("airport_id", "size")


def _take(flights: DataFrame, members: DataFrame, column: str, place: Column) -> DataFrame:
    chosen = members.select(F.col("airport_id").alias("origin_airport_id"), F.col("place").alias("_place"), F.col("member").alias(column))
    return flights.withColumn("_place", place).join(chosen, ["origin_airport_id", "_place"]).drop("_place")


def plan_flights(slots: DataFrame, airliner: DataFrame, airstrip: DataFrame, employee: DataFrame, seed: int) -> DataFrame:
    """One row per planned flight, with consecutive ids from 1.

    ``slots`` has the columns of ``SLOT_KEY``; repeated slots count once.  A slot can
    be filled if its two airports differ and each has a strip and a controller.
    The same seed gives the same schedule on any cluster.
    """
    open_slots = slots.select(*SLOT_KEY).distinct().filter("origin_airport_id != destination_airport_id")
    drawn = sample_airport_resources(open_slots, airstrip, employee, seed).dropna()
    aircraft, fleet = _numbered(airliner.select("airport_id", F.col("airliner_id").alias("member")), seed)
    pilots, crews = _numbered(employee.filter(F.col("title") == "pilot").select("airport_id", F.col("employee_id").alias("member")), seed)
    limits = fleet.withColumnRenamed("size", "aircraft").join(crews.withColumnRenamed("size", "pilots"), "airport_id")
    day = Window.partitionBy("origin_airport_id", "flight_date").orderBy(seeded_rank_key(seed, *SLOT_KEY), "destination_airport_id", "slot")
    flights = (drawn.withColumn("turn", F.row_number().over(day) - 1)
               .join(F.broadcast(limits.withColumnRenamed("airport_id", "origin_airport_id")), "origin_airport_id")
               .filter(F.col("turn") < F.least(F.col("aircraft"), F.floor(F.col("pilots") / PILOTS))))
    start = lambda size: F.pmod(seeded_rank_key(seed, "flight_date"), size)  # where the day begins in the numbers
    flights = _take(flights, aircraft, "airliner_id", (start(F.col("aircraft")) + F.col("turn")) % F.col("aircraft"))
    for seat, column in enumerate(("first_pilot_id", "second_pilot_id")):
        flights = _take(flights, pilots, column, (start(F.col("pilots")) + PILOTS * F.col("turn") + seat) % F.col("pilots"))
    minute = lambda role, count: F.pmod(seeded_rank_key(seed, F.lit(role), *SLOT_KEY), F.lit(count)).cast("int")
    departure = F.col("flight_date").cast("timestamp_ntz") + F.make_dt_interval(mins=minute("departure", 24 * 60))
    length = F.make_dt_interval(mins=minute("length", LONGEST_MINUTES - SHORTEST_MINUTES + 1) + SHORTEST_MINUTES)
    flights = flights.withColumn("scheduled_departure_time", departure).withColumn(
        "scheduled_arrival_time", F.col("scheduled_departure_time") + length)
    return surrogate_keys(flights, [F.col(c).asc() for c in SLOT_KEY], out_col="flight_id").select(*COLUMNS)


def schedule_tables(planned: DataFrame, ticket_start: int = TICKET_NUMBER_START) -> dict[str, DataFrame]:
    """The planned flights as rows of the stored tables: flights, strip links, crew links and empty tickets."""
    link = lambda columns: F.explode(F.array(*(F.struct(*(c.alias(n) for n, c in row.items())) for row in columns)))
    strips = planned.select("flight_id", link([
        {"airstrip_id": F.col(f"{usage}_airstrip_id"), "usage_type": F.lit(usage)} for usage in ("takeoff", "landing")]).alias("s"))
    crew = planned.select("flight_id", link([{"employee_id": F.col(c)} for c in COLUMNS if c.endswith(("pilot_id", "controller_id"))]).alias("e"))
    seats = planned.select("flight_id", F.explode(F.sequence(F.lit(0), F.lit(FLIGHT_CAPACITY - 1))).alias("seat"))
    number = ticket_start + (F.col("flight_id") - 1) * FLIGHT_CAPACITY + F.col("seat")
    tables = {
        "flight": planned.withColumns({c: F.lit(None) for c in ("actual_departure_time", "actual_arrival_time")}),
        "flight_airstrip": strips.select("flight_id", "s.*"),
        "flight_employee": crew.select("flight_id", "e.*").distinct(),
        "flight_ticket": seats.select(number.alias("ticket_number"), "flight_id", F.lit(None).alias("passenger_id")),
    }
    return {name: df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields)) for name, df in tables.items()}
