"""Validated ingest: airport exports, the telemetry feed, ids, change sets and bundles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.schema import AIRLINER_STATUSES, SCHEMAS, TICKET_NUMBER_START
from flightdeck.operators.quality import fails


def first_failed(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule that fails (null passes), or null when all pass."""
    out = F.lit(None).cast("string")
    for name, ok in reversed(rules):
        out = F.when(fails(ok), F.lit(name)).otherwise(out)
    return out


def airport_rules() -> list[tuple[str, Column]]:
    rules = [(f"not_null:{c}", F.col(c).isNotNull())
             for c in ("airport_id", "latitude", "longitude", "altitude", "city", "country")]
    rules += [("airport_altitude", F.col("altitude") < 2000),
              ("latitude", F.col("latitude").between(-90, 90)),
              ("longitude", F.col("longitude").between(-180, 180))]
    return rules


def validate_airports(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed airport rows into (accepted, rejected with ``rule``).

    An id on more than one row rejects all its rows.
    """
    counts = typed.groupBy("airport_id").agg(F.count(F.lit(1)).alias("_copies"))
    j = typed.join(counts, "airport_id", "left")
    rules = airport_rules() + [("duplicate_id", F.coalesce(F.col("_copies"), F.lit(1)) == 1)]
    marked = j.withColumn("rule", first_failed(rules))
    cols = [f.name for f in SCHEMAS["airport"].fields]
    return (marked.filter(F.col("rule").isNull()).select(*cols),
            marked.filter(F.col("rule").isNotNull()).select(*cols, "rule"))


def position_rules(known: Column) -> list[tuple[str, Column]]:
    return [("status", F.col("status").isin(*AIRLINER_STATUSES)),
            ("latitude", F.col("latitude").between(-90, 90)),
            ("longitude", F.col("longitude").between(-180, 180)),
            ("altitude", F.col("altitude").isNull() | (F.col("altitude") < 20000)),
            ("airliner", known)]


def telemetry_feed_ingest(positions: DataFrame, airliner: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted reports, rejected reports with ``rule``) of the raw feed."""
    from flightdeck.sources.position_store import settle_and_check
    cols = list(SCHEMAS["airliner_position"].fieldNames())
    checked = settle_and_check(positions.select(*cols).withColumn("_amb", F.lit(False)), airliner)
    accepted = checked.filter(F.col("rule").isNull()).select(*cols)
    rejected = checked.filter(F.col("rule").isNotNull()).select(*cols, "rule")
    return accepted, rejected


def surrogate_keys(df: DataFrame, order_by: list[Column], start: int = 1, out_col: str = "id",
                   partitions: int | None = None) -> DataFrame:
    """Consecutive ids from ``start`` in the order ``order_by``, with no gaps.

    The rows are range-partitioned and sorted; each partition numbers its
    rows locally, and the offsets come from the per-partition row counts (one
    row per partition).  No step brings all rows to one task.  The sorted
    rows are checkpointed first, so a retried task sees the same layout.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .select((F.lit(start) + F.col("_off") + local).cast("long").alias(out_col), *df.columns))


def flight_actuals_merge(flight: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert actual times from (flight_id, departure, arrival) changes.

    Per flight the new departure is the latest non-null change departure,
    else the stored one; the new arrival the earliest non-null change
    arrival, else the stored one.  A result that breaks the flight time rule
    keeps the stored times and rejects the flight's changes; changes for
    unknown flights are rejected.  Returns (flights, rejected changes).
    """
    f = flight.dropDuplicates(["flight_id"])
    agg = changes.groupBy("flight_id").agg(F.max("departure").alias("_dep"), F.min("arrival").alias("_arr"))
    j = f.join(agg, "flight_id", "left")
    dep = F.coalesce(F.col("_dep"), F.col("actual_departure_time"))
    arr = F.coalesce(F.col("_arr"), F.col("actual_arrival_time"))
    broken = arr.isNotNull() & (dep.isNull() | (dep >= arr))
    j = j.withColumn("_broken", broken)
    flights = j.select(
        "flight_id", "airliner_id", "scheduled_departure_time", "scheduled_arrival_time",
        F.when(F.col("_broken"), F.col("actual_departure_time")).otherwise(dep).alias("actual_departure_time"),
        F.when(F.col("_broken"), F.col("actual_arrival_time")).otherwise(arr).alias("actual_arrival_time"))
    outcome = j.select("flight_id", F.when(F.col("_broken"), F.lit("flight_times")).alias("_why"))
    known = f.select("flight_id").withColumn("_k", F.lit(True))
    rejected = (changes.join(outcome, "flight_id", "left").join(known, "flight_id", "left")
                .filter(F.col("_k").isNull() | F.col("_why").isNotNull())
                .select("flight_id", "departure", "arrival",
                        F.when(F.col("_k").isNull(), F.lit("unknown_flight")).otherwise(F.col("_why")).alias("reason")))
    return flights, rejected


def next_id(df: DataFrame, col: str, floor: int = 1) -> Column:
    """One past the largest ``col`` (at least ``floor``), as a scalar subquery."""
    return df.agg(F.greatest(F.coalesce(F.max(col) + 1, F.lit(floor)), F.lit(floor))).scalar()


def flight_bundle_load(bundle_flights: DataFrame, bundle_strips: DataFrame, bundle_positions: DataFrame,
                       bundle_crew: DataFrame, bundle_passengers: DataFrame, bundle_tickets: DataFrame,
                       flight: DataFrame, passenger: DataFrame, flight_ticket: DataFrame,
                       ticket_start: int = TICKET_NUMBER_START) -> dict[str, DataFrame]:
    """New rows for every table from flat bundle frames keyed by ``bundle_key``.

    Flights get consecutive new ids after the stored ones, in bundle order;
    passengers get new ids per (bundle_key, passenger_key); tickets get new
    numbers.  Children receive their parents' new ids by joining on the
    bundle keys, so no bundle is ever gathered into one row or one task.
    Positions reference aircraft, not flights, and pass through as given.
    """
    fl = surrogate_keys(bundle_flights, [F.col("bundle_key").asc()], out_col="_seq", start=0)
    fl = fl.withColumn("flight_id", (next_id(flight, "flight_id") + F.col("_seq")).cast("long"))
    ids = fl.select("bundle_key", "flight_id")
    flights = fl.select(*SCHEMAS["flight"].fieldNames())
    strips = bundle_strips.join(ids, "bundle_key").select(*SCHEMAS["flight_airstrip"].fieldNames())
    crew = bundle_crew.join(ids, "bundle_key").select(*SCHEMAS["flight_employee"].fieldNames())
    pas = surrogate_keys(bundle_passengers, [F.col("bundle_key").asc(), F.col("passenger_key").asc()],
                         out_col="_seq", start=0)
    pas = pas.withColumn("passenger_id", (next_id(passenger, "passenger_id") + F.col("_seq")).cast("long"))
    passengers = pas.select(*SCHEMAS["passenger"].fieldNames())
    pmap = pas.select("bundle_key", "passenger_key", "passenger_id")
    tk = surrogate_keys(bundle_tickets, [F.col("bundle_key").asc(), F.col("ticket_key").asc()],
                        out_col="_seq", start=0)
    tk = (tk.withColumn("ticket_number", (next_id(flight_ticket, "ticket_number", ticket_start)
                                          + F.col("_seq")).cast("long"))
          .join(ids, "bundle_key").join(pmap, ["bundle_key", "passenger_key"], "left"))
    tickets = tk.select(*SCHEMAS["flight_ticket"].fieldNames())
    positions = bundle_positions.select(*SCHEMAS["airliner_position"].fieldNames())
    return {"flight": flights, "flight_airstrip": strips, "flight_employee": crew, "passenger": passengers,
            "flight_ticket": tickets, "airliner_position": positions, "flight_keys": ids}
