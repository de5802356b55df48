"""Planning jobs: schedule slots, resource draws, milestones and ticket padding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import planning as pl
from flightdeck.operators.schedule import plan_flights, schedule_tables
from flightdeck.sources.catalog import Tables
from flightdeck.sources.snapshots import publish_set


def expand_schedule(spark: SparkSession, root: str, routes: DataFrame, start: dt.date,
                    days: int, per_day: int) -> DataFrame:
    return pl.expand_schedule(routes, Tables(spark, root).airport, start, days, per_day)


def allocate_airliners(spark: SparkSession, root: str, slots: DataFrame, seed: int) -> DataFrame:
    return pl.allocate_airliners(slots, Tables(spark, root).airliner, seed)


def allocate_pilots(spark: SparkSession, root: str, slots: DataFrame, seed: int, k: int = 2) -> DataFrame:
    return pl.allocate_pilots(slots, Tables(spark, root).employee, seed, k)


def sample_airport_resources(spark: SparkSession, root: str, slots: DataFrame, seed: int) -> DataFrame:
    t = Tables(spark, root)
    return pl.sample_airport_resources(slots, t.airstrip, t.employee, seed)


def flight_milestones(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pl.flight_milestones(t.flight, t.flight_airstrip, t.airstrip, t.airport)


def pad_tickets(spark: SparkSession, root: str, bookings: DataFrame) -> DataFrame:
    return pl.pad_tickets(bookings, Tables(spark, root).flight)


def plan_flight_schedule(spark: SparkSession, root: str, routes: DataFrame, start: dt.date, days: int,
                         per_day: int, seed: int, out: str) -> DataFrame:
    """Plan flights for the routes' slots and write them, with all that belongs to them, as one set of tables under ``out``.

    The set holds the schedule, the flights, their strip and crew links, and empty
    tickets.  Returns the schedule as written.
    """
    t = Tables(spark, root)
    slots = pl.expand_schedule(routes, t.airport, start, days, per_day)
    planned = plan_flights(slots, t.airliner, t.airstrip, t.employee, seed)
    folder = publish_set(spark, {"flight_schedule": planned} | schedule_tables(planned), out)
    return spark.read.parquet(f"{folder}/flight_schedule.parquet")
