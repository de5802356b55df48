"""Telemetry rule jobs over the stored feed and flight tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import telemetry as tm
from flightdeck.sources.catalog import Tables, work_dir
from flightdeck.sources.snapshots import write_table


def _ctx(t: Tables):
    return t.flight, t.flight_airstrip, t.airstrip, t.airport


def distance_to_destination(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tm.distance_to_destination(t.airliner_position, *_ctx(t))


def detect_approach(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tm.detect_approach(t.airliner_position, *_ctx(t))


def detect_takeoff(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tm.detect_takeoff(t.airliner_position, *_ctx(t))


def detect_landing(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tm.detect_landing(t.airliner_position, t.flight, t.flight_airstrip)


def status_change_log(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tm.status_change_log(t.airliner_position, *_ctx(t))


def release_airstrips(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    events = tm.phase_events(t.airliner_position, *_ctx(t))
    return tm.release_airstrips(events, t.airstrip)


def stamp_flight_actuals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """New flight actual times; landings without an earlier departure go to a quarantine."""
    t = Tables(spark, root)
    out = out or work_dir(spark, "stamp_flight_actuals")
    # the events are few and read three times: store them once
    events = spark.read.parquet(write_table(tm.phase_events(t.airliner_position, *_ctx(t)), f"{out}/events"))
    flights, quarantine = tm.stamp_flight_actuals(events, t.flight)
    write_table(quarantine, f"{out}/quarantine_landings")
    return flights


def replay_telemetry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay the stored history; write events, flight times and strip releases; return positions."""
    from flightdeck.operators import replay as rpl
    t = Tables(spark, root)
    out = out or work_dir(spark, "replay_telemetry")
    write_table(rpl.replay_positions(t.airliner_position, *_ctx(t)), f"{out}/positions")
    corrected = spark.read.parquet(f"{out}/positions")
    products = rpl.replay_products(corrected, t.flight, t.airstrip)
    # the events are few: store them, then derive the rest from the stored copy
    events = spark.read.parquet(write_table(products["events"], f"{out}/events"))
    flights, quarantine = rpl.stamp_flight_actuals(events, t.flight)
    write_table(flights, f"{out}/flight")
    write_table(quarantine, f"{out}/quarantine_landings")
    write_table(rpl.release_airstrips(events, t.airstrip), f"{out}/airstrip")
    return corrected
