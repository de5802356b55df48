"""Report jobs: each reads the tables under ``root`` and returns the report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession

from flightdeck.operators import flights as fl
from flightdeck.operators import operations as op
from flightdeck.operators import reports as rp
from flightdeck.sources.catalog import Tables
from flightdeck.sources import ingest


def top_controllers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rp.top_controllers(t.employee, t.flight_employee, t.flight, t.airliner_position)


def approaching_airliners(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rp.approaching_airliners(t.airliner_position, t.flight, t.flight_airstrip,
                                    t.airstrip, t.airport)


def least_used_airstrips(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rp.least_used_airstrips(t.flight_airstrip, t.airstrip, t.flight, t.airliner_position)


def long_maintenance_waits(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    t = Tables(spark, root)
    return rp.long_maintenance_waits(t.airliner_position, t.flight, as_of=as_of)


def top_ticket_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rp.top_ticket_sales(t.flight, t.flight_ticket, t.flight_airstrip, t.airstrip,
                               t.airport, t.airliner_position)


def flight_routes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fl.flight_routes(t.flight, t.flight_airstrip, t.airstrip, t.airport)


def controller_roster(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rp.controller_roster(t.employee, t.flight_employee)


def flight_airstrip_listing(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rp.flight_airstrip_listing(t.flight, t.flight_airstrip, t.airstrip)


def current_airliner_status(spark: SparkSession, root: str) -> DataFrame:
    return rp.current_airliner_status(Tables(spark, root).airliner_position)


def status_episodes(spark: SparkSession, root: str) -> DataFrame:
    return rp.status_episodes(Tables(spark, root).airliner_position)


def active_flight(spark: SparkSession, root: str) -> DataFrame:
    return fl.active_flight(Tables(spark, root).flight)


def fleet_status_board(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rp.fleet_status_board(t.airliner, t.airliner_position, t.flight, t.flight_airstrip,
                                 t.airstrip, t.airport)


def landing_window_load(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rp.landing_window_load(t.flight, t.flight_airstrip)


def route_ticket_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rp.route_ticket_sales(t.flight, t.flight_ticket, t.flight_airstrip, t.airstrip)


def mechanic_queue(spark: SparkSession, root: str) -> DataFrame:
    return rp.mechanic_queue(Tables(spark, root).airliner_position)


def flight_manifest(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rp.flight_manifest(t.flight_ticket, t.passenger)


def flight_timeline(spark: SparkSession, root: str, flight_ids: DataFrame) -> DataFrame:
    t = Tables(spark, root)
    return rp.flight_timeline(t.flight, t.flight_airstrip, t.airstrip, t.airliner_position,
                              flight_ids)


def position_history(spark: SparkSession, root: str, airliner_ids: DataFrame | Column) -> DataFrame:
    return rp.position_history(Tables(spark, root).airliner_position, airliner_ids)


def airport_daily_operations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return op.airport_daily_operations(t.flight, t.flight_airstrip, t.airstrip, t.flight_ticket)


def airstrip_weekly_use(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return op.airstrip_weekly_use(t.airstrip, t.flight_airstrip, t.flight)


def maintenance_turnaround(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return op.maintenance_turnaround(t.airliner_position, t.flight)


def maintenance_backlog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    accepted, _ = ingest.telemetry_feed_ingest(t.airliner_position, t.airliner)
    return op.maintenance_backlog(accepted)


def flight_tracks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    accepted, _ = ingest.telemetry_feed_ingest(t.airliner_position, t.airliner)
    return op.flight_tracks(t.flight, accepted, t.flight_airstrip, t.airstrip, t.airport)


def schedule_conflicts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return op.schedule_conflicts(t.flight, t.flight_airstrip, t.airstrip, t.flight_employee, t.employee)
