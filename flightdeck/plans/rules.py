"""Jobs for the operating rules: takeoff strips, hangars, airspace, status audit, clearance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import rules as ru
from flightdeck.sources.catalog import Tables


def assign_takeoff_airstrip(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ru.assign_takeoff_airstrip(t.airliner_position, t.flight, t.flight_airstrip, t.airstrip)


def match_hangar(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ru.match_hangar(t.airliner, t.hangar)


def airspace_entries(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ru.airspace_entries(t.airliner_position, t.airport)


def audit_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return ru.audit_status_transitions(Tables(spark, root).airliner_position)


def takeoff_clearance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ru.takeoff_clearance(t.airliner_position, t.flight, t.flight_airstrip, t.airstrip)
