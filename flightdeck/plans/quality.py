"""Integrity, quarantine and delete jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators import deletes as dl
from flightdeck.operators import quality as q
from flightdeck.sources.catalog import Tables, work_dir
from flightdeck.sources.snapshots import publish_set, publish_together, write_table


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in columns the schema declares required."""
    return q.check_not_null(Tables(spark, root))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Airport altitudes, position altitudes and employee ages outside their ranges."""
    return q.check_ranges(Tables(spark, root))


def check_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Latitudes and longitudes out of range on airports, strips, hangars and positions."""
    return q.check_coordinates(Tables(spark, root))


def check_flight_times(spark: SparkSession, root: str) -> DataFrame:
    """Flights whose actual arrival lacks a strictly earlier actual departure."""
    return q.check_flight_times(Tables(spark, root))


def check_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Employee titles and passport numbers of the wrong length."""
    return q.check_lengths(Tables(spark, root))


def check_enums(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft status, strip status and strip usage values outside their lists."""
    return q.check_enums(Tables(spark, root))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row, with the number of rows."""
    return q.check_unique_keys(Tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose non-null reference points to no parent row."""
    return q.check_foreign_keys(Tables(spark, root))


def integrity_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run every rule, write the violation table and return it as stored."""
    out = out or work_dir(spark, "integrity_audit")
    path = write_table(q.integrity_audit(Tables(spark, root)), f"{out}/violations")
    return spark.read.parquet(path)


BUNDLE_CHILDREN = {"flight_airstrip": "flight_id", "flight_employee": "flight_id",
                   "flight_ticket": "flight_id"}


def quarantine_bundles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decide every flight bundle; write accepted bundles to every table, rejected ones aside."""
    t = Tables(spark, root)
    out = out or work_dir(spark, "quarantine_bundles")
    decisions_path = write_table(q.quarantine_bundles(t), f"{out}/decisions")
    decisions = spark.read.parquet(decisions_path)
    ok = decisions.filter("accepted").select("flight_id")
    bad = decisions.filter("NOT accepted").select("flight_id", "reason")
    write_table(t.flight.join(ok, "flight_id", "left_semi"), f"{out}/accepted/flight")
    write_table(t.flight.join(bad, "flight_id"), f"{out}/quarantine/flight")
    for name, key in BUNDLE_CHILDREN.items():
        child = t.get(name)
        write_table(child.join(ok, key, "left_semi"), f"{out}/accepted/{name}")
        write_table(child.join(bad, key), f"{out}/quarantine/{name}")
    return decisions


def _airport_ids(spark: SparkSession, ids: Sequence[int]) -> DataFrame:
    return spark.createDataFrame([(int(i),) for i in ids], "airport_id bigint")


def delete_cascade(spark: SparkSession, root: str, airport_ids: Sequence[int]) -> DataFrame:
    return dl.delete_cascade(Tables(spark, root), _airport_ids(spark, airport_ids))


def delete_set_null(spark: SparkSession, root: str, airport_ids: Sequence[int],
                    passenger_filter: Column | None = None) -> DataFrame:
    return dl.delete_set_null(Tables(spark, root), _airport_ids(spark, airport_ids), passenger_filter)


def delete_blockers(spark: SparkSession, root: str, airport_ids: Sequence[int]) -> DataFrame:
    return dl.delete_blockers(Tables(spark, root), _airport_ids(spark, airport_ids))


def airport_delete(spark: SparkSession, root: str, airport_ids: Sequence[int],
                   out: str | None = None) -> DataFrame:
    """Delete airports with their cascade unless crew rows block it; report per table.

    Blocking rows are written to ``<out>/blockers``.  When nothing blocks,
    the new table snapshots are written under ``<out>/tables`` and published
    together once all are complete.
    """
    t = Tables(spark, root)
    ids = _airport_ids(spark, airport_ids)
    out = out or work_dir(spark, "airport_delete")
    blockers_path = write_table(dl.delete_blockers(t, ids), f"{out}/blockers")
    blocked = spark.read.parquet(blockers_path).limit(1).count() > 0
    report = dl.airport_delete_report(t, ids, blocked)
    if not blocked:
        new = dl.apply_airport_delete(t, ids)
        publish_together(spark, {n: (df, f"{out}/tables/{n}") for n, df in new.items()})
    return spark.read.parquet(write_table(report, f"{out}/report"))


def delete_records(spark: SparkSession, root: str, requests: DataFrame, out: str | None = None) -> DataFrame:
    """Judge delete requests (table_name, record_id) and write all tables anew with the granted ones applied.

    Under ``out``: the verdicts, the rows that block requests, and the new tables, which go live together.
    """
    t = Tables(spark, root)
    out = out or work_dir(spark, "delete_records")
    blockers = spark.read.parquet(write_table(dl.request_blockers(t, requests), f"{out}/blockers"))
    verdicts = spark.read.parquet(write_table(dl.judge_requests(t, requests, blockers), f"{out}/verdicts"))
    publish_set(spark, dl.apply_requests(t, verdicts.filter(~F.col("blocked"))), f"{out}/tables")
    return verdicts
