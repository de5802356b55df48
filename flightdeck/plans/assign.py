"""Assignment jobs over the stored request table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators import assign as asg
from flightdeck.sources.catalog import Tables, shared_folder
from flightdeck.sources.snapshots import completed, write_table


def controller_workload(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return asg.controller_workload(t.employee, t.flight_employee, t.flight)


def assign_controller(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return asg.assign_controller(t.assignment_request, t.flight, t.employee, t.flight_employee)


def assign_controllers_sequential(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return asg.assign_controllers_sequential(t.assignment_request, t.flight, t.employee, t.flight_employee)


def airstrip_congestion(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return asg.airstrip_congestion(t.assignment_request, t.flight, t.airstrip, t.flight_airstrip)


def assign_landing_airstrip(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return asg.assign_landing_airstrip(t.assignment_request, t.flight, t.airstrip, t.flight_airstrip)


def assign_landing_airstrips_sequential(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return asg.assign_landing_airstrips_sequential(t.assignment_request, t.flight, t.airstrip,
                                                   t.flight_airstrip)


def batch_id(requests: DataFrame) -> str:
    """A stable id for a batch of requests, by all of their columns: a corrected batch is another batch."""
    row = requests.agg(F.bit_xor(F.xxhash64(*requests.columns)).alias("h"), F.count(F.lit(1)).alias("n")).first()
    return hashlib.sha1(f"{row['h']}:{row['n']}".encode()).hexdigest()[:16]


def _table_copy(spark: SparkSession, root: str, name: str, stored: DataFrame) -> str:
    """The stored table that batches append to: the same folder for the same source table, another once its rows change."""
    source = hashlib.sha1(f"{root.rstrip('/')}/{name}:{batch_id(stored)}".encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/assigned-{source}"


def _run_batch(spark: SparkSession, stored: DataFrame, name: str, requests: DataFrame, out: str, assign, rows) -> DataFrame:
    """Handle a batch of requests once and append what it assigns to the table under ``out/name``.

    The table holds the original rows in one part and each batch's in another.
    A part is written whole or not at all, so a rerun, also after a stop,
    finds the parts that are done and adds only the missing ones.
    """
    batch, table = batch_id(requests), f"{out}/{name}"
    if not completed(spark, f"{table}/part=original"):
        write_table(stored, f"{table}/part=original")
    outcomes = f"{out}/outcomes/{name}-{batch}"
    if not completed(spark, outcomes):
        current = spark.read.schema(stored.schema).parquet(f"{table}/part=*")
        write_table(assign(current), outcomes)
    result = spark.read.parquet(outcomes)
    if not completed(spark, f"{table}/part={batch}"):
        write_table(rows(result.filter(F.col("outcome") == "assigned")).select(*stored.columns), f"{table}/part={batch}")
    return result


def controller_assignment_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Controllers for all controller requests in call order, appended to the stored crew table.

    The table is ``flight_employee`` under ``out``, by default a folder in the
    session's shared storage that belongs to ``root`` and its crew rows. Running a
    batch again appends nothing and returns the same outcomes.
    """
    t = Tables(spark, root)
    return _run_batch(
        spark, t.flight_employee, "flight_employee", t.assignment_request.filter(F.col("kind") == "controller"),
        out or _table_copy(spark, root, "flight_employee", t.flight_employee),
        lambda crew: asg.assign_controllers_sequential(t.assignment_request, t.flight, t.employee, crew),
        lambda made: made.select("employee_id", "flight_id"))


def landing_strip_assignment_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landing strips for all strip requests in call order, appended to the stored strip links as 'landing'.

    The table is ``flight_airstrip`` under ``out``; reruns work as for controllers.
    """
    t = Tables(spark, root)
    return _run_batch(
        spark, t.flight_airstrip, "flight_airstrip", t.assignment_request.filter(F.col("kind") == "airstrip"),
        out or _table_copy(spark, root, "flight_airstrip", t.flight_airstrip),
        lambda links: asg.assign_landing_airstrips_sequential(t.assignment_request, t.flight, t.airstrip, links),
        lambda made: made.select("airstrip_id", "flight_id", F.lit("landing").alias("usage_type")))
