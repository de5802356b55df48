"""Ingest and write jobs: CSV exports, the telemetry feed, appends, updates, merges, bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.sources import csv as csvsrc
from flightdeck.sources import ingest as ing
from flightdeck.sources.catalog import Tables, work_dir
from flightdeck.sources.position_store import PositionStore
from flightdeck.sources import snapshots as snap
from flightdeck.schema import TICKET_NUMBER_START


def csv_scan(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a headed CSV export of ``table`` as typed rows."""
    return csvsrc.csv_scan(spark, path, table)


def passenger_list_import(spark: SparkSession, csv_path: str, out: str | None = None) -> DataFrame:
    """Type a passenger list exchanged as CSV, free remarks included, and store it as a table."""
    fields = csvsrc.read_text_fields(spark, csv_path)
    ids = ("ticket_number", "flight_id", "passenger_id")
    text = ("lastname", "firstname", "patronymic", "passport_number", "citizenship")
    typed = fields.select("remark", *(F.col(c).cast("long").alias(c) for c in ids), *text)
    return spark.read.parquet(snap.write_table(typed, out or work_dir(spark, "passenger_list")))


def seed_csv_ingest(spark: SparkSession, csv_path: str, out: str | None = None) -> DataFrame:
    """Type an airport CSV export, keep rows that pass the airport rules, quarantine the rest."""
    out = out or work_dir(spark, "seed_csv_ingest")
    typed = csvsrc.csv_scan(spark, csv_path, "airport")
    accepted, rejected = ing.validate_airports(typed)
    snap.write_table(rejected, f"{out}/quarantine")
    return spark.read.parquet(snap.write_table(accepted, f"{out}/airport"))


def telemetry_feed_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Validate the raw feed and merge it into the stored position table.

    Rejected reports go to ``<store>_quarantine`` with the rule they broke,
    one folder per report date, rewritten on a rerun rather than appended.
    """
    t = Tables(spark, root)
    store = store or work_dir(spark, "positions")
    ps = PositionStore(spark, store)
    rejected = ps.merge(t.airliner_position, t.airliner)
    (rejected.withColumn("report_date", F.to_date("time")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("report_date").parquet(f"{store}_quarantine"))
    return ps.read()


def surrogate_keys(df: DataFrame, start: int = TICKET_NUMBER_START) -> DataFrame:
    """Ticket numbers for rows without one, in (flight_id, passenger_id nulls last) order."""
    return ing.surrogate_keys(df, [F.col("flight_id").asc(), F.col("passenger_id").asc_nulls_last()],
                              start=start, out_col="ticket_number")


def table_append(spark: SparkSession, rows: DataFrame, target: str) -> DataFrame:
    """Append rows to a stored table as new files and read the table back."""
    snap.append_rows(rows, target)
    return spark.read.parquet(target)


def keyed_update(spark: SparkSession, df: DataFrame, changes: DataFrame, key: str,
                 base: str | None = None) -> DataFrame:
    """Apply a keyed change set and publish the result as a new snapshot."""
    base = base or work_dir(spark, "keyed_update")
    table = snap.SnapshotTable(spark, base)
    table.write(snap.keyed_update(df, changes, key))
    return table.read()


def flight_actuals_merge(spark: SparkSession, root: str, changes: DataFrame,
                         base: str | None = None) -> DataFrame:
    """Merge actual-time changes into a new flight snapshot; rejected changes go to a quarantine."""
    base = base or work_dir(spark, "flight_actuals_merge")
    flights, rejected = ing.flight_actuals_merge(Tables(spark, root).flight, changes)
    snap.write_table(rejected, f"{base}/quarantine")
    table = snap.SnapshotTable(spark, f"{base}/flight")
    table.write(flights)
    return table.read()


def flight_bundle_load(spark: SparkSession, root: str, bundles: dict[str, DataFrame],
                       out: str | None = None) -> DataFrame:
    """Load flat bundle frames as new rows of every table; report rows written per table."""
    t = Tables(spark, root)
    out = out or work_dir(spark, "flight_bundle_load")
    new = ing.flight_bundle_load(bundles["flight"], bundles["flight_airstrip"], bundles["airliner_position"],
                                 bundles["flight_employee"], bundles["passenger"], bundles["flight_ticket"],
                                 t.flight, t.passenger, t.flight_ticket)
    frames = []
    for name, df in new.items():
        path = snap.write_table(df, f"{out}/{name}")
        frames.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_written"))
                      .select(F.lit(name).alias("table_name"), "rows_written"))
    report = frames[0]
    for f in frames[1:]:
        report = report.unionByName(f)
    return report
