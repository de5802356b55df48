"""Stores and batches after a stop, and results that must not depend on size or session settings."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from unittest import mock

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import frame, minutes, report, tables
from flightdeck.functions.bands import count_spans
from flightdeck.functions.folds import place_flights
from flightdeck.operators.rules import reports_inside_airspace
from flightdeck.plans import assign
from flightdeck.sources import snapshots
from flightdeck.sources.csv import read_text_fields
from flightdeck.sources.position_store import PositionStore


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("store_type", [PositionStore])
def test_first_write_that_was_stopped_is_done_again(spark, store_type):
    path = folder()  # exists, but holds no finished write
    os.makedirs(f"{path}/_temporary/0")
    store = store_type(spark, path)
    rows = frame(spark, "airliner_position", [report(1, minutes(m), 10, 20, 1000, 500, "in_flight") for m in (1, 2)])
    extra = [frame(spark, "airliner", [dict(airliner_id=1, airport_id=1)])] if store_type is PositionStore else []
    assert store.read().count() == 0
    for _ in range(2):  # the second merge brings the same rows
        store.merge(rows, *extra)
        assert store.read().count() == 2


def test_pointer_keeps_the_old_snapshot_until_the_new_one_is_named(spark):
    table = snapshots.SnapshotTable(spark, folder())
    table.write(spark.range(3))
    with mock.patch.object(snapshots, "_write_text", side_effect=OSError("stopped")), pytest.raises(OSError):
        table.write(spark.range(5))
    assert table.read().count() == 3
    table.write(spark.range(5))
    assert table.read().count() == 5


@pytest.mark.parametrize("job, name", [(assign.controller_assignment_batch, "flight_employee"),
                                       (assign.landing_strip_assignment_batch, "flight_airstrip")])
def test_batches_are_appended_to_the_stored_table_once(spark, data_dir, job, name):
    root, out = os.path.join(data_dir, "sf0.01"), folder()
    first = job(spark, root, out).collect()
    before = spark.read.parquet(f"{root}/{name}.parquet").count()
    made = sum(r.outcome == "assigned" for r in first)
    assert made and spark.read.parquet(f"{out}/{name}").count() == before + made
    assert sorted(map(str, job(spark, root, out).collect())) == sorted(map(str, first))
    assert spark.read.parquet(f"{out}/{name}").count() == before + made


def test_default_table_is_kept_until_its_source_changes(spark, data_dir):
    root = folder()
    shutil.copytree(os.path.join(data_dir, "sf0.001"), root, copy_function=shutil.copyfile, dirs_exist_ok=True)
    with mock.patch.object(assign, "write_table", wraps=assign.write_table) as write:
        assign.controller_assignment_batch(spark, root)
        first = write.call_count
        assign.controller_assignment_batch(spark, root)
        assert first == write.call_count == 3
        crew = pq.read_table(f"{root}/flight_employee.parquet")
        pq.write_table(crew.slice(1), f"{root}/flight_employee.parquet")
        spark.catalog.clearCache()
        assign.controller_assignment_batch(spark, root)
        assert write.call_count == 6


def test_a_corrected_batch_is_another_batch(spark):
    rows = [dict(seq=1, kind="controller", airliner_id=1, airport_id=1, requested_at=minutes(1))]
    fixed = [rows[0] | dict(airport_id=2)]
    ids = {assign.batch_id(frame(spark, "assignment_request", r)) for r in (rows, fixed, rows)}
    assert len(ids) == 2


def test_strip_fold_takes_many_requests_at_one_airport():
    n, start = 20_000, dt.datetime(2020, 8, 1)
    loads = [{"scheduled_flights": 0, "airstrip_id": s} for s in range(1, 5)]
    calls = []
    for i in range(n):
        arrival = start + dt.timedelta(minutes=i * 2 % 40_000)
        calls.append({"airport_id": 1, "block": 0, "seq": i, "flight_id": i, "found": True, "loads": loads, "linked": None, "existing_strip": None,
                      "placed_on": None, "scheduled_arrival_time": arrival, "scheduled_departure_time": arrival - dt.timedelta(hours=3)})
    began = dt.datetime.now()
    got = pd.concat(b.to_pandas() for b in place_flights(30)(pa.Table.from_pylist(calls).to_batches(1000)))
    assert (dt.datetime.now() - began).total_seconds() < 60
    assert len(got) == n and set(got["outcome"]) == {"assigned"}
    assert got["airstrip_id"].value_counts().max() < n / 3


def test_counts_ignore_the_time_zone_of_the_session(spark):
    # By the wall clock, across the hour that New York repeats in autumn.
    one, two = dt.datetime(2020, 11, 1, 1, 55), dt.datetime(2020, 11, 1, 2, 5)
    probe = spark.createDataFrame([(1, two)], "strip int, p timestamp_ntz")
    span = spark.createDataFrame([(1, one, two, 1), (1, one, one, 1)], "strip int, start timestamp_ntz, end timestamp_ntz, weight int")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r["n"] for r in count_spans(probe, span, "strip", "p", "n").collect()] == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_report_at_the_pole_is_inside_its_airspace(spark):
    t = tables(spark, airport=[dict(airport_id=1, latitude=89.9, longitude=0, altitude=1, airspace_radius=50, city="c", country="c")],
               airliner_position=[report(1, minutes(1), 90, 12, 1000, 500, "in_flight")])
    assert reports_inside_airspace(t.airliner_position, t.airport).count() == 1


def test_long_quoted_fields_are_read(spark):
    path = folder()
    long = 'x' * 60_000 + '""' * 20_000
    with open(f"{path}/a.csv", "w") as out:
        out.write(f'"id","name"\r\n"1","{long}"\r\n"2",NULL\r\n"3","NULL"\r\n')
    got = {r["id"]: r["name"] for r in read_text_fields(spark, f"{path}/a.csv").collect()}
    assert got == {"1": long.replace('""', '"'), "2": None, "3": "NULL"}
