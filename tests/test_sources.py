"""Readers and writers: CSV exports, typed coercion, ids, appends, snapshots and the position store."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from builders import frame, report
from flightdeck.sources import csv as csvsrc
from flightdeck.sources import ingest as ing
from flightdeck.sources import snapshots as snap
from flightdeck.sources.position_store import PositionStore


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_bare_null_quoted_null_and_odd_text(spark):
    folder = _scratch()
    # made-up export rows for the test: an extra first column, columns out of order, CRLF line ends
    lines = [
        'note,name,country,city,airspace_radius,altitude,longitude,latitude,airport_id',
        '"a, b",NULL,"Россия ","Sochi",NULL,"27","39.956667","43.450000",4',
        '"x","NULL","Ελλάδα","Athens ","50","-5","23.944467","37.936358",5',
        '"say ""hi""","",Österreich,"Wien","","200","16.569722","48.110278",6',
    ]
    with open(os.path.join(folder, "airports.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")
    rows = {r["airport_id"]: r for r in csvsrc.csv_scan(spark, folder, "airport").collect()}
    assert rows[4]["name"] is None and rows[4]["airspace_radius"] is None
    assert rows[4]["country"] == "Россия " and rows[4]["latitude"] == Decimal("43.450000")
    assert rows[5]["name"] == "NULL" and rows[5]["city"] == "Athens " and rows[5]["altitude"] == -5
    assert rows[5]["airspace_radius"] == 50
    assert rows[6]["name"] == "" and rows[6]["country"] == "Österreich"
    assert set(rows[4].asDict()) == {"airport_id", "latitude", "longitude", "altitude", "airspace_radius",
                                     "city", "country", "name"}


def test_conform_rounds_half_away_from_zero_and_nulls_what_does_not_fit(spark):
    df = spark.createDataFrame(
        [("1", "100.5", "55.1234565", "-37.1234565", "5.005", "2020-08-01 10:00:00.123456"),
         ("2", "-100.5", "95.0000004", "1e2", "abc", "not a time"),
         ("4", "1.5e1", "1e3", "1000", "12345.678", "2020-08-01"),
         ("3", "40000", "-90.0000004", "180.0000004", None, None)],
        "airliner_id string, altitude string, latitude string, longitude string, velocity string, time string")
    out = {r["airliner_id"]: r for r in csvsrc.conform_types(df, "airliner_position").collect()}
    assert out[1]["altitude"] == 101 and out[2]["altitude"] == -101 and out[3]["altitude"] is None
    assert out[1]["latitude"] == Decimal("55.123457") and out[1]["longitude"] == Decimal("-37.123457")
    assert out[2]["latitude"] == Decimal("95.000000") and out[2]["longitude"] == Decimal("100.000000")
    assert out[4]["altitude"] == 15 and out[4]["latitude"] is None and out[4]["longitude"] is None
    assert out[4]["velocity"] is None and out[4]["time"] == dt.datetime(2020, 8, 1)
    assert out[1]["velocity"] == Decimal("5.01") and out[2]["velocity"] is None
    assert out[1]["time"] == dt.datetime(2020, 8, 1, 10, 0, 0, 123456) and out[2]["time"] is None
    assert out[3]["latitude"] == Decimal("-90.000000") and out[1]["direction"] is None


def test_surrogate_keys_are_consecutive_in_order(spark):
    rows = [(f, p) for f in (3, 1, 2) for p in (None, 7, 5, 5)]
    df = spark.createDataFrame(rows, "flight_id bigint, passenger_id bigint").repartition(5)
    out = ing.surrogate_keys(df, [F.col("flight_id").asc(), F.col("passenger_id").asc_nulls_last()],
                             start=100000000, out_col="ticket_number", partitions=4).collect()
    got = sorted((r["ticket_number"], r["flight_id"], r["passenger_id"]) for r in out)
    assert [g[0] for g in got] == list(range(100000000, 100000000 + len(rows)))
    order = [(g[1], g[2] if g[2] is not None else 10 ** 9) for g in got]
    assert order == sorted(order)


def test_keyed_update_snapshot_switches_only_when_written(spark):
    base = _scratch()
    df = spark.createDataFrame([(1, "not_free"), (2, "not_free")], "airstrip_id bigint, current_status string")
    table = snap.SnapshotTable(spark, base)
    first = table.write(df)
    changes = spark.createDataFrame([(2, "free"), (0, "free")], "airstrip_id bigint, current_status string")
    second = table.write(snap.keyed_update(table.read(), changes, "airstrip_id"))
    assert first != second and table.current() == second
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "not_free"), (2, "free")]
    assert sorted(tuple(r) for r in spark.read.parquet(first).collect()) == [(1, "not_free"), (2, "not_free")]


def test_append_adds_files_and_keeps_repeats(spark):
    target = _scratch() + "/t"
    rows = spark.createDataFrame([(1, 2, None), (1, 2, None)], "airstrip_id bigint, flight_id bigint, usage_type string")
    rows.write.parquet(target)
    before = set(os.listdir(target))
    snap.append_rows(rows.withColumn("usage_type", F.lit("landing")), target)
    assert before <= set(os.listdir(target))
    assert spark.read.parquet(target).count() == 4


def test_position_store_merge_is_idempotent_and_keeps_tombstones(spark):
    t0 = dt.datetime(2020, 8, 1, 10)
    airliner = frame(spark, "airliner", [dict(airliner_id=1, airport_id=1)])
    good = report(1, t0, 10, 10, 100, 300, "in_flight", t0)
    corrected = report(1, t0, 10, 10, 100, 300, "IN_FLIGHT", t0 + dt.timedelta(minutes=5))
    older = report(1, t0, 10, 10, 100, 300, "in_flight", t0 + dt.timedelta(minutes=1))
    other = report(1, t0 + dt.timedelta(hours=30), 91, 10, 100, 300, "in_flight")
    store = PositionStore(spark, _scratch() + "/positions")
    store.merge(frame(spark, "airliner_position", [good, other]), airliner)
    assert store.read().count() == 1
    store.merge(frame(spark, "airliner_position", [good, other]), airliner)
    assert store.read().count() == 1
    store.merge(frame(spark, "airliner_position", [corrected]), airliner)
    assert store.read().count() == 0
    store.merge(frame(spark, "airliner_position", [older]), airliner)
    assert store.read().count() == 0


def test_ambiguous_resend_rejects_the_key(spark):
    t0 = dt.datetime(2020, 8, 1, 10)
    airliner = frame(spark, "airliner", [dict(airliner_id=1, airport_id=1)])
    a = report(1, t0, 10, 10, 100, 300, "in_flight", t0)
    b = report(1, t0, 10, 10, 100, 301, "in_flight", t0)
    accepted, rejected = ing.telemetry_feed_ingest(frame(spark, "airliner_position", [a, b, a]), airliner)
    assert accepted.count() == 0
    assert [r["rule"] for r in rejected.collect()] == ["ambiguous_resend"]


def test_flight_changes_that_break_the_time_rule_are_rejected(spark):
    t0 = dt.datetime(2020, 8, 1, 10)
    flight = frame(spark, "flight", [
        dict(flight_id=1, airliner_id=1, scheduled_departure_time=t0, scheduled_arrival_time=t0),
        dict(flight_id=2, airliner_id=1, scheduled_departure_time=t0, scheduled_arrival_time=t0)])
    changes = spark.createDataFrame(
        [(1, t0, None), (1, t0 + dt.timedelta(minutes=9), t0 + dt.timedelta(hours=2)), (2, None, t0), (9, t0, None)],
        "flight_id bigint, departure timestamp_ntz, arrival timestamp_ntz")
    flights, rejected = ing.flight_actuals_merge(flight, changes)
    got = {r["flight_id"]: (r["actual_departure_time"], r["actual_arrival_time"]) for r in flights.collect()}
    assert got[1] == (t0 + dt.timedelta(minutes=9), t0 + dt.timedelta(hours=2))
    assert got[2] == (None, None)
    assert sorted((r["flight_id"], r["reason"]) for r in rejected.collect()) == [(2, "flight_times"),
                                                                                  (9, "unknown_flight")]


def test_feed_ingest_rerun_leaves_the_same_store(spark, data_dir):
    from flightdeck.plans import sources as sp
    root = os.path.join(data_dir, "odd")
    store = _scratch() + "/positions"
    first = sorted(map(tuple, sp.telemetry_feed_ingest(spark, root, store).collect()), key=str)
    second = sorted(map(tuple, sp.telemetry_feed_ingest(spark, root, store).collect()), key=str)
    assert first == second
    quarantined = spark.read.parquet(store + "_quarantine")
    assert quarantined.count() == quarantined.dropDuplicates(["airliner_id", "time"]).count()


def test_line_breaks_inside_quotes_in_files_of_many_splits(spark):
    # Made-up lists whose remarks hold quotes, commas and every kind of line break.
    folder, want = _scratch(), {}
    for part in range(3):
        with open(os.path.join(folder, f"list-{part}.csv"), "w", encoding="utf-8", newline="") as out:
            out.write("remark,ticket_number,lastname\r\n")
            for i in range(400):
                remark = ["plain", 'says "hi",\nand\r\nNULL', "\n" * 9, "", None, '"', "NULL", "a\rb", "x\r\n" * 60, " é "][(i * 7 + part) % 10]
                number = part * 1000 + i
                want[str(number)] = (remark, "L,\n1" if i % 3 else None)
                quoted = ["NULL" if v is None else '"' + v.replace('"', '""') + '"' for v in want[str(number)]]
                out.write(f"{quoted[0]},{number},{quoted[1]}\r\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for splits in (size, "999"):
        try:
            spark.conf.set("spark.sql.files.maxPartitionBytes", splits)
            got = csvsrc.read_text_fields(spark, folder).collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        assert len(got) == len(want) and {r.ticket_number: (r.remark, r.lastname) for r in got} == want


def test_records_of_many_lines_are_joined_where_they_are_read(spark):
    # A made-up list whose remarks span lines, read in batches that end inside of records.
    folder = _scratch()
    want = {str(i): 'says "hi",\r\n' + "\n" * (i % 23) + str(i) for i in range(500)}
    with open(os.path.join(folder, "list.csv"), "w", encoding="utf-8", newline="") as out:
        out.write("remark,ticket_number\r\n")
        for number, remark in want.items():
            out.write('"' + remark.replace('"', '""') + f'",{number}\r\n')
    sizes = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7", "spark.sql.files.maxPartitionBytes": "4000"}
    before = {key: spark.conf.get(key) for key in sizes}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        fields = csvsrc.read_text_fields(spark, folder)
        got = {r.ticket_number: r.remark for r in fields.collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == want
    # Windows number the splits of a file, never its lines: those would have to be shuffled and sorted.
    windows = [node for node in fields._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window [" in node]
    assert windows and not [node for node in windows if "line#" in node]
