"""Deleting records along the declared references.

Cascading references remove descendants, set-null references keep the child
and drop its reference, and no-action references block the whole delete.
Removed keys are collected table by table in dependency order with
semi-joins, so each step touches only the keys reached so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.keys import row_key
from flightdeck.sources.catalog import Tables

# Tables an airport delete reaches, in dependency order.
AIRPORT_DELETE_TABLES = ("airport", "airstrip", "hangar", "airliner", "employee", "flight",
                         "flight_airstrip", "flight_employee", "flight_ticket", "airliner_position")


def _ids(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct()


def removed_rows(t: Tables, airport_ids: DataFrame) -> dict[str, DataFrame]:
    """The rows each cascading table loses when the airports are deleted (repeats kept)."""
    ap = airport_ids.select("airport_id").distinct()
    airport = t.airport.join(ap, "airport_id", "left_semi")
    airliner = t.airliner.join(ap, "airport_id", "left_semi")
    airstrip = t.airstrip.join(ap, "airport_id", "left_semi")
    hangar = t.hangar.join(ap, "airport_id", "left_semi")
    al = _ids(airliner, "airliner_id")
    positions = t.airliner_position.join(al, "airliner_id", "left_semi")
    flight = t.flight.join(al, "airliner_id", "left_semi")
    fl = _ids(flight, "flight_id")
    ticket = t.flight_ticket.join(fl, "flight_id", "left_semi")
    st = _ids(airstrip, "airstrip_id")
    fa = t.flight_airstrip
    # A strip link reached through its flight or its strip is removed once.
    fa_removed = fa.join(fl.withColumn("_by_flight", F.lit(True)), "flight_id", "left") \
        .join(st.withColumn("_by_strip", F.lit(True)), "airstrip_id", "left") \
        .filter(F.col("_by_flight") | F.col("_by_strip")) \
        .select(*fa.columns)
    return {"airport": airport, "airliner": airliner, "airstrip": airstrip, "hangar": hangar,
            "airliner_position": positions, "flight": flight, "flight_ticket": ticket,
            "flight_airstrip": fa_removed}


def delete_cascade(t: Tables, airport_ids: DataFrame) -> DataFrame:
    """Every row key removed by deleting the airports and their cascading descendants."""
    frames = [df.select(F.lit(name).alias("table_name"), row_key(name, df).alias("row_key"))
              for name, df in removed_rows(t, airport_ids).items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def delete_set_null(t: Tables, airport_ids: DataFrame, passenger_filter: Column | None = None) -> DataFrame:
    """Child rows kept with a nulled reference: employees of deleted airports, and tickets of
    deleted passengers (those whose passenger_id satisfies ``passenger_filter``)."""
    ap = airport_ids.select("airport_id").distinct()
    emp = t.employee.join(ap, "airport_id", "left_semi").select(
        F.lit("employee").alias("table_name"), F.col("employee_id").cast("string").alias("row_key"),
        F.col("airport_id").alias("old_id"))
    out = emp
    if passenger_filter is not None:
        tk = t.flight_ticket.filter(F.col("passenger_id").isNotNull() & passenger_filter).select(
            F.lit("flight_ticket").alias("table_name"),
            F.col("ticket_number").cast("string").alias("row_key"),
            F.col("passenger_id").alias("old_id"))
        out = out.unionByName(tk)
    return out.distinct()


def delete_blockers(t: Tables, airport_ids: DataFrame) -> DataFrame:
    """Crew rows on flights that the delete would remove; any row blocks the delete."""
    ap = airport_ids.select("airport_id").distinct()
    al = t.airliner.join(ap, "airport_id", "left_semi").select("airliner_id").distinct()
    fl = t.flight.join(al, "airliner_id", "left_semi").select("flight_id").distinct()
    fe = t.flight_employee.join(fl, "flight_id", "left_semi").select("employee_id", "flight_id").distinct()
    return fe.select(F.lit("flight_employee").alias("table_name"),
                     row_key("flight_employee", fe).alias("row_key"))


def _marked(t: Tables, airport_ids: DataFrame) -> dict[str, DataFrame]:
    """Every table with ``_gone`` (the row is removed) and ``_null`` (its reference is nulled)."""
    ap = airport_ids.select("airport_id").distinct()
    hit_ap = ap.withColumn("_hit", F.lit(True))
    al = t.airliner.join(ap, "airport_id", "left_semi").select("airliner_id").distinct() \
        .withColumn("_hit", F.lit(True))
    fl = t.flight.join(al.select("airliner_id"), "airliner_id", "left_semi").select("flight_id") \
        .distinct().withColumn("_hit_f", F.lit(True))
    st = t.airstrip.join(ap, "airport_id", "left_semi").select("airstrip_id").distinct() \
        .withColumn("_hit_s", F.lit(True))
    no = F.lit(False)

    def by(df, keys, marker, flag="_hit"):
        return df.join(marker, keys, "left").withColumn("_gone", F.coalesce(F.col(flag), no)).drop(flag)

    m = {
        "airport": by(t.airport, "airport_id", hit_ap),
        "airstrip": by(t.airstrip, "airport_id", hit_ap),
        "hangar": by(t.hangar, "airport_id", hit_ap),
        "airliner": by(t.airliner, "airport_id", hit_ap),
        "flight": by(t.flight, "airliner_id", al),
        "airliner_position": by(t.airliner_position, "airliner_id", al),
        "flight_ticket": by(t.flight_ticket, "flight_id", fl, "_hit_f"),
        "flight_employee": t.flight_employee.withColumn("_gone", no),
    }
    fa = t.flight_airstrip.join(fl, "flight_id", "left").join(st, "airstrip_id", "left")
    m["flight_airstrip"] = fa.withColumn(
        "_gone", F.coalesce(F.col("_hit_f"), no) | F.coalesce(F.col("_hit_s"), no)).drop("_hit_f", "_hit_s")
    emp = t.employee.join(hit_ap, "airport_id", "left")
    m["employee"] = emp.withColumn("_null", F.coalesce(F.col("_hit"), no)).drop("_hit").withColumn("_gone", no)
    for name in m:
        if "_null" not in m[name].columns:
            m[name] = m[name].withColumn("_null", no)
    return m


def apply_airport_delete(t: Tables, airport_ids: DataFrame) -> dict[str, DataFrame]:
    """The new content of every table after an unblocked delete."""
    new = {}
    for name, df in _marked(t, airport_ids).items():
        cols = t.get(name).columns
        kept = df.filter(~F.col("_gone"))
        new[name] = kept.select(*[F.when(F.col("_null"), F.lit(None).cast("bigint")).otherwise(F.col(c)).alias(c)
                                  if (name == "employee" and c == "airport_id") else F.col(c) for c in cols])
    return new


def airport_delete_report(t: Tables, airport_ids: DataFrame, blocked: bool) -> DataFrame:
    """Per table: rows before and after, rows whose reference is nulled, and the block flag.

    Each table is counted in one aggregate over its marked rows.
    """
    marked = _marked(t, airport_ids)
    frames = []
    for name in AIRPORT_DELETE_TABLES:
        agg = marked[name].agg(
            F.count(F.lit(1)).alias("rows_before"),
            F.sum(F.when(F.col("_gone"), 1).otherwise(0)).alias("_g"),
            F.sum(F.when(F.col("_null"), 1).otherwise(0)).alias("_n"))
        gone = F.lit(0) if blocked else F.coalesce(F.col("_g"), F.lit(0))
        nulled = F.lit(0) if blocked else F.coalesce(F.col("_n"), F.lit(0))
        frames.append(agg.select(F.lit(name).alias("table_name"), F.col("rows_before").cast("long"),
                                 (F.col("rows_before") - gone).cast("long").alias("rows_after"),
                                 nulled.cast("long").alias("rows_nulled"),
                                 F.lit(blocked).alias("blocked")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _asked(requests: DataFrame, table: str, key: str) -> DataFrame:
    return requests.filter(F.col("table_name") == table).select("table_name", "record_id", F.col("record_id").alias(key)).distinct()


def requested_flights(t: Tables, requests: DataFrame) -> DataFrame:
    """The flights that each request (table_name, record_id) for an aircraft or a flight would remove."""
    flights = t.flight.select("flight_id", "airliner_id").distinct()
    columns = ["table_name", "record_id", "flight_id"]
    return (flights.join(_asked(requests, "airliner", "airliner_id"), "airliner_id").select(*columns)
            .unionByName(flights.join(_asked(requests, "flight", "flight_id"), "flight_id").select(*columns)).distinct())


def request_blockers(t: Tables, requests: DataFrame) -> DataFrame:
    """The crew rows that forbid a request: they name its employee, or a flight that it would remove."""
    crew = t.flight_employee.select("employee_id", "flight_id").distinct()
    columns = ["table_name", "record_id", "employee_id", "flight_id"]
    return (crew.join(requested_flights(t, requests), "flight_id").select(*columns)
            .unionByName(crew.join(_asked(requests, "employee", "employee_id"), "employee_id").select(*columns)))


def judge_requests(t: Tables, requests: DataFrame, blockers: DataFrame) -> DataFrame:
    """Per request, judged alone: whether it is blocked, and how many rows it removes and leaves without a reference."""
    def rows(df: DataFrame, table: str, key: str, nulled: bool = False) -> DataFrame:
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).join(_asked(requests, table, key), key)
        return counts.select("table_name", "record_id", (F.lit(0) if nulled else F.col("_n")).cast("long").alias("removed"),
                             (F.col("_n") if nulled else F.lit(0)).cast("long").alias("nulled"))

    of_flight = t.flight.select("flight_id").unionByName(t.flight_ticket.select("flight_id")) \
        .unionByName(t.flight_airstrip.select("flight_id")).groupBy("flight_id").agg(F.count(F.lit(1)).alias("removed"))
    parts = requested_flights(t, requests).join(of_flight, "flight_id") \
        .select("table_name", "record_id", "removed", F.lit(0).cast("long").alias("nulled"))
    for part in (rows(t.airliner, "airliner", "airliner_id"), rows(t.airliner_position, "airliner", "airliner_id"),
                 rows(t.airstrip, "airstrip", "airstrip_id"), rows(t.flight_airstrip, "airstrip", "airstrip_id"),
                 rows(t.passenger, "passenger", "passenger_id"), rows(t.employee, "employee", "employee_id"),
                 rows(t.flight_ticket, "passenger", "passenger_id", nulled=True)):
        parts = parts.unionByName(part)
    key = ["table_name", "record_id"]
    totals = parts.groupBy(*key).agg(F.sum("removed").alias("removed"), F.sum("nulled").alias("nulled"))
    judged = (requests.select(*key).distinct().join(totals, key, "left")
              .join(blockers.select(*key).distinct().withColumn("_blocked", F.lit(True)), key, "left"))
    blocked = F.coalesce("_blocked", F.lit(False))
    count = lambda c: F.when(blocked, F.lit(0)).otherwise(F.coalesce(c, F.lit(0))).cast("long")
    return judged.select(*key, blocked.alias("blocked"), count("removed").alias("rows_removed"), count("nulled").alias("rows_nulled"))


def apply_requests(t: Tables, granted: DataFrame) -> dict[str, DataFrame]:
    """The new content of every table that the granted requests can change."""
    def without(df: DataFrame, table: str, key: str) -> DataFrame:
        return df.join(_asked(granted, table, key).select(key), key, "left_anti").select(*df.columns)

    flights = requested_flights(t, granted).select("flight_id").distinct()
    ticket, links = (df.join(flights, "flight_id", "left_anti").select(*df.columns) for df in (t.flight_ticket, t.flight_airstrip))
    gone = _asked(granted, "passenger", "passenger_id").select("passenger_id", F.lit(True).alias("_gone"))
    ticket = ticket.join(gone, "passenger_id", "left").withColumn("passenger_id", F.when(F.col("_gone").isNull(), F.col("passenger_id")))
    return {"airliner": without(t.airliner, "airliner", "airliner_id"),
            "airliner_position": without(t.airliner_position, "airliner", "airliner_id"),
            "flight": t.flight.join(flights, "flight_id", "left_anti").select(*t.flight.columns),
            "flight_ticket": ticket.select(*t.flight_ticket.columns),
            "flight_airstrip": without(links, "airstrip", "airstrip_id"),
            "airstrip": without(t.airstrip, "airstrip", "airstrip_id"),
            "passenger": without(t.passenger, "passenger", "passenger_id"),
            "employee": without(t.employee, "employee", "employee_id"),
            "flight_employee": t.flight_employee}
