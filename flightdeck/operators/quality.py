"""Integrity rules as set-level data-quality jobs.

Each check returns violations as (table_name, rule, row_key), one row per
offending key and rule.  A rule that evaluates to null passes, as a CHECK
constraint does.  Row rules of one table run in one scan: the failing rule
names go into an array that is exploded, so a table is read once however
many rules it has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.keys import row_key
from flightdeck.schema import (AIRLINER_STATUSES, AIRSTRIP_STATUSES, EMPLOYEE_TITLES,
                               FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS, USAGE_TYPES)
from flightdeck.sources.catalog import Tables

VIOLATION_COLUMNS = ("table_name", "rule", "row_key")


def fails(predicate: Column) -> Column:
    """True only when the rule is definitely broken (null passes)."""
    return F.coalesce(~predicate, F.lit(False))


def row_rules(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """Violations of several row rules of one table, from one scan (repeated rows repeat)."""
    names = F.array_compact(F.array(*[F.when(fails(pred), F.lit(name)) for name, pred in rules.items()]))
    v = df.select(row_key(table, df).alias("row_key"), F.explode(names).alias("rule"))
    return v.select(F.lit(table).alias("table_name"), "rule", "row_key")


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _usage_ok():
    usage = F.col("usage_type")
    return usage.isNull() | usage.isin(*USAGE_TYPES)


def row_rule_table() -> list[tuple[str, str, str, Column]]:
    """Every row rule as (check, table, rule name, predicate that must hold)."""
    rules: list[tuple[str, str, str, Column]] = []
    for table, cols in REQUIRED_COLUMNS.items():
        rules += [("check_not_null", table, f"not_null:{c}", F.col(c).isNotNull()) for c in cols]
    rules += [
        ("check_ranges", "airport", "airport_altitude", F.col("altitude") < 2000),
        ("check_ranges", "airliner_position", "position_altitude", F.col("altitude") < 20000),
        ("check_ranges", "employee", "employee_age", (F.col("age") > 18) & (F.col("age") < 80)),
    ]
    for table in ("airport", "airstrip", "hangar", "airliner_position"):
        rules += [("check_coordinates", table, "latitude", F.col("latitude").between(-90, 90)),
                  ("check_coordinates", table, "longitude", F.col("longitude").between(-180, 180))]
    arr, dep = F.col("actual_arrival_time"), F.col("actual_departure_time")
    rules += [
        ("check_flight_times", "flight", "flight_times", arr.isNull() | (dep.isNotNull() & (dep < arr))),
        ("check_lengths", "employee", "title_length", F.length("title").between(2, 50)),
        ("check_lengths", "passenger", "passport_length", F.length("passport_number") <= 20),
        ("check_enums", "airliner_position", "position_status", F.col("status").isin(*AIRLINER_STATUSES)),
        ("check_enums", "airstrip", "strip_status", F.col("current_status").isin(*AIRSTRIP_STATUSES)),
        ("check_enums", "flight_airstrip", "usage_type", _usage_ok()),
    ]
    return rules


def run_row_rules(t: Tables, checks: set[str], distinct: bool = True) -> DataFrame:
    """Violations of the chosen checks' row rules, scanning each table once."""
    by_table: dict[str, dict[str, Column]] = {}
    for check, table, rule, pred in row_rule_table():
        if check in checks:
            by_table.setdefault(table, {})[rule] = pred
    out = union_all([row_rules(t.get(table), table, rules) for table, rules in by_table.items()])
    return out.distinct() if distinct else out


def check_not_null(t: Tables) -> DataFrame:
    return run_row_rules(t, {"check_not_null"})


def check_ranges(t: Tables) -> DataFrame:
    return run_row_rules(t, {"check_ranges"})


def check_coordinates(t: Tables) -> DataFrame:
    return run_row_rules(t, {"check_coordinates"})


def check_flight_times(t: Tables) -> DataFrame:
    return run_row_rules(t, {"check_flight_times"})


def check_lengths(t: Tables) -> DataFrame:
    return run_row_rules(t, {"check_lengths"})


def check_enums(t: Tables) -> DataFrame:
    return run_row_rules(t, {"check_enums"})


def check_unique_keys(t: Tables) -> DataFrame:
    """Key values held by two or more rows, with the number of rows holding them."""
    frames = []
    for table, cols in PRIMARY_KEYS.items():
        df = t.get(table)
        dup = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
        frames.append(dup.select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
                                 row_key(table, df).alias("row_key"), "copies"))
    pas = (t.passenger.filter(F.col("passport_number").isNotNull())
           .groupBy("passport_number").agg(F.count(F.lit(1)).alias("copies"))
           .filter(F.col("copies") > 1))
    frames.append(pas.select(F.lit("passenger").alias("table_name"),
                             F.lit("passport_unique").alias("rule"),
                             F.col("passport_number").alias("row_key"), "copies"))
    return union_all(frames)


def orphans(child: DataFrame, table: str, col: str, parent_keys: DataFrame) -> DataFrame:
    """Child rows whose non-null ``col`` has no parent key.

    The distinct reference values are checked first (a partial aggregate,
    small next to the child), and only the missing ones are joined back to
    the child rows to name them.
    """
    refs = child.select(F.col(col).alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()
    missing = refs.join(parent_keys.select(F.col(parent_keys.columns[0]).alias("_ref")),
                        "_ref", "left_anti")
    bad = child.join(missing.withColumnRenamed("_ref", col), col, "left_semi")
    return bad.select(F.lit(table).alias("table_name"), F.lit(f"fk:{table}.{col}").alias("rule"),
                      row_key(table, bad).alias("row_key"))


def check_foreign_keys(t: Tables, distinct: bool = True) -> DataFrame:
    """Rows whose non-null reference has no parent, one row per (table, rule, row key)."""
    frames = []
    for child, col, parent, pcol, _ in FOREIGN_KEYS:
        frames.append(orphans(t.get(child), child, col, t.get(parent).select(pcol)))
    spark = t.spark
    titles = spark.createDataFrame([(x,) for x in EMPLOYEE_TITLES], "title string")
    frames.append(orphans(t.employee, "employee", "title", titles))
    out = union_all(frames)
    return out.distinct() if distinct else out


CHECKS: dict[str, Callable[[Tables], DataFrame]] = {
    "check_not_null": check_not_null,
    "check_ranges": check_ranges,
    "check_coordinates": check_coordinates,
    "check_flight_times": check_flight_times,
    "check_lengths": check_lengths,
    "check_enums": check_enums,
    "check_unique_keys": lambda t: check_unique_keys(t).select(*VIOLATION_COLUMNS),
    "check_foreign_keys": check_foreign_keys,
}


ROW_CHECKS = {"check_not_null", "check_ranges", "check_coordinates", "check_flight_times", "check_lengths",
              "check_enums"}


def integrity_audit(t: Tables) -> DataFrame:
    """Every violation of every rule over all tables, each once.

    All row rules of a table run in one scan; key and reference checks follow.
    """
    parts = [run_row_rules(t, ROW_CHECKS, distinct=False),
             check_unique_keys(t).select(*VIOLATION_COLUMNS),
             check_foreign_keys(t, distinct=False)]
    return union_all(parts).distinct()


def quarantine_bundles(t: Tables) -> DataFrame:
    """Accept or reject each flight with all its child rows; reason is the first failed rule.

    Rules, in order: flight_times, airliner (unknown aircraft), strip (unknown
    strip or bad usage), crew (unknown employee), ticket (unknown passenger).
    """
    flights = t.flight.dropDuplicates(["flight_id"])
    arr, dep = F.col("actual_arrival_time"), F.col("actual_departure_time")
    bad_times = flights.filter(fails(arr.isNull() | (dep.isNotNull() & (dep < arr)))) \
        .select("flight_id", F.lit(1).alias("_r"))
    bad_airliner = flights.join(t.airliner.select("airliner_id"), "airliner_id", "left_anti") \
        .select("flight_id", F.lit(2).alias("_r"))
    fa = t.flight_airstrip.select("flight_id", "airstrip_id", "usage_type").distinct()
    usage = F.col("usage_type")
    bad_usage = fa.filter(fails(usage.isNull() | usage.isin(*USAGE_TYPES))).select("flight_id")
    unknown_strip = fa.join(t.airstrip.select("airstrip_id"), "airstrip_id", "left_anti").select("flight_id")
    bad_strip = bad_usage.unionByName(unknown_strip).select("flight_id", F.lit(3).alias("_r"))
    fe = t.flight_employee.select("flight_id", "employee_id").distinct()
    bad_crew = fe.join(t.employee.select("employee_id"), "employee_id", "left_anti") \
        .select("flight_id", F.lit(4).alias("_r"))
    tk = t.flight_ticket.filter(F.col("passenger_id").isNotNull()).select("flight_id", "passenger_id")
    bad_ticket = tk.join(t.passenger.select("passenger_id"), "passenger_id", "left_anti") \
        .select("flight_id", F.lit(5).alias("_r"))
    first = (union_all([bad_times, bad_airliner, bad_strip, bad_crew, bad_ticket])
             .groupBy("flight_id").agg(F.min("_r").alias("_r")))
    reason = (F.when(F.col("_r") == 1, "flight_times").when(F.col("_r") == 2, "airliner")
              .when(F.col("_r") == 3, "strip").when(F.col("_r") == 4, "crew")
              .when(F.col("_r") == 5, "ticket"))
    return (flights.select("flight_id").join(first, "flight_id", "left")
            .select("flight_id", F.col("_r").isNull().alias("accepted"), reason.alias("reason")))
