"""Counting by time: how many flights are near a moment on the same strip.

"Flights on this strip within 30 minutes of that time" is a range predicate.
Joining flights with flights would make a row for every pair that is near each
other, which grows with the square of a strip's traffic.  The count is taken as a
running sum instead: each flight enters and leaves the count at known times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def epoch_seconds(c: str | Column) -> Column:
    """Seconds since 1970 of a wall-clock time, whatever the session's time zone."""
    col = F.col(c) if isinstance(c, str) else c
    day = F.unix_date(col.cast("date")).cast("long")
    return day * 86400 + F.hour(col) * 3600 + F.minute(col) * 60 + F.second(col)


def elapsed_seconds(start: str, end: str) -> Column:
    """Seconds from one wall-clock time to another, as a decimal that keeps microseconds."""
    gap = F.col(end) - F.col(start)
    day, hour, minute, second = (F.extract(F.lit(part), gap) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return day.cast("long") * 86400 + hour * 3600 + minute * 60 + second


def bucket_of(c: str | Column, width_s: int) -> Column:
    return F.floor(epoch_seconds(c) / F.lit(width_s)).cast("long")


def flights_near(links: DataFrame, minutes: int) -> DataFrame:
    """When each strip link makes its flight count: from ``minutes`` before to ``minutes`` after its arrival or departure.

    ``links`` has airstrip_id and the flight's two scheduled times, one row per strip and
    flight.  Returns spans (airstrip_id, start, end, weight).  Where both times are
    near, a third span takes back the second count.
    """
    band = F.expr(f"INTERVAL {minutes} MINUTES")
    arrival, departure = F.col("scheduled_arrival_time"), F.col("scheduled_departure_time")
    span = lambda first, last, weight: F.struct((last - band).alias("start"), (first + band).alias("end"), F.lit(weight).alias("weight"))
    both = F.when(arrival.isNotNull() & departure.isNotNull(), span(F.least(arrival, departure), F.greatest(arrival, departure), -1))
    spans = F.explode(F.array(span(arrival, arrival, 1), span(departure, departure, 1), both))
    return links.select("airstrip_id", spans.alias("s")).select("airstrip_id", "s.*").filter(F.col("start") <= F.col("end"))


def count_spans(probes: DataFrame, spans: DataFrame, resource: str, time: str, out: str) -> DataFrame:
    """Add to each probe the weight of its resource's spans that hold its time, both ends included.

    A span adds its weight at its start and takes it away after its end, so the
    answer is a running sum at the probe's time, and no probe meets a span.  The
    sums run per resource and day, with what earlier days leave added on, so a busy
    resource takes a task for each of its days.
    """
    change = lambda at, turn, step: F.struct(F.col(at).alias("at"), F.lit(turn).alias("turn"), step.alias("step"))
    changes = F.explode(F.array(change("start", 0, F.col("weight")), change("end", 2, -F.col("weight"))))
    rows = spans.select(resource, changes.alias("c")).select(resource, "c.*").unionByName(
        probes.select(resource, F.col(time).alias("at"), F.lit(1).alias("turn"), F.lit(0).alias("step"),
                      F.struct(*probes.columns).alias("probe")), allowMissingColumns=True)
    rows = rows.withColumn("day", F.to_date("at"))
    earlier = Window.partitionBy(resource).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(resource, "day").agg(F.sum("step").alias("total")).select(
        resource, "day", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    until = Window.partitionBy(resource, "day").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.withColumn("here", F.sum("step").over(until)).filter(F.col("probe").isNotNull())
    joined = summed.join(days.withColumnRenamed(resource, "_resource").withColumnRenamed("day", "_day"),
                         (F.col(resource) == F.col("_resource")) & F.col("day").eqNullSafe(F.col("_day")))
    return joined.select("probe.*", (F.col("here") + F.col("before")).cast("long").alias(out))


def strip_schedule(flight: DataFrame, flight_airstrip: DataFrame) -> DataFrame:
    """Every strip link of a known flight with the flight's scheduled times; repeated links and flights count once."""
    times = flight.select("flight_id", "scheduled_arrival_time", "scheduled_departure_time").dropDuplicates(["flight_id"])
    return flight_airstrip.select("airstrip_id", "flight_id").distinct().join(times, "flight_id")
