"""Settling the telemetry feed: repeats, corrected re-sends and the latest report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION_COLUMNS = ("airliner_id", "altitude", "latitude", "longitude", "time",
                    "direction", "pitch", "velocity", "status", "received_at")


def settle_reports(positions: DataFrame) -> DataFrame:
    """One report per (airliner_id, time): the one received last.

    Runs as a partial and a final aggregate, so repeats collapse before the
    shuffle and a hot aircraft spreads across tasks by report time.  Rows
    received at the same instant are ordered by their remaining columns,
    which makes the choice deterministic.
    """
    cols = [c for c in positions.columns if c not in ("airliner_id", "time", "received_at")]
    packed = F.struct(F.col("received_at"), *[F.col(c) for c in cols])
    settled = positions.groupBy("airliner_id", "time").agg(F.max(packed).alias("_r"))
    return settled.select(*[F.col(c) if c in ("airliner_id", "time") else F.col("_r")[c].alias(c)
                            for c in positions.columns])


def latest_report(positions: DataFrame) -> DataFrame:
    """Each aircraft's report with the greatest time, then the latest received_at.

    A grouped max over a struct: map-side partial aggregation keeps the hot
    aircraft from landing on one task.
    """
    cols = [c for c in positions.columns if c not in ("airliner_id", "time", "received_at")]
    packed = F.struct(F.col("time"), F.col("received_at"), *[F.col(c) for c in cols])
    latest = positions.groupBy("airliner_id").agg(F.max(packed).alias("_r"))
    return latest.select(*[F.col(c) if c == "airliner_id" else F.col("_r")[c].alias(c)
                           for c in positions.columns])

