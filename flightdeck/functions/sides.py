"""Joins of the large feed with tables of one row per aircraft."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000  # rows of a few numbers each: some 50 MB


def lookup_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``max_rows`` rows.

    The rows are stored once and counted, so the other side of the join, the
    telemetry feed, is only shuffled when the table really is too large to send
    to every executor. Spark then splits the feed's hot aircraft by itself.
    """
    held = df.checkpoint(eager=True)
    return F.broadcast(held) if held.count() <= max_rows else held
