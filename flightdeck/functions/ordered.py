"""Ordered look-backs per key that stay parallel when one key is hot.

A window partitioned by aircraft alone sends every report of an aircraft to
one task, and one aircraft may hold a third of the feed.  These helpers
partition the window by ``(key, time bucket)`` instead, so a hot aircraft
spreads over as many tasks as it has buckets, and then repair the first row
of each bucket from a per-bucket summary.  The summary holds one row per
(key, bucket), which is small next to the rows, and it is the only part that
is ordered per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def default_bucket(order_col: str) -> Column:
    """Hour buckets: a month of 30-second reports gives about 120 rows per bucket."""
    return F.date_trunc("hour", F.col(order_col))


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def with_previous(df: DataFrame, key, order: str, cols: Sequence[str],
                  bucket: Column | None = None, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the previous row by ``order``.

    ``order`` must be unique within ``key``.  The first row of a key gets
    nulls, and ``prev_<order>`` tells rows with a previous row apart.
    """
    keys = _keys(key)
    carried = [order] + [c for c in cols if c != order]
    b = bucket if bucket is not None else default_bucket(order)
    data = df.withColumn(BUCKET, b)
    w = Window.partitionBy(*keys, BUCKET).orderBy(order)
    packed = F.struct(*[F.col(c) for c in carried])
    data = data.withColumn("_prev", F.lag(packed, 1).over(w))

    summary = data.groupBy(*keys, BUCKET).agg(F.max(packed).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    summary = summary.select(*keys, BUCKET, F.lag("_last", 1).over(wb).alias("_bucket_prev"))

    out = data.join(summary, on=keys + [BUCKET], how="left")
    prev = F.coalesce(F.col("_prev"), F.col("_bucket_prev"))
    out = out.select(
        *[c for c in df.columns],
        *[prev.getField(c).alias(prefix + c) for c in carried],
    )
    return out


def with_run_start(df: DataFrame, key, order: str, value: str,
                   bucket: Column | None = None, out_col: str = "run_start") -> DataFrame:
    """Add ``run_start``: the ``order`` value where the row's run of equal ``value`` began.

    A run is a maximal stretch of consecutive rows (by ``order`` within
    ``key``) whose ``value`` is equal, null equal to null.  One window pass
    per (key, bucket) finds the starts inside each bucket; a summary row per
    bucket (first row, last row, latest inner start) decides whether a
    bucket's first row starts a run and carries the latest start forward.
    """
    keys = _keys(key)
    b = bucket if bucket is not None else default_bucket(order)
    data = df.withColumn(BUCKET, b)
    w = Window.partitionBy(*keys, BUCKET).orderBy(order)
    data = (data.withColumn("_pv", F.lag(F.col(value)).over(w))
            .withColumn("_po", F.lag(F.col(order)).over(w)))
    inner = F.col("_po").isNotNull() & ~F.col("_pv").eqNullSafe(F.col(value))
    data = data.withColumn("_inner", F.when(inner, F.col(order)))
    data = data.withColumn("_local", F.max("_inner").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    summary = data.groupBy(*keys, BUCKET).agg(
        F.min(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))).alias("_first"),
        F.max(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))).alias("_last"),
        F.max("_inner").alias("_inner_max"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    summary = summary.withColumn("_prev_last", F.lag("_last").over(wb))
    first_starts = F.col("_prev_last").isNull() | ~F.col("_prev_last.v").eqNullSafe(F.col("_first.v"))
    summary = summary.withColumn("_first_start", F.when(first_starts, F.col("_first.o")))
    summary = summary.withColumn("_bucket_start", F.greatest("_first_start", "_inner_max"))
    summary = summary.withColumn("_carried", F.max("_bucket_start").over(
        wb.rowsBetween(Window.unboundedPreceding, -1)))
    summary = summary.select(*keys, BUCKET, "_first_start", "_carried")

    out = data.join(summary, on=keys + [BUCKET], how="left")
    return out.select(*df.columns, F.coalesce("_local", "_first_start", "_carried").alias(out_col))


def runs(df: DataFrame, key, order: str, value: str,
         bucket: Column | None = None) -> DataFrame:
    """Maximal runs of equal ``value``: key, value, run start, last row, row count."""
    keys = _keys(key)
    marked = with_run_start(df, keys, order, value, bucket=bucket)
    return (marked.groupBy(*keys, "run_start")
            .agg(F.max(value).alias(value),
                 F.max(order).alias("run_end"),
                 F.count(F.lit(1)).alias("run_rows")))


def carry_forward(df: DataFrame, key, order: str, value: str, bucket: Column,
                  out_col: str | None = None) -> DataFrame:
    """Add the latest non-null ``value`` at or before each row (by ``order``) within ``key``.

    ``order`` may be a struct column that makes rows unique within a key;
    ``bucket`` must grow with it (for example the hour of its time field).
    """
    keys = _keys(key)
    out_col = out_col or f"last_{value}"
    data = df.withColumn(BUCKET, bucket)
    w = (Window.partitionBy(*keys, BUCKET).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    data = data.withColumn("_local", F.last(F.col(value), ignorenulls=True).over(w))
    tagged = F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("o"), F.col(value).alias("v")))
    summary = data.groupBy(*keys, BUCKET).agg(F.max(tagged).alias("_last"))
    wb = (Window.partitionBy(*keys).orderBy(BUCKET)
          .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(*keys, BUCKET, F.max("_last").over(wb).getField("v").alias("_carried"))
    out = data.join(summary, on=keys + [BUCKET], how="left")
    return out.select(*df.columns, F.coalesce("_local", "_carried").alias(out_col))


def with_sum_before(df: DataFrame, key, order: Sequence[str], value: Column, bucket: Column, out_col: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows by ``order`` within ``key``, 0 for the first.

    ``bucket`` must grow with ``order``.  Rows need a key.
    """
    keys = _keys(key)
    data = df.withColumn(BUCKET, bucket).withColumn("_value", value)
    earlier = (Window.unboundedPreceding, -1)
    inside = F.sum("_value").over(Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(*earlier))
    totals = data.groupBy(*keys, BUCKET).agg(F.sum("_value").alias("_total"))
    carried = F.sum("_total").over(Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(*earlier))
    totals = totals.select(*keys, BUCKET, carried.alias("_carried"))
    out = data.withColumn("_inside", inside).join(totals, on=keys + [BUCKET], how="left")
    return out.select(*df.columns, (F.coalesce("_inside", F.lit(0)) + F.coalesce("_carried", F.lit(0))).alias(out_col))
