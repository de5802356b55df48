"""The stored position table, merged by (airliner_id, time) and partitioned by report date.

The store keeps one winner per key: the report received last.  Winners that
break a rule stay in the store as tombstones (``rule`` set), so an older
re-send that arrives later cannot bring a rejected report back.  Readers see
the accepted rows only.

A merge rewrites only the report dates that the new rows touch: it reads
those partitions, settles them together with the new rows, cuts the lineage
with a reliable checkpoint and overwrites exactly those partitions.  Merging
the same rows twice leaves the same store, so a retried batch or a rerun
after a stop neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.schema import SCHEMAS
from flightdeck.sources.ingest import first_failed, position_rules
from flightdeck.sources.snapshots import completed

COLUMNS = list(SCHEMAS["airliner_position"].fieldNames())
PARTITION = "report_date"


def settle_and_check(rows: DataFrame, airliner: DataFrame) -> DataFrame:
    """Settle rows by key and check each winner against the report rules.

    ``rows`` carries the position columns and ``_amb`` (a stored winner that
    was already ambiguous).  One aggregation per key finds, among the rows
    received last, the largest and the smallest by their other columns; when
    they differ, distinct rows share the latest received_at and the key is
    ambiguous.  Both are plain min/max, so repeats collapse map-side.
    """
    others = [c for c in COLUMNS if c not in ("airliner_id", "time", "received_at")]
    late = F.col("received_at").cast("timestamp")
    hi = F.struct(F.col("received_at").alias("r"), *[F.col(c) for c in others])
    lo = F.struct((-F.unix_micros(late)).alias("r"), *[F.col(c) for c in others])
    grouped = rows.groupBy("airliner_id", "time").agg(
        F.max(hi).alias("_w"), F.min(lo).alias("_lo"),
        F.max(F.struct(F.col("received_at").alias("r"), F.col("_amb").alias("a"))).alias("_a"))
    same = F.lit(True)
    for c in others:
        same = same & F.col(f"_w.{c}").eqNullSafe(F.col(f"_lo.{c}"))
    win = grouped.select(
        *[F.col(c) if c in ("airliner_id", "time") else F.col("_w")[c if c != "received_at" else "r"].alias(c)
          for c in COLUMNS],
        (~same | F.col("_a.a")).alias("_ambiguous"))
    known = airliner.select("airliner_id").distinct().withColumn("_known", F.lit(True))
    win = win.join(known, "airliner_id", "left")
    rules = [("ambiguous_resend", ~F.col("_ambiguous"))] + \
        position_rules(F.coalesce(F.col("_known"), F.lit(False)))
    return win.withColumn("rule", first_failed(rules)).drop("_known", "_ambiguous")


class PositionStore:
    """Winners of the telemetry feed under ``path``, partitioned by report date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _all(self) -> DataFrame | None:
        if not completed(self.spark, self.path):
            return None
        return self._stored()

    def _stored(self) -> DataFrame:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["airliner_position"])
        return self.spark.read.schema(f"{columns}, rule string, {PARTITION} date").parquet(self.path)

    def read(self) -> DataFrame:
        """The accepted reports, as the position table."""
        df = self._all()
        if df is None:
            return self.spark.createDataFrame([], SCHEMAS["airliner_position"])
        return df.filter(F.col("rule").isNull()).select(*COLUMNS)

    def merge(self, incoming: DataFrame, airliner: DataFrame) -> DataFrame:
        """Merge raw feed rows; returns the rejected winners of the touched keys."""
        spark = self.spark
        new = incoming.select(*COLUMNS).withColumn("_amb", F.lit(False))
        stored = self._all()
        if stored is not None:
            dates = new.select(F.to_date("time").alias(PARTITION)).distinct()
            old = (stored.join(dates, PARTITION, "left_semi")
                   .select(*COLUMNS, (F.col("rule") == "ambiguous_resend").alias("_amb")))
            rows = old.unionByName(new)
        else:
            rows = new
        merged = settle_and_check(rows, airliner).withColumn(PARTITION, F.to_date("time"))
        if stored is not None:
            # the merge reads the partitions it overwrites: cut the lineage first
            merged = merged.checkpoint(eager=True)
        # The first write replaces whatever a stopped one has left; only a whole write marks the folder.
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "static" if stored is None else "dynamic")
         .partitionBy(PARTITION).parquet(self.path))
        keys = new.select("airliner_id", "time").distinct()
        written = self._stored()
        return written.filter(F.col("rule").isNotNull()).join(keys, ["airliner_id", "time"], "left_semi") \
            .select(*COLUMNS, "rule")
