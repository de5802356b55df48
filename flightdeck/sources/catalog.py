"""Table catalog: lazy Parquet reads of the operations tables under one root folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from flightdeck.schema import SCHEMAS


class Tables:
    """Lazy accessor for the tables stored as ``<root>/<name>.parquet``.

    Each attribute read builds a fresh scan, so Catalyst prunes columns and
    pushes filters into every use separately.  ``overrides`` replaces a table
    with a DataFrame, which is how jobs run against a new snapshot or a test
    builds its own rows.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._overrides = dict(overrides or {})

    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError("no root folder for table %r" % name)
        return f"{self.root}/{name}.parquet"

    def get(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return self.spark.read.parquet(self.path(name))

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._overrides)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, from ``spark.checkpoint.dir`` or the context."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return base.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new folder for this run in shared storage, for snapshots, quarantines and stream checkpoints."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"
