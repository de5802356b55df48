"""Writing tables: plain writes, appends, keyed updates and snapshot switching.

Parquet has no UPDATE, so a change produces a new snapshot in a new folder.
Readers find the live snapshot through a small pointer file that is written
only after every file of the snapshot is complete, so a failed or retried
job never exposes half a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_CURRENT"


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Append rows as new files; existing files are not rewritten."""
    return write_table(df, path, mode="append", partition_by=partition_by)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: to a side file, then rename over the target."""
    fs, target, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + "." + uuid.uuid4().hex + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    # One rename that replaces the target, so the old text stays until the new one is in place.
    gateway = spark.sparkContext._gateway
    options = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    replace = gateway.new_array(options, 1)
    replace[0] = options.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(tmp), fs.makeQualified(target), replace)


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, target, jvm = _fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def exists(spark: SparkSession, path: str) -> bool:
    fs, target, _ = _fs(spark, path)
    return bool(fs.exists(target))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a stored table is a folder of files rather than one file."""
    fs, target, _ = _fs(spark, path)
    return bool(fs.getFileStatus(target).isDirectory())


def completed(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder has finished; one that was stopped leaves the folder without its mark."""
    return exists(spark, f"{path}/_SUCCESS")


class SnapshotTable:
    """A table stored as immutable snapshots under ``base`` with a live pointer."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def current(self) -> str | None:
        name = _read_text(self.spark, f"{self.base}/{POINTER}")
        return f"{self.base}/{name}" if name else None

    def read(self) -> DataFrame:
        path = self.current()
        if path is None:
            raise FileNotFoundError(f"no snapshot published under {self.base}")
        return self.spark.read.parquet(path)

    def write(self, df: DataFrame, version: str | None = None,
              partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new snapshot and publish it once it is complete."""
        name = version or f"v-{uuid.uuid4().hex[:12]}"
        path = f"{self.base}/{name}"
        write_table(df, path, partition_by=partition_by)
        _write_text(self.spark, f"{self.base}/{POINTER}", name)
        return path


def publish_together(spark: SparkSession, tables: dict[str, tuple[DataFrame, str]]) -> dict[str, str]:
    """Write several snapshots, then switch all pointers; nothing switches if a write fails."""
    written = {}
    for name, (df, base) in tables.items():
        version = f"v-{uuid.uuid4().hex[:12]}"
        write_table(df, f"{base.rstrip('/')}/{version}")
        written[name] = (base.rstrip("/"), version)
    for name, (base, version) in written.items():
        _write_text(spark, f"{base}/{POINTER}", version)
    return {n: f"{b}/{v}" for n, (b, v) in written.items()}


def publish_set(spark: SparkSession, tables: dict[str, DataFrame], base: str) -> str:
    """Write several tables into one new folder under ``base``, then switch to all of them with one pointer."""
    version = f"v-{uuid.uuid4().hex[:12]}"
    for name, df in tables.items():
        write_table(df, f"{base}/{version}/{name}.parquet")
    _write_text(spark, f"{base}/{POINTER}", version)
    return f"{base}/{version}"


def keyed_update(df: DataFrame, changes: DataFrame, key: str | list[str]) -> DataFrame:
    """Set the change set's columns on rows matched by key; unmatched keys add nothing.

    ``changes`` holds the key and the columns to set, at most one row per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    setc = [c for c in changes.columns if c not in keys]
    ch = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in setc]) \
        .withColumn("_matched", F.lit(True))
    j = df.join(ch, keys, "left")
    return j.select(*[F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                      if c in setc else F.col(c) for c in df.columns])
