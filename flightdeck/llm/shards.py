"""A reproducible shuffle of a table into shards, by a keyed permutation of its row numbers.

Rows are numbered in a fixed order. A Feistel network permutes the numbers: it
is a bijection on a power of four, and a number that lands outside the table is
sent through it again until it lands inside (cycle walking). The permuted
number says where a row goes: its shard is the remainder by the number of
shards and its slot the quotient. So any row's place can be computed from its
number alone, shards differ by one row at most and slots have no gaps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import stored, table

ROUNDS = 6


def permute(numbers: np.ndarray, size: int, seed: int) -> np.ndarray:
    """The permuted place of each number in 0..size-1, for numbers in that range."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64(2**half - 1), np.uint64(half)
    keys = np.random.Generator(np.random.PCG64(seed)).integers(0, 2**63, ROUNDS, dtype=np.uint64) | np.uint64(1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & mask
        for key in keys:
            mixed = (right + key) * key
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)  # 2**64 / golden ratio
            left, right = right, left ^ ((mixed >> np.uint64(29)) & mask)
        out[todo] = left << shift | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def permuted(number: Column, size: Column, seed: int) -> Column:
    """``permute`` as a column expression; ``size`` is the same on every row."""

    @F.arrow_udf("long")
    def places(numbers: pa.Array, sizes: pa.Array) -> pa.Array:
        if not len(numbers):
            return pa.array([], pa.int64())
        return pa.array(permute(numbers.to_numpy(zero_copy_only=False), sizes[0].as_py(), seed))

    return places(number, size)


def numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """Add row_number, from 0 in the order of the given columns, and row_count, the number of rows.

    Rows equal in all order columns are numbered in any order. No row leaves
    its range of the order, and only one count per range is gathered.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
                    .sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "ranges")
    counts = sorted(ranged.groupBy("part").agg(F.count(F.lit(1)), F.min("at")).collect())  # one row per range
    firsts, total = [], 0
    for part, rows, least in counts:
        firsts.append((part, total - least))
        total += rows
    shift = df.sparkSession.createDataFrame(firsts, "part int, shift long")
    return (ranged.join(F.broadcast(shift), "part")
            .withColumn("row_number", F.col("at") + F.col("shift")).withColumn("row_count", F.lit(total).cast("long"))
            .drop("part", "at", "shift"))


def shard(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add shard (0 to shards-1) and slot (0, 1, ... in each shard) to every row.

    ``order`` fixes the row numbers; nulls come first and rows equal in it share
    their places in any order. Input columns named part, at, shift, row_number,
    row_count, shard or slot are replaced or dropped.
    """
    df = df.drop("part", "at", "shift", "row_number", "row_count", "shard", "slot")
    place = numbered(df, order).withColumn("place", permuted(F.col("row_number"), F.col("row_count"), seed))
    return (place.withColumn("shard", (F.col("place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("place") / shards).cast("long")).drop("row_number", "row_count", "place"))


def sharded_documents(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Give every document its shard and slot; shards hold equally many rows, one more at most.

    size is the text's length in UTF-8 bytes plus 16, as a record takes it; a
    null text counts as empty. grown_shard is always null: places depend on the
    number of rows, so another shard count moves rows between old shards too.
    """
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard(docs, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
