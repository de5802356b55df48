"""Headed CSV exports, typed to the declared schema.

Exports write a bare ``NULL`` for null while a quoted ``"NULL"`` is text.
Spark's CSV reader maps both to null, so each record first gets its bare NULL
tokens replaced by a control character (quoted fields are matched first and
kept as they are), and Spark's own CSV parser then reads the fields with that
character as the null marker.  Columns are matched by header name.

Quoted text may hold line breaks.  Where a record ends depends on all quotes
before, yet a large file is still read in many splits: every split counts its
quotes, the counts are carried on from split to split, and each split then joins
its own lines to records. Only records that reach over a split's end are shuffled.
"""

from __future__ import annotations

import csv as _pycsv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.schema import SCHEMAS

NULL_MARK = "\u0001"
# A quoted field (kept as group 1) or a bare NULL token between separators.
# A doubled quote ends one quoted run and begins the next, so no pattern repeats an alternation.
_BARE_NULL = r'("[^"]*+")|(?<=^|,)NULL(?=,|$)'


def _header_names(line: str) -> list[str]:
    return next(_pycsv.reader([line]))


def _whole_records(batches):
    """Join lines to records; the lines begin and end with a whole record."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    held = []  # the lines so far of a record that goes on in the next batch
    for batch in batches:
        lines = batch.column(0)
        quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) + bool(held)
        ends = np.flatnonzero(quotes % 2 == 0) + 1
        if not len(ends):
            held.append(lines)
            continue
        before = sum(map(len, held))
        bounds = pa.array(np.concatenate([[0], before + ends]), pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(bounds, pa.concat_arrays([*held, lines])), "\n")
        yield pa.record_batch({"value": joined})
        held = [lines.slice(ends[-1])] if ends[-1] < len(lines) else []
    if held:
        raise RuntimeError("the CSV files were split in another way, or changed, while they were read")


def records(lines: DataFrame) -> DataFrame:
    """The CSV records, as the column value, of a file's lines as Spark reads them with the line separator LF.

    A line break inside quotes belongs to its record and stays as it was; the one
    that ends a record goes.  A quote that is never closed takes the rest of its file.
    """
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    rows = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                        F.monotonically_increasing_id().alias("line"))
    ended = F.regexp_replace("value", "\r$", "")
    if lines.filter(quotes % 2 == 1).isEmpty():
        return lines.select(ended.alias("value"))
    # One row per split: its first and last line that close or open a quoted text, and whether it starts and ends in one.
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = rows.withColumn("odd", F.when(quotes % 2 == 1, F.col("line"))).groupBy("file", "split").agg(
        F.count("odd").alias("odds"), F.coalesce(F.min("odd"), F.max("line")).alias("closes"), F.max("odd").alias("opens"))
    splits = splits.withColumn("carried", F.coalesce(F.sum("odds").over(before), F.lit(0)))
    splits = splits.select("file", "split", "closes", "opens", (F.col("carried") % 2 == 1).alias("starts_open"),
                           ((F.col("carried") + F.col("odds")) % 2 == 1).alias("ends_open"))
    began = F.when(F.col("ends_open") & F.col("opens").isNotNull(), F.col("split"))
    splits = splits.withColumn("began", F.last(began, ignorenulls=True).over(before))
    # Only a record that reaches over the end of a split is gathered, under the split it began in; all others are joined where they are read.
    rows = rows.join(F.broadcast(splits), ["file", "split"], "left").withColumn(
        "record", F.when(F.col("starts_open") & (F.col("line") <= F.col("closes")), F.col("began"))
        .when(F.col("ends_open") & (F.col("line") >= F.col("opens")), F.col("split")))
    inside = rows.filter("record IS NULL").select("value").mapInArrow(_whole_records, "value string")
    across = rows.filter("record IS NOT NULL").groupBy("file", "record").agg(
        F.sort_array(F.collect_list(F.struct("split", "line", "value"))).alias("lines"))
    return inside.unionByName(across.select(F.array_join("lines.value", "\n").alias("value"))).select(ended.alias("value"))


def read_text_fields(spark: SparkSession, path: str) -> DataFrame:
    """All fields of a headed CSV as strings, named by the header; bare NULL is null.

    The header is the first line of every file.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    header = lines.first()["value"].removesuffix("\r").lstrip("\ufeff")
    names = _header_names(header)
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
    body = records(lines).filter(F.ltrim("value", F.lit("\ufeff")) != F.lit(header)).filter(F.length("value") > 0)
    marked = F.regexp_replace(F.col("value"), _BARE_NULL, "$1" + NULL_MARK)
    # a quoted field keeps itself and gains no marker: strip the marker after quotes
    marked = F.regexp_replace(marked, '(")' + NULL_MARK, "$1")
    parsed = body.select(F.from_csv(marked, schema.simpleString(),
                                    {"nullValue": NULL_MARK, "quote": '"', "escape": '"', "multiLine": "true"}).alias("r"))
    return parsed.select(*[F.col(f"r._c{i}").alias(n) for i, n in enumerate(names)])


def conform_types(df: DataFrame, table: str) -> DataFrame:
    """Coerce loosely typed columns to the declared types of ``table``.

    Numbers round half away from zero to the declared scale (integers to
    whole numbers) before they are narrowed; a value that does not fit its
    type becomes null; declared columns the input lacks are filled with null.
    """
    out = []
    have = set(df.columns)
    for field in SCHEMAS[table].fields:
        name, dtype = field.name, field.dataType
        if name not in have:
            out.append(F.lit(None).cast(dtype).alias(name))
            continue
        c = F.col(name)
        # plain decimal text parses exactly; exponent notation goes through a double
        wide = F.coalesce(c.try_cast(T.DecimalType(38, 12)),
                          c.try_cast(T.DoubleType()).try_cast(T.DecimalType(38, 12)))
        if isinstance(dtype, T.DecimalType):
            out.append(F.round(wide, dtype.scale).try_cast(dtype).alias(name))
        elif isinstance(dtype, (T.ShortType, T.IntegerType, T.LongType)):
            out.append(F.round(wide, 0).try_cast(dtype).alias(name))
        elif isinstance(dtype, T.StringType):
            out.append(c.cast(dtype).alias(name))
        else:
            out.append(c.try_cast(dtype).alias(name))
    return df.select(*out)


def csv_scan(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a headed CSV export of ``table``: columns by name, unknown ones dropped, typed."""
    return conform_types(read_text_fields(spark, path), table)

