"""How many tokens a corpus has, for every context limit at once.

Documents are counted by their encoded length. The histogram is exact and has at
most as many rows as the longest document has tokens, and sums from its long end
answer, for any limit, how many documents reach it and how many tokens remain if
longer documents are cut there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.common import stored, table, vocabulary
from flightdeck.llm.token_files import token_ids

BAND = 1024  # lengths summed together before the sums over all lengths


def length_histogram(lengths: DataFrame) -> DataFrame:
    """The histogram of the column n_tokens, with what each length would give as a context limit.

    Per length: docs; docs_at_least (as long or longer); tokens_at_most (all
    tokens of documents up to this length); tokens_truncated (all tokens if longer
    documents were cut to it); share_at_most (of documents up to this length, so the
    smallest length with 0.5 or more is the median). Null lengths are left out.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("docs"))
    # Stored, as it is read twice below; a filter before this point would compute every length a second time.
    counts = stored(counts, "length-counts").filter(F.col("n_tokens").isNotNull())
    counts = counts.withColumns({"band": F.floor(F.col("n_tokens") / BAND), "tokens": F.col("n_tokens") * F.col("docs")})
    # Sums run inside bands of lengths, and over the few bands; no task sees every length.
    bands = counts.groupBy("band").agg(F.sum("docs").alias("band_docs"), F.sum("tokens").alias("band_tokens"))
    earlier = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = bands.select("band", F.coalesce(F.sum("band_docs").over(earlier), F.lit(0)).alias("docs_before"),
                         F.coalesce(F.sum("band_tokens").over(earlier), F.lit(0)).alias("tokens_before"),
                         F.sum("band_docs").over(everything).alias("all_docs"))
    inside = Window.partitionBy("band").orderBy("n_tokens")
    summed = counts.withColumns({"docs_in": F.sum("docs").over(inside), "tokens_in": F.sum("tokens").over(inside)}).join(bands, "band")
    at_most = F.col("docs_before") + F.col("docs_in")
    tokens = F.col("tokens_before") + F.col("tokens_in")
    return summed.select(
        "n_tokens", "docs", (F.col("all_docs") - at_most + F.col("docs")).alias("docs_at_least"), tokens.alias("tokens_at_most"),
        (tokens + (F.col("all_docs") - at_most) * F.col("n_tokens")).alias("tokens_truncated"),
        (at_most / F.col("all_docs")).alias("share_at_most"))


def document_lengths(spark: SparkSession, root: str) -> DataFrame:
    """The length histogram of all documents, each with its end id; null texts count as empty."""
    ids = token_ids(F.col("text"), vocabulary("word_bpe_49k.json"))
    return length_histogram(table(spark, root, "documents").select((F.octet_length(ids) / 4).cast("long").alias("n_tokens")))
