"""Near-duplicate texts by SimHash fingerprints, found at anchor points.

Comparing every pair of fingerprints is not possible at scale, so pairs meet at
anchors: the codewords of a covering code. The 64 bits are split in two halves;
of two fingerprints that differ in at most 3 bits, one half differs in at most
one. The anchors of a half are the codewords of the (31, 26) Hamming code,
which lie within one bit of every value (covering radius 1). A fingerprint
lives at the anchor nearest to each half and also visits every anchor within
two bits (covering radius plus the half's share of the threshold), 16 of them
at most. So each linked pair meets where one of the two lives, and only
fingerprints that share an anchor are compared. No fingerprint has more than
43,744 others within 3 bits, so the links grow with the fingerprints, not with
the square of a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import stored, table
from flightdeck.llm.components import connected

SEED = 42
HALF_BITS = 31  # bits of each half that choose anchors; the 32nd is only compared


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's SimHash as an unsigned integer: each bit is the majority over its shingles' hashes."""
    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), SEED) for run in runs], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):  # bounded memory for very long texts
        part = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text as a signed 64-bit integer; 0 for a text without words, null included."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        values = np.array([text_fingerprint(t, shingle_words) for t in texts.to_pylist()], np.uint64)
        return pa.array(values.view(np.int64))

    return prints(text)


def _anchors(prints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where each fingerprint lives, and which anchors it visits: columns anchor and fingerprint."""
    half = F.explode(F.array(*(
        F.struct(F.lit(i).cast("long").alias("half"),
                 F.shiftrightunsigned("fingerprint", 32 * i).bitwiseAND(2**HALF_BITS - 1).alias("bits"))
        for i in (0, 1))))
    parts = prints.select("fingerprint", half.alias("h")).select("fingerprint", "h.*")
    # The syndrome is 0 on a codeword, and else the position (from 1) of the bit to flip to reach one.
    syndrome = F.lit(0)
    for b in range(5):
        checked = sum(1 << (i - 1) for i in range(1, HALF_BITS + 1) if i >> b & 1)
        syndrome = syndrome + (F.bit_count(F.col("bits").bitwiseAND(checked)) % 2) * (1 << b)
    parts = parts.withColumn("syndrome", syndrome)
    bit = [0, *(1 << i for i in range(HALF_BITS))]
    homes = F.array(*(F.lit(b).cast("long") for b in bit))
    # Flipping positions i and j with i xor j = syndrome gives a codeword (0 flips nothing).
    visits = F.array(*(F.array(*(F.lit(bit[i] ^ bit[i ^ s]).cast("long") for i in range(32) if s == i == 0 or i < i ^ s))
                       for s in range(32)))
    key = lambda flipped: F.col("bits").bitwiseXOR(flipped) + F.col("half") * 2**HALF_BITS
    home = parts.select(key(homes[F.col("syndrome")]).alias("anchor"), "fingerprint")
    visit = (parts.select("fingerprint", "half", "bits", F.explode(visits[F.col("syndrome")]).alias("flip"))
             .select(key(F.col("flip")).alias("anchor"), F.col("fingerprint").alias("other")))
    return home, visit


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs (a < b) of distinct fingerprints that differ in at most ``max_bits`` bits, 3 at most."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors cover up to 3 differing bits")
    home, visit = _anchors(prints)
    near = (F.col("fingerprint") < F.col("other")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits)
    # Visits are many more rows than the planner expects, so it must not broadcast them.
    return (home.hint("merge").join(visit.hint("merge"), (home["anchor"] == visit["anchor"]) & near)
            .select(F.col("fingerprint").alias("a"), F.col("other").alias("b")).distinct())


def _firsts(rows: DataFrame, max_bits: int) -> DataFrame:
    """For every fingerprint, the first row of its group: the one with the smallest doc_id, then row."""
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    prints = stored(rows.groupBy("fingerprint").agg(F.min(order).alias("least")), "distinct-fingerprints")
    roots = connected(links(prints.select("fingerprint"), max_bits))
    member = (prints.join(roots, prints["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    first = member.groupBy("root").agg(F.min("least").alias("first"))
    return member.select("fingerprint", "root").join(first, "root").select("fingerprint", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id of the group, for every row. Texts without words, null and
    empty ones included, have fingerprint zero and are linked like any other.
    Repeated rows and doc_ids stay as they are; a null doc_id counts only where
    its group has no other. Other input columns are left out.
    """
    rows = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint"), F.lit(0).alias("row"))
    rows = stored(rows, "fingerprints")
    return rows.join(_firsts(rows, max_bits), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def keep_one(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Of each group of near duplicates, the row with the smallest doc_id; all input columns stay.

    Of rows that share that doc_id, repeated ones included, one stays.
    """
    rows = stored(docs.select(
        F.struct(*docs.columns).alias("doc"), "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        F.monotonically_increasing_id().alias("row")), "fingerprinted")
    kept = _firsts(rows.select("doc_id", "fingerprint", "row"), max_bits).select("first.row").distinct()
    return rows.join(kept, "row", "left_semi").select("doc.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint all documents and give each the group of its near duplicates."""
    return near_duplicates(table(spark, root, "documents"))
