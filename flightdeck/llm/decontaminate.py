"""Find benchmark passages inside a corpus by winnowed fingerprints.

A passage counts when a document repeats any 13 consecutive words of a
benchmark item, or the whole item if it is shorter. Both sides hash every run of
k words and keep, in each window of w runs, the smallest hash. A span of
w + k - 1 shared words fills a window on both sides and so shares its smallest
hash; with w + k - 1 = 13 no passage can be missed. Shared hashes are joined,
and each hit is extended word by word in both directions, which settles it
exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import stored, table, text_bytes
from flightdeck.llm.word_hashes import BASE, mix, word_hashes

SPAN = 13  # words that must be shared
RUN = 5    # words hashed together, fewer for shorter items

# Lower-cases A-Z; every other byte below 128 that is no digit or letter becomes a blank.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def winnow(words: np.ndarray, text: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Selected hashes of word runs, and the index of the word where each begins.

    ``words`` and ``text`` are as ``word_hashes`` gives them. Every ``span``
    consecutive words of a text hold a selected run. Equal smallest hashes in a
    window are all kept.
    """
    run = min(RUN, span)
    window = span - run + 1
    if len(words) < span:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = len(words) - run + 1
    runs = np.zeros(count, np.uint64)
    for k in range(run):
        runs = runs * np.uint64(BASE) + words[k:k + count]
    runs = mix(runs)
    spans = len(words) - span + 1
    least = runs[:spans].copy()
    for k in range(1, window):
        np.minimum(least, runs[k:k + spans], out=least)
    whole = text[:spans] == text[span - 1:]  # windows inside one text
    chosen = np.zeros(count, bool)
    for k in range(window):
        chosen[k:k + spans] |= whole & (runs[k:k + spans] == least)
    at = np.flatnonzero(chosen)
    return runs[at], at


def fingerprints(text: Column, spans: list[int]) -> Column:
    """Selected runs of each text for every span length: an array of (span, hash, at), at being a word's number."""

    @F.arrow_udf("array<struct<span:int,hash:long,at:int>>")
    def selected(texts: pa.Array) -> pa.Array:
        words, owner = word_hashes(*text_bytes(texts), FOLD)
        first = np.searchsorted(owner, np.arange(len(texts)))
        parts = [(span, *winnow(words, owner, span)) for span in spans]
        at = np.concatenate([p[2] for p in parts])
        order = np.argsort(owner[at], kind="stable")
        at = at[order]
        items = pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.full(len(p[2]), p[0], np.int32) for p in parts])[order]),
             pa.array(np.concatenate([p[1] for p in parts])[order].view(np.int64)),
             pa.array((at - first[owner[at]]).astype(np.int32))], names=["span", "hash", "at"])
        offsets = np.searchsorted(owner[at], np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), items)

    return selected(text)


def extend(words: list[bytes], items: list[dict]) -> tuple[int, list[str]]:
    """How many words lie in shared passages, and which items they come from.

    Each item has its text, the ids it goes by, and its hits: the words where a
    shared run begins in the document (at) and in the item (item_at).
    """
    marked = np.zeros(len(words), bool)
    found = set()
    for item in items:
        other, line, start, end = words_of(item["text"]), None, 0, 0
        for shift, at in sorted((hit["item_at"] - hit["at"], hit["at"]) for hit in item["hits"]):
            if shift != line or at >= end:  # else the run lies in the passage just measured
                line, start, end = shift, at, at
                while end < len(words) and end + shift < len(other) and words[end] == other[end + shift]:
                    end += 1
                while start > 0 and start + shift > 0 and words[start - 1] == other[start + shift - 1]:
                    start -= 1
            if end - start >= min(SPAN, len(other)) and end > start:
                marked[start:end] = True
                found.update(item["item_ids"])
    return int(marked.sum()), sorted(found)


def settled(text: Column, hits: Column) -> Column:
    """A struct of n_words, n_hit and items, from a text and the items it shares runs with."""

    @F.arrow_udf("n_words long, n_hit long, items array<string>")
    def measured(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for one, its_hits in zip(texts.to_pylist(), found.to_pylist()):
            words = words_of(one)
            rows.append((len(words), *(extend(words, its_hits) if its_hits else (0, []))))
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array([r[2] for r in rows], pa.list_(pa.string()))], names=["n_words", "n_hit", "items"])

    return measured(text, hits)


def _same_text() -> list[Column]:
    """Columns that tell texts apart: two hashes and the length."""
    return [F.xxhash64("text").alias("text_a"), F.crc32(F.col("text").cast("binary")).alias("text_b"), F.octet_length("text").alias("text_c")]


def _measured(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document as a struct ``doc``, beside its n_words, n_hit, items and contaminated."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), *_same_text())
    # Equal items are one item with several ids; a number stands for it until its text is needed.
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna(subset=["text"])
             .groupBy("text").agg(F.collect_set("item_id").alias("item_ids")))
    length = F.least(F.size(F.filter(F.split(F.regexp_replace("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " "), " "), lambda w: w != "")), F.lit(SPAN))
    items = stored(items.withColumns({"span": length, "item": F.monotonically_increasing_id()}).filter("span > 0"), "benchmark-items")
    spans = sorted(r["span"] for r in items.select("span").distinct().collect())  # 13 values at most
    if not spans:
        found = rows.withColumn("shared", F.lit(None).cast(
            "array<struct<item_ids:array<string>,text:string,hits:array<struct<at:int,item_at:int>>>>"))
    else:
        item_runs = (items.withColumn("f", F.explode(fingerprints(F.col("text"), spans))).filter("f.span = span")
                     .select("f.hash", "f.span", F.col("f.at").alias("item_at"), "item"))
        doc_runs = (docs.filter(F.col("text").isNotNull()).select(*_same_text(), fingerprints(F.col("text"), spans).alias("f"))
                    .select("text_a", "text_b", "text_c", F.explode("f").alias("f"))
                    .select("text_a", "text_b", "text_c", "f.*"))
        text_key = ["text_a", "text_b", "text_c"]
        hits = (doc_runs.join(stored(item_runs, "benchmark-runs"), ["hash", "span"])
                .groupBy(*text_key, "item").agg(F.collect_set(F.struct("at", "item_at")).alias("hits")))
        shared = (hits.join(items.select("item", "item_ids", "text"), "item")
                  .groupBy(*text_key).agg(F.collect_list(F.struct("item_ids", "text", "hits")).alias("shared")))
        # Hits grow with the corpus, so they are never broadcast.
        found = rows.join(stored(shared, "benchmark-hits").hint("merge"), text_key, "left")
    return found.select("doc", settled(F.col("doc.text"), F.col("shared")).alias("settled")).select("doc", "settled.*").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add to every document n_words, n_hit, items and contaminated.

    n_hit counts the words inside passages shared with an item, items lists
    those items' ids as sorted strings, and a document is contaminated if at
    least one word in twenty is hit. Null texts have no words, and items without
    words match nothing. Items without an id count like others, but are not
    listed. Input columns with one of the new names are replaced. All rows stay,
    repeated ones too.
    """
    new = ("n_words", "n_hit", "items", "contaminated")
    return _measured(docs.drop(*new), benchmark).select("doc.*", *new)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, as they were; null and empty texts stay."""
    return _measured(docs, benchmark).filter(~F.col("contaminated")).select("doc.*")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document's overlap with the benchmark items."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return find_passages(docs, table(spark, root, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
