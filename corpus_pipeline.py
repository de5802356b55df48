"""The corpus pipeline: from raw documents to token ids, one stage after another.

Each stage takes ``(spark, docs, root)``, with ``docs`` as the stage before left
them, and returns the documents it keeps. The last returns their token ids, and
a digest of the text that these decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm import decontaminate, language, piece_codec, quality_rules, simhash
from flightdeck.llm.common import stored, table, vocabulary


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the current quality policy, null and empty texts among them."""
    rows = docs.select("text", F.struct(*docs.columns).alias("doc"))
    return quality_rules.ledger(rows).filter(quality_rules.passes()).select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which no language is found; if no labelled ones teach any language, those without letters."""
    model = language.fit_documents(docs)
    if not model["languages"]:
        return docs.filter(language.has_letters(F.col("text")))
    return docs.filter(language.identify(F.col("text"), spark, model)["lang_pred"] != language.UNKNOWN)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest doc_id, and one row of equal ids."""
    return simhash.keep_one(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents contaminated with benchmark items; texts without words, null included, are not."""
    return decontaminate.drop_contaminated(docs, table(spark, root, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode what is left and decode it again: doc_id, token ids with the end id, and the SHA-256 of the decoded text."""
    coded = piece_codec.encode_documents(docs, vocabulary("piece_bpe_32k.model"))
    return coded.select("doc_id", "ids", F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", quality),
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", no_benchmarks),
    ("token encoding and decoding", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages on the documents table; each stage's result is stored before the next begins."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
