"""Language identification by known words first, and shorter and shorter letter runs for the rest.

A model holds, for every language, the log frequency of each word seen often
enough in labelled texts, and of each run of 1 to 5 characters inside words. A
word that the model knows scores by its own frequencies. An unseen word scores
by its longest runs that the model knows. A text's language is the one with the
largest sum over all its words.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import WordCache, held, stored, table

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")  # letters with their marks, such as vowel signs
LONGEST_RUN = 5
SAMPLE = 2000  # labelled texts per language that a model is fitted on, about
KEEP = 3       # occurrences from which words and runs are kept
UNKNOWN = "und"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def runs_of(word: str, length: int) -> list[str]:
    marked = f"<{word}>"
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


def _counted(batches):
    """Words and letter runs of each batch with their counts per language."""
    for batch in batches:
        words: Counter = Counter()
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            words.update((lang, 0, w) for w in words_of(text))
        runs: Counter = Counter()
        for (lang, _, word), n in words.items():
            for length in range(1, LONGEST_RUN + 1):
                for run in runs_of(word, length):
                    runs[lang, length, run] += n
        both = [*words.items(), *runs.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k, _ in both], pa.string()), pa.array([k[1] for k, _ in both], pa.int32()),
             pa.array([k[2] for k, _ in both], pa.string()), pa.array([n for _, n in both], pa.int64())],
            names=["lang", "length", "run", "n"])


def fit(labelled: DataFrame, sample: int = SAMPLE, keep: int = KEEP) -> dict:
    """Fit a model on rows with text, lang and key.

    ``sample`` bounds the texts per language: of a language with more, those
    with the smallest hashes of ``key`` are taken, in that number on average.
    So the model that is gathered is bounded too. ``keep`` is the number of
    occurrences from which a word or run is part of the model. Rows without a language or a
    text are left out; without any row the model knows no language.
    """
    labelled = labelled.select("lang", "text", "key").dropna()
    texts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not texts:
        return {"languages": [], "words": {}, "runs": {}, "scores": np.zeros((0, 0), np.float32)}
    share = F.create_map(*(F.lit(x) for lang, n in texts.items() for x in (lang, min(1.0, sample / n))))
    place = F.pmod(F.xxhash64("key"), F.lit(2**32)) / 2**32
    chosen = labelled.filter(place < share[F.col("lang")]).select("lang", "text")
    counts = (chosen.mapInArrow(_counted, "lang string, length int, run string, n long")
              .groupBy("length", "run", "lang").agg(F.sum("n").alias("n"))
              .groupBy("length", "run").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n"), F.sum("n").alias("all"))
              .filter(F.col("all") >= keep))
    languages = sorted(texts)
    rows = [(r["length"], r["run"], r["n"]) for r in stored(counts.select("length", "run", "n"), "language-counts").toLocalIterator()]
    totals: Counter = Counter()
    for length, _, by in rows:
        for lang, n in by.items():
            totals[length, lang] += n
    # One matrix for all scores, and plain strings as keys: a run's length need not be stored beside it.
    scores = np.empty((len(rows), len(languages)), np.float32)
    words, runs = {}, {}
    for at, (length, run, by) in enumerate(rows):
        scores[at] = [math.log((by.get(lang, 0) + 0.5) / (totals[length, lang] + 1)) for lang in languages]
        (runs if length else words)[run] = at
    return {"languages": languages, "words": words, "runs": runs, "scores": scores}


class Identifier:
    """Scores texts with a fitted model."""

    def __init__(self, model: dict):
        self.languages = model["languages"]
        self.known, self.runs, self.scores = model["words"], model["runs"], model["scores"]
        self.words = WordCache(self.word_score, 100_000)

    def word_score(self, word: str) -> bytes:
        """The word's log frequency in each language, as packed floats."""
        if word in self.known:
            return self.scores[self.known[word]].tobytes()
        for length in range(LONGEST_RUN, 0, -1):
            rows = [self.runs[run] for run in runs_of(word, length) if run in self.runs]
            if rows:
                return self.scores[rows].mean(axis=0).tobytes()
        return bytes(4 * len(self.languages))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the probability, judged by the average word."""
        words = words_of(text)
        if not words or not self.languages:
            return UNKNOWN, 0.0
        each = np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.float32).reshape(len(words), -1)
        mean = each.mean(axis=0, dtype=np.float64)
        best = int(mean.argmax())
        return self.languages[best], float(1 / np.exp(mean - mean[best]).sum())


def identify(text: Column, spark: SparkSession, model: dict) -> Column:
    """A struct of lang_pred and score (0 to 1); ``und`` and 0 for a text without letters, null included."""
    shared, name = spark.sparkContext.broadcast(model), uuid.uuid4().hex

    @F.arrow_udf("lang_pred string, score double")
    def language(texts: pa.Array) -> pa.Array:
        identifier = held(name, lambda: Identifier(shared.value))
        found = [identifier.identify(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                          names=["lang_pred", "score"])

    return language(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: one in five by its id, and those without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def has_letters(text: Column) -> Column:
    """Whether a text has any letter to tell a language by; false for null."""

    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([WORD.search(t or "") is not None for t in texts.to_pylist()], pa.bool_())

    return found(text)


def fit_documents(docs: DataFrame) -> dict:
    """Fit a model on the labelled documents that are not held out."""
    return fit(docs.filter(~held_out(F.col("doc_id"))).select("text", "lang", F.col("doc_id").alias("key")))


def identify_documents(docs: DataFrame) -> DataFrame:
    """Fit on the labelled documents that are not held out, and predict the language of all.

    Adds held_out, lang_pred and score to every row; input columns of these
    names are replaced. Only text decides a prediction.
    """
    model = fit_documents(docs)
    kept = docs.drop("held_out", "lang_pred", "score")
    return (kept.select(F.struct(*kept.columns).alias("doc"), identify(F.col("text"), docs.sparkSession, model).alias("found"))
            .select("doc.*", held_out(F.col("doc.doc_id")).alias("held_out"), "found.*"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    return identify_documents(docs).select("doc_id", "held_out", "lang_pred", "score")
