"""Quality rules as a ledger: measure once, decide as often as policies change.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule; a policy is a named set of rules, so applying
another version, or asking what each rule adds, only touches the stored bits.
All of it is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import table

WINDOW = 8  # words in the windows that must not repeat
BLANK = r"[\x20\x09-\x0D]"

# Each rule fails a document where its condition holds; its place in the list is its bit.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "exclamations": "100 * n_exclamations > 10 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
}
BASE = ("few_words", "repeated_words")
# Policy versions stay as they were published; a change is a new version.
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": BASE,
    "v2": (*BASE, "repeated_lines", "symbols", "exclamations", "word_length"),
}
CURRENT = "v2"


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _next(items: Column, step: int = 1) -> Column:
    """The items from the given step on."""
    return F.slice(items, step + 1, F.greatest(F.size(items) - step, F.lit(0)))


def _pairs(items: Column, step: int) -> Column:
    """A hash of each item with the one ``step`` places on."""
    return F.zip_with(F.slice(items, 1, F.greatest(F.size(items) - step, F.lit(0))), _next(items, step),
                      lambda a, b: F.xxhash64(a, b))


def _covered(hashes: Column) -> Column:
    """How many words lie in windows whose hash occurs at least twice."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    # In hash order a repeated window stands next to its equal: mark both of each such pair.
    repeated = lambda s: F.zip_with(s, _next(s), lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])))
    starts = _let(placed, lambda s: F.sort_array(F.array_distinct(F.flatten(F.filter(repeated(s), lambda x: x.isNotNull())))))
    gaps = lambda s: F.zip_with(s, _next(s), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return _let(starts, lambda s: F.aggregate(gaps(s), F.lit(0).cast("long"), lambda n, gap: n + gap))


def repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in the text, the first included.

    Windows are compared by 64-bit hashes of pairs of pairs of pairs.
    """
    twos = _let(words, lambda w: _pairs(w, 1))
    fours = _let(twos, lambda w: _pairs(w, 2))
    windows = _let(fours, lambda w: _pairs(w, 4))
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(_covered(w)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct ``measured`` with the counts that the rules use; a null text counts as empty.

    A column of that name is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, BLANK + "+"), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.withColumn("measured", F.struct(
        _let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"))).alias("w"),
        _let(lines, lambda s: F.struct(
            F.size(s).cast("long").alias("n_lines"),
            (F.size(s) - F.size(F.array_distinct(s))).cast("long").alias("n_dup_lines"))).alias("l"),
        (F.size(F.split(body, "[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
        (F.size(F.split(body, "!")) - 1).cast("long").alias("n_exclamations"))).withColumn(
        "measured", F.struct("measured.w.*", "measured.l.*", "measured.n_symbols", "measured.n_exclamations"))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``measured`` and ``failed``, the bits of all rules that a document fails.

    Both replace columns of the same name; all other columns and all rows stay.
    """
    measured = measure(docs, text)
    fields = {f: F.col(f"measured.{f}") for f in measured.schema["measured"].dataType.names}
    bits = F.lit(0).cast("long")
    for bit, rule in enumerate(RULES.values()):
        held = F.expr(_qualified(rule, fields))
        bits = bits + F.when(held, 1 << bit).otherwise(0)
    return measured.withColumn("failed", bits)


def _qualified(rule: str, fields) -> str:
    return " ".join(f"measured.{word}" if word in fields else word for word in rule.split())


def passes(policy: str = CURRENT) -> Column:
    """Whether a row of the ledger passes every rule of the policy."""
    return F.col("failed").bitwiseAND(mask(POLICIES[policy])) == 0


def ablations(rows: DataFrame, policy: str = CURRENT) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many fail nothing else in the policy.

    Columns rule, failed, failed_alone. The second number is what dropping the
    rule would bring back. Documents are first counted per combination of bits.
    """
    chosen = mask(POLICIES[policy])
    counts = rows.groupBy(F.col("failed").bitwiseAND(chosen).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy])))
    return (counts.select("bits", "n", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failed_alone")))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document and say whether it passes the base rules and the current policy."""
    rows = ledger(table(spark, root, "documents").select("doc_id", "text"))
    measured = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rows.select("doc_id", *(F.col(f"measured.{m}").alias(m) for m in measured), "failed",
                       (F.col("failed").bitwiseAND(mask(BASE)) != 0).alias("base_failed"),
                       passes().alias("kept"))
