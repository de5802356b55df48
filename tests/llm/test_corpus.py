"""Near duplicates, benchmark passages, quality rules, languages and shards, against plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flightdeck.llm import decontaminate, language, quality_rules, shards, simhash


def words(n, seed=0, vocabulary=4000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def test_links_find_all_pairs_within_three_bits(spark):
    rng, near = random.Random(3), set()
    for _ in range(20):
        centre = rng.getrandbits(64)
        for _ in range(40):
            value = centre
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                value ^= 1 << bit
            near.add(value - (value >> 63 << 64))
    near = sorted(near)
    want = {(a, b) for i, a in enumerate(near) for b in near[i + 1:] if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    got = simhash.links(spark.createDataFrame([(x,) for x in near], "fingerprint long")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_near_duplicates_share_the_smallest_id(texts):
    long = words(400)
    rows = [(4, long), (2, long.upper()), (9, long), (9, long), (5, words(400, 1)), (7, None), (6, ""), (None, words(50, 2)), (3, " \n")]
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(texts(rows)).collect()}
    assert got == {(4, 2), (2, 2), (9, 2), (5, 5), (7, 3), (6, 3), (3, 3), (None, None)}
    kept = simhash.keep_one(texts(rows).withColumn("fingerprint", F.lit("clash")))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "5", "None"]
    assert simhash.near_duplicates(texts(rows).limit(0)).count() == 0


def plain_measures(text):
    text = text or ""
    split = re.findall("[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(split[i:i + 8]) for i in range(len(split) - 7))
    inside = {k for i in range(len(split) - 7) if windows[tuple(split[i:i + 8])] > 1 for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    return len(split), sum(map(len, split)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_quality_measures(texts):
    rows = [(0, None), (1, ""), (2, words(300, 5)), (3, words(20) + " x " + words(20)), (4, "a b\n\na b\n \n \nc|d <é>"), (5, "x " * 4000), (6, words(40) + "\n" + words(9) + "\x0b" + words(9))]
    ledger = quality_rules.ledger(texts(rows).withColumn("failed", F.lit("clash"))).collect()
    for r in ledger:
        m = r.measured
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == plain_measures(dict(rows)[r.doc_id]), r.doc_id
    assert quality_rules.ledger(texts(rows).limit(0)).count() == 0


def test_policies_and_ablations_read_the_bits(spark):
    few, repeated, symbols = (quality_rules.mask((rule,)) for rule in ("few_words", "repeated_words", "symbols"))
    rows = spark.createDataFrame([(0,), (few,), (few | symbols,), (symbols,), (repeated,)], "failed long")
    assert rows.filter(quality_rules.passes("v1")).count() == 2
    assert rows.filter(quality_rules.passes("v2")).count() == 1
    got = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.ablations(rows, "v2").collect()}
    assert got["few_words"] == (2, 1) and got["symbols"] == (2, 1) and got["repeated_words"] == (1, 1) and got["word_length"] == (0, 0)


def plain_passages(docs, items):
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        w = split(text)
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k:k + n]), set()).update([] if item is None else [str(item)])
    out = []
    for doc, text in docs:
        w, hit, found = split(text), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if (ids := windows.get(tuple(w[k:k + n]))) is not None:
                    hit.update(range(k, k + n))
                    found |= ids
        out.append((doc, len(w), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


@pytest.mark.parametrize("short", [False, True])
def test_passages_equal_a_full_scan(spark, texts, short):
    items = [(i, words(random.Random(i).randint(13, 60), i, 300)) for i in range(30)] + [(3, words(20, 99)), (None, words(20, 98)), (31, None), (32, "...")]
    if short:
        items += [(40, "one two"), (41, "É"), (42, "one two three four five six seven")]
    rng, docs = random.Random(5), []
    for i in range(120):
        passage = (items[rng.randrange(30)][1]).split()
        start, n = rng.randrange(len(passage)), rng.choice([5, 12, 13, 14, 30])
        docs.append((i, words(rng.randint(0, 90), 1000 + i, 300) + " " + " ".join(passage[start:start + n]).upper() + ", " + words(rng.randint(0, 90), 2000 + i, 300)))
    docs += [(5, docs[5][1]), (5, None), (6, ""), (None, items[0][1]), (7, "One two! é"), (9, items[31][1]), (8, "zero one two three four five six seven")]
    got = decontaminate.find_passages(texts(docs).withColumn("items", F.lit(1)), spark.createDataFrame(items, "item_id long, text string"))
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()), key=str)
    assert got == plain_passages(docs, items)
    assert (9, 20, 20, [], True) in got


def test_passages_without_benchmark(spark, texts):
    got = decontaminate.find_passages(texts([(1, "a b")]), spark.createDataFrame([], "item_id long, text string")).collect()
    assert [(r.n_words, r.n_hit, r["items"], r.contaminated) for r in got] == [(2, 0, [], False)]


def test_language_of_held_out_texts(spark):
    # Made-up languages: each has its own endings, and half of the words are never seen in fitting.
    rng = random.Random(1)
    word = lambda ends: "".join(rng.choice("bdgklmnprst") + rng.choice("aeiou") for _ in range(2)) + rng.choice(ends)
    ends = {"xa": ("ung", "heit"), "xb": ("tion", "eux"), "xc": ("ando", "osa")}
    rows = [(i, " ".join(word(ends[lang]) for _ in range(30)), lang) for i in range(240) for lang in [("xa", "xb", "xc")[i % 3]]]
    rows += [(500, None, "xa"), (501, "12 34 !", "xb"), (502, "", None), (None, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    got = {r.doc_id: r for r in language.identify_documents(docs).collect()}
    held = [r for r in got.values() if r.held_out and r.doc_id is not None and r.doc_id < 500]
    assert held and sum(r.lang_pred == r.lang for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert all(got[i].lang_pred == "und" for i in (500, 501, 502))
    assert language.identify_documents(docs.limit(0)).count() == 0


def test_language_by_words_seen_three_times(spark):
    # Made-up languages; xb has few texts, and its one word of its own stands in three of them.
    rows = [(i, "ba be bi", "xa") for i in range(40)] + [(100 + i, "ba be zo", "xb") for i in range(3)] + [(200, "ba qu", "xb")]
    model = language.fit(spark.createDataFrame(rows, "key long, text string, lang string"))
    assert "zo" in model["words"] and "<zo" in model["runs"] and "qu" not in model["words"]
    assert language.Identifier(model).identify("zo")[0] == "xb"


@pytest.mark.parametrize("lang", [None, "xa"])
def test_language_stage_keeps_texts_with_letters(spark, lang):
    rows = [(i, words(20, i), lang) for i in range(20)] + [(20, "12 34 !", lang), (21, None, lang), (22, "", lang)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(20))


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutation_is_one_to_one(size):
    places = shards.permute(np.arange(size), size, 4)
    assert sorted(places.tolist()) == list(range(size))
    assert places.tolist() == shards.permute(np.arange(size), size, 4).tolist()


def test_shards_are_even_and_gapless(spark):
    docs = spark.range(1003).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("doc_id"), F.lit(1).alias("slot"))
    got = shards.shard(docs.repartition(5), ["doc_id"], 40).collect()
    by = {}
    for r in got:
        by.setdefault(r.shard, []).append(r.slot)
    assert len(got) == 1003 and sorted(by) == list(range(40))
    assert all(sorted(slots) == list(range(len(slots))) for slots in by.values())
    assert {len(slots) for slots in by.values()} == {25, 26}
    assert shards.shard(docs.limit(0), ["doc_id"], 40).count() == 0


def test_long_items_and_clashing_columns(spark, texts):
    passage = words(60_000, 1, 10**6)
    docs = texts([(i, f"{i} {passage}") for i in range(12)] + [(20, words(30)), (21, None)])
    docs = docs.withColumns({c: F.lit("kept") for c in ("hits", "text_a", "settled", "doc", "shared")})
    benchmark = spark.createDataFrame([(1, passage), (2, passage), (3, words(40, 2))], "item_id long, text string")
    got = decontaminate.find_passages(docs, benchmark)
    assert all(r["items"] == (["1", "2"] if r.doc_id < 20 else []) and {r.hits, r.text_a, r.settled, r.doc, r.shared} == {"kept"} for r in got.collect())
    assert [r.n_hit for r in got.filter("doc_id = 3").collect()] == [60_000]


def test_filtering_stages_return_documents_as_they_were(spark, texts, tmp_path):
    benchmark = words(40, 1)
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = texts([(1, words(60, 2)), (2, f"{words(30, 3)} {benchmark}"), (3, None), (4, "few words")]).withColumns(
        {c: F.lit("kept") for c in ("failed", "measured", "items", "n_hit", "found", "doc")})
    for stage, left in ((corpus_pipeline.quality, {1, 2}), (corpus_pipeline.no_benchmarks, {1, 3, 4})):
        for rows, want in ((docs, left), (docs.limit(0), set())):
            got = stage(spark, rows, str(tmp_path))
            assert got.columns == docs.columns
            assert {r.doc_id for r in got.collect()} == want and all(set(r[2:]) == {"kept"} for r in got.collect())


def test_letters_take_their_marks_and_numbers_are_none():
    assert language.words_of("हिन्दी x² ½ Ⅷ été") == ["हिन्दी", "x", "été"]


def test_models_in_turn_do_not_mix(spark):
    # Made-up languages with one word each.
    for turn in range(3):
        a, b = f"a{turn}", f"b{turn}"
        rows = spark.createDataFrame([(i, "ba ba", a) for i in range(9)] + [(10 + i, "zo zo", b) for i in range(9)], "key long, text string, lang string")
        model = language.fit(rows, keep=1)
        got = rows.select("lang", language.identify(F.col("text"), spark, model)["lang_pred"].alias("got")).collect()
        assert all(r.lang == r.got for r in got)
        del model
