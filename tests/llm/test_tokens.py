"""Token encoding, packing, files and length sums, against the tokenizer libraries and plain sums."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flightdeck.llm import packed_ids, piece_codec, token_files, token_lengths
from flightdeck.llm.common import new_folder

# Made-up texts: odd white space, unknown characters, marker strings, and long runs without a space.
ODD = ["", " ", "  two  spaces ", "a\n\nb \n c", "▁x▁", "ß日本é́ 😀", "<s></s><0x0A>", "a" * 3000, "aaab" * 700, "don't, stop... 12%",
       "<|endoftext|> end", "ΣΑΣ İ\x1c\x85 x", "word. word, word.\nWord"]


def random_texts(n):
    rng = random.Random(7)
    parts = [*"abcdefgh  \n\t▁éß.,!'", " the", "ing", "tion ", "01", "😀", "日"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 50))) for _ in range(n)]


def test_pieces_equal_the_library(vocabularies):
    coder = piece_codec.MergeEncoder(os.path.join(vocabularies, "piece_bpe_32k.model"))
    texts = ODD + random_texts(1500)
    for text, ids in zip(texts, coder.encode(pa.array(texts))):
        assert np.frombuffer(ids, np.int32).tolist() == coder.library.encode(text), text


def test_encoded_documents_round_trip(texts, vocabularies):
    rows = [*enumerate(ODD), (3, None), (3, None), (None, "no id")]
    file = os.path.join(vocabularies, "piece_bpe_32k.model")
    got = piece_codec.encode_documents(texts(rows), file).collect()
    library = piece_codec.MergeEncoder(file).library
    key = lambda r: (str(r[0]), r[1])
    want = [(i, library.encode(t or "") + [library.eos_id()]) for i, t in rows]
    assert sorted(((r.doc_id, r.ids) for r in got), key=key) == sorted(want, key=key)
    assert all(r.decoded == library.decode(r.ids) for r in got)
    assert piece_codec.digests(piece_codec.encode_documents(texts(rows).limit(0), file)).count() == 0


def test_words_equal_the_library(vocabularies):
    coder = token_files.WordTokenizer(os.path.join(vocabularies, "word_bpe_49k.json"))
    texts = ODD + random_texts(1500)
    for text, ids in zip(texts, coder.encode(pa.array(texts))):
        assert np.frombuffer(ids, "<u4").tolist() == coder.library.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 3000])
@pytest.mark.parametrize("top", [0, 1, 1000, 49407, 2**32, 2**64 - 1])
def test_packed_ids_round_trip(count, top):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, top, count, dtype=np.uint64, endpoint=True)
    ids[rng.random(count) < 0.5] &= np.uint64(7)
    words, sizes = packed_ids.encode(ids)
    assert packed_ids.decode(words, sizes, count).tolist() == ids.tolist()


def test_token_files_hold_documents_in_order(spark, texts, vocabularies):
    rows = [(9 - i, t) for i, t in enumerate(ODD)] + [(4, None), (4, "same id"), (None, "no id"), (100, "long text " * 5000)]
    file = os.path.join(vocabularies, "word_bpe_49k.json")
    files = token_files.write_tokens(texts(rows), new_folder(spark, "tokens"), file)
    got = sorted(token_files.read_tokens(files).collect(), key=lambda r: r.start)
    library = token_files.tokenizer(file).library
    ids = lambda t: np.array(library.encode(t or "", add_special_tokens=False).ids + [token_files.END_ID], "<u4").tobytes()
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert sorted((str(r.doc_id), zlib.crc32(r.ids)) for r in got) == sorted((str(i), zlib.crc32(ids(t))) for i, t in rows)
    ends = np.cumsum([len(r.ids) // 4 for r in got]).tolist()
    assert [r.start for r in got] == [0, *ends[:-1]]


def test_no_documents_give_no_tokens(spark, texts, vocabularies):
    files = token_files.write_tokens(texts([(1, "x")]).limit(0), new_folder(spark, "tokens"), os.path.join(vocabularies, "word_bpe_49k.json"))
    assert token_files.read_tokens(files).count() == 0


def test_length_histogram_answers_every_limit(spark):
    lengths = [1, 1, 5, 7, 7, 7, 1023, 1024, 1025, 5000, None]
    got = token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    known = [n for n in lengths if n is not None]
    assert {r.n_tokens for r in got} == set(known)
    for r in got:
        assert r.docs == known.count(r.n_tokens)
        assert r.docs_at_least == sum(n >= r.n_tokens for n in known)
        assert r.tokens_at_most == sum(n for n in known if n <= r.n_tokens)
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in known)
        assert r.share_at_most == pytest.approx(sum(n <= r.n_tokens for n in known) / len(known))
    assert token_lengths.length_histogram(spark.range(0).select(F.col("id").alias("n_tokens"))).count() == 0


def test_last_pipeline_stage_decodes_its_ids(spark, texts):
    rows = [(1, "Some words, and more."), (2, ""), (3, None), (4, "ß日本é́ 😀")]
    got = {r.doc_id: r for r in corpus_pipeline.tokens(spark, texts(rows), "").collect()}
    assert {i: r.decoded_sha256 for i, r in got.items()} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in rows}
    assert all(len(r.ids) >= 1 for r in got.values())
