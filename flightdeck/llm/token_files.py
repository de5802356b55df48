"""Token files: a corpus as packed token ids in document order.

Documents are ranged by doc_id, and every range becomes one file. A file holds
the ids of its documents one after another in Simple-8b blocks, then an index
with each document's id and token count and each block's length. Readers take a
few blocks at a time. Files of finished tasks only are listed.
"""

from __future__ import annotations

import re
import struct
import uuid
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightdeck.llm import packed_ids
from flightdeck.llm.common import WordCache, held, joined_ids, new_folder, stored, table, text_slices, vocabulary

END_ID = 2
MAGIC = b"IDS8B001"
TRAILER = struct.Struct("<QQQ8s")  # ids, words, bytes of the index
READ_BLOCKS = 4096  # blocks decoded at a time
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"


class WordTokenizer:
    """Encodes text with a lower-casing word tokenizer, remembering the ids of each word.

    Such a tokenizer drops white space and never joins text across it, so a
    text's ids are those of its words in a row.
    """

    def __init__(self, file: str):
        self.library = Tokenizer.from_file(file)
        self.plain = re.compile(f"([{LETTERS}]+)([.,]?)")
        letters = [chr(c) for c in range(256) if self.plain.fullmatch(chr(c)) and chr(c).isalpha()]
        # How the tokenizer spells the bytes of each letter before it looks up the vocabulary.
        spelled = self.library.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(c): spelled(self.library.normalizer.normalize_str(c))[0][0] for c in letters}
        self.words = WordCache(self.encode_word, 450_000)

    def encode_word(self, word: str) -> bytes:
        plain = self.plain.fullmatch(word)
        if not plain:
            return array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()
        # Letters go straight to the vocabulary.
        ids = self.words.get(plain[1]) if plain[2] else None
        if ids is None:
            ids = array("I", [t.id for t in self.library.model.tokenize(plain[1].translate(self.spelling))]).tobytes()
        return ids + self.words[plain[2]] if plain[2] else ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        out = []
        for part in text_slices(texts):
            out += joined_ids(pc.split_pattern(pc.replace_substring(part, "\n", " "), " "), self.words.__getitem__)
        return out


def tokenizer(file: str) -> WordTokenizer:
    return held(("word tokenizer", file), lambda: WordTokenizer(file))


def token_ids(text: Column, file: str, end_id: int | None = END_ID) -> Column:
    """The text's ids, then the end id if there is one, as little-endian 32-bit integers; null counts as empty."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        end = b"" if end_id is None else struct.pack("<I", end_id)
        return pa.array([ids + end for ids in tokenizer(file).encode(texts)], pa.binary())

    return packed(text)


def write_file(out, batches) -> tuple[int, int]:
    """Write documents to one file, from pairs of doc_ids and their packed ids; returns the numbers of documents and ids."""
    docs, sizes, rest, words_written, total = [], [], np.zeros(0, np.uint32), 0, 0
    out.write(MAGIC)

    def put(ids):
        nonlocal words_written
        words, lengths = packed_ids.encode(ids)
        out.write(words.astype("<u8").tobytes())
        sizes.append(lengths)
        words_written += len(words)

    for doc_ids, ids in batches:
        docs.append(pa.record_batch({"doc_id": doc_ids.cast(pa.int64()), "n": pa.array([len(x) // 4 for x in ids], pa.int64())}))
        rest = np.concatenate([rest, np.frombuffer(b"".join(ids), "<u4")])
        total += sum(map(len, ids)) // 4
        while len(rest) >= packed_ids.BLOCK:
            whole = min(len(rest) // packed_ids.BLOCK, READ_BLOCKS) * packed_ids.BLOCK
            put(rest[:whole])
            rest = rest[whole:]
    if len(rest):
        put(rest)
    index = pa.BufferOutputStream()
    lengths = np.concatenate(sizes) if sizes else np.zeros(0, np.uint32)
    for part in (pa.Table.from_batches(docs, pa.schema([("doc_id", pa.int64()), ("n", pa.int64())])), pa.table({"words": lengths})):
        with pa.ipc.new_stream(index, part.schema) as writer:
            writer.write_table(part)
    index = index.getvalue()
    out.write(index)
    out.write(TRAILER.pack(total, words_written, len(index), MAGIC))
    return sum(len(d) for d in docs), total


def read_file(source):
    """Yield (doc_id, first, ids) for each document of a file, first being the ids before it in the file."""
    size = source.size()
    total, words, index_size, magic = TRAILER.unpack(source.read_at(TRAILER.size, size - TRAILER.size))
    if magic != MAGIC:
        raise ValueError("not a token file, or cut off")
    index = pa.BufferReader(source.read_at(index_size, size - TRAILER.size - index_size))
    docs, blocks = (pa.ipc.open_stream(index).read_all() for _ in range(2))
    lengths = blocks["words"].to_numpy()

    def pieces():
        at, left = len(MAGIC), total
        for i in range(0, len(lengths), READ_BLOCKS):
            part = lengths[i:i + READ_BLOCKS]
            size = 8 * int(part.sum())
            count = min(left, len(part) * packed_ids.BLOCK)
            yield packed_ids.decode(np.frombuffer(source.read_at(size, at), "<u8"), part, count).astype("<u4").tobytes()
            at, left = at + size, left - count

    piece, first, held, at = pieces(), 0, b"", 0
    for batch in docs.to_batches(1 << 16):
        for doc_id, n in zip(batch["doc_id"].to_pylist(), batch["n"].to_pylist()):
            parts, need = [], 4 * n
            while need:
                if at == len(held):
                    held, at = next(piece), 0
                parts.append(held[at:at + need])
                at, need = at + len(parts[-1]), need - len(parts[-1])
            yield doc_id, first, b"".join(parts)
            first += n


def write_tokens(docs: DataFrame, folder: str, file: str) -> DataFrame:
    """Encode documents (doc_id, text) and write them in ascending doc_id order.

    Returns a row per file: path, docs, tokens, and first, the ids in all files
    before it. Null texts count as empty, a null doc_id comes first, and rows
    with one doc_id are in an order fixed by their texts. Other columns are left out.
    """
    ranged = (docs.select("doc_id", "text").withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie")
              .sortWithinPartitions("doc_id", "tie").select("doc_id", "text"))
    end = struct.pack("<I", END_ID)

    def write(batches):
        first = next(batches, None)
        if first is None:
            return
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06}-{uuid.uuid4().hex}.ids"

        def encoded():
            for batch in chain([first], batches):
                at = 0
                for texts in text_slices(batch["text"]):
                    yield batch["doc_id"][at:at + len(texts)], [ids + end for ids in tokenizer(file).encode(texts)]
                    at += len(texts)

        with store.open_output_stream(f"{base}/{name}") as out:
            n_docs, tokens = write_file(out, encoded())
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/{name}"], "docs": [n_docs], "tokens": [tokens]})

    files = stored(ranged.mapInArrow(write, "part long, path string, docs long, tokens long"), "token-files")
    rows, before = [], 0
    for row in sorted(files.collect()):  # one per file
        rows.append((row["path"], row["docs"], row["tokens"], before))
        before += row["tokens"]
    return docs.sparkSession.createDataFrame(rows, "path string, docs long, tokens long, first long")


def read_tokens(files: DataFrame) -> DataFrame:
    """One row per document: doc_id, start (the ids of all documents before it) and ids, packed as they were written."""
    count = max(1, files.count())

    def read(batches):
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["first"].to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_file(name) as source:
                    for doc_id, first, ids in read_file(source):
                        rows.append((doc_id, before + first, ids))
                        held += len(ids) + 100
                        if held >= 1 << 23:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return files.select("path", "first").repartition(count).mapInArrow(read, "doc_id long, start long, ids binary")


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place, size and checksum."""
    files = write_tokens(table(spark, root, "documents"), new_folder(spark, "tokens"), vocabulary("word_bpe_49k.json"))
    return read_tokens(files).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                     F.crc32("ids").alias("ids_crc32"))
