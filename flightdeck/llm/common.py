"""Helpers the text operators share: shared storage, Arrow text buffers, word caches."""

from __future__ import annotations

import os
import uuid
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def new_folder(spark: SparkSession, label: str) -> str:
    """A path for a new folder in the storage that the driver and all executors share.

    Raises ValueError if the session names no ``spark.checkpoint.dir``.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and every executor can reach")
    return f"{shared.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write the rows to shared storage and read them back.

    Cuts the lineage, so a lost executor costs no recomputation, and lets the
    planner see the measured size when it picks a join.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each begins and ends; a null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


_held: dict = {}


def held(key, make):
    """What ``make`` returned for this key, kept between the tasks of a Python worker.

    A worker keeps one such object, a model for instance, and drops it when another is asked for.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


class WordCache(dict):
    """Remembers what ``make`` returns for a word; forgets all once it holds ``limit`` words."""

    def __init__(self, make, limit: int = 200_000):
        super().__init__()
        self.make = make
        self.limit = limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.make(word)
        return value


def text_slices(texts: pa.Array, size: int = 4 << 20):
    """The texts in runs of about ``size`` bytes, a longer text alone; nulls become empty."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield texts[first:last]
        first = last


def joined_ids(words: pa.ListArray, make) -> list[bytes]:
    """For each list of words, their packed 32-bit ids in a row; ``make`` gives those of a word, once per distinct word."""
    coded = words.flatten().dictionary_encode()
    parts = [make(word) for word in coded.dictionary.to_pylist()]
    ids = np.frombuffer(b"".join(parts), np.uint32)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    starts = np.cumsum(sizes) - sizes
    index, ends = coded.indices.to_numpy(), words.offsets.to_numpy()
    ends = ends - ends[0]
    out = []
    for at in range(0, len(words), 256):
        cuts = ends[at:at + 257]
        part = index[cuts[0]:cuts[-1]]
        stops = np.concatenate([[0], np.cumsum(sizes[part])])
        places = np.repeat(starts[part] - stops[:-1], sizes[part])
        places += np.arange(len(places))
        data = ids[places].tobytes()
        out += [data[a:b] for a, b in pairwise(4 * stops[cuts - cuts[0]])]
    return out
