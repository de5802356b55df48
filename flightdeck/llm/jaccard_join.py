"""Texts that share most of their word shingles, joined through signature trees.

A text is the set of its distinct runs of five words. Sets meet in buckets, each
keyed by four of the sets' least hashes; with 40 buckets for each set, two sets
that share 80 % miss each other in all of them with a chance below one in a
billion, and sets that share little hardly ever meet. Inside a bucket a signature
tree decides: its leaves are the sets, and a node holds the bitmaps of all sets
below it combined by OR, and the range of their sizes. The tree is compared with
itself from the top down. Two nodes are left out with all below them if no set of
one can share enough with a set of the other, judged by the bits they have in
common and by size, or if all their sets are connected already. What remains is
compared exactly.

A bucket may hold millions of near copies. It is then joined in blocks, and each
connected group goes on as one set, until what is left fits together. At the end
only sets outside a bucket's largest group are compared with all others, so a large group
costs a step for each of its members, not for each pair of them.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import stored, table, text_bytes, text_slices
from flightdeck.llm.components import connected
from flightdeck.llm.word_hashes import BASE, LOWER, mix, word_hashes

SHINGLE = 5       # words
PERCENT = 80      # of the union that two linked sets share at least
BUCKETS = 40      # for each set
HASHES = 4        # least hashes that sets of one bucket share
FANOUT = 16       # nodes below a node
BLOCK = 1024      # sets compared in one task at a time
BLOCK_SHINGLES = 1 << 21

_FACTORS = mix(np.arange(1, BUCKETS * HASHES + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text of fewer words is one shingle, one without words none."""
    words, owner = word_hashes(*text_bytes(texts), LOWER)
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    hashes = np.zeros(len(words), np.uint64)
    for i in range(SHINGLE):
        hashes[:len(words) - i] = hashes[:len(words) - i] * np.uint64(BASE) + words[i:]
    out = []
    for first, last in zip(cuts[:-1], cuts[1:]):
        if last - first >= SHINGLE:
            out.append(np.unique(mix(hashes[first:last - SHINGLE + 1])))
        else:
            whole = 0
            for word in words[first:last].tolist():
                whole = (whole * BASE + word) % 2**64
            out.append(mix(np.array([(whole + int(last - first)) % 2**64][:last - first], np.uint64)))
    return out


def _buckets(sets: list[np.ndarray]) -> np.ndarray:
    """The bucket keys of sets that are not empty, a row for each set."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    shingles = np.concatenate(sets)
    least = np.stack([np.minimum.reduceat(shingles * factor, starts) for factor in _FACTORS], axis=1).reshape(len(sets), BUCKETS, HASHES)
    keys = np.tile(np.arange(BUCKETS, dtype=np.uint64), (len(sets), 1))
    for i in range(HASHES):
        keys = keys * np.uint64(BASE) + least[:, :, i]
    return mix(keys)


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def summary(text: Column) -> Column:
    """A struct of the text's set: n (its size), id (a 64-bit digest, 0 for an empty set) and its buckets."""

    @F.arrow_udf("n long, id long, buckets array<long>")
    def summed(texts: pa.Array) -> pa.Array:
        sizes, ids, keys = [], [], []
        for part in text_slices(texts):
            sets = shingle_sets(part)
            sizes += map(len, sets)
            ids += [_set_id(s) if len(s) else 0 for s in sets]
            if full := [s for s in sets if len(s)]:
                keys.append(_buckets(full).ravel())
        offsets = np.cumsum([0, *(BUCKETS * (n > 0) for n in sizes)]).astype(np.int32)
        buckets = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(buckets))],
            names=["n", "id", "buckets"])

    return summed(text)


def shingles(text: Column) -> Column:
    """The text's set as packed 64-bit hashes in order."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for part in text_slices(texts) for s in shingle_sets(part)], pa.binary())

    return packed(text)


class SignatureTree:
    """A tree over sets; ``levels`` go from the sets to the root, a node's children standing side by side below it."""

    def __init__(self, sets: list[np.ndarray], group: np.ndarray):
        size = np.array([len(s) for s in sets])
        width = 1 << max(6, min(17, int(8 * size.max() - 1).bit_length()))  # bits; wide enough that few shingles share one
        bits = np.zeros((len(sets), width // 8), np.uint8)
        for row, s in zip(bits, sets):
            marked = np.zeros(width, bool)
            marked[s & np.uint64(width - 1)] = True
            row[:] = np.packbits(marked)
        bits = bits.view(np.uint64)
        # A linked partner lacks at most a fifth of a set's shingles, so it has at least these bits of it.
        need = np.bitwise_count(bits).sum(axis=1, dtype=np.int64) - size * (100 - PERCENT) // 100
        self.levels = [(bits, size, size, need, group, group)]
        while len(self.levels[-1][0]) > 1:
            starts = np.arange(0, len(self.levels[-1][0]), FANOUT)
            combine = (np.bitwise_or, np.minimum, np.maximum, np.minimum, np.minimum, np.maximum)
            self.levels.append(tuple(f.reduceat(x, starts, axis=0) for f, x in zip(combine, self.levels[-1])))

    def near(self, level: int, a: slice, b: slice) -> np.ndarray:
        """Pairs of nodes from both slices below which linked sets of two groups are possible."""
        (bits, low, high, need, first, last), (bits_b, low_b, high_b, need_b, first_b, last_b) = (
            tuple(x[s] for x in self.levels[level]) for s in (a, b))
        fits = (100 * high[:, None] >= PERCENT * low_b) & (100 * high_b >= PERCENT * low[:, None])
        fits &= (first[:, None] != last_b) | (last[:, None] != first_b)
        i, j = np.nonzero(fits)
        shared = np.bitwise_count(bits[i] & bits_b[j]).sum(axis=1, dtype=np.int64)
        possible = shared >= np.maximum(need[i], need_b[j])
        return np.stack([i[possible] + a.start, j[possible] + b.start], axis=1)


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= PERCENT * (len(a) + len(b) - both)


def tree_links(sets: list[np.ndarray], group: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all sets which any links connect; sets of one group count as connected already."""
    order = np.lexsort(([len(s) for s in sets], group))  # connected sets are alike, so they share nodes
    sets, group = [sets[i] for i in order], np.unique(group[order], return_inverse=True)[1]
    tree, root, out = SignatureTree(sets, group), group.copy(), []
    todo = [(len(tree.levels) - 1, 0, 0)]
    while todo:
        level, u, v = todo.pop()
        if level == 0:
            if root[u] != root[v] and linked(sets[u], sets[v]):
                out.append((int(order[u]), int(order[v])))
                root[root == root[v]] = root[u]
            continue
        below = [slice(FANOUT * x, FANOUT * (x + 1)) for x in (u, v)]
        pairs = tree.near(level - 1, *below)
        if u == v:
            pairs = pairs[pairs[:, 0] <= pairs[:, 1] if level > 1 else pairs[:, 0] < pairs[:, 1]]
        if level == 1:
            pairs = pairs[root[pairs[:, 0]] != root[pairs[:, 1]]]
        todo += [(level - 1, i, j) for i, j in pairs.tolist()]
    return out


def _links(batches):
    """Links of each cell, whose rows (cell, id, root, shingles) follow one another."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("cell", "id", "root", "shingles"))))
    for _, cell in groupby(rows, key=lambda row: row[0]):
        _, ids, roots, sets = zip(*cell)
        found = tree_links([np.frombuffer(s, np.uint64) for s in sets], np.array(roots))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([ids[link[side]] for link in found], pa.int64()) for side in (0, 1)], names=["a", "b"])


def _joined(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the sets (id, root) of each cell, a cell being compared in one task."""
    rows = cells.select("cell", "id", "root").distinct().join(sets, "id")
    return stored(rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(_links, "a long, b long"), "links")


def _spread(members: DataFrame) -> DataFrame:
    """Members of buckets that hold two groups or more, with the number of blocks that the bucket takes."""
    sizes = members.groupBy("bucket").agg(
        F.min("root").alias("first"), F.max("root").alias("last"),
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    return members.join(sizes.filter("first != last").select("bucket", "blocks"), "bucket")


def _place(blocks: Column, salt: str) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(salt)), blocks).cast("int")


def _different(members: DataFrame) -> DataFrame:
    """Of buckets with the same members, which would only repeat a comparison, one."""
    members = stored(members, "buckets")
    content = members.groupBy("bucket").agg(F.bit_xor(F.xxhash64("id")).alias("mixed"), F.count(F.lit(1)).alias("sets"), F.min("id").alias("least"))
    return members.join(content.groupBy("mixed", "sets", "least").agg(F.min("bucket").alias("bucket")).select("bucket"), "bucket")


def components(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Columns node and root for every set that has a link, root being one set of its component.

    ``members`` has bucket, id and n, ``sets`` id and shingles. Null without links.
    """
    spark = members.sparkSession
    links = spark.createDataFrame([], "a long, b long")
    roots = spark.createDataFrame([], "node long, root long")

    def rooted() -> DataFrame:
        joined = members.join(roots, members["id"] == roots["node"], "left")
        return stored(joined.select("bucket", "id", "n", F.coalesce("root", "id").alias("root")), "bucket-members")

    rows, split = rooted(), True
    while split:  # a large bucket block by block, then again with one set for each connected group
        parts = stored(_spread(rows), "bucket-groups")
        split = not parts.filter("blocks > 1").isEmpty()
        new = _joined(parts.withColumn("cell", F.xxhash64("bucket", _place(F.col("blocks"), "block"))), sets)
        if new.isEmpty():
            break
        links = links.union(new)
        roots = connected(links)
        rows = rooted().groupBy("bucket", "root").agg(F.min(F.struct("id", "n")).alias("one")).select("bucket", "one.*", "root")
    # Buckets of one block are done. In larger ones, all sets meet those outside the largest group.
    parts = _spread(rooted()).filter("blocks > 1")
    groups = parts.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("shingles"))
    largest = groups.groupBy("bucket").agg(F.max(F.struct("size", "root"))["root"].alias("largest"), F.sum("size").alias("all"),
                                           F.max("size").alias("most"))
    others = F.ceil((F.col("all") - F.col("most")) / BLOCK).cast("int")
    parts = stored(parts.join(largest.select("bucket", "largest", others.alias("other_blocks")), "bucket"), "large-buckets")
    if not parts.isEmpty():
        each = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
        every = parts.withColumns({"i": _place(F.col("blocks"), "all"), "j": each(F.col("other_blocks"))})
        other = parts.filter("root != largest").withColumns({"j": _place(F.col("other_blocks"), "other"), "i": each(F.col("blocks"))})
        new = _joined(every.union(other.select(*every.columns)).withColumn("cell", F.xxhash64("bucket", "i", "j")), sets)
        roots = connected(links.union(new))
    return roots


def probable(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose key, a hash, may be among the wanted ones: all that are, and few others.

    Wanted keys set bits in a bitmap that every task gets, so the other rows need no
    shuffle before an exact join. With over 2**23 keys the bitmap no longer grows; more
    rows pass then.
    """
    bits = 1 << min(27, max(15, (16 * wanted.count()).bit_length()))
    place = F.pmod(F.col(key), F.lit(bits))
    marks = wanted.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marks"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (bit % 8).cast("int")) == 1
    return rows.withColumn("part", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "part").filter(marked).select(*rows.columns)


def similar_texts(docs: DataFrame) -> DataFrame:
    """Group documents whose shingle sets are linked, directly or through others.

    Two sets are linked if they share at least 80 % of their union. Returns
    doc_id, n_shingles (the set's size) and component_id, the smallest doc_id of
    the group, for every row; other columns are left out. ASCII letters count as
    lower-case. A null text, or one without words, has no shingles and is a group
    of its own. Repeated rows stay and are linked to each other. A null doc_id
    counts only where its group has no other.
    """
    keys = [F.xxhash64("text").alias("text_a"), F.octet_length("text").alias("text_b")]
    rows = stored(docs.select("doc_id", *keys, summary(F.col("text")).alias("s")).select("doc_id", "text_a", "text_b", "s.*"), "shingle-sets")
    unique = rows.filter("n > 0").groupBy("id").agg(F.min(F.struct("text_a", "text_b", "n", "buckets")).alias("one")).select("id", "one.*")
    unique = stored(unique, "distinct-sets")
    placed = unique.select("id", "n", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1").select("bucket")
    members = stored(_different(placed.join(shared, "bucket")), "shared-buckets")
    wanted = stored(members.select("id").distinct().join(unique.select("id", "text_a", "text_b"), "id"), "sets-in-buckets")
    texts = probable(docs.select("text", *keys), wanted, "text_a").groupBy("text_a", "text_b").agg(F.min("text").alias("text"))
    sets = stored(texts.join(wanted, ["text_a", "text_b"]).select("id", shingles(F.col("text")).alias("shingles")), "shingles")
    roots = stored(components(members, sets), "set-groups")
    grouped = rows.filter("n > 0").select("doc_id", "n", "id").join(roots, rows["id"] == roots["node"], "left").select(
        "doc_id", "n", F.coalesce("root", "id").alias("root"))
    first = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(first, "root").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
            .union(rows.filter("n = 0").select("doc_id", "n", "doc_id")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Give every document the group of those that share most of its shingles."""
    return similar_texts(table(spark, root, "documents"))
