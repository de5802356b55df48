"""The prefix trie of a set of conversations, peeled from its deepest turns upwards.

Conversations that begin with the same turns share a path from the root. The
trie is built by truncation: at every depth, from the deepest to the root, the
conversations that end there join the nodes that the depth below left behind,
equal turn sequences become one node, and each node then loses its last turn and
moves up. A node's totals are complete once its depth is done, so nodes are found
and summed up in the same pass. A path is a run of fixed-size marks, one for
each turn, so that losing a turn means cutting off a mark.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.common import new_folder, stored

MARK = 20         # bytes: 16 of a digest of role and text, 4 with the size of the text
CHUNK = 1 << 16   # conversation ids written out together


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, and path, the marks of its turns in order.

    ``turns`` has conv_id, turn, role and text, ``conversations`` any conv_ids
    that may have no turns. Turns are ordered by number, null first, then by role and a digest of the text;
    null roles and texts are empty. Rows without a conv_id are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text), 256), 1, 32)
    mark = F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), mark.alias("mark")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("t"))
    return rows.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(
        F.unhex(F.array_join(F.transform(ordered, lambda t: t["mark"]), "")).alias("path"))


def _id_digests(batches):
    """The SHA-256 of each path's conversation ids, from chunks that come in order; no path is held whole."""
    path = digest = None
    n = least = 0
    for batch in batches:
        out = []
        for at, ids, count, first in zip(*(batch[c].to_pylist() for c in ("path", "ids", "n", "least"))):
            if at != path:
                if digest:
                    out.append((path, n, least, digest.hexdigest()))
                path, digest, n, least = at, hashlib.sha256(), 0, first
            digest.update(("," * (n > 0) + ids).encode())
            n += count
        yield _as_batch(out)
    if digest:
        yield _as_batch([(path, n, least, digest.hexdigest())])


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"path": pa.binary(), "n": pa.int64(), "conv_id": pa.int64(), "ends": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))


def distinct_paths(convs: DataFrame) -> DataFrame:
    """Equal conversations as one row: path, n (how many), conv_id (the smallest) and ends.

    ``ends`` is the SHA-256 of the ids in ascending order, joined by commas. Ids
    are joined in chunks of bounded size first, side by side even for one path.
    """
    chunks = convs.groupBy("path", F.floor(F.col("conv_id") / CHUNK).alias("chunk")).agg(
        F.sort_array(F.collect_list(F.col("conv_id").cast("long"))).alias("ids"))
    chunks = chunks.select("path", "chunk", F.array_join("ids", ",").alias("ids"),
                           F.size("ids").cast("long").alias("n"), F.col("ids")[0].alias("least"))
    return (chunks.repartition("path").sortWithinPartitions("path", "chunk")
            .mapInArrow(_id_digests, "path binary, n long, conv_id long, ends string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie, the textless root (depth 0) included.

    Columns: conv_id, the smallest id of the conversations that begin with the
    node's turns (its members); depth; parent_conv_id; n_convs, its members;
    n_children; n_leaves below or at the node; saved_tokens, what sharing saves
    in its subtree, each node counting the bytes of its last text once for every
    member but one; and ends_sha256, a digest of the ids that end at the node.

    Input is as for ``paths``; other columns are left out, and repeated rows are
    turns of their own. Without conversations there are no nodes. The peel takes
    one step for each turn of the longest conversation.
    """
    spark = turns.sparkSession
    ended = stored(distinct_paths(paths(turns, conversations)).withColumn("depth", (F.octet_length("path") / MARK).cast("int")), "conversations")
    deepest = ended.agg(F.max("depth")).first()[0]
    folder, left = new_folder(spark, "trie"), None
    size = F.conv(F.hex(F.substring("path", -4, 4)), 16, 10).cast("long")
    nothing = hashlib.sha256(b"").hexdigest()
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        here = ended.filter(F.col("depth") == depth).select(
            "path", "n", "conv_id", "ends", *(F.lit(0).cast("long").alias(c) for c in ("children", "leaves", "saved")))
        if left is not None:
            here = here.unionByName(left)
        nodes = here.groupBy("path").agg(
            F.sum("n").alias("n"), F.min("conv_id").alias("conv_id"), F.max("ends").alias("ends"),
            F.sum("children").alias("children"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        # A node without children is a leaf itself.
        nodes = nodes.withColumns({"leaves": F.greatest("leaves", F.lit(1)), "saved": F.col("saved") + (
            (F.col("n") - 1) * size if depth else F.lit(0))})
        nodes.write.parquet(f"{folder}/depth={depth}")
        nodes = spark.read.schema(nodes.schema).parquet(f"{folder}/depth={depth}")
        left = nodes.select(F.expr(f"substring(path, 1, {MARK * (depth - 1)})").alias("path"), "n", "conv_id", F.lit(None).cast("string").alias("ends"),
                            F.lit(1).cast("long").alias("children"), "leaves", "saved") if depth else None
    schema = "path binary, n long, conv_id long, ends string, children long, leaves long, saved long, depth int"
    nodes = spark.createDataFrame([], schema) if deepest is None else spark.read.schema(schema).parquet(folder)
    above = F.expr(f"substring(path, 1, octet_length(path) - {MARK})")
    parents = nodes.filter("children > 0").select(F.md5("path").alias("parent"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.withColumn("parent", F.when(F.col("depth") > 0, F.md5(above))).join(parents, ["parent", "depth"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", F.col("n").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.lit(nothing)).alias("ends_sha256")))
