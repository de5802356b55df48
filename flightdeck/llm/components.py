"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.common import stored


def _flatten(parents: DataFrame) -> DataFrame:
    """Point every node (node, parent) straight at the end of its chain of parents, doubling the step each time."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped = stored(parents.join(up, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"),
            (F.col("above") != F.col("parent")).alias("moved")), "parents")
        parents = jumped.select("node", "parent")
        if jumped.filter("moved").isEmpty():
            return parents


def connected(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: columns node and root, one of the component's nodes.

    ``edges`` has two columns of one type, without nulls; repeats and loops are
    allowed. Every node hooks onto its least neighbour if that is smaller, the
    chains are flattened, and the edges between the remaining roots go into the
    next step. At least half of the nodes with edges drop out each time, and
    every group is reduced by a minimum before it is shuffled.
    """
    a, b = edges.columns
    edges = stored(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a != b"), "edges")
    found = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        hooked = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        roots = _flatten(stored(hooked.select("node", F.least("node", "least").alias("parent")), "hooks"))
        found = stored(found.join(roots, found["root"] == roots["node"], "left")
                       .select(found["node"], F.coalesce("parent", "root").alias("root")), "roots")
        left, right = (roots.select(F.col("node").alias(c), F.col("parent").alias(f"{c}_root")) for c in "ab")
        edges = stored(edges.join(left, "a").join(right, "b").filter("a_root != b_root")
                       .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(), "edges")
    return found
