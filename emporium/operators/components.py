"""Connected components of an undirected graph given as an edge DataFrame.

Every node starts labelled with itself. Each round lets every node find the
smallest label among itself and its neighbours, offers it both to the node and
to the node that its current label names, then jumps each label to its own
label's label. Offering to the label merges whole groups at once, so the
number of rounds grows with the logarithm of the longest chain, also when node
names are hashes in no order along it. Labels only decrease, so the result is
each component's smallest node. Each round's labels are checkpointed to the
shared folder, which bounds lineage and makes a lost executor cost one round,
not the whole history. Nodes that aren't integers are numbered in their own order
first, so that the rounds shuffle short numbers and not names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators.ordering import with_positions
from emporium.session import shared_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node with an edge; component = smallest node."""
    if all(isinstance(edges.schema[c].dataType, T.IntegralType) for c in (src, dst)):
        return _components(edges, src, dst)
    shared_dir(edges.sparkSession)
    # Stored, as they are read once to number the nodes and once to use the numbers.
    named = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where("src != dst").distinct().checkpoint()
    nodes = named.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    numbers = with_positions(nodes, [F.col("node")], name="number").select("node", "number")
    numbered = named
    for end in ("src", "dst"):
        numbered = numbered.join(numbers.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("number", f"{end}_number")
    found = _components(numbered, "src_number", "dst_number")
    smallest = numbers.select(F.col("number").alias("component"), F.col("node").alias("smallest"))
    return found.withColumnRenamed("node", "number").join(smallest, "component").join(numbers, "number") \
        .select("node", F.col("smallest").alias("component"))


def _components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    shared_dir(edges.sparkSession)
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")) \
        .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))) \
        .where(F.col("a") != F.col("b")).distinct().checkpoint()
    # The first labels take each node's smallest neighbour from the edges alone.
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")) \
        .select("node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        seen = both.join(labels.withColumnRenamed("node", "b"), "b") \
            .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("offer"))
        best = labels.join(seen, "node").select(
            "node", "label", F.least("label", "offer").alias("best"))
        # One aggregation hands each node the best label offered to it by its
        # own neighbourhood and by every node that points to it.
        offers = best.select("node", F.col("best").alias("label")).unionByName(
            best.where(F.col("best") < F.col("label")).select(
                F.col("label").alias("node"), F.col("best").alias("label")))
        hooked = offers.groupBy("node").agg(F.min("label").alias("label"))
        target = hooked.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        jumped = hooked.join(target, "label").select(
            "node", F.least("label", "jump").alias("label")).checkpoint()
        settled = jumped.join(labels.withColumnRenamed("label", "old"), "node") \
            .where(F.col("label") != F.col("old")).isEmpty()
        labels = jumped
        if settled:
            return labels.select("node", F.col("label").alias("component"))
