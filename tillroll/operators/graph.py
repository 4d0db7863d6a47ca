"""Connected components of an undirected graph given as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

# Edges for each task.  A graph that fits one task needs no shuffles.
TASK_EDGES = 500_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``.
    Nodes form trees that point to smaller nodes.  In each round a node and
    the tree it is in take the smallest label among its neighbours, and every
    node then points to its parent's parent, so rounds grow with the logarithm
    of the longest chain, not with its length.  Each round is cut off with a
    reliable checkpoint, so a lost executor repeats one round only.  The graph
    is spread over as many tasks as its number of edges needs.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    tasks = 1 + edges.count() // TASK_EDGES
    ends = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    both = edges.select(ends.alias("edge")).select("edge.*").coalesce(tasks).checkpoint()
    labels = nodes.select("node", F.col("node").alias("parent"), F.col("node").alias("label")).coalesce(tasks).checkpoint()
    while True:
        offered = (
            both.join(labels, both.src == labels.node)
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        known = labels.join(offered, "node", "left").withColumn("offer", F.least("label", "offer"))
        parents = (
            known.select("node", F.least("parent", "offer").alias("parent"), F.col("label").alias("before"))
            .unionByName(
                known.where("offer < label").select(F.col("parent").alias("node"), F.col("offer").alias("parent")),
                allowMissingColumns=True,
            )
            .groupBy("node")
            .agg(F.min("parent").alias("parent"), F.max("before").alias("before"))
        )
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("label"))
        labels = (
            parents.join(above, "parent")
            .select("node", "parent", "label", (F.col("label") != F.col("before")).alias("changed"))
            .coalesce(tasks)
            .checkpoint()
        )
        if labels.where("changed").isEmpty():
            return labels.select("node", "label")
        labels = labels.drop("changed")
