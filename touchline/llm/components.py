"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the edges ``a``, ``b``; the component is named by one of its nodes.

    Every round hangs each node on its neighbour of lowest hash, if lower than
    its own, and shrinks the graph by that; hashes as priorities keep the
    number of rounds logarithmic even for long chains. Each round is written
    to the shared checkpoint folder. Self-loops and repeated edges are harmless.
    """
    work_root(edges.sparkSession)
    left = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    labels = None
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("id"))
        lowest = both.groupBy("a").agg(F.min(rank).alias("low"))
        own = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("id"))
        parents = lowest.select(F.col("a").alias("node"), F.least("low", own)["id"].alias("parent")).checkpoint()
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            labels = labels.join(parents.withColumnRenamed("node", "component"), "component", "left") \
                .select("node", F.coalesce("parent", "component").alias("component")).checkpoint()
        left = left.join(parents.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a") \
            .join(parents.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b") \
            .select(F.col("pa").alias("a"), F.col("pb").alias("b")).where("a <> b").distinct().checkpoint()
    return labels if labels is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
