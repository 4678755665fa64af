"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and root, for every node of edges (a, b): root is the same for all nodes that edges connect.

    Each round points a node to its smallest neighbour, follows the
    pointers twice and merges what points to the same node. A component
    loses at least half of its nodes in a round, so few rounds are needed.
    """
    both = lambda e: e.select("a", "b").unionAll(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    left = stored(both(edges.where("a <> b")).distinct())
    roots = None
    while not left.isEmpty():
        parent = left.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("parent"))
        for _ in range(2):
            up = parent.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
            parent = parent.join(up, "parent").select("node", F.col("grand").alias("parent"))
        parent = stored(parent)
        step = parent.select(F.col("node").alias("root"), F.col("parent").alias("next"))
        roots = parent.withColumnRenamed("parent", "root") if roots is None else stored(
            roots.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        of = lambda end: parent.select(F.col("node").alias(end), F.col("parent").alias(f"{end}_root"))
        left = stored(left.join(of("a"), "a").join(of("b"), "b").where("a_root <> b_root")
                      .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct())
    return roots if roots is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
