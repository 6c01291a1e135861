"""Connected components of large graphs, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcpi.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b``; the root is in the component.

    Each turn points every node at its smallest neighbour, follows that pointer
    once more, and contracts the graph along the pointers. At least half of the
    nodes that still have neighbours go in each turn. Only counts reach the
    driver, and every join is on plain equality, so hot nodes can be split.
    """
    edges = stored(edges.where("a <> b").distinct(), "edges")
    roots = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("to"))
        second = first.select(F.col("a").alias("to"), F.col("to").alias("further"))
        turn = stored(first.join(second, "to").select(F.col("a").alias("node"), F.col("further").alias("root")), "roots")
        of = turn.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
        if roots is None:
            roots = turn
        else:
            roots = roots.join(of, roots["root"] == of["_node"], "left").select(
                "node", F.coalesce("_root", "root").alias("root")
            )
        for end in ("a", "b"):
            edges = edges.join(of, edges[end] == of["_node"]).drop(end, "_node").withColumnRenamed("_root", end)
        edges = stored(edges.where("a <> b").distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else stored(roots, "roots")
