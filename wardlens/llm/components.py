"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.text import saved


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a long, b long); nodes that links connect share a root.

    In each round every node merges into its smallest neighbour, if that is smaller, and the links
    are rewritten between the merged nodes. Links within one merged node vanish, and the rounds end
    when none is left. Each round works on Spark tables, so no component has to fit into a task.
    Nodes are compared by a hash, so that long chains of rising numbers merge quickly.
    """
    order = lambda column: F.struct(F.xxhash64(column).alias("hash"), F.col(column).alias("node"))
    edges = saved(links.where("a <> b").select("a", "b").distinct(), "links")
    merged = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(order("b")).alias("best"))
        step = saved(best.select(F.col("a").alias("node"), F.least("best", order("a"))["node"].alias("into")), "merged-nodes")
        if merged is None:
            merged = step.withColumnRenamed("into", "root")
        else:
            moved = merged.join(step, merged["root"] == step["node"], "left")
            merged = saved(moved.select(merged["node"], F.coalesce("into", "root").alias("root")), "roots")
        a, b = step.toDF("a", "to_a"), step.toDF("b", "to_b")
        edges = edges.join(a, "a").join(b, "b").where("to_a <> to_b")
        edges = saved(edges.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    return merged if merged is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
