"""Connected components of a large graph, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): nodes have the same root if linked, directly or not.

    In each round every node joins the neighbour that comes first in an order
    drawn anew, and edges are redrawn between the merged nodes. A constant
    share of the nodes goes each time, whatever the shape of the graph.
    """
    edges = stored(edges.where("a <> b").distinct(), "edges")
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        def place(name: str) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), F.col(name)), F.col(name).alias("node"))

        both = edges.union(edges.select("b", "a"))
        joined = stored(both.groupBy("a").agg(F.least(F.min(place("b")), F.min(place("a"))).alias("first"))
                        .select(F.col("a").alias("node"), F.col("first.node").alias("target")), "merged_nodes")
        roots = stored(roots.join(joined.withColumnRenamed("node", "root"), "root", "left")
                       .select("node", F.coalesce("target", "root").alias("root")), "roots")
        edges = stored(edges.join(joined.select(F.col("node").alias("a"), F.col("target").alias("x")), "a")
                       .join(joined.select(F.col("node").alias("b"), F.col("target").alias("y")), "b")
                       .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
                       "edges")
        turn += 1
    return roots
