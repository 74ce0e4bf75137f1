"""Connected components of a graph of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import written


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for each node of ``links`` (columns a and b, long).

    In each round every node joins the neighbour that a hash of the round ranks first, and
    the links are carried over to what is left. A constant share of the nodes goes each
    time, whatever the graph's shape, and nothing is gathered outside the cluster. Links
    may repeat, in either direction; one from a node to itself only names the node.
    """
    edges = written(links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL").distinct(), "links")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = written(nodes.select("node", F.col("node").alias("root")), "components")
    edges = edges.where("a <> b")
    step = 0
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select("b", "a")).union(edges.select("a", "a")).union(edges.select("b", "b"))
        chosen = written(both.groupBy("a").agg(F.min_by("b", F.struct(F.xxhash64(F.lit(step), "b"), "b")).alias("to")), "contraction")
        found = written(found.join(chosen.withColumnRenamed("a", "root"), "root", "left")
                        .select("node", F.coalesce("to", "root").alias("root")), "components")
        carried = (edges.join(chosen, "a").select(F.col("to").alias("x"), "b")
                   .join(chosen.select(F.col("a").alias("b"), "to"), "b").where("x <> to"))
        edges = written(carried.select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b")).distinct(), "links")
        step += 1
    smallest = found.groupBy("root").agg(F.min("node").alias("component"))
    return written(found.join(smallest, "root").select("node", "component"), "components")
