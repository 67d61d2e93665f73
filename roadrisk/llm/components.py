"""Connected components of a graph of links, without gathering any part of it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, component), component being its smallest node.

    ``links`` has two columns of nodes; direction and repeats don't matter and
    a link of a node to itself is ignored. Smallest nodes have no row of their
    own. Alternates two steps until nothing changes: every node hands its
    larger neighbours to its smallest neighbour, then its smaller ones. Each
    step is a minimum per node (combined before the shuffle) and a join, so a
    node with very many links costs no task more than its share.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).where("node != component")
    edges, before = written(edges.distinct(), "links"), None
    while True:
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())
        if state == before:
            return edges
        before = state
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        large = (both.join(least, "node").where("component > node")
                 .select(F.col("component").alias("node"), F.least("node", "least").alias("component")).distinct())
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node")
        edges = (small.select("node", F.col("least").alias("component"))
                 .unionByName(small.select(F.col("component").alias("node"), F.col("least").alias("component")))
                 .where("node != component").distinct())
        edges = written(edges, "links")
