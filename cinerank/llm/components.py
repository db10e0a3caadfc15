"""Connected components of a link table of any size.

Alternating star contraction: each round links every node to the smallest node it knows of, first for the larger
neighbours and then for the smaller ones, until only stars remain.  A round moves one row per link.  Each
step is written to the shared checkpoint folder, which cuts the lineage and lets adaptive execution split
the rows of a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import stored


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Replace links ``node -> other`` by links to the smallest of the node and its neighbours."""
    smallest = stored(links.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least")), "least")
    moved = links.join(smallest, "node")
    if larger:
        moved = moved.where("other > node")
    moved = moved.select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved if larger else moved.union(smallest.select("node", F.col("least").alias("other")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, both bigint).

    The component is the smallest node that can be reached.  Links may repeat, point either way or join
    a node to itself; links with a null end are ignored.
    """
    known = links.where("a is not null and b is not null")
    nodes = stored(known.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    links, before = nodes.where("node <> other"), None
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        links = stored(_towards_smallest(both, larger=True).where("node <> other").distinct(), "links")
        links = stored(_towards_smallest(links, larger=False).where("node <> other").distinct(), "links")
        after = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if after == before:
            break
        before = after
    roots = links.select(F.col("other").alias("node")).union(nodes.where("node = other").select("node"))
    own = roots.distinct().join(links, "node", "left_anti").select("node", F.col("node").alias("component"))
    return links.select("node", F.col("other").alias("component")).union(own)
