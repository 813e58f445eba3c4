"""Connected components of a graph of links, as rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.session import cut_lineage, cut_lineage_counted


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    In each round every node moves to its smallest neighbour, if that is
    smaller, and links follow their ends, until none joins two nodes. Each
    round's tables are written to the checkpoint folder.
    """
    links, n = cut_lineage_counted(links.where("a != b").distinct())
    found = None
    while True:
        both = links.union(links.select("b", "a"))
        moves = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("to")))
        if found is None:
            found = moves.withColumnRenamed("to", "component")
        else:
            later = moves.withColumnRenamed("node", "component")
            found = cut_lineage(found.join(later, "component", "left").select("node", F.coalesce("to", "component").alias("component")))
        if not n:
            return found
        for end in ("a", "b"):
            links = links.join(moves.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        links, n = cut_lineage_counted(links.select("a", "b").where("a != b").distinct())
