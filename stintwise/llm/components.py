"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node passes its smallest
neighbour to its larger neighbours, then to its smaller ones.  Each step shrinks
every component towards a star around its smallest node, so the number of rounds
grows with the logarithm of the longest path.  Only links move, never a whole
component, and each round's links are written to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.functions.lineage import reuse


def _pass_on(links: DataFrame, larger: bool) -> DataFrame:
    """Link every node's larger (or smaller) neighbours to the smallest node it knows."""
    if larger:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    known = links.join(least, "a")
    if larger:
        out = known.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = known.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return out.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (the smallest node reachable) for every node with a link.

    `links` has two id columns; order, repeats and self-links do not matter, rows with
    a NULL are ignored.  A node without a link to another node is not in the result.
    """
    links = links.toDF("one", "other").where("one <> other")  # also false for a NULL
    links = reuse(links.select(F.greatest("one", "other").alias("a"), F.least("one", "other").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state
        links = reuse(_pass_on(_pass_on(links, larger=True), larger=False))
