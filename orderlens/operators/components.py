"""Connected components of a graph given as a table of links.

Alternating stars: every node first hands its larger neighbours to its smallest
neighbour, then its smaller ones, until every node is linked to the smallest of its
component alone.  The rounds grow with the logarithm of the longest chain.  A node with
millions of links costs no more than others: its smallest neighbour is found by partial
aggregation and joined back from a stored table, so Spark can split that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.store import materialize


def _stars(links: DataFrame, purpose: str) -> DataFrame:
    """Link every ``low`` of a node ``high``, and the node itself, to the smallest of them."""
    least = materialize(links.groupBy("high").agg(F.min("low").alias("least")), purpose)
    moved = links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low")).where("high != low").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node with a link to another one; the component is its smallest node.

    Links with a null end are ignored; repeated links and links to oneself change nothing.
    """
    links = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"),
                         F.col(left).isNotNull().alias("l"), F.col(right).isNotNull().alias("r"))
    links = materialize(links.where("l and r and high != low").select("high", "low").distinct(), "component-links")
    state = None
    while True:
        # Seen from the smaller end, larger neighbours move to the smallest neighbour or the node itself.
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = materialize(both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least")), "component-least")
        large = (links.select(F.col("low").alias("node"), F.col("high")).join(least.withColumnRenamed("high", "node"), "node")
                 .select("high", F.col("least").alias("low")).where("high != low").distinct())
        links = materialize(_stars(materialize(large, "component-large"), "component-least"), "component-links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
