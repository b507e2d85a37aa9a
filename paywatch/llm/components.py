"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.session import materialize


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Link every node's neighbours, and the node itself, to the smallest id among them."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(links.select(F.col("b"), F.col("a")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    near = both.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = least.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return near.unionAll(own).where("a > b").distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked node: columns ``node`` and ``component``.

    ``links`` has the ids ``a`` and ``b``; direction, repeats and loops do not
    matter.  Each round points neighbourhoods at their smallest id and stores
    the links, until every node but the smallest has one link and none changes.
    Nodes without a link to another node are absent.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        links = materialize(_toward_smallest(links), "links")
        state = links.agg(
            F.count("*"), F.count_distinct("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
        ).first()
        if state[0] == state[1] and state == before:
            break
        before = state
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionAll(links.select(F.col("b"), F.col("b")).distinct())
