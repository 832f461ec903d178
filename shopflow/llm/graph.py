"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it can reach: ``node``, ``component``.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Each turn replaces every
    node by its smallest neighbour, or by itself if that is smaller, and drops the links
    that have become loops. A star collapses in one turn and a chain about halves. A node
    with very many links is only ever reduced by partial minima and joined, never gathered.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.where("a <> b").distinct(), "links")
    assigned = None
    while not edges.isEmpty():
        nearest = stored(edges.groupBy("a").agg(F.min("b").alias("m"))
                         .select(F.col("a").alias("v"), F.least("a", "m").alias("m")), "nearest")
        if assigned is None:
            assigned = nearest.select(F.col("v").alias("node"), F.col("m").alias("component"))
        else:
            assigned = assigned.join(nearest, assigned.component == nearest.v, "left") \
                .select("node", F.coalesce("m", "component").alias("component"))
        assigned = stored(assigned, "components")
        left = nearest.select(F.col("v").alias("a"), F.col("m").alias("x"))
        right = nearest.select(F.col("v").alias("b"), F.col("m").alias("y"))
        edges = stored(edges.join(left, "a").join(right, "b").where("x <> y")
                       .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    if assigned is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    # The smallest node of a component need not be the one its chain of replacements ends at.
    least = assigned.groupBy("component").agg(F.min("node").alias("least"))
    return assigned.join(least, "component").select("node", F.col("least").alias("component"))
